"""Raw landing files (one row per delivered file with its bytes) as Spark jobs.

Files are decoded where they are read (``mapInPandas``), into the same two-table shape as staged
batches: one row per sheet (header, read error) and one row per data row (raw cells). From there
the staged-batch operators do all of the consolidation and diagnosis work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.labels import file_extension
from sheetfold.session import ship_package
from sheetfold.sources import csvfiles
from sheetfold.sources.workbooks import read_workbook

# Extensions of the spreadsheet and CSV files a landing folder may hold (any case).
SPREADSHEET_EXTENSIONS = ("xlsx", "xls", "xlsm")
CSV_EXTENSIONS = ("csv",)
# Prefix of the lock files spreadsheet programs leave next to open workbooks.
LOCK_FILE_PREFIX = "~$"
CSV_SHEET_NAME = "CSV"

# Rows per Arrow batch returned by the per-file decoder.
SCAN_CHUNK_ROWS = 50_000

SCAN_SCHEMA = "file_id long, sheet_ord int, sheet_name string, row_ord long, cells array<string>, error string"


def list_files(landing: DataFrame) -> DataFrame:
    """Spreadsheet and CSV files per landing folder, in processing order (file_name, then file_id).

    Repeated deliveries of a file_id count once; lock files and other extensions are ignored.
    Only metadata is read; the content column is pruned from the scan.
    """
    meta = landing.select("batch_id", "file_id", "file_name", "size_bytes").distinct()
    ext = file_extension(F.col("file_name"))
    kept = meta.where(
        F.col("file_name").contains(".") & ext.isin(*SPREADSHEET_EXTENSIONS, *CSV_EXTENSIONS) & ~F.col("file_name").startswith(LOCK_FILE_PREFIX)
    )
    order = Window.partitionBy("batch_id").orderBy("file_name", "file_id")
    return kept.select(
        "batch_id", "file_id", "file_name", ext.alias("ext"), "size_bytes", F.row_number().over(order).cast("long").alias("file_ord")
    )


def input_summary(listed: DataFrame) -> DataFrame:
    """Per landing folder: files, Excel files, CSV files and total MiB."""
    return listed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("ext").isin(*SPREADSHEET_EXTENSIONS)).alias("excel"),
        F.count_if(F.col("ext").isin(*CSV_EXTENSIONS)).alias("csv"),
        (F.sum("size_bytes") / F.lit(1048576.0)).alias("total_mib"),
    )


def _listed_content(landing: DataFrame, exts: tuple[str, ...]) -> DataFrame:
    """Content rows of listed files with the given extensions (every delivered copy)."""
    ext = file_extension(F.col("file_name"))
    return landing.where(
        F.col("file_name").contains(".") & ext.isin(*exts) & ~F.col("file_name").startswith(LOCK_FILE_PREFIX)
    ).select("file_id", "file_name", "content")


def csv_dialects(landing: DataFrame) -> DataFrame:
    """Per listed CSV file: file_id, encoding, confidence, delimiter and the four delimiter counts."""
    ship_package(landing.sparkSession)
    files = _listed_content(landing, CSV_EXTENSIONS)

    def sniff(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for file_id, content in zip(batch["file_id"], batch["content"]):
                data = bytes(content)
                encoding, confidence = csvfiles.detect_encoding(data)
                counts = csvfiles.delimiter_counts(csvfiles.decode_for_sniffing(data))
                out.append((int(file_id), encoding, float(confidence), csvfiles.DELIMITERS[counts.index(max(counts))], *counts))
            yield pd.DataFrame(out, columns=["file_id", "encoding", "confidence", "delimiter", "n_comma", "n_semicolon", "n_tab", "n_pipe"])

    schema = "file_id long, encoding string, confidence double, delimiter string, n_comma long, n_semicolon long, n_tab long, n_pipe long"
    return files.mapInPandas(sniff, schema).dropDuplicates(["file_id"])


def _scan_file(file_id: int, name: str, data: bytes) -> list[tuple]:
    ext = name.lower().rsplit(".", 1)[-1]
    rows: list[tuple] = []
    if ext == "csv":
        try:
            parsed, _, _ = csvfiles.read_csv(data)
        except Exception as exc:
            return [(file_id, 0, CSV_SHEET_NAME, -1, None, str(exc) or type(exc).__name__)]
        return [(file_id, 0, CSV_SHEET_NAME, i, cells, None) for i, cells in enumerate(parsed)]
    if ext == "xls":
        return [(file_id, -1, "*", -1, None, "Los libros .xls necesitan el paquete xlrd, que no está instalado")]
    try:
        for sheet_ord, sheet_name, sheet_rows, error in read_workbook(data):
            if error is not None:
                rows.append((file_id, sheet_ord, sheet_name, -1, None, error))
                continue
            rows.extend((file_id, sheet_ord, sheet_name, i, cells, None) for i, cells in enumerate(sheet_rows))
    except Exception as exc:
        return [(file_id, -1, "*", -1, None, f"{type(exc).__name__}: {exc}")]
    return rows


def scan(landing: DataFrame, exts: tuple[str, ...] = SPREADSHEET_EXTENSIONS + CSV_EXTENSIONS) -> DataFrame:
    """Every sheet row of every listed file: file_id, sheet_ord, sheet_name, row_ord, cells, error.

    row_ord 0 is a sheet's header row. A sheet that fails gives one row with row_ord -1 and its
    error; a file that cannot be opened gives sheet_ord -1. Copies of a file give identical rows.
    """
    ship_package(landing.sparkSession)
    files = _listed_content(landing, exts)

    columns = ["file_id", "sheet_ord", "sheet_name", "row_ord", "cells", "error"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, name, content in zip(batch["file_id"], batch["file_name"], batch["content"]):
                rows = _scan_file(int(file_id), name, bytes(content))
                # Hand rows back in bounded chunks so a large file never becomes one huge Arrow batch.
                for i in range(0, len(rows), SCAN_CHUNK_ROWS):
                    yield pd.DataFrame(rows[i:i + SCAN_CHUNK_ROWS], columns=columns)

    return files.mapInPandas(decode, SCAN_SCHEMA)


def sheet_uid(file_id: F.Column, sheet_ord: F.Column) -> F.Column:
    """A 64-bit sheet id from (file_id, sheet_ord); any file id works. See check_unique_sheets."""
    return F.xxhash64(file_id, sheet_ord)


def check_unique_sheets(sheets: DataFrame) -> None:
    """Fail when two different sheets got the same id (a hash collision), instead of merging them."""
    dupes = sheets.groupBy("sheet_uid").count().where("count > 1").limit(1).collect()
    if dupes:
        raise ValueError(f"two sheets share the id {dupes[0]['sheet_uid']}; give the files distinct file_id values")


def staged_tables(scanned: DataFrame, landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scan rows -> (sheets, rows) in the staged-batch shape, so the staged operators apply."""
    meta = landing.select("file_id", "batch_id", "file_name", "size_bytes", F.col("modified_at").alias("staged_at")).distinct()
    heads = scanned.where(F.col("row_ord") <= 0).select(
        "file_id", "sheet_ord", "sheet_name",
        F.when(F.col("row_ord") == 0, F.col("cells")).alias("header"),
        "error",
    ).distinct()
    sheets = heads.join(meta, "file_id").select(
        sheet_uid(F.col("file_id"), F.col("sheet_ord")).alias("sheet_uid"), "batch_id", "file_name",
        F.col("sheet_ord").cast("int").alias("sheet_ord"), "sheet_name", "header", F.col("error").alias("read_error"),
        "size_bytes", "staged_at",
    )
    rows = scanned.where(F.col("row_ord") > 0).select(
        sheet_uid(F.col("file_id"), F.col("sheet_ord")).alias("sheet_uid"), "row_ord", "cells"
    )
    return sheets, rows
