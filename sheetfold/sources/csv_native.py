"""Read folders of CSV files with Spark's own CSV reader, grouped by dialect.

Each file's start is probed on executors (charset, delimiter, and the header to its end). Files sharing a
dialect are read by one ``spark.read.csv`` with an all-string schema, so large files are parsed by
the JVM reader as a stream instead of being held whole in a Python task. Files the native reader
cannot reproduce exactly (a charset it refuses, rows longer than the header, no data rows) are
returned for the per-file Python reader, which also produces their read errors.
"""

from __future__ import annotations

import codecs
import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sheetfold.session import ship_package
from sheetfold.sources import csvfiles

# Bytes read from the start of each file to learn its charset and delimiter; the header may be longer.
PROBE_BYTES = 64 * 1024
# Charsets the JVM CSV reader accepts, by the names the probe reports.
NATIVE_CHARSETS = {"utf-8": "UTF-8", "utf-8-sig": "UTF-8", "utf-16": "UTF-16", "latin-1": "ISO-8859-1", "iso8859-1": "ISO-8859-1"}
OVERFLOW = "_overflow"
# Columns that a row may have beyond its header before the JVM reader gives up on the whole read.
SPARE_COLUMNS = 20_480

PROBE_SCHEMA = "path string, encoding string, delimiter string, header array<string>, native boolean"


def _probe_one(path: str, fs, local: str) -> tuple:
    with fs.open_input_stream(local) as fh:
        head = fh.read(PROBE_BYTES)
    encoding, _ = csvfiles.detect_encoding(head)
    charset = NATIVE_CHARSETS.get(encoding)
    try:
        delimiter = csvfiles.detect_delimiter(codecs.getincrementaldecoder(encoding)("replace").decode(head))
        with fs.open_input_stream(local) as fh, io.TextIOWrapper(fh, encoding, newline="") as text:
            first = next(csv.reader(text, delimiter=delimiter, quotechar='"', doublequote=True, strict=True), None)
    except (csv.Error, UnicodeDecodeError):
        return path, encoding, None, None, False
    native = charset is not None and first is not None and len(first) >= 2
    return path, encoding, delimiter, first, native


def probe_csv_files(paths: DataFrame) -> DataFrame:
    """Per CSV path: detected charset, delimiter, raw header cells and whether the native reader fits."""
    from sheetfold.sinks.partitioned import open_output

    ship_package(paths.sparkSession)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path in batch["path"]:
                fs, local = open_output(path)
                out.append(_probe_one(path, fs, local))
            yield pd.DataFrame(out, columns=["path", "encoding", "delimiter", "header", "native"])

    return paths.select("path").mapInPandas(probe, PROBE_SCHEMA)


def read_dialect_group(spark: SparkSession, paths: list[str], charset: str, delimiter: str, width: int) -> DataFrame:
    """Rows of ``paths`` (one dialect): path, row_ord (increasing in file order), cells, overflow flag.

    The schema has one more column than the header: a value there means a row longer than the
    header, which makes that file fail like any over-long row. ``overflow`` also flags rows with
    undecodable bytes; flagged files are read again by the per-file reader.
    """
    fields = [StructField(f"c{i}", StringType()) for i in range(width)] + [StructField(OVERFLOW, StringType())]
    df = (
        spark.read.schema(StructType(fields))
        .option("header", True)
        .option("sep", delimiter)
        .option("encoding", charset)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("maxColumns", width + SPARE_COLUMNS)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )
    cells = F.array(*[F.col(f"c{i}") for i in range(width)])
    # Bytes the charset cannot decode (possibly past the probed prefix) come back as U+FFFD; such a
    # file is re-read per file, whose decoder applies the same fallbacks as any other bad file.
    undecodable = F.exists(cells, lambda c: F.instr(c, "\ufffd") > 0)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.monotonically_increasing_id().alias("row_ord"),
        cells.alias("cells"),
        (F.col(OVERFLOW).isNotNull() | undecodable).alias("overflow"),
    )
