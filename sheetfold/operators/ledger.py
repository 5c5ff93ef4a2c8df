"""Error ledger, per-file audit and batch-level summaries of a staged consolidation.

All of these work on per-sheet and per-file tables (one row per sheet, file or batch), never on
the row table, so they stay small whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.headers import mismatch_detail
from sheetfold.operators.schema import FILE_REJECTED_DETAIL

LEDGER_COLUMNS = ("batch_id", "event_ord", "file_name", "sheet_name", "kind", "detail")

# Ledger details for failures the staging step records without a message of its own.
CSV_TOO_FEW_COLUMNS = "El CSV tiene menos de dos columnas"
CSV_NO_ROWS = "El CSV no tiene filas de datos"
INVALID_HEADER_PREFIX = "Encabezado con nombres repetidos o reservados: "


def _file_read_failure_detail() -> F.Column:
    return F.coalesce(
        F.col("read_error"),
        F.when(F.col("header").isNull() | (F.size("header") < 2), F.lit(CSV_TOO_FEW_COLUMNS)).otherwise(F.lit(CSV_NO_ROWS)),
    )


def _invalid_header_detail() -> F.Column:
    quoted = F.transform("names", lambda n: F.concat(F.lit("'"), n, F.lit("'")))
    return F.concat(F.lit(INVALID_HEADER_PREFIX), F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def file_outcomes(gated: DataFrame) -> DataFrame:
    """Per file: file_ord, file_read_failure, number of sheets, admitted sheets, and whether its batch has a reference."""
    return gated.groupBy("batch_id", "file_name").agg(
        F.min("file_ord").alias("file_ord"),
        F.max(F.col("file_read_failure").cast("int")).cast("boolean").alias("file_read_failure"),
        F.count(F.lit(1)).alias("sheets"),
        F.sum((F.col("outcome") == "admitted").cast("int")).cast("long").alias("admitted"),
        F.max(F.col("ref_header").isNotNull().cast("int")).cast("boolean").alias("has_reference"),
        F.sum(F.when(F.col("outcome") == "admitted", F.col("blank_rows")).otherwise(0)).cast("long").alias("blank_rows"),
        F.sum(F.when(F.col("outcome") == "admitted", F.col("kept_rows")).otherwise(0)).cast("long").alias("rows_kept"),
        F.sum(F.when(F.col("outcome") == "admitted", F.col("n_rows")).otherwise(0)).cast("long").alias("rows_read"),
    )


def error_ledger(gated: DataFrame, dedup_counts: DataFrame | None) -> DataFrame:
    """Every rejection and removal as one ledger row, numbered per batch in processing order.

    Files in file_name order; within a file its sheet rows by sheet_ord, then its file row;
    the batch-wide duplicates row last. Without ``dedup_counts`` the duplicates row is left out
    (and no dedup is computed).
    """
    sheet_rows = gated.where(~F.col("file_read_failure")).select(
        "batch_id", "file_ord", F.lit(0).alias("level"), "sheet_ord", "file_name", "sheet_name",
        F.when(F.col("read_error").isNotNull() | F.col("invalid_header"), F.lit("sheet_read_error"))
        .when(F.col("outcome") == "mismatch", F.lit("schema_mismatch")).alias("kind"),
        F.when(F.col("read_error").isNotNull(), F.col("read_error"))
        .when(F.col("invalid_header"), _invalid_header_detail())
        .when(F.col("outcome") == "mismatch", mismatch_detail(F.col("missing"), F.col("extra"))).alias("detail"),
    ).where(F.col("kind").isNotNull())
    read_failures = gated.where("file_read_failure").select(
        "batch_id", "file_ord", F.lit(1).alias("level"), F.lit(-1).alias("sheet_ord"), "file_name", F.lit("*").alias("sheet_name"),
        F.lit("file_read_error").alias("kind"), _file_read_failure_detail().alias("detail"),
    )
    files = file_outcomes(gated)
    rejected = files.where(F.col("has_reference") & ~F.col("file_read_failure") & (F.col("admitted") == 0)).select(
        "batch_id", "file_ord", F.lit(1).alias("level"), F.lit(-1).alias("sheet_ord"), "file_name", F.lit("*").alias("sheet_name"),
        F.lit("file_rejected").alias("kind"), F.lit(FILE_REJECTED_DETAIL).alias("detail"),
    )
    events = sheet_rows.unionByName(read_failures).unionByName(rejected)
    if dedup_counts is not None:
        events = events.unionByName(_duplicates_row(dedup_counts))
    order = Window.partitionBy("batch_id").orderBy(F.col("file_ord").asc_nulls_last(), "level", "sheet_ord")
    return events.select(
        "batch_id", F.row_number().over(order).cast("long").alias("event_ord"), "file_name", "sheet_name", "kind", "detail"
    )


def _duplicates_row(dedup_counts: DataFrame) -> DataFrame:
    return dedup_counts.where(F.col("removed") > 0).select(
        "batch_id", F.lit(None).cast("int").alias("file_ord"), F.lit(2).alias("level"), F.lit(-1).alias("sheet_ord"),
        F.lit("GLOBAL").alias("file_name"), F.lit("*").alias("sheet_name"), F.lit("duplicates_removed").alias("kind"),
        F.col("removed").cast("string").alias("detail"),
    )


def rejected_files(gated: DataFrame) -> DataFrame:
    """Files in batches with a reference that opened but gave no admitted sheet."""
    files = file_outcomes(gated)
    return files.where(F.col("has_reference") & ~F.col("file_read_failure") & (F.col("admitted") == 0)).select("batch_id", "file_name", "sheets")


def filter_errors(ledger: DataFrame, kind: str = "all", width: int = 300) -> DataFrame:
    """Ledger rows of one kind ('all' for every row), detail cut to ``width`` code points."""
    rows = ledger if kind == "all" else ledger.where(F.col("kind") == kind)
    return rows.select("batch_id", "event_ord", "file_name", "sheet_name", F.substring("detail", 1, width).alias("detail"))


def error_summary(ledger: DataFrame) -> DataFrame:
    """Per batch with ledger rows: sorted distinct kinds, event count, whether any file failed to read."""
    return ledger.groupBy("batch_id").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.count(F.lit(1)).alias("events"),
        F.max((F.col("kind") == "file_read_error").cast("int")).cast("boolean").alias("read_failed"),
    )


def load_audit(gated: DataFrame) -> DataFrame:
    """Per file of a batch with a reference: admitted sheets, blank rows, kept rows and the running total."""
    files = file_outcomes(gated).where("has_reference")
    running = Window.partitionBy("batch_id").orderBy("file_ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return files.select(
        "batch_id", "file_name", F.col("file_ord").cast("long").alias("file_ord"),
        F.col("admitted").alias("sheets_admitted"), "blank_rows", "rows_kept",
        F.sum("rows_kept").over(running).cast("long").alias("running_rows"),
    )


def duplicates_by_file(gated: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Per file with stacked rows: rows_in, rows_kept after dedup, dropped and dropped_share."""
    files = file_outcomes(gated).where(F.col("rows_kept") > 0).select("batch_id", "file_name", F.col("rows_kept").alias("rows_in"))
    kept = consolidated.groupBy("batch_id", F.col("__archivo__").alias("file_name")).agg(F.count(F.lit(1)).alias("rows_kept"))
    return (
        files.join(kept, ["batch_id", "file_name"], "left")
        .select("batch_id", "file_name", "rows_in", F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"))
        .withColumn("dropped", F.col("rows_in") - F.col("rows_kept"))
        .withColumn("dropped_share", F.col("dropped") / F.col("rows_in"))
    )


def compatibility_summary(sheets: DataFrame, validated_files: DataFrame) -> DataFrame:
    """Per batch: files, files compatible with the reference header, and the rest."""
    files = sheets.groupBy("batch_id").agg(F.count_distinct("file_name").alias("files"))
    compatible = validated_files.where("compatible").groupBy("batch_id").agg(F.count(F.lit(1)).alias("compatible"))
    return (
        files.join(compatible, "batch_id", "left")
        .select("batch_id", "files", F.coalesce("compatible", F.lit(0)).cast("long").alias("compatible"))
        .withColumn("other", F.col("files") - F.col("compatible"))
    )


def batch_overview(gated: DataFrame, dedup_counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per batch: files, sheets, admitted, rows_read, blank_rows, duplicates, rows_out, errors.

    ``ledger`` may leave out the duplicates row (it is not counted), so dedup runs once.
    """
    per_batch = gated.groupBy("batch_id").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("sheets"),
        F.sum((F.col("outcome") == "admitted").cast("long")).alias("admitted"),
        F.sum(F.when(F.col("outcome") == "admitted", F.col("n_rows")).otherwise(0)).cast("long").alias("rows_read"),
        F.sum(F.when(F.col("outcome") == "admitted", F.col("blank_rows")).otherwise(0)).cast("long").alias("blank_rows"),
    )
    errors = ledger.where(F.col("kind") != "duplicates_removed").groupBy("batch_id").agg(F.count(F.lit(1)).alias("errors"))
    return (
        per_batch.join(dedup_counts, "batch_id", "left")
        .join(errors, "batch_id", "left")
        .select(
            "batch_id", "files", "sheets", "admitted", "rows_read", "blank_rows",
            F.coalesce("removed", F.lit(0)).cast("long").alias("duplicates"),
            F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_out"),
            F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        )
    )
