"""Per-sheet facts, header election, the schema gate and schema comparison.

Everything here works on the sheet table (one row per staged sheet) plus a compact per-sheet
histogram computed from the row table, so the large row table is scanned once for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.headers import (
    extra_names,
    header_is_valid,
    mismatch_detail,
    missing_names,
    name_set,
    normalize_header,
)
from sheetfold.functions.text import (
    CLEAN_NULL_TOKENS,
    READ_NULL_MARKERS,
    clean_parsed_cells,
    parse_null_cells,
)

# Name the staging step gives the single sheet of a CSV file.
CSV_SHEET_NAME = "CSV"
# Sheet name of the single row that stands for a whole file that could not be opened.
WHOLE_FILE_SHEET_NAME = "*"

# Ledger text of a file none of whose sheets matches the reference header
# ("no sheet matches the reference structure").
FILE_REJECTED_DETAIL = "Ninguna hoja coincide con la estructura de referencia"


def normalize_headers(sheets: DataFrame) -> DataFrame:
    """One row per sheet with a header: sheet_uid, names, valid."""
    names = normalize_header(F.col("header"))
    return (
        sheets.where(F.col("header").isNotNull())
        .select("sheet_uid", names.alias("names"))
        .select("sheet_uid", "names", header_is_valid(F.col("names")).alias("valid"))
    )


def row_summary(
    rows: DataFrame,
    read_markers: tuple[str, ...] = READ_NULL_MARKERS,
    tokens: tuple[str, ...] = CLEAN_NULL_TOKENS,
) -> DataFrame:
    """One row per distinct (sheet_uid, row_ord) with what the per-sheet checks need.

    first_clean: 1-based position of the first cell that survives cleaning, 0 when none.
    raw_present: per cell, whether it is non-null after read-time null parsing.
    Only these small columns are shuffled to drop copies of re-loaded rows.
    """
    parsed = rows.select("sheet_uid", "row_ord", parse_null_cells("cells", read_markers).alias("parsed"))
    first_clean = F.array_position(F.transform(clean_parsed_cells(F.col("parsed"), tokens), lambda c: c.isNotNull()), True)
    raw_present = F.transform("parsed", lambda c: c.isNotNull())
    return parsed.select(
        "sheet_uid", "row_ord", first_clean.cast("int").alias("first_clean"), raw_present.alias("raw_present")
    ).distinct()


def sheet_histogram(summary: DataFrame) -> DataFrame:
    """Rows per (sheet_uid, first_clean), and whether any of them holds raw data. Small."""
    return summary.groupBy("sheet_uid", "first_clean").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.exists("raw_present", lambda x: x)).alias("has_data"),
    )


def column_presence(summary: DataFrame) -> DataFrame:
    """Per (sheet_uid, pos): distinct rows whose cell at 0-based pos is non-null after read-time parsing."""
    return (
        summary.select("sheet_uid", F.posexplode("raw_present").alias("pos", "present"))
        .where("present")
        .groupBy("sheet_uid", "pos")
        .agg(F.count(F.lit(1)).alias("present"))
    )


def sheet_facts(sheets: DataFrame, histogram: DataFrame) -> DataFrame:
    """One row per staged sheet with its normalized header, row counts and eligibility.

    Columns added to the sheet table: names, valid, n_names, n_rows, blank_rows, kept_rows,
    has_data, is_csv, file_read_failure, read_failed, invalid_header, skip_reason, eligible,
    file_ord (1-based rank of file_name in its batch) and sheet_seq (1-based position of the
    sheet in its batch in file and sheet order).
    """
    base = sheets.select(
        "sheet_uid", "batch_id", "file_name", "sheet_ord", "sheet_name", "header", "read_error", "size_bytes", "staged_at",
        F.when(F.col("header").isNotNull(), normalize_header(F.col("header"))).alias("names"),
    ).withColumn("n_names", F.size("names"))
    counts = (
        histogram.join(base.select("sheet_uid", "n_names"), "sheet_uid")
        .groupBy("sheet_uid")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when((F.col("first_clean") == 0) | (F.col("first_clean") > F.col("n_names")), F.col("n")).otherwise(0)).alias("blank_rows"),
            F.max("has_data").alias("has_data"),
        )
    )
    f = base.join(counts, "sheet_uid", "left").select(
        base["*"],
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("blank_rows", F.lit(0)).cast("long").alias("blank_rows"),
        F.coalesce("has_data", F.lit(False)).alias("has_data"),
    )
    is_csv = F.col("sheet_name") == CSV_SHEET_NAME
    header_null = F.col("header").isNull()
    # A file fails as a whole when its CSV sheet cannot be used, or when it could not be opened at all.
    file_read_failure = (is_csv & (
        F.col("read_error").isNotNull() | header_null | (F.size("header") < 2) | (F.col("n_rows") == 0)
    )) | ((F.col("sheet_name") == WHOLE_FILE_SHEET_NAME) & F.col("read_error").isNotNull())
    valid = F.when(header_null, F.lit(None)).otherwise(header_is_valid(F.col("names")))
    skip = F.when(
        ~is_csv & F.col("read_error").isNull() & (F.col("sheet_name") != WHOLE_FILE_SHEET_NAME),
        F.when(header_null | ~F.col("has_data"), F.lit("no_data")).when(F.size("header") < 2, F.lit("few_columns")),
    )
    f = (
        f.withColumn("valid", valid)
        .withColumn("kept_rows", F.col("n_rows") - F.col("blank_rows"))
        .withColumn("is_csv", is_csv)
        .withColumn("file_read_failure", file_read_failure)
        .withColumn("read_failed", F.col("read_error").isNotNull() | file_read_failure)
        .withColumn("invalid_header", F.coalesce(~F.col("valid"), F.lit(False)))
        .withColumn("skip_reason", skip)
    )
    eligible = ~F.col("read_failed") & ~header_null & F.coalesce(F.col("valid"), F.lit(False)) & F.col("skip_reason").isNull()
    by_batch = Window.partitionBy("batch_id")
    return f.withColumn("eligible", eligible).withColumn(
        "file_ord", F.dense_rank().over(by_batch.orderBy("file_name"))
    ).withColumn("sheet_seq", F.row_number().over(by_batch.orderBy("file_name", "sheet_ord", "sheet_uid")).cast("long"))


def skip_empty_sheets(facts: DataFrame) -> DataFrame:
    """Workbook sheets that are silently skipped: sheet_uid, batch_id, reason (no_data or few_columns)."""
    return facts.where(F.col("skip_reason").isNotNull()).select("sheet_uid", "batch_id", F.col("skip_reason").alias("reason"))


def elect_reference(facts: DataFrame) -> DataFrame:
    """Per batch, the normalized header of the first eligible sheet in (file_name, sheet_ord) order."""
    first = F.min(F.struct("file_name", "sheet_ord", "names")).alias("first")
    return (
        facts.where("eligible")
        .groupBy("batch_id")
        .agg(first)
        .select("batch_id", "first.file_name", "first.sheet_ord", F.col("first.names").alias("header"))
    )


def gate(facts: DataFrame, reference: DataFrame) -> DataFrame:
    """Every sheet's outcome (read_error, invalid_header, skipped, no_reference, admitted, mismatch).

    Admitted sheets also carry positions: for each reference name, its 0-based position in the
    sheet's normalized header. Other sheets carry the missing and extra names against the reference.
    """
    ref = reference.select("batch_id", F.col("header").alias("ref_header"))
    g = facts.join(ref, "batch_id", "left")
    same_set = name_set(F.col("names")) == name_set(F.col("ref_header"))
    outcome = (
        F.when(F.col("read_failed"), "read_error")
        .when(F.col("invalid_header"), "invalid_header")
        .when(F.col("skip_reason").isNotNull(), "skipped")
        .when(F.col("ref_header").isNull(), "no_reference")
        .when(same_set, "admitted")
        .otherwise("mismatch")
    )
    positions = F.transform("ref_header", lambda n: (F.array_position(F.col("names"), n) - 1).cast("int"))
    return (
        g.withColumn("outcome", outcome)
        .withColumn("positions", F.when(F.col("outcome") == "admitted", positions))
        .withColumn("missing", F.when(F.col("outcome") == "mismatch", missing_names(F.col("ref_header"), F.col("names"))))
        .withColumn("extra", F.when(F.col("outcome") == "mismatch", extra_names(F.col("ref_header"), F.col("names"))))
    )


def compare_schemas(facts: DataFrame, reference: DataFrame) -> DataFrame:
    """Each valid header against its batch reference as sets: matches, missing, extra."""
    ref = reference.select("batch_id", F.col("header").alias("ref_header"))
    missing = missing_names(F.col("ref_header"), F.col("names"))
    extra = extra_names(F.col("ref_header"), F.col("names"))
    return (
        facts.where(F.col("valid"))
        .join(ref, "batch_id")
        .select("sheet_uid", "batch_id", missing.alias("missing"), extra.alias("extra"))
        .select("sheet_uid", "batch_id", ((F.size("missing") == 0) & (F.size("extra") == 0)).alias("matches"), "missing", "extra")
    )


def mismatch_details(compared: DataFrame) -> DataFrame:
    """Ledger detail text for every compared sheet that does not match."""
    return compared.where(~F.col("matches")).select("sheet_uid", mismatch_detail(F.col("missing"), F.col("extra")).alias("detail"))


def validate_sheets(facts: DataFrame) -> DataFrame:
    """Each non-skipped sheet against the first readable, valid sheet of its own file.

    status: read_error (read error or invalid header), ok (same name set) or mismatch.
    """
    considered = facts.where(F.col("skip_reason").isNull())
    readable = considered.where(~F.col("read_failed") & F.coalesce(F.col("valid"), F.lit(False)))
    own = readable.groupBy("batch_id", "file_name").agg(F.min(F.struct("sheet_ord", "names")).alias("first")).select(
        "batch_id", "file_name", F.col("first.names").alias("file_ref")
    )
    v = considered.join(own, ["batch_id", "file_name"], "left")
    status = (
        F.when(F.col("read_failed") | F.col("invalid_header") | F.col("names").isNull(), "read_error")
        .when(name_set(F.col("names")) == name_set(F.col("file_ref")), "ok")
        .otherwise("mismatch")
    )
    return v.select("batch_id", "file_name", "sheet_ord", "sheet_name", status.alias("status"), "names", "sheet_uid", "read_error", "file_read_failure")


def validate_files(validated: DataFrame, reference: DataFrame) -> DataFrame:
    """Each file judged by its first ok sheet against the batch reference header."""
    first_ok = (
        validated.where(F.col("status") == "ok")
        .groupBy("batch_id", "file_name")
        .agg(F.min(F.struct("sheet_ord", "names")).alias("first"))
        .select("batch_id", "file_name", F.col("first.names").alias("schema"))
    )
    ref = reference.select("batch_id", F.col("header").alias("ref_header"))
    missing = missing_names(F.col("ref_header"), F.col("schema"))
    extra = extra_names(F.col("ref_header"), F.col("schema"))
    return (
        first_ok.join(ref, "batch_id")
        .select("batch_id", "file_name", missing.alias("missing"), extra.alias("extra"))
        .select("batch_id", "file_name", ((F.size("missing") == 0) & (F.size("extra") == 0)).alias("compatible"), "missing", "extra")
    )


def header_variants(sheets: DataFrame) -> DataFrame:
    """Distinct name sets over all valid staged headers, with how often and since when they occur."""
    h = normalize_headers(sheets).where("valid").join(sheets.select("sheet_uid", "batch_id", "staged_at"), "sheet_uid")
    return h.groupBy(name_set(F.col("names")).alias("names")).agg(
        F.count(F.lit(1)).alias("sheets"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("staged_at").alias("first_staged"),
    )
