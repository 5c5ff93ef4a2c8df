"""Align, clean, stack and deduplicate the rows of admitted sheets.

Dedup keeps the earliest copy of each values array per batch. It is a hash aggregation keyed
by (batch_id, values) whose only buffers are minimum source positions. Nearly all positions fit one
long = sheet_seq * 2^40 + row_ord. The others are packed as one decimal(38,0) =
sheet_seq * 2^64 + (row_ord + 2^63), which orders like (sheet_seq, row_ord) for any 64-bit row_ord but
takes far longer to unpack. Map-side partial aggregation collapses copies before
the shuffle, so a value repeated millions of times (a resent file) costs one row per map task,
and no sort of the full data is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.functions.text import CLEAN_NULL_TOKENS, READ_NULL_MARKERS, clean_cells, clean_parsed_cells, parse_null_cells
from sheetfold.session import DEFAULT_MAX_BROADCAST_ROWS, join_small

# 2^64 and 2^63: the packing base and the shift that makes any 64-bit row_ord non-negative.
_POS_BASE = "CAST(18446744073709551616 AS DECIMAL(38,0))"
_ROW_SHIFT = "CAST(9223372036854775808 AS DECIMAL(38,0))"
# Bits of a long position that hold row_ord, and those that hold sheet_seq.
_ROW_BITS, _SHEET_BITS = 40, 23

OUTPUT_COLUMNS = ("batch_id", "__archivo__", "__hoja__", "sheet_ord", "row_ord", "values")


def source_position(sheet_seq: Column, row_ord: Column) -> Column:
    """(sheet_seq, row_ord) packed into one decimal that orders like the pair (any 64-bit row_ord)."""
    return sheet_seq.cast("decimal(38,0)") * F.expr(_POS_BASE) + (row_ord.cast("decimal(38,0)") + F.expr(_ROW_SHIFT))


def decode_position(pos: str) -> tuple[Column, Column]:
    """Inverse of source_position for the column named ``pos``: (sheet_seq, row_ord)."""
    row_ord = F.expr(f"pmod({pos}, {_POS_BASE}) - {_ROW_SHIFT}")
    sheet_seq = F.expr(f"({pos} - pmod({pos}, {_POS_BASE})) div {_POS_BASE}")
    return sheet_seq.cast("long"), row_ord.cast("long")


def earliest_position() -> tuple[Column, Column]:
    """Aggregates ``near`` and ``far``: the least (sheet_seq, row_ord) of those that fit a long, and of the others."""
    sheet_seq, row_ord = F.col("sheet_seq"), F.col("row_ord").cast("long")
    fits = row_ord.between(0, (1 << _ROW_BITS) - 1) & sheet_seq.between(0, (1 << _SHEET_BITS) - 1)
    near = F.when(fits, F.shiftleft(sheet_seq.cast("long"), _ROW_BITS) + row_ord)
    return F.min(near).alias("near"), F.min(F.when(~fits, source_position(sheet_seq, row_ord))).alias("far")


def decode_earliest() -> tuple[Column, Column]:
    """Inverse of earliest_position: (sheet_seq, row_ord)."""
    near = F.struct(F.shiftright("near", _ROW_BITS).alias("sheet_seq"), F.col("near").bitwiseAND((1 << _ROW_BITS) - 1).alias("row_ord"))
    sheet_seq, row_ord = decode_position("far")
    far = F.when(F.col("far").isNotNull(), F.struct(sheet_seq.alias("sheet_seq"), row_ord.alias("row_ord")))
    first = F.when(F.col("far").isNull(), near).otherwise(F.least(F.when(F.col("near").isNotNull(), near), far))
    return first["sheet_seq"], first["row_ord"]


def parse_nulls(rows: DataFrame, markers: tuple[str, ...] = READ_NULL_MARKERS) -> DataFrame:
    """One row per distinct (sheet_uid, row_ord) with read-time markers turned into nulls."""
    return rows.select("sheet_uid", "row_ord", parse_null_cells("cells", markers).alias("cells")).distinct()


def clean_text(parsed: DataFrame, tokens: tuple[str, ...] = CLEAN_NULL_TOKENS) -> DataFrame:
    """Trim every cell and null out placeholder tokens (input: parse_nulls output)."""
    return parsed.select("sheet_uid", "row_ord", clean_parsed_cells(F.col("cells"), tokens).alias("cells"))


def drop_blank_rows(facts: DataFrame) -> DataFrame:
    """Per sheet with a header and rows: rows, blank_rows (all null within the header), kept_rows."""
    return facts.where(F.col("header").isNotNull() & (F.col("n_rows") > 0)).select("sheet_uid", F.col("n_rows").alias("rows"), "blank_rows", "kept_rows")


def aligned_rows(
    rows: DataFrame,
    gated: DataFrame,
    *,
    sheets_bound: int,
    read_markers: tuple[str, ...] = READ_NULL_MARKERS,
    tokens: tuple[str, ...] = CLEAN_NULL_TOKENS,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of admitted sheets with values in reference order, cleaned: batch_id, sheet_seq, row_ord, values.

    Blank rows (all values null) are dropped. Re-loaded copies are kept; callers collapse them.
    The admitted-sheet table is broadcast when the sheet count allows, which also keeps a hot
    sheet from landing in one shuffle partition.
    """
    admitted = gated.where(F.col("outcome") == "admitted").select("sheet_uid", "batch_id", "sheet_seq", "positions")
    joined = join_small(
        rows.select("sheet_uid", "row_ord", "cells"), admitted, "sheet_uid",
        small_rows_bound=sheets_bound, max_broadcast_rows=max_broadcast_rows,
    )
    gathered = F.transform("positions", lambda p: F.try_element_at(F.col("cells"), p + 1))
    # A filter on the values would clean every cell twice, once for itself; exploding none or one array cleans it once.
    filled = F.filter(F.array(clean_cells(gathered, read_markers, tokens)), lambda values: F.exists(values, lambda v: v.isNotNull()))
    return joined.select("batch_id", "sheet_seq", "row_ord", F.explode(filled).alias("values"))


def lineage(gated: DataFrame) -> DataFrame:
    """Admitted sheets keyed by (batch_id, sheet_seq) with their file and sheet names."""
    return gated.where(F.col("outcome") == "admitted").select(
        "batch_id", "sheet_seq", F.col("file_name").alias("__archivo__"), F.col("sheet_name").alias("__hoja__"), "sheet_ord"
    )


def with_lineage(df: DataFrame, gated: DataFrame, *, sheets_bound: int, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Replace (batch_id, sheet_seq) by the file name, sheet name and sheet order of the source sheet."""
    return join_small(
        df, lineage(gated), ["batch_id", "sheet_seq"], small_rows_bound=sheets_bound, max_broadcast_rows=max_broadcast_rows
    ).select(*OUTPUT_COLUMNS)


def union_sheets(aligned: DataFrame) -> DataFrame:
    """Stacked non-blank rows, one per distinct (sheet, row_ord): batch_id, sheet_seq, row_ord, values."""
    return aligned.distinct()


def survivors(aligned: DataFrame) -> DataFrame:
    """Keep-first dedup: per (batch_id, values) the earliest (sheet_seq, row_ord)."""
    grouped = aligned.groupBy("batch_id", "values").agg(*earliest_position())
    sheet_seq, row_ord = decode_earliest()
    return grouped.select("batch_id", sheet_seq.alias("sheet_seq"), row_ord.alias("row_ord"), "values")


def stacked_counts(gated: DataFrame, reference: DataFrame) -> DataFrame:
    """Per batch with a reference header: rows_before, the non-blank distinct rows of its admitted sheets.

    Comes from the per-sheet counts, so no row data is touched.
    """
    before = gated.where(F.col("outcome") == "admitted").groupBy("batch_id").agg(F.sum("kept_rows").alias("rows_before"))
    return reference.select("batch_id").join(before, "batch_id", "left").select(
        "batch_id", F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before")
    )


def duplicates_removed(stacked: DataFrame, kept: DataFrame) -> DataFrame:
    """Per batch with a reference header: rows_before, rows_after (dedup survivors), removed."""
    after = kept.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_after"))
    return (
        stacked.join(after, "batch_id", "left")
        .select("batch_id", "rows_before", F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"))
        .withColumn("removed", F.col("rows_before") - F.col("rows_after"))
    )


def duplicate_groups(stacked: DataFrame, gated: DataFrame, *, sheets_bound: int, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Every values group of a batch that occurs more than once, with what dedup did to it.

    ``stacked``: union_sheets output without names (batch_id, sheet_seq, row_ord, values).
    One row per repeated group: batch_id, values, copies, files (distinct source files), and the
    surviving row's lineage. Summed over a batch, copies - 1 equals the rows dedup removed.
    """
    files = lineage(gated).select("batch_id", "sheet_seq", "__archivo__")
    with_file = join_small(stacked, files, ["batch_id", "sheet_seq"], small_rows_bound=sheets_bound, max_broadcast_rows=max_broadcast_rows)
    groups = with_file.groupBy("batch_id", "values").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("__archivo__").alias("files"),
        *earliest_position(),
    ).where(F.col("copies") > 1)
    sheet_seq, row_ord = decode_earliest()
    first = groups.select("batch_id", "values", "copies", "files", sheet_seq.alias("sheet_seq"), row_ord.alias("row_ord"))
    return join_small(first, lineage(gated), ["batch_id", "sheet_seq"], small_rows_bound=sheets_bound, max_broadcast_rows=max_broadcast_rows).select(
        "batch_id", "values", F.col("copies").cast("long").alias("copies"), F.col("files").cast("long").alias("files"),
        "__archivo__", "__hoja__", "sheet_ord", "row_ord",
    )
