"""Profiles and headline figures of consolidated tables.

Column profiles unpivot the values array with posexplode and aggregate by (batch, column), so one
pass covers every column of every batch; exact distinct counts add one shuffle keyed by
(batch, column, value) whose map side already collapses repeated values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.headers import LINEAGE_COLUMNS

# Status thresholds on the null percentage of a column: above ALERT_ABOVE is an alert,
# below OK_BELOW is ok, anything between (both ends included) needs review.
ALERT_ABOVE = 50
OK_BELOW = 10

# Relative standard deviation asked of the distinct-count sketches (results stay within 5%).
SKETCH_RSD = 0.01


def _sketched_distinct(value: F.Column, rsd: float) -> F.Column:
    """Estimated number of distinct non-null values.

    These sketches grow with the values they have seen, so that thousands of small batches don't each take the
    memory of a full one.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(math.ceil(2 * math.log2(1.04 / rsd)))))


def _status(null_pct: F.Column) -> F.Column:
    return F.when(null_pct > ALERT_ABOVE, "alert").when(null_pct < OK_BELOW, "ok").otherwise("review")


def _profile_columns(reference: DataFrame) -> DataFrame:
    names = F.concat(F.array(*[F.lit(c) for c in LINEAGE_COLUMNS]), F.col("header"))
    return reference.select("batch_id", F.posexplode(names).alias("pos", "column"))


def _unpivot(table: DataFrame) -> DataFrame:
    cells = F.concat(F.array(*[F.col(c) for c in LINEAGE_COLUMNS]), F.col("values"))
    return table.select("batch_id", F.posexplode(cells).alias("pos", "value"))


def _profile(table: DataFrame, reference: DataFrame, distinct: F.Column, distinct_name: str) -> DataFrame:
    # One pass over the table: every row contributes once to every (batch, column), so the
    # per-column count is also the batch's row count and the table is never read twice.
    stats = _unpivot(table).groupBy("batch_id", "pos").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"), distinct.alias(distinct_name)
    )
    p = (
        _profile_columns(reference)
        .join(stats, ["batch_id", "pos"], "left")
        .select(
            "batch_id", "column", (F.col("pos") + 1).cast("int").alias("col_ord"),
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
            F.coalesce(distinct_name, F.lit(0)).alias(distinct_name),
        )
    )
    null_pct = (F.lit(100.0) * F.col("nulls") / F.greatest(F.col("rows"), F.lit(1))).cast("double")
    return p.withColumn("null_pct", null_pct).withColumn("status", _status(F.col("null_pct")))


def column_profile(consolidated: DataFrame, reference: DataFrame) -> DataFrame:
    """Per (batch, column), lineage columns first: type, nulls, null_pct, exact distinct, status."""
    p = _profile(consolidated, reference, F.count_distinct("value"), "distinct")
    return p.select(
        "batch_id", "column", "col_ord", F.lit("string").alias("type"), "nulls", "null_pct",
        F.col("distinct").cast("long").alias("distinct"), "status",
    )


def approx_column_profile(consolidated: DataFrame, reference: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """column_profile with a HyperLogLog estimate of the distinct count (one aggregation, no value shuffle)."""
    p = _profile(consolidated, reference, _sketched_distinct(F.col("value"), rsd), "distinct_approx")
    return p.select("batch_id", "column", "nulls", "null_pct", F.col("distinct_approx").cast("double").alias("distinct_approx"), "status")


def table_metrics(stacked: DataFrame, reference: DataFrame) -> DataFrame:
    """Per batch over the stacked rows (no dedup, lineage on): rows, columns, null cells, repeated rows."""
    groups = stacked.groupBy("batch_id", "__archivo__", "__hoja__", "values").agg(F.count(F.lit(1)).alias("copies"))
    nulls = F.size(F.filter("values", lambda v: v.isNull()))
    per_batch = groups.groupBy("batch_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(nulls * F.col("copies")).alias("null_cells"),
    )
    return reference.join(per_batch, "batch_id", "left").select(
        "batch_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.lit(len(LINEAGE_COLUMNS)) + F.size("header")).cast("long").alias("columns"),
        F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("long").alias("duplicate_rows"),
    )


def _ranked_counts(consolidated: DataFrame, key: str) -> DataFrame:
    counts = consolidated.groupBy("batch_id", key).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("batch_id").orderBy(F.col("rows").desc(), F.col(key))
    return counts.withColumn("rank", F.row_number().over(order).cast("long"))


def rows_per_file(consolidated: DataFrame) -> DataFrame:
    """Surviving rows per source file, ranked largest first (ties by name)."""
    return _ranked_counts(consolidated, "__archivo__")


def rows_per_sheet(consolidated: DataFrame) -> DataFrame:
    """Surviving rows per sheet name pooled across files (all CSVs share 'CSV'), ranked largest first."""
    return _ranked_counts(consolidated, "__hoja__")


def preview_rows(consolidated: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows of each batch in source order, nulls shown as ''.

    A row_number filter over a window is planned as a per-partition group limit before the
    shuffle, so at most ``n`` rows per batch and map task move.
    """
    order = Window.partitionBy("batch_id").orderBy("__archivo__", "sheet_ord", "row_ord")
    return (
        consolidated.withColumn("preview_ord", F.row_number().over(order))
        .where(F.col("preview_ord") <= n)
        .select(
            "batch_id", F.col("preview_ord").cast("int").alias("preview_ord"), "__archivo__", "__hoja__",
            F.transform("values", lambda v: F.coalesce(v, F.lit(""))).alias("values"),
        )
    )


def approx_distinct_rows(aligned: DataFrame, dedup_input_counts: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per batch: exact stacked row count and a sketch estimate of the rows dedup would keep.

    The estimate merges HyperLogLog sketches of the values arrays per batch; only sketches cross
    the network, not the rows.
    """
    # The hash skips nulls; a character that cleaned cells can't hold keeps their places.
    marked = F.transform("values", lambda value: F.coalesce(value, F.lit("\0")))
    est = aligned.groupBy("batch_id").agg(_sketched_distinct(F.xxhash64(marked), rsd).alias("distinct_approx"))
    return dedup_input_counts.join(est, "batch_id", "left").select(
        "batch_id", F.col("rows_before").alias("rows_in"),
        F.when(F.col("rows_before") == 0, F.lit(0.0)).otherwise(F.coalesce("distinct_approx", F.lit(0)).cast("double")).alias("distinct_approx"),
    )


# Values listed per column by column_top_values.
TOP_VALUES = 5


def column_top_values(consolidated: DataFrame, reference: DataFrame, k: int = TOP_VALUES) -> DataFrame:
    """The ``k`` most frequent non-null values of every consolidated column (ties by value).

    One aggregation by (batch, column, value) over the unpivoted table; each row also emits one
    marker cell at position -1 whose count is the batch's row count. The top-k is a row_number
    window that Spark plans as a partial group limit, so a column with many distinct values never
    moves whole, and the row count is read from the small top-k table.
    """
    cells = F.concat(F.array(F.lit("")), F.array(*[F.col(c) for c in LINEAGE_COLUMNS]), F.col("values"))
    unpivoted = consolidated.select("batch_id", F.posexplode(cells).alias("pos", "value")).select(
        "batch_id", (F.col("pos") - 1).alias("pos"), "value"
    )
    counts = unpivoted.where(F.col("value").isNotNull()).groupBy("batch_id", "pos", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("batch_id", "pos").orderBy(F.col("rows").desc(), F.col("value"))
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    batch_rows = F.max(F.when(F.col("pos") == -1, F.col("rows"))).over(Window.partitionBy("batch_id"))
    top = top.withColumn("batch_rows", batch_rows).where(F.col("pos") >= 0)
    return top.join(_profile_columns(reference), ["batch_id", "pos"]).select(
        "batch_id", "column", (F.col("pos") + 1).cast("int").alias("col_ord"), F.col("rank").cast("int").alias("rank"),
        "value", F.col("rows").cast("long").alias("rows"), (F.col("rows") / F.col("batch_rows")).alias("share"),
    )
