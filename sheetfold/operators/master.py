"""Master tables: the consolidated rows of all batches with the same columns, each row once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.session import DEFAULT_MAX_BROADCAST_ROWS, join_small

MASTER_COLUMNS = ("names", "batch_id", "__archivo__", "__hoja__", "sheet_ord", "row_ord", "values")


def master_layout(reference: DataFrame) -> DataFrame:
    """Per batch: ``table_id`` of its master table and where each of the table's columns sits in the batch.

    Batches share a table when their reference headers hold the same names in any order. ``table_id`` is a digest of
    the sorted names, so it stays the same from run to run and whatever batches there are.
    """
    names = F.sort_array(F.array_distinct("header"))
    positions = F.transform("names", lambda name: F.array_position("header", name).cast("int"))
    return (
        reference.select("batch_id", "header", names.alias("names"))
        .select("batch_id", "names", F.md5(F.to_json("names")).alias("table_id"), positions.alias("places"))
    )


def merge_batches(
    consolidated: DataFrame, reference: DataFrame, *, batches_bound: int, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Merge consolidated batches into one table per column set: ``table_id`` and the ``MASTER_COLUMNS``.

    ``consolidated`` has the rows of any batches, ``reference`` their headers; at most ``batches_bound`` of them.
    Values are put in the order of the sorted names. Of rows with equal values (nulls equal, lineage ignored) the
    earliest by batch, file, sheet and row stays. Merging a table's own rows again changes nothing.
    """
    layout = master_layout(reference)
    small = {"small_rows_bound": batches_bound, "max_broadcast_rows": max_broadcast_rows}
    placed = join_small(consolidated, layout.select("batch_id", "table_id", "places"), "batch_id", **small)
    values = F.transform("places", lambda place: F.col("values")[place - 1])
    source = F.struct("batch_id", "__archivo__", "sheet_ord", "row_ord", "__hoja__")
    # Copies collapse in the tasks that read them, before the shuffle.
    merged = placed.select("table_id", values.alias("values"), source.alias("source")).groupBy("table_id", "values").agg(F.min("source").alias("source"))
    named = join_small(merged.select("table_id", "source.*", "values"), layout.select("batch_id", "names"), "batch_id", **small)
    return named.select("table_id", *MASTER_COLUMNS)
