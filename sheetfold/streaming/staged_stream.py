"""Consolidate staged rows that arrive as a stream, keeping per batch the earliest copy of each row.

State is keyed by (batch_id, name set of the sheet, cleaned values in name-set order) and holds
the earliest source position, so it does not depend on which sheet becomes the batch's
reference: a row that arrives late, or a sheet that only later gets data and changes the
election, is still handled exactly. Each micro-batch's updated keys are written to
``updates/epoch=<id>`` with overwrite, so a replayed epoch after a restart changes nothing.
The result view keeps, per key, the minimum position and applies the reference order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetfold.functions.headers import header_is_valid, name_set, normalize_header
from sheetfold.functions.text import CLEAN_NULL_TOKENS, READ_NULL_MARKERS, clean_cells
from sheetfold.operators import consolidate as C
from sheetfold.operators.batches import StagedBatches
from sheetfold.operators.schema import CSV_SHEET_NAME
from sheetfold.session import DEFAULT_MAX_BROADCAST_ROWS, join_small

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_sheets(sheets: DataFrame) -> DataFrame:
    """Static per-sheet facts the stream needs: batch, position in batch order, name set, cell order."""
    order = F.row_number().over(Window.partitionBy("batch_id").orderBy("file_name", "sheet_ord", "sheet_uid"))
    s = sheets.where(F.col("header").isNotNull() & F.col("read_error").isNull()).select(
        "sheet_uid", "batch_id", "file_name", "sheet_ord", "sheet_name", normalize_header(F.col("header")).alias("names"),
    )
    s = s.where(header_is_valid(F.col("names")) & ~((F.col("sheet_name") == CSV_SHEET_NAME) & (F.size("names") < 2)))
    s = s.withColumn("name_set", name_set(F.col("names")))
    s = s.withColumn("perm", F.transform("name_set", lambda n: (F.array_position(F.col("names"), n) - 1).cast("int")))
    ordered = sheets.select("sheet_uid", order.cast("long").alias("sheet_seq"))
    return s.join(ordered, "sheet_uid")


class StagedRowStream:
    """Runs the streaming consolidation into ``output_dir`` with its checkpoint in ``checkpoint_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        sheets: DataFrame,
        output_dir: str,
        checkpoint_dir: str,
        read_markers: tuple[str, ...] = READ_NULL_MARKERS,
        clean_tokens: tuple[str, ...] = CLEAN_NULL_TOKENS,
        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    ):
        self.max_broadcast_rows = max_broadcast_rows
        self.spark = spark
        self.sheets = sheets
        self.output_dir = output_dir.rstrip("/")
        self.checkpoint_dir = checkpoint_dir
        self.read_markers = read_markers
        self.clean_tokens = clean_tokens

    def start(self, rows: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the query over the ``rows`` stream (sheet_uid, row_ord, cells)."""
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        info = stream_sheets(self.sheets).select("sheet_uid", "batch_id", "sheet_seq", "name_set", "perm")
        gathered = F.transform("perm", lambda p: F.try_element_at(F.col("cells"), p + 1))
        values = clean_cells(gathered, self.read_markers, self.clean_tokens)
        # The sheet table bounds the static side; it is broadcast only when that bound is small.
        keyed = (
            join_small(rows, info, "sheet_uid", small_rows_bound=self.sheets.count(), max_broadcast_rows=self.max_broadcast_rows)
            .select("batch_id", "name_set", values.alias("values"), C.source_position(F.col("sheet_seq"), F.col("row_ord")).alias("pos"))
            .where(F.exists("values", lambda v: v.isNotNull()))
        )
        earliest = keyed.groupBy("batch_id", "name_set", "values").agg(F.min("pos").alias("pos"))
        updates = f"{self.output_dir}/updates"

        def write_updates(batch: DataFrame, epoch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{updates}/epoch={epoch_id}")

        writer = earliest.writeStream.outputMode("update").option("checkpointLocation", self.checkpoint_dir).foreachBatch(write_updates)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def result(self, rows_table: DataFrame | None = None, reference: DataFrame | None = None) -> DataFrame:
        """The consolidated table after the stream has read ``rows_table`` (same columns as the batch job).

        The reference headers depend on which sheets hold data, so they are elected over the rows
        read; pass ``reference`` (batch_id, header) when they are already known for those rows.
        """
        if reference is None:
            batches = StagedBatches(self.sheets, rows_table, read_markers=self.read_markers, clean_tokens=self.clean_tokens)
            reference = batches.reference
        reference = reference.select("batch_id", "header", name_set(F.col("header")).alias("name_set"))
        try:
            updates = self.spark.read.parquet(f"{self.output_dir}/updates")
        except Exception:
            return self.spark.createDataFrame([], "batch_id long, __archivo__ string, __hoja__ string, sheet_ord int, row_ord long, values array<string>")
        kept = updates.groupBy("batch_id", "name_set", "values").agg(F.min("pos").alias("pos")).join(reference, ["batch_id", "name_set"])
        in_reference_order = F.transform("header", lambda n: F.element_at(F.col("values"), F.array_position(F.col("name_set"), n).cast("int")))
        sheet_seq, row_ord = C.decode_position("pos")
        survivors = kept.select("batch_id", sheet_seq.alias("sheet_seq"), row_ord.alias("row_ord"), in_reference_order.alias("values"))
        lineage = stream_sheets(self.sheets).select(
            "batch_id", "sheet_seq", F.col("file_name").alias("__archivo__"), F.col("sheet_name").alias("__hoja__"), "sheet_ord"
        )
        return survivors.join(lineage, ["batch_id", "sheet_seq"]).select(*C.OUTPUT_COLUMNS)
