"""Streaming jobs over the model-call log, document uploads and landing files.

Every sink is a ``foreachBatch`` that overwrites ``<table>/epoch=<id>``: a micro-batch replayed
after a restart rewrites the same folder, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetfold.functions.labels import classify_model_error
from sheetfold.operators import documents as D
from sheetfold.plans.files import read_if_present
from sheetfold.session import spread
from sheetfold.streaming.staged_stream import ROCKSDB_PROVIDER


def _epoch_writer(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def _read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = read_if_present(spark, path)
    return spark.createDataFrame([], schema + ", epoch int") if found is None else found


class ModelErrorStream:
    """Running failure counts per (provider, error_class) over a stream of the call log.

    Redelivered call_ids are dropped by streaming deduplication, whose state keeps every seen
    call_id (in RocksDB), so a call delivered again at any time, also after a restart, counts once.
    """

    RESULT_SCHEMA = "provider string, error_class string, failures long, last_failure timestamp_ntz"

    def __init__(self, spark: SparkSession, output_dir: str, checkpoint_dir: str):
        self.spark, self.path, self.checkpoint = spark, f"{output_dir.rstrip('/')}/counts", checkpoint_dir

    def start(self, calls: DataFrame, available_now: bool = True) -> StreamingQuery:
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        failures = calls.dropDuplicates(["call_id"]).where(F.col("error_text").isNotNull())
        counts = failures.groupBy("provider", classify_model_error(F.col("provider"), F.col("error_text")).alias("error_class")).agg(
            F.count(F.lit(1)).alias("failures"), F.max("requested_at").alias("last_failure")
        )
        writer = counts.writeStream.outputMode("update").option("checkpointLocation", self.checkpoint).foreachBatch(_epoch_writer(self.path))
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def result(self) -> DataFrame:
        """The latest running count per key (update mode emits the new total of every changed key)."""
        updates = _read_epochs(self.spark, self.path, self.RESULT_SCHEMA)
        latest = updates.groupBy("provider", "error_class").agg(F.max(F.struct("epoch", "failures", "last_failure")).alias("u"))
        return latest.select("provider", "error_class", F.col("u.failures").alias("failures"), F.col("u.last_failure").alias("last_failure"))


class DocumentIngestStream:
    """Register uploads as they stream in; the upload with the smallest upload_ord of a name wins.

    Each micro-batch decodes only uploads that beat what is already registered for their name,
    and appends them; the documents view keeps the earliest per (collection, name).
    """

    def __init__(self, spark: SparkSession, output_dir: str, checkpoint_dir: str):
        self.spark, self.path, self.checkpoint = spark, f"{output_dir.rstrip('/')}/documents", checkpoint_dir

    def _known(self, epoch_id: int) -> DataFrame | None:
        """Names registered by earlier micro-batches; what a replayed one wrote before doesn't count."""
        docs = read_if_present(self.spark, self.path)
        if docs is None:
            return None
        return docs.where(F.col("epoch") < epoch_id).groupBy("collection", "name").agg(F.min("load_ord").alias("known_ord"))

    def start(self, uploads: DataFrame, available_now: bool = True) -> StreamingQuery:
        def register(batch: DataFrame, epoch_id: int) -> None:
            new = D.new_documents(batch)
            known = self._known(epoch_id)
            if known is not None:
                new = new.join(known, ["collection", "name"], "left").where(
                    F.col("known_ord").isNull() | (F.col("upload_ord") < F.col("known_ord"))
                ).drop("known_ord")
            D.documents_from(batch, new).write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")

        writer = uploads.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(register)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def result(self) -> DataFrame:
        try:
            docs = self.spark.read.parquet(self.path)
        except Exception:
            return self.spark.createDataFrame([], D.DOCUMENT_SCHEMA)
        return D.first_by_order(docs, ["collection", "name"], ["load_ord", "epoch"]).select(*D.DOCUMENT_COLUMNS)


class LandingStream:
    """Consolidate landing files as they arrive, folder by folder.

    Each micro-batch decodes its files (overwriting ``epoch=<id>`` folders, so a replay changes
    nothing), then consolidates every landing folder it touched from all of that folder's files
    decoded so far, and publishes it as a new version of the batch. A folder whose files arrive over
    several micro-batches is therefore rebuilt whole each time; readers see its latest version.
    """

    def __init__(self, spark: SparkSession, output_dir: str, checkpoint_dir: str):
        root = output_dir.rstrip("/")
        self.spark, self.checkpoint = spark, checkpoint_dir
        self.scan_path, self.files_path, self.sheets_path = f"{root}/decoded/scan", f"{root}/decoded/files", f"{root}/decoded/sheets"
        self.result_dir = f"{root}/result"

    def start(self, landing: DataFrame, available_now: bool = True) -> StreamingQuery:
        from sheetfold.sources import landing as L

        def process(batch: DataFrame, epoch_id: int) -> None:
            # Many files can arrive in one split; decoding them takes far longer than moving them.
            batch = spread(batch).persist()
            L.scan(batch).write.mode("overwrite").parquet(f"{self.scan_path}/epoch={epoch_id}")
            batch.select("file_id", "batch_id", "file_name", "size_bytes", "modified_at").write.mode("overwrite").parquet(
                f"{self.files_path}/epoch={epoch_id}"
            )
            touched = {r.batch_id for r in batch.select("batch_id").distinct().collect()}
            batch.unpersist()
            if touched:
                self._consolidate(touched, epoch_id)

        writer = landing.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(process)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def _consolidate(self, touched: set[int], epoch_id: int) -> None:
        from sheetfold.operators.batches import StagedBatches
        from sheetfold.plans.consolidation_job import ConsolidationJob
        from sheetfold.sources import landing as L

        files = self.spark.read.parquet(self.files_path)
        arrived = files.where(F.col("epoch") == epoch_id).select("batch_id").distinct()
        files = files.drop("epoch").join(arrived, "batch_id", "left_semi").dropDuplicates(["file_id"])
        scanned = self.spark.read.parquet(self.scan_path).drop("epoch").join(files.select("file_id"), "file_id", "left_semi")
        sheets, rows = L.staged_tables(scanned, files)
        path = f"{self.sheets_path}/epoch={epoch_id}"
        sheets.write.mode("overwrite").parquet(path)
        written = self.spark.read.parquet(path)
        L.check_unique_sheets(written)
        ConsolidationJob(self.spark, StagedBatches(written, rows), self.result_dir).run(rebuild=touched)

    def read(self, table: str) -> DataFrame:
        """A published table (consolidated, ledger or audit), the latest version of each folder."""
        from sheetfold.plans.consolidation_job import read_published

        return read_published(self.spark, self.result_dir, table)
