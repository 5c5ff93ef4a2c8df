"""Resumable staged-batch consolidation that writes the result, the ledger and the audit.

Layout under the output folder::

    waves/wave=<n>/consolidated/   consolidated rows of the wave's batches (Parquet)
    waves/wave=<n>/ledger/         their error ledger
    waves/wave=<n>/audit/          their per-file load audit
    waves/wave=<n>/batches/        the ids of the batches
    _staging/<run id>/             work of one run; hidden from readers by the leading '_'

Readers take each batch from the last wave that holds it. A batch is rebuilt only on request (when
more of its files arrived); the rebuild is published in a later wave, so earlier ones stay intact.

Batches are processed in waves; each wave is one distributed job over the wave's batches. A wave
writes into its own staging folder, which one atomic directory rename then moves into ``waves/``. A
stop at any point leaves finished batches untouched and no partial batch visible, and a restart
skips every published batch. Files and renames grow with the rows and the waves, not with the
number of batches. Dedup always sees whole batches, so the survivor is the earliest row of the whole
batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sheetfold.operators import consolidate as C
from sheetfold.operators import ledger as L
from sheetfold.operators import schema as S
from sheetfold.operators.batches import StagedBatches
from sheetfold.plans.files import HadoopFiles
from sheetfold.session import join_small

CONSOLIDATED_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("__archivo__", StringType()), StructField("__hoja__", StringType()),
    StructField("sheet_ord", IntegerType()), StructField("row_ord", LongType()), StructField("values", ArrayType(StringType())),
])
LEDGER_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("event_ord", LongType()), StructField("file_name", StringType()),
    StructField("sheet_name", StringType()), StructField("kind", StringType()), StructField("detail", StringType()),
])
AUDIT_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("file_name", StringType()), StructField("file_ord", LongType()),
    StructField("sheets_admitted", LongType()), StructField("blank_rows", LongType()), StructField("rows_kept", LongType()),
    StructField("running_rows", LongType()),
])
TABLES = {
    "consolidated": CONSOLIDATED_SCHEMA, "ledger": LEDGER_SCHEMA, "audit": AUDIT_SCHEMA,
    "batches": StructType([StructField("batch_id", LongType())]),
}


@dataclass
class RunReport:
    """Batches published by a run and batches found already published."""
    published: list[int]
    skipped: list[int]


class ConsolidationJob:
    """Consolidate staged batches into ``output_dir``; safe to stop and start again.

    With ``batches_per_wave`` the first wave has so many batches, and each later one as many as are published by
    then. A stop thus never loses more than half of the work, and the waves stay few however many batches there are.
    """

    def __init__(self, spark: SparkSession, batches: StagedBatches, output_dir: str, *, batches_per_wave: int | None = None):
        self.spark = spark
        self.batches = batches
        self.output_dir = output_dir.rstrip("/")
        self.batches_per_wave = batches_per_wave
        self.files = HadoopFiles(spark, self.output_dir)

    def published_batches(self) -> set[int]:
        waves = _published_waves(self.files, self.output_dir)
        return {r.batch_id for r in _read_waves(self.spark, self.output_dir, waves, "batches").select("batch_id").distinct().collect()} if waves else set()

    def _waves(self, pending: list[int], published: int) -> list[list[int]]:
        waves, start = [], 0
        while start < len(pending):
            size = max(self.batches_per_wave, published + start) if self.batches_per_wave else len(pending)
            waves.append(pending[start:start + size])
            start += len(waves[-1])
        return waves

    def run(self, stop_after_waves: int | None = None, rebuild: set[int] | None = None) -> RunReport:
        """Process every unpublished batch, and the published ones named in ``rebuild``.

        ``stop_after_waves`` ends the run early (used to rehearse restarts).
        """
        done = self.published_batches()
        rebuild = set(rebuild or ())
        all_ids = [r.batch_id for r in self.batches.sheets.select("batch_id").distinct().orderBy("batch_id").collect()]
        pending = [b for b in all_ids if b not in done or b in rebuild]
        waves = self._waves(pending, len(done))
        run_dir = f"{self.output_dir}/_staging/{uuid.uuid4().hex}"
        facts_dir = f"{run_dir}/facts"
        if pending:
            # Per-sheet facts need one scan of the row table; write them once so every wave reuses them.
            facts = self.batches.facts_if_built()
            if facts is None:
                facts = S.sheet_facts(self.batches.sheets, self.batches.histogram)
            if len(pending) < len(all_ids):
                ids = self.spark.createDataFrame([(b,) for b in pending], "batch_id long")
                facts = join_small(facts, ids, "batch_id", "left_semi", small_rows_bound=len(pending), max_broadcast_rows=self.batches.max_broadcast_rows)
            facts.write.parquet(facts_dir)
        published: list[int] = []
        for n, wave in enumerate(waves):
            if stop_after_waves is not None and n >= stop_after_waves:
                break
            self._run_wave(wave, f"{run_dir}/wave-{n}", facts_dir)
            published += wave
        if stop_after_waves is None or stop_after_waves >= len(waves):
            self.files.delete_own(run_dir)
        return RunReport(published=published, skipped=sorted(done - rebuild))

    def _run_wave(self, wave: list[int], wave_dir: str, facts_dir: str) -> None:
        b = self.batches
        # The facts hold pending batches only, and a wave takes the next of them in order.
        facts = self.spark.read.parquet(facts_dir).where(F.col("batch_id").between(wave[0], wave[-1]))
        reference = S.elect_reference(facts)
        gated = S.gate(facts, reference)
        admitted = gated.where(F.col("outcome") == "admitted")
        first, last, bound = admitted.agg(F.min("sheet_uid"), F.max("sheet_uid"), F.count("sheet_uid")).first()
        # The range is pushed into the Parquet scan, which skips row groups that hold only other sheets.
        rows = b.rows.where(F.col("sheet_uid").between(first, last))
        aligned = C.aligned_rows(rows, gated, sheets_bound=bound, read_markers=b.read_markers, tokens=b.clean_tokens,
                                 max_broadcast_rows=b.max_broadcast_rows)
        consolidated = C.with_lineage(C.survivors(aligned), gated, sheets_bound=bound, max_broadcast_rows=b.max_broadcast_rows)
        # A large batch spans many tasks, small ones share a file, and files hold rows in source order.
        consolidated.orderBy("batch_id", "__archivo__", "sheet_ord", "row_ord").write.parquet(f"{wave_dir}/consolidated")
        # An explicit schema also reads a wave that wrote no rows (an empty folder).
        written = self.spark.read.schema(CONSOLIDATED_SCHEMA).parquet(f"{wave_dir}/consolidated").select("batch_id")
        counts = C.duplicates_removed(C.stacked_counts(gated, reference), written)
        # The other tables are small and independent: write them as concurrent jobs.
        from concurrent.futures import ThreadPoolExecutor

        small = {"ledger": L.error_ledger(gated, counts), "audit": L.load_audit(gated), "batches": facts.select("batch_id").distinct()}
        with ThreadPoolExecutor(max_workers=len(small)) as pool:
            for job in [pool.submit(table.write.parquet, f"{wave_dir}/{name}") for name, table in small.items()]:
                job.result()
        self._publish(wave_dir)

    def _publish(self, wave_dir: str) -> None:
        root = f"{self.output_dir}/waves"
        self.files.mkdirs(root)
        target = f"{root}/wave={max(_published_waves(self.files, self.output_dir), default=0) + 1}"
        if self.files.exists(target) or not self.files.rename(wave_dir, target):
            raise OSError(f"could not publish {wave_dir} as {target}; the staged data is kept")

    def read(self, table: str) -> DataFrame:
        """One published table across all published batches (the latest of each)."""
        return read_published(self.spark, self.output_dir, table)


def _published_waves(files: HadoopFiles, output_dir: str) -> list[int]:
    names = files.children(f"{output_dir.rstrip('/')}/waves")
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith("wave="))


def _read_waves(spark: SparkSession, output_dir: str, waves: list[int], table: str) -> DataFrame:
    """One table of all waves, with the number of the ``wave``."""
    root = f"{output_dir.rstrip('/')}/waves"
    schema = StructType([*TABLES[table].fields, StructField("wave", IntegerType())])
    return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/wave={n}/{table}" for n in waves])


def read_published(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Table ``table`` (consolidated, ledger or audit) of a consolidation output folder, the latest of each batch."""
    schema = TABLES[table]
    waves = _published_waves(HadoopFiles(spark, output_dir), output_dir)
    if not waves:
        return spark.createDataFrame([], schema)
    rows = _read_waves(spark, output_dir, waves, table)
    if len(waves) > 1:
        batches = _read_waves(spark, output_dir, waves, "batches")
        latest = F.max("wave").over(Window.partitionBy("batch_id"))
        replaced = batches.withColumn("latest", latest).where("wave < latest").select("batch_id", "wave")
        if bound := replaced.count():
            rows = join_small(rows, replaced, ["batch_id", "wave"], "left_anti", small_rows_bound=bound)
    return rows.select(*schema.fieldNames())
