"""Streaming jobs: results after the whole input equal the batch jobs, across restarts and redeliveries."""

import os
import tempfile

import pyarrow.parquet as pq

from sheetfold.operators import staged_sql as Q
from sheetfold.streaming.sources import table_stream_with_schema
from sheetfold.streaming.staged_stream import StagedRowStream
from tests.compare import assert_same, duck_rows


def _split(table_path: str, parts: int, folder: str, name: str, seed: int = 7) -> list[str]:
    """Write the table's rows in a shuffled order as ``parts`` files; returns their paths."""
    t = pq.read_table(table_path)
    import numpy as np

    order = np.random.default_rng(seed).permutation(t.num_rows)
    t = t.take(order)
    paths = []
    step = -(-t.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_staged_stream_with_restart_and_redelivery_equals_batch(spark, odd):
    src = tempfile.mkdtemp(prefix="rows-all-")
    paths = _split(os.path.join(odd, "staged_rows.parquet"), 6, src, "staged_rows")
    landing = tempfile.mkdtemp(prefix="rows-landing-")
    out, ckpt = tempfile.mkdtemp(prefix="stream-out-"), tempfile.mkdtemp(prefix="stream-ckpt-")
    sheets = spark.read.parquet(os.path.join(odd, "staged_sheets.parquet"))
    schema = spark.read.parquet(os.path.join(odd, "staged_rows.parquet")).schema
    job = StagedRowStream(spark, sheets, out, ckpt)

    def run():
        q = job.start(table_stream_with_schema(spark, landing, "staged_rows*.parquet", schema, max_files_per_trigger=1))
        q.awaitTermination()

    for p in paths[:3]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    run()
    # Restart from the checkpoint with the remaining files plus a redelivered copy of one file.
    for p in paths[3:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    os.link(paths[0], os.path.join(landing, "staged_rows-again.parquet"))
    run()
    columns, expected = duck_rows(odd, Q.CONSOLIDATED_ROWS_SQL, ["staged_sheets", "staged_rows"])
    assert_same(job.result(spark.read.parquet(src)), columns, expected)


def _stream_in_two_runs(spark, table_path, name, make_job, parts=4):
    src = tempfile.mkdtemp(prefix=f"{name}-all-")
    paths = _split(table_path, parts, src, name)
    landing = tempfile.mkdtemp(prefix=f"{name}-landing-")
    schema = spark.read.parquet(table_path).schema
    job = make_job()
    for batch in (paths[: parts // 2], paths[parts // 2:] + [paths[0]]):
        for p in batch:
            target = os.path.join(landing, os.path.basename(p))
            os.link(p, target if not os.path.exists(target) else target.replace(".parquet", "-again.parquet"))
        job.start(table_stream_with_schema(spark, landing, f"{name}*.parquet", schema, max_files_per_trigger=1)).awaitTermination()
    return job


def test_model_error_stream_counts_each_call_once(spark, odd):
    from sheetfold.operators import documents_sql as DQ
    from sheetfold.streaming.jobs import ModelErrorStream

    out, ckpt = tempfile.mkdtemp(prefix="errors-out-"), tempfile.mkdtemp(prefix="errors-ckpt-")
    job = _stream_in_two_runs(spark, os.path.join(odd, "model_calls.parquet"), "model_calls", lambda: ModelErrorStream(spark, out, ckpt))
    columns, expected = duck_rows(odd, DQ.MODEL_FAILURE_COUNTS_SQL, ["model_calls"])
    assert_same(job.result(), columns, expected)


def test_document_stream_equals_batch_registration(spark, odd):
    from sheetfold.plans import documents as J
    from sheetfold.streaming.jobs import DocumentIngestStream

    out, ckpt = tempfile.mkdtemp(prefix="docs-out-"), tempfile.mkdtemp(prefix="docs-ckpt-")
    job = _stream_in_two_runs(spark, os.path.join(odd, "doc_uploads.parquet"), "doc_uploads", lambda: DocumentIngestStream(spark, out, ckpt))
    expected = [tuple(r) for r in J.documents(spark, odd).collect()]
    assert_same(job.result(), list(J.documents(spark, odd).columns), expected)


def test_landing_stream_rebuilds_folders_whose_files_arrive_late(spark, sf001, tmp_path):
    """Files of each landing folder arrive over several micro-batches; the result equals the batch job."""
    from sheetfold.plans import landing
    from sheetfold.plans.consolidation_job import read_published
    from sheetfold.streaming.jobs import LandingStream

    src = tempfile.mkdtemp(prefix="landing-all-")
    _split(os.path.join(sf001, "landing_files.parquet"), 5, src, "landing_files")
    schema = spark.read.parquet(os.path.join(sf001, "landing_files.parquet")).schema
    job = LandingStream(spark, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    job.start(table_stream_with_schema(spark, src, "landing_files*.parquet", schema, max_files_per_trigger=1)).awaitTermination()
    expected = [tuple(r) for r in landing.consolidate_landing_files(spark, sf001, str(tmp_path / "batch")).collect()]
    assert_same(job.read("consolidated"), ["batch_id", "__archivo__", "__hoja__", "sheet_ord", "row_ord", "values"], expected)
    ledger = sorted((r.batch_id, r.file_name, r.kind, r.detail) for r in job.read("ledger").collect())
    batch_ledger = sorted((r.batch_id, r.file_name, r.kind, r.detail) for r in read_published(spark, str(tmp_path / "batch" / "result"), "ledger").collect())
    assert ledger == batch_ledger


def test_files_that_arrive_in_one_split_are_decoded_by_many_tasks(spark, sf0001, tmp_path, monkeypatch):
    from sheetfold.sources import landing as L
    from sheetfold.streaming.jobs import LandingStream

    tasks = []
    scan = L.scan
    monkeypatch.setattr(L, "scan", lambda files: tasks.append(files.rdd.getNumPartitions()) or scan(files))
    schema = spark.read.parquet(os.path.join(sf0001, "landing_files.parquet")).schema
    job = LandingStream(spark, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    job.start(table_stream_with_schema(spark, sf0001, "landing_files*.parquet", schema)).awaitTermination()
    assert tasks == [min(spark.sparkContext.defaultParallelism, 64)]
    assert job.read("consolidated").count() > 0
