"""The writing consolidation job: published tables, restart after a stop, no repeats."""

import tempfile

from sheetfold.operators import schema as S
from sheetfold.operators import staged_sql as Q
from sheetfold.operators.batches import StagedBatches
from sheetfold.plans import staged
from sheetfold.plans.consolidation_job import ConsolidationJob
from tests.compare import assert_same, duck_rows, normalize

TABLES = ["staged_sheets", "staged_rows"]


def test_job_writes_result_ledger_and_audit(spark, sf001):
    out = tempfile.mkdtemp(prefix="consolidate-")
    job = ConsolidationJob(spark, StagedBatches.from_folder(spark, sf001), out)
    report = job.run()
    assert report.skipped == []
    for table, sql in [("consolidated", Q.CONSOLIDATED_ROWS_SQL), ("ledger", Q.ERROR_LEDGER_SQL), ("audit", Q.LOAD_AUDIT_SQL)]:
        columns, expected = duck_rows(sf001, sql, TABLES)
        assert_same(job.read(table), columns, expected)


def test_restart_after_stop_equals_uninterrupted_run(spark, odd):
    out = tempfile.mkdtemp(prefix="resume-")
    first = ConsolidationJob(spark, StagedBatches.from_folder(spark, odd), out, batches_per_wave=3)
    partial = first.run(stop_after_waves=2)
    assert 0 < len(partial.published) <= 6
    second = ConsolidationJob(spark, StagedBatches.from_folder(spark, odd), out, batches_per_wave=3)
    rest = second.run()
    assert set(rest.skipped) == set(partial.published)
    assert not set(rest.published) & set(partial.published)
    for table, sql in [("consolidated", Q.CONSOLIDATED_ROWS_SQL), ("ledger", Q.ERROR_LEDGER_SQL), ("audit", Q.LOAD_AUDIT_SQL)]:
        columns, expected = duck_rows(odd, sql, TABLES)
        assert_same(second.read(table), columns, expected)
    # A third start finds everything published and changes nothing.
    before = normalize([tuple(r) for r in second.read("ledger").collect()])
    third = ConsolidationJob(spark, StagedBatches.from_folder(spark, odd), out, batches_per_wave=3).run()
    assert third.published == []
    assert normalize([tuple(r) for r in second.read("ledger").collect()]) == before


def test_job_with_no_rows_writes_only_the_ledger(spark, odd, tmp_path):
    sheets = spark.read.parquet(f"{odd}/staged_sheets.parquet")
    rows = spark.createDataFrame([], "sheet_uid long, row_ord long, cells array<string>")
    job = ConsolidationJob(spark, StagedBatches(sheets, rows), str(tmp_path))
    job.run()
    assert job.read("consolidated").count() == 0
    kinds = {r.kind for r in job.read("ledger").collect()}
    # Without rows every CSV is a read failure and no workbook sheet holds data, so no batch has a
    # reference and the ledger holds only read errors (here all at file level).
    assert kinds == {"file_read_error"}
    assert job.read("audit").count() == 0


def test_a_restart_reuses_the_facts_of_the_stopped_run(spark, odd, monkeypatch):
    built = []
    monkeypatch.setattr(staged, "_CACHE", {})
    monkeypatch.setattr(S, "sheet_facts", lambda *args, real=S.sheet_facts: built.append(1) or real(*args))
    resumed = staged.resume_consolidation_after_stop(spark, odd, batches_per_wave=2)
    assert len(built) == 1
    expected = StagedBatches.from_folder(spark, odd).consolidated
    assert resumed.count() == expected.count() and resumed.exceptAll(expected).isEmpty()
