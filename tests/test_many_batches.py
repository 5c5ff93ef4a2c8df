"""Consolidations of many small batches: their files grow with the rows, not with the batches."""

import datetime
import glob

from sheetfold.operators.batches import StagedBatches
from sheetfold.plans import landing, staged
from sheetfold.plans.consolidation_job import ConsolidationJob
from sheetfold.streaming.jobs import LandingStream

MANY = 40
AT = datetime.datetime(2024, 1, 1)


def written_files(folder):
    return len(glob.glob(f"{folder}/**/waves/**/*.parquet", recursive=True))


def landing_files(spark):
    """One CSV file in each of many landing folders, with a repeated row; made up for the test."""
    rows = [(i, i, f"/{i}/a.csv", "a.csv", "csv", 12, AT, bytearray(b"a,b\n1,2\n1,2\n")) for i in range(1, MANY + 1)]
    return spark.createDataFrame(
        rows, "file_id long, batch_id long, path string, file_name string, ext string, size_bytes long, modified_at timestamp_ntz, content binary"
    )


def test_landing_folders_share_files(spark, tmp_path):
    landing_files(spark).coalesce(1).write.parquet(f"{tmp_path}/landing_files.parquet")
    rows = landing.consolidate_landing_files(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((r.batch_id, r["values"]) for r in rows) == [(i, ["1", "2"]) for i in range(1, MANY + 1)]
    assert 0 < written_files(tmp_path) < MANY


def staged_tables(spark):
    sheets = [(i, i, "a.csv", 0, "CSV", ["a", "b"], None, 9, AT) for i in range(1, MANY + 1)]
    rows = [(i, row, ["1", "2"]) for i in range(1, MANY + 1) for row in (1, 2)]
    return (
        spark.createDataFrame(
            sheets, "sheet_uid long, batch_id long, file_name string, sheet_ord int, sheet_name string, header array<string>, "
            "read_error string, size_bytes long, staged_at timestamp_ntz",
        ),
        spark.createDataFrame(rows, "sheet_uid long, row_ord long, cells array<string>"),
    )


def test_waves_grow_with_what_is_published(spark, tmp_path):
    job = ConsolidationJob(spark, StagedBatches(*staged_tables(spark)), str(tmp_path), batches_per_wave=4)
    assert job.run(stop_after_waves=1).published == [1, 2, 3, 4]
    assert job.run().published == list(range(5, MANY + 1))
    assert len(glob.glob(f"{tmp_path}/waves/*")) == 5
    assert sorted(r.batch_id for r in job.read("consolidated").collect()) == list(range(1, MANY + 1))
    assert job.run(rebuild={2, 30}).published == [2, 30]
    assert sorted(r.batch_id for r in job.read("ledger").collect()) == list(range(1, MANY + 1))


def test_ledgers_of_landing_folders_share_files(spark, tmp_path):
    landing_files(spark).coalesce(1).write.parquet(f"{tmp_path}/landing_files.parquet")
    rows = landing.landing_error_ledger(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((r.batch_id, r.kind, r.detail) for r in rows) == [(i, "duplicates_removed", "1") for i in range(1, MANY + 1)]
    assert 0 < written_files(tmp_path) < MANY


def test_staged_batches_share_files(spark, tmp_path):
    for name, table in zip(("staged_sheets", "staged_rows"), staged_tables(spark), strict=True):
        table.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = staged.consolidate_staged_batches(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((r.batch_id, r.row_ord) for r in rows) == [(i, 1) for i in range(1, MANY + 1)]
    assert 0 < written_files(tmp_path) < MANY


def test_folders_of_files_share_files(spark, tmp_path):
    for i in range(MANY):
        (tmp_path / "in" / str(i)).mkdir(parents=True)
        (tmp_path / "in" / str(i) / "a.csv").write_text("a,b\n1,2\n1,2\n")
    job = landing.consolidate_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out", batch_id=None, recursive=True)
    assert job.read("consolidated").count() == MANY
    assert 0 < written_files(tmp_path) < MANY


def test_streamed_folders_share_files(spark, tmp_path):
    files = landing_files(spark)
    files.coalesce(1).write.parquet(f"{tmp_path}/in")
    stream = LandingStream(spark, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    stream.start(spark.readStream.schema(files.schema).parquet(f"{tmp_path}/in")).awaitTermination()
    assert stream.read("consolidated").count() == MANY
    assert 0 < written_files(tmp_path) < MANY
