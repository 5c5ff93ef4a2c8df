"""Jobs over raw landing files (table ``landing_files``: one row per delivered file with its bytes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions.labels import size_label as size_label_expr
from sheetfold.operators import diagnostics as D
from sheetfold.operators import schema as S
from sheetfold.operators.batches import StagedBatches
from sheetfold.plans.consolidation_job import ConsolidationJob
from sheetfold.session import new_run_dir, spread
from sheetfold.sources import landing as L
from sheetfold.sources.tables import read_table


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "landing_files"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Spreadsheet and CSV files of every landing folder in processing order."""
    return L.list_files(_landing(spark, folder))


def size_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing file's size as a KB or MB label."""
    files = _landing(spark, folder).select("file_id", "size_bytes").distinct()
    return files.select("file_id", size_label_expr(F.col("size_bytes")).alias("label"))


def input_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing folder: files by kind and total size before a run."""
    return L.input_summary(L.list_files(_landing(spark, folder)))


def detect_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Charset guess of every listed CSV file from its first 20,000 bytes."""
    return L.csv_dialects(_landing(spark, folder)).select("file_id", "encoding", "confidence")


def detect_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """Delimiter of every listed CSV file and the four candidate counts."""
    return L.csv_dialects(_landing(spark, folder)).select("file_id", "delimiter", "n_comma", "n_semicolon", "n_tab", "n_pipe")


def _scan_distinct(spark: SparkSession, folder: str, exts: tuple[str, ...]) -> DataFrame:
    return L.scan(_landing(spark, folder), exts).dropDuplicates(["file_id", "sheet_ord", "row_ord"])


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed CSV file as raw string rows under its header, or its read error."""
    return _scan_distinct(spark, folder, L.CSV_EXTENSIONS)


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet row of every listed workbook, or the file's or sheet's error."""
    return _scan_distinct(spark, folder, ("xlsx", "xlsm"))


def scan_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed landing file decoded by the CSV or workbook reader, stacked."""
    return _scan_distinct(spark, folder, L.SPREADSHEET_EXTENSIONS + L.CSV_EXTENSIONS)


def staged_from_landing(spark: SparkSession, folder: str, run_dir: str, landing: DataFrame | None = None) -> StagedBatches:
    """Decode every listed file once into ``{run_dir}/scan`` and view it as staged batches.

    ``landing`` replaces the folder's landing_files table, for example files read from a
    directory with ``sheetfold.sources.folders.read_landing_folder``.
    """
    landing = landing if landing is not None else _landing(spark, folder)
    L.scan(landing).write.parquet(f"{run_dir}/scan")
    sheets, rows = L.staged_tables(spark.read.parquet(f"{run_dir}/scan"), landing)
    sheets.write.parquet(f"{run_dir}/staged_sheets")
    written = spark.read.parquet(f"{run_dir}/staged_sheets")
    L.check_unique_sheets(written)
    return StagedBatches(written, rows)


def consolidate_landing_files(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Consolidate each landing folder into one clean, deduplicated table with lineage, ledger and audit."""
    out = output_dir or new_run_dir(spark, "consolidate_landing_files")
    batches = staged_from_landing(spark, folder, f"{out}/_decoded")
    job = ConsolidationJob(spark, batches, f"{out}/result")
    job.run()
    return job.read("consolidated")


def diagnose_landing_files(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Pre-run diagnosis of every landing file: decoded, good and bad sheets, schema, warnings, rows."""
    out = output_dir or new_run_dir(spark, "diagnose_landing_files")
    b = staged_from_landing(spark, folder, out)
    warnings = D.null_warnings(b.validated, b.facts, S.column_presence(b.summary))
    return D.file_diagnostics(b.facts, b.validated, warnings)


def consolidate_folder(
    spark: SparkSession, files_dir: str, output_dir: str, batch_id: int | None = 1, recursive: bool = False
) -> ConsolidationJob:
    """Consolidate a directory of delivered CSV and Excel files; returns the finished job.

    With ``batch_id`` the whole directory is one batch; with None (and ``recursive``) every
    sub-folder is its own batch.

    CSV files are read by Spark's CSV reader grouped by dialect where it reproduces them exactly,
    the rest per file; lock files and other extensions are ignored. Read the result, ledger and
    audit with ``job.read(...)``.
    """
    from sheetfold.sources.folders import scan_folder

    inside = output_dir.rstrip("/") + "/"
    if inside.startswith(files_dir.rstrip("/") + "/"):
        # Outputs inside the input folder would be read back as deliveries by the next run.
        raise ValueError("output_dir must not be inside files_dir")
    scanned, meta = scan_folder(spark, files_dir, f"{output_dir}/_decoded", batch_id, recursive)
    sheets, rows = L.staged_tables(scanned, meta)
    sheets.write.parquet(f"{output_dir}/_decoded/staged_sheets")
    written = spark.read.parquet(f"{output_dir}/_decoded/staged_sheets")
    L.check_unique_sheets(written)
    job = ConsolidationJob(spark, StagedBatches(written, spread(rows)), f"{output_dir}/result")
    job.run()
    return job


def landing_error_ledger(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The error ledger of consolidating every landing folder: rejected files and sheets, read errors, duplicates."""
    out = output_dir or new_run_dir(spark, "landing_error_ledger")
    batches = staged_from_landing(spark, folder, f"{out}/_decoded")
    job = ConsolidationJob(spark, batches, f"{out}/result")
    job.run()
    return job.read("ledger")
