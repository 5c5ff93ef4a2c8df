"""Jobs over staged batches (tables ``staged_sheets`` and ``staged_rows`` in a folder).

Each function takes (spark, folder) and returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetfold.operators import consolidate as C
from sheetfold.operators import diagnostics as D
from sheetfold.operators import ledger as L
from sheetfold.operators import master as M
from sheetfold.operators import profile as P
from sheetfold.operators import schema as S
from sheetfold.operators.batches import StagedBatches
from sheetfold.plans.consolidation_job import ConsolidationJob
from sheetfold.plans.files import HadoopFiles
from sheetfold.session import new_run_dir
from sheetfold.sources.tables import read_staged


# Per-session cache of consolidations, keyed by the folder and a snapshot of its input files.
_CACHE: dict[tuple, StagedBatches] = {}


def folder_batches(spark: SparkSession, folder: str) -> StagedBatches:
    """The consolidation of ``folder``, reused by later reports while its input files are unchanged.

    Reports share the checkpointed per-sheet facts (one scan of the row table) instead of each
    scanning it again. The key holds every input file's path, size and modification time, so new
    or rewritten input always builds a fresh consolidation.
    """
    files = HadoopFiles(spark, folder)
    base = folder.rstrip("/")
    key = (
        spark.sparkContext.applicationId, base,
        files.signature(f"{base}/staged_sheets.parquet"), files.signature(f"{base}/staged_rows.parquet"),
    )
    if key not in _CACHE:
        _CACHE.clear()
        _CACHE[key] = StagedBatches.from_folder(spark, folder)
    return _CACHE[key]


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Column names of every staged header and whether the header is usable."""
    sheets, _ = read_staged(spark, folder)
    return S.normalize_headers(sheets)


def parse_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with read-time null markers turned into nulls."""
    _, rows = read_staged(spark, folder)
    return C.parse_nulls(rows)


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows trimmed and with placeholder tokens turned into nulls."""
    _, rows = read_staged(spark, folder)
    return C.clean_text(C.parse_nulls(rows))


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: rows, rows that are blank after cleaning, and rows kept."""
    return C.drop_blank_rows(folder_batches(spark, folder).facts)


def skip_empty_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook sheets silently skipped for holding no data or fewer than two columns."""
    return S.skip_empty_sheets(folder_batches(spark, folder).facts)


def elect_reference_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the reference header: the first eligible sheet's names."""
    return folder_batches(spark, folder).reference


def schema_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet's outcome: admitted, mismatch, skipped, invalid header, read error or no reference."""
    return folder_batches(spark, folder).gate_outcomes()


def align_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For every admitted sheet, where each reference column sits in its header."""
    return folder_batches(spark, folder).alignment()


def compare_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable header against its batch reference as sets: missing and extra names."""
    return folder_batches(spark, folder).compared


def mismatch_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger text of every sheet whose columns differ from the reference."""
    return S.mismatch_details(folder_batches(spark, folder).compared)


def union_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, non-blank rows of all admitted sheets with lineage, before dedup."""
    return folder_batches(spark, folder).union


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated table: per batch, the earliest copy of each cleaned row."""
    return folder_batches(spark, folder).consolidated


def duplicates_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: rows before dedup, rows after, and rows removed."""
    return folder_batches(spark, folder).dedup_counts


def validate_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet against the first readable sheet of its own file (pre-run check)."""
    return folder_batches(spark, folder).validated.select("batch_id", "file_name", "sheet_ord", "sheet_name", "status")


def validate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable file's own schema against the batch reference."""
    return folder_batches(spark, folder).validated_files


def header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct column-name sets across all staged sheets, to spot schema drift."""
    sheets, _ = read_staged(spark, folder)
    return S.header_variants(sheets)


def error_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejection and removal of the consolidation, numbered in processing order."""
    b = folder_batches(spark, folder)
    return L.error_ledger(b.gated, b.dedup_counts)


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that opened but gave no admitted sheet."""
    return L.rejected_files(folder_batches(spark, folder).gated)


def filter_errors(spark: SparkSession, folder: str, kind: str = "schema_mismatch") -> DataFrame:
    """Ledger rows of one kind with the detail cut to 300 characters."""
    return L.filter_errors(error_ledger(spark, folder), kind)


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: ledger kinds, event count and whether a file failed to read."""
    return L.error_summary(error_ledger(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: admitted sheets, blank rows, kept rows and the running total."""
    return L.load_audit(folder_batches(spark, folder).gated)


def duplicates_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: its stacked rows, rows kept by dedup and the share dropped."""
    b = folder_batches(spark, folder)
    return L.duplicates_by_file(b.gated, b.consolidated)


def compatibility_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: files compatible with the reference header and the rest."""
    b = folder_batches(spark, folder)
    return L.compatibility_summary(b.sheets, b.validated_files)


def batch_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per batch: files, sheets, admitted sheets, row flow and error count."""
    b = folder_batches(spark, folder)
    return L.batch_overview(b.gated, b.dedup_counts, L.error_ledger(b.gated, None))


def null_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Mostly empty columns of each file's first good sheet, before cleaning."""
    b = folder_batches(spark, folder)
    return D.null_warnings(b.validated, b.facts, S.column_presence(b.summary)).drop("pos")


def file_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-run verdict of every staged file: good and bad sheets, schema, warnings, rows."""
    b = folder_batches(spark, folder)
    warnings = D.null_warnings(b.validated, b.facts, S.column_presence(b.summary))
    return D.file_diagnostics(b.facts, b.validated, warnings)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and column: nulls, null share, exact distinct values and a status."""
    b = folder_batches(spark, folder)
    return P.column_profile(b.consolidated, b.reference)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """column_profile with sketch-based distinct counts."""
    b = folder_batches(spark, folder)
    return P.approx_column_profile(b.consolidated, b.reference)


def table_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch over the stacked rows: rows, columns, null cells and repeated rows."""
    b = folder_batches(spark, folder)
    return P.table_metrics(b.union, b.reference)


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving rows per source file, largest first."""
    return P.rows_per_file(folder_batches(spark, folder).consolidated)


def rows_per_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving rows per sheet name pooled across files, largest first."""
    return P.rows_per_sheet(folder_batches(spark, folder).consolidated)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 consolidated rows of every batch in source order, nulls blank."""
    return P.preview_rows(folder_batches(spark, folder).consolidated)


def approx_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: stacked rows and a sketch estimate of the rows dedup keeps."""
    b = folder_batches(spark, folder)
    return P.approx_distinct_rows(b.aligned, b.stacked_counts)


def consolidate_staged_batches(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Run the resumable consolidation into ``output_dir`` (a fresh folder under the shared work
    folder by default), writing the result, ledger and audit, and return the written result."""
    job = ConsolidationJob(spark, folder_batches(spark, folder), output_dir or new_run_dir(spark, "consolidate_staged_batches"))
    job.run()
    return job.read("consolidated")


def resume_consolidation_after_stop(
    spark: SparkSession, folder: str, output_dir: str | None = None, batches_per_wave: int = 4
) -> DataFrame:
    """Consolidate with a stop after the first wave of batches, then restart to completion.

    The restart finds the published batches and skips them; the final table equals one
    uninterrupted run.
    """
    out = output_dir or new_run_dir(spark, "resume_consolidation_after_stop")
    # Both runs need the per-sheet facts; built here, they take one scan of the row table instead of one for each run.
    folder_batches(spark, folder).facts
    ConsolidationJob(spark, folder_batches(spark, folder), out, batches_per_wave=batches_per_wave).run(stop_after_waves=1)
    job = ConsolidationJob(spark, folder_batches(spark, folder), out, batches_per_wave=batches_per_wave)
    job.run()
    return job.read("consolidated")


def export_consolidated_csv(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write each batch's consolidated table as a UTF-8 CSV with byte order mark, lineage first, in source order."""
    from sheetfold.sinks.csv import export_consolidated_csv as export

    b = folder_batches(spark, folder)
    return export(b.consolidated, b.reference, output_dir or new_run_dir(spark, "export_consolidated_csv"))


def export_consolidated_xlsx(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write each batch's consolidated table as workbooks of at most 1,048,575 data rows per sheet."""
    from sheetfold.sinks.xlsx import export_consolidated_xlsx as export

    b = folder_batches(spark, folder)
    return export(b.consolidated, b.reference, output_dir or new_run_dir(spark, "export_consolidated_xlsx"))


def write_error_report(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write each batch's whole ledger as a CSV report; batches without ledger rows get no file."""
    from sheetfold.sinks.csv import write_error_report as write

    return write(error_ledger(spark, folder), output_dir or new_run_dir(spark, "write_error_report"))


def consolidate(batches: StagedBatches, *, dedup: bool = True, lineage: bool = True) -> DataFrame:
    """The consolidated table with the two switches of the whole pipeline.

    ``dedup=False`` keeps every stacked row (the union of the admitted sheets); ``lineage=False``
    drops the file and sheet name columns (the sheet order and row order stay, for ordering).
    Dedup never looks at lineage, so switching lineage off does not change which rows survive.
    """
    table = batches.consolidated if dedup else batches.union
    return table if lineage else table.drop("__archivo__", "__hoja__")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated values group per batch: copies, files involved and the surviving row."""
    return folder_batches(spark, folder).duplicate_groups()


def column_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent values of every consolidated column per batch, with counts and shares."""
    b = folder_batches(spark, folder)
    return P.column_top_values(b.consolidated, b.reference)


def merge_consolidated_batches(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write one master table per column set, ``table_id=...`` in ``output_dir``, and return their rows."""
    b = folder_batches(spark, folder)
    merged = M.merge_batches(b.consolidated, b.reference, batches_bound=b.sheets_bound, max_broadcast_rows=b.max_broadcast_rows)
    out = output_dir or new_run_dir(spark, "merge_consolidated_batches")
    merged.hint("rebalance", "table_id").write.partitionBy("table_id").parquet(out)
    return spark.read.schema(merged.schema).parquet(out).select(*M.MASTER_COLUMNS)
