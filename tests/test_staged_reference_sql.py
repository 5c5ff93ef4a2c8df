"""Staged consolidation steps against reference SQL run in DuckDB over the same tables."""

import pytest

from sheetfold.operators import staged_sql as Q
from sheetfold.plans import staged as J
from tests.compare import assert_same, duck_rows

TABLES = ["staged_sheets", "staged_rows"]

CASES = [
    (J.normalize_headers, Q.NORMALIZED_HEADERS_SQL),
    (J.parse_nulls, Q.READ_NULL_PARSED_CELLS_SQL),
    (J.clean_text, Q.CLEANED_CELLS_SQL),
    (J.drop_blank_rows, Q.BLANK_ROWS_PER_SHEET_SQL),
    (J.skip_empty_sheets, Q.SKIPPED_SHEETS_SQL),
    (J.elect_reference_schema, Q.REFERENCE_HEADERS_SQL),
    (J.schema_gate, Q.GATE_OUTCOMES_SQL),
    (J.align_columns, Q.ALIGNMENT_POSITIONS_SQL),
    (J.compare_schemas, Q.SCHEMA_COMPARISON_SQL),
    (J.mismatch_detail, Q.MISMATCH_DETAIL_SQL),
    (J.union_sheets, Q.STACKED_ROWS_SQL),
    (J.dedup_keep_first, Q.CONSOLIDATED_ROWS_SQL),
    (J.duplicates_removed, Q.DUPLICATES_REMOVED_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    columns, expected = duck_rows(folder, sql, TABLES)
    assert_same(job(spark, folder), columns, expected)


MORE_CASES = [
    (J.error_ledger, Q.ERROR_LEDGER_SQL),
    (J.rejected_files, Q.REJECTED_FILES_SQL),
    (J.filter_errors, Q.SCHEMA_MISMATCH_EVENTS_SQL),
    (J.error_summary, Q.ERROR_SUMMARY_SQL),
    (J.load_audit, Q.LOAD_AUDIT_SQL),
    (J.duplicates_by_file, Q.DUPLICATES_BY_FILE_SQL),
    (J.validate_sheets, Q.VALIDATED_SHEETS_SQL),
    (J.validate_files, Q.VALIDATED_FILES_SQL),
    (J.compatibility_summary, Q.COMPATIBILITY_SUMMARY_SQL),
    (J.batch_overview, Q.BATCH_OVERVIEW_SQL),
    (J.null_warnings, Q.NULL_WARNINGS_SQL),
    (J.header_variants, Q.HEADER_VARIANTS_SQL),
    (J.column_profile, Q.COLUMN_PROFILE_SQL),
    (J.table_metrics, Q.TABLE_METRICS_SQL),
    (J.rows_per_file, Q.ROWS_PER_FILE_SQL),
    (J.rows_per_sheet, Q.ROWS_PER_SHEET_SQL),
    (J.preview_rows, Q.PREVIEW_ROWS_SQL),
    (J.duplicate_groups, Q.DUPLICATE_GROUPS_SQL),
    (J.column_top_values, Q.COLUMN_TOP_VALUES_SQL),
    (J.merge_consolidated_batches, Q.MASTER_ROWS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_reports_match_reference_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    columns, expected = duck_rows(folder, sql, TABLES)
    assert_same(job(spark, folder), columns, expected)


def test_duplicate_groups_account_for_every_removed_row(spark, odd):
    from pyspark.sql import functions as F

    removed = {r.batch_id: r.removed for r in J.duplicates_removed(spark, odd).collect()}
    extra = {r.batch_id: r.n for r in J.duplicate_groups(spark, odd).groupBy("batch_id").agg(F.sum(F.col("copies") - 1).alias("n")).collect()}
    assert {b: n for b, n in removed.items() if n} == extra


def test_shuffle_join_path_gives_the_same_result(spark, odd):
    """With broadcasting disabled the joins shuffle (adaptive execution splits hot sheets); same rows."""
    from sheetfold.operators.batches import StagedBatches

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = StagedBatches.from_folder(spark, odd, max_broadcast_rows=0)
        plan = b.consolidated._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        columns, expected = duck_rows(odd, Q.CONSOLIDATED_ROWS_SQL, TABLES)
        assert_same(b.consolidated, columns, expected)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_approximations_stay_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = {(r.batch_id, r.column): r for r in J.column_profile(spark, folder).collect()}
    approx = {(r.batch_id, r.column): r for r in J.approx_column_profile(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert (a.nulls, a.null_pct, a.status) == (e.nulls, e.null_pct, e.status)
        assert (a.distinct_approx == 0) if e.distinct == 0 else abs(a.distinct_approx - e.distinct) <= 0.05 * e.distinct
    after = {r.batch_id: r for r in J.duplicates_removed(spark, folder).collect()}
    for r in J.approx_distinct_rows(spark, folder).collect():
        assert r.rows_in == after[r.batch_id].rows_before
        target = after[r.batch_id].rows_after
        assert (r.distinct_approx == 0) if r.rows_in == 0 else abs(r.distinct_approx - target) <= 0.05 * target
