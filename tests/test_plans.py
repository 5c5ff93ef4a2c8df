"""Physical-plan properties: cleaning, dedup and profiles stay in the JVM, dedup is a hash aggregate."""

import pytest

from sheetfold.plans import staged as J

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [J.dedup_keep_first, J.union_sheets, J.column_profile, J.table_metrics, J.error_ledger, J.preview_rows])
def test_no_python_in_staged_reports(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_dedup_is_a_hash_aggregate_with_map_side_combine(spark, sf001):
    plan = _plan(J.dedup_keep_first(spark, sf001))
    # Aggregations keyed by the row values (the dedup, partial and final); small per-sheet
    # aggregations elsewhere in the plan may sort.
    dedup = [line for line in plan.split("\n") if "Aggregate" in line and "values#" in line and "sheet_seq" in line]
    assert dedup and all(line.strip().lstrip("+- :").startswith("HashAggregate") for line in dedup), dedup
    assert any("partial_min" in line for line in dedup)
    # The admitted-sheet table is small here, so it is broadcast instead of shuffling the rows by sheet.
    assert "BroadcastHashJoin" in plan


def test_row_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(J.dedup_keep_first(spark, sf001))
    row_scans = [line for line in plan.split("\n") if "staged_rows" in line and "ReadSchema" in line]
    assert row_scans and all("ReadSchema: struct<sheet_uid:bigint,row_ord:bigint,cells:array<string>>" in s for s in row_scans)


def test_preview_limits_before_the_shuffle(spark, sf001):
    plan = _plan(J.preview_rows(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_profile_sketches_grow_with_their_values(spark, sf0001):
    # Sketches of a fixed size would take their full memory for every column of every small batch.
    for job in (J.approx_column_profile, J.approx_distinct_rows):
        plan = job(spark, sf0001)._jdf.queryExecution().toString()
        assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_rows_are_cleaned_once(spark, sf0001):
    # A filter on the cleaned values would become a condition of the join below, cleaning every cell a second time.
    conditions = [line for line in _plan(J.dedup_keep_first(spark, sf0001)).split("\n") if "Filter " in line or "Join " in line]
    assert conditions and not any("exists(transform(" in line for line in conditions), conditions
