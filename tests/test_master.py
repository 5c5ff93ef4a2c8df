"""Merging consolidated batches into master tables, on small made-up rows."""

from pyspark.sql import functions as F

from sheetfold.operators.master import MASTER_COLUMNS, merge_batches

ROWS = "batch_id long, __archivo__ string, __hoja__ string, sheet_ord int, row_ord long, values array<string>"


def _merge(spark, rows, headers, most_broadcast=100):
    reference = spark.createDataFrame(headers, "batch_id long, header array<string>")
    return merge_batches(spark.createDataFrame(rows, ROWS), reference, batches_bound=len(headers), max_broadcast_rows=most_broadcast)


def test_batches_with_the_same_names_share_a_table_and_keep_the_earliest_row(spark):
    headers = [(2, ["b", "a"]), (1, ["a", "b"]), (3, ["A", "b"]), (4, ["a", "b"])]
    rows = [
        (2, "x", "CSV", 0, 1, ["2", "1"]), (1, "z", "CSV", 0, 9, ["1", "2"]), (1, "z", "CSV", 0, 3, ["1", None]),
        (2, "x", "CSV", 0, 2, [None, "1"]), (3, "x", "CSV", 0, 1, ["1", "2"]), (2, "x", "CSV", 0, 5, ["1", "2"]),
    ]
    for most_broadcast in (100, 0):
        found = _merge(spark, rows, headers, most_broadcast)
        kept = {(tuple(r["names"]), tuple(r["values"])): (r["batch_id"], r["row_ord"]) for r in found.collect()}
        assert kept == {
            (("a", "b"), ("1", "2")): (1, 9), (("a", "b"), ("1", None)): (1, 3), (("a", "b"), ("2", "1")): (2, 5), (("A", "b"), ("1", "2")): (3, 1),
        }
    assert _merge(spark, [], headers).count() == 0


def test_merging_a_master_table_again_changes_nothing(spark):
    rows = [(b, "f", "CSV", 0, i, [str(i % 3), str(b % 2)]) for b in (1, 2, 3) for i in range(6)]
    once = _merge(spark, rows, [(b, ["n", "m"]) for b in (1, 2, 3)])
    reference = once.select("batch_id", F.col("names").alias("header")).distinct()
    again = merge_batches(once.select(*MASTER_COLUMNS[1:]), reference, batches_bound=3)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))
    assert once.count() == 6
