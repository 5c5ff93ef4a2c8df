"""Order-insensitive comparison of a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: repr(r))


def duck_rows(folder: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, columns: list[str], expected: list[tuple]):
    assert spark_df.columns == list(columns), (spark_df.columns, columns)
    got = normalize([tuple(r) for r in spark_df.collect()])
    exp = normalize(expected)
    if got != exp:
        gs, es = set(got), set(exp)
        raise AssertionError(
            f"rows differ: {len(got)} vs {len(exp)}; only in spark: {sorted(gs - es, key=repr)[:5]}; "
            f"only in expected: {sorted(es - gs, key=repr)[:5]}"
        )
