"""Load the Parquet tables the jobs read, by name, from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_staged(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The staged sheet table and the staged row table of ``folder``."""
    return read_table(spark, folder, "staged_sheets"), read_table(spark, folder, "staged_rows")
