"""Streams over the Parquet tables of a folder (new files are picked up as they land)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files of table ``name`` in ``folder`` (``name.parquet`` or ``name*.parquet``)."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    return table_stream_with_schema(spark, folder, f"{name}*.parquet", schema, max_files_per_trigger)


def table_stream_with_schema(spark: SparkSession, folder: str, pattern: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files matching ``pattern`` in ``folder``, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The pattern is part of the path, so it also finds tables that are folders of part files.
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")
