"""Streaming jobs as (spark, folder) entry points: each streams a table of the folder to the end
(available-now trigger), with its checkpoint and outputs in a fresh run folder, and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetfold.plans.staged import folder_batches
from sheetfold.session import new_run_dir
from sheetfold.sources.tables import read_table
from sheetfold.streaming.jobs import DocumentIngestStream, LandingStream, ModelErrorStream
from sheetfold.streaming.sources import table_stream
from sheetfold.streaming.staged_stream import StagedRowStream


def consolidate_staged_stream(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Consolidate the folder's staged rows as a stream and return the consolidated table."""
    run = output_dir or new_run_dir(spark, "consolidate_staged_stream")
    job = StagedRowStream(spark, read_table(spark, folder, "staged_sheets"), f"{run}/out", f"{run}/checkpoint")
    job.start(table_stream(spark, folder, "staged_rows")).awaitTermination()
    # The stream has read the folder's whole row table, whose reference headers the folder's
    # consolidation (shared with the batch reports) already knows.
    return job.result(reference=folder_batches(spark, folder).reference)


def model_error_stream(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Stream the call log and return the running failure counts per provider and class."""
    run = output_dir or new_run_dir(spark, "model_error_stream")
    job = ModelErrorStream(spark, f"{run}/out", f"{run}/checkpoint")
    job.start(table_stream(spark, folder, "model_calls")).awaitTermination()
    return job.result()


def ingest_documents_stream(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Stream the uploads and return the documents table they register."""
    run = output_dir or new_run_dir(spark, "ingest_documents_stream")
    job = DocumentIngestStream(spark, f"{run}/out", f"{run}/checkpoint")
    job.start(table_stream(spark, folder, "doc_uploads")).awaitTermination()
    return job.result()


def consolidate_landing_stream(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Stream the landing files, consolidating each folder as its files arrive; returns the consolidated table."""
    run = output_dir or new_run_dir(spark, "consolidate_landing_stream")
    job = LandingStream(spark, f"{run}/out", f"{run}/checkpoint")
    job.start(table_stream(spark, folder, "landing_files")).awaitTermination()
    return job.read("consolidated")
