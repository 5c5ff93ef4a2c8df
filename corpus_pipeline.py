"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, as a table, and its decisions take effect. ``run`` writes
every stage's result to the shared work folder and reads it again for the next, so that a lost executor costs at
most one stage's unfinished tasks. Whole texts go to Python in batches of a few megabytes, since every task holds
its batches twice, in Spark and in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetfold.llm import stages
from sheetfold.session import new_run_dir
from sheetfold.sources.tables import read_table

STAGES = [
    ("language", stages.keep_identified),
    ("quality", stages.keep_good),
    ("near copies", stages.keep_first_copies),
    ("repeated passages", stages.drop_repeated_passages),
    ("packing", stages.pack_sequences),
]

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = f"{folder}/stage-{number}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
