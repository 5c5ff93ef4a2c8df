"""Stages of the corpus pipeline: each takes documents and returns those that go on, with the same columns.

Documents without letters have no language, so the first stage drops them. Columns that a table has beside the usual
ones pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.grades import fit_grades, ratings_from_labels
from sheetfold.llm.languages import fit_languages
from sheetfold.llm.nearcopies import near_copies
from sheetfold.llm.packing import pack_documents
from sheetfold.llm.passages import remove_repeats
from sheetfold.llm.textbytes import Block, blocks
from sheetfold.session import ship_package
from sheetfold.sources.tables import read_table


def _keep(docs: DataFrame, wanted: Callable[[Block], np.ndarray]) -> DataFrame:
    """The rows whose text is legible and that ``wanted`` accepts, given a block of texts.

    Only texts go to Python, and only the verdicts come back.
    """
    ship_package(docs.sparkSession)

    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([wanted(block) for block in blocks(texts)]) if len(texts) else [], pa.bool_())

    return docs.where(F.col("text").rlike(r"\p{L}")).where(F.arrow_udf(judge, "boolean")("text"))


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those whose language is less sure than the calibrated threshold.

    When no document with text names its language, there is no model, and all documents with letters stay.
    """
    model = fit_languages(docs)

    def sure(block: Block) -> np.ndarray:
        return model.probabilities(block).max(axis=1) >= model.least

    return _keep(docs, sure) if model else docs.where(F.col("text").rlike(r"\p{L}"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic or poor than good, by the ratings in the labels table."""
    model = fit_grades(docs, ratings_from_labels(read_table(spark, folder, "labels")))
    return _keep(docs, lambda block: model.tails(block)[:, -1] >= 0.5) if model else docs


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity of 0.8 or more)."""
    groups = near_copies(docs.select("doc_id", "text"))
    firsts = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("node") == F.col("first_node")))
    firsts = firsts.select(F.col("doc_id").alias("first id"), F.col("node").alias("first node")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("first id")) & (F.unhex(F.md5(F.coalesce("text", F.lit("")))) == F.col("first node"))
    # Rows with equal keys and texts are copies too.
    return docs.join(firsts, same, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur again, and drop documents of which no word is left."""
    rest = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"), "text")
    cut = remove_repeats(rest).withColumn("text", whole_characters(F.col("kept")))
    cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut
    own = {"text": F.col("text"), "n_chars": F.col("n_chars")}
    return cut.where(F.length(F.trim("text")) > 0).select(*[own.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])


def whole_characters(data: Column) -> Column:
    """Bytes as text, without the halves of characters that a cut left (and without replacement characters)."""
    return F.regexp_replace(F.make_valid_utf8(data.cast("string")), "\ufffd", "")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of the remaining documents goes in training sequences."""
    return pack_documents(docs)
