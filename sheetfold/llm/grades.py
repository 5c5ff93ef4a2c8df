"""Quality classification by ordinal regression on graded ratings.

One weight per hashed word, word shape or repetition gives a text a single score. Ordered thresholds on that
score separate the grades (a cumulative-link model): the chance of a grade above k is the logistic function of
the score less the k-th threshold. That yields an expected grade and, for selection, the chance of the top grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from sheetfold.llm.bags import pack, unpack
from sheetfold.llm.textbytes import SPACE, Block, blocks, map_batches, words
from sheetfold.sources.tables import read_table

WORD_BITS = 22
_SHAPES = 1 << WORD_BITS
_REPEATS = _SHAPES + 64
FEATURES = _REPEATS + 1

# What a word is made of, one bit each: a-z, A-Z, other scripts, digits, punctuation, symbols.
_PARTS = np.full(256, 32, np.uint8)
_PARTS[97:123], _PARTS[65:91], _PARTS[128:], _PARTS[48:58] = 1, 2, 4, 8
_PARTS[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 16
_PARTS[SPACE] = 0


def features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) of a block: 1 for each distinct word, and the shares of shapes and repeats."""
    found = words(block, lower=True)
    n = np.bincount(found.text, minlength=len(block.bounds) - 1)
    if not len(found.key):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    word = np.unique((found.text << 24) | (found.key >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    shape = np.bitwise_or.reduceat(_PARTS[block.data], found.start)
    shape, shaped = np.unique((found.text << 24) | (_SHAPES + shape.astype(np.int64)), return_counts=True)
    again = np.flatnonzero((found.key[1:] == found.key[:-1]) & (found.text[1:] == found.text[:-1]))
    again, times = np.unique((found.text[again] << 24) | _REPEATS, return_counts=True)
    both = np.concatenate([word, shape, again])
    text = both >> 24
    value = np.concatenate([np.ones(len(word)), 5 * shaped / n[shape >> 24], 5 * times / n[again >> 24]])
    return text, both & 0xFFFFFF, value


@dataclass
class GradeModel:
    """The features with a weight, their shared weights, and the ordered thresholds between grades."""

    used: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @cached_property
    def table(self) -> np.ndarray:
        """The weight of every feature. Tasks build it for themselves, so that only weights in use are sent."""
        table = np.zeros(FEATURES, np.float32)
        table[self.used] = self.weights
        return table

    def tails(self, block: Block) -> np.ndarray:
        """Per text: the chance of a grade above 0, above 1, ..."""
        text, feature, value = features(block)
        score = np.bincount(text, self.table[feature] * value, len(block.bounds) - 1)
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit_ordinal(text: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, steps: int = 300, shrink: float = 2e-5) -> GradeModel:
    """Fit by gradient steps (Adam) on the whole sample. ``grade`` runs from 0; each grade should occur.

    Words of fewer than one text in 400 get no weight: alone they say little, and together they add noise.
    """
    used = np.flatnonzero(np.bincount(feature, minlength=FEATURES) >= max(len(grade) / 400, 1)).astype(np.int32)
    place = np.full(FEATURES, -1, np.int32)
    place[used] = np.arange(len(used), dtype=np.int32)
    feature = place[feature]
    keep = feature >= 0
    text, feature, value = text[keep], feature[keep], value[keep]
    levels = int(grade.max()) if len(grade) else 1
    # Thresholds are the first one and the logarithms of the gaps, so that they stay in order.
    point = np.concatenate([np.zeros(len(used) + 1), np.full(levels - 1, 0.5)])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        weights, first, gaps = point[: len(used)], point[len(used)], np.exp(point[len(used) + 1 :])
        thresholds = first + np.append(0, np.cumsum(gaps))
        score = np.bincount(text, weights[feature] * value, len(grade))
        # Chances of each grade and their derivatives by the two thresholds around it.
        tail = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))
        upper = np.column_stack([np.ones(len(grade)), tail])
        chance = np.maximum(upper - np.column_stack([tail, np.zeros(len(grade))]), 1e-9)
        rows = np.arange(len(grade))
        slope = np.column_stack([np.zeros(len(grade)), tail * (1 - tail), np.zeros(len(grade))])
        low, high = slope[rows, grade], slope[rows, grade + 1]
        own = chance[rows, grade]
        by_score = -(low - high) / own / len(grade)
        by_threshold = np.zeros(levels)
        np.add.at(by_threshold, np.maximum(grade - 1, 0), np.where(grade > 0, low / own, 0) / len(grade))
        np.add.at(by_threshold, np.minimum(grade, levels - 1), np.where(grade < levels, -high / own, 0) / len(grade))
        rest = np.cumsum(by_threshold[::-1])[::-1]
        slopes = np.concatenate([
            np.bincount(feature, by_score[text] * value, len(used)) + shrink * weights, rest[:1], rest[1:] * gaps,
        ])
        mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes**2
        point = point - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return GradeModel(used, point[: len(used)].astype(np.float32), point[len(used)] + np.append(0, np.cumsum(np.exp(point[len(used) + 1 :]))))


def fit_grades(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 8000) -> GradeModel | None:
    """Train on the texts of at most ``sample`` rated documents.

    ``ratings`` has ``key`` and ``grade``, an integer from 0 (worst). Rows without either are left out, and of
    several grades for a key the lowest counts. Keys are drawn by their hash, so the choice is the same at
    every run. Without two different grades there is no model (None).
    """
    rated = ratings.where(F.col(key).isNotNull() & F.col("grade").isNotNull()).groupBy(key).agg(F.min("grade").alias("grade"))
    drawn = rated.orderBy(F.xxhash64(key), key).limit(sample)
    chosen = docs.select(key, text).join(F.broadcast(drawn), key).select(F.col("grade").cast("long").alias("grade"), text)

    def extract(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1), 1):
            _, feature, value = features(block)
            bag = pa.array([pack(feature, value)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, 1), bag], names=["grade", "bag"])

    # A key can belong to several documents; the limit holds for texts too.
    rows = map_batches(chosen.limit(sample), "grade long, bag binary", extract).toArrow()
    grade = rows["grade"].to_numpy().astype(np.int64)
    if len(np.unique(grade)) < 2:
        return None
    parts = list(zip(*(unpack(bag.as_py()) for bag in rows["bag"]), strict=True))
    lengths = [len(x) for x in parts[0]]
    # Only the fit holds the joined arrays, so it can let go of rare features.
    return fit_ordinal(
        np.repeat(np.arange(len(grade), dtype=np.int32), lengths), np.concatenate(parts.pop(0)), np.concatenate(parts.pop()), grade
    )


def grade_documents(docs: DataFrame, model: GradeModel | None, least: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Grade every whole text: ``key``, ``expected_grade``, ``top_chance`` (of the best grade) and ``kept``.

    A document is kept when its chance of the best grade is at least ``least``. Texts that are null, empty or
    white space have nothing to judge and are not kept; without a model, all others are. Repeated or null
    keys give a row each; other columns are left out.
    """
    schema = StructType([docs.schema[key]]).add("expected_grade", DoubleType())
    schema = schema.add("top_chance", DoubleType()).add("kept", BooleanType())

    def judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1)):
            n = len(block.bounds) - 1
            filled = np.diff(np.append(0, np.cumsum(~SPACE[block.data]))[block.bounds]) > 0
            tails = model.tails(block) if model else np.ones((n, 1))
            tails = tails * filled[:, None]
            columns = [tails.sum(axis=1), tails[:, -1], filled & (tails[:, -1] >= least)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, n), *map(pa.array, columns)], names=schema.names)

    return map_batches(docs.select(key, text), schema, judge)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from reviewers' labels: 0 for a toxic document, 1 for a poor one, 2 for a good one."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document, and whether it is good enough to train on."""
    docs = read_table(spark, folder, "documents")
    return grade_documents(docs, fit_grades(docs, ratings_from_labels(read_table(spark, folder, "labels"))))
