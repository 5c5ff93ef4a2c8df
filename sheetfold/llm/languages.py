"""Language identification with averaged embeddings of hashed subwords and a linear softmax.

Every run of one to three bytes of a lower-cased text is a subword, hashed to a row of an embedding table. A
text is the average of its subwords' embeddings, and a linear layer with softmax gives each language's
probability. Since both steps are linear, prediction needs one small row of scores per subword. The model is
trained by stochastic gradient descent on a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from sheetfold.llm.bags import pack, unpack
from sheetfold.llm.textbytes import Block, blocks, map_batches
from sheetfold.sources.tables import read_table

UNDETERMINED = "und"
SIZES = (1, 2, 3)
BUCKET_BITS = 16
_NONE = 1 << BUCKET_BITS
# Subwords whose scores are looked up at a time, however long a text is.
_STEP = 1 << 17

# Lower-cased letters; every other ASCII character counts as a space.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def subwords(block: Block) -> Iterator[np.ndarray]:
    """For each subword size, the bucket of the subword that starts at every byte (``_NONE`` past a text's end)."""
    data = _FOLD[block.data]
    code = np.zeros(len(data), np.uint32)
    for size in SIZES:
        code = code[: max(len(data) - size + 1, 0)] * np.uint32(256) + data[size - 1 :]
        bucket = ((code + np.uint32(size << 24)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
        for back in range(1, size):
            ends = block.bounds[1:-1] - back
            bucket[ends[(ends >= 0) & (ends < len(bucket))]] = _NONE
        yield bucket


@dataclass
class LanguageModel:
    """Languages, their scores for each subword bucket, and the calibration of the probabilities."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0

    def probabilities(self, block: Block) -> np.ndarray:
        n = len(block.bounds) - 1
        sums, counts = np.zeros((n, len(self.languages))), np.zeros(n)
        filled = np.flatnonzero(np.diff(block.bounds))
        starts = block.bounds[filled]
        for bucket in subwords(block):
            for low in range(0, len(bucket), _STEP):
                part = bucket[low : low + _STEP]
                # The texts that have a byte here; the first may have begun earlier.
                first, last = np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, low + len(part))
                reach, here = np.maximum(starts[first:last] - low, 0), filled[first:last]
                sums[here] += np.add.reduceat(self.scores[part], reach, axis=0)
                counts[here] += np.add.reduceat((part != _NONE).astype(np.int64), reach)
        return softmax((sums / np.maximum(counts, 1)[:, None] + self.bias) * self.sharpness)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dim: int = 16, epochs: int = 5, rate: float = 0.5) -> LanguageModel:
    """Fit on texts given as (buckets, shares); every fifth text calibrates the probabilities instead.

    Calibration scales the scores so that the held-back texts are most likely, and sets ``least``, the
    confidence that all but one in a thousand of their right predictions reach, or a half if that is less.
    """
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(7)
    table = rng.uniform(-1, 1, (_NONE + 1, dim)) / dim
    layer, bias = np.zeros((dim, len(languages))), np.zeros(len(languages))
    fitted = [i for i in range(len(bags)) if i % 5 or len(bags) < 50]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fitted):
            buckets, shares = bags[i]
            rows = table[buckets]
            hidden = shares @ rows
            error = softmax(hidden @ layer + bias)
            error[target[i]] -= 1
            # Scaled so that the average itself moves by the step, however many subwords share it.
            table[buckets] = rows - (step / (shares @ shares)) * np.outer(shares, layer @ error)
            layer -= step * np.outer(hidden, error)
            bias -= 0.01 * step * error
    table[_NONE] = 0
    model = LanguageModel(languages, (table @ layer).astype(np.float32), bias)
    held = [i for i in range(len(bags)) if i not in set(fitted)] or fitted
    raw = np.array([bags[i][1] @ model.scores[bags[i][0]] + bias for i in held])
    loss = lambda s: -np.log(softmax(raw * s)[np.arange(len(held)), target[held]] + 1e-12).mean()
    model.sharpness = float(min(np.geomspace(0.25, 2, 16), key=loss))
    sure = softmax(raw * model.sharpness)
    right = sure.argmax(axis=1) == target[held]
    model.least = min(0.5, float(np.quantile(sure.max(axis=1)[right], 0.001))) if right.any() else 0.0
    return model


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = 6000) -> LanguageModel | None:
    """Train on about ``sample`` texts with a language, as many of each language where there are enough.

    Rows are chosen by a hash of their text, so the choice is the same at every run. Rows without text or
    language teach nothing; without any other row there is no model (None).
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    counts = {row[0]: row[1] for row in known.groupBy(lang).count().collect()}
    if not counts:
        return None
    each = sample / len(counts)
    share = F.create_map(*[F.lit(x) for name, count in counts.items() for x in (name, min(1.0, each / count))])
    drawn = (F.xxhash64(text, F.lit("sample")).bitwiseAND(0xFFFFFF) / float(1 << 24)) < share[F.col(lang)]
    chosen = known.where(drawn).select(F.col(lang).alias("lang"), F.col(text).alias("text")).limit(2 * sample)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1), 1):
            buckets, times = np.unique(np.concatenate(list(subwords(block))), return_counts=True)
            bag = pa.array([pack(buckets, times / times.sum())], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, 1), bag], names=["lang", "bag"])

    rows = map_batches(chosen, "lang string, bag binary", count).toArrow().sort_by("lang")
    order = np.random.default_rng(3).permutation(rows.num_rows)
    packed, names = rows["bag"], rows["lang"].to_pylist()
    return train([unpack(packed[int(i)].as_py()) for i in order], [names[i] for i in order])


def predict_languages(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text: ``key``, ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a model; those
    and predictions less sure than the calibrated threshold are rejected. Repeated or null keys give a row
    each; other columns are left out.
    """
    schema = StructType([docs.schema[key]]).add("lang_pred", StringType()).add("score", DoubleType()).add("rejected", "boolean")
    least = model.least if model else 0.0

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1)):
            n = len(block.bounds) - 1
            legible = batch.column(2).slice(block.first, n).to_numpy(zero_copy_only=False).astype(bool)
            chance = model.probabilities(block)
            score = np.where(legible, chance.max(axis=1), 0.0)
            names = np.where(legible, np.array(model.languages, object)[chance.argmax(axis=1)], UNDETERMINED)
            columns = [pa.array(names, pa.string()), pa.array(score), pa.array(~legible | (score < least))]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, n), *columns], names=schema.names)

    if model is None:
        return docs.select(key, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return map_batches(docs.select(key, text, has_letter(F.col(text)).alias("has_letter")), schema, predict)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script (false for null)."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fold(key: Column, folds: int) -> Column:
    """The fold of a row, by the checksum of its key as text; null for a null key."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three of four folds of the labelled documents.

    ``held_out`` marks the documents of the fourth fold; a document without an id is neither learnt from
    nor held out.
    """
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = predict_languages(docs, model)
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
