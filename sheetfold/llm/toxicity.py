"""Toxicity scores by weak supervision: many imperfect voters, a model of how far to trust them, a linear classifier.

Voters are lists of insults, words that reviewers' toxic documents have and clean ones lack, patterns of writing, and
the reviewers themselves. None is always right, and many agree for the same reason. A generative model with an unseen
true label learns each voter's accuracy and its dependence on one other voter from documents with and without reviews.
Its chances for the true label train the classifier, which needs only a weight for each telling word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from sheetfold.llm.keytable import KeyTable
from sheetfold.llm.textbytes import Block, SubstringKeys, blocks, follow, map_batches, words
from sheetfold.session import new_run_dir
from sheetfold.sources.tables import read_table

# Common insults, a voter for each line.
INSULTS = {
    "english, mind": "idiot idiots moron morons stupid dumb imbecile fool cretin brainless",
    "english, worth": "worthless pathetic useless loser losers trash garbage scum clown clowns nobody",
    "english, disgust": "disgusting filthy vermin revolting repulsive vile parasite pig subhuman",
    "spanish": "idiota imbécil estúpido estúpida tonto inútil basura escoria payaso patético asqueroso",
    "french": "idiot imbécile stupide crétin débile ordure déchet racaille clown pathétique dégoûtant",
    "german": "idiot dumm trottel depp schwachkopf abschaum müll versager wertlos erbärmlich ekelhaft",
}
# Words learnt from reviewed documents are dealt to so many voters.
LEARNT_VOTERS = 8
# Lengths, in bytes, of the word beginnings that can be telling.
STEMS = (4, 5, 6, 7, 8)
PATTERNS = ("shouting", "exclaiming", "masked letters")

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_MASK = np.zeros(256, bool)
_MASK[np.frombuffer(b"*#$@%", np.uint8)] = True


def word_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of the distinct words of a block and of their beginnings, which inflected forms share.

    A word is a run of letters, whatever their case. Beginnings have the bytes of STEMS and differ from whole words.
    """
    data = np.where(_LETTER[block.data], block.data, np.uint8(32))
    # Capitals of the Latin-1 letters, which take two bytes.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[accented] += 32
    found = words(Block(block.first, data, block.bounds), lower=True)
    text, key = _distinct(found.text, found.key)
    parts = SubstringKeys(data, lower=True)
    for size in STEMS:
        long = np.flatnonzero(found.end - found.start > size)
        start = found.start[long]
        more = _distinct(found.text[long], follow(parts(start, start + size), np.uint64(size)))
        text, key = np.append(text, more[0]), np.append(key, more[1])
    return text, key


def _distinct(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (text[1:] != text[:-1]) | (key[1:] != key[:-1])
    return text[new], key[new]


def pattern_votes(block: Block) -> np.ndarray:
    """Per text and pattern of PATTERNS: whether it occurs."""
    data = block.data

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[block.bounds])

    def runs(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
        marks = first.copy()
        for shift, other in enumerate(others, 1):
            marks[:-shift] &= other[shift:]
            marks[-shift:] = False
        return per_text(marks)

    letters, shout = _LETTER[data], data == 33
    return np.column_stack([
        2 * per_text(_CAPITAL[data]) > per_text(letters), runs(shout, shout) > 0, runs(letters, _MASK[data], letters) > 0,
    ])


def _keys_of(line: str) -> np.ndarray:
    [block] = blocks(pa.array([line]))
    return words(block, lower=True).key


class Sample(NamedTuple):
    """Documents to learn from: word keys by text, patterns, and reviews (0 none, 1 clean, 2 toxic)."""

    text: np.ndarray
    key: np.ndarray
    patterns: np.ndarray
    review: np.ndarray


def telling_words(sample: Sample, doubt: float = 3.0) -> np.ndarray:
    """Keys of words that toxic documents have far more often than chance explains, the clearest first.

    The evidence for a word must outweigh the number of words that were looked at, and at least nine in ten reviewed
    documents with the word must be toxic.
    """
    key, word = np.unique(sample.key, return_inverse=True)
    toxic, clean = (np.bincount(word[sample.review[sample.text] == kind], minlength=len(key)) for kind in (2, 1))
    n_toxic, n_clean = (sample.review == 2).sum(), (sample.review == 1).sum()
    if not n_toxic or not n_clean:
        return key[:0]
    share = n_toxic / (n_toxic + n_clean)
    both = np.maximum(toxic + clean, 1)
    evidence = sum(n * np.log(np.maximum(n, 1) / (both * part)) for n, part in ((toxic, share), (clean, 1 - share)))
    evidence = np.where(toxic >= 0.9 * both, evidence, 0)
    order = np.argsort(-evidence, kind="stable")
    return key[order[: int((evidence > np.log(len(key)) + doubt).sum())]]


def votes(sample: Sample) -> np.ndarray:
    """One row per document and one column per voter: 0 no opinion, 1 clean, 2 toxic. Reviews come first."""
    n, learnt = len(sample.review), telling_words(sample)
    lists = [_keys_of(line) for line in INSULTS.values()] + [learnt[i::LEARNT_VOTERS] for i in range(LEARNT_VOTERS)]
    held = np.isin(sample.key, np.concatenate(lists))
    text, key = sample.text[held], sample.key[held]
    listed = [np.bincount(text[np.isin(key, keys)], minlength=n) > 0 for keys in lists]
    return np.column_stack([sample.review, *[2 * column for column in listed], 2 * sample.patterns]).astype(np.int8)


def true_label_chances(cast: np.ndarray, rounds: int = 30, slips: float = 0.02) -> np.ndarray:
    """Per document, the chance that it is toxic, given all votes (a latent class model with a tree of dependences).

    Each voter depends on the true label and on one other voter, chosen for the information they share beyond it. The
    tables of these dependences and the chances are estimated in turn (expectation-maximisation). Only reviewers, who
    say what toxic means, have a fixed accuracy: a share of ``slips`` of their labels is wrong.
    """
    review, cast = cast[:, 0], cast[:, 1:]
    n, voters = cast.shape
    marks = (cast[:, :, None] == np.arange(3)).reshape(n, -1).astype(np.float64)
    reviewed = np.log([[1, 1 - slips, slips], [1, slips, 1 - slips]])[:, review]
    listed = (cast[:, : -len(PATTERNS)] == 2).any(axis=1)
    chance = np.where(review > 0, np.exp(reviewed[1]), np.where(listed, 0.9, slips))
    for _ in range(rounds):
        joint = np.stack([(marks * w[:, None]).T @ marks for w in (1 - chance, chance)])
        joint = joint.reshape(2, voters, 3, voters, 3).transpose(0, 1, 3, 2, 4) + 0.1
        score = reviewed + np.log([(1 - chance).sum() + 1, chance.sum() + 1])[:, None]
        for voter, parent in enumerate(_tree(joint)):
            # A voter's table with itself has its own counts on the diagonal, so the root needs no other treatment.
            table = joint[:, parent, voter]
            table = np.log(table / table.sum(axis=(1, 2) if parent == voter else 2, keepdims=True))
            score += table[:, cast[:, parent], cast[:, voter]]
        chance = _logistic(score[1] - score[0])
    return chance


def _tree(joint: np.ndarray) -> list[int]:
    """Each voter's parent in the tree that joins the most dependent voters; the first, its root, is its own."""
    given = joint / joint.sum(axis=(3, 4), keepdims=True)
    weight = joint[:, 0, 0].sum(axis=(1, 2)) / joint[:, 0, 0].sum()
    apart = given.sum(axis=4, keepdims=True) * given.sum(axis=3, keepdims=True)
    shared = np.einsum("y,yvwab->vw", weight, given * np.log(given / apart))
    parents, open_ = [0] * len(shared), set(range(1, len(shared)))
    while open_:
        new = max(open_, key=lambda voter: shared[parents[voter], voter])
        open_.remove(new)
        for voter in open_:
            if shared[new, voter] > shared[parents[voter], voter]:
                parents[voter] = new
    return parents


class ToxicityModel(NamedTuple):
    """Weights of telling words, by key, and the score of a text without any."""

    keys: np.ndarray
    weights: np.ndarray
    start: float

    def scores(self, block: Block, table: KeyTable) -> np.ndarray:
        """Per text, the chance that it is toxic."""
        text, key = word_keys(block)
        total = self.start + np.bincount(text, table(key, 0.0), len(block.bounds) - 1)
        return 1 / (1 + np.exp(np.clip(-total, -50, 50)))


def fit_linear(text: np.ndarray, key: np.ndarray, chance: np.ndarray, penalty: float = 1.0) -> ToxicityModel:
    """Logistic regression on chances, with a penalty on absolute weights that leaves most words without any.

    Words join a few at a time, those with the steepest slope first, until none could gain a weight.
    """
    keys, word = np.unique(key, return_inverse=True)
    # The first weight is the start, which every document has and no penalty holds down.
    text, word = np.concatenate([np.arange(len(chance)), text]), np.concatenate([np.zeros(len(chance), np.int64), word + 1])
    weights, free = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1, bool)
    free[0] = True
    while free.any():
        used = free | (weights != 0)
        used[0] = True
        held, place = used[word], np.cumsum(used) - 1
        weights[used] = _solve(text[held], place[word[held]], chance, weights[used], penalty)
        wrong = _logistic(np.bincount(text, weights[word], len(chance))) - chance
        slope = np.abs(np.bincount(word, wrong[text], len(weights)))
        slope[used] = 0
        steepest = np.sort(slope)[-100:][0]
        free = slope >= max(steepest, 1.02 * penalty)
    kept = np.flatnonzero(weights[1:])
    return ToxicityModel(keys[kept], weights[1:][kept], float(weights[0]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _solve(text: np.ndarray, word: np.ndarray, chance: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """The best weights of a few words: accelerated steps, started afresh whenever one turns back."""
    # No step is longer than the curvature along all words of its documents allows.
    rate = 4 / np.bincount(word, np.bincount(text, minlength=len(chance))[text], len(weights))
    bound = rate * penalty
    bound[0] = 0
    ahead, pace = weights, 1.0
    for _ in range(1000):
        wrong = _logistic(np.bincount(text, ahead[word], len(chance))) - chance
        moved = ahead - rate * np.bincount(word, wrong[text], len(weights))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - bound, 0)
        step = moved - weights
        turned = ((ahead - moved) / rate) @ step > 0
        quicker = 1.0 if turned else (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = moved if turned else moved + (pace - 1) / quicker * step
        weights, pace = moved, quicker
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 8000, most_words: int = 6_000_000
) -> ToxicityModel:
    """Learn from about ``sample`` reviewed documents and as many others, with at most ``most_words`` distinct words each.

    ``labels`` has ``key`` and ``toxic`` (1 or 0); rows without either are left out, and a key that any row calls toxic
    is toxic. Documents are drawn by a hash of their key, so the choice is the same at every run. Without reviews the
    lists and patterns decide alone.
    """
    spark = docs.sparkSession
    reviews = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull()).groupBy(key).agg(F.max("toxic").alias("toxic"))
    drawn = reviews.orderBy(F.xxhash64(key), key).limit(sample).select(F.col(key).alias("reviewed"), "toxic")
    total = docs.count()
    order = F.xxhash64(F.col(key), F.lit(1))
    share = F.pmod(order, F.lit(1 << 30)) < int(min(1.0, sample / max(total, 1)) * (1 << 30))
    chosen = docs.select(key, text).join(F.broadcast(drawn), F.col(key) == F.col("reviewed"), "left").where(F.col("toxic").isNotNull() | share)
    review = F.when(F.col("toxic").isNull(), 0).when(F.col("toxic") == 1, 2).otherwise(1)
    chosen = chosen.select(order.alias("order"), review.alias("review"), text)

    def extract(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(2)):
            n = len(block.bounds) - 1
            of, found = word_keys(block)
            order = np.argsort(of, kind="stable")
            of, found = of[order], found[order]
            ends = np.searchsorted(of, np.arange(n + 1)).astype(np.int32)
            columns = [pa.ListArray.from_arrays(ends, found.view(np.int64)), pa.array(pattern_votes(block).tolist(), pa.list_(pa.bool_()))]
            known = [batch.column(i).slice(block.first, n) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*known, pa.array(np.diff(ends)), *columns], names=["order", "review", "size", "keys", "patterns"])

    path = new_run_dir(spark, "toxicity")
    map_batches(chosen, "order long, review int, size int, keys array<long>, patterns array<boolean>", extract).write.parquet(path)
    stored = spark.read.parquet(path)
    # A few very long texts must not fill the driver: rows are taken in order until there are enough words.
    sizes = stored.select("order", "size").orderBy("order", "size").limit(4 * sample).toArrow()
    within = int((np.cumsum(sizes["size"].to_numpy()) <= most_words).sum())
    last = sizes["order"][within - 1].as_py() if within else None
    rows = stored.where(F.col("order") <= F.lit(last)).orderBy("order", "size").limit(within).toArrow().combine_chunks()
    if not rows.num_rows:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -3.0)
    lists = rows["keys"].combine_chunks()
    of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    patterns = np.array(rows["patterns"].to_pylist(), bool)
    found = Sample(of, lists.flatten().to_numpy().view(np.uint64), patterns, rows["review"].to_numpy())
    return fit_linear(found.text, found.key, true_label_chances(votes(found)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the chance that a text is toxic.

    Null, empty and wordless texts get the model's starting score. Repeated or null keys give a row each; other columns
    are left out.
    """
    schema = StructType([docs.schema[key]]).add("score", DoubleType())
    table = KeyTable(model.keys, model.weights)

    def judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1)):
            score = pa.array(model.scores(block, table))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(score)), score], names=schema.names)

    return map_batches(docs.select(key, text), schema, judge)


def _held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels; the rest are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs.where(~_held_out()), read_table(spark, folder, "labels").where(~_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
