"""Scoring documents with language models that learn from the whole corpus.

Training counts every word and every short byte sequence of all training texts: each task counts its own, and
the sums are shuffled, so that frequent ones cost no more than rare ones. All sequences form one context tree, which
tasks weigh in branches. The bounded tables that every task scores with hold the words and sequences that make up
more than a fixed share of all; the others, the same part of any corpus of a kind, are looked up by a join.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetfold.llm.contexttree import DEPTH, ContextTree, branch_evidence, by_depth, sequences, summed
from sheetfold.llm.keytable import KeyTable
from sheetfold.llm.languages import fold
from sheetfold.llm.textbytes import Block, blocks, map_batches, words
from sheetfold.session import ensure_checkpoint_dir, ship_package
from sheetfold.sources.tables import read_table

# Every task holds the words and the sequences that occur more often than once in so many, so at most that many.
MAX_SEQUENCES = 1 << 23
MAX_WORDS = 1 << 23
# A task sums its counts when it has gathered this many, and hands them on when so many distinct ones are left.
_GATHER = 1 << 22
_END_KEY = np.uint64(1)
_WORD = DEPTH + 1
# Context bytes of the tree's trunk. A branch has the sequences with the same bytes, one more, before the last.
_TRUNK = 1
_BRANCH = (1 << 8 * (_TRUNK + 1)) - 1
# A task weighs whole branches together, about so many sequences at a time.
_WEIGH = 1 << 18


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of the words of a block, lower-cased, and of one end per text."""
    found, n = words(block, lower=True), len(block.bounds) - 1
    return np.append(found.text, np.arange(n)), np.append(found.key, np.full(n, _END_KEY))


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word and each byte sequence occurs in the texts: ``kind``, ``key``, ``n``.

    ``kind`` is ``DEPTH``, the number of context bytes, for a sequence, and ``DEPTH + 1`` for a word's key.
    """
    ship_package(docs.sparkSession)

    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)], names=["kind", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {DEPTH: [], _WORD: []}
        sizes = dict.fromkeys(parts, 0)
        for batch in batches:
            for block in blocks(batch.column(0)) if batch.num_rows else ():
                for kind, keys in ((DEPTH, sequences(block)[1]), (_WORD, tokens(block)[1])):
                    parts[kind].append(np.unique(keys, return_counts=True))
                    sizes[kind] += len(parts[kind][-1][0])
                    if sizes[kind] >= _GATHER:
                        parts[kind] = [_joined(parts[kind])]
                        sizes[kind] = len(parts[kind][0][0])
                        if sizes[kind] >= _GATHER // 2:
                            yield rows(kind, *parts[kind].pop())
                            sizes[kind] = 0
        for kind, left in parts.items():
            if left:
                yield rows(kind, *_joined(left))

    counts = docs.select(text).mapInArrow(count, "kind int, key long, n long")
    return counts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _least_held(total: int, most: int) -> int:
    """The least count above a share of 1 in ``most``: fewer than ``most`` keys can reach it."""
    return total // max(most, 1) + 1


def _map_branches(rows: DataFrame, schema: str, function: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """Apply ``function`` to the columns ``key``, ``n`` and ``asked``, with all rows of a branch in one call."""
    branch = F.expr(f"shiftright(key, 8) & {_BRANCH}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        size, enough = 0, _WEIGH
        for batch in batches:
            held.append([batch.column(0).to_numpy().astype(np.uint64), batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)])
            size += batch.num_rows
            if size >= enough:
                columns = [np.concatenate(x) for x in zip(*held, strict=True)]
                at = columns[0] >> np.uint64(8) & np.uint64(_BRANCH)
                # The last branch may go on in the next batch.
                cut = int(np.searchsorted(at, at[-1]))
                if cut:
                    yield function(*(x[:cut] for x in columns))
                held, size = [[x[cut:] for x in columns]], size - cut
                enough = max(_WEIGH, 2 * size)
        if size:
            yield function(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return rows.select("key", "n", "asked").repartition(branch).sortWithinPartitions(branch).mapInArrow(run, schema)


def fit_trunk(counts: DataFrame) -> ContextTree:
    """The trunk of the context tree of all sequences in ``counts`` (``key``, ``n``); its size has a fixed bound."""

    def rise(key: np.ndarray, n: np.ndarray, asked: np.ndarray) -> pa.RecordBatch:
        found = branch_evidence(*by_depth(key, n, range(_TRUNK + 1, DEPTH + 1)), _TRUNK + 1)
        bit = np.repeat(np.arange(8, dtype=np.int32), [len(node) for node, _ in found])
        node, evidence = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(bit), pa.array(node.view(np.int64)), pa.array(evidence)], names=["bit", "node", "evidence"])

    risen = _map_branches(counts.withColumn("asked", F.lit(False)), "bit int, node long, evidence double", rise)
    risen = risen.groupBy("bit", "node").agg(F.sum("evidence").alias("evidence")).toArrow()
    bit, node, evidence = (risen[name].to_numpy() for name in ("bit", "node", "evidence"))
    order = np.lexsort([node, bit])
    below = np.split(evidence[order], np.searchsorted(bit[order], np.arange(1, 8)))
    short = counts.groupBy(F.expr(f"key & {(1 << 8 * (_TRUNK + 1)) - 1}").alias("key")).agg(F.sum("n").alias("n")).toArrow()
    return ContextTree(*by_depth(short["key"].to_numpy().astype(np.uint64), short["n"].to_numpy(), range(_TRUNK + 1)), below)


def sequence_chances(rows: DataFrame, trunk: ContextTree) -> DataFrame:
    """Natural log probability (``chance``) of the last byte of every ``key`` that is ``asked``.

    The rows must have all training sequences with their counts ``n``; others that are asked have 0.
    """

    def weigh(key: np.ndarray, n: np.ndarray, asked: np.ndarray) -> pa.RecordBatch:
        tree = ContextTree(*by_depth(key[n > 0], n[n > 0], range(_TRUNK + 1, DEPTH + 1)), trunk=trunk)
        return pa.RecordBatch.from_arrays([pa.array(key[asked].view(np.int64)), pa.array(tree.log_chances(key[asked]))], names=["key", "chance"])

    return _map_branches(rows, "key long, chance double", weigh)


def _listed(text: np.ndarray, key: np.ndarray, n: int) -> pa.ListArray:
    """For each of ``n`` texts, its distinct keys and how many times it has them."""
    order = np.lexsort([key, text])
    text, key = text[order], key[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (key[1:] != key[:-1]))[: len(key)])
    struct = pa.StructArray.from_arrays([pa.array(key[first].view(np.int64)), pa.array(np.diff(np.append(first, len(key))))], names=["key", "times"])
    return pa.ListArray.from_arrays(np.searchsorted(text[first], np.arange(n + 1)).astype(np.int32), struct)


def score_texts(
    docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", max_words: int = MAX_WORDS, max_sequences: int = MAX_SEQUENCES
) -> DataFrame:
    """Score every whole text of ``docs`` with models that learn from all texts of ``training``.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word frequencies), ``score`` (log10
    probability under the context tree) and ``bits_per_byte`` (the tree's code length; a text's end counts as a
    byte). Null texts count as empty. Repeated or null keys give a row each; other columns are left out.
    Tasks hold words above a share of 1 in ``max_words`` and sequences above 1 in ``max_sequences`` in memory; that
    bounds the memory and never changes a result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_tokens(training, text).checkpoint()
    learnt = counts.where(F.col("kind") == DEPTH).select("key", "n")
    trunk = fit_trunk(learnt)
    least_sequence = _least_held(learnt.agg(F.sum("n")).first()[0] or 0, max_sequences)
    common = sequence_chances(learnt.withColumn("asked", F.col("n") >= least_sequence), trunk).toArrow()
    chances = KeyTable(common["key"].to_numpy().astype(np.uint64), common["chance"].to_numpy().astype(np.float32))
    vocabulary = counts.where(F.col("kind") == _WORD).select("key", "n")
    total, distinct = (x or 0 for x in vocabulary.agg(F.sum("n"), F.count("n")).first())
    least = _least_held(total, max_words)
    frequent = vocabulary.where(F.col("n") >= least).toArrow()
    table = KeyTable(frequent["key"].to_numpy().astype(np.uint64), frequent["n"].to_numpy().astype(np.float64))
    denominator = total + 0.5 * (distinct + 1)
    listed = "array<struct<key: long, times: long>>"
    measures = StructType.fromDDL(
        f"n_tokens long, n_known long, base_score double, natural double, n_bytes long, digest binary, rare {listed}, unsure {listed}"
    )
    schema = StructType([docs.schema[key], *measures])

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1)):
            n = len(block.bounds) - 1
            at, token = tokens(block)
            known = table(token, 0.0)
            hit = known > 0
            base = np.bincount(at, np.where(hit, np.log10((known + 0.5) / denominator), 0), n)
            place, code = sequences(block)
            chance = chances(code, np.nan)
            unsure = np.isnan(chance)
            natural = np.bincount(place, np.where(unsure, 0, chance), n)
            digests = [hashlib.blake2b(block.data[a:b], digest_size=16).digest() for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
            columns = [
                pa.array(np.bincount(at, minlength=n)), pa.array(np.bincount(at[hit], minlength=n)), pa.array(base),
                pa.array(natural), pa.array(np.diff(block.bounds)), pa.array(digests, pa.binary()),
                _listed(at[~hit], token[~hit], n), _listed(place[unsure], code[unsure], n),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, n), *columns], names=schema.names)

    scored = map_batches(docs.select(key, text), schema, score).checkpoint()

    def listed_once(name: str) -> DataFrame:
        # Equal texts have the same rare words and sequences, which are looked up once.
        return scored.where(F.size(name) > 0).select("digest", name).dropDuplicates(["digest"]).select("digest", F.inline(name))

    rare = listed_once("rare")
    seldom = vocabulary.where(F.col("n") < least)
    logs = F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(denominator)))
    words_left = rare.join(seldom, "key", "left").select(
        "digest", logs.alias("score"), F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("known"), F.lit(0.0).alias("natural")
    )
    unsure = listed_once("unsure")
    asked = unsure.select("key", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")).distinct()
    found = sequence_chances(learnt.withColumn("asked", F.lit(False)).unionByName(asked), trunk)
    sequences_left = unsure.join(found, "key").select(
        "digest", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("known"), (F.col("times") * F.col("chance")).alias("natural")
    )
    rest = words_left.unionByName(sequences_left).groupBy("digest").agg(
        F.sum("score").alias("rare_score"), F.sum("known").alias("rare_known"), F.sum("natural").alias("rare_natural")
    )
    natural = F.col("natural") + F.coalesce("rare_natural", F.lit(0.0))
    return scored.join(rest, "digest", "left").select(
        key,
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (natural / math.log(10)).alias("score"),
        (-natural / math.log(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with models that learn from four of five folds of the documents.

    ``held_out`` marks the fifth fold; a document without an id is neither learnt from nor held out.
    """
    docs, apart = read_table(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 1
    scored = score_texts(docs, docs.where(~apart))
    return scored.select("doc_id", F.coalesce(apart, F.lit(False)).alias("held_out"), *scored.columns[1:])
