"""Near-duplicate documents by SetSketch registers, with exact confirmation of every link.

A sketch of a text's word shingles has registers that each keep the least of one random exponential value per
shingle, on a scale of exponentially growing steps. Similar sets agree in most registers, so texts that agree in a
whole band of them are candidates. The counts of greater, smaller and equal registers give the likelihood of each
similarity; candidates that it rules out are dropped, and the others are confirmed on their full shingle sets.

Within a band's group, texts are first compared with one chosen member. That joins most groups of copies into one
component. Only groups that still span several are compared in full, in blocks, by multiplying the blocks' tables of
shingles; what leaves a block is one link for each text joined, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.components import connect
from sheetfold.llm.textbytes import Block, blocks, follow, map_batches, mix, words
from sheetfold.session import ensure_checkpoint_dir, ship_package
from sheetfold.sources.tables import read_table

BANDS, BAND_SIZE = 32, 5
REGISTERS = BANDS * BAND_SIZE
# Ratio between register steps; near 1, registers agree about as often as the sets overlap.
BASE = 1.01
# A sixth of the registers' standard errors below the least similarity wanted: no link is lost by estimate.
SLACK = 6 * (0.16 / REGISTERS) ** 0.5
_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, (2, REGISTERS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of the distinct ``size``-word shingles of a block's lower-cased texts, by text and key.

    A text with fewer words has one shingle of all of them, and one without words has none.
    """
    found, n = words(block, lower=True), len(block.bounds) - 1
    count = np.bincount(found.text, minlength=n)
    ends = np.cumsum(count)[found.text]
    at = np.arange(len(found.key))
    first = np.flatnonzero((at + size <= ends) | ((count[found.text] < size) & (at == ends - count[found.text])))
    key = found.key[first]
    for step in range(1, size):
        inside = first + step < ends[first]
        key = np.where(inside, follow(key, found.key[np.minimum(first + step, len(at) - 1)]), key)
    text = found.text[first]
    order = np.lexsort([key, text])
    text, key = text[order], key[order]
    new = np.append(True, (text[1:] != text[:-1]) | (key[1:] != key[:-1]))[: len(key)]
    return text[new], key[new]


def sketch(key: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of the shingle sets that begin at ``starts``: one row per set."""
    value = (mix(key) >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(starts), REGISTERS), np.uint32)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(value * _FACTORS[0, i] ^ _FACTORS[1, i], starts)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.floor(1 - np.log(exponential) / np.log(BASE)).astype(np.int16)


def likeliest_overlap(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which each pair's registers are most likely, given the set sizes."""
    greater, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(share / (1 - share), (1 - share) / share)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    same = np.maximum(1 - more - less, 1e-12)
    likelihood = greater * np.log(more) + smaller * np.log(less) + (a.shape[1] - greater - smaller) * np.log(same)
    return grid[np.arange(len(a)), likelihood.argmax(axis=1)]


def sketch_texts(texts: DataFrame, size: int) -> DataFrame:
    """Sketches of a table of ``node`` and ``text``: ``node``, ``n_shingles``, ``registers`` and ``bands``."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1)):
            n = len(block.bounds) - 1
            text, key = shingles(block, size)
            count = np.bincount(text, minlength=n)
            filled = np.flatnonzero(count)
            registers = np.zeros((n, REGISTERS), np.int16)
            if len(filled):
                registers[filled] = sketch(key, (np.cumsum(count) - count)[filled])
            band = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
            for i in range(BAND_SIZE):
                band = follow(band, registers[:, i::BAND_SIZE].astype(np.uint64))
            ends = np.append(0, np.cumsum(np.where(count > 0, BANDS, 0))).astype(np.int32)
            bands = pa.ListArray.from_arrays(ends, pa.array(band[filled].ravel().view(np.int64)))
            rows = pa.array([x.tobytes() for x in registers], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, n), pa.array(count), rows, bands], names=["node", "n_shingles", "registers", "bands"]
            )

    return map_batches(texts, "node binary, n_shingles long, registers binary, bands array<long>", run)


def _likely(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The pairs of nodes whose sketches don't rule out a similarity of ``least``."""

    def estimate(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.int16).reshape(-1, REGISTERS) for i in (2, 3))
        similar = likeliest_overlap(a, b, batch.column(4).to_numpy(), batch.column(5).to_numpy()) >= least - SLACK
        yield batch.select([0, 1]).filter(pa.array(similar))

    for side in ("a", "b"):
        own = sketches.select(F.col("node").alias(side), F.col("registers").alias(f"r_{side}"), F.col("n_shingles").alias(f"n_{side}"))
        pairs = pairs.join(own, side)
    return map_batches(pairs.select("a", "b", "r_a", "r_b", "n_a", "n_b"), "a binary, b binary", estimate)


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs of nodes whose full shingle sets overlap by at least ``percent`` of their union."""

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in range(0, batch.num_rows, 64):
            part, sets = batch.slice(row, 64), []
            for column in (2, 3):
                found = [shingles(block, size) + (block.first,) for block in blocks(part.column(column))]
                sets.append([np.concatenate(x) for x in zip(*((text + first, key) for text, key, first in found), strict=True)])
            n = part.num_rows
            total = sum(np.bincount(text, minlength=n) for text, _ in sets)
            text, key = (np.concatenate(x) for x in zip(*sets, strict=True))
            order = np.lexsort([key, text])
            text, key = text[order], key[order]
            shared = np.bincount(text[1:][(text[1:] == text[:-1]) & (key[1:] == key[:-1])], minlength=n)
            yield part.select([0, 1]).filter(pa.array(100 * shared >= percent * (total - shared)))

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return map_batches(pairs.select("a", "b", "text_a", "text_b"), "a binary, b binary", compare)


def _reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a table of links, the first row that links lead to."""
    first = np.full(len(linked), -1)
    for row in range(len(linked)):
        if first[row] < 0:
            group = edge = linked[row]
            while edge.any():
                wider = group | linked[edge].any(axis=0)
                group, edge = wider, wider & ~group
            first[group] = row
    return first


def _linked_in_blocks(members: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Links between the members of each band that are in different components, compared in full.

    ``members`` has ``band``, ``node`` and ``component``, the band's ``largest`` component or null, and the number
    of ``blocks`` for that one and of ``other_blocks`` for the rest. Blocks of the largest component meet only those
    of the rest, as its own members are joined already. Returns links that join all texts of two blocks that are
    similar, directly or through others.
    """
    ship_package(members.sparkSession)

    def compare(group: pa.Table) -> pa.Table:
        column = group["text"].combine_chunks()
        parts = [(b.first, *shingles(b, size)) for b in blocks(column)]
        text = np.concatenate([first + text for first, text, _ in parts])
        _, key, count = np.unique(np.concatenate([key for *_, key in parts]), return_inverse=True, return_counts=True)
        total = np.bincount(text, minlength=len(column))
        shared = np.zeros((len(column), len(column)), np.float32)
        text, key = text[count[key] > 1], (np.cumsum(count > 1) - 1)[key[count[key] > 1]]
        order = np.argsort(key)
        text, key = text[order], key[order]
        for start in range(0, int(key[-1]) + 1 if len(key) else 0, 4096):
            part = slice(*np.searchsorted(key, [start, start + 4096]))
            table = np.zeros((len(column), 4096), np.float32)
            table[text[part], key[part] - start] = 1
            shared += table @ table.T
        _, component = np.unique(np.array(group["component"].to_pylist(), object), return_inverse=True)
        union = total[:, None] + total[None, :] - shared
        first = _reached((100 * shared >= percent * union) | (component[:, None] == component[None, :]))
        joined = np.flatnonzero(first != np.arange(len(first)))
        node = group["node"].combine_chunks()
        return pa.table({"a": node.take(pa.array(joined)), "b": node.take(pa.array(first[joined]))})

    joined, key = F.col("component").eqNullSafe(F.col("largest")), F.xxhash64("node")
    own = F.when(joined, F.col("other_blocks") + F.pmod(key, F.greatest("blocks", F.lit(1)))).otherwise(F.pmod(key, "other_blocks"))
    last = F.col("other_blocks") - 1 + F.when(joined, 0).otherwise(F.col("blocks"))
    dealt = members.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
    dealt = dealt.select("band", "node", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return dealt.join(texts, "node").groupBy("band", "low", "high").applyInArrow(compare, "a binary, b binary")


def near_copies(docs: DataFrame, percent: int = 80, size: int = 5, key: str = "doc_id", text: str = "text", block: int = 512) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles overlap by ``percent`` of their union, and group them.

    Returns ``key``, ``n_shingles``, ``component_id`` (the least key that links lead to), ``node`` (a digest of the
    text) and ``first_node`` (that of the group's first document). Equal texts with words are one node and
    linked. Texts that are null, empty or white space are linked with nothing, so a row's own key is its
    component. Rows with null keys take part, but only a key that isn't null can name a component.

    Texts of a band's group are compared with one chosen member. Where the group then still spans several
    components, its texts meet in blocks of about ``block``, which settles all pairs not yet in one component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    node = F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("node")
    texts = docs.select(node, F.coalesce(text, F.lit("")).alias("text"))
    # Copies are dropped after sketching: sketches are a fraction of the texts that would be shuffled before it.
    sketches = sketch_texts(texts, size).dropDuplicates(["node"]).checkpoint()
    members = sketches.select(F.explode("bands").alias("band"), "node")
    shared = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("band")
    open_ = members.join(shared, "band").checkpoint()
    texts = texts.join(open_.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]).checkpoint()
    chosen = open_.groupBy("band").agg(F.min("node").alias("b"))
    pairs = open_.join(chosen, "band").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    links = _confirmed(_likely(pairs, sketches, percent / 100), texts, percent, size).checkpoint()
    found = connect(links)
    named = open_.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = named.groupBy("band", "component").agg(F.count("*").alias("n"))
    split = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("members")).where("members > top.n")
    # A group that fits one block is compared there as a whole, without a largest component of its own.
    apart = F.when(F.col("members") > block, F.col("top.n")).otherwise(0)
    split = split.select(
        "band", F.when(apart > 0, F.col("top.component")).alias("largest"),
        F.ceil(apart / block).alias("blocks"), F.ceil((F.col("members") - apart) / block).alias("other_blocks"),
    )
    unsure = named.join(split, "band")
    groups = connect(links.union(_linked_in_blocks(unsure, texts, percent, size).checkpoint()))
    rows = docs.select(key, node).join(sketches.select("node", "n_shingles"), "node")
    rows = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Texts without words stand alone, so their rows need no group.
    first = rows.where("n_shingles > 0").groupBy("component").agg(F.min(F.struct(F.col(key).isNull(), key, "node")).alias("first"))
    alone = F.col("n_shingles") == 0
    return rows.withColumn("component", F.when(~alone, F.col("component"))).join(first, "component", "left").select(
        key,
        "n_shingles",
        F.when(alone, F.col(key)).otherwise(F.col(f"first.{key}")).alias("component_id"),
        "node",
        F.when(alone, F.col("node")).otherwise(F.col("first.node")).alias("first_node"),
    )


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, on two-word shingles; the first of each group is kept."""
    found = near_copies(read_table(spark, folder, "documents"), size=2)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
