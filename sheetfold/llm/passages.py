"""Removing passages that occur more than once in a corpus, by prefix-free parsing.

A passage is any string of ``width`` bytes that also starts somewhere else. Every such window of a text has a
trigger: the 64-byte string in it with the least rolling hash. Runs of windows with one trigger are the phrases of
the parse. Equal windows have equal triggers at equal places, so only phrases whose trigger occurs again can hold
repeats, and most of a corpus is settled by counting triggers and phrases:

* a trigger that occurs once has no repeat around it;
* where a phrase occurs again, all its windows are repeats;
* the other phrases, at the edges of shared passages, are brought together by trigger, with one of each group of
  equal phrases, and their windows sorted.

Sorting by digests of the windows puts equal ones side by side, as a suffix array of the corpus would; their order
beyond that has no effect on what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.llm.textbytes import Block, SubstringKeys, blocks, map_batches
from sheetfold.session import ship_package
from sheetfold.sources.tables import read_table

TRIGGER_BYTES = 64
# Phrases of one trigger that a task compares at once; where there are more, each window is dealt by its own key.
_CROWD = 100_000
# A task sorts the windows of about so many phrases at once, and more only where one trigger has more.
_SORTED = 50_000


class Phrases(NamedTuple):
    """Runs of windows with one trigger: text, first and last window start, trigger place and key, and content key."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    place: np.ndarray
    trigger: np.ndarray
    content: np.ndarray


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def parse(block: Block, width: int) -> Phrases:
    """The phrases of a block's texts; texts shorter than ``width`` bytes have none."""
    keys = SubstringKeys(block.data)
    grams = keys.windows(TRIGGER_BYTES)
    if len(block.data) < width:
        none = np.zeros(0, np.int64)
        return Phrases(none, none, none, none, none.view(np.uint64), none.view(np.uint64))
    # The place in the low bits breaks ties, so that each window has one trigger even in periodic text.
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    place = _sliding_least(grams & ~low | np.arange(len(grams), dtype=np.uint64), width - TRIGGER_BYTES + 1) & low
    text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))[: len(place)]
    whole = np.arange(len(place)) + width <= block.bounds[text + 1]
    new = np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1]))
    start = np.flatnonzero(new)
    last = np.append(start[1:], len(place)) - 1
    start, last = start[whole[start]], last[whole[start]]
    place = place[start].astype(np.int64)
    return Phrases(text[start], start, last, place, grams[place], keys(start, last + width))


def _triggers(texts: DataFrame, width: int) -> DataFrame:
    """``node``, ``trigger`` and ``content`` of every different phrase of a text, and how often it occurs there."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1)):
            found = parse(block, width)
            order = np.lexsort((found.content, found.text))
            text, content = found.text[order], found.content[order]
            first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (content[1:] != content[:-1]))[: len(text)])
            keys = [pa.array(x[order[first]].view(np.int64)) for x in (found.trigger, found.content)]
            times = pa.array(np.diff(np.append(first, len(text))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(block.first + text[first])), *keys, times], names=["node", "trigger", "content", "times"]
            )

    return map_batches(texts, "node binary, trigger long, content long, times long", run)


def _marks(triggers: DataFrame) -> DataFrame:
    """What is known of the phrases of each text whose trigger occurs again: ``node`` and ``marks``.

    The size of a mark is the number of phrases to compare with, for a phrase that occurs once. It is -1 for one that
    occurs again, and less in one text, whose phrase stands for all equal ones when others are compared with them.
    """
    again = triggers.groupBy("trigger").agg(
        F.sum("times").alias("n"), F.count("*").alias("size"), F.min("content").alias("low"), F.max("content").alias("high")
    )
    again = again.where("n > 1").select("trigger", "size", (F.col("low") == F.col("high")).alias("equal"))
    same = Window.partitionBy("trigger", "content")
    known = triggers.join(again, "trigger").select(
        "node", "content", "size", "equal", F.sum("times").over(same).alias("n"), F.min("node").over(same).alias("first")
    )
    size = F.when(F.col("equal"), -1).when(F.col("n") == 1, F.col("size")).when(F.col("node") == F.col("first"), -F.col("size")).otherwise(-1)
    return known.select("node", "content", size.alias("size")).groupBy("node").agg(F.collect_list(F.struct("content", "size")).alias("marks"))


def _known(found: Phrases, contents: pa.Array, sizes: pa.Array) -> np.ndarray:
    """For each phrase the size of its mark, the least where texts of a batch have several, and 0 without one."""
    keys, size = contents.to_numpy(zero_copy_only=False).view(np.uint64), sizes.to_numpy(zero_copy_only=False)
    order = np.lexsort((size, keys))
    keys, size = np.append(keys[order], np.uint64(0)), np.append(size[order], 0)
    at = np.searchsorted(keys[:-1], found.content)
    return np.where(keys[at] == found.content, size[at], 0)


_MARKS = "array<struct<content:long,size:long>>"
_RANGES = "array<struct<first:long,last:long>>"


def _edges(marked: DataFrame, width: int, crowd: int) -> DataFrame:
    """The different phrases that share a trigger, with their bytes.

    Phrases of a trigger with more than ``crowd`` come as single windows instead, without bytes: ``part`` is the key.
    """

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        marks = batch.column(3).flatten()
        for block in blocks(batch.column(1)):
            found = parse(block, width)
            size = _known(found, marks.field("content"), marks.field("size"))
            mixed = np.flatnonzero((size > 0) | (size < -1))
            mixed = mixed[np.unique(found.content[mixed], return_index=True)[1]]

            def rows(phrase: np.ndarray, start: np.ndarray, part: np.ndarray, content: pa.Array) -> pa.RecordBatch:
                text = found.text[phrase]
                return pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(block.first + text)), pa.array(found.trigger[phrase].view(np.int64)),
                        pa.array(part), pa.array(start - block.bounds[text]), content,
                    ],
                    names=["node", "trigger", "part", "begin", "content"],
                )

            few, many = mixed[np.abs(size[mixed]) <= crowd], mixed[np.abs(size[mixed]) > crowd]
            content = [block.data[a : b + width].tobytes() for a, b in zip(found.first[few], found.last[few], strict=True)]
            yield rows(few, found.first[few], np.zeros(len(few), np.int64), pa.array(content, pa.binary()))
            keys = SubstringKeys(block.data) if len(many) else None
            for at in range(0, len(many), 1024):
                some = many[at : at + 1024]
                counts = found.last[some] - found.first[some] + 1
                start = np.arange(counts.sum()) + np.repeat(found.first[some] - np.cumsum(counts) + counts, counts)
                none = pa.repeat(pa.scalar(b"", pa.binary()), len(start))
                yield rows(np.repeat(some, counts), start, keys(start, start + width).view(np.int64), none)

    return map_batches(marked, "node binary, trigger long, part long, begin long, content binary", run)


def _whole_triggers(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[pa.RecordBatch]]:
    """Divide rows sorted by ``trigger`` and ``part`` into lists of about ``rows`` rows; equal ones stay together."""
    held, count, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in ("trigger", "part")])
        if count >= rows:
            before = np.column_stack([last, keys[:, :-1]])
            new = np.flatnonzero((keys != before).any(axis=0))
            if len(new):
                yield [*held, batch.slice(0, new[0])]
                held, count, batch = [], 0, batch.slice(new[0])
        held.append(batch)
        count += batch.num_rows
        last = keys[:, -1]
    if held:
        yield held


def _repeats(edges: DataFrame, width: int) -> DataFrame:
    """Of each phrase or single window, the ranges of window starts that occur again: ``node`` and ``ranges``."""
    ship_package(edges.sparkSession)

    def compare(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, rows, starts, keys, count = [], [], [], [], 0
        for batch in batches:
            begin, part = batch.column(1).to_numpy(), batch.column(3).to_numpy()
            texts = batch.column(2).cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            for at in range(0, len(texts), 2048):
                ends = bounds[at : at + 2049]
                data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
                ends = ends - ends[0]
                row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: max(len(data) - width + 1, 0)]
                start = np.arange(len(row)) - ends[row]
                mine = start + width <= np.diff(ends)[row]
                rows.append((count + at + row[mine]).astype(np.int32))
                starts.append(start[mine] + begin[at + row[mine]])
                keys.append(SubstringKeys(data).windows(width)[mine])
            single = np.flatnonzero(np.diff(bounds) == 0)
            rows.append(single.astype(np.int32) + np.int32(count))
            starts.append(begin[single])
            keys.append(part[single].view(np.uint64))
            nodes.append(batch.column(0))
            count += len(texts)
        row, start, key = (np.concatenate(x) for x in (rows, starts, keys))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(key), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        row, start = row[again], start[again]
        new = np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))[: len(row)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row))[: len(first)] - 1
        phrase = np.flatnonzero(np.append(True, row[first][1:] != row[first][:-1])[: len(first)])
        owners = pa.chunked_array(nodes).take(pa.array(row[first[phrase]])).combine_chunks()
        ranges = pa.StructArray.from_arrays([pa.array(start[first]), pa.array(start[last])], names=["first", "last"])
        ranges = pa.ListArray.from_arrays(np.append(phrase, len(first)).astype(np.int32), ranges)
        for at in range(0, len(phrase), 1 << 16):
            yield pa.RecordBatch.from_arrays([owners[at : at + (1 << 16)], ranges[at : at + (1 << 16)]], names=["node", "ranges"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_triggers(batches, _SORTED):
            yield from compare(group)

    dealt = edges.repartition("trigger", "part").sortWithinPartitions("trigger", "part")
    dealt = dealt.select("node", "begin", "content", "part", "trigger")
    return dealt.mapInArrow(run, f"node binary, ranges {_RANGES}")


def _cut(marked: DataFrame, width: int) -> DataFrame:
    """Remove the repeats from each text: its removed spans and the bytes that stay."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        marks, ranges = batch.column(3).flatten(), batch.column(4)
        for block in blocks(batch.column(1)):
            n = len(block.bounds) - 1
            found = parse(block, width)
            equal = _known(found, marks.field("content"), marks.field("size")) < 0
            first, last = [found.first[equal]], [found.last[equal]]
            own = ranges.slice(block.first, n)
            shift = np.repeat(block.bounds[:-1], own.value_lengths().fill_null(0).to_numpy())
            for side, name in ((first, "first"), (last, "last")):
                side.append(own.flatten().field(name).to_numpy(zero_copy_only=False) + shift)
            copied = np.flatnonzero((batch.column(2).slice(block.first, n).to_numpy() > 1) & (np.diff(block.bounds) >= width))
            first = np.concatenate([*first, block.bounds[copied]]).astype(np.int64)
            last = np.concatenate([*last, block.bounds[copied + 1] - width]).astype(np.int64)
            steps = np.bincount(first, minlength=len(block.data) + 1) - np.bincount(last + width, minlength=len(block.data) + 1)
            gone = np.cumsum(steps)[:-1] > 0
            spans, kept = [], []
            for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True):
                edge = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                spans.append([{"start": int(x), "end": int(y)} for x, y in edge.reshape(-1, 2)])
                kept.append(block.data[a:b][~gone[a:b]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, n), pa.array(np.diff(block.bounds)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
                ],
                names=["node", "n_bytes", "removed", "kept"],
            )

    return map_batches(marked, "node binary, n_bytes long, removed array<struct<start:long,end:long>>, kept binary", run)


def remove_repeats(docs: DataFrame, width: int = 200, text: str = "text", crowd: int = _CROWD) -> DataFrame:
    """Remove from whole texts every byte covered by a ``width``-byte string that also starts elsewhere.

    Adds to the rows of ``docs``, less ``text``: ``n_bytes``, ``removed`` (byte spans) and ``kept`` (the
    remaining bytes, which may begin or end within a character). Earlier columns of those names are replaced.
    Matches lie within one text; places in the same text count as elsewhere. Equal texts of ``width`` bytes or
    more are removed whole, in every row. Null texts count as empty. ``crowd`` bounds the phrases that are
    compared at once, and has no effect on the result.
    """
    whole, key = F.coalesce(F.col(text), F.lit("")), "text digest"
    digest = F.unhex(F.md5(whole)).alias("node")
    # Each distinct text is shuffled once, and all steps below read that shuffle.
    texts = docs.select(digest, whole.alias("text")).groupBy("node").agg(F.max("text").alias("text"), F.count("*").alias("copies"))
    marked = texts.join(_marks(_triggers(texts, width)), "node", "left").select("node", "text", "copies", F.coalesce("marks", F.array().cast(_MARKS)).alias("marks"))
    ranges = _repeats(_edges(marked, width, crowd), width).groupBy("node").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    none = F.array().cast(_RANGES)
    cut = _cut(marked.join(ranges, "node", "left").withColumn("ranges", F.coalesce("ranges", none)), width)
    rest = docs.drop("n_bytes", "removed", "kept").withColumn(key, digest).drop(text)
    return rest.join(cut.withColumnRenamed("node", key), key).drop(key)


def trimmed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated passages, and a digest of what stays without them."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
