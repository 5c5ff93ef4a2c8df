"""Quality rules on repetition within a text, from the suffix array of its words.

The suffix array puts equal word sequences of a text side by side. The longest common prefix of neighbours
tells how far each position repeats another one; these intervals are the maximal repeated passages. Their
union must not cover too much of the text, and none may be too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from sheetfold.llm.textbytes import SPACE, Block, SubstringKeys, Words, blocks, follow, map_batches, words
from sheetfold.sources.tables import read_table

# Characters that fill junk pages: list marks, currency, markup and table bars.
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
WINDOW = 5
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeat_lengths(found: Words) -> np.ndarray:
    """For every word: how many words from it on also follow another place of the same text.

    Builds the suffix array by prefix doubling: at each level, only suffixes still tied are sorted again by
    what follows. The ranks of all levels then give the common prefixes of neighbours by halving steps.
    """
    n = len(found.key)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.searchsorted(found.text, found.text, "right")
    _, group, size = np.unique(follow(found.key, found.text.astype(np.uint64)), return_inverse=True, return_counts=True)
    rank = np.append((np.cumsum(size) - size)[group], -1).astype(np.int32)
    levels, tied, width = [rank], np.flatnonzero(size[group] > 1), 1
    repeated = tied
    while len(tied):
        then = np.where(tied + width < ends[tied], rank[np.minimum(tied + width, n)], -1)
        order = np.argsort((rank[tied].astype(np.int64) << 32) + then + 1, kind="stable")
        tied, then = tied[order], then[order]
        old = rank[tied]
        new_group = np.append(True, old[1:] != old[:-1])
        new_run = new_group | np.append(True, then[1:] != then[:-1])
        at = np.arange(len(tied))
        group_start = np.maximum.accumulate(np.where(new_group, at, 0))
        run_start = np.maximum.accumulate(np.where(new_run, at, 0))
        rank = rank.copy()
        rank[tied] = old + (run_start - group_start)
        levels.append(rank)
        alone = new_run & np.append(new_run[1:], True)
        tied = tied[~alone]
        width *= 2
    suffixes = repeated[np.argsort(rank[repeated])]
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(left), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        ranks = levels[depth]
        same = ranks[np.minimum(left + common, n)] == ranks[np.minimum(right + common, n)]
        common += same.astype(np.int64) << depth
    lengths = np.zeros(n, np.int64)
    lengths[right] = common
    lengths[left] = np.maximum(lengths[left], common)
    return lengths


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in the union of the ranges."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def _repeated_lines(block: Block) -> np.ndarray:
    """Per text: lines with a word in them that equal an earlier line."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.sort(np.concatenate([block.bounds[:-1], breaks + 1]))
    text = np.searchsorted(block.bounds[:-1], start, "right") - 1
    # A line feed that ends a text is followed by an empty line, which lies where the next text starts.
    end = np.append(start[1:], len(block.data))
    end = np.where((end > start) & (end > 0) & (block.data[np.maximum(end, 1) - 1] == 10), end - 1, end) if len(block.data) else end
    solid = np.append(0, np.cumsum(~SPACE[block.data]))
    keep = solid[end] > solid[start]
    start, end, text = start[keep], end[keep], text[keep]
    lines = np.bincount(text, minlength=len(block.bounds) - 1)
    keys = SubstringKeys(block.data)(start, end)
    _, first = np.unique(follow(keys, text.astype(np.uint64)), return_index=True)
    return lines - np.bincount(text[first], minlength=len(lines))


def measure(block: Block, min_repeat: int) -> list[np.ndarray]:
    """Per text: the counts in ``COLUMNS``, the share of characters in repeats, and the longest repeat in words."""
    n = len(block.bounds) - 1
    found = words(block)
    sums = lambda flags: np.append(0, np.cumsum(flags))
    chars = sums((block.data & 0xC0) != 0x80)
    symbols = sums(SYMBOLS[block.data])[block.bounds]
    word_chars = chars[found.end] - chars[found.start]
    per_text = lambda weights=None: np.bincount(found.text, weights, n).astype(np.int64)
    total = per_text(word_chars)
    lengths = repeat_lengths(found)
    windows = np.flatnonzero(lengths >= WINDOW)
    in_windows = covered(windows, np.full(len(windows), WINDOW), len(lengths))
    repeats = np.flatnonzero(lengths >= min_repeat)
    in_repeats = covered(repeats, lengths[repeats], len(lengths))
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, found.text[repeats], lengths[repeats])
    return [
        per_text(), total, np.diff(symbols), _repeated_lines(block), per_text(in_windows),
        per_text(word_chars * in_repeats) / np.maximum(total, 1), longest,
    ]


def repetition_rules(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_repeat: int = 5,
    max_covered: float = 0.2,
    max_longest: int = 100,
) -> DataFrame:
    """Measure every whole text and decide whether it repeats itself too much.

    Returns ``key``, the counts, ``repeated_share`` (of the characters in words, those in passages of at least
    ``min_repeat`` words that occur again in the text), ``longest_repeat`` (in words), ``base_failed`` (under 10
    words, or over a fifth of them in repeated 5-word windows) and ``kept``. Texts that are null, empty or
    white space have no words and fail. Repeated or null keys give a row each; other columns are left out.
    """
    schema = StructType([docs.schema[key]])
    for name in COLUMNS:
        schema = schema.add(name, LongType())
    schema = schema.add("repeated_share", DoubleType()).add("longest_repeat", LongType())
    schema = schema.add("base_failed", BooleanType()).add("kept", BooleanType())

    def judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1)):
            columns = measure(block, min_repeat)
            n_words, repeat_words, share, longest = columns[0], columns[4], columns[5], columns[6]
            failed = (n_words < 10) | (100 * repeat_words > 20 * n_words)
            kept = ~failed & (share <= max_covered) & (longest <= max_longest)
            keys = batch.column(0).slice(block.first, len(n_words))
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, [*columns, failed, kept])], names=schema.names)

    return map_batches(docs.select(key, text), schema, judge)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The repetition rules applied to every document."""
    return repetition_rules(read_table(spark, folder, "documents"))
