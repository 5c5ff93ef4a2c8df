"""Packing tokenised documents into training sequences of a fixed length, with best-two-fit.

Documents of one length are interchangeable, so the packing is planned on the number of pieces of each
length: a table of at most ``capacity`` rows whatever the corpus holds. The plan lists kinds of sequences
and how often each occurs; every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
from tokenizers import Tokenizer

from sheetfold.llm.chunktable import ChunkTable
from sheetfold.llm.textbytes import map_batches
from sheetfold.llm.tokenfiles import tokenizer_file
from sheetfold.session import ensure_checkpoint_dir
from sheetfold.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
# Texts are split into words in runs of about this many bytes.
_RUN_BYTES = 1 << 19


class WordCodec:
    """Token ids of texts with a tokenizer that drops white space, so that words are tokenised alone.

    A word of letters before punctuation is two parts, which the tokenizer never joins and which occur in many
    words; A-Z in it count as a-z, as they do for the tokenizer. Any other word is one part.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self._closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._words, self._parts = ChunkTable(self._split), ChunkTable(self._tokenize, order=str.isalpha)

    def _tokenize(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, those of letters alone last, and the number of ids of each."""
        letters = bisect_left(parts, True, key=str.isalpha)
        found = [self._any_parts(parts[:letters]), self._letter_parts(parts[letters:])]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _letter_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each part gives at least one closing token, so if there are as many as parts, each closes its part."""
        [found] = self._tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)
        ids = np.array(found.ids, np.int32)
        last = np.flatnonzero(self._closes[ids])
        return (ids, np.diff(last, prepend=-1)) if len(last) == len(parts) else self._any_parts(parts)

    def _any_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts as one text, dealt to the parts by where each token starts in it."""
        [found] = self._tokenizer.encode_batch([" ".join(parts)], add_special_tokens=False)
        starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
        at = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        return np.array(found.ids, np.int32), np.diff(np.searchsorted(at, starts))

    def _split(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, in order, and the number of ids of each."""
        parts = []
        for word in words:
            stem = word.rstrip(punctuation)
            # A few letters become a letter and a mark for the tokenizer, which would join the punctuation.
            if stem.isalpha() and (stem.isascii() or normalize("NFC", stem).lower().isalpha()):
                parts.append(stem.lower() if stem.isascii() else stem)
                parts.append(word[len(stem) :])
            else:
                parts.append(word)
                parts.append("")
        ids, ends = self._parts.join(self._parts.codes(parts)[0])
        return ids, np.diff(ends[1::2], prepend=0)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        distinct = split.flatten().dictionary_encode()
        codes, _ = self._words.codes(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, ends = self._words.join(codes[distinct.indices.to_numpy()])
        bounds = np.append(0, ends)[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield ids[start:end]


@lru_cache(maxsize=1)
def _codec(definition: str) -> WordCodec:
    """The codec of this task's Python process, with the chunks that it has met."""
    return WordCodec(definition)


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those over ``capacity`` tokens into pieces.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers) and, if asked for, ``ids``. A null or empty text is one piece
    that holds only the end id. Rows with repeated or null keys stay separate documents; other columns are
    left out. ``tokenizer`` is a definition file, read on the driver.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    schema = StructType([docs.schema[key]]).add("piece", IntegerType()).add("start", LongType())
    schema = schema.add("length", LongType()).add("ids_crc32", LongType())
    if with_ids:
        schema = schema.add("ids", ArrayType(IntegerType(), False))

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codec, rows, out = _codec(definition), [], []
        texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
        size = np.cumsum(pc.binary_length(texts).to_numpy()) // _RUN_BYTES
        runs = [0, *(np.flatnonzero(np.diff(size)) + 1), len(texts)]
        for first, stop in zip(runs[:-1], runs[1:], strict=True):
            for at, ids in enumerate(codec.encode(texts[first:stop]), first):
                ids = np.append(ids, end_id).astype("<i4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append(at)
                    out.append((piece, start, len(part), zlib.crc32(part.tobytes()), *([part] if with_ids else [])))
        columns = [pa.array(x, pa.list_(pa.int32()) if i == 4 else pa.int64()) for i, x in enumerate(zip(*out, strict=True))]
        columns[0] = columns[0].cast(pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names=schema.names)

    return map_batches(docs.select(key, text), schema, cut)


class _Lengths:
    """How many unpacked pieces there are of each length, with the lookups that packing needs."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    def below(self) -> np.ndarray:
        """For every room, the largest length still unpacked that fits (0: none)."""
        return np.maximum.accumulate(np.where(self.counts > 0, np.arange(len(self.counts)), 0))

    def best_pair(self, room: int) -> tuple[int, int]:
        """The two unpacked pieces that fill ``room`` most tightly."""
        first = np.flatnonzero(self.counts[: room + 1] > 0)
        second = self.below()[room - first]
        same = (second == first) & (self.counts[first] < 2)
        if same.any():
            second[same] = np.where(first[same] > 0, self.below()[first[same] - 1], 0)
        total = np.where(second > 0, first + second, 0)
        best = int(total.argmax()) if len(total) else 0
        return (int(first[best]), int(second[best])) if len(total) and total[best] else (0, 0)


def best_two_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Plan sequences for ``counts[n]`` pieces of each length ``n``: (lengths in a sequence, how many such).

    A sequence is filled greedily with the longest piece that fits. Then its smallest piece gives way to two
    unpacked ones whenever they fill the larger gap more tightly. A kind of sequence is used until one of its
    lengths runs out, so there are about as many kinds as lengths.
    """
    left, plan = _Lengths(counts.astype(np.int64).copy()), []
    left.counts[0] = 0
    while left.counts.any():
        content: list[int] = []
        gap = capacity
        while gap and (fit := int(left.below()[gap])):
            times = min(gap // fit, int(left.counts[fit]))
            content += [fit] * times
            left.counts[fit] -= times
            gap -= fit * times
        while gap:
            smallest = min(content)
            pair = left.best_pair(gap + smallest)
            if sum(pair) <= smallest:
                break
            content.remove(smallest)
            left.counts[smallest] += 1
            for length in pair:
                left.counts[length] -= 1
            content += pair
            gap += smallest - sum(pair)
        used, uses = np.unique(content, return_counts=True)
        more = int((left.counts[used] // uses).min())
        left.counts[used] -= more * uses
        plan.append((sorted(content, reverse=True), 1 + more))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): where the pieces of each length go, by their rank."""
    rows, ranks, sequence = [], {}, 0
    for content, times in plan:
        offset = 0
        for length in content:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset))
            ranks[length] = rank + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, salts: int = 64) -> DataFrame:
    """Give each row of ``pieces`` (with a ``length`` of 1 to ``capacity``) a ``sequence_id`` and an ``offset``.

    Places in a sequence follow each other without gaps from 0. The other columns stay; earlier columns of
    those two names are replaced. Ranks are taken within (length, salt), so a length that a third of all
    pieces share is dealt over ``salts`` groups. Pieces that fill a sequence need no rank. The input is
    written to the checkpoint folder first, since it is read twice and must not change in between.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    salt = F.pmod(F.xxhash64(*pieces.columns), F.lit(salts))
    salted = pieces.where(F.col("length") < capacity).withColumn("sequence_id", salt)
    groups = salted.groupBy("length", "sequence_id").count().toPandas().sort_values(["length", "sequence_id"])
    counts = np.bincount(groups["length"].astype(int), groups["count"], capacity + 1).astype(np.int64)
    places = _places(best_two_fit(counts, capacity))
    group_keys = (groups["length"] * salts + groups["sequence_id"]).to_numpy(np.int64)
    before = groups.groupby("length")["count"].cumsum().to_numpy(np.int64) - groups["count"].to_numpy(np.int64)
    place_keys = (places[:, 0] << 48) + places[:, 1]
    group = Window.partitionBy("length", "sequence_id").orderBy(*pieces.columns)
    ranked = salted.withColumn("offset", F.row_number().over(group).cast("long") - 1)
    names = full.columns
    at = {name: i for i, name in enumerate(ranked.columns)}

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        length, salt, rank = (batch.column(at[x]).to_numpy() for x in ("length", "sequence_id", "offset"))
        rank = rank + before[np.searchsorted(group_keys, length * salts + salt)]
        _, first, sequence, offset = places[np.searchsorted(place_keys, (length << 48) + rank, "right") - 1].T
        columns = [batch.column(i) for i in range(batch.num_columns - 2)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence + rank - first), pa.array(offset)], names=names)

    return full.unionByName(map_batches(ranked, full.schema, place))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise documents and pack their pieces into as few sequences as best-two-fit finds."""
    return pack(token_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json")))
