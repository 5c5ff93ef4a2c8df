"""SentencePiece encoding and decoding of whole texts through a table of distinct marked words.

SentencePiece writes a marker for every space, and in models trained to split at white space no piece
continues past a marker that follows other characters. A text is then a sequence of marked words that
are segmented independently: each distinct one is segmented once and its ids are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from sheetfold.llm.chunktable import ChunkTable
from sheetfold.llm.textbytes import BLOCK_BYTES, map_batches
from sheetfold.llm.tokenfiles import tokenizer_file
from sheetfold.sources.tables import read_table

MARKER = "▁"
_MARKED = re.compile(" +[^ ]*")


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker and with spaces for the others."""
    if not text:
        return []
    text = text.replace(MARKER, " ")
    if "  " in text or text[0] == " ":
        return [word[1:] for word in _MARKED.findall(" " + text)]
    return text.split(" ")


class PieceCodec:
    """Encodes and decodes texts with one SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        for i in range(self._model.get_piece_size()):
            if MARKER in self._model.id_to_piece(i).lstrip(MARKER):
                raise ValueError("pieces of this model cross white space; marked words can't be segmented alone")
        self._end = self._model.eos_id()
        self._table = ChunkTable(self._segment)
        self._decoded: list[str] = []

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._model.encode(words, num_threads=1)
        if "" in words:  # a last marker with no word after it
            found[words.index("")] = [self._model.piece_to_id(MARKER)]
        self._new = self._model.decode(found, num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, lengths.sum()), lengths

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
        """Of every text: its ids with an end id, and what they decode to."""
        split = [marked_words(text) for text in texts]
        codes, new = self._table.codes([word for words in split for word in words])
        if new:
            if len(self._table) == len(new):
                self._decoded = []
            self._decoded += self._new
        ids, ends = self._table.join(codes)
        ends, codes, at = np.append(0, ends), codes.tolist(), 0
        for words in split:
            to = at + len(words)
            yield np.append(ids[ends[at] : ends[to]], np.int32(self._end)), " ".join([self._decoded[c] for c in codes[at:to]])
            at = to


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """The codec of this task's Python process, with the chunks that it has met."""
    return PieceCodec(model)


def runs(texts: list[str], size: int = BLOCK_BYTES) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``size`` characters, so that a task splits few at a time."""
    run, length = [], 0
    for text in texts:
        run.append(text)
        length += len(text)
        if length >= size:
            yield run
            run, length = [], 0
    if run:
        yield run


def encode_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: ``key``, ``ids`` (with an end id, no start id) and ``decoded`` text.

    A null text counts as empty and gets the end id only. Rows with a repeated or null key are kept as
    they are; other columns are left out, so their names can't clash. ``model_file`` is read on the driver.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    schema = StructType([docs.schema[key]]).add("ids", ArrayType(IntegerType(), False)).add("decoded", StringType())

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codec, row = _codec(model), 0
        for run in runs([x or "" for x in batch.column(1).to_pylist()]):
            ids, decoded = zip(*codec.encode(run), strict=True)
            bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(run)), pa.ListArray.from_arrays(bounds, np.concatenate(ids)), pa.array(decoded, pa.string())],
                names=schema.names,
            )
            row += len(run)

    return map_batches(docs.select(key, text), schema, encode)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and decoded text, to compare runs and tokeniser versions."""
    coded = encode_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
