"""Text columns as byte arrays: the vectorised word and substring hashing that the text operators share.

A batch of texts is handled in blocks of about a megabyte, so the working arrays of a task stay small
whatever the batch holds; a longer text forms a block of its own. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sheetfold.session import ship_package

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)

# White space that separates words: space and the control characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


class Block(NamedTuple):
    """Texts ``first``, ``first + 1``, ... of a batch; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a block: the text each belongs to, its byte range and a 64-bit key of its bytes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The UTF-8 bytes of ``texts`` in blocks of whole texts, about ``size`` bytes each."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield Block(row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        for i, base in enumerate((_BASE, np.uint64(pow(int(_BASE), -1, 1 << 64)))):
            steps = np.full(size, base)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly, so that any of their bits can serve as a hash."""
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX
    keys = (keys ^ (keys >> np.uint64(29))) * _BASE
    return keys ^ (keys >> np.uint64(32))


class SubstringKeys:
    """64-bit keys of any byte ranges of ``data`` from one pass over it (a polynomial hash)."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER_CODES if lower else _CODES)[data] * up[:-1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, width: int) -> np.ndarray:
        """Keys of all ranges of ``width`` bytes, by where they start."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)


def words(block: Block, lower: bool = False) -> Words:
    """The words of a block; ``lower`` gives A-Z and a-z the same keys."""
    data, bounds = block.data, block.bounds
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(bounds, start, "right") - 1
    return Words(text, start, end, SubstringKeys(data, lower)(start, end))


def follow(keys: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Keys of sequences: ``keys`` followed by ``then``."""
    return mix(keys * _MIX + then)


def map_batches(
    frame: DataFrame, schema: StructType | str, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``frame`` inside its tasks."""
    ship_package(frame.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return frame.mapInArrow(run, schema)
