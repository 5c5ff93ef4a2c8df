"""A fixed lookup table from 64-bit keys to values, read for millions of keys at a time."""

from __future__ import annotations

import numpy as np

from sheetfold.llm.textbytes import mix


class KeyTable:
    """Values by key, in an open-addressed table at most half full. Keys are distinct; all lookups are vectorised."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        self._row = np.full(1 << bits, -1, np.int32)
        self._keys, self._values = np.append(keys.astype(np.uint64), np.uint64(0)), values
        row = np.arange(len(keys), dtype=np.int32)
        slot = self._slot(keys.astype(np.uint64))
        while len(row):
            free = self._row[slot] < 0
            self._row[slot[free]] = row[free]
            left = self._row[slot] != row
            row, slot = row[left], (slot[left] + 1) & self._last

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> self._shift).astype(np.int64)

    def __call__(self, keys: np.ndarray, missing: float) -> np.ndarray:
        """The values of ``keys``, ``missing`` where the table has none."""
        slot = self._slot(keys)
        row = self._row[slot]
        open_ = np.flatnonzero((row >= 0) & (self._keys[row] != keys))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self._last
            row[open_] = self._row[slot[open_]]
            open_ = open_[(row[open_] >= 0) & (self._keys[row[open_]] != keys[open_])]
        found = np.full(len(keys), missing, np.result_type(self._values, np.float32))
        hit = row >= 0
        found[hit] = self._values[row[hit]]
        return found
