"""A table of distinct text chunks: each chunk is tokenised once, texts are put together by position."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class ChunkTable:
    """Token ids (and, if wanted, decoded text) of the distinct chunks that a task has met.

    ``tokenize`` maps a list of chunks to all their ids, in order, and the number of ids of each; ``order`` is the
    key by which the list is sorted, if at all. The table is emptied when it holds more than ``max_chunks``, which
    bounds a task's memory and never changes a result.
    """

    def __init__(
        self,
        tokenize: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        max_chunks: int = 1_000_000,
        order: Callable[[str], bool] | None = None,
    ):
        self._tokenize, self._max, self._order = tokenize, max_chunks, order
        self._clear()

    def _clear(self) -> None:
        self._code: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self._code)

    def codes(self, chunks: list[str]) -> tuple[np.ndarray, list[str]]:
        """The table position of every chunk, and the chunks that were new, in table order."""
        if len(self._code) > self._max:
            self._clear()
        new = list(set(chunks).difference(self._code))
        if new:
            if self._order:
                new.sort(key=self._order)
            ids, lengths = self._tokenize(new)
            self._code.update(zip(new, range(len(self._code), len(self._code) + len(new)), strict=True))
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])
        return np.fromiter(map(self._code.__getitem__, chunks), np.int64, len(chunks)), new

    def join(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence of chunks, joined in order, and where each chunk's ids end."""
        lengths = self._ends[codes + 1] - self._ends[codes]
        ends = np.cumsum(lengths)
        shift = np.repeat(self._ends[codes] - (ends - lengths), lengths)
        return self._ids[shift + np.arange(len(shift))], ends
