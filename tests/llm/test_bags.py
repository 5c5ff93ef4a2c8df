"""Packed training examples come back whole and take less room than their arrays."""

import numpy as np

from sheetfold.llm.bags import pack, unpack


def test_packed_examples_are_small_and_come_back_unchanged():
    # Made-up example: features in rising order with few different values.
    draw = np.random.default_rng(1)
    keys = np.unique(draw.integers(0, 1 << 16, 800)).astype(np.int32)
    values = (draw.integers(1, 4, len(keys)) / 1500).astype(np.float32)
    data = pack(keys, values)
    assert len(data) < 4 * len(keys)
    assert all(np.array_equal(a, b) and a.dtype == b.dtype for a, b in zip(unpack(data), (keys, values), strict=True))
    assert [len(x) for x in unpack(pack(keys[:0], values[:0]))] == [0, 0]
