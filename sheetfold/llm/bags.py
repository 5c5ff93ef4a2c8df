"""Sparse training examples as compressed bytes.

A sample's examples all go to the program that trains on them. Packed, they take a fraction of its memory on the way.
"""

from __future__ import annotations

import zlib

import numpy as np


def pack(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Keys (32-bit integers, best in rising order) and their values (kept to single precision)."""
    steps = np.diff(keys.astype(np.int32), prepend=np.int32(0))
    return zlib.compress(steps.tobytes() + values.astype(np.float32).tobytes(), 1)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Inverse of pack."""
    data = zlib.decompress(data)
    n = len(data) // 8
    return np.cumsum(np.frombuffer(data, np.int32, n), dtype=np.int32), np.frombuffer(data, np.float32, n, 4 * n)
