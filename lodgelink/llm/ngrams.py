"""Hashed n-grams of byte strings."""

from __future__ import annotations

import numpy as np


def hashed_ngrams(data: bytes, n: int, bits: int, seed: int = 1) -> np.ndarray:
    """A number below 2^bits for every run of ``n`` bytes."""
    values = np.frombuffer(data, np.uint8).astype(np.uint32)
    size = max(0, len(values) - n + 1)
    hashes = np.full(size, seed, np.uint32)
    for i in range(n):
        hashes = (hashes ^ values[i : i + size]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
    return (hashes >> np.uint32(32 - bits)).astype(np.int64)
