"""Keyed pseudorandom permutation of [0, size) for any size, without a lookup table or a sort."""

from __future__ import annotations

import hashlib

import numpy as np

from foldwise.llm.text import mix64

ROUNDS = 8


class FeistelPermutation:
    """Permutation of [0, size) using a Feistel network with cycle-walking (Black and Rogaway 2002).

    The network's domain is `size` rounded up to a power of four. It is reapplied until the value is below `size`,
    which takes fewer than four applications on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys)

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        mask = np.uint64((1 << self._half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
