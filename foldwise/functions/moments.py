"""Sufficient statistics for linear methods: count, means and centred cross-products."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Relative tolerance below which a difference is treated as floating-point noise.
NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """Moments of a set of columns. Adding two instances gives the moments of their combined rows.

    Cross-products are mean-centred, so large offsets cause no loss of precision and the scatter of a
    constant column is exactly 0.
    """

    n: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_cols: int) -> Moments:
        return cls(0.0, np.zeros(n_cols), np.zeros((n_cols, n_cols)))

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray | None = None) -> Moments:
        """Compute moments from the rows of a matrix, with optional frequency weights. Weights must be positive."""
        if len(values) == 0:
            return cls.empty(values.shape[1])
        weights = np.ones(len(values)) if weights is None else weights
        n = float(weights.sum())
        shifted = values - values[0]
        offset = weights @ shifted / n
        shifted -= offset
        return cls(n, values[0] + offset, (shifted.T * weights) @ shifted)

    @classmethod
    def from_sums(cls, sums: np.ndarray, center: np.ndarray) -> Moments:
        """Build moments from the Gram matrix of `[1, X - center]`."""
        n = float(sums[0, 0])
        totals = sums[0, 1:]
        products = sums[1:, 1:]
        if n == 0:
            return cls.empty(len(center))
        scatter = products - np.outer(totals, totals) / n
        has_variance = np.diag(scatter) > NOISE_TOLERANCE * np.diag(products)
        return cls(
            n, center + totals / n, scatter * np.outer(has_variance, has_variance)
        )

    @classmethod
    def unpack(cls, packed: Sequence[float]) -> Moments:
        n_cols = int(np.sqrt(len(packed) - 1))
        values = np.asarray(packed)
        return cls(
            float(values[0]),
            values[1 : n_cols + 1],
            values[n_cols + 1 :].reshape(n_cols, n_cols),
        )

    def pack(self) -> np.ndarray:
        """Flatten the moments into a single array for shuffling or storage."""
        return np.concatenate([[self.n], self.mean, self.scatter.ravel()])

    def __add__(self, other: Moments) -> Moments:
        if self.n == 0 or other.n == 0:
            return other if self.n == 0 else self
        n = self.n + other.n
        if n == 0:
            return Moments.empty(len(self.mean))
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    def __sub__(self, other: Moments) -> Moments:
        return self + Moments(-other.n, other.mean, -other.scatter)

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at `indices`, in the order given."""
        return Moments(
            self.n, self.mean[list(indices)], self.scatter[np.ix_(indices, indices)]
        )

    @property
    def sd(self) -> np.ndarray:
        """Sample standard deviations; 0 with fewer than two rows."""
        return np.sqrt(np.diag(self.scatter) / max(self.n - 1, 1))

    @property
    def inverse_sd(self) -> np.ndarray:
        """Scale factors that standardise each column; 0 for a constant column."""
        sd = self.sd
        return np.divide(1, sd, out=np.zeros_like(sd), where=sd > 0)

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix; NaN for a constant column."""
        norm = np.sqrt(np.diag(self.scatter))
        norm = np.where(norm > 0, norm, np.nan)
        return np.clip(self.scatter / np.outer(norm, norm), -1, 1)
