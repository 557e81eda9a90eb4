"""Eigendecomposition of a covariance matrix, which has one row per table column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Eigenvalues and explained variance ratios that differ by less than this are treated as equal.
NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Spectrum:
    """Eigenvalues in descending order, and their unit eigenvectors as columns. Empty for a zero matrix."""

    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, covariance: np.ndarray) -> Spectrum:
        """Decompose a symmetric matrix, choosing signs so each eigenvector's largest-magnitude entry is positive."""
        if not covariance.any():
            return cls(np.empty(0), np.empty((len(covariance), 0)))
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        max_abs_idx = (
            np.abs(eigenvectors) >= np.abs(eigenvectors).max(axis=0) - NOISE_TOLERANCE
        ).argmax(axis=0)
        signs = np.sign(eigenvectors[max_abs_idx, np.arange(len(eigenvalues))])
        return cls(eigenvalues[::-1], (eigenvectors * signs)[:, ::-1] + 0.0)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.values / self.values.sum()

    @property
    def cumulative(self) -> np.ndarray:
        """The cumulative explained variance ratio, ending at exactly 1."""
        cumulative_variance = self.values.cumsum()
        return cumulative_variance / cumulative_variance[-1:]

    def components_reaching(self, variance_ratio: float) -> int:
        """Return the minimum number of leading components that explain at least ``variance_ratio`` of the variance."""
        return min(
            int((self.cumulative < variance_ratio - NOISE_TOLERANCE).sum()) + 1,
            len(self.values),
        )

    def components_beyond(self, variance_ratio: float) -> int:
        """Return one plus the number of components whose cumulative ratio is at most ``variance_ratio``."""
        return int((self.cumulative <= variance_ratio).sum()) + 1

    def rows(self) -> list[tuple[int, float, float, float]]:
        """Return each component's 1-based index, eigenvalue, explained variance ratio and cumulative ratio."""
        return list(
            zip(
                range(1, len(self.values) + 1),
                self.values,
                self.explained,
                self.cumulative,
            )
        )
