"""Shingle sets and their b-bit MinHash signatures (Li and König, "b-Bit minwise hashing", 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tabprep import defaults
from tabprep.llm.arrays import (
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    run_starts,
)
from tabprep.llm.words import RollingHash, WordSpans


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Attributes:
        threshold_percent: Minimum Jaccard similarity for two shingle sets to be linked as near duplicates.
        shingle_words: Words per shingle, after ASCII lowercasing. A shorter text becomes a single shingle.
        n_bands: Number of LSH bands. A pair becomes a candidate if any band matches. With the defaults, the
            probability that none matches is 5e-6 exactly at the threshold and 5e-8 at 80% similarity.
        band_rows: MinHash values per band, all of which must agree for the band to match.
        bits: Number of low bits of each MinHash value stored in the signature: 1, 2, 4 or 8.
        miss_rate: Maximum false negative rate of the signature estimate for a pair exactly at the threshold.
    """

    threshold_percent: int = 75
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 4
    bits: int = 2
    miss_rate: float = 1e-7
    seed: int = defaults.SEED

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.n_hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the signature must fill whole 64-bit words"
            )
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("threshold_percent must be above 0 and at most 100")

    @property
    def n_hashes(self) -> int:
        """The number of MinHash values per signature."""
        return self.n_bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text as a flat array with offsets."""
        words = WordSpans.split(texts, lower=True)
        widths = np.minimum(words.counts(), self.shingle_words)
        counts = np.where(widths > 0, words.counts() - widths + 1, 0)
        shingles = RollingHash(words.hashes()).windows(
            ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
        )
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        distinct_indices = run_starts(list_parent_indices(offsets), shingles)
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under every permutation, rehashed so that the low bits are independent."""
        salts = mix64(
            np.arange(self.n_hashes, dtype=np.uint64) + mix64(np.array([self.seed])) + 1
        )
        values = shingles.astype(np.uint32) | 1
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(non_empty), self.n_hashes), np.uint64)
        for hash_index, multiplier in enumerate(salts.astype(np.uint32) | 1):
            min_hashes[non_empty, hash_index] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(min_hashes + salts)

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Compute one LSH bucket key per band from the full-width MinHash values."""
        return (
            min_hashes.reshape(-1, self.n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Build signatures by packing the low bits of the MinHash values into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (min_hashes & (1 << self.bits) - 1).reshape(
            -1, self.n_hashes // len(shifts), len(shifts)
        )
        return np.bitwise_or.reduce(low_bits << shifts, axis=2)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity for each pair of signatures from the number of mismatched b-bit values."""
        diff_bits = left ^ right
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        low_bit_mask = (2**64 - 1) // (2**self.bits - 1)
        return self._similarity(np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1))

    def least_estimate(self) -> float:
        """Return the estimate cutoff that rejects a pair at the threshold with probability at most ``miss_rate``."""
        n = self.n_hashes
        p_mismatch = (1 - self.threshold_percent / 100) * (1 - 0.5**self.bits)
        probabilities = (
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n, -1, -1)
        )
        return self._similarity(
            n - sum(tail <= self.miss_rate for tail in accumulate(probabilities))
        )

    def _similarity(self, n_mismatches: np.ndarray | int) -> np.ndarray | float:
        """Convert a mismatch count to a similarity, correcting for the low-bit collision rate of ``1 / 2 ** bits``."""
        return 1 - n_mismatches / (self.n_hashes * (1 - 0.5**self.bits))
