"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
64-bit hashes are used in place of the original values: the probability of any collision among a billion values is 3%.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabprep.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flat_bytes,
    list_sums,
    mix64,
    lengths_to_offsets,
    ranges,
)


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of the words in a batch of texts.

    Attributes:
        data: The concatenated bytes of all texts.
        bounds: The offsets of the texts in ``data``.
        starts: The start offset of each word (inclusive).
        ends: The end offset of each word (exclusive).
        offsets: The offsets of the texts in ``starts``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, lower: bool = False) -> WordSpans:
        """Split texts into words, optionally lowercasing ASCII letters first. A null text has no words."""
        data, bounds = flat_bytes(texts)
        if lower:
            data = data | ((data - ord("A") < 26).view(np.uint8) << 5)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[bounds] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        return cls(
            data,
            bounds,
            starts,
            np.flatnonzero(in_word & ~mid_word[1:]) + 1,
            np.searchsorted(starts, bounds),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        lengths = self.ends[indices] - self.starts[indices]
        data = self.data[ranges(self.starts[indices], lengths)]
        return binary_array(data, lengths_to_offsets(lengths)).cast(pa.large_string())

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(is_continuation(self.data)), byte_offsets
        )


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            mix64(blocks[positions] << 64 - 8 * np.minimum(remaining, 8)) + remaining
        )

    hashes = hash_blocks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], n_extra_blocks) + 8 * ranges(
        1, n_extra_blocks
    )
    hashes[long_spans] += list_sums(
        hash_blocks(positions, np.repeat(ends[long_spans], n_extra_blocks) - positions),
        lengths_to_offsets(n_extra_blocks),
    )
    return hashes


class RollingHash:
    """A polynomial rolling hash over a sequence of hashes. Hashing a window of any length takes constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), GOLDEN_GAMMA, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(
            len(values), pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64
        ).cumprod()

    def windows(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of ``values[start : start + length]`` for each start."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )
