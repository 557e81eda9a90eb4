"""NumPy helpers for ragged arrays, represented as flat values plus offsets that delimit one list per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd 64-bit constants of the SplitMix64 generator: its increment and the two multipliers of its finalizer.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list. Empty lists sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    result = np.zeros((len(non_empty), *values.shape[1:]), sums.dtype)
    result[non_empty] = sums
    return result


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column differs from the previous row, starting with 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning the codes and the distinct values in order of first appearance."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    order = np.argsort(keys)
    indices = np.empty(len(keys), np.int64)
    indices[order] = np.minimum(
        np.searchsorted(sorted_values, keys[order]), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == keys, indices, -1)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 64-bit hashes as unsigned integers, returning the sorted hashes and their original indices.

    Sorting values is several times faster than argsort, so the indices are packed into the low bits. A second sort,
    which is fast on nearly sorted input, reorders the few hashes that differ only in those bits.
    """
    hashes, index_mask = hashes.view(np.uint64), np.uint64(
        (1 << len(hashes).bit_length()) - 1
    )
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] >= hashes[:-1]).all():
        return hashes, order
    fixup_order = np.argsort(hashes, kind="stable")
    return hashes[fixup_order], order[fixup_order]


class HashIndex:
    """Index of sorted 64-bit hashes, bucketed by leading bits. Hashes are uniform, so lookups take a probe or two."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = max(1, len(hashes).bit_length() - 1)
        self.hashes = np.append(hashes, ~np.uint64(0))
        self._shift = 64 - prefix_bits
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=1 << prefix_bits
        )
        self._starts = lengths_to_offsets(bucket_sizes).astype(
            np.min_scalar_type(len(hashes))
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if not found."""
        keys = keys.view(np.uint64)
        indices = self._starts.take((keys >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self.hashes.take(indices) < keys)
        while len(pending):
            indices[pending] = next_indices = indices.take(pending) + 1
            pending = pending.compress(
                self.hashes.take(next_indices) < keys.take(pending)
            )
        return (indices + 1) * (
            (self.hashes.take(indices) == keys) & (indices < len(self.hashes) - 1)
        ) - 1


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary column whose rows are consecutive zero-copy slices of a byte array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
