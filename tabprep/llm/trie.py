"""A double-array trie (Aoe, 1989) with vectorized common-prefix search."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

FREE = -1
ALPHABET = 256


class DoubleArrayTrie(NamedTuple):
    """A trie mapping byte strings to integers.

    State ``s`` transitions to ``t = base[s] + b`` on byte ``b`` if ``check[t] == s``.

    Attributes:
        base: The base offset of each state's children. State 0 is the root.
        check: The parent of each state, or -1 for an unused slot.
        value: The value of the key ending at each state, or -1 for a non-terminal state.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie, assigning each state the lowest base at which all its child slots are free."""
        capacity = sum(map(len, entries)) + 2 * ALPHABET
        base = [0] * capacity
        check = [FREE] * capacity
        value = [FREE] * capacity
        used_mask = 1
        stack = [(0, 0, sorted(entries))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, key=lambda key: key[depth])
            }
            conflict_mask = 0
            for byte in children:
                conflict_mask |= used_mask >> byte
            base[state] = (~conflict_mask & (conflict_mask + 1)).bit_length() - 1
            if (n_extra_slots := base[state] + ALPHABET - len(base)) > 0:
                for array, fill_value in ((base, 0), (check, FREE), (value, FREE)):
                    array.extend([fill_value] * n_extra_slots)
            for byte, group in children.items():
                used_mask |= 1 << (base[state] + byte)
                check[base[state] + byte] = state
                stack.append((base[state] + byte, depth + 1, group))
        size = max(base) + ALPHABET
        return cls(
            *(np.array(array[:size], np.int32) for array in (base, check, value))
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, starts, values) for keys that are prefixes of each ``data[start:limit]``, shortest first."""
        states = np.zeros(len(starts), np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            length += 1
            has_transition = self.check[next_states] == states
            values = self.value[next_states]
            matched = np.flatnonzero(has_transition & (values != FREE))
            yield length, starts[matched], values[matched]
            active = np.flatnonzero(has_transition & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            states = next_states[active]
