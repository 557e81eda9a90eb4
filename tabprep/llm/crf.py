"""Batched forward-backward inference for a linear-chain conditional random field."""

from __future__ import annotations

import numpy as np

from tabprep.llm.arrays import lengths_to_offsets, ranges


def forward_backward(
    potentials: np.ndarray,
    observations: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact label marginals per position and expected transition counts summed over all sequences.

    Sequences are packed in time-major order, longest first, so that one matrix product advances all of them.

    Args:
        potentials: The positive unary potential of each label, per observation type.
        observations: The observation type at each position.
        offsets: The offsets of the sequences in ``observations``.
        transitions: The positive transition potential of each pair of adjacent labels.
    """
    lengths = np.diff(offsets)
    batch_sizes = np.bincount(lengths, minlength=1)[:0:-1].cumsum()[::-1]
    sorted_starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    packed_indices = sorted_starts[ranges(0, batch_sizes)] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    step_slices = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(step_offsets, step_offsets[1:], step_offsets[2:])
    ]
    row_sum_matrix = np.ones_like(transitions)

    beliefs = (potentials / (potentials @ row_sum_matrix))[observations[packed_indices]]
    for previous, current in step_slices:
        forward = beliefs[current] * (beliefs[previous] @ transitions)
        beliefs[current] = forward / (forward @ row_sum_matrix)

    # The backward pass converts each forward message to a marginal, using the marginal of the next position.
    pairwise_sums = np.zeros_like(transitions)
    for previous, current in reversed(step_slices):
        forward = beliefs[previous]
        backward = beliefs[current] / (forward @ transitions)
        pairwise_sums += forward.T @ backward
        forward *= backward @ transitions.T

    marginals = np.empty_like(beliefs)
    marginals[packed_indices] = beliefs
    return marginals, pairwise_sums * transitions
