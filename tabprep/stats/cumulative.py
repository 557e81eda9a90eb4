"""Exact cumulative counts and sums below given cut points, refined with each scan."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabprep.execution.batches import (
    columns_as_matrix,
    aggregate_batches,
    select_doubles,
)


@dataclass(frozen=True)
class CumulativeStats:
    """Cumulative statistics for one column, recorded at known gaps between adjacent sorted values.

    Attributes:
        count: The number of values below each gap.
        total: The sum of the values below each gap.
        before: The largest value below each gap.
        after: The smallest value above each gap.
    """

    count: np.ndarray
    total: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def merge(self, other: CumulativeStats) -> CumulativeStats:
        """Return the deduplicated union of both sets of gaps."""
        combined_fields = [
            np.concatenate(pair) for pair in zip(astuple(self), astuple(other))
        ]
        _, unique_idx = np.unique(combined_fields[0], return_index=True)
        return CumulativeStats(*(field[unique_idx] for field in combined_fields))

    def below(self, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of values below each cut point: exact in a known gap, interpolated otherwise."""
        gap_idx = self.after.searchsorted(cuts)
        start = self.after[gap_idx - 1]
        end = self.before[gap_idx]
        is_unresolved = cuts <= end
        count = self.count[gap_idx].astype(float)
        total = self.total[gap_idx]
        if is_unresolved.any():
            gap_idx = gap_idx[is_unresolved]
            cuts = cuts[is_unresolved]
            start = start[is_unresolved]
            end = end[is_unresolved]
            # Between two known gaps, the first and last values are known; assume the rest are uniformly distributed.
            n_above = 1 + (self.count[gap_idx] - self.count[gap_idx - 1] - 2) * (
                end - cuts
            ) / (end - start)
            count[is_unresolved] -= n_above
            total[is_unresolved] -= end + (n_above - 1) * (cuts + end) / 2
        return count, total

    def cuts_to_settle(self, cuts: np.ndarray, n_splits: int) -> np.ndarray:
        """Return the cut points outside any known gap, plus points that evenly subdivide their intervals."""
        gap_idx = self.after.searchsorted(cuts)
        is_unresolved = cuts <= self.before[gap_idx]
        interval_idx = np.unique(gap_idx[is_unresolved])
        split_points = np.linspace(
            self.after[interval_idx - 1], self.before[interval_idx], n_splits + 1
        )[1:]
        return np.union1d(cuts[is_unresolved], split_points)


def compute_cumulative_stats(
    df: DataFrame, exprs: Mapping[str, str], cuts: Mapping[str, np.ndarray]
) -> dict[str, CumulativeStats]:
    """Compute cumulative statistics at the gap containing each cut point, in one scan.

    Args:
        exprs: SQL expressions that evaluate to non-null doubles, keyed by name.
        cuts: The cut points for each column to compute.
    """
    if not cuts:
        return {}
    # Cut points divide each column into bins. The bins of all columns share flat count, sum, min and max arrays.
    sorted_cuts = [np.unique(points) for points in cuts.values()]
    offsets = np.cumsum([0, *(len(points) + 1 for points in sorted_cuts)])

    def summarize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        columns = columns_as_matrix(batch).T
        local_bin_ids = [
            points.searchsorted(column, "right")
            for points, column in zip(sorted_cuts, columns)
        ]
        bin_ids = (np.array(local_bin_ids) + offsets[:-1, None]).ravel()
        bin_min = np.full(offsets[-1], np.inf)
        bin_max = np.full(offsets[-1], -np.inf)
        np.minimum.at(bin_min, bin_ids, columns.ravel())
        np.maximum.at(bin_max, bin_ids, columns.ravel())
        return (
            np.bincount(bin_ids, minlength=offsets[-1]),
            np.bincount(bin_ids, columns.ravel(), offsets[-1]),
            bin_min,
            bin_max,
        )

    def merge(left: tuple, right: tuple) -> tuple[np.ndarray, ...]:
        return tuple(
            combine(*pair)
            for combine, *pair in zip(
                (np.add, np.add, np.minimum, np.maximum), left, right
            )
        )

    bin_stats = aggregate_batches(
        select_doubles(df, map(exprs.get, cuts)),
        summarize_batch,
        merge,
        (0, 0.0, np.inf, -np.inf),
    )
    stats_by_column = {}
    for name, start, end in zip(cuts, offsets, offsets[1:]):
        non_empty_bins = start + np.flatnonzero(bin_stats[0][start:end])
        count, total, bin_min, bin_max = (stat[non_empty_bins] for stat in bin_stats)
        stats_by_column[name] = CumulativeStats(
            np.append(0, count.cumsum()),
            np.append(0, total.cumsum()),
            np.append(-np.inf, bin_max),
            np.append(bin_min, np.inf),
        )
    return stats_by_column
