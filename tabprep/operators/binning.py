"""Discretize continuous columns using equal-width, equal-frequency or one-dimensional k-means binning.

Null, NaN and infinite values are treated as 0. Bins are left-closed, and the last bin includes the maximum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession

from tabprep import defaults
from tabprep.execution.batches import (
    columns_as_matrix,
    aggregate_batches,
    select_doubles,
)
from tabprep.execution.frames import create_report_df
from tabprep.execution.parallel import run_concurrently, map_concurrently
from tabprep.functions.sql import with_columns
from tabprep.functions.values import finite_values, zero_filled_values
from tabprep.stats.cumulative import CumulativeStats, compute_cumulative_stats
from tabprep.stats.distinct import distinct_counts
from tabprep.stats.moments import Moments, column_moments
from tabprep.stats.quantiles import approximate_quantiles, exact_quantiles

# Values below an edge by at most this fraction of the column's range are treated as equal to the edge.
EDGE_TOLERANCE = 1e-9
NARROWEST_QUANTILE_BIN = 1e-8
KMEANS_TOLERANCE = 1e-4
KMEANS_MAX_ITERATIONS = 300
FIRST_SCAN_CUTS = 1024
LATER_SCAN_SPLITS = 16


@dataclass(frozen=True)
class Binning:
    """A fitted binning. Each column's ``edges`` range from its minimum to its maximum."""

    strategy: str
    n_bins: int
    edges: Mapping[str, np.ndarray]

    @cached_property
    def cuts(self) -> dict[str, np.ndarray]:
        """Cut points per column. A value's bin index is the number of cut points less than or equal to it."""
        return {
            column: _edges_to_cuts(edges[1:-1], edges[-1] - edges[0])
            for column, edges in self.edges.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its bin index, as a double."""
        return bucketize(df, zero_filled_values(df, self.cuts), self.cuts)


def bucketize(
    df: DataFrame, value_exprs: Mapping[str, str], cuts: Mapping[str, np.ndarray]
) -> DataFrame:
    """Set each named column to the bin index of its non-null expression, using its distinct, finite cut points."""
    slots = {name: slot for slot, name in enumerate(value_exprs) if len(cuts[name])}
    input_cols, output_cols = (
        [f"{prefix}{slot}" for slot in slots.values()] for prefix in ("_raw", "_bin")
    )
    if slots:
        splits = [[-np.inf, *np.unique(cuts[name]).tolist(), np.inf] for name in slots]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=input_cols, outputCols=output_cols
        )
        df = bucketizer.transform(
            with_columns(df, dict(zip(input_cols, map(value_exprs.get, slots))))
        )
    # Cast to drop the Bucketizer column metadata, which lists every bucket.
    bin_exprs = {
        name: f"double({output_col})" for name, output_col in zip(slots, output_cols)
    }
    return with_columns(df, dict.fromkeys(value_exprs, "0D") | bin_exprs).drop(
        *input_cols, *output_cols
    )


def continuous_columns(
    df: DataFrame,
    columns: Sequence[str],
    limit: int = defaults.CONTINUOUS_CARDINALITY_THRESHOLD,
) -> list[str]:
    """Return columns with over ``limit`` distinct finite values. Each task keeps at most ``limit + 1`` per column."""

    def summarize(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            np.unique(column[~np.isnan(column)])[: limit + 1]
            for column in columns_as_matrix(batch).T
        ]

    def merge(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
        return [np.union1d(*pair)[: limit + 1] for pair in zip(left, right)]

    values_df = select_doubles(df, finite_values(df, columns).values())
    smallest_values = aggregate_batches(
        values_df, summarize, merge, [np.empty(0)] * len(columns)
    )
    return [
        column
        for column, values in zip(columns, smallest_values)
        if len(values) > limit
    ]


def cardinality_report(
    df: DataFrame,
    columns: Sequence[str],
    limit: int = defaults.CONTINUOUS_CARDINALITY_THRESHOLD,
) -> DataFrame:
    """Report each column's exact count of distinct finite values and whether it exceeds ``limit``."""
    rows = [
        (name, count, count > limit)
        for name, count in distinct_counts(df, finite_values(df, columns)).items()
    ]
    return create_report_df(
        df.sparkSession, rows, "feature string, distinct_count long, continuous boolean"
    )


# Inner edges, keyed by number of bins and then by column.
_Edges = dict[int, dict[str, np.ndarray]]


def _uniform_edges(
    df: DataFrame, moments: Mapping[str, Moments], bin_counts: Sequence[int]
) -> _Edges:
    return {
        n_bins: {
            column: np.linspace(stats.minimum, stats.maximum, n_bins + 1)[1:-1]
            for column, stats in moments.items()
        }
        for n_bins in bin_counts
    }


def _quantile_edges(
    df: DataFrame, moments: Mapping[str, Moments], bin_counts: Sequence[int]
) -> _Edges:
    probs = sorted(
        {Fraction(step, n_bins) for n_bins in bin_counts for step in range(n_bins + 1)}
    )
    edges: _Edges = {n_bins: {} for n_bins in bin_counts}
    for column, quantiles in exact_quantiles(
        df, zero_filled_values(df, moments), probs
    ).items():
        for n_bins in bin_counts:
            candidates = np.array(
                [
                    quantiles[probs.index(Fraction(step, n_bins))]
                    for step in range(n_bins + 1)
                ]
            )
            edges[n_bins][column] = candidates[
                np.diff(candidates, prepend=-np.inf) > NARROWEST_QUANTILE_BIN
            ][1:-1]
    return edges


def _kmeans_edges(
    df: DataFrame, moments: Mapping[str, Moments], bin_counts: Sequence[int]
) -> _Edges:
    """Compute k-means edges with exact Lloyd iterations, using a few scans rather than one per iteration.

    An iteration needs only the count and sum below each edge, so all iterations run against a histogram. Each
    subsequent scan refines the histogram where interpolation was needed, until a run requires no interpolation.
    """
    value_exprs = zero_filled_values(df, moments)
    grid = {
        column: np.linspace(stats.minimum, stats.maximum, FIRST_SCAN_CUTS)
        for column, stats in moments.items()
    }
    histograms = pending = compute_cumulative_stats(df, value_exprs, grid)
    edges: _Edges = {n_bins: {} for n_bins in bin_counts}
    while pending:
        next_cuts = {}
        for column in pending:
            queried_cuts = []
            for n_bins in bin_counts:
                edges[n_bins][column], cuts = _run_lloyd(
                    histograms[column], moments[column], n_bins
                )
                queried_cuts.append(cuts)
            next_cuts[column] = histograms[column].cuts_to_settle(
                np.concatenate(queried_cuts), LATER_SCAN_SPLITS
            )
        pending = compute_cumulative_stats(
            df,
            value_exprs,
            {column: cuts for column, cuts in next_cuts.items() if len(cuts)},
        )
        histograms = {
            column: histograms[column].merge(refinement)
            for column, refinement in pending.items()
        }
    return edges


def _run_lloyd(
    histogram: CumulativeStats, moments: Moments, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm from equal-width midpoints. Return the final inner edges and all queried cut points."""
    centroids = _midpoints(np.linspace(moments.minimum, moments.maximum, n_bins + 1))
    queried_cuts = []
    for _ in range(KMEANS_MAX_ITERATIONS):
        queried_cuts.append(
            _edges_to_cuts(_midpoints(centroids), moments.maximum - moments.minimum)
        )
        counts, totals = histogram.below(queried_cuts[-1])
        sizes = np.diff([0, *counts, histogram.count[-1]])
        means = np.divide(
            np.diff([0, *totals, histogram.total[-1]]),
            sizes,
            out=centroids.copy(),
            where=sizes > 0,
        )
        shift = ((means - centroids) ** 2).sum()
        centroids = np.sort(means)
        if shift <= KMEANS_TOLERANCE * moments.population_variance:
            break
    return _midpoints(centroids), np.concatenate(queried_cuts)


def _midpoints(values: np.ndarray) -> np.ndarray:
    return (values[1:] + values[:-1]) / 2


def _edges_to_cuts(inner_edges: np.ndarray, value_range: float) -> np.ndarray:
    return inner_edges - EDGE_TOLERANCE * value_range


STRATEGIES = {
    "uniform": _uniform_edges,
    "quantile": _quantile_edges,
    "kmeans": _kmeans_edges,
}


def fit_binnings(
    df: DataFrame,
    columns: Sequence[str],
    strategies: Sequence[str] = tuple(STRATEGIES),
    bin_counts: Sequence[int] = defaults.BIN_COUNTS,
    limit: int = defaults.CONTINUOUS_CARDINALITY_THRESHOLD,
) -> list[Binning]:
    """Fit each combination of strategy and bin count on the columns with more than ``limit`` distinct values."""
    if unknown := set(strategies) - set(STRATEGIES):
        raise ValueError(
            f"unknown binning strategies {sorted(unknown)}; choose from {list(STRATEGIES)}"
        )
    spark = df.sparkSession
    continuous_cols, all_moments = run_concurrently(
        spark,
        lambda: continuous_columns(df, columns, limit),
        lambda: column_moments(df, zero_filled_values(df, columns)),
    )
    moments = {column: all_moments[column] for column in continuous_cols}
    fitted_edges = map_concurrently(
        spark,
        lambda strategy: STRATEGIES[strategy](df, moments, bin_counts),
        strategies,
    )

    def add_outer_edges(inner_edges: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        return {
            column: np.array([stats.minimum, *inner_edges[column], stats.maximum])
            for column, stats in moments.items()
        }

    return [
        Binning(strategy, n_bins, add_outer_edges(edges[n_bins]))
        for n_bins in sorted(bin_counts)
        for strategy, edges in zip(strategies, fitted_edges)
    ]


@dataclass(frozen=True)
class BinningComparison:
    """Total distinct value counts of the continuous columns before and after each binning."""

    distinct_before: int
    binnings: Sequence[Binning]
    distinct_after: Sequence[int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        bin_counts: Sequence[int] = defaults.BIN_COUNTS,
    ) -> BinningComparison:
        """Compare all strategies. The comparison is empty if no column is continuous."""
        before, binnings = run_concurrently(
            df.sparkSession,
            lambda: distinct_counts(df, finite_values(df, columns)),
            lambda: fit_binnings(df, columns, bin_counts=bin_counts),
        )
        continuous_cols = list(binnings[0].cuts)
        if not continuous_cols:
            return cls(0, [], [])
        after = [
            sum(int(np.count_nonzero(counts)) for counts in sizes.values())
            for sizes in count_bins(df, binnings)
        ]
        return cls(sum(before[column] for column in continuous_cols), binnings, after)

    @property
    def best(self) -> Binning | None:
        """The binning with the fewest distinct values. Ties are broken by fewer bins, then by strategy order."""
        return (
            self.binnings[int(np.argmin(self.distinct_after))]
            if self.binnings
            else None
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per binning, with its compression ratio."""
        before = self.distinct_before
        rows = [
            (
                binning.n_bins,
                binning.strategy,
                before,
                after,
                after / before,
                binning is self.best,
            )
            for binning, after in zip(self.binnings, self.distinct_after)
        ]
        schema = (
            "n_bins int, strategy string, distinct_before long, distinct_after long, "
            "compression_ratio double, is_best boolean"
        )
        return create_report_df(spark, rows, schema)


def count_bins(
    df: DataFrame, binnings: Sequence[Binning]
) -> list[dict[str, np.ndarray]]:
    """Count the rows per bin for multiple binnings of the same columns in a single scan."""
    all_cuts = {
        column: np.concatenate([binning.cuts[column] for binning in binnings])
        for column in binnings[0].cuts
    }
    histograms = compute_cumulative_stats(
        df, zero_filled_values(df, all_cuts), all_cuts
    )
    return [
        {
            column: _bin_sizes(histograms[column], cuts)
            for column, cuts in binning.cuts.items()
        }
        for binning in binnings
    ]


def edge_report(df: DataFrame, binnings: Sequence[Binning]) -> DataFrame:
    """Report the lower edge, upper edge and row count for each binning, column and bin, including empty bins."""
    rows = [
        (binning.n_bins, binning.strategy, column, index, *bounds, sizes[column][index])
        for binning, sizes in zip(binnings, count_bins(df, binnings))
        for column, edges in binning.edges.items()
        for index, bounds in enumerate(pairwise(edges))
    ]
    schema = "n_bins int, strategy string, feature string, bin int, lower_edge double, upper_edge double, n_rows long"
    return create_report_df(df.sparkSession, rows, schema)


def _bin_sizes(histogram: CumulativeStats, cuts: np.ndarray) -> np.ndarray:
    return np.diff([0, *histogram.below(cuts)[0], histogram.count[-1]]).astype(np.int64)


def approximate_quantile_bins(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Report equal-frequency bins for the continuous columns, using approximate quantiles and exact row counts."""
    value_exprs = zero_filled_values(df, continuous_columns(df, columns))
    edges = approximate_quantiles(
        df, value_exprs, [step / n_bins for step in range(n_bins + 1)]
    )
    inner_edges = {
        column: np.array(quantiles[1:-1]) for column, quantiles in edges.items()
    }
    rows = [
        (column, index, edges[column][index], edges[column][index + 1], size)
        for column, histogram in compute_cumulative_stats(
            df, value_exprs, inner_edges
        ).items()
        for index, size in enumerate(_bin_sizes(histogram, inner_edges[column]))
    ]
    schema = (
        "feature string, bin int, lower_edge double, upper_edge double, n_rows long"
    )
    return create_report_df(df.sparkSession, rows, schema)
