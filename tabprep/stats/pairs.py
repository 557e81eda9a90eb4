"""Pairwise-complete second moments, used to compute correlation, covariance, PCA and the Lasso."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabprep.execution.batches import (
    columns_as_matrix,
    aggregate_batches,
    select_doubles,
)
from tabprep.functions.sql import alias_expressions
from tabprep.stats.moments import zero_if_constant

# The SQL path explodes to one row per column pair, so a per-batch matrix product is faster from this many columns.
MATRIX_PRODUCT_MIN_COLUMNS = 5
CANCELLATION_LIMIT = 1e-4


@dataclass(frozen=True)
class PairMoments:
    """Square matrices whose entry ``[a, b]`` is computed over the rows where columns ``a`` and ``b`` are both non-null.

    Attributes:
        names: The column names, in matrix order.
        count: The number of pairwise-complete rows.
        mean: The mean of ``a`` over those rows.
        squares: The sum of squared deviations of ``a``; exactly 0 if it is constant over those rows.
        products: The sum of cross products of the deviations of ``a`` and ``b``.
    """

    names: tuple[str, ...]
    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def empty(cls, names: Iterable[str]) -> PairMoments:
        names = tuple(names)
        return cls(names, *np.zeros((4, len(names), len(names))))

    @classmethod
    def of_matrix(cls, names: tuple[str, ...], matrix: np.ndarray) -> PairMoments:
        """Compute the moments of a batch of rows, treating NaN as missing."""
        if not len(matrix):
            return cls.empty(names)
        is_present = ~np.isnan(matrix)
        weights = is_present.astype(float)
        shift = np.nan_to_num(matrix[is_present.argmax(axis=0), np.arange(len(names))])
        shifted = np.where(is_present, matrix - shift, 0.0)
        count = weights.T @ weights
        sums = shifted.T @ weights
        raw_squares = (shifted**2).T @ weights
        shifted_mean = sums / np.maximum(count, 1)
        mean = shift[:, None] + shifted_mean
        squares = raw_squares - sums * shifted_mean
        products = shifted.T @ shifted - sums * shifted_mean.T
        # Recompute pairs whose values are far from the shift, where catastrophic cancellation loses precision.
        for a, b in np.argwhere(squares < CANCELLATION_LIMIT * raw_squares):
            pair_values = matrix[:, [a, b]][is_present[:, a] & is_present[:, b]]
            pair_mean = pair_values[0] + (pair_values - pair_values[0]).mean(axis=0)
            x, y = (pair_values - pair_mean).T
            mean[a, b], squares[a, b] = pair_mean[0], x @ x
            products[a, b] = products[b, a] = x @ y
        np.fill_diagonal(products, squares.diagonal())
        return cls(names, count, mean, squares, (products + products.T) / 2)

    def merge(self, other: PairMoments) -> PairMoments:
        """Combine the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        other_fraction = other.count / np.maximum(count, 1)
        delta = other.mean - self.mean
        weight = self.count * other_fraction
        return PairMoments(
            self.names,
            count,
            np.where(self.count > 0, self.mean + delta * other_fraction, other.mean),
            self.squares + other.squares + delta**2 * weight,
            self.products + other.products + delta * delta.T * weight,
        )

    @cached_property
    def covariance(self) -> np.ndarray:
        """Sample covariance; NaN for pairs with fewer than two rows."""
        return _safe_divide(self.products, self.count - 1)

    @cached_property
    def correlation(self) -> np.ndarray:
        """Pearson correlation; NaN for pairs with fewer than two rows or a constant column."""
        return np.clip(
            _safe_divide(self.products, np.sqrt(self.squares * self.squares.T)), -1, 1
        )

    @cached_property
    def population_std(self) -> np.ndarray:
        """Each column's population standard deviation over its non-null values; 0 if there are none."""
        return np.sqrt(_safe_divide(self.squares, self.count, otherwise=0.0).diagonal())

    @cached_property
    def inverse_std(self) -> np.ndarray:
        """The scale factor that converts each column's deviations to z-scores; 0 for a constant column."""
        return _safe_divide(
            np.ones(len(self.names)), self.population_std, otherwise=0.0
        )

    @cached_property
    def scaled_covariance(self) -> np.ndarray:
        """Sample covariance of the population z-scores. Unlike correlation, it can exceed 1."""
        return self.covariance * np.outer(self.inverse_std, self.inverse_std)


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, otherwise: float = np.nan
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full(numerator.shape, otherwise),
        where=denominator > 0,
    )


def pair_moments(df: DataFrame, exprs: Mapping[str, str]) -> PairMoments:
    """Compute moments for all pairs of the named finite double expressions, in one scan."""
    if len(exprs) >= MATRIX_PRODUCT_MIN_COLUMNS:
        return pair_moments_by_part(df, exprs, part="0", parts=1)[0]
    moments = PairMoments.empty(exprs)
    pairs = list(combinations_with_replacement(range(len(exprs)), 2))
    for row in (
        pair_aggregates(df, list(exprs.values()), pairs).collect() if pairs else ()
    ):
        symmetric_idx = [row.a, row.b], [row.b, row.a]
        if row.n_pairs:
            moments.count[symmetric_idx] = row.n_pairs
            moments.mean[symmetric_idx] = row.mean_a, row.mean_b
            moments.squares[symmetric_idx] = row.squares_a, row.squares_b
            moments.products[symmetric_idx] = row.products
    return moments


def pair_moments_by_part(
    df: DataFrame, exprs: Mapping[str, str], part: str, parts: int
) -> list[PairMoments]:
    """Compute moments for each of a few row subsets in one scan. ``part`` is SQL for an index, 0 to ``parts - 1``."""
    names = tuple(exprs)

    def to_arrays(moments: Iterable[PairMoments]) -> np.ndarray:
        return np.array([(m.count, m.mean, m.squares, m.products) for m in moments])

    def to_moments(arrays: np.ndarray) -> list[PairMoments]:
        return [PairMoments(names, *matrices) for matrices in arrays]

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = columns_as_matrix(batch)
        return to_arrays(
            PairMoments.of_matrix(names, matrix[matrix[:, 0] == part_id, 1:])
            for part_id in range(parts)
        )

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return to_arrays(map(PairMoments.merge, to_moments(left), to_moments(right)))

    zero_value = to_arrays([PairMoments.empty(names)] * parts)
    return to_moments(
        aggregate_batches(
            select_doubles(df, [part, *exprs.values()]),
            summarize_batch,
            merge,
            zero_value,
        )
    )


def pair_aggregates(
    df: DataFrame, exprs: Sequence[str], pairs: Iterable[tuple[int, int]]
) -> DataFrame:
    """Compute pairwise moments as a grouped aggregate, one row per index pair ``(a, b)``. Supports streaming input."""
    pair_structs = ", ".join(
        f"struct({a} AS a, {b} AS b, {exprs[a]} AS x, {exprs[b]} AS y)"
        for a, b in pairs
    )
    agg_exprs = {
        "n_pairs": "count(x)",
        "mean_a": "avg(x)",
        "mean_b": "avg(y)",
        "squares_a": f"count(x) * {zero_if_constant('var_pop', 'x')}",
        "squares_b": f"count(x) * {zero_if_constant('var_pop', 'y')}",
        "products": "count(x) * covar_pop(x, y) * int(min(x) < max(x) AND min(y) < max(y))",
    }
    return (
        df.selectExpr(f"inline(array({pair_structs}))")
        .selectExpr(
            "a", "b", "IF(y IS NULL, NULL, x) AS x", "IF(x IS NULL, NULL, y) AS y"
        )
        .groupBy("a", "b")
        .agg(*alias_expressions(agg_exprs))
    )
