"""Correlation, covariance and feature redundancy analysis for numeric columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabprep import defaults
from tabprep.execution.frames import create_report_df
from tabprep.functions.values import finite_values
from tabprep.stats.moments import Moments, column_moments
from tabprep.stats.pairs import PairMoments, pair_moments
from tabprep.stats.spectrum import Spectrum

# Round correlations to this many decimals when ranking, so duplicate columns tie and are ordered by name.
RANKING_DECIMALS = 9


def rank_by_target_correlation(
    moments: PairMoments, target: str, candidates: Iterable[str]
) -> list[tuple[str, float]]:
    """Return candidates and their target correlations by descending ``|r|``, excluding undefined correlations."""
    correlations = dict(
        zip(moments.names, moments.correlation[moments.names.index(target)].tolist())
    )
    valid_candidates = [
        name for name in candidates if not math.isnan(correlations[name])
    ]
    valid_candidates.sort(
        key=lambda name: (-round(abs(correlations[name]), RANKING_DECIMALS), name)
    )
    return [(name, correlations[name]) for name in valid_candidates]


@dataclass(frozen=True)
class Dependence:
    """Correlation and covariance reports for a set of columns, all derived from a single scan in :meth:`fit`.

    Statistics use pairwise-complete observations: the rows where both columns are finite.
    """

    spark: SparkSession
    moments: PairMoments

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Dependence:
        return cls(df.sparkSession, pair_moments(df, finite_values(df, columns)))

    def _cell(self, a: str, b: str) -> tuple[int, int]:
        return self.moments.names.index(a), self.moments.names.index(b)

    def r(self, a: str, b: str) -> float:
        """Return Pearson's r, or NaN if there are fewer than two complete rows or either column is constant on them."""
        return float(self.moments.correlation[self._cell(a, b)])

    def n_pairs(self, a: str, b: str) -> int:
        """Return the number of rows where both columns are finite."""
        return int(self.moments.count[self._cell(a, b)])

    def strengths(
        self,
        high: float = defaults.HIGH_CORRELATION,
        moderate: float = defaults.MODERATE_CORRELATION,
    ) -> dict[tuple[str, str], str]:
        """Label each pair with ``|r| >= moderate`` as "high" if ``|r| > high``, or "moderate" otherwise."""
        return {
            pair: "high" if abs(self.r(*pair)) > high else "moderate"
            for pair in combinations(self.moments.names, 2)
            if abs(self.r(*pair)) >= moderate
        }

    def high_covariance_pairs(
        self, threshold: float = defaults.HIGH_COVARIANCE
    ) -> list[tuple[str, str]]:
        """Return the pairs whose absolute standardized covariance is strictly above the threshold."""
        scaled_cov = self.moments.scaled_covariance
        return [
            pair
            for pair in combinations(self.moments.names, 2)
            if abs(scaled_cov[self._cell(*pair)]) > threshold
        ]

    def spectrum(self) -> Spectrum:
        """Eigendecompose the standardized covariance matrix, using 0 for pairs with fewer than two complete rows."""
        return Spectrum.of(np.nan_to_num(self.moments.scaled_covariance))

    def redundant(
        self, threshold: float = defaults.HIGH_CORRELATION
    ) -> dict[str, list[float]]:
        """Group ``|r|`` values above the threshold by each pair's lower-variance column (the later one on a tie)."""
        variance = dict(zip(self.moments.names, self.moments.covariance.diagonal()))
        abs_corrs_by_column: dict[str, list[float]] = {}
        for a, b in combinations(self.moments.names, 2):
            if abs(self.r(a, b)) > threshold:
                a_has_lower_var = variance[a] < variance[b] and not math.isclose(
                    variance[a], variance[b], rel_tol=1e-12
                )
                abs_corrs_by_column.setdefault(a if a_has_lower_var else b, []).append(
                    abs(self.r(a, b))
                )
        return abs_corrs_by_column

    def representatives(
        self, threshold: float = defaults.COLLINEAR_CORRELATION
    ) -> dict[str, str]:
        """Map each column, in order, to the first retained column with ``|r| > threshold``, or to itself if none."""
        representative_by_column: dict[str, str] = {}
        for name in self.moments.names:
            retained = (
                other
                for other, representative in representative_by_column.items()
                if other == representative
            )
            representative_by_column[name] = next(
                (other for other in retained if abs(self.r(name, other)) > threshold),
                name,
            )
        return representative_by_column

    def matrices(self) -> dict[str, dict[str, dict[str, float | None]]]:
        """Return the correlation and covariance matrices as nested dictionaries for a JSON report."""
        names = self.moments.names
        return {
            label: {
                a: dict(zip(names, row))
                for a, row in zip(names, np.where(np.isnan(matrix), None, matrix))
            }
            for label, matrix in (
                ("correlation", self.moments.correlation),
                ("covariance", self.moments.covariance),
            )
        }

    def correlation_matrix(
        self,
        targets: Sequence[str] = (),
        threshold: float = defaults.SIGNIFICANT_CORRELATION,
    ) -> DataFrame:
        """Return one row per ordered pair. ``r_significant`` is null for weak correlations, except between targets."""
        rows = []
        for a, b in product(self.moments.names, repeat=2):
            r = self.r(a, b)
            should_report = abs(r) >= threshold or (a in targets and b in targets)
            rows.append(
                (
                    a,
                    b,
                    self.n_pairs(a, b),
                    r,
                    1.0 if a == b else r if should_report else None,
                )
            )
        schema = (
            "col_a string, col_b string, n_pairs long, r double, r_significant double"
        )
        return create_report_df(self.spark, rows, schema)

    def correlated_pairs(
        self,
        high: float = defaults.HIGH_CORRELATION,
        moderate: float = defaults.MODERATE_CORRELATION,
    ) -> DataFrame:
        """Report the correlated pairs identified by :meth:`strengths`."""
        rows = [
            (*pair, self.n_pairs(*pair), self.r(*pair), strength)
            for pair, strength in self.strengths(high, moderate).items()
        ]
        return create_report_df(
            self.spark,
            rows,
            "col_a string, col_b string, n_pairs long, r double, strength string",
        )

    def correlation_blocks(self, families: Mapping[str, Sequence[str]]) -> DataFrame:
        """Report the correlation matrix of each column family with at least two fitted columns."""
        rows = []
        for family, members in families.items():
            fitted_cols = [name for name in members if name in self.moments.names]
            if len(fitted_cols) >= 2:
                rows += [
                    (family, a, b, self.r(a, b))
                    for a, b in product(fitted_cols, repeat=2)
                ]
        return create_report_df(
            self.spark, rows, "family string, col_a string, col_b string, r double"
        )

    def covariance_matrix(
        self, threshold: float = defaults.HIGH_COVARIANCE
    ) -> DataFrame:
        """Report raw and standardized sample covariance per ordered pair, flagging each high-covariance pair once."""
        high_pairs = set(self.high_covariance_pairs(threshold))
        raw_cov = self.moments.covariance
        scaled_cov = self.moments.scaled_covariance
        rows = [
            (
                *pair,
                raw_cov[self._cell(*pair)],
                scaled_cov[self._cell(*pair)],
                pair in high_pairs,
            )
            for pair in product(self.moments.names, repeat=2)
        ]
        schema = "col_a string, col_b string, covariance double, scaled_covariance double, high_pair boolean"
        return create_report_df(self.spark, rows, schema)

    def eigen_report(self) -> DataFrame:
        """Return one row per :meth:`spectrum` component and column. The report is empty if no column varies."""
        spectrum = self.spectrum()
        rows = [
            (component, name, loading, *metrics, spectrum.components_beyond(0.8))
            for (component, *metrics), vector in zip(
                spectrum.rows(), spectrum.vectors.T
            )
            for name, loading in zip(self.moments.names, vector)
        ]
        schema = (
            "component int, measure string, loading double, eigenvalue double, "
            "explained_ratio double, cumulative_ratio double, components_80 int"
        )
        return create_report_df(self.spark, rows, schema)

    def redundancy_report(
        self, threshold: float = defaults.HIGH_CORRELATION
    ) -> DataFrame:
        """Report the columns identified by :meth:`redundant` without dropping them."""
        rows = [
            (name, len(abs_corrs), max(abs_corrs))
            for name, abs_corrs in self.redundant(threshold).items()
        ]
        return create_report_df(
            self.spark, rows, "feature string, times_named int, max_abs_r double"
        )

    def top_correlations(
        self, targets: Sequence[str], top_n: int = defaults.SELECTED_FEATURES
    ) -> DataFrame:
        """Report the ``top_n`` other columns most strongly correlated with each target."""
        rows = []
        for target in targets:
            ranked = rank_by_target_correlation(
                self.moments, target, set(self.moments.names) - {target}
            )[:top_n]
            rows += [
                (target, rank, name, r, self.n_pairs(target, name))
                for rank, (name, r) in enumerate(ranked, 1)
            ]
        return create_report_df(
            self.spark,
            rows,
            "target string, corr_rank int, feature string, r double, n_pairs long",
        )


def drop_collinear(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = defaults.COLLINEAR_CORRELATION,
) -> tuple[DataFrame, DataFrame]:
    """Keep one column per collinear group. Return the DataFrame and a report of each column's representative."""
    dependence = Dependence.fit(df, columns)
    representatives = dependence.representatives(threshold)
    rows = [
        (
            name,
            name == representative,
            representative,
            None if name == representative else dependence.r(name, representative),
        )
        for name, representative in representatives.items()
    ]
    report_df = create_report_df(
        df.sparkSession,
        rows,
        "feature string, kept boolean, representative string, r double",
    )
    return (
        df.drop(
            *(
                name
                for name, representative in representatives.items()
                if name != representative
            )
        ),
        report_df,
    )


def low_variance_columns(
    moments: Mapping[str, Moments], threshold: float = defaults.LOW_VARIANCE
) -> list[str]:
    """Return the columns that have no values or a population variance at or below the threshold."""
    return [
        name
        for name, stats in moments.items()
        if not stats.count or stats.population_variance <= threshold
    ]


def drop_low_variance(
    df: DataFrame, columns: Sequence[str], threshold: float = defaults.LOW_VARIANCE
) -> tuple[DataFrame, DataFrame]:
    """Drop low-variance columns. Return the DataFrame and a report ranking all ``columns`` by sample variance."""
    moments = column_moments(df, finite_values(df, columns))
    dropped_cols = low_variance_columns(moments, threshold)
    ranked = sorted(
        moments.items(),
        key=lambda item: (item[1].count < 2, -(item[1].sample_variance or 0), item[0]),
    )
    rows = [
        (
            name,
            stats.sample_variance,
            stats.population_variance,
            rank,
            name in dropped_cols,
        )
        for rank, (name, stats) in enumerate(ranked, 1)
    ]
    schema = "feature string, sample_variance double, population_variance double, variance_rank int, dropped boolean"
    return df.drop(*dropped_cols), create_report_df(df.sparkSession, rows, schema)
