"""Population z-score standardization and composite scores that average z-scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.functions.sql import sum_terms, alias_expressions, quote_all, with_columns
from tabprep.functions.values import finite_values, zero_filled_values
from tabprep.stats.moments import Moments, column_moments, zero_if_constant

SCORE_EPSILON = 1e-9


def build_z_score_exprs(
    value_exprs: Mapping[str, str], moments: Mapping[str, Moments]
) -> dict[str, str]:
    """Build the z-score SQL for each named expression."""
    return {name: moments[name].z_score(expr) for name, expr in value_exprs.items()}


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with its population z-scores. Missing values stay null and constant columns become 0."""
    value_exprs = finite_values(df, columns)
    return with_columns(
        df, build_z_score_exprs(value_exprs, column_moments(df, value_exprs))
    )


def build_feature_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`standardize`, but treat null, NaN and infinite values as 0, so every result is finite."""
    value_exprs = zero_filled_values(df, columns)
    return with_columns(
        df, build_z_score_exprs(value_exprs, column_moments(df, value_exprs))
    )


def add_composite_score(
    df: DataFrame, output_col: str, moments: Mapping[str, Moments]
) -> DataFrame:
    """Add the mean z-score of the fitted columns, treating missing values as 0."""
    z_scores = build_z_score_exprs(zero_filled_values(df, moments), moments)
    return with_columns(
        df, {output_col: f"{sum_terms(z_scores.values())} / {len(z_scores)}"}
    )


def add_composite_score_by_group(
    df: DataFrame, output_col: str, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add the mean z-score of the columns within each group. Floating-point noise around 0 is rounded to 0."""
    moment_exprs, z_scores = {}, []
    for slot, expr in enumerate(zero_filled_values(df, columns).values()):
        moment_exprs[f"_mean{slot}"] = f"avg({expr})"
        moment_exprs[f"_std{slot}"] = zero_if_constant("stddev_pop", expr)
        z_scores.append(f"IF(_std{slot} > 0, ({expr} - _mean{slot}) / _std{slot}, 0D)")
    moment_lookup = Lookup.build(
        df.groupBy(*quote_all(by)).agg(*alias_expressions(moment_exprs)), by
    )
    score = f"{sum_terms(z_scores)} / {len(z_scores)}"
    return with_columns(
        join_lookups(df, moment_lookup),
        {output_col: f"IF(abs({score}) <= {SCORE_EPSILON}, 0D, {score})"},
    ).drop(*moment_exprs)
