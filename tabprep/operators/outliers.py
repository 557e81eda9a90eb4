"""Detect and handle outliers using Tukey's fences. A value exactly on a fence is not an outlier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep import defaults
from tabprep.execution.frames import create_report_df, pad_missing_slots
from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.functions.sql import (
    any_of,
    unpivot,
    alias_expressions,
    number,
    quote,
    quote_all,
    with_columns,
)
from tabprep.functions.values import finite_or_null, finite_values, present
from tabprep.stats.quantiles import QUARTILES, approximate_quantiles, exact_quantiles
from tabprep.stats.ranks import grouped_quantiles


def _clamp(value: str, lower: str, upper: str) -> str:
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE double({value}) END"


@dataclass(frozen=True)
class Fences:
    """A column's five-number summary and derived Tukey fences. All are ``None`` if it has no finite values."""

    minimum: float | None = None
    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    maximum: float | None = None
    multiplier: float = defaults.IQR_MULTIPLIER

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.multiplier * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.multiplier * self.iqr

    @property
    def exceeded(self) -> bool:
        """Whether any finite value in the fitted column is an outlier."""
        return self.q1 is not None and (
            self.minimum < self.lower or self.maximum > self.upper
        )

    def outside(self, value: str) -> str:
        """Return a SQL predicate that is true for outliers and false otherwise, including for nulls."""
        return f"coalesce({value} < {number(self.lower)} OR {value} > {number(self.upper)}, false)"


def fit_fences(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = defaults.IQR_MULTIPLIER,
    exact: bool = True,
) -> dict[str, Fences]:
    """Fit fences to each column's finite values. With ``exact=False``, quartiles come from a single-scan sketch."""
    quantile_fn = exact_quantiles if exact else approximate_quantiles
    summaries = quantile_fn(df, finite_values(df, columns), (0, *QUARTILES, 1))
    return {
        column: Fences(*summaries.get(column, ()), multiplier=multiplier)
        for column in columns
    }


def count_outliers(df: DataFrame, fences: Mapping[str, Fences]) -> dict[str, int]:
    """Count the outliers in each column."""
    count_exprs = [
        f"count_if({fence.outside(present(df, column))})"
        for column, fence in fences.items()
    ]
    return dict(zip(fences, df.selectExpr(*count_exprs).first())) if count_exprs else {}


def get_outlier_rows(df: DataFrame, column: str, fences: Fences) -> DataFrame:
    """Return the rows that are outliers in one column, with both fences and the ``side`` they fall on."""
    value = quote(column)
    lower = number(fences.lower)
    upper = number(fences.upper)
    outliers_df = df.filter(
        f"({value} < {lower} OR {value} > {upper}) AND {present(df, column)} IS NOT NULL"
    )
    return with_columns(
        outliers_df,
        {
            "lower_fence": lower,
            "upper_fence": upper,
            "side": f"IF({value} < {lower}, 'low', 'high')",
        },
    )


def flag_outliers(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Add a ``<column>_outlier`` flag for each column and an overall ``any_outlier`` flag."""
    flag_exprs = {
        f"{column}_outlier": fence.outside(present(df, column))
        for column, fence in fences.items()
    }
    return with_columns(
        with_columns(df, flag_exprs), {"any_outlier": any_of(quote_all(flag_exprs))}
    )


def cap_outliers(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Cap outliers at the nearest fence. The columns are cast to double and nulls are preserved."""
    return with_columns(
        df,
        {
            column: _clamp(
                present(df, column), number(fence.lower), number(fence.upper)
            )
            for column, fence in fences.items()
        },
    )


def cap_outliers_by_group(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    multiplier: float = defaults.IQR_MULTIPLIER,
) -> DataFrame:
    """Cap outliers using per-group fences. Null keys form their own group."""
    quartiles_df = grouped_quantiles(
        df,
        [finite_or_null(df, column) for column in columns],
        by,
        {"_q1": 0.25, "_q3": 0.75},
    )
    margin_expr = f"{number(multiplier)} * (_q3 - _q1)"
    fence_exprs, capped_exprs = {}, {}
    for slot, column in enumerate(columns):
        fence_exprs[f"_lower{slot}"] = (
            f"max(IF(_slot = {slot}, _q1 - {margin_expr}, NULL))"
        )
        fence_exprs[f"_upper{slot}"] = (
            f"max(IF(_slot = {slot}, _q3 + {margin_expr}, NULL))"
        )
        capped_exprs[column] = _clamp(
            present(df, column), f"_lower{slot}", f"_upper{slot}"
        )
    fence_lookup = Lookup.build(
        quartiles_df.groupBy(*quote_all(by)).agg(*alias_expressions(fence_exprs)), by
    )
    return with_columns(join_lookups(df, fence_lookup), capped_exprs).drop(*fence_exprs)


def remove_outliers(
    df: DataFrame, columns: Sequence[str], multiplier: float = defaults.IQR_MULTIPLIER
) -> DataFrame:
    """Drop outlier rows one column at a time, fitting each column's fences on the remaining rows.

    If a column has outliers, only rows within its fences are kept, so rows where it is null are also dropped.
    """
    for column in columns:
        fences = fit_fences(df, [column], multiplier)[column]
        if fences.exceeded:
            df = df.filter(
                f"{quote(column)} BETWEEN {number(fences.lower)} AND {number(fences.upper)}"
            )
    return df


def log_transform_skewed_columns(
    df: DataFrame, columns: Sequence[str], multiplier: float = defaults.IQR_MULTIPLIER
) -> DataFrame:
    """Apply ``ln(1 + x)`` to each column that has an outlier and is positive in every row.

    All the given columns are cast to double, with NaN and infinities replaced by null.
    """
    value_exprs = finite_values(df, columns)
    all_positive = df.selectExpr(
        *(f"every(coalesce({expr} > 0, false))" for expr in value_exprs.values())
    ).first()
    fences = fit_fences(
        df,
        [column for column, is_positive in zip(columns, all_positive) if is_positive],
        multiplier,
    )
    log_exprs = {
        column: f"log1p({value_exprs[column]})"
        for column, fence in fences.items()
        if fence.exceeded
    }
    return with_columns(df, {**value_exprs, **log_exprs})


def _value_counts_with_fences(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    rows = [
        (
            slot,
            column,
            fence.q1,
            fence.median,
            fence.q3,
            fence.iqr,
            fence.lower,
            fence.upper,
        )
        for slot, (column, fence) in enumerate(fences.items())
    ]
    schema = (
        "_slot int, measure string, q1 double, median_value double, q3 double, iqr double, "
        "lower_fence double, upper_fence double"
    )
    fences_df = F.broadcast(create_report_df(df.sparkSession, rows, schema))
    counts_df = (
        unpivot(df, (present(df, column) for column in fences))
        .groupBy("_slot", "_value")
        .count()
    )
    return (
        pad_missing_slots(counts_df, len(fences))
        .fillna({"count": 0})
        .join(fences_df, "_slot")
        .selectExpr("*", "_value NOT BETWEEN lower_fence AND upper_fence AS outside")
    )


def get_distinct_outliers(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Return one row per column (``measure``) and distinct outlier ``value``, with its count in ``n_rows``."""
    outliers_df = _value_counts_with_fences(df, fences).filter("outside")
    return outliers_df.selectExpr("measure", "_value AS value", "count AS n_rows")


def box_plot_summary(
    df: DataFrame, fences: Mapping[str, Fences], list_values: bool = False
) -> DataFrame:
    """Report the quartiles, fences, whiskers and outlier counts of each column.

    Args:
        list_values: Also list the distinct outliers as a comma-separated string. Suitable for count columns, which
            have few distinct outliers; for continuous columns use :func:`get_distinct_outliers`.
    """
    agg_exprs = {
        "lower_whisker": "min(IF(outside, NULL, _value))",
        "upper_whisker": "max(IF(outside, NULL, _value))",
        "outlier_count": "sum(IF(outside, count, 0))",
        "outlier_pct": "try_divide(100D * sum(IF(outside, count, 0)), sum(count))",
    }
    if list_values:
        sorted_outliers_expr = "sort_array(collect_list(IF(outside, _value, NULL)))"
        agg_exprs["outlier_values"] = (
            f"array_join(CAST({sorted_outliers_expr} AS array<string>), ',')"
        )
    return (
        _value_counts_with_fences(df, fences)
        .groupBy(
            "measure", "q1", "median_value", "q3", "iqr", "lower_fence", "upper_fence"
        )
        .agg(*alias_expressions(agg_exprs))
    )


def fence_report(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Report each column's quartiles and fences, with exact counts of its finite values and finite outliers."""
    value_exprs = finite_values(df, fences)
    predicates = {
        column: fence.outside(value_exprs[column]) for column, fence in fences.items()
    }
    counts = df.selectExpr(
        *(
            f"array(count({value_exprs[name]}), count_if({predicates[name]}))"
            for name in fences
        )
    ).first()
    rows = [
        (
            column,
            n_values,
            fence.q1,
            fence.median,
            fence.q3,
            fence.lower,
            fence.upper,
            n_outliers,
        )
        for (column, fence), (n_values, n_outliers) in zip(fences.items(), counts)
    ]
    schema = (
        "feature string, n_values long, q1 double, median_value double, q3 double, "
        "lower_fence double, upper_fence double, outlier_count long"
    )
    return create_report_df(df.sparkSession, rows, schema)
