"""Strategies for handling missing values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tabprep import defaults
from tabprep.execution.frames import create_report_df
from tabprep.execution.parallel import run_concurrently
from tabprep.functions.sql import any_of, with_columns
from tabprep.functions.values import finite_values, is_floating, present
from tabprep.operators.profile import MissingCounts, count_missing
from tabprep.roles import Roles, numeric_columns, text_columns
from tabprep.stats.distinct import modes
from tabprep.stats.quantiles import exact_quantiles


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return with_columns(
        df,
        {
            column: present(df, column)
            for column in df.columns
            if is_floating(df, column)
        },
    )


def fill_zero(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Fill missing numbers with 0 and missing text with ``'0'`` in the given columns (all by default)."""
    subset = set(df.columns if columns is None else columns)
    zeros = {
        **dict.fromkeys(numeric_columns(df), "0Y"),
        **dict.fromkeys(text_columns(df), "'0'"),
    }
    return with_columns(
        df,
        {
            column: f"coalesce({present(df, column)}, {zero})"
            for column, zero in zeros.items()
            if column in subset
        },
    )


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns. The predicate is pushed down to the scan."""
    return df.filter(
        f"NOT {any_of(f'{present(df, column)} IS NULL' for column in columns)}"
    )


def fit_imputation_values(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Compute the exact median of numeric columns and the mode of other atomic columns, omitting all-null columns."""
    numeric_cols = [column for column in numeric_columns(df) if column in columns]
    non_numeric_by_type = defaultdict(list)
    for field in df.schema:
        if (
            field.name in columns
            and field.name not in numeric_cols
            and isinstance(field.dataType, AtomicType)
        ):
            non_numeric_by_type[field.dataType].append(field.name)
    medians, *mode_results = run_concurrently(
        df.sparkSession,
        partial(exact_quantiles, df, finite_values(df, numeric_cols), [0.5]),
        *(
            partial(modes, df, same_type_cols)
            for same_type_cols in non_numeric_by_type.values()
        ),
    )
    fill_values = {column: median for column, (median,) in medians.items()}
    for column_modes in mode_results:
        fill_values.update(column_modes)
    return fill_values


def impute_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace missing values with each column's fill value. An integer column filled with a double becomes double."""
    return df.withColumns(
        {
            column: F.coalesce(F.expr(present(df, column)), F.lit(value))
            for column, value in fill_values.items()
        }
    )


def find_sparse_columns(
    counts: MissingCounts, roles: Roles, threshold: float = defaults.SPARSE_COLUMN_SHARE
) -> list[str]:
    """Return the columns whose missing fraction is strictly above the threshold, excluding keys and measures."""
    return [
        column
        for column in counts.by_column
        if counts.share(column) > threshold and column not in roles.essential
    ]


def prune_columns(
    df: DataFrame, roles: Roles, threshold: float = defaults.SPARSE_COLUMN_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Drop empty and sparse columns and zero-fill the measures. Return the table and a per-column action report."""
    counts_before = count_missing(df, roles.data_columns(df))
    incomplete_measures = [
        column for column in roles.measures if counts_before.by_column.get(column)
    ]
    drop_actions = {
        **dict.fromkeys(
            find_sparse_columns(counts_before, roles, threshold), "drop_sparse"
        ),
        **dict.fromkeys(counts_before.empty_columns, "drop_empty"),
    }
    pruned_df = fill_zero(df.drop(*drop_actions), incomplete_measures)
    counts_after = count_missing(pruned_df, roles.data_columns(pruned_df))
    actions = {**dict.fromkeys(incomplete_measures, "fill_zero"), **drop_actions}
    rows = [
        (
            column,
            n_missing,
            counts_before.share(column),
            actions.get(column, "keep"),
            counts_after.by_column.get(column),
        )
        for column, n_missing in counts_before.by_column.items()
    ]
    schema = "column_name string, null_count long, null_share double, action string, nulls_after long"
    return pruned_df, create_report_df(df.sparkSession, rows, schema)
