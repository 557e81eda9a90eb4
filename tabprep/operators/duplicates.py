"""Detect and remove duplicate rows and keys, using null-safe equality and exact string comparison.

All operations use grouped aggregates, so any number of duplicates is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.functions.sql import alias_expressions, quote, quote_all
from tabprep.functions.values import present


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*quote_all(df.columns)).agg(
        *alias_expressions({"copies": "count(1)"})
    )


def drop_duplicate_rows(df: DataFrame, row_id: str | None = None) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the row with the lowest ID."""
    if row_id is None:
        return df.distinct()
    data_cols = [column for column in df.columns if column != row_id]
    return (
        df.groupBy(*quote_all(data_cols))
        .agg(*alias_expressions({row_id: f"min({quote(row_id)})"}))
        .select(*quote_all(df.columns))
    )


def count_duplicates(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    by: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``duplicate_rows`` and ``duplicate_keys``. First occurrences do not count as duplicates.

    Args:
        by: Columns to group the counts by. If empty, counts cover the whole DataFrame.
        totals: Additional sums to compute in the same scan, mapping output name to a SQL expression over ``columns``.
    """
    sum_exprs = {"n_rows": "1", **(totals or {})}
    grouped = df.groupBy(
        *quote_all(by),
        *alias_expressions({column: present(df, column) for column in columns}),
    )
    per_key_df = (
        grouped.agg(*alias_expressions({"_copies": "count(1)"}))
        .groupBy(*quote_all([*by, *keys]))
        .agg(
            *alias_expressions(
                {
                    "_variants": "count(1)",
                    **{
                        name: f"sum(_copies * {sql})" for name, sql in sum_exprs.items()
                    },
                }
            )
        )
    )
    duplicate_exprs = {
        "duplicate_rows": "n_rows - _variants",
        "duplicate_keys": "n_rows - 1",
    }
    metric_exprs = {**{name: quote(name) for name in sum_exprs}, **duplicate_exprs}
    return per_key_df.groupBy(*quote_all(by)).agg(
        *alias_expressions(
            {name: f"coalesce(sum({sql}), 0)" for name, sql in metric_exprs.items()}
        )
    )


def find_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, adding the row count per key as ``key_rows``."""
    duplicate_keys_df = (
        df.groupBy(*quote_all(keys))
        .agg(*alias_expressions({"key_rows": "count(1)"}))
        .filter("key_rows > 1")
    )
    return join_lookups(df, Lookup.build(duplicate_keys_df, keys)).filter(
        "key_rows IS NOT NULL"
    )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols`` with nulls sorting lowest.

    Args:
        totals: Columns to aggregate over all rows of the key instead, mapping name to a SQL aggregate expression.
    """
    totals = totals or {}
    payload_cols = [
        column for column in df.columns if column not in {*keys, *version_cols, *totals}
    ]
    latest_expr = f"max(struct({', '.join(quote_all([*version_cols, *payload_cols]))}))"
    return (
        df.groupBy(*quote_all(keys))
        .agg(*alias_expressions({"_latest": latest_expr, **totals}))
        .select("*", "_latest.*")
        .select(*quote_all(df.columns))
    )
