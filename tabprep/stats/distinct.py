"""Distinct values and their frequencies, for many columns in one scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabprep.execution.frames import pad_missing_slots
from tabprep.functions.sql import unpivot, alias_expressions, quote_all, slot_name

# 2^14 registers give a standard error under 1%.
SKETCH_PRECISION = 14

# Aggregate over value counts that returns the most frequent non-null value. Ties go to the smallest value.
MODE_SQL = "min(IF(_value IS NULL, NULL, struct(-count AS rarity, _value)))._value"


def value_counts(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Return one row per expression (``_slot``) and non-null ``_value``, with its ``count``."""
    return (
        unpivot(df, exprs)
        .filter("_value IS NOT NULL")
        .groupBy("_slot", "_value")
        .count()
    )


def distinct_counts(df: DataFrame, exprs: Mapping[str, str]) -> dict[str, int]:
    """Return the exact number of distinct non-null values of each named expression."""
    counts = (
        dict(value_counts(df, list(exprs.values())).groupBy("_slot").count().collect())
        if exprs
        else {}
    )
    return {name: counts.get(slot, 0) for slot, name in enumerate(exprs)}


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Return the most frequent value of each column. Columns must share a data type; all-null columns are omitted."""
    rows = (
        value_counts(df, quote_all(columns))
        .groupBy("_slot")
        .agg(*alias_expressions({"mode": MODE_SQL}))
        .collect()
    )
    return {columns[slot]: mode for slot, mode in rows}


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``non_null`` count and HyperLogLog ``distinct_estimate``, shuffling only sketches."""
    hash_exprs = [
        f"IF({column} IS NULL, NULL, xxhash64({column}))"
        for column in quote_all(columns)
    ]
    estimate_expr = f"least(count(_value), hll_sketch_estimate(hll_sketch_agg(_value, {SKETCH_PRECISION})))"
    agg_exprs = {"non_null": "count(_value)", "distinct_estimate": estimate_expr}
    stats_df = (
        pad_missing_slots(unpivot(df, hash_exprs), len(columns))
        .groupBy("_slot")
        .agg(*alias_expressions(agg_exprs))
    )
    return stats_df.select(slot_name(columns).alias("column_name"), *agg_exprs)
