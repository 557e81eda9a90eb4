"""Scalar expressions shared by the operators, built as SQL strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from tabprep.functions.sql import sum_terms, number, quote


def is_floating(df: DataFrame, column: str) -> bool:
    """Return whether the column has a floating-point type, which can hold NaN and infinities."""
    return isinstance(df.schema[column].dataType, (FloatType, DoubleType))


def present(df: DataFrame, column: str) -> str:
    """Convert NaN to null, so that missing values have a single representation."""
    return f"nanvl({quote(column)}, NULL)" if is_floating(df, column) else quote(column)


def finite_or_null(df: DataFrame, column: str) -> str:
    """Cast the column to double, replacing NaN and infinities with null."""
    expr = f"double({quote(column)})"
    return (
        f"IF(abs({expr}) < double('inf'), {expr}, NULL)"
        if is_floating(df, column)
        else expr
    )


def finite_values(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to its :func:`finite_or_null` expression."""
    return {column: finite_or_null(df, column) for column in columns}


def zero_filled_values(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to a double expression that replaces null, NaN and infinities with 0."""
    return {column: f"coalesce({finite_or_null(df, column)}, 0D)" for column in columns}


def count_missing_in_row(df: DataFrame, columns: Iterable[str]) -> str:
    """Count the null or NaN values per row across the given columns."""
    return sum_terms(f"int({present(df, column)} IS NULL)" for column in columns)


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide two columns, defaulting to 0 unless the denominator is positive."""
    return f"IF({quote(denominator)} > 0, double({quote(numerator)}) / {quote(denominator)}, 0D)"


def checked_sum(expr: str) -> str:
    """Build a sum aggregate that treats nulls as 0 and fails on overflow, regardless of ANSI mode."""
    return f"coalesce(try_sum(coalesce({expr}, 0)), raise_error('a sum overflows the type of its column'))"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Build a linear combination of columns."""
    return sum_terms(
        f"{number(float(weight))} * {quote(column)}"
        for column, weight in weights.items()
    )


def year_and_month(column: str) -> tuple[str, str]:
    """Extract the year and month from a ``yyyyMM`` number. Both are null for invalid values."""
    period = quote(column)
    is_valid = f"{period} BETWEEN 100000 AND 999999 AND {period} % 100 BETWEEN 1 AND 12"
    return (
        f"IF({is_valid}, int({period} div 100), NULL)",
        f"IF({is_valid}, int({period} % 100), NULL)",
    )


def shuffle_key(id_col: str, seed: int) -> str:
    """Build a pseudo-random bigint sort key that depends only on the seed and the row id.

    xxHash64 is bijective on integers, so distinct ids never collide and the order is stable across task retries.
    """
    return f"xxhash64({number(seed)}, bigint({quote(id_col)}))"
