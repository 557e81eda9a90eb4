"""Helpers for SQL identifiers, numeric literals and projections."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(name) for name in names]


def number(value: float | None) -> str:
    """Format an integer or double as a SQL literal without loss of precision."""
    if value is None:
        return "double(NULL)"
    if isinstance(value, Integral):
        return f"({int(value)}L)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with OR. An empty input evaluates to false."""
    return f"({' OR '.join(conditions) or 'false'})"


def sum_terms(terms: Iterable[str]) -> str:
    """Build the SQL sum of the terms. An empty input evaluates to 0."""
    return f"({' + '.join(terms) or '0'})"


def alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from a mapping of output name to SQL expression."""
    return [F.expr(f"{expr} AS {quote(name)}") for name, expr in expressions.items()]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling missing columns with nulls."""
    existing = set(df.columns)
    casts = {
        name: f"CAST({quote(name) if name in existing else 'NULL'} AS {dtype})"
        for name, dtype in schema.items()
    }
    return df.select(*alias_expressions(casts))


def unpivot(
    df: DataFrame, expressions: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and expression, with its index in ``_slot`` and its result in ``_value``.

    Grouping by ``_slot`` aggregates any number of columns in one scan without growing the generated code.
    """
    return df.selectExpr(
        *quote_all(keep),
        f"posexplode(array({', '.join(expressions)})) AS (_slot, _value)",
    )


def slot_name(names: Sequence[str], slot_col: str = "_slot") -> Column:
    """Map an index column, such as ``_slot`` from :func:`unpivot`, to the corresponding name."""
    return F.get(F.lit(list(names)).cast("array<string>"), slot_col)
