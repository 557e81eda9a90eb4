"""Parsing and type inference for CSV fields. Each function returns a SQL string. Whitespace is not trimmed."""

from __future__ import annotations

from pyspark.sql.types import DataType, IntegralType, StringType

# Strings that represent a missing value.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Ordered from narrowest to widest; `type_rank` evaluates to an index into this tuple.
INFERRED_TYPES = ("empty", "bigint", "double", "string")

_INTEGER = r"r'\A-?[0-9]++\z'"
_DECIMAL = r"r'\A-?[0-9]++(\.[0-9]++)?\z'"


def is_null_token(expr: str) -> str:
    """Check whether the string is one of ``NULL_TOKENS``."""
    return f"{expr} IN {NULL_TOKENS}"


def null_if_token(expr: str) -> str:
    """Replace null tokens with null, leaving other strings unchanged."""
    return f"IF({is_null_token(expr)}, NULL, {expr})"


def parse_as(expr: str, data_type: DataType) -> str:
    """Parse the string as ``data_type``, or null if invalid. Integers must be digits with an optional leading minus."""
    if isinstance(data_type, StringType):
        return null_if_token(expr)
    parsable = (
        f"{expr} RLIKE {_INTEGER}"
        if isinstance(data_type, IntegralType)
        else f"NOT {is_null_token(expr)}"
    )
    return f"IF({parsable}, try_cast({expr} AS {data_type.simpleString()}), NULL)"


def type_rank(expr: str) -> str:
    """Rank the string by its narrowest matching type in ``INFERRED_TYPES``. A column's type is its maximum rank."""
    return (
        f"CASE WHEN {expr} IS NULL THEN 0 "
        f"WHEN {expr} RLIKE {_INTEGER} AND try_cast({expr} AS bigint) IS NOT NULL THEN 1 "
        f"WHEN {expr} RLIKE {_DECIMAL} THEN 2 ELSE 3 END"
    )
