"""Label encoding and one-hot encoding for categorical string columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep import defaults
from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.functions.sql import unpivot, quote, quote_all, slot_name, with_columns
from tabprep.stats.distinct import value_counts
from tabprep.stats.ranks import build_rank_lookups

# Maps each source column to {indicator column name: category level}.
OneHotLevels = Mapping[str, Mapping[str, str]]


def fit_label_codes(
    df: DataFrame, columns: Iterable[str], suffix: str = "_encoded"
) -> list[Lookup]:
    """Build lookup tables that map each column's distinct values to zero-based codes in code point order.

    Nulls are treated as the string ``nan``. The lookups stay distributed, so free text can also be encoded.
    Joining them adds ``<column><suffix>``, which is null for values not seen during fitting.
    """
    label_exprs = {
        column + suffix: f"coalesce(string({quote(column)}), 'nan')"
        for column in columns
    }
    return build_rank_lookups(df, label_exprs, "_below", distinct=True)


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column's values with consecutive integer codes assigned in sort order."""
    suffix = "__code"
    encoded_df = join_lookups(df, *fit_label_codes(df, columns, suffix))
    return with_columns(
        encoded_df, {column: quote(column + suffix) for column in columns}
    ).select(*quote_all(df.columns))


def fit_one_hot(
    df: DataFrame, columns: Sequence[str], max_levels: int = defaults.MAX_ONE_HOT_LEVELS
) -> OneHotLevels:
    """Return sorted levels keyed by unique indicator name for each string column with 1 to ``max_levels`` levels."""
    if not columns:
        return {}
    # Each task emits at most max_levels + 1 values per column, enough to detect that the limit is exceeded.
    level_rows = (
        value_counts(df, quote_all(columns))
        .selectExpr(
            "_slot",
            "row_number() OVER (PARTITION BY _slot ORDER BY _value) AS position",
            "_value",
        )
        .filter(f"position <= {max_levels + 1}")
        .collect()
    )
    reserved_names = {name.lower() for name in df.columns} | {
        f"{column}_encoded".lower() for column in columns
    }
    levels_by_column = {}
    for slot, column in enumerate(columns):
        levels = [
            level for row_slot, _, level in sorted(level_rows) if row_slot == slot
        ]
        if 1 <= len(levels) <= max_levels:
            levels_by_column[column] = {
                _reserve_column_name(column, level, reserved_names): level
                for level in levels
            }
    return levels_by_column


def _reserve_column_name(column: str, level: str, reserved_names: set[str]) -> str:
    """Reserve and return a snake_case column name for a level, adding a numeric suffix on collision."""
    base_name = (
        f"{column}_{re.sub('[^a-z0-9]+', '_', level.lower()).strip('_') or 'level'}"
    )
    candidates = (
        base_name if attempt == 1 else f"{base_name}_{attempt}" for attempt in count(1)
    )
    name = next(
        candidate for candidate in candidates if candidate.lower() not in reserved_names
    )
    reserved_names.add(name.lower())
    return name


def one_hot(df: DataFrame, levels: OneHotLevels) -> DataFrame:
    """Add a non-null boolean indicator per level. All of a column's indicators are false for null or unseen values."""
    return df.withColumns(
        {
            name: F.equal_null(quote(column), F.lit(level))
            for column, indicators in levels.items()
            for name, level in indicators.items()
        }
    )


def spell_flags(indicator_cols: Iterable[str]) -> str:
    """Build a SQL expression that concatenates boolean columns into a bitstring."""
    bit_exprs = (f"IF({name}, '1', '0')" for name in quote_all(indicator_cols))
    return f"concat({', '.join(bit_exprs)})"


def one_hot_to_bitstrings(
    encoded_df: DataFrame, levels: OneHotLevels, row_id: str
) -> DataFrame:
    """Unpivot :func:`one_hot` output to a fixed schema: one bitstring in level order per row and source column."""
    bitstrings_df = unpivot(
        encoded_df, map(spell_flags, levels.values()), keep=[row_id]
    )
    column_name = slot_name(list(levels)).alias("column_name")
    return bitstrings_df.select(
        quote(row_id), column_name, F.expr("string(_value) AS flags")
    )
