"""Column roles that determine how the preparation jobs treat each column."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType


class MissingColumnsError(ValueError):
    """Raised when a job's input DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` if any of the given columns are missing from the DataFrame."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise MissingColumnsError(
            f"the table lacks required columns: {', '.join(missing_columns)}"
        )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


@dataclass(frozen=True)
class Roles:
    """Column roles for a table schema.

    Attributes:
        row_id: Unique, non-null integer column that defines the row order. It is never treated as data.
        keys: Business key columns. They need not be unique, and are never scaled or encoded.
        measures: Count columns that are cleaned and used in dependence analysis.
        targets: Target variables for feature selection.
        remarks: Free-text columns that are dropped during cleaning.
    """

    row_id: str | None = None
    keys: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()
    targets: tuple[str, ...] = ()
    remarks: tuple[str, ...] = ()

    @property
    def essential(self) -> tuple[str, ...]:
        """Key and measure columns, which are retained regardless of sparsity."""
        return self.keys + self.measures

    def role_of(self, column: str) -> str:
        """Return the column's role: ``key``, ``measure`` or ``other``."""
        return (
            "key"
            if column in self.keys
            else "measure" if column in self.measures else "other"
        )

    def data_columns(self, df: DataFrame) -> list[str]:
        """Return all columns except the row ID."""
        return [name for name in df.columns if name != self.row_id]

    def features(self, df: DataFrame) -> list[str]:
        """Return the numeric columns, excluding the row ID and keys."""
        return [
            name
            for name in numeric_columns(df)
            if name != self.row_id and name not in self.keys
        ]

    def categories(self, df: DataFrame) -> list[str]:
        """Return the string columns, excluding keys."""
        return [name for name in text_columns(df) if name not in self.keys]

    def absent(self, df: DataFrame) -> list[str]:
        """Return the key and measure columns missing from the DataFrame, sorted by name."""
        return sorted(set(self.essential) - set(df.columns))
