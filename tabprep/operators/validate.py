"""Integrity flags and consistency rules. Violations are reported but never fail a job or drop a row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tabprep.functions.sql import (
    sum_terms,
    any_of,
    alias_expressions,
    quote,
    quote_all,
    slot_name,
    with_columns,
)
from tabprep.functions.values import is_floating, count_missing_in_row, present
from tabprep.roles import Roles


@dataclass(frozen=True)
class Rule:
    """A consistency rule for ``column``. ``broken`` is a SQL predicate that is true on a violation and never null."""

    name: str
    column: str
    broken: str


def non_negative(column: str) -> Rule:
    """Build a rule that the column must be non-negative. Nulls pass."""
    return Rule("non_negative", column, f"coalesce({quote(column)} < 0, false)")


def sum_equals(total: str, parts: Sequence[str]) -> Rule:
    """Build a rule that the parts must sum to the total. A null on either side is a violation."""
    return Rule(
        "sum_equals",
        total,
        _compare_with_sum(total, "!=", quote_all(parts), if_null="true"),
    )


def parts_within_total(total: str, parts: Sequence[str]) -> Rule:
    """Build a rule that the parts must sum to at most the total. Null parts count as 0 and a null total passes."""
    coalesced_parts = [f"coalesce({part}, 0)" for part in quote_all(parts)]
    return Rule(
        "parts_within_total",
        total,
        _compare_with_sum(total, "<", coalesced_parts, if_null="false"),
    )


def _compare_with_sum(
    total: str, operator: str, parts: Sequence[str], if_null: str
) -> str:
    """Build SQL comparing the total with the sum in the columns' native type, falling back to decimal on overflow."""
    native_sum = parts[0]
    for part in parts[1:]:
        native_sum = f"try_add({native_sum}, {part})"
    decimal_sum = sum_terms(f"try_cast({part} AS decimal(20, 0))" for part in parts)
    return f"coalesce({quote(total)} {operator} {native_sum}, {quote(total)} {operator} {decimal_sum}, {if_null})"


@dataclass(frozen=True)
class RuleSet:
    """Validation rules for a schema. Each rule applies only if the DataFrame has the columns it requires.

    Attributes:
        non_negative: Columns that must be non-negative.
        sums: Totals and the parts that must sum to them. Skipped if any of these columns is missing.
        upper_bounds: Totals and the parts whose sum must not exceed them. Requires the total and at least two parts.
    """

    non_negative: tuple[str, ...] = ()
    sums: tuple[tuple[str, tuple[str, ...]], ...] = ()
    upper_bounds: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def rules_for(self, df: DataFrame) -> list[Rule]:
        """Return the rules that apply to the columns of ``df``."""
        columns = set(df.columns)
        rules = [
            non_negative(column) for column in self.non_negative if column in columns
        ]
        rules += [
            sum_equals(total, parts)
            for total, parts in self.sums
            if columns >= {total, *parts}
        ]
        for total, parts in self.upper_bounds:
            available_parts = [part for part in parts if part in columns]
            if total in columns and len(available_parts) >= 2:
                rules.append(parts_within_total(total, available_parts))
        return rules


def any_violation_expr(rules: Iterable[Rule], rule_name: str) -> str:
    """Build a SQL predicate that is true if a row violates any rule with the given name."""
    return any_of(rule.broken for rule in rules if rule.name == rule_name)


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count ``violations`` in a single scan, returning one row per rule with an overall ``all_passed`` flag."""
    counts_sql = ", ".join(f"count_if({rule.broken})" for rule in rules)
    return (
        df.agg(
            *alias_expressions(
                {"counts": f"CAST(array({counts_sql}) AS array<bigint>)"}
            )
        )
        .selectExpr(
            "posexplode(counts) AS (_slot, violations)",
            "array_max(counts) = 0 AS all_passed",
        )
        .select(
            slot_name([rule.name for rule in rules]).alias("rule_name"),
            slot_name([rule.column for rule in rules]).alias("column_name"),
            "violations",
            "all_passed",
        )
    )


def flag_rows(
    df: DataFrame, columns: Sequence[str], flags: Mapping[str, str]
) -> DataFrame:
    """Add each row's ``completeness`` over the columns, the named rule flags, and whether it is ``consistent``."""
    completeness = (
        f"double({len(columns)} - {count_missing_in_row(df, columns)}) / {len(columns)}"
    )
    flagged_df = with_columns(df, {"completeness": completeness, **flags})
    return with_columns(flagged_df, {"consistent": f"NOT {any_of(quote_all(flags))}"})


def integrity_flags(
    df: DataFrame, roles: Roles, expected_types: Mapping[str, type[DataType]]
) -> DataFrame:
    """Return one row of flags for missing values, duplicates, infinities, negative measures and type consistency."""
    columns = roles.data_columns(df)
    conditions = {
        "has_missing": any_of(f"{column} IS NULL" for column in quote_all(columns)),
        "has_duplicates": "_copies > 1",
        "has_infinite": any_of(
            f"abs({quote(name)}) = double('inf')"
            for name in columns
            if is_floating(df, name)
        ),
        "has_negative_measure": any_of(
            f"{quote(name)} < 0" for name in roles.measures if name in columns
        ),
    }
    types_match = all(
        isinstance(field.dataType, expected_types.get(field.name, DataType))
        for field in df.schema
    )
    flags = {
        name: f"count_if({condition}) > 0" for name, condition in conditions.items()
    }
    return (
        df.groupBy(
            *alias_expressions({column: present(df, column) for column in columns})
        )
        .agg(*alias_expressions({"_copies": "count(1)"}))
        .agg(*alias_expressions({**flags, "types_consistent": str(types_match)}))
    )
