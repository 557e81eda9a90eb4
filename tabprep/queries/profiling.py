"""Data profiling and data quality queries for the input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabprep import recaps
from tabprep.execution.frames import union_with_label
from tabprep.execution.parallel import map_concurrently
from tabprep.operators import duplicates, profile, validate
from tabprep.recaps import RECAP_SCHEMA, ROW_ID, read_table
from tabprep.roles import Roles
from tabprep.stats.distinct import estimate_distinct

TABLE_ROLES = {
    "case_recaps": recaps.RECAP_ROLES,
    "monitoring_recaps": recaps.MONITORING_ROLES,
    "village_indicators": recaps.VILLAGE_ROLES,
}
ALL_ROLES = replace(recaps.MONITORING_ROLES, row_id=ROW_ID)


def _union_table_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Roles], DataFrame],
    table_names: Iterable[str] = tuple(TABLE_ROLES),
) -> DataFrame:
    """Apply ``report_fn`` to each table, read with its stored schema, and union the results."""

    def build_report(name: str) -> tuple[str, DataFrame]:
        return name, report_fn(
            read_table(spark, data_dir, name, declared=False), TABLE_ROLES[name]
        )

    return union_with_label(
        "table_name", dict(map_concurrently(spark, build_report, table_names))
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per input table with its shape, completeness, size and any known keys or measures it lacks."""
    return _union_table_reports(
        spark, data_dir, lambda df, _: profile.table_profile(df, ALL_ROLES)
    )


def column_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per input column with its position, stored type, role, non-missing count and size."""
    return _union_table_reports(
        spark, data_dir, lambda df, _: profile.column_catalogue(df, ALL_ROLES)
    )


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing values per recap and indicator column, flagging each table's ten least complete columns."""

    def summarize(df: DataFrame, roles: Roles) -> DataFrame:
        return profile.missing_summary(df, roles.data_columns(df)).selectExpr(
            "*", "missing_rank <= 10 AS in_top_ten"
        )

    return _union_table_reports(
        spark, data_dir, summarize, ["case_recaps", "village_indicators"]
    )


def missing_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recaps by number of missing values to show the impact of dropping incomplete rows."""
    return profile.missing_per_row(
        read_table(spark, data_dir, "case_recaps"), RECAP_SCHEMA.names
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 recaps with a null mask over their first 15 columns."""
    return profile.preview(
        read_table(spark, data_dir, "case_recaps"), recaps.RECAP_ROLES
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each village indicator."""
    return profile.numeric_summary(
        read_table(spark, data_dir, "village_indicators"), recaps.VILLAGE_FEATURES
    )


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count, null count, mode and first ten values of each string column in the recaps."""
    return profile.categorical_summary(
        read_table(spark, data_dir, "case_recaps"), ROW_ID
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each recap column's cardinality in a single scan to guide encoding and binning."""
    return estimate_distinct(
        read_table(spark, data_dir, "case_recaps"), RECAP_SCHEMA.names
    )


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate keys in each recap table, excluding first occurrences."""

    def count_duplicates(df: DataFrame, roles: Roles) -> DataFrame:
        return duplicates.count_duplicates(df, roles.data_columns(df), roles.keys)

    return _union_table_reports(
        spark, data_dir, count_duplicates, ["case_recaps", "monitoring_recaps"]
    )


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recaps with a duplicate (village, month) key for manual review."""
    return duplicates.find_duplicate_key_rows(
        read_table(spark, data_dir, "case_recaps"), recaps.KEYS
    )


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each input table for missing values, duplicates, infinities, negative measures and type mismatches."""
    return _union_table_reports(
        spark,
        data_dir,
        lambda df, roles: validate.integrity_flags(df, roles, recaps.EXPECTED_TYPES),
    )


def consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitoring recaps that violate each rule on signs and totals, with an overall pass/fail flag."""
    df = read_table(spark, data_dir, "monitoring_recaps")
    return validate.count_violations(df, recaps.RULES.rules_for(df))


def row_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recap's completeness and rule violation flags for analysts to filter on. No rows are dropped."""
    df = read_table(spark, data_dir, "case_recaps")
    return validate.flag_rows(
        df, RECAP_SCHEMA.names, recaps.build_quality_flag_exprs(df)
    ).drop(*RECAP_SCHEMA.names)
