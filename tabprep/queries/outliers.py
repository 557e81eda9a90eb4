"""Queries that detect IQR outliers and handle them by capping, removal or log transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.operators import outliers
from tabprep.recaps import (
    COUNTS,
    MONITORING_ROLES,
    OUTCOMES,
    RECAP_SCHEMA,
    ROW_ID,
    VILLAGE_FEATURES,
    read_table,
)


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return villages whose aid budget is outside the exact IQR fences, labeled as low or high."""
    df = read_table(spark, data_dir, "village_indicators").select(
        ROW_ID, "id_kel", "aid_budget"
    )
    return outliers.get_outlier_rows(
        df, "aid_budget", outliers.fit_fences(df, ["aid_budget"])["aid_budget"]
    )


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each measure: quartiles, fences, whiskers and outliers."""
    df = read_table(spark, data_dir, "case_recaps")
    return outliers.box_plot_summary(
        df, outliers.fit_fences(df, OUTCOMES), list_values=True
    )


def outlier_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier value frequencies per count column to expose data entry errors such as an extra digit."""
    df = read_table(spark, data_dir, "case_recaps")
    return outliers.get_distinct_outliers(df, outliers.fit_fences(df, COUNTS))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and fences per village indicator, with exact outlier counts, in two scans."""
    df = read_table(spark, data_dir, "village_indicators")
    return outliers.fence_report(
        df, outliers.fit_fences(df, VILLAGE_FEATURES, exact=False)
    )


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each recap's count columns without modifying any values."""
    df = read_table(spark, data_dir, "case_recaps")
    return outliers.flag_outliers(df, outliers.fit_fences(df, COUNTS)).drop(
        *RECAP_SCHEMA.names
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the nine monitoring measures at their IQR fences, preserving missing values."""
    df = read_table(spark, data_dir, "monitoring_recaps").select(
        "id_kel", *MONITORING_ROLES.measures
    )
    return outliers.cap_outliers(df, outliers.fit_fences(df, MONITORING_ROLES.measures))


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop outlier recaps sequentially: first by cases, then by recoveries, then by deaths."""
    return outliers.remove_outliers(
        read_table(spark, data_dir, "case_recaps"), OUTCOMES
    )


def log_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the village indicators with strictly positive, long-tailed columns log-transformed."""
    df = read_table(spark, data_dir, "village_indicators").select(
        ROW_ID, *VILLAGE_FEATURES
    )
    return outliers.log_transform_skewed_columns(df, VILLAGE_FEATURES)
