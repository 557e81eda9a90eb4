"""Correlation, covariance and redundancy analysis of the count columns and village indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.execution.scratch import make_output_path
from tabprep.operators.dependence import Dependence, drop_collinear, drop_low_variance
from tabprep.recaps import (
    COUNT_FAMILIES,
    COUNTS,
    MONITORING_ROLES,
    OUTCOMES,
    VILLAGE_FEATURES,
    read_table,
)
from tabprep.sources.parquet import write_parquet


def _fit_count_dependence(spark: SparkSession, data_dir: str) -> Dependence:
    return Dependence.fit(read_table(spark, data_dir, "case_recaps"), COUNTS)


def _fit_indicator_dependence(spark: SparkSession, data_dir: str) -> Dependence:
    return Dependence.fit(
        read_table(spark, data_dir, "village_indicators"), VILLAGE_FEATURES
    )


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation matrix of the counts, both in full and with weak correlations set to null."""
    return _fit_count_dependence(spark, data_dir).correlation_matrix(targets=OUTCOMES)


def corr_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations within each count family: monitored, supervised and confirmed."""
    return _fit_count_dependence(spark, data_dir).correlation_blocks(COUNT_FAMILIES)


def cov_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and standardized covariance of the counts, flagging nearly collinear pairs."""
    return _fit_count_dependence(spark, data_dir).covariance_matrix()


def corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highly and moderately correlated pairs of village indicators."""
    return _fit_indicator_dependence(spark, data_dir).correlated_pairs()


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the indicators that are highly correlated with a higher-variance indicator."""
    return _fit_indicator_dependence(spark, data_dir).redundancy_report()


def eigen_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report eigenpairs of the nine monitoring measures' standardized covariance and how many explain 80% of variance."""
    return Dependence.fit(
        read_table(spark, data_dir, "monitoring_recaps"), MONITORING_ROLES.measures
    ).eigen_report()


def variance_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the indicators by variance, and write the table without the low-variance columns."""
    reduced_df, report_df = drop_low_variance(
        read_table(spark, data_dir, "village_indicators"), VILLAGE_FEATURES
    )
    write_parquet(
        reduced_df, f"{output or make_output_path(spark, 'screened')}/varying"
    )
    return report_df


def corr_group_reduce(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the table with one indicator per highly correlated group, and report each indicator's representative."""
    reduced_df, report_df = drop_collinear(
        read_table(spark, data_dir, "village_indicators"), VILLAGE_FEATURES
    )
    write_parquet(
        reduced_df, f"{output or make_output_path(spark, 'decorrelated')}/decorrelated"
    )
    return report_df
