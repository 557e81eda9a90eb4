"""Queries that draw reproducible, exact-size samples of the recaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.operators import sampling
from tabprep.operators.sampling import Strata
from tabprep.recaps import RECAP_SCHEMA, ROW_ID, read_table

SEVERITY_COLUMN = "positif"


def sample_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw uniform random samples of exactly 50 and 70 percent of the recaps."""
    df = read_table(spark, data_dir, "case_recaps")
    return sampling.draw(df, sampling.fit_random_samples(df, ROW_ID))


def quantile_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each recap to one of up to five severity strata based on quintiles of confirmed cases."""
    df = read_table(spark, data_dir, "case_recaps")
    return Strata.fit(df, SEVERITY_COLUMN).assign(df).drop(*RECAP_SCHEMA.names)


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 50 and 70 percent of each severity stratum, preserving the distribution of cases."""
    df = read_table(spark, data_dir, "case_recaps")
    strata = Strata.fit(df, SEVERITY_COLUMN)
    stratified_df = strata.assign(df).select(ROW_ID, "stratum", *RECAP_SCHEMA.names)
    return sampling.draw(
        stratified_df, sampling.fit_stratified_samples(df, ROW_ID, strata)
    )


def sampling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and actual sampling ratio of each random and stratified sample."""
    df = read_table(spark, data_dir, "case_recaps")
    return sampling.sampling_summary(
        df, sampling.fit_samples(df, ROW_ID, SEVERITY_COLUMN)
    )
