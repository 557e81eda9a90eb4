"""Binning jobs that reduce the cardinality of the continuous village indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.execution.scratch import make_output_path
from tabprep.functions.sql import with_columns
from tabprep.functions.values import finite_values
from tabprep.operators import binning
from tabprep.recaps import ROW_ID, VILLAGE_FEATURES, read_table
from tabprep.sources.parquet import write_parquet


def _bin_indicators(
    spark: SparkSession, data_dir: str, strategy: str, n_bins: int
) -> DataFrame:
    """Return all indicators as doubles: bin indices for continuous columns, finite values or null for the rest."""
    df = read_table(spark, data_dir, "village_indicators").select(
        ROW_ID, *VILLAGE_FEATURES
    )
    (model,) = binning.fit_binnings(df, VILLAGE_FEATURES, [strategy], [n_bins])
    discrete_columns = [name for name in VILLAGE_FEATURES if name not in model.cuts]
    return model.apply(with_columns(df, finite_values(df, discrete_columns)))


def continuous_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indicator's exact distinct count and whether it is high enough for binning."""
    return binning.cardinality_report(
        read_table(spark, data_dir, "village_indicators"), VILLAGE_FEATURES
    )


def bin_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize the continuous indicators into ten equal-width bins."""
    return _bin_indicators(spark, data_dir, "uniform", 10)


def bin_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize the continuous indicators into up to ten equal-frequency bins using exact quantiles."""
    return _bin_indicators(spark, data_dir, "quantile", 10)


def bin_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize the continuous indicators into five bins using k-means."""
    return _bin_indicators(spark, data_dir, "kmeans", 5)


def binning_compression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare three strategies at 5, 10 and 15 bins by resulting cardinality, and write the best binned table."""
    df = read_table(spark, data_dir, "village_indicators")
    comparison = binning.BinningComparison.fit(df, VILLAGE_FEATURES)
    if comparison.best:
        write_parquet(
            comparison.best.apply(df),
            f"{output or make_output_path(spark, 'binned')}/discretized",
        )
    return comparison.report(spark)


def bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact edges and size of each bin for all nine binning configurations."""
    df = read_table(spark, data_dir, "village_indicators")
    return binning.edge_report(df, binning.fit_binnings(df, VILLAGE_FEATURES))


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate decile edges for the continuous indicators, with the exact village count per bin."""
    return binning.approximate_quantile_bins(
        read_table(spark, data_dir, "village_indicators"), VILLAGE_FEATURES, 10
    )
