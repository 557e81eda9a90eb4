"""Parquet output for results consumed by downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabprep.sources.filesystem import mark_managed_output


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet, overwriting any previous run, and return a DataFrame that reads it back."""
    mark_managed_output(df.sparkSession, path)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
