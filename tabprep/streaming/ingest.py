"""Load and clean rows as they arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tabprep.operators.missing import fill_zero
from tabprep.operators.outliers import Fences, cap_outliers
from tabprep.sources.deliveries import parse_records
from tabprep.streaming.base import StreamJob, append_job, deduplicate_stream


def loading_job(records_df: DataFrame, schema: StructType, folder: str) -> StreamJob:
    """Build a job that parses each file once. Wrap its output in ``LoadResult`` for accepted and quarantined records."""
    return append_job(
        parse_records(records_df, schema), folder, partition_by=["accepted"]
    )


def cleaning_job(
    stream_df: DataFrame, fences: Mapping[str, Fences], folder: str
) -> StreamJob:
    """Build a job that fills null measures with 0, deduplicates rows and caps outliers at pre-fitted fences."""
    deduplicated_df = deduplicate_stream(
        fill_zero(stream_df, fences), stream_df.columns
    )
    return append_job(cap_outliers(deduplicated_df, fences), folder)
