"""Streaming jobs over the delivered files and the report feed.

Each function processes all available input and returns the persisted result. Rerunning with the same ``output``
resumes from the checkpoint and reads only new files. The number of state partitions is the session's
``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep import recaps
from tabprep.execution.scratch import make_output_path, scratch_scope
from tabprep.functions.sql import alias_expressions
from tabprep.functions.values import checked_sum, count_missing_in_row
from tabprep.queries.cleaning import run_recap_cleaning
from tabprep.recaps import PERIOD, RECAP_SCHEMA
from tabprep.sources.deliveries import LoadResult
from tabprep.sources.records import split_records
from tabprep.streaming import ingest, monitors
from tabprep.streaming.base import read_parquet_stream, read_record_stream


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(
        spark, recaps.table_path(data_dir, name), recaps.TABLES[name]
    )


def stream_load_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each delivered file to the output table exactly once, and aggregate that table by period."""
    if recaps.is_csv_source(spark, data_dir):
        record_stream = read_record_stream(spark, data_dir, len(RECAP_SCHEMA))
    else:
        record_stream = split_records(
            _read_table_stream(spark, data_dir, "recap_files")
        )
    job = ingest.loading_job(
        record_stream, RECAP_SCHEMA, output or make_output_path(spark, "stream")
    )
    accepted_df = LoadResult(job.catch_up()).accepted
    agg_exprs = {
        "n_files": "count(DISTINCT file_id)",
        "n_records": "count(1)",
        "missing_values": f"sum({count_missing_in_row(accepted_df, RECAP_SCHEMA.names)})",
        "positif_sum": checked_sum("positif"),
    }
    return accepted_df.groupBy(PERIOD).agg(*alias_expressions(agg_exprs))


def stream_clean_recaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming reports: fill null measures with 0, deduplicate, and clip to the stored recaps' IQR bounds."""
    reports = (
        _read_table_stream(spark, data_dir, "recap_feed")
        .select(*RECAP_SCHEMA.names)
        .drop(recaps.REMARK)
    )
    with scratch_scope(spark):
        iqr_bounds = run_recap_cleaning(spark, data_dir, needed=()).fences
    return ingest.cleaning_job(
        reports, iqr_bounds, output or make_output_path(spark, "stream")
    ).catch_up()


def stream_quality_by_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute completeness and rule violations per reporting day. Late-arriving reports update their day's metrics."""
    reports = _read_table_stream(spark, data_dir, "recap_feed")
    job = monitors.daily_quality_job(
        reports,
        report_id="report_id",
        day="date(coalesce(reported_at, received_at))",
        columns=RECAP_SCHEMA.names,
        flags=recaps.build_quality_flag_exprs(reports),
        folder=output or make_output_path(spark, "stream"),
    )
    return job.catch_up()


def stream_district_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute monthly case statistics per district, using the latest revision of each report."""
    job = monitors.revised_group_stats_job(
        _read_table_stream(spark, data_dir, "recap_feed"),
        keys=recaps.KEYS,
        version=["reported_at", "report_id"],
        by=[PERIOD, recaps.DISTRICT],
        measure="positif",
        folder=output or make_output_path(spark, "stream"),
    )
    return job.catch_up()


def stream_correlations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running covariance and correlation for every pair of count columns, and flag strong correlations."""
    reports = _read_table_stream(spark, data_dir, "recap_feed")
    job = monitors.correlation_job(
        reports, "report_id", recaps.COUNTS, output or make_output_path(spark, "stream")
    )
    return job.catch_up()
