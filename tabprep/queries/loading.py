"""Queries that ingest delivered CSV files and upsert revised reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.execution.scratch import make_output_path
from tabprep.plans.revisions import LatestRecordsTable
from tabprep.recaps import RECAP_ROLES, RECAP_SCHEMA, read_deliveries, read_table
from tabprep.sources import deliveries, headed


def load_recap_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load well-formed records from all delivered files into one typed table and quarantine the rest."""
    output = output or make_output_path(spark, "loaded")
    load_result = deliveries.load_deliveries(
        read_deliveries(spark, data_dir), RECAP_SCHEMA, f"{output}/records"
    )
    return load_result.accepted.drop("record_no")


def load_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each file using its own header and inferred types, and return one row per cell.

    This handles reordered or extra columns, which positional loading would misread or reject.
    """
    records = read_deliveries(spark, data_dir, width=None)
    return headed.load_by_header(
        records, output or make_output_path(spark, "loaded")
    ).cells()


def validate_recap_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected records, missing values, duplicates and negative measures per file, as sender feedback."""
    return deliveries.delivery_report(
        read_deliveries(spark, data_dir), RECAP_SCHEMA, RECAP_ROLES
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect text or decimal values in count columns."""
    return deliveries.infer_schemas(read_deliveries(spark, data_dir), RECAP_SCHEMA)


def merge_revised_recaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the latest recap per key, upsert new and revised reports from the feed, and return the merged table."""
    output = output or make_output_path(spark, "merged")
    history_df = read_table(spark, data_dir, "case_recaps")
    latest_table = LatestRecordsTable.open(
        f"{output}/current_recaps", history_df, RECAP_ROLES
    )
    latest_table.merge(
        read_table(spark, data_dir, "recap_feed"), "report_id", "reported_at"
    )
    return latest_table.read()
