"""The recap cleaning job, its reports, and standalone missing-value and deduplication steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabprep.execution.parallel import run_concurrently
from tabprep.execution.scratch import make_output_path, scratch_scope
from tabprep.functions.sql import conform_to_schema
from tabprep.operators import missing
from tabprep.operators.duplicates import count_row_occurrences
from tabprep.plans.cleaning import CleaningResult, CleaningOptions, clean
from tabprep.recaps import (
    CATEGORIES,
    COUNTS,
    MONITORING_ROLES,
    OUTCOMES,
    PERIOD,
    RECAP_ROLES,
    REMARK,
    RULES,
    TABLES,
    read_table,
)
from tabprep.sources.csv import write_csv
from tabprep.sources.filesystem import write_json
from tabprep.sources.parquet import write_parquet

# Output schemas are fixed regardless of the data: columns dropped during cleaning are returned as all null.
RAW_TYPES = {
    field.name: field.dataType.simpleString()
    for field in TABLES["case_recaps"]
    if field.name != REMARK
}
CAPPED_TYPES = {**RAW_TYPES, **dict.fromkeys(OUTCOMES, "double")}
MEDIAN_FILLED_TYPES = {**RAW_TYPES, **dict.fromkeys((PERIOD, *COUNTS), "double")}
ENCODED_TYPES = {**MEDIAN_FILLED_TYPES, **dict.fromkeys(CATEGORIES, "bigint")}

MODELLING_OPTIONS = CleaningOptions(
    missing="fill_median", outliers="remove", encode=True, scale=True
)


def run_recap_cleaning(
    spark: SparkSession,
    data_dir: str,
    options: CleaningOptions = CleaningOptions(),
    needed: Sequence[str] | None = None,
) -> CleaningResult:
    """Run the cleaning job on the ``case_recaps`` table."""
    return clean(
        read_table(spark, data_dir, "case_recaps", declared=False),
        RECAP_ROLES,
        options,
        needed,
    )


def write_cleaning_outputs(result: CleaningResult, output: str) -> None:
    """Write the cleaned table as CSV, along with a JSON audit of missing values, outliers and rule violations."""
    spark = result.table.sparkSession
    run_concurrently(
        spark,
        lambda: write_csv(result.delivered, f"{output}/cleaned"),
        lambda: write_json(spark, f"{output}/cleaning_audit.json", result.audit(RULES)),
    )


def clean_recaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run default cleaning: drop remarks and sparse columns, zero-fill null measures, deduplicate and cap outliers."""
    result = run_recap_cleaning(spark, data_dir)
    write_cleaning_outputs(result, output or make_output_path(spark, "cleaned"))
    return conform_to_schema(result.delivered, CAPPED_TYPES)


def clean_encode_scale(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: CleaningOptions = MODELLING_OPTIONS,
) -> DataFrame:
    """Clean for modelling: impute with median and mode, drop outlier rows, encode locations and standardize counts."""
    result = run_recap_cleaning(spark, data_dir, options)
    write_cleaning_outputs(result, output or make_output_path(spark, "cleaned"))
    return conform_to_schema(
        result.delivered, ENCODED_TYPES if options.encode else MEDIAN_FILLED_TYPES
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table shape before and after default cleaning, and the affected count for each step."""
    with scratch_scope(spark):
        return run_recap_cleaning(spark, data_dir, needed=()).report()


def quality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recaps' size, missing values, outliers and completeness before and after default cleaning."""
    with scratch_scope(spark):
        return run_recap_cleaning(spark, data_dir).quality_before_after()


def distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's mean, standard deviation and maximum before and after default cleaning."""
    with scratch_scope(spark):
        return run_recap_cleaning(spark, data_dir, needed=()).distribution_shift()


def prune_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the monitoring table without its empty and sparse columns, and report the action taken per column."""
    pruned_df, report_df = missing.prune_columns(
        read_table(spark, data_dir, "monitoring_recaps"), MONITORING_ROLES
    )
    if pruned_df.columns:
        write_parquet(
            pruned_df, f"{output or make_output_path(spark, 'pruned')}/pruned"
        )
    return report_df


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop recaps that contain nulls, ignoring the remark column and all-null columns."""
    options = CleaningOptions(missing="drop", drop_duplicates=False, outliers="none")
    return conform_to_schema(
        run_recap_cleaning(spark, data_dir, options).table, RAW_TYPES
    )


def fill_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing recap values with the exact median for numeric columns and the mode for string columns."""
    options = CleaningOptions(
        missing="fill_median", drop_duplicates=False, outliers="none"
    )
    return conform_to_schema(
        run_recap_cleaning(spark, data_dir, options).table, MEDIAN_FILLED_TYPES
    )


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the monitoring recaps with zero, for tools that cannot read nulls."""
    return missing.fill_zero(read_table(spark, data_dir, "monitoring_recaps"))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the monitoring recaps and add each row's occurrence count."""
    return count_row_occurrences(read_table(spark, data_dir, "monitoring_recaps"))
