"""Multi-stage jobs: an end-to-end run, a stop-and-resume run, and all data reductions of one table."""

from __future__ import annotations

from collections import ChainMap
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabprep import recaps
from tabprep.execution.frames import create_report_df
from tabprep.execution.scratch import make_output_path
from tabprep.functions.sql import conform_to_schema
from tabprep.plans.export import export_tables
from tabprep.plans.reduction import ReductionOptions, reduce_table
from tabprep.plans.run import DatasetConfig, PipelineRun
from tabprep.queries.cleaning import CAPPED_TYPES
from tabprep.recaps import VILLAGE_ROLES, read_deliveries, read_table

RECAP_CONFIG = DatasetConfig(
    schema=recaps.RECAP_SCHEMA,
    roles=recaps.RECAP_ROLES,
    rules=recaps.RULES,
    expected_types=recaps.EXPECTED_TYPES,
    features=recaps.FEATURES,
)

_SUMMARY_METRIC_TYPES = {
    "original_rows": "long",
    "rejected_records": "long",
    "original_columns": "int",
    "missing_values": "long",
    "missing_rating": "string",
    "rows_removed": "long",
    "columns_removed": "int",
    "values_filled": "long",
    "final_rows": "long",
    "final_columns": "int",
    "datasets_created": "int",
}


def prepare_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    save_report: bool = True,
) -> DataFrame:
    """Load and clean the delivered files, build features, write the reduced tables and return one summary row."""
    run = PipelineRun(spark, output or make_output_path(spark, "run"), RECAP_CONFIG)
    metrics = ChainMap(
        *run.run_all(lambda: read_deliveries(spark, data_dir), save_report)[
            "phases"
        ].values()
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SUMMARY_METRIC_TYPES.items()
    )
    return create_report_df(
        spark, [[metrics[name] for name in _SUMMARY_METRIC_TYPES]], schema
    )


def resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the ML-ready table in two runs: the first stops after cleaning and the second resumes from there.

    Rerunning with the same ``output`` skips completed phases.
    """
    output = output or make_output_path(spark, "run")
    config = replace(RECAP_CONFIG, feature_view="ml_ready")
    initial_run = PipelineRun(spark, output, config)
    if not initial_run.is_finished("cleaning"):
        initial_run.run_phase(
            "cleaning", read_table(spark, data_dir, "case_recaps", declared=False)
        )
    resumed_run = PipelineRun(spark, output, config)
    resumed_run.resume(until="features")
    features_df = resumed_run.table("features")
    return conform_to_schema(
        features_df,
        {name: CAPPED_TYPES[name] for name in (recaps.ROW_ID, *recaps.COUNTS)}
        | dict(features_df.dtypes),
    )


def reduce_and_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: ReductionOptions = ReductionOptions(),
) -> DataFrame:
    """Apply each reduction method to the village indicators, write up to 14 CSV tables and return their manifest."""
    reduction = reduce_table(
        read_table(spark, data_dir, "village_indicators", declared=False),
        VILLAGE_ROLES,
        options,
    )
    output = output or make_output_path(spark, "reduced")
    return export_tables(
        spark, reduction.tables(), VILLAGE_ROLES, output, "reduced", count_nulls=False
    )


def reduction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the data retained and the savings for each reduction of the village indicators."""
    options = ReductionOptions(binning=False, variance_pcts=(95, 90))
    return reduce_table(
        read_table(spark, data_dir, "village_indicators"), VILLAGE_ROLES, options
    ).report()
