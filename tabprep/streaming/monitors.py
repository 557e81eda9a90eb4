"""Streaming jobs that keep statistics tables up to date as reports arrive.

Each micro-batch writes absolute values rather than increments, so replaying one after a failure is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep import defaults
from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.scratch import scratch_scope, store
from tabprep.functions.sql import alias_expressions, quote, quote_all, slot_name
from tabprep.functions.values import finite_values, count_missing_in_row, present
from tabprep.operators.duplicates import get_latest_per_key
from tabprep.operators.groups import group_aggregates
from tabprep.operators.missing import drop_incomplete_rows
from tabprep.sources.versioned import VersionedTable
from tabprep.stats.pairs import pair_aggregates
from tabprep.streaming.base import StreamJob, deduplicate_stream


def _upsert_job(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Build a job that upserts the results of a streaming aggregation into a small table."""
    table = VersionedTable(
        aggregated_df.sparkSession, f"{folder}/table", aggregated_df.schema, keys
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamJob(aggregated_df.sparkSession, folder, writer, table.read)


def daily_quality_job(
    reports_df: DataFrame,
    report_id: str,
    day: str,
    columns: Sequence[str],
    flags: Mapping[str, str],
    folder: str,
) -> StreamJob:
    """Build a job that counts reports, missing values and flags per ``report_day``, deduplicated by ``report_id``.

    Args:
        day: SQL expression for the report date.
        columns: The columns whose completeness is measured.
        flags: SQL predicates keyed by output column name.
    """
    select_exprs = {
        report_id: quote(report_id),
        "report_day": day,
        "gaps": count_missing_in_row(reports_df, columns),
        **flags,
    }
    agg_exprs = {
        "n_reports": "count(1)",
        "null_cells": "sum(gaps)",
        "completeness": f"100 * (1 - sum(gaps) / ({len(columns)} * count(1)))",
        **{name: f"count_if({quote(name)})" for name in flags},
    }
    deduplicated_df = deduplicate_stream(
        reports_df.select(*alias_expressions(select_exprs)), [report_id]
    )
    return _upsert_job(
        deduplicated_df.groupBy("report_day").agg(*alias_expressions(agg_exprs)),
        ["report_day"],
        folder,
    )


def correlation_job(
    reports_df: DataFrame,
    report_id: str,
    columns: Sequence[str],
    folder: str,
    high_threshold: float = defaults.HIGH_CORRELATION,
    moderate_threshold: float = defaults.MODERATE_CORRELATION,
) -> StreamJob:
    """Build a job that tracks pairwise sample covariance, Pearson correlation and strength over deduplicated reports."""
    deduplicated_df = deduplicate_stream(
        reports_df.select(*quote_all([report_id, *columns])), [report_id]
    )
    moments_df = pair_aggregates(
        deduplicated_df,
        list(finite_values(deduplicated_df, columns).values()),
        combinations(range(len(columns)), 2),
    )
    correlation_expr = "IF(squares_a > 0 AND squares_b > 0, greatest(-1, least(1, products / sqrt(squares_a * squares_b))), NULL)"
    strength_expr = (
        f"CASE WHEN abs(r) > {high_threshold} THEN 'high' WHEN abs(r) >= {moderate_threshold} THEN 'moderate' "
        "WHEN r IS NOT NULL THEN 'low' END"
    )
    pairs_df = moments_df.select(
        slot_name(columns, "a").alias("col_a"),
        slot_name(columns, "b").alias("col_b"),
        "n_pairs",
        *alias_expressions(
            {"covariance": "try_divide(products, n_pairs - 1)", "r": correlation_expr}
        ),
    )
    return _upsert_job(
        pairs_df.withColumn("strength", F.expr(strength_expr)),
        ["col_a", "col_b"],
        folder,
    )


def revised_group_stats_job(
    reports_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    by: Sequence[str],
    measure: str,
    folder: str,
) -> StreamJob:
    """Build a job that maintains per-group statistics of a measure, using only the latest report for each key.

    Spark's state store tracks the latest report. Aggregates such as the minimum do not support retraction, so each
    micro-batch also upserts its latest reports into a table, from which the affected groups are recomputed. Reports
    with a null in any ``by`` column are dropped.

    Args:
        version: The columns that order a key's reports. The highest value is the latest, and nulls sort lowest.
        by: The grouping columns, a subset of ``keys``. Reads are limited to the batch's range of the first column.
    """
    spark = reports_df.sparkSession
    valid_df = drop_incomplete_rows(reports_df, by).select(
        *quote_all([*keys, *version, measure])
    )
    agg_exprs = {
        "n_keys": "count(1)",
        **group_aggregates(present(valid_df, measure), measure),
    }

    def compute_group_stats(df: DataFrame) -> DataFrame:
        return df.groupBy(*quote_all(by)).agg(*alias_expressions(agg_exprs))

    current_table = VersionedTable(
        spark, f"{folder}/current", valid_df.schema, list(dict.fromkeys([*by, *keys]))
    )
    stats_table = VersionedTable(
        spark, f"{folder}/table", compute_group_stats(valid_df).schema, by
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            updates_df = store(batch_df).table
            current_table.upsert(updates_df)
            affected_groups = Lookup.build(
                updates_df.selectExpr(*quote_all(by), "true AS _touched").distinct(), by
            )
            leading_key = F.col(quote(by[0]))
            in_range_df = current_table.read().filter(
                leading_key.between(
                    *affected_groups.table.agg(
                        F.min(leading_key), F.max(leading_key)
                    ).first()
                )
            )
            stats_table.upsert(
                compute_group_stats(
                    join_lookups(in_range_df, affected_groups).filter("_touched")
                )
            )

    writer = (
        get_latest_per_key(valid_df, keys, version)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return StreamJob(spark, folder, writer, stats_table.read)
