"""Clean and score every period with its own statistics, all periods in the same jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabprep.execution.lookup import join_lookups
from tabprep.execution.parallel import run_concurrently
from tabprep.functions.sql import quote
from tabprep.operators.missing import fill_zero
from tabprep.operators.outliers import cap_outliers_by_group
from tabprep.operators.percentiles import fit_percentiles
from tabprep.operators.scaling import add_composite_score_by_group
from tabprep.plans.cleaning import deduplicate_and_materialize
from tabprep.plans.features import FeatureSpec
from tabprep.roles import Roles, require_columns
from tabprep.sources.filesystem import mark_managed_output


def prepare_periods(
    df: DataFrame,
    period: str,
    roles: Roles,
    spec: FeatureSpec,
    needed: Sequence[str] | None = None,
) -> DataFrame:
    """Fill, deduplicate and cap each period, then add the spec's risk and statistical features within it.

    Null and malformed periods are periods like any other. No period's rows affect another's, so a filtered input
    gives the same rows for the periods that it keeps.

    Args:
        needed: The only input columns, besides the row id and the measures, that the spec and the caller use.
    """
    require_columns(df, [period, *roles.essential])
    distinct = deduplicate_and_materialize(
        fill_zero(df.drop(*roles.remarks), roles.measures), roles, needed
    )
    rows = spec.add_row_level(
        cap_outliers_by_group(distinct, roles.measures, by=[period])
    )
    risk, statistical = spec.risk, spec.statistical
    scored, group_stats, percentiles = run_concurrently(
        df.sparkSession,
        lambda: (
            add_composite_score_by_group(
                rows, risk.score, risk.score_inputs, by=[period]
            )
            if risk
            else rows
        ),
        lambda: (
            [statistical.comparison.fit(rows, within=[period])] if statistical else []
        ),
        lambda: fit_percentiles(
            rows, statistical.percentiles if statistical else (), by=[period]
        ),
    )
    compared = join_lookups(scored, *group_stats, *percentiles)
    return statistical.comparison.add_ratio(compared) if statistical else compared


def write_periods(df: DataFrame, period: str, path: str) -> DataFrame:
    """Store one folder per period, replacing only the periods that occur in ``df``, and return the whole table."""
    mark_managed_output(df.sparkSession, path)
    writer = df.hint("rebalance", quote(period)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=period)
    return df.sparkSession.read.schema(df.schema).parquet(path)
