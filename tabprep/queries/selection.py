"""Feature selection queries that find the village indicators predictive of cases, recoveries and deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.execution.parallel import run_concurrently
from tabprep.execution.scratch import make_output_path
from tabprep.functions.sql import unpivot, slot_name, with_columns
from tabprep.functions.values import finite_values, zero_filled_values
from tabprep.operators import lasso, selection
from tabprep.operators.pca import Pca
from tabprep.plans.export import write_tables
from tabprep.plans.reduction import build_hybrid_table, narrow
from tabprep.recaps import OUTCOMES, ROW_ID, VILLAGE_FEATURES, VILLAGE_ROLES, read_table
from tabprep.sources.parquet import write_parquet

_NARROW_TABLE_COLUMNS = (
    "target",
    "method",
    ROW_ID,
    "features",
    "feature_values",
    "target_value",
)


def select_univariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features with the highest regression F-score for each target."""
    moments = selection.compute_feature_moments(
        read_table(spark, data_dir, "village_indicators"), VILLAGE_ROLES
    )
    return selection.univariate_report(spark, moments, OUTCOMES)


def select_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated Lasso coefficients per target. Features with a nonzero coefficient are selected."""
    fold_moments = lasso.compute_fold_moments(
        read_table(spark, data_dir, "village_indicators"), ROW_ID, VILLAGE_FEATURES
    )
    return selection.lasso_report(
        spark, {target: lasso.fit_lasso(fold_moments, target) for target in OUTCOMES}
    )


def select_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest feature importances per target. Features at or above the mean are selected."""
    df = read_table(spark, data_dir, "village_indicators")
    rankings = selection.rank_features_by_forest(
        df,
        VILLAGE_ROLES,
        selection.compute_feature_moments(df, VILLAGE_ROLES),
        keep=None,
    )
    return selection.importance_report(spark, rankings)


def select_rfe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select ten features per target by forest-based recursive feature elimination and write the reduced tables."""
    df = read_table(spark, data_dir, "village_indicators")
    rankings = selection.rank_features_by_forest(
        df, VILLAGE_ROLES, selection.compute_feature_moments(df, VILLAGE_ROLES)
    )
    tables = {
        f"rfe_{target}": narrow(
            df, VILLAGE_ROLES, [*rankings[target].survivors, target]
        )
        for target in OUTCOMES
    }
    write_tables(
        spark, tables, output or make_output_path(spark, "selected"), "eliminated"
    )
    return selection.elimination_report(spark, rankings)


def selected_feature_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a zero-filled table of selected features for each target and method (univariate, Lasso and forest).

    The selected columns depend on the data, so the result has one row per table and village, with values in an array.
    """
    df = read_table(spark, data_dir, "village_indicators")
    selections = selection.SelectionConsensus.fit(
        df, VILLAGE_ROLES, with_rfe=False
    ).picks
    filled_df = with_columns(df, zero_filled_values(df, VILLAGE_FEATURES))
    tables, row_structs = {}, []
    for (target, method), selected_features in selections.items():
        feature_names = [name for name in VILLAGE_FEATURES if name in selected_features]
        tables[f"{method}_{target}"] = narrow(
            filled_df, VILLAGE_ROLES, [*feature_names, target]
        )
        feature_values = F.array(*feature_names).cast("array<double>")
        fields = (
            F.lit(target),
            F.lit(method),
            F.col(ROW_ID),
            F.lit(",".join(feature_names)),
            feature_values,
            F.col(target),
        )
        row_structs.append(
            F.struct(
                *(
                    field.alias(name)
                    for field, name in zip(fields, _NARROW_TABLE_COLUMNS)
                )
            )
        )
    write_tables(
        spark, tables, output or make_output_path(spark, "selected"), "selected"
    )
    return filled_df.select(F.inline(F.array(*row_structs)))


def selection_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that each of the four methods selects per target, with each feature's vote count."""
    return selection.SelectionConsensus.fit(
        read_table(spark, data_dir, "village_indicators"), VILLAGE_ROLES
    ).report(spark)


def hybrid_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a compact modeling table of the consensus features, the targets and the leading principal components.

    It is written with and without the components. Its columns depend on the data, so it is returned in long format.
    """
    output = output or make_output_path(spark, "hybrid")
    df = read_table(spark, data_dir, "village_indicators")
    consensus = selection.SelectionConsensus.fit(df, VILLAGE_ROLES)
    pca = Pca.from_moments(consensus.moments)
    consensus_features = consensus.universal
    hybrid_df, _ = run_concurrently(
        spark,
        lambda: write_parquet(
            build_hybrid_table(df, VILLAGE_ROLES, pca, consensus_features),
            f"{output}/hybrid_optimized",
        ),
        lambda: write_parquet(
            build_hybrid_table(df, VILLAGE_ROLES, None, consensus_features),
            f"{output}/universal_features",
        ),
    )
    columns = VILLAGE_ROLES.data_columns(hybrid_df) if consensus_features else []
    column_kinds = [
        (
            "target"
            if name in OUTCOMES
            else "universal" if name in consensus_features else "component"
        )
        for name in columns
    ]
    return unpivot(
        hybrid_df, finite_values(hybrid_df, columns).values(), keep=[ROW_ID]
    ).select(
        ROW_ID,
        slot_name(columns).alias("column_name"),
        slot_name(column_kinds).alias("kind"),
        F.expr("double(_value) AS value"),
    )
