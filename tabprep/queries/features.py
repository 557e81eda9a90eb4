"""The feature engineering job for cleaned recaps, its downstream jobs, and standalone feature transformations."""

from __future__ import annotations

from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tabprep.execution.frames import rank_top_n
from tabprep.execution.scratch import make_output_path, scratch_scope
from tabprep.functions.sql import conform_to_schema, unpivot, slot_name, with_columns
from tabprep.functions.values import year_and_month
from tabprep.operators import encoding, percentiles, scaling
from tabprep.operators.dependence import Dependence
from tabprep.operators.pca import Pca, component_names
from tabprep.plans import features as feature_job
from tabprep.plans.features import FeatureModel, Features, FeatureSpec
from tabprep.plans.fitted import FittedPreparation, FittedReduction
from tabprep.plans.periods import prepare_periods, write_periods
from tabprep.queries.cleaning import CAPPED_TYPES, run_recap_cleaning
from tabprep.recaps import (
    CATEGORIES,
    COUNTS,
    DISTRICT,
    DISTRICT_COMPARISON,
    FEATURES,
    OUTCOMES,
    PERIOD,
    RECAP_ROLES,
    ROW_ID,
    read_table,
)
from tabprep.sources.filesystem import write_json
from tabprep.sources.parquet import write_parquet

TOP_RISK_ROWS = 20
RANKED_INDICATORS = ("positif", "density", "mobility_change", "aid_budget")

# Only the features needed to rank a recap within its district and across the whole table.
_RISK_RANKING_SPEC = replace(
    FEATURES.switch(categorical=False, low_variance=False),
    statistical=replace(FEATURES.statistical, percentiles=("positif",)),
)


def _build_recap_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = FEATURES
) -> Features:
    cleaning_result = run_recap_cleaning(spark, data_dir)
    return feature_job.build_features(
        cleaning_result.delivered, RECAP_ROLES, spec, cleaning_result.emptied
    )


def _build_counts_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 11 cleaned count columns and the 17 numeric features."""
    cleaned_df = conform_to_schema(
        run_recap_cleaning(
            spark, data_dir, needed=(DISTRICT, *CATEGORIES, *COUNTS)
        ).table,
        CAPPED_TYPES,
    )
    model = FeatureModel.fit(
        cleaned_df, RECAP_ROLES, replace(FEATURES, one_hot=(), variance_limit=None)
    )
    features_df = model.transform(cleaned_df)
    return features_df.select(*RECAP_ROLES.features(features_df))


def top_risk_recaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cleaned recaps by risk score, with their district comparison and overall case percentile."""
    cleaned_df = run_recap_cleaning(
        spark, data_dir, needed=(PERIOD, "id_kel", DISTRICT, "dirawat")
    ).table
    scored_df = FeatureModel.fit(cleaned_df, RECAP_ROLES, _RISK_RANKING_SPEC).transform(
        cleaned_df
    )
    metric_columns = (
        "risk_score",
        "kecamatan_positif_mean",
        "positif_vs_kecamatan_mean",
        "positif_percentile",
    )
    selected_df = scored_df.select(
        ROW_ID, PERIOD, "id_kel", DISTRICT, "positif", *metric_columns
    )
    return rank_top_n(
        selected_df, ["-round(risk_score, 6)", ROW_ID], TOP_RISK_ROWS, "risk_rank"
    )


def build_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: FeatureSpec = FEATURES,
) -> DataFrame:
    """Compute rates, risk score, district statistics, percentiles, burden and encoded locations per cleaned recap.

    The full table, including the cleaned and one-hot columns, is written along with an audit that covers
    dependence among the measures. Use ``FEATURES.switch(...)`` to build a spec with fewer feature families.
    """
    output = output or make_output_path(spark, "features")
    with scratch_scope(spark):
        features = _build_recap_features(spark, data_dir, spec)
        write_json(spark, f"{output}/feature_audit.json", features.audit())
        written_df = write_parquet(features.table, f"{output}/features")
    feature_columns = chain(*features.model.families.values())
    one_hot_columns = chain(*features.model.levels.values())
    return written_df.select(ROW_ID, *feature_columns).drop(*one_hot_columns)


def export_feature_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full, analysis and ML-ready tables as CSV, then read them back and return a summary."""
    with scratch_scope(spark):
        return _build_recap_features(spark, data_dir).export(
            output or make_output_path(spark, "features")
        )


def analysis_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the analysis view: the non-constant cleaned columns and the first five features of each family.

    The result has a fixed schema, with one-hot columns serialized as strings and missing columns set to null.
    """
    with scratch_scope(spark):
        features = _build_recap_features(spark, data_dir)
        written_df = write_parquet(
            features.views()["analysis"],
            f"{output or make_output_path(spark, 'features')}/analysis_view",
        )
    families = features.model.families
    types = dict(CAPPED_TYPES)
    flag_exprs = {}
    types |= {
        name: dtype
        for name, dtype in written_df.dtypes
        if name in (*families["risk"], *families["statistical"])
    }
    for column in CATEGORIES:
        flags_column, one_hot_columns = (
            f"{column.removeprefix('nama_')}_flags",
            features.model.levels.get(column, ()),
        )
        flag_exprs[flags_column] = encoding.spell_flags(
            name for name in one_hot_columns if name in written_df.columns
        )
        types |= {f"{column}_encoded": "bigint", flags_column: "string"}
    return conform_to_schema(with_columns(written_df, flag_exprs), types)


def feature_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each generated feature's name, family, type and missing values, and the exported tables that include it."""
    with scratch_scope(spark):
        return _build_recap_features(spark, data_dir).catalogue()


def feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the column count per feature family and the dependence among cleaned measures."""
    with scratch_scope(spark):
        return _build_recap_features(spark, data_dir).report()


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten counts or features most correlated with each target: cases, recoveries and deaths."""
    with scratch_scope(spark):
        features_df = _build_counts_and_features(spark, data_dir)
        return Dependence.fit(features_df, features_df.columns).top_correlations(
            OUTCOMES
        )


def recap_feature_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the principal components of the counts and features to show their effective dimensionality."""
    with scratch_scope(spark):
        features_df = _build_counts_and_features(spark, data_dir)
        return Pca.fit(features_df, features_df.columns).spectrum_report(
            spark, kept_pcts=(95, 90, 85)
        )


def prepare_by_period(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the monthly job: clean and score each month with its own statistics, and write one partition each."""
    output = output or make_output_path(spark, "monthly")
    df = read_table(spark, data_dir, "case_recaps")
    columns = (
        ROW_ID,
        PERIOD,
        *OUTCOMES,
        "risk_score",
        "kecamatan_positif_mean",
        "positif_percentile",
    )
    with scratch_scope(spark):
        prepared_df = prepare_periods(
            df,
            PERIOD,
            RECAP_ROLES,
            _RISK_RANKING_SPEC,
            needed=(PERIOD, DISTRICT, "dirawat"),
        )
        return write_periods(
            prepared_df.select(*columns), PERIOD, f"{output}/monthly_scores"
        ).select(*columns)


def apply_fitted_preparation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the preparation model on the historical recaps and save it, then reload it to score each new report."""
    model_path = f"{output or make_output_path(spark, 'fitted')}/preparation"
    spec = replace(
        _RISK_RANKING_SPEC,
        statistical=replace(FEATURES.statistical, percentiles=()),
        codes=("nama_provinsi",),
    )
    input_columns = "nama_provinsi", DISTRICT, "dirawat", *OUTCOMES
    with scratch_scope(spark):
        FittedPreparation.fit(
            run_recap_cleaning(spark, data_dir, needed=input_columns), spec
        ).save(spark, model_path)
    reports_df = (
        read_table(spark, data_dir, "recap_feed")
        .select("report_id", *input_columns)
        .distinct()
    )
    scored_df = FittedPreparation.load(spark, model_path).transform(reports_df)
    return scored_df.select(
        "report_id",
        *OUTCOMES,
        "risk_score",
        "kecamatan_positif_mean",
        "nama_provinsi_encoded",
    )


def apply_fitted_reduction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit scaling, PCA and binning on the historical recaps, save the model, then reload it to reduce new reports.

    The reconstruction error identifies anomalous reports. The result has one row per report and output column.
    """
    model_path = f"{output or make_output_path(spark, 'fitted')}/reduction.json"
    with scratch_scope(spark):
        FittedReduction.fit(
            run_recap_cleaning(spark, data_dir, needed=COUNTS), COUNTS
        ).save(spark, model_path)
    model = FittedReduction.load(spark, model_path)
    reduced_df = model.transform(
        read_table(spark, data_dir, "recap_feed")
        .select("report_id", *COUNTS)
        .distinct()
    )
    column_kinds = {
        **dict.fromkeys(component_names(model.components), "component"),
        "reconstruction_error": "error",
        **dict.fromkeys(model.binning.edges, "bin"),
    }
    labels = slot_name(list(column_kinds)).alias("column_name"), slot_name(
        list(column_kinds.values())
    ).alias("kind")
    unpivoted_df = unpivot(
        reduced_df, column_kinds, keep=["report_id"]
    ).withColumnRenamed("_value", "value")
    return unpivoted_df.select("report_id", *labels, "value")


def district_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed cases in the raw recaps by district: mean, standard deviation, min, max and sum."""
    return DISTRICT_COMPARISON.statistics(read_table(spark, data_dir, "case_recaps"))


def attach_district_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw recap with its district's case statistics and its case count relative to the district mean."""
    return DISTRICT_COMPARISON.apply(
        read_table(spark, data_dir, "case_recaps").select(ROW_ID, DISTRICT, "positif")
    )


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each village's exact percentile rank for four indicators, ranging from low to high cardinality."""
    df = read_table(spark, data_dir, "village_indicators").select(
        ROW_ID, *RANKED_INDICATORS
    )
    return percentiles.add_percentiles(df, RANKED_INDICATORS).drop(*RANKED_INDICATORS)


def approx_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`percentile_rank` to within half a percentile point, without shuffling the village rows."""
    df = read_table(spark, data_dir, "village_indicators").select(
        ROW_ID, *RANKED_INDICATORS
    )
    return percentiles.add_approximate_percentiles(df, RANKED_INDICATORS).drop(
        *RANKED_INDICATORS
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each recap's province, city and free-text remark as consecutive integers in sorted order."""
    df = read_table(spark, data_dir, "case_recaps")
    categorical_columns = RECAP_ROLES.categories(df)
    return encoding.label_encode(
        df.select(ROW_ID, *categorical_columns), categorical_columns
    )


def one_hot(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the recaps with low-cardinality string columns one-hot encoded, and return the encodings as bitstrings."""
    df = read_table(spark, data_dir, "case_recaps")
    levels = encoding.fit_one_hot(df, RECAP_ROLES.categories(df))
    written_df = write_parquet(
        encoding.one_hot(df, levels),
        f"{output or make_output_path(spark, 'encoded')}/one_hot",
    )
    return encoding.one_hot_to_bitstrings(written_df, levels, ROW_ID)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each count column to population z-scores so that counts on different scales are comparable."""
    return scaling.standardize(
        read_table(spark, data_dir, "case_recaps").select(ROW_ID, PERIOD, *COUNTS),
        COUNTS,
    )


def period_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from each recap's period; both are null if the period is malformed."""
    year, month = year_and_month(PERIOD)
    df = read_table(spark, data_dir, "case_recaps").select(ROW_ID, PERIOD)
    return with_columns(df, {"period_year": year, "period_month": month})
