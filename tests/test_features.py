"""Test the feature job: expected values, feature toggles, output tables and reuse of fitted parameters."""

import json

import numpy as np
import pytest

from tabprep.functions.values import safe_ratio
from tabprep.operators import encoding
from tabprep.plans.fitted import FittedPreparation
from tabprep.plans.periods import prepare_periods, write_periods
from tabprep.queries import cleaning, features
from tabprep.queries.cleaning_sql import CLEAN_RECAPS
from tabprep.queries.features_sql import BUILD_FEATURES
from tabprep.recaps import CATEGORIES, COUNTS, FEATURES, PERIOD, RECAP_ROLES, read_table
from tests.helpers import assert_same_table, column, numbered, run_sql


def load_verified_features(spark, data_dir: str, catalogue):
    """Validate the catalogue against the reference SQL and return the expected cleaned columns and features."""
    expected = run_sql(
        f"SELECT * FROM ({CLEAN_RECAPS}) JOIN ({BUILD_FEATURES}) USING (row_id)",
        data_dir,
    )
    for row in catalogue:
        if row.data_type == "boolean":
            (source_col,) = (
                name for name in CATEGORIES if row.feature.startswith(name)
            )
            level = row.feature.removeprefix(f"{source_col}_")
            expected = expected.append_column(
                row.column_name,
                [[value == level for value in expected[source_col].to_pylist()]],
            )
        assert row.null_count == expected[row.column_name].null_count
        assert row.family_size == sum(other.family == row.family for other in catalogue)
        assert (row.in_analysis, row.in_ml_ready) == (
            row.family_position <= 5,
            row.data_type != "boolean",
        )
    return spark.createDataFrame(expected)


def test_stored_features_match_audit_and_catalogue(spark, small_dir, tmp_path):
    features.build_features(spark, small_dir, str(tmp_path))
    audit = json.loads((tmp_path / "feature_audit.json").read_text())
    catalogue = features.feature_catalogue(spark, small_dir).collect()
    expected = load_verified_features(spark, small_dir, catalogue)
    assert_same_table(
        spark.read.parquet(str(tmp_path / "features")).select(expected.columns),
        expected,
    )
    assert (
        len(catalogue) == audit["features_added"]
        and audit["columns_after"] == len(expected.columns) - 1
    )
    for row in catalogue:
        assert audit["families"][row.family][row.family_position - 1] == row.column_name
        assert row.family_pct == pytest.approx(
            100 * row.family_size / (audit["columns_before"] + len(catalogue))
        )


def test_safe_ratio_is_zero_without_positive_denominator(spark):
    df = numbered(spark, "a int, b int", [1, 1, None, 1, 1], [0, None, 2, -2, 4])
    assert column(df.selectExpr("id", f"{safe_ratio('a', 'b')} AS ratio"), "ratio") == [
        0,
        0,
        None,
        0,
        0.25,
    ]


def test_one_hot_names_never_collide(spark):
    df = numbered(
        spark, "c string, C_A_B int", ["a b", "A.B", "encoded", "", None], [0] * 5
    )
    encoded = encoding.one_hot(df, encoding.fit_one_hot(df, ["c"]))
    assert encoded.columns[3:] == ["c_level", "c_a_b_2", "c_a_b_3", "c_encoded_2"]
    assert [sum(row[3:]) for row in encoded.orderBy("id").collect()] == [1, 1, 1, 1, 0]
    assert encoding.fit_one_hot(df, ["c"], max_levels=3) == {}
    assert encoding.one_hot_to_bitstrings(df, {}, "id").isEmpty()


def test_saved_preparation_transforms_rows_independently_without_training_data(
    spark, small_dir, tmp_path
):
    fitted = FittedPreparation.fit(
        cleaning.run_recap_cleaning(spark, small_dir), FEATURES
    )
    fitted.save(spark, str(tmp_path))
    feed_df = read_table(spark, small_dir, "recap_feed")
    subset_df = FittedPreparation.load(spark, str(tmp_path)).transform(
        feed_df.filter("report_id % 9 = 0")
    )
    assert_same_table(subset_df, fitted.transform(feed_df).filter("report_id % 9 = 0"))
    assert all(
        str(tmp_path) in path or "recap_feed" in path for path in subset_df.inputFiles()
    )


def test_backfill_overwrites_only_affected_partition(spark, small_dir, tmp_path):
    def backfill(df):
        prepared = prepare_periods(
            df, PERIOD, RECAP_ROLES, FEATURES.switch(statistical=False)
        )
        return write_periods(prepared, PERIOD, str(tmp_path))

    recaps = read_table(spark, small_dir, "case_recaps")
    other_periods_filter = f"NOT {PERIOD} <=> 202005"
    before = backfill(recaps).filter(other_periods_filter).toArrow()
    after = backfill(recaps.filter(f"{PERIOD} = 202005 AND row_id % 2 = 0"))
    assert_same_table(after.filter(other_periods_filter), before)
    assert {
        row_id % 2
        for row_id in column(after.filter(f"{PERIOD} = 202005"), "row_id", "row_id")
    } == {0}
    assert (tmp_path / f"{PERIOD}=202005").is_dir()
