"""Test cleaning steps against hand-computed results, and the cleaning job on a table with a custom schema."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import IntegralType

from tabprep.operators import missing, outliers, validate
from tabprep.operators.dependence import drop_low_variance
from tabprep.operators.scaling import standardize
from tabprep.plans.cleaning import CleaningOptions, clean
from tabprep.roles import MissingColumnsError, Roles
from tests.helpers import column, numbered

SHOP_ROLES = Roles(
    "line no", keys=("shop.name",), measures=("sold `n`",), remarks=("note",)
)


@pytest.fixture
def shops(spark):
    rows = [
        (1, "a", 1, Decimal("1.50"), "x", date(2020, 1, 1), None, "first"),
        (2, "a", 1, Decimal("1.50"), "x", date(2020, 1, 1), None, "copy"),
        (3, "b", 2, Decimal("2.50"), "y", date(2020, 1, 2), None, None),
        (4, "c", 3, None, None, None, None, None),
        (5, "d", None, Decimal("3.50"), "x", date(2020, 1, 3), None, None),
        (6, "e", 100, Decimal("4.50"), "y", date(2020, 1, 4), None, None),
    ]
    schema = (
        "`line no` int, `shop.name` string, `sold ``n``` int, price decimal(5,2), "
        "`the kind` string, day date, unused double, note string"
    )
    return spark.createDataFrame(rows, schema)


def test_outlier_capping_preserves_nulls(spark):
    df = numbered(spark, "x long", [1, 2, 3, 4, 5, 100, None])
    fences = outliers.fit_fences(df, ["x"])
    assert (fences["x"].q1, fences["x"].q3, fences["x"].lower, fences["x"].upper) == (
        2.25,
        4.75,
        -1.5,
        8.5,
    )
    assert column(outliers.cap_outliers(df, fences), "x") == [1, 2, 3, 4, 5, 8.5, None]


def test_outlier_removal_refits_on_remaining_rows(spark):
    df = numbered(spark, "a long, b long", [1, 2, 3, 4, 5, 100], [1, 2, 3, 4, 10, 12])
    assert column(outliers.remove_outliers(df, ["a", "b"]), "id") == [0, 1, 2, 3]


def test_outlier_removal_drops_nulls_only_in_columns_with_outliers(spark):
    df = numbered(
        spark, "calm long, wild long", [1, 2, 3, 4, 5, None], [1, 2, 3, 4, 100, None]
    )
    assert [
        outliers.remove_outliers(df, [name]).count() for name in ("calm", "wild")
    ] == [6, 4]


def test_log_transform_requires_outliers_and_all_positive_values(spark):
    tail = [2, 3, 4, 5, 100]
    df = numbered(
        spark,
        "a int, b int, c int, d int",
        [1, *tail],
        [0, *tail],
        [None, *tail],
        [1, 2, 3, 4, 5, 6],
    )
    assert outliers.log_transform_skewed_columns(df, "abcd").orderBy("id").collect()[
        -1
    ] == (5, math.log1p(100), 100, 100, 6)


def test_imputation_uses_median_and_lowest_mode(spark):
    df = numbered(
        spark,
        "t string, n double",
        ["b", "a", "b", "a", None],
        [1.0, 2.0, None, math.nan, None],
    )
    assert missing.impute_missing(
        df, missing.fit_imputation_values(df, ["t", "n"])
    ).orderBy("id").collect()[-2:] == [
        (3, "a", 1.5),
        (4, "a", 1.5),
    ]


def test_pruning_keeps_exactly_half_null_column(spark):
    df = numbered(
        spark, "half int, most int", [1, 2, None, None], [1, None, None, None]
    )
    pruned_df, _ = missing.prune_columns(df, Roles("id"))
    assert pruned_df.columns == ["id", "half"]


def test_scaling_and_variance_filter_use_population_variance(spark):
    scaled_df = standardize(
        numbered(spark, "a int, b int", [1, 2, 3, None], [7, 7, 7, None]), ["a", "b"]
    )
    assert column(scaled_df, "a") == [
        pytest.approx(-(1.5**0.5)),
        0,
        pytest.approx(1.5**0.5),
        None,
    ]
    assert column(scaled_df, "b") == [0, 0, 0, None]
    assert drop_low_variance(numbered(spark, "x double", [0.0, 0.19]), ["x"])[
        0
    ].columns == ["id"]


def test_integrity_flags_distinguish_nan_from_infinity_and_check_types(spark):
    def get_flags(values):
        df = numbered(spark, "x double", values)
        return tuple(
            validate.integrity_flags(
                df, Roles("id", measures=("x",)), {"x": IntegralType}
            ).first()
        )

    assert get_flags([1.0, -math.inf]) == (False, False, True, True, False)
    assert get_flags([math.nan, None]) == (True, True, False, False, False)


def test_rules_are_skipped_when_required_columns_are_missing(spark):
    requires_z = ("a", ("b", "z"))
    optional_z = ("a", ("b", "id", "z"))
    rule_set = validate.RuleSet(
        ("a", "z"), sums=(requires_z,), upper_bounds=(requires_z, optional_z)
    )
    df = numbered(spark, "a int, b int", [5, -1], [5, None])
    assert [
        row[:3]
        for row in validate.count_violations(df, rule_set.rules_for(df)).collect()
    ] == [
        ("non_negative", "a", 1),
        ("parts_within_total", "a", 1),
    ]


@pytest.mark.parametrize(
    ("options", "sold"),
    [
        (CleaningOptions(), [1, 2, 3, 0, 6]),
        (CleaningOptions(drop_duplicates=False, outliers="none"), [1, 1, 2, 3, 0, 100]),
        (CleaningOptions(missing="drop", outliers="none"), [1, 2, 100]),
        (CleaningOptions(missing="fill_zero", outliers="remove"), [1, 2, 3, 0]),
        (
            CleaningOptions(missing="fill_median", outliers="log_transform"),
            list(map(math.log1p, [1, 2, 3, 2, 100])),
        ),
    ],
)
def test_clean_applies_options(shops, options, sold):
    result = clean(shops, SHOP_ROLES, options)
    assert column(result.table, "sold `n`", order="line no") == pytest.approx(sold)
    assert result.dropped == ["unused", "note"]
    step_counts = {
        row.step: row.affected
        for row in result.report().filter("column_name = '*'").collect()
    }
    n_removed = sum(
        step_counts.get(step, 0)
        for step in ("drop_incomplete", "drop_duplicates", "remove_outliers")
    )
    assert (
        step_counts["rows_after"] == len(sold) == step_counts["rows_before"] - n_removed
    )


def test_encoding_and_scaling_preserve_keys_and_dates(shops):
    cleaned_df = clean(
        shops,
        SHOP_ROLES,
        CleaningOptions(missing="fill_median", encode=True, scale=True),
    ).table
    assert column(cleaned_df, "shop.name", "line no") == list("abcde")
    assert column(cleaned_df, "the kind", "line no") == [0, 1, 0, 0, 1]
    assert column(cleaned_df, "day", "line no")[2] == date(2020, 1, 1)
    assert sum(column(cleaned_df, "price", "line no")) == pytest.approx(0)


def test_clean_handles_missing_row_id_and_empty_table(shops):
    roles = Roles(
        keys=SHOP_ROLES.keys, measures=SHOP_ROLES.measures, remarks=SHOP_ROLES.remarks
    )
    assert clean(shops.drop("line no"), roles).table.count() == 5
    assert clean(shops.limit(0), SHOP_ROLES).table.count() == 0


def test_rejects_invalid_input(shops):
    with pytest.raises(MissingColumnsError, match="shop.name"):
        clean(shops.drop("shop.name"), SHOP_ROLES)
    with pytest.raises(ValueError, match="unknown outlier method"):
        CleaningOptions(outliers="ignore")
