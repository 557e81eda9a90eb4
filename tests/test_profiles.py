"""Test column summaries on hand-computed examples and empty tables, and the output of column screening."""

import pyarrow.parquet as pq
import pytest

from tabprep.operators import profile
from tabprep.queries import cleaning, dependence, outliers, profiling
from tabprep.recaps import MONITORING_ROLES, TABLES, table_path
from tabprep.roles import Roles
from tests import made_up_tables
from tests.helpers import assert_same_table, numbered


def test_summaries_match_expected_values(spark):
    df = numbered(
        spark,
        "c string, x double",
        ["b", "é", None, "é", "b"],
        [1.0, None, float("nan"), float("inf"), 0.0],
    )
    assert profile.categorical_summary(df, "id").collect() == [
        ("c", 2, 1, "b", 2, "b|é")
    ]
    assert profile.column_catalogue(df, Roles("id", keys=("c",))).collect() == [
        ("c", 1, "string", "key", 4, 6),
        ("x", 2, "double", "other", 3, 40),
    ]


@pytest.mark.parametrize(
    ("job", "n_rows", "ending"),
    [
        (profiling.approx_distinct_counts, 18, (0, 0)),
        (profiling.categorical_summary, 6, (0, 0, None, 0, None)),
        (outliers.outlier_summary, 3, (*[None] * 8, 0, None, "")),
        (profiling.column_catalogue, 18 + 17 + 29, (0, 0)),
    ],
)
def test_summaries_list_columns_of_empty_tables(spark, tmp_path, job, n_rows, ending):
    made_up_tables.write(dict.fromkeys(TABLES, []), tmp_path, files=1)
    assert [row[-len(ending) :] for row in job(spark, str(tmp_path)).collect()] == [
        ending
    ] * n_rows


def test_pruned_table_matches_report(spark, small_dir, tmp_path):
    report = cleaning.prune_columns(spark, small_dir, str(tmp_path)).collect()
    retained_cols = [
        row.column_name for row in report if not row.action.startswith("drop")
    ]
    expected = spark.read.parquet(table_path(small_dir, "monitoring_recaps")).fillna(
        0, MONITORING_ROLES.measures
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "pruned")), expected.select(retained_cols)
    )


def test_variance_screen_drops_only_low_variance_columns(spark, small_dir, tmp_path):
    dependence.variance_screen(spark, small_dir, str(tmp_path))
    (output_dir,) = tmp_path.glob("[!._]*")
    source = pq.read_table(table_path(small_dir, "village_indicators"))
    variances = source.to_pandas().var(ddof=0, numeric_only=True)
    assert_same_table(
        spark.read.parquet(str(output_dir)),
        source.drop_columns(list(variances.index[variances <= 0.01])),
    )
