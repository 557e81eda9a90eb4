"""Test the statistics kernels against NumPy and pandas, using generated columns and known edge cases."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabprep.functions.values import finite_values
from tabprep.operators.encoding import label_encode
from tabprep.stats.moments import column_moments
from tabprep.stats.pairs import PairMoments, pair_moments
from tabprep.stats.quantiles import exact_quantiles, order_statistics
from tests.helpers import column, from_matrix, numbered

QUANTILE_LEVELS = [0, 0.1, 0.25, Fraction(1, 3), 0.5, 0.75, 1]
DOUBLE_STRATEGY = (
    st.floats(-1e300, 1e300) | st.integers(-3, 3).map(float) | st.floats(1, 1 + 1e-12)
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(DOUBLE_STRATEGY | st.none(), min_size=6, max_size=6),
        min_size=1,
        max_size=40,
    )
)
def test_quantiles_match_numpy_for_arbitrary_doubles(spark, rows):
    values = np.array(rows, dtype=float)
    df, names = from_matrix(spark, values)
    expected = {
        name: pytest.approx(
            np.nanquantile(col, list(map(float, QUANTILE_LEVELS))),
            abs=1e-12 * np.nanmax(abs(col)) + 1e-320,
        )
        for name, col in zip(names, values.T)
        if not np.isnan(col).all()
    }
    assert exact_quantiles(df, finite_values(df, names), QUANTILE_LEVELS) == expected


def test_multi_pass_quantiles_are_exact_for_nested_clusters(spark):
    noise = np.random.default_rng(0).random(30_001)
    values = 1000 + noise * np.tile([1, 1e-5, 1e-10], 10_001)[:30_001]
    df, _ = from_matrix(spark, values[:, None])
    assert exact_quantiles(df, {"x": "x0"}, [0.1, 0.5, 0.9]) == {
        "x": list(np.sort(values)[[3000, 15_000, 27_000]])
    }


def test_order_statistics_preserve_bigint_precision(spark):
    values = [-(2**63), *(2**63 - 1 - offset for offset in range(50))]
    (stats,) = order_statistics(
        numbered(spark, "x long", values), {"x": "x"}, ["0", "n div 2", "n - 2"]
    ).values()
    assert stats.at == {rank: sorted(values)[rank] for rank in (0, 25, 49)}


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(0, 1003, numPartitions=7).selectExpr(
        "0.1D AS x", "double(NULL) AS y"
    )
    moments = column_moments(df, {"x": "x", "y": "y"})
    assert (
        moments["x"].population_variance,
        moments["y"].count,
        moments["y"].sample_std,
    ) == (0, 0, None)


@pytest.mark.parametrize("width", [4, 7])
def test_pair_moments_use_pairwise_complete_rows(spark, width):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(500, width)) + rng.normal(size=(500, 1))
    values[:, 1] += 1e6
    values[rng.random(values.shape) < 0.3] = np.nan
    # The third column is constant where the fourth is non-null, and very large elsewhere.
    values[:, 2] = np.where(np.isnan(values[:, 3]), 4e9, 0.1)
    df, names = from_matrix(spark, values)
    moments = pair_moments(df, finite_values(df, names))
    pandas_df = pd.DataFrame(values)
    np.testing.assert_allclose(
        moments.covariance, pandas_df.cov(), rtol=1e-7, atol=1e-9
    )
    np.testing.assert_allclose(moments.correlation, pandas_df.corr(), atol=1e-9)
    assert np.isnan(moments.correlation[2, 3]) and moments.covariance[2, 3] == 0


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(*[st.integers(-5, 5) | st.none()] * 3), min_size=1),
    st.integers(0, 10),
)
def test_merged_pair_moments_match_single_pass(rows, split):
    values = np.array(rows, dtype=float)
    names = ("a", "b", "c")
    merged = PairMoments.of_matrix(names, values[:split]).merge(
        PairMoments.of_matrix(names, values[split:])
    )
    np.testing.assert_allclose(
        merged.correlation, pd.DataFrame(values).corr(), atol=1e-12
    )


@pytest.fixture(params=["one task", "value ranges"])
def either_ranking_path(request, spark):
    if request.param == "value ranges":
        request.getfixturevalue("nothing_fits_in_memory")
        request.getfixturevalue("uncoalesced_shuffles")


@pytest.mark.usefixtures("either_ranking_path")
class TestRanks:

    def test_label_encoding_follows_code_point_order(self, spark):
        df = numbered(
            spark, "x string", ["b", None, "z", "A", "nan", "\U0001f600", "＊", "", "b"]
        )
        assert column(label_encode(df, ["x"]), "x") == [2, 3, 4, 1, 3, 6, 5, 0, 2]
