"""Test that sketch-based jobs stay within their documented error bounds."""

import numpy as np
import pytest

from tabprep.queries.binning import approx_quantile_bins
from tabprep.queries.features import RANKED_INDICATORS, approx_percentile_rank
from tabprep.queries.outliers import approx_outlier_fences
from tabprep.queries.profiling import approx_distinct_counts
from tests.helpers import read_finite_villages, read_pandas


def assert_near_quantile(estimate: float, values: np.ndarray, quantile: float) -> None:
    allowed = np.sort(values)[
        abs(np.arange(len(values)) - quantile * (len(values) - 1))
        <= 0.001 * len(values) + 1
    ]
    assert allowed.min() <= estimate <= allowed.max()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    recaps = read_pandas(data_dir, "case_recaps")
    rows = approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 18
    for name, non_null_count, estimate in rows:
        assert non_null_count == recaps[name].count()
        assert estimate == pytest.approx(recaps[name].nunique(), rel=0.05, abs=1)
        assert (estimate == 0) == (non_null_count == 0) and estimate <= non_null_count


def test_approx_fences_are_within_tolerance_with_exact_counts(spark, data_dir):
    villages = read_finite_villages(data_dir)
    rows = approx_outlier_fences(spark, data_dir).collect()
    assert [row.feature for row in rows] == list(villages)
    for row in rows:
        values = villages[row.feature].dropna().to_numpy()
        if not len(values):
            assert row[1:] == (0, None, None, None, None, None, 0)
            continue
        for estimate, quantile in (
            (row.q1, 0.25),
            (row.median_value, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, quantile)
        assert row.lower_fence == row.q1 - 1.5 * (row.q3 - row.q1)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.n_values == len(values)
        assert (
            row.outlier_count
            == ((values < row.lower_fence) | (values > row.upper_fence)).sum()
        )


def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, data_dir):
    villages = read_pandas(data_dir, "village_indicators").merge(
        approx_percentile_rank(spark, data_dir).toPandas()
    )
    for name in RANKED_INDICATORS:
        values = villages[name].astype(float)
        actual = villages[f"{name}_percentile"].astype(float)
        np.testing.assert_allclose(
            actual,
            100 * values.rank(pct=True),
            rtol=0,
            atol=0.5 + 100 / max(values.count(), 1),
        )
        by_value = actual.groupby(values)
        assert (
            by_value.nunique() == 1
        ).all() and by_value.first().is_monotonic_increasing
        assert actual.dropna().between(0, 100).all()


def test_approx_bins_are_within_tolerance_with_exact_counts(spark, data_dir):
    villages = read_finite_villages(data_dir)
    actual = approx_quantile_bins(spark, data_dir).toPandas()
    assert set(actual.feature) == set(villages.columns[villages.nunique() > 20])
    for name, bins in actual.sort_values("bin").groupby("feature"):
        values = villages[name].fillna(0).to_numpy()
        edges = [*bins.lower_edge, bins.upper_edge.iloc[-1]]
        assert list(bins.bin) == list(range(10)) and list(bins.upper_edge) == edges[1:]
        assert (edges[0], edges[-1]) == (values.min(), values.max())
        for decile in range(1, 10):
            assert_near_quantile(edges[decile], values, decile / 10)
        assert list(bins.n_rows) == list(np.histogram(values, edges)[0])
