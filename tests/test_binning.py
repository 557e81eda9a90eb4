"""Test binning against a brute-force reference that scans all values on each iteration."""

import numpy as np
import pytest

from tabprep.operators.binning import BinningComparison, fit_binnings
from tabprep.queries import binning
from tests import brute_force
from tests.helpers import column, read_finite_villages, from_matrix, numbered


def test_kmeans_bins(spark, data_dir):
    actual = (
        binning.bin_kmeans(spark, data_dir).toPandas().set_index("row_id").sort_index()
    )
    for name, values in read_finite_villages(data_dir).items():
        expected = (
            brute_force.bins(values.fillna(0).to_numpy(), "kmeans", 5)
            if values.nunique() > 20
            else values
        )
        np.testing.assert_array_equal(actual[name], expected, name)


def test_compression_ratio_for_all_configurations(spark, data_dir, tmp_path):
    villages = read_finite_villages(data_dir)
    continuous = villages.loc[:, villages.nunique() > 20]
    rows = binning.binning_compression(spark, data_dir, str(tmp_path)).collect()
    assert [row[:2] for row in rows] == [
        (n, strategy)
        for n in (5, 10, 15)
        for strategy in ("uniform", "quantile", "kmeans")
    ]
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.compression_ratio)
    ]
    for row in rows:
        binned = continuous.fillna(0).apply(
            brute_force.bins, raw=True, args=(row.strategy, row.n_bins)
        )
        assert (row.distinct_before, row.distinct_after) == (
            continuous.nunique().sum(),
            binned.nunique().sum(),
        )
        assert row.compression_ratio == row.distinct_after / row.distinct_before
        if row.is_best:
            stored = (
                spark.read.parquet(str(tmp_path / "discretized"))
                .toPandas()
                .sort_values("row_id")
            )
            np.testing.assert_array_equal(stored[binned.columns], binned)


def test_values_fall_within_their_bin_edges(spark, data_dir):
    villages = read_finite_villages(data_dir)
    grouped = (
        binning.bin_edges(spark, data_dir)
        .toPandas()
        .groupby(["feature", "strategy", "n_bins"])
    )
    assert grouped.ngroups == 9 * (villages.nunique() > 20).sum()
    for (name, *configuration), group in grouped:
        values = villages[name].fillna(0).to_numpy()
        lower = group.lower_edge.to_numpy()
        upper = group.upper_edge.to_numpy()
        bins = brute_force.bins(values, *configuration)
        assert list(group.bin) == list(range(len(group))) and list(
            group.n_rows
        ) == list(np.bincount(bins))
        assert [*lower, values.max()] == [values.min(), *upper]
        assert (lower[bins] <= values + 1e-9 * np.ptp(values)).all() and (
            values <= upper[bins]
        ).all()


def test_edges_are_exact_when_cardinality_far_exceeds_histogram_size(spark):
    rng = np.random.default_rng(5)
    n = 60_000
    values = np.column_stack(
        [rng.lognormal(0, 1.5, n), rng.normal(1e6, 1, n), rng.standard_t(1, n)]
    )
    df, names = from_matrix(spark, values)
    for binner in fit_binnings(df, names, bin_counts=[7]):
        actual = binner.apply(df).toPandas().sort_values("id")
        for name, raw_values in zip(names, values.T):
            np.testing.assert_array_equal(
                actual[name], brute_force.bins(raw_values, binner.strategy, 7)
            )


@pytest.mark.parametrize(
    ("strategy", "values", "expected"),
    [
        ("uniform", list(range(11)), [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 4]),
        (
            "quantile",
            [0, 0, 0, 0, 0, 1, 2, 3, 4, 5, 6],
            [0, 0, 0, 0, 0, 0, 1, 1, 2, 2, 2],
        ),
    ],
)
def test_boundary_value_is_assigned_to_upper_bin(spark, strategy, values, expected):
    df = numbered(spark, "x int", values)
    (binner,) = fit_binnings(df, ["x"], [strategy], [5], limit=2)
    assert column(binner.apply(df), "x") == expected


def test_column_with_twenty_distinct_values_is_not_continuous(spark):
    comparison = BinningComparison.fit(
        numbered(spark, "x int", [*range(1, 21), None]), ["x"]
    )
    assert comparison.best is None and comparison.report(spark).isEmpty()


def test_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="unknown binning"):
        fit_binnings(spark.range(3), ["id"], ["fancy"])
