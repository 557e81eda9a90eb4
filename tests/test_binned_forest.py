"""Test shared-node forests against independently trained trees, and check that sharing avoids recomputation."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from tabprep.execution.frames import cached
from tabprep.operators import binned_forest, selection
from tabprep.operators.binned_forest import (
    BINS,
    BinnedSet,
    Node,
    bin_edges,
    bootstrap_weights,
)
from tabprep.operators.forest import ForestSettings
from tabprep.queries.selection import hybrid_view, select_univariate
from tabprep.roles import Roles
from tests.helpers import read_finite_villages, from_matrix


@pytest.fixture
def no_separate_fits(monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("a forest was fitted on its own"),
    )


def brute_force_gains(bins: np.ndarray, target: np.ndarray, depth: int) -> np.ndarray:
    """Return each feature's squared error reduction in one tree, using an exhaustive split search over the rows."""
    gains = np.zeros(len(bins))
    best_split = (1e-9, None, None)
    for feature, feature_bins in enumerate(bins if depth else ()):
        for left in (
            feature_bins <= threshold for threshold in np.unique(feature_bins)[:-1]
        ):
            gain = len(target) * target.var() - sum(
                mask.sum() * target[mask].var() for mask in (left, ~left)
            )
            best_split = (
                (gain, feature, left)
                if gain > best_split[0] * (1 + 1e-9)
                else best_split
            )
    gain, feature, left = best_split
    if feature is None:
        return gains
    gains[feature] = gain
    return gains + sum(
        brute_force_gains(bins[:, mask], target[mask], depth - 1)
        for mask in (left, ~left)
    )


def test_refit_importances_match_independently_trained_trees(spark, monkeypatch):
    monkeypatch.setattr(binned_forest, "HISTOGRAM_BYTES", 30_000)
    monkeypatch.setattr(binned_forest, "NODES_PER_GROUP", 4)
    values = np.random.default_rng(1).integers(0, 12, size=(4500, 5)).astype(float)
    values[:, 0] += values[:, 1] * values[:, 2] / 5 + values[:, 3] + values[:, 4] + 0.1
    values[::3] = 0
    df, names = from_matrix(spark, values)
    training_set = BinnedSet.of(df, "id", names, ["x0"], len(values))
    settings = ForestSettings(trees=3)
    with cached(training_set.table) as blocks_df:
        blocks = blocks_df.collect()
        row_seeds = np.concatenate(
            [np.frombuffer(block.draws, np.uint64) for block in blocks]
        )
        bins = np.hstack(
            [np.frombuffer(block.bins, np.uint8).reshape(5, -1) for block in blocks]
        )
        target = np.concatenate([np.frombuffer(block.x0) for block in blocks])
        reconstructed = np.column_stack([target + np.median(values[:, 0]), bins[1:].T])
        assert sorted(reconstructed.round(6).tolist()) == sorted(
            values.round(6).tolist()
        )
        samples = [
            np.repeat(
                range(len(row_seeds)),
                bootstrap_weights(row_seeds, tree, 42).astype(int),
            )
            for tree in range(3)
        ]
        for features, depth in ([1, 2, 3, 4], 3), ([1, 2, 3, 4], 4), ([4, 2, 1], 4):
            gains = np.array(
                [
                    brute_force_gains(bins[features][:, rows], target[rows], depth)
                    for rows in samples
                ]
            )
            importances = training_set.importances(
                "x0", [names[i] for i in features], depth, settings
            )
            assert list(importances.values()) == pytest.approx(
                (gains.T / gains.sum(axis=1)).mean(axis=1), rel=1e-9
            )


def test_large_table_ranking_avoids_separate_fits_and_is_partition_invariant(
    spark, no_separate_fits
):
    values = np.random.default_rng(2).normal(size=(50_000, 6))
    values[:, 0] += 3 * values[:, 2] - 2 * values[:, 5]
    df, _ = from_matrix(spark, values)
    roles = Roles("id", targets=("x0",))
    settings = ForestSettings(trees=10, depths=[2])
    moments = selection.compute_feature_moments(df, roles)
    baseline, coalesced = (
        selection.rank_features_by_forest(input_df, roles, moments, 2, settings)["x0"]
        for input_df in (df, df.coalesce(1))
    )
    assert baseline.important == baseline.survivors == ["x2", "x5"]
    assert (
        coalesced.dropped == baseline.dropped
        and coalesced.importances == pytest.approx(baseline.importances, rel=1e-9)
    )


def test_bootstrap_samples_are_independent_across_trees():
    row_seeds = np.random.default_rng(3).integers(0, 2**64, 50_000, np.uint64)
    weights = np.array(
        [
            bootstrap_weights(row_seeds, tree, seed)
            for tree in range(100)
            for seed in (42, -1)
        ]
    )
    np.testing.assert_allclose(weights.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose(np.cov(weights), np.eye(200), atol=0.03)
    assert (weights == 0).mean() == pytest.approx(np.exp(-1), abs=0.001)


def test_bin_edges_handle_low_cardinality_and_skewed_values():
    assert bin_edges(np.ones(9)).tolist() == []
    assert bin_edges(np.array([0.0] * 99 + [1, 4])).tolist() == [0.5, 2.5]
    assert bin_edges(np.arange(64.0)).tolist() == np.arange(1.5, 63, 2).tolist()
    for frequent_value in 0, 50, 99:
        assert (
            len(set(bin_edges(np.append(np.arange(100.0), [frequent_value] * 900))))
            == 31
        )


def test_hybrid_view_with_shared_nodes_preserves_all_rows(
    spark, small_dir, tmp_path, monkeypatch, no_separate_fits
):
    monkeypatch.setattr(selection, "ROWS_TO_SHARE_NODES", 1)
    cells = hybrid_view(spark, small_dir, str(tmp_path)).toPandas()
    original_features = cells[cells.kind != "component"].pivot(
        index="row_id", columns="column_name", values="value"
    )
    np.testing.assert_array_equal(
        original_features, read_finite_villages(small_dir)[original_features.columns]
    )
    votes = select_univariate(spark, small_dir).toPandas().feature.value_counts()
    assert set(votes.index[votes == 3]) <= set(original_features)


def test_consensus_aggregates_each_node_once_during_feature_elimination(
    spark, monkeypatch, no_separate_fits
):
    original_scan, scanned_nodes = BinnedSet._scan, []

    def scan_spy(training_set, target, nodes, seed):
        scanned_nodes.extend(nodes)
        return original_scan(training_set, target, nodes, seed)

    monkeypatch.setattr(BinnedSet, "_scan", scan_spy)
    values = np.random.default_rng(4).normal(size=(50_000, 6))
    values[:, 0] += values[:, 1:4] @ [3, 2.5, 2]
    df, _ = from_matrix(spark, values)
    settings = ForestSettings(trees=10, depths=[3])
    with pytest.warns(UserWarning, match="reach only"):
        selected = selection.SelectionConsensus.fit(
            df, Roles("id", targets=("x0",)), keep=1, settings=settings
        ).picks
    assert selected["x0", "rfe"] == ["x1"]
    assert len(scanned_nodes) == len(set(scanned_nodes)) == 10 * (1 + 1 + 2)


def test_shared_node_histograms_are_batched_and_match_per_tree_results(monkeypatch):
    rng, n_rows = np.random.default_rng(5), 5000
    row_seeds = rng.integers(0, 2**64, n_rows, np.uint64)
    values = rng.normal(size=n_rows)
    bins = rng.integers(0, [[BINS], [3], [1]], (3, n_rows)).astype(np.uint8)
    node_specs = {
        (): (np.ones(n_rows, bool), range(160)),
        ((0, 9, True), (1, 0, False)): ((bins[0] <= 9) & (bins[1] > 0), range(50, 90)),
        ((0, 9, False),): (bins[0] > 9, [7, 3]),
        ((2, 0, False),): (bins[2] > 0, range(40)),
    }
    nodes = sorted(
        Node(tree, path) for path, (_, trees) in node_specs.items() for tree in trees
    )
    histograms = np.zeros((len(nodes), 2, 3, BINS))
    unbatched_trees = []

    def weights_spy(node_row_seeds, tree, seed):
        unbatched_trees.append(tree)
        return bootstrap_weights(node_row_seeds, tree, seed)

    monkeypatch.setattr(binned_forest, "bootstrap_weights", weights_spy)
    binned_forest._update_histograms(histograms, nodes, row_seeds, bins, values, 42)
    for node, (counts, totals) in zip(nodes, histograms):
        weights = (
            bootstrap_weights(row_seeds, node.tree, 42) * node_specs[node.turns][0]
        )
        np.testing.assert_array_equal(
            counts, [np.bincount(feature_bins, weights, BINS) for feature_bins in bins]
        )
        np.testing.assert_allclose(
            totals,
            [
                np.bincount(feature_bins, weights * values, BINS)
                for feature_bins in bins
            ],
            atol=1e-10,
        )
    assert unbatched_trees == [3, 7]


@pytest.mark.parametrize("trees", [5, 30])
def test_targets_share_one_root_scan_and_get_independent_forests(
    spark, monkeypatch, no_separate_fits, trees
):
    original_scan, scanned_roots = BinnedSet._scan, []

    def scan_spy(training_set, targets, nodes, seed):
        scanned_roots.extend(node.tree for node in nodes if not node.turns)
        return original_scan(training_set, targets, nodes, seed)

    monkeypatch.setattr(BinnedSet, "_scan", scan_spy)
    monkeypatch.setattr(selection, "ROWS_TO_SHARE_NODES", 1)
    values = np.random.default_rng(6).normal(size=(3000, 6))
    values[:, :3] += values[:, 3:] * [2, 3, 4]
    df, _ = from_matrix(spark, values)
    roles = Roles("id", targets=("x2", "x0", "x1"))
    settings = ForestSettings(trees=trees, depths=[2])
    moments = selection.compute_feature_moments(df, roles)
    rankings = selection.rank_features_by_forest(df, roles, moments, 1, settings)
    assert scanned_roots == list(range(trees))
    assert [ranking.survivors for ranking in rankings.values()] == [
        ["x5"],
        ["x3"],
        ["x4"],
    ]
    single_target_ranking = selection.rank_features_by_forest(
        df, Roles("id", targets=("x1",)), moments, 1, settings
    )["x1"]
    assert rankings["x1"].dropped == single_target_ranking.dropped
    assert rankings["x1"].importances == pytest.approx(
        single_target_ranking.importances, rel=1e-9
    )
