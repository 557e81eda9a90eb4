"""Test k-means correctness and compare its quality with a single-machine k-means++ baseline with restarts."""

import json
from functools import cache

import numpy as np
import pytest

from tabprep.operators import kmeans
from tabprep.queries import clustering
from tests import brute_force
from tests.helpers import read_finite_villages, read_pandas, squared_distances, z_scores


@cache
def inertia_to_reach(data_dir: str, k: int) -> float:
    scaled = z_scores(read_finite_villages(data_dir).fillna(0)).to_numpy()
    return brute_force.best_inertia(scaled, k) * (1.05 if len(scaled) >= 1000 else 1.1)


def test_kmeans_assigns_rows_to_nearest_centroid(spark, data_dir, tmp_path):
    scaled = z_scores(read_finite_villages(data_dir).fillna(0))
    result = (
        clustering.kmeans_assign(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    centroids = scaled.groupby(result.cluster).mean()
    sq_distances = squared_distances(centroids.to_numpy(), scaled.to_numpy())
    assert list(centroids.index) == list(range(10))
    np.testing.assert_allclose(
        result.squared_distance,
        sq_distances[result.cluster, np.arange(len(scaled))],
        atol=1e-6,
    )
    assert (sq_distances.argmin(axis=0) == result.cluster).mean() >= 0.99
    assert (
        result.cluster_size == result.groupby("cluster").cluster.transform("size")
    ).all()
    assert result.squared_distance.sum() <= inertia_to_reach(data_dir, 10)
    model = json.loads((tmp_path / "clusters.json").read_text())
    np.testing.assert_allclose(model["centres"], centroids, atol=1e-8)
    assert model["inertia"] == pytest.approx(result.squared_distance.sum())


def test_elbow_reports_inertia_and_best_k(spark, data_dir):
    rows = clustering.kmeans_elbow(spark, data_dir).collect()
    assert [(row.k, row.is_best) for row in rows] == [
        (5, False),
        (10, False),
        (15, False),
        (20, True),
    ]
    for row in rows:
        assert (
            0.8 * inertia_to_reach(data_dir, row.k)
            <= row.inertia
            <= inertia_to_reach(data_dir, row.k)
        )
        assert row.reduction_ratio == row.k / len(read_finite_villages(data_dir))


def test_representatives_are_nearest_to_centroids(spark, data_dir, tmp_path):
    scaled = z_scores(read_finite_villages(data_dir).fillna(0))
    result = clustering.cluster_representatives(
        spark, data_dir, str(tmp_path)
    ).collect()
    sq_distances = squared_distances(
        np.array([row.centre for row in result]), scaled.to_numpy()
    )
    assert sq_distances.min(axis=0).sum() <= inertia_to_reach(data_dir, 20)
    for label, row in enumerate(result):
        member_sq_distances = np.where(
            sq_distances.argmin(axis=0) == label, sq_distances[label], np.inf
        )
        assert row.cluster_size == np.isfinite(member_sq_distances).sum()
        assert (
            row.row_id
            == scaled.index[
                member_sq_distances <= member_sq_distances.min() + 1e-9
            ].min()
        )
        assert row.distance == pytest.approx(member_sq_distances.min() ** 0.5, abs=1e-8)
    stored = spark.read.parquet(str(tmp_path / "representatives"))
    assert set(stored.columns) >= set(read_pandas(data_dir, "village_indicators"))


def test_cluster_reduction_writes_representatives_for_each_k(spark, data_dir, tmp_path):
    scaled = z_scores(read_finite_villages(data_dir).fillna(0))
    members = (
        clustering.cluster_reduction(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    models = json.loads((tmp_path / "clusters_by_size.json").read_text())
    stored = spark.read.parquet(str(tmp_path / "representatives_by_size")).toPandas()
    assert set(members.k) == {5, 10, 15, 20} and set(stored) >= set(
        read_pandas(data_dir, "village_indicators")
    )
    for k, result in members.groupby("k"):
        clusters = result.groupby("cluster")
        residuals = scaled - scaled.groupby(result.cluster).transform("mean")
        np.testing.assert_allclose(
            result.distance, np.linalg.norm(residuals, axis=1), atol=1e-6
        )
        nearest = result[
            result.distance <= clusters.distance.transform("min") + 1e-9
        ].drop_duplicates("cluster")
        assert (
            result.representative_id
            == result.cluster.map(dict(zip(nearest.cluster, nearest.index)))
        ).all()
        assert (
            sorted(stored.row_id[stored.k == k]) == list(nearest.index)
            and len(nearest) == k
        )
        assert (result.cluster_size == clusters.k.transform("size")).all()
        assert (
            pytest.approx((result.distance**2).sum())
            == models[str(k)]["inertia"]
            <= inertia_to_reach(data_dir, k)
        )


def test_totals_fall_back_to_per_row_offsets_only_for_ties_and_tight_clusters(
    monkeypatch,
):
    rng = np.random.default_rng(7)
    original_totals = kmeans._cluster_totals
    fallback_ks = []
    monkeypatch.setattr(
        kmeans,
        "_cluster_totals",
        lambda *args: fallback_ks.append(len(args[2])) or original_totals(*args),
    )
    unique_vectors = rng.normal(size=(30, 6))
    vectors = unique_vectors[rng.integers(30, size=2500)]
    centroid_sets = [
        *(rng.normal(size=(k, 6)) for k in (5, 1, 10, 5)),
        unique_vectors[[0, 0, 1]],
        unique_vectors,
    ]
    for centroids, totals in zip(
        centroid_sets,
        kmeans._compute_totals_per_model(vectors, centroid_sets),
        strict=True,
    ):
        np.testing.assert_allclose(
            totals, original_totals(vectors, 1.0, centroids), rtol=1e-9
        )
    assert sorted(fallback_ks) == [3, 30]


def test_batched_totals_match_per_model_totals(monkeypatch):
    monkeypatch.setattr(kmeans, "CENTRES_AT_ONCE", 10)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(500, 4))
    models = [rng.normal(size=(k, 4)) for k in (5, 3, 5, 12, 5, 3)]
    for centroids, totals in zip(
        models, kmeans._compute_totals_per_model(vectors, models), strict=True
    ):
        np.testing.assert_allclose(
            totals, kmeans._cluster_totals(vectors, 1.0, centroids), atol=1e-9
        )
