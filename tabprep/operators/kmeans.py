"""K-means with multiple values of k and multiple starts, and selection of cluster representatives.

MLlib fits each model separately, so four values of k with ten starts each would take over a thousand scans. Here
each scan updates all models at once, without shuffling rows. Initialization follows k-means||: for each start, a
distance-weighted sample summarizes the table as weighted micro-clusters, and k-means++ runs on that summary.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep import defaults
from tabprep.execution.batches import as_matrix, aggregate_batches
from tabprep.execution.frames import cached, union_with_label, create_report_df
from tabprep.execution.scratch import store
from tabprep.functions.sql import alias_expressions, number
from tabprep.operators.convergence import warn_unconverged
from tabprep.operators.points import (
    Points,
    distance_slabs,
    draw_vectors,
    nearest_centre,
    squared_norms,
)

MICRO_CLUSTERS_PER_CENTRE = 25
MAX_ITERATIONS = 300

# A run has converged once a step reduces its inertia by no more than this fraction.
TOLERANCE = 1e-5
# Members whose distances from the centre differ by no more than this are treated as tied.
DISTANCE_TIE_TOLERANCE = 1e-9
# Block sizes for multiplying rows by the centres of several models, chosen so the distances fit in the CPU cache.
ROWS_AT_ONCE, CENTRES_AT_ONCE = 192, 200
# Inertia computed from sums loses too much precision when it is below this fraction of the rows' total squared norm.
CANCELLATION_THRESHOLD = 1e-4

# Sample micro-clusters half by frequency and half by squared distance from the mean, to cover extreme outliers.
_SAMPLING_WEIGHT_SQL = (
    "aggregate(vector, 0D, (total, z) -> total + 1 + z * z) / size(vector)"
)


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and the statistics of their assigned rows, computed in one scan.

    Attributes:
        centres: One row per cluster.
        sizes: The number of rows in each cluster.
        means: The mean of each cluster's rows, or the centre itself for an empty cluster.
        inertia: The sum of squared distances from all rows to their centres.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @classmethod
    def from_totals(cls, centres: np.ndarray, totals: np.ndarray) -> Clustering:
        """Build from the per-cluster sums of :func:`_cluster_totals`."""
        sizes = totals[:, 0]
        means = centres + totals[:, 2:] / np.maximum(sizes, 1)[:, None]
        return cls(
            centres, np.rint(sizes).astype(np.int64), means, float(totals[:, 1].sum())
        )

    @property
    def gain(self) -> float:
        """The reduction in inertia from moving the centres to the cluster means."""
        return float(self.sizes @ squared_norms(self.means - self.centres))

    @property
    def converged(self) -> bool:
        """Whether the reduction in inertia is within the convergence tolerance."""
        return self.gain <= TOLERANCE * self.inertia + 1e-18


def _cluster_totals(
    vectors: np.ndarray, weights: np.ndarray | float, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and the weighted sums of squared distances and offsets from its centre."""
    totals = np.zeros((len(centres), 2 + centres.shape[1]))
    weights = np.broadcast_to(weights, len(vectors))
    for rows, distances in distance_slabs(vectors, centres):
        labels = distances.argmin(axis=1)
        offsets = vectors[rows] - centres[labels]
        membership = np.zeros(distances.shape[::-1])
        membership[labels, np.arange(len(labels))] = weights[rows]
        totals += np.column_stack(
            [
                membership.sum(axis=1),
                membership @ squared_norms(offsets),
                membership @ offsets,
            ]
        )
    return totals


def _compute_totals_per_model(
    vectors: np.ndarray, centre_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute :func:`_cluster_totals` for multiple models, using per-cluster sums instead of per-row offsets."""
    rows = np.column_stack([squared_norms(vectors), np.ones(len(vectors)), vectors])
    totals = {}
    ids_by_k = {
        k: [i for i, model in enumerate(centre_sets) if len(model) == k]
        for k in set(map(len, centre_sets))
    }
    for model_ids in (
        batch
        for k, ids in ids_by_k.items()
        for batch in batched(ids, max(1, CENTRES_AT_ONCE // k))
    ):
        centres = np.stack([centre_sets[i] for i in model_ids])
        squared_norm_sums, sizes, sums = np.split(
            _sum_by_nearest_centre(rows, centres), [1, 2], axis=2
        )
        offsets = sums - sizes * centres
        inertias = squared_norm_sums - np.vecdot(sums + offsets, centres)[..., None]
        for i, stats in zip(
            model_ids, np.concatenate([sizes, inertias, offsets], axis=2)
        ):
            is_valid = (
                stats[:, 0].sum() == len(rows)
                and stats[:, 1].sum() > CANCELLATION_THRESHOLD * rows[:, 0].sum()
            )
            totals[i] = (
                stats if is_valid else _cluster_totals(vectors, 1.0, centre_sets[i])
            )
    return [totals[i] for i in range(len(centre_sets))]


def _sum_by_nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Sum the rows (squared norm, 1, vector) by model and nearest centre. A row counts towards every tied centre."""
    planes = np.concatenate(
        [np.vecdot(centres, centres)[..., None], -2 * centres], axis=2
    )
    planes = planes.reshape(-1, planes.shape[2])
    sums = np.zeros((len(planes), rows.shape[1]))
    for start in range(0, len(rows), ROWS_AT_ONCE):
        block = rows[start : start + ROWS_AT_ONCE]
        scores = planes @ block[:, 1:].T
        scores_by_model = scores.reshape(*centres.shape[:2], -1)
        np.equal(
            scores_by_model,
            scores_by_model.min(axis=1, keepdims=True),
            out=scores_by_model,
        )
        sums += scores @ block
    return sums.reshape(*centres.shape[:2], -1)


def run_lloyd_step(
    table: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Run one Lloyd step for multiple models in a single scan of the ``vector`` column."""

    def summarize_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return _compute_totals_per_model(as_matrix(batch["vector"]), centre_sets)

    def merge_totals(
        left: list[np.ndarray], right: list[np.ndarray]
    ) -> list[np.ndarray]:
        return list(map(np.add, left, right))

    totals = aggregate_batches(
        table.select("vector"), summarize_batch, merge_totals, [0.0] * len(centre_sets)
    )
    return list(map(Clustering.from_totals, centre_sets, totals))


def fit_kmeans(
    points: Points,
    cluster_counts: Sequence[int] = defaults.CLUSTER_COUNTS,
    n_starts: int = defaults.KMEANS_STARTS,
    seed: int = defaults.SEED,
) -> dict[int, Clustering]:
    """Fit k-means on all rows and return the best of ``n_starts`` runs for each k.

    Warns if any run fails to converge. A model has fewer than k clusters only if there are too few distinct rows.
    """
    if not points.n_rows:
        return dict.fromkeys(
            cluster_counts, Clustering.from_totals(np.empty((0, 0)), np.empty((0, 2)))
        )
    random = np.random.default_rng(seed)
    n_micro_clusters = MICRO_CLUSTERS_PER_CENTRE * max(cluster_counts)
    with cached(points.table.select("id", "vector")) as table:
        sample = draw_vectors(
            table,
            points.n_rows,
            n_starts * n_micro_clusters,
            seed,
            _SAMPLING_WEIGHT_SQL,
            distinct=True,
        )
        # Extreme outliers are sampled first, so all starts share the leading rows and differ in the rest.
        shared, remaining = np.split(sample, [n_micro_clusters // 2])
        micro_centres = [
            np.vstack([shared, random.permutation(remaining)])[:n_micro_clusters]
            for _ in range(n_starts)
        ]
        summaries = run_lloyd_step(table, micro_centres)
        initial_centres = [
            _init_centres(summary, k, random)
            for k in cluster_counts
            for summary in summaries
        ]
        run_groups = batched(
            _iterate_until_converged(table, initial_centres, sample), n_starts
        )
    return {
        k: min(runs, key=lambda run: run.inertia)
        for k, runs in zip(cluster_counts, run_groups)
    }


def _init_centres(
    summary: Clustering, k: int, random: np.random.Generator
) -> np.ndarray:
    """Initialize the centres by running greedy k-means++ and Lloyd steps on the micro-clusters."""
    vectors = summary.means
    weights = summary.sizes.astype(float)
    centre_indices = [random.choice(len(vectors), p=weights / weights.sum())]
    sq_dists = squared_norms(vectors - vectors[centre_indices[0]])
    while len(centre_indices) < k and weights @ sq_dists > 0:
        candidates = random.choice(
            len(vectors),
            2 + int(math.log(k)),
            p=weights * sq_dists / (weights @ sq_dists),
        )
        candidate_sq_dists = np.array(
            [
                np.minimum(sq_dists, squared_norms(vectors - vectors[i]))
                for i in candidates
            ]
        )
        best = (candidate_sq_dists @ weights).argmin()
        centre_indices.append(candidates[best])
        sq_dists = candidate_sq_dists[best]
    centres = vectors[centre_indices]
    for _ in range(MAX_ITERATIONS):
        run = Clustering.from_totals(
            centres, _cluster_totals(vectors, weights, centres)
        )
        centres = run.means
        if run.converged:
            break
    return centres


def _iterate_until_converged(
    table: DataFrame, initial_centres: Sequence[np.ndarray], candidates: np.ndarray
) -> list[Clustering]:
    """Run Lloyd steps until every run converges, reseeding empty clusters from the farthest candidate rows."""
    runs: dict[int, Clustering] = {}
    active = dict(enumerate(initial_centres))
    for _ in range(MAX_ITERATIONS):
        runs.update(zip(active, run_lloyd_step(table, list(active.values()))))
        active = {
            i: _reseed_empty_clusters(run, candidates)
            for i, run in runs.items()
            if not (run.sizes.all() and run.converged)
        }
        if not active:
            break
    else:
        warn_unconverged(f"{len(active)} of {len(runs)} k-means runs", MAX_ITERATIONS)
    return list(runs.values())


def _reseed_empty_clusters(run: Clustering, candidates: np.ndarray) -> np.ndarray:
    centres = run.means[run.sizes > 0]
    sq_dists = squared_norms(candidates - centres[nearest_centre(candidates, centres)])
    farthest = np.argsort(-sq_dists)[: len(run.means) - len(centres)]
    return np.vstack([centres, candidates[farthest[sq_dists[farthest] > 1e-12]]])


def summarize_clustering(clustering: Clustering, features: Sequence[str]) -> dict:
    """Return a JSON-serializable summary of the cluster means (as z-scores), sizes and inertia around the means."""
    return {
        "features": list(features),
        "centres": clustering.means.tolist(),
        "sizes": clustering.sizes.tolist(),
        "inertia": clustering.inertia - clustering.gain,
        "converged": clustering.converged,
    }


def select_best_k(clusterings: Mapping[int, Clustering]) -> int:
    """Return the k with the lowest inertia, breaking ties by smallest k."""
    return min(clusterings, key=lambda k: (clusterings[k].inertia, k))


def elbow_report(
    spark: SparkSession, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Report the inertia and the fraction of rows that would be retained for each k."""
    best_k = select_best_k(clusterings)
    rows = [
        (k, run.inertia, k / (run.sizes.sum() or math.nan), k == best_k)
        for k, run in clusterings.items()
    ]
    return create_report_df(
        spark, rows, "k int, inertia double, reduction_ratio double, is_best boolean"
    )


def build_centre_table(spark: SparkSession, clustering: Clustering) -> DataFrame:
    """Return one row per cluster with its ``centre`` and ``cluster_size``."""
    rows = zip(
        range(len(clustering.sizes)), clustering.centres.tolist(), clustering.sizes
    )
    return create_report_df(
        spark, rows, "cluster int, centre array<double>, cluster_size long"
    )


def _assign_nearest_centre(
    points: Points, centres: np.ndarray, reference_points: np.ndarray
) -> DataFrame:
    """Assign each row to its nearest ``cluster``, with its ``squared_distance`` from that cluster's reference point."""

    def label_batches(batches):
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            labels = nearest_centre(vectors, centres)
            sq_dists = squared_norms(vectors - reference_points[labels])
            yield pa.record_batch(
                {"id": batch["id"], "cluster": labels, "squared_distance": sq_dists}
            )

    return points.table.mapInArrow(
        label_batches, "id long, cluster int, squared_distance double"
    )


def assign_clusters(points: Points, clustering: Clustering) -> DataFrame:
    """Return each row's ``cluster``, its ``squared_distance`` from the cluster mean, and the ``cluster_size``."""
    size_expr = f"bigint(array({', '.join(map(number, clustering.sizes))})[cluster])"
    return _assign_nearest_centre(
        points, clustering.centres, clustering.means
    ).selectExpr("*", f"{size_expr} AS cluster_size")


def representatives(points: Points, clustering: Clustering) -> DataFrame:
    """Return the ``id`` and ``distance`` of the member nearest each non-empty cluster's centre (lowest id on ties)."""
    # Round squared distances to nine decimals so floating-point noise does not break the tie in a two-member cluster.
    nearest_df = (
        _assign_nearest_centre(points, clustering.centres, clustering.centres)
        .groupBy("cluster")
        .agg(
            *alias_expressions(
                {
                    "nearest": "min(struct(rint(squared_distance * 1e9), id, squared_distance))"
                }
            )
        )
        .selectExpr(
            "cluster", "nearest.id", "sqrt(nearest.squared_distance) AS distance"
        )
    )
    return nearest_df.join(
        F.broadcast(build_centre_table(nearest_df.sparkSession, clustering)), "cluster"
    )


def compute_memberships(
    points: Points, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Return each row's cluster, ``distance`` from the cluster mean and ``representative_id`` for every ``k``.

    The representative is the member nearest the mean, with ties broken by lowest id. Only tables with one
    row per cluster are broadcast.
    """
    assigned_df = union_with_label(
        "k",
        {
            k: assign_clusters(points, clustering)
            for k, clustering in clusterings.items()
        },
    )
    members_df = store(
        assigned_df.selectExpr(
            "k", "id", "cluster", "cluster_size", "sqrt(squared_distance) AS distance"
        )
    ).table
    cluster_keys = ["k", "cluster"]
    min_distance_df = members_df.groupBy(*cluster_keys).agg(
        *alias_expressions({"least": "min(distance)"})
    )
    nearest_df = members_df.join(F.broadcast(min_distance_df), cluster_keys).filter(
        f"distance <= least + {number(DISTANCE_TIE_TOLERANCE)}"
    )
    representatives_df = nearest_df.groupBy(*cluster_keys).agg(
        *alias_expressions({"representative_id": "min(id)"})
    )
    return members_df.join(F.broadcast(representatives_df), cluster_keys).select(
        *members_df.columns, "representative_id"
    )
