"""Simple single-machine reference implementations of the iterative algorithms, used to validate the Spark jobs."""

from __future__ import annotations

import numpy as np

from tests.helpers import squared_distances


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and their eigenvectors, signed so the largest-magnitude entry is positive."""
    values, vectors = np.linalg.eigh(matrix)
    signed_vectors = [
        vector * np.sign(vector[np.abs(vector).round(10).argmax()])
        for vector in vectors.T
    ]
    return values[::-1], np.array(signed_vectors[::-1]).T


def bins(values: np.ndarray, strategy: str, n_bins: int) -> np.ndarray:
    def assign_bins(inner_edges: np.ndarray) -> np.ndarray:
        return (inner_edges <= values[:, None] + 1e-9 * np.ptp(values)).sum(axis=1)

    edges = np.linspace(values.min(), values.max(), n_bins + 1)
    if strategy == "uniform":
        return assign_bins(edges[1:-1])
    if strategy == "quantile":
        edges = np.quantile(values, np.arange(n_bins + 1) / n_bins)
        return assign_bins(edges[np.r_[True, np.diff(edges) > 1e-8]][1:-1])
    centroids = (edges[1:] + edges[:-1]) / 2
    for _ in range(300):
        labels, previous = assign_bins((centroids[1:] + centroids[:-1]) / 2), centroids
        centroids = np.array(
            [
                values[labels == i].mean() if i in labels else previous[i]
                for i in range(n_bins)
            ]
        )
        if ((centroids - previous) ** 2).sum() <= 1e-4 * values.var():
            break
    return assign_bins((centroids[1:] + centroids[:-1]) / 2)


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten converged k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_dists = squared_distances(centroids, points).min(axis=0)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
                    ],
                ]
            )
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(centroids, points).argmin(axis=0)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances(centroids, points).min(axis=0).sum())
    return min(inertias)


def r_squared(features: np.ndarray, target: np.ndarray) -> float:
    centred = target - target.mean()
    residual = centred - features @ np.linalg.lstsq(features, centred)[0]
    return 1 - residual @ residual / (centred @ centred)


def lasso(
    features: np.ndarray, target: np.ndarray, alpha: float
) -> tuple[np.ndarray, float]:
    """Fit lasso coefficients and intercept using iteratively reweighted ridge regression."""
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    scaled = (features - features.mean(axis=0)) / scale
    weights = np.ones(features.shape[1])
    gram = scaled.T @ scaled / len(target)
    moments = scaled.T @ (target - target.mean()) / len(target)
    for _ in range(300):
        weights = np.linalg.solve(
            gram + np.diag(alpha / scale / (abs(weights) + 1e-12) + 1e-12), moments
        )
    return weights / scale, target.mean() - features.mean(axis=0) @ (weights / scale)


def distances_to_others(points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, with infinity on the diagonal."""
    sq_dists = squared_distances(points, points)
    np.fill_diagonal(sq_dists, np.inf)
    return sq_dists


def joint_affinities(sq_dists: np.ndarray, perplexity: float) -> np.ndarray:
    neighbours = sq_dists.argsort(axis=1)[
        :, : min(int(3 * perplexity) + 1, len(sq_dists) - 1)
    ]
    shifted_dists = np.take_along_axis(sq_dists, neighbours, axis=1) - sq_dists.min(
        axis=1, keepdims=True
    )
    low = np.full((len(shifted_dists), 1), 1e-9)
    high = np.full((len(shifted_dists), 1), 1e9)
    for _ in range(50):
        beta = np.sqrt(low * high)
        weights = np.exp(-beta * shifted_dists) / np.exp(-beta * shifted_dists).sum(
            axis=1, keepdims=True
        )
        entropy_too_high = -(weights * np.log(weights + 1e-300)).sum(
            axis=1, keepdims=True
        ) > np.log(perplexity)
        low = np.where(entropy_too_high, beta, low)
        high = np.where(entropy_too_high, high, beta)
    conditional_probs = np.zeros_like(sq_dists)
    np.put_along_axis(conditional_probs, neighbours, weights, axis=1)
    return (conditional_probs + conditional_probs.T) / (2 * len(sq_dists))


def divergence(affinities: np.ndarray, embedding: np.ndarray) -> float:
    similarity = 1 / (1 + distances_to_others(embedding))
    nonzero = affinities > 0
    return affinities[nonzero] @ np.log(
        affinities[nonzero] * similarity.sum() / similarity[nonzero]
    )


def trustworthiness(sq_dists: np.ndarray, embedding: np.ndarray, k: int = 10) -> float:
    n = len(sq_dists)
    ranks = sq_dists.argsort(axis=1).argsort(axis=1) + 1
    knn_idx = distances_to_others(embedding).argsort(axis=1)[:, :k]
    return 1 - 2 * np.maximum(
        np.take_along_axis(ranks, knn_idx, axis=1) - k, 0
    ).sum() / (n * k * (2 * n - 3 * k - 1))
