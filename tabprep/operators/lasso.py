"""Cross-validated Lasso in a single scan.

Squared error depends only on the means and co-moments of the data. Spark aggregates these per fold, and they are
reused for every target, penalty and held-out fold. Fitting each model separately would scan the table 63 times.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from tabprep import defaults
from tabprep.functions.sql import sum_terms, number, quote
from tabprep.functions.values import zero_filled_values
from tabprep.operators.convergence import warn_unconverged
from tabprep.stats.pairs import PairMoments, pair_moments_by_part
from tabprep.stats.quantiles import order_statistics

MIN_COEFFICIENT = 1e-5
MAX_SWEEPS = 200
TOLERANCE = 1e-10


@dataclass(frozen=True)
class LassoFit:
    """The selected penalty and the model refitted with it on all rows, in the original feature units."""

    alpha: float
    intercept: float
    coefficients: dict[str, float]

    @property
    def selected(self) -> list[str]:
        return [
            name
            for name, value in self.coefficients.items()
            if abs(value) >= MIN_COEFFICIENT
        ]


def compute_fold_moments(
    df: DataFrame,
    row_id: str,
    features: Sequence[str],
    n_folds: int = defaults.LASSO_FOLDS,
) -> list[PairMoments]:
    """Compute moments of the zero-filled features for equal folds in id order. Earlier folds take the remainder."""
    id_expr = f"bigint({quote(row_id)})"
    start_ranks = [
        f"{fold} * (n div {n_folds}) + least({fold}, n % {n_folds})"
        for fold in range(1, n_folds)
    ]
    start_ids = order_statistics(df, {row_id: id_expr}, start_ranks)[row_id].at.values()
    fold_expr = sum_terms(
        f"int({id_expr} >= {number(start_id)})" for start_id in start_ids
    )
    return pair_moments_by_part(
        df, zero_filled_values(df, features), fold_expr, n_folds
    )


def fit_lasso(
    folds: Sequence[PairMoments],
    target: str,
    alphas: Sequence[float] = defaults.LASSO_ALPHAS,
) -> LassoFit:
    """Regress the target on all other columns, selecting the alpha with the lowest cross-validated MSE."""
    total_moments = reduce(PairMoments.merge, folds)
    target_index = total_moments.names.index(target)

    def compute_mse(fold: PairMoments, alpha: float) -> float:
        train_moments = reduce(
            PairMoments.merge, (other for other in folds if other is not fold)
        )
        weights = _fit_residual_weights(train_moments, target_index, alpha)
        bias = weights @ (fold.mean.diagonal() - train_moments.mean.diagonal())
        return weights @ (fold.products / fold.count) @ weights + bias**2

    nonempty_folds = [fold for fold in folds if fold.count.any()]
    alpha = min(
        sorted(alphas, reverse=True),
        key=lambda alpha: sum(compute_mse(fold, alpha) for fold in nonempty_folds),
    )
    weights = _fit_residual_weights(total_moments, target_index, alpha)
    coefficients = {
        name: weight
        for name, weight in zip(total_moments.names, weights.tolist())
        if name != target
    }
    return LassoFit(
        alpha, 0.0 - float(weights @ total_moments.mean.diagonal()), coefficients
    )


def _fit_residual_weights(
    moments: PairMoments, target_index: int, alpha: float
) -> np.ndarray:
    """Return the Lasso coefficients in the original column units, with -1 for the target."""
    predictors = np.setdiff1d(np.flatnonzero(moments.inverse_std), [target_index])
    scale = moments.inverse_std[predictors]
    scaled_cov = (moments.products / np.maximum(moments.count, 1))[predictors] * scale[
        :, None
    ]
    weights = np.zeros(len(moments.names))
    weights[predictors] = scale * _solve_lasso(
        scaled_cov[:, predictors] * scale, scaled_cov[:, target_index], alpha * scale
    )
    weights[target_index] = -1
    return weights


def _solve_lasso(
    correlation: np.ndarray, target_cov: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Return the ``w`` that minimizes ``w @ correlation @ w / 2 - target_cov @ w + penalty @ abs(w)``.

    Coordinate descent selects the active set. It converges slowly on collinear columns, so after each sweep the
    active weights are moved to their joint optimum, dropping any that would cross zero.
    """
    weights = np.zeros(len(target_cov))
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for column, threshold in enumerate(penalty):
            unpenalized = (
                weights[column] + target_cov[column] - correlation[column] @ weights
            )
            weights[column] = unpenalized - min(max(unpenalized, -threshold), threshold)
        if np.linalg.norm(weights - previous_weights) <= TOLERANCE * np.linalg.norm(
            target_cov
        ):
            return weights
        while (active := np.flatnonzero(weights)).size:
            neg_gradient = (
                target_cov - correlation @ weights - penalty * np.sign(weights)
            )[active]
            step = np.linalg.solve(
                correlation[np.ix_(active, active)] + TOLERANCE * np.eye(len(active)),
                neg_gradient,
            )
            overshoot = -step / weights[active]
            weights[active] += step / max(overshoot.max(), 1)
            if overshoot.max() < 1:
                break
            weights[active[overshoot.argmax()]] = 0
    warn_unconverged("the Lasso", MAX_SWEEPS)
    return weights
