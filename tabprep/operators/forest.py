"""Feature importance and recursive feature elimination with MLlib random forest regressors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from tabprep import defaults
from tabprep.execution.frames import repartition_deterministically
from tabprep.functions.sql import quote
from tabprep.functions.values import zero_filled_values


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings. Trees train on bootstrap samples of all rows and consider every candidate at each split.

    Attributes:
        depths: Maximum tree depths to try, in order. Each level doubles the training cost, so a deeper forest is
            trained only if the features selected by the previous one explain too little variance.
        important_share: Minimum R-squared of a linear fit on the important features, as a fraction of the R-squared
            with all candidates.
        survivor_share: The equivalent threshold for the features retained by recursive elimination.
    """

    trees: int = defaults.FOREST_TREES
    depths: Sequence[int] = (4, 6, 8)
    important_share: float = 0.75
    survivor_share: float = 0.9
    seed: int = defaults.SEED


class _LazyForestModel(RandomForestRegressionModel):
    """Avoids wrapping every tree when PySpark evaluates cached properties while listing the model's params."""

    trees = property(RandomForestRegressionModel.trees.func)


class _Regressor(RandomForestRegressor):
    def _create_model(self, java_model: object) -> _LazyForestModel:
        return _LazyForestModel(java_model)


def select_indexed_features(
    df: DataFrame, row_id: str, features: Sequence[str]
) -> DataFrame:
    """Select the row ID as ``id`` and the zero-filled features as ``x0``, ``x1``, ..."""
    feature_exprs = [
        f"{sql} AS x{index}"
        for index, sql in enumerate(zero_filled_values(df, features).values())
    ]
    return df.selectExpr(f"{quote(row_id)} AS id", *feature_exprs)


@dataclass(frozen=True)
class TrainingSet:
    """Zero-filled features as columns ``x0``, ``x1``, ... and as a feature vector ``x``. Caching is recommended.

    MLlib samples per partition, so partitioning and row order depend only on the row ID for reproducibility.
    """

    table: DataFrame
    features: tuple[str, ...]
    _grown: dict[tuple, list[dict[str, float]]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls, df: DataFrame, row_id: str, features: Sequence[str], n_rows: int
    ) -> TrainingSet:
        features_df = repartition_deterministically(
            select_indexed_features(df, row_id, features), "id", n_rows
        )
        return cls(
            VectorAssembler(inputCols=features_df.columns[1:], outputCol="x").transform(
                features_df
            ),
            tuple(features),
        )

    def importances(
        self,
        target: str,
        candidates: Sequence[str],
        depth: int,
        settings: ForestSettings,
    ) -> dict[str, float]:
        """Fit a forest and return each candidate's importance: its mean fraction of a tree's squared error reduction.

        Importances sum to 1, unless no tree found a split.

        Bootstrap samples and a feature's split thresholds are independent of the other candidates, and each split
        picks the best of all features. Removing unused candidates therefore produces identical trees, so cached
        importances are reused in that case. Removing a feature used in a split requires retraining.
        """
        if not candidates:
            return {}
        cached_scores = self._grown.setdefault(
            (target, depth, settings.trees, settings.seed), []
        )
        scores = next(
            (
                scores
                for scores in cached_scores
                if _can_reuse_forest(scores, candidates)
            ),
            None,
        )
        if scores is None:
            cached_scores.append(
                scores := self._grow(target, candidates, depth, settings)
            )
        return {name: scores[name] for name in candidates}

    def _grow(
        self,
        target: str,
        candidates: Sequence[str],
        depth: int,
        settings: ForestSettings,
    ) -> dict[str, float]:
        slicer = VectorSlicer(
            inputCol="x",
            outputCol="features",
            indices=list(map(self.features.index, candidates)),
        )
        regressor = _Regressor(
            labelCol=f"x{self.features.index(target)}",
            numTrees=settings.trees,
            maxDepth=depth,
            seed=settings.seed,
            featureSubsetStrategy="all",
        )
        return dict(
            zip(
                candidates,
                regressor.fit(slicer.transform(self.table))
                .featureImportances.toArray()
                .tolist(),
            )
        )


def _can_reuse_forest(importances: dict[str, float], candidates: Sequence[str]) -> bool:
    """Check whether the candidates are a forest's features minus only unused ones. Order must match: it breaks ties."""
    return [
        name
        for name, importance in importances.items()
        if importance or name in candidates
    ] == list(candidates)


def eliminate_features(
    importance_fn: Callable[[tuple[str, ...]], dict[str, float]],
    candidates: Sequence[str],
    keep: int,
) -> list[str]:
    """Repeatedly recompute importances and drop the least important feature until ``keep`` remain.

    Return the dropped features in elimination order. On a tie, the candidate listed last is dropped first.
    """
    remaining, dropped = list(candidates), []
    while len(remaining) > keep:
        dropped.append(
            min(reversed(remaining), key=importance_fn(tuple(remaining)).get)
        )
        remaining.remove(dropped[-1])
    return dropped
