"""Select features for each target with four methods and count the votes for each feature.

A target's candidates are all the other features, unscaled, with null, NaN and infinite values replaced by 0.
"""

from __future__ import annotations

import warnings
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabprep import defaults
from tabprep.execution.frames import cached, create_report_df
from tabprep.execution.parallel import map_concurrently
from tabprep.functions.values import zero_filled_values
from tabprep.operators.binned_forest import BinnedSet
from tabprep.operators.dependence import RANKING_DECIMALS, rank_by_target_correlation
from tabprep.operators.forest import ForestSettings, TrainingSet, eliminate_features
from tabprep.operators.lasso import LassoFit, fit_lasso, compute_fold_moments
from tabprep.roles import Roles, require_columns
from tabprep.stats.pairs import PairMoments, pair_moments

# With fewer rows, overfitting inflates the R-squared of a fit on all candidates, making it an unreliable baseline.
MIN_ROWS_TO_EVALUATE_FIT = 1000
# At this row count and above, separate MLlib fits take minutes, so the forests are trained with shared nodes instead.
ROWS_TO_SHARE_NODES = 50_000


def compute_feature_moments(df: DataFrame, roles: Roles) -> PairMoments:
    """Compute pairwise moments of the zero-filled features. Raises if a target column is missing."""
    require_columns(df, roles.targets)
    return pair_moments(df, zero_filled_values(df, roles.features(df)))


def _get_candidate_features(moments: PairMoments, target: str) -> list[str]:
    return [name for name in moments.names if name != target]


def select_k_best(
    moments: PairMoments, target: str, keep: int = defaults.SELECTED_FEATURES
) -> dict[str, float]:
    """Return the top ``keep`` candidates by descending regression F-score, with their correlation to the target."""
    return dict(
        rank_by_target_correlation(
            moments, target, _get_candidate_features(moments, target)
        )[:keep]
    )


def univariate_report(
    spark: SparkSession,
    moments: PairMoments,
    targets: Sequence[str],
    keep: int = defaults.SELECTED_FEATURES,
) -> DataFrame:
    """Report the selected features per target. The infinite F-score of a perfect correlation is reported as null."""
    dof = moments.count.max(initial=0) - 2
    rows = [
        (
            target,
            name,
            rank,
            r,
            None if round(abs(r), RANKING_DECIMALS) == 1 else r * r / (1 - r * r) * dof,
        )
        for target in targets
        for rank, (name, r) in enumerate(
            select_k_best(moments, target, keep).items(), 1
        )
    ]
    return create_report_df(
        spark,
        rows,
        "target string, feature string, score_rank int, r double, f_score double",
    )


def lasso_report(spark: SparkSession, fits: Mapping[str, LassoFit]) -> DataFrame:
    """Report each candidate's Lasso coefficient per target."""
    rows = [
        (target, name, fit.alpha, fit.intercept, coefficient, name in fit.selected)
        for target, fit in fits.items()
        for name, coefficient in fit.coefficients.items()
    ]
    schema = "target string, feature string, alpha double, intercept double, coefficient double, selected boolean"
    return create_report_df(spark, rows, schema)


@dataclass(frozen=True)
class ForestSelection:
    """Feature importances and the recursive feature elimination (RFE) order for one target."""

    importances: dict[str, float]
    dropped: list[str]

    @property
    def important(self) -> list[str]:
        """Candidates whose importance is at least the average."""
        return [
            name
            for name, importance in self.importances.items()
            if importance >= 1 / len(self.importances)
        ]

    @property
    def survivors(self) -> list[str]:
        return [name for name in self.importances if name not in self.dropped]

    def ranking(self, name: str) -> int:
        """Return the RFE rank: 1 for a selected feature, 2 for the last one eliminated, and so on."""
        return (
            len(self.dropped) - self.dropped.index(name) + 1
            if name in self.dropped
            else 1
        )


def compute_relative_r_squared(
    moments: PairMoments, target: str, selected_features: Sequence[str]
) -> float:
    """Return the OLS R-squared of the selected features divided by that of all candidates, or 1 if the latter is 0."""
    covariance = np.nan_to_num(moments.scaled_covariance)
    target_index = moments.names.index(target)

    def compute_explained_variance(names: Sequence[str]) -> float:
        indices = np.array([moments.names.index(name) for name in names], int)
        target_covariance = covariance[indices, target_index]
        return float(
            target_covariance
            @ np.linalg.lstsq(covariance[np.ix_(indices, indices)], target_covariance)[
                0
            ]
        )

    baseline_variance = compute_explained_variance(
        _get_candidate_features(moments, target)
    )
    return (
        compute_explained_variance(selected_features) / baseline_variance
        if baseline_variance
        else 1.0
    )


def rank_features_by_forest(
    df: DataFrame,
    roles: Roles,
    moments: PairMoments,
    keep: int | None = defaults.SELECTED_FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> dict[str, ForestSelection]:
    """Fit a random forest per target concurrently and, unless ``keep`` is None, run RFE down to ``keep`` features.

    Constant candidates are excluded from training and eliminated first. Among those that no tree uses, the one least
    correlated with the target is eliminated first. If no tree depth reaches the required relative R-squared, the best
    selection is returned with a warning.
    """
    n_rows = int(moments.count.max(initial=0))
    if n_rows < ROWS_TO_SHARE_NODES:
        training_set = TrainingSet.of(df, roles.row_id, moments.names, n_rows)
    else:
        training_set = BinnedSet.of(
            df, roles.row_id, moments.names, roles.targets, n_rows
        )
    has_variance = dict(zip(moments.names, moments.population_std > 0))

    def select_for_target(target: str) -> ForestSelection:
        candidates = _get_candidate_features(moments, target)
        non_constant = tuple(
            name for name, _ in rank_by_target_correlation(moments, target, candidates)
        )
        excluded = sorted(
            (name for name in candidates if name not in non_constant),
            key=has_variance.get,
        )
        fit = cache(
            lambda depth, names: training_set.importances(
                target, names, depth, settings
            )
        )

        def select_at_depth(depth: int, n_features: int) -> ForestSelection:
            dropped = [
                *excluded,
                *eliminate_features(partial(fit, depth), non_constant, n_features),
            ][: max(0, len(candidates) - n_features)]
            return ForestSelection(
                {**dict.fromkeys(candidates, 0.0), **fit(depth, non_constant)}, dropped
            )

        def search_depths(
            n_features: int,
            get_selected: Callable[[ForestSelection], list[str]],
            min_score: float,
        ) -> ForestSelection:
            by_score = {}
            for depth in settings.depths:
                selection = select_at_depth(depth, n_features)
                score = compute_relative_r_squared(
                    moments, target, get_selected(selection)
                )
                if score >= min_score or n_rows < MIN_ROWS_TO_EVALUATE_FIT:
                    return selection
                by_score.setdefault(score, selection)
            warnings.warn(
                f"the forest's picks for {target} reach only {max(by_score):.0%} of the R-squared",
                stacklevel=2,
            )
            return by_score[max(by_score)]

        ranked = search_depths(
            len(candidates), attrgetter("important"), settings.important_share
        )
        if keep is None:
            return ranked
        return replace(
            ranked,
            dropped=search_depths(
                keep, attrgetter("survivors"), settings.survivor_share
            ).dropped,
        )

    with cached(training_set.table):
        return dict(
            zip(
                roles.targets,
                map_concurrently(df.sparkSession, select_for_target, roles.targets),
            )
        )


def importance_report(
    spark: SparkSession, selections: Mapping[str, ForestSelection]
) -> DataFrame:
    """Report each candidate's random forest feature importance per target."""
    rows = [
        (target, name, importance, name in selection.important)
        for target, selection in selections.items()
        for name, importance in selection.importances.items()
    ]
    return create_report_df(
        spark,
        rows,
        "target string, feature string, importance double, selected boolean",
    )


def elimination_report(
    spark: SparkSession, selections: Mapping[str, ForestSelection]
) -> DataFrame:
    """Report each candidate's RFE rank per target."""
    rows = [
        (target, name, selection.ranking(name), name in selection.survivors)
        for target, selection in selections.items()
        for name in selection.importances
    ]
    return create_report_df(
        spark, rows, "target string, feature string, ranking int, selected boolean"
    )


@dataclass(frozen=True)
class SelectionConsensus:
    """The features selected by each method for each target.

    Attributes:
        moments: Pairwise moments of the features, reusable for PCA.
        picks: Selected feature names, keyed by ``(target, method)``.
    """

    moments: PairMoments
    picks: Mapping[tuple[str, str], Sequence[str]]
    universal_votes: int = defaults.MIN_CONSENSUS_VOTES

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: Roles,
        keep: int = defaults.SELECTED_FEATURES,
        alphas: Sequence[float] = defaults.LASSO_ALPHAS,
        settings: ForestSettings = ForestSettings(),
        with_rfe: bool = True,
    ) -> SelectionConsensus:
        """Run the ``univariate``, ``lasso``, ``forest`` and, if enabled, ``rfe`` methods for every target."""
        require_columns(df, roles.targets)
        folds = compute_fold_moments(df, roles.row_id, roles.features(df))
        moments = reduce(PairMoments.merge, folds)
        selected_features = {}
        for target, selection in rank_features_by_forest(
            df, roles, moments, keep if with_rfe else None, settings
        ).items():
            selected_features[target, "univariate"] = list(
                select_k_best(moments, target, keep)
            )
            if with_rfe:
                selected_features[target, "rfe"] = selection.survivors
            selected_features[target, "lasso"] = fit_lasso(
                folds, target, alphas
            ).selected
            selected_features[target, "forest"] = selection.important
        return cls(moments, selected_features)

    @property
    def votes(self) -> Counter[str]:
        """The number of times each feature was selected."""
        return Counter(name for names in self.picks.values() for name in names)

    @property
    def universal(self) -> list[str]:
        """The features with at least ``universal_votes`` votes, in column order."""
        return [
            name
            for name in self.moments.names
            if self.votes[name] >= self.universal_votes
        ]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per target, method and selected feature, with the feature's vote and target counts."""
        votes, universal = self.votes, self.universal
        feature_target_pairs = {
            (name, target)
            for (target, _), names in self.picks.items()
            for name in names
        }
        target_counts = Counter(name for name, _ in feature_target_pairs)
        rows = [
            (
                target,
                method,
                name,
                len(names),
                votes[name],
                target_counts[name],
                name in universal,
            )
            for (target, method), names in self.picks.items()
            for name in names
        ]
        schema = (
            "target string, method string, feature string, "
            "selection_size int, votes int, n_targets int, universal boolean"
        )
        return create_report_df(spark, rows, schema)
