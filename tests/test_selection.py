"""Test feature selection: Lasso optimality, random forest selection quality and consensus voting."""

import numpy as np
import pandas as pd
import pytest
from pandas.testing import assert_frame_equal
from pyspark.ml.regression import RandomForestRegressor

from tabprep.operators import lasso
from tabprep.operators.convergence import ConvergenceWarning
from tabprep.operators.forest import ForestSettings, TrainingSet, eliminate_features
from tabprep.operators.selection import (
    SelectionConsensus,
    compute_feature_moments,
    rank_features_by_forest,
)
from tabprep.queries import selection
from tabprep.roles import MissingColumnsError, Roles
from tests import brute_force
from tests.helpers import read_finite_villages, from_matrix, read_csv_output, z_scores


def relative_r_squared(villages: pd.DataFrame, target: str, selected_features) -> float:
    """Return the R-squared of the selected features divided by that of all candidate features."""
    scaled = z_scores(villages)
    y = villages[target].to_numpy()
    full_r_squared = brute_force.r_squared(scaled.drop(columns=target).to_numpy(), y)
    return (
        brute_force.r_squared(scaled[list(selected_features)].to_numpy(), y)
        / full_r_squared
    )


def test_lasso_selects_best_alpha_and_minimizes_loss(spark, data_dir):
    villages = read_finite_villages(data_dir).fillna(0)
    folds = np.array_split(np.arange(len(villages)), 5)
    result = selection.select_lasso(spark, data_dir).toPandas()
    assert (
        len(result) == 78
        and (result.selected == (result.coefficient.abs() >= 1e-5)).all()
    )
    for target, fit in result.groupby("target"):
        x, y = villages[fit.feature].to_numpy(), villages[target].to_numpy()
        (alpha,), (intercept,) = set(fit.alpha), set(fit.intercept)
        cv_errors = dict.fromkeys((0.001, 0.01, 0.1, 1.0), 0.0)
        for penalty in cv_errors:
            for fold in folds:
                weights, bias = brute_force.lasso(
                    np.delete(x, fold, axis=0), np.delete(y, fold), penalty
                )
                cv_errors[penalty] += np.mean((y[fold] - x[fold] @ weights - bias) ** 2)
        assert cv_errors[alpha] <= 1.01 * min(cv_errors.values())
        actual_loss, min_loss = (
            np.mean((y - x @ weights - bias) ** 2) / 2 + alpha * abs(weights).sum()
            for weights, bias in [
                (fit.coefficient.to_numpy(), intercept),
                brute_force.lasso(x, y, alpha),
            ]
        )
        assert actual_loss <= 1.001 * min_loss
        assert not fit.coefficient[np.ptp(x, axis=0) == 0].any()


def test_forest_importances(spark, data_dir):
    villages = read_finite_villages(data_dir).fillna(0)
    result = selection.select_forest(spark, data_dir).toPandas()
    assert (
        len(result) == 78
        and (result.importance >= 0).all()
        and (result.selected == (result.importance >= 1 / 26)).all()
    )
    assert not result.importance[result.feature.map(villages.nunique()) == 1].any()
    for target, fit in result.groupby("target"):
        assert fit.importance.sum() == pytest.approx(
            int(villages[target].nunique() > 1)
        )
        if len(villages) >= 1000:
            assert (
                relative_r_squared(villages, target, fit.feature[fit.selected]) >= 0.75
            )


def test_recursive_feature_elimination(spark, data_dir, tmp_path, monkeypatch):
    villages = read_finite_villages(data_dir).fillna(0)
    original_importances = TrainingSet.importances
    calls = set()

    def spy_importances(training_set, target, candidates, depth, settings):
        calls.add((target, len(candidates), settings.trees, settings.seed))
        return original_importances(training_set, target, candidates, depth, settings)

    monkeypatch.setattr(TrainingSet, "importances", spy_importances)
    for target, fit in (
        selection.select_rfe(spark, data_dir, str(tmp_path))
        .toPandas()
        .groupby("target")
    ):
        selected, is_constant = (
            list(fit.feature[fit.selected]),
            fit.feature.map(villages.nunique()) == 1,
        )
        assert (
            sorted(fit.ranking) == [1] * 10 + list(range(2, 18))
            and (fit.selected == (fit.ranking == 1)).all()
        )
        if villages[target].nunique() > 1:
            assert calls >= {
                (target, n_features, 100, 42)
                for n_features in range(11, 27 - is_constant.sum())
            }
        assert (fit.ranking[is_constant] > 17 - is_constant.sum()).all()
        assert spark.read.csv(str(tmp_path / f"rfe_{target}"), header=True).columns == [
            "row_id",
            *selected,
            target,
        ]
        if len(villages) >= 1000:
            assert relative_r_squared(villages, target, selected) >= 0.9


@pytest.fixture
def grown_forests(monkeypatch) -> list[str]:
    """Record the label column of every RandomForestRegressor.fit call."""
    fit, labels = RandomForestRegressor.fit, []
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda self, df: labels.append(self.getLabelCol()) or fit(self, df),
    )
    return labels


def test_rfe_refits_only_after_dropping_used_feature_and_matches_fresh_fits(
    spark, grown_forests
):
    values = np.random.default_rng(6).normal(size=(12_000, 9))
    values[:, 0] += values[:, [2, 5, 7]] @ [3, 2.5, 2]
    df, names = from_matrix(spark, values)
    training_set = TrainingSet.of(df, "id", names, len(values))
    settings = ForestSettings(trees=10)
    rounds = {}

    def fit(candidates):
        return rounds.setdefault(
            candidates, training_set.importances("x0", candidates, 3, settings)
        )

    assert eliminate_features(fit, names[1:], keep=1)[-2:] == ["x7", "x5"]
    assert len(rounds) == 7 and len(grown_forests) == 2
    for candidates, importances in rounds.items():
        expected = TrainingSet.of(df, "id", names, len(values)).importances(
            "x0", candidates, 3, settings
        )
        assert importances == pytest.approx(expected, rel=1e-9)


def test_forest_depth_increases_until_fit_is_sufficient_regardless_of_partitioning(
    spark,
):
    values = np.random.default_rng(5).normal(size=(6000, 12))
    values[:, 0] = values[:, 1:6] @ [5, 4.8, 4.6, 4.4, 4.2]
    values[::3] = 0
    df, _ = from_matrix(spark, values)
    roles = Roles("id", targets=("x0",))
    moments = compute_feature_moments(df, roles)
    with pytest.warns(UserWarning, match="reach only"):
        rank_features_by_forest(
            df, roles, moments, None, ForestSettings(trees=5, depths=[1])
        )
    settings = ForestSettings(trees=5, depths=[1, 6])
    result, repartitioned = (
        rank_features_by_forest(input_df, roles, moments, 5, settings)["x0"]
        for input_df in (df, df.repartition(3))
    )
    assert result.important == result.survivors == ["x1", "x2", "x3", "x4", "x5"]
    assert (
        repartitioned.dropped == result.dropped
        and repartitioned.importances == pytest.approx(result.importances)
    )


def test_lasso_warns_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(lasso, "MAX_SWEEPS", 1)
    with pytest.warns(ConvergenceWarning, match="Lasso"):
        selection.select_lasso(spark, small_dir)


def test_output_tables_contain_features_selected_by_each_method(
    spark, small_dir, tmp_path
):
    villages = read_finite_villages(small_dir).fillna(0)
    result = (
        selection.selected_feature_tables(spark, small_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_id")
    )
    assert len(result) == 9 * len(villages)
    for method in "univariate", "lasso", "forest":
        standalone_rows = getattr(selection, f"select_{method}")(
            spark, small_dir
        ).collect()
        selected_pairs = {
            row[:2] for row in standalone_rows if row.asDict().get("selected", True)
        }
        for target, rows in result[result.method == method].groupby("target"):
            names = [name for name in villages if (target, name) in selected_pairs]
            assert set(rows.features) == {",".join(names)} and list(
                rows.target_value
            ) == list(villages[target])
            np.testing.assert_array_equal(
                np.stack(rows.feature_values), villages[names]
            )
            assert_frame_equal(
                read_csv_output(tmp_path / f"{method}_{target}"),
                villages[[*names, target]],
            )


def test_all_methods_select_informative_features(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(1500, 7))
    values[:, 0] = 3 * values[:, 2] - 2 * values[:, 5] + 0.1 * values[:, 0]
    values[::50, 1], values[::70, 3] = np.nan, np.inf
    df, _ = from_matrix(spark, values)
    consensus = SelectionConsensus.fit(
        df,
        Roles("id", targets=("x0",)),
        keep=2,
        alphas=[0.1],
        settings=ForestSettings(trees=10),
    )
    assert {frozenset(names) for names in consensus.picks.values()} == {
        frozenset({"x2", "x5"})
    }
    assert consensus.universal == ["x2", "x5"]


def test_consensus_fits_one_forest_when_only_unused_features_are_dropped(
    spark, grown_forests
):
    values = np.random.default_rng(4).normal(size=(1500, 9))
    values[:, 0] = 3 * values[:, 2] - 2 * values[:, 5]
    df, _ = from_matrix(spark, values)
    consensus = SelectionConsensus.fit(
        df,
        Roles("id", targets=("x0",)),
        keep=2,
        settings=ForestSettings(trees=10, depths=[3]),
    )
    assert consensus.picks["x0", "rfe"] == ["x2", "x5"] and grown_forests == ["x0"]


def test_missing_target_column_raises(spark):
    with pytest.raises(MissingColumnsError, match="outcome"):
        SelectionConsensus.fit(spark.range(5), Roles("id", targets=("outcome",)))
