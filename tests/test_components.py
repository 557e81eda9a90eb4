"""Test eigenvalues, principal components and collinearity against dense linear algebra results."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from tabprep.queries import dependence, features
from tabprep.queries.shared_sql import DERIVED_CTES, render_per_column
from tabprep.recaps import COUNTS, MONITORING_ROLES
from tests.brute_force import eigenpairs
from tests.helpers import read_finite_villages, numbered, read_pandas, run_sql, z_scores


def assert_spectrum(result, eigenvalues):
    assert list(result.component) == list(range(1, len(eigenvalues) + 1))
    assert_allclose(result.eigenvalue, eigenvalues, atol=1e-9)
    assert_allclose(result.explained_ratio, eigenvalues / eigenvalues.sum(), atol=1e-9)
    assert_allclose(
        result.cumulative_ratio, eigenvalues.cumsum() / eigenvalues.sum(), atol=1e-9
    )


def test_eigen_spectrum_matches_pairwise_complete_covariance(spark, data_dir):
    measures = read_pandas(data_dir, "monitoring_recaps")[
        list(MONITORING_ROLES.measures)
    ].astype(float)
    covariance = z_scores(measures).cov().fillna(0).to_numpy()
    eigenvalues, _ = eigenpairs(covariance)
    result = dependence.eigen_spectrum(spark, data_dir).toPandas()
    assert_spectrum(result.drop_duplicates("component"), eigenvalues)
    assert set(result.components_80) == {
        1 + (eigenvalues.cumsum() / eigenvalues.sum() <= 0.8).sum()
    }
    eigenvectors = (
        result.pivot(index="measure", columns="component", values="loading")
        .loc[measures.columns]
        .to_numpy()
    )
    assert_allclose(covariance @ eigenvectors, eigenvectors * eigenvalues, atol=1e-9)
    assert_allclose(eigenvectors.T @ eigenvectors, np.eye(9), atol=1e-9)
    assert_allclose(eigenvectors.max(axis=0), abs(eigenvectors).max(axis=0), atol=1e-9)


def test_pca_on_engineered_features(spark, data_dir):
    sql = f"WITH {DERIVED_CTES} SELECT {render_per_column('@', COUNTS)}, derived.* EXCLUDE (row_id) FROM cleaned NATURAL JOIN derived"
    eigenvalues, _ = eigenpairs(
        z_scores(run_sql(sql, data_dir).to_pandas().astype(float).fillna(0))
        .cov()
        .to_numpy()
    )
    result = features.recap_feature_pca(spark, data_dir).toPandas()
    assert_spectrum(result, eigenvalues)
    assert result.eigenvalue.iloc[-1] == 0
    for pct in 95, 90, 85:
        assert list(result[f"kept_{pct}"]) == list(
            np.arange(28) <= np.argmax(result.cumulative_ratio >= pct / 100)
        )


def test_keeps_one_column_per_correlated_group(spark, data_dir, tmp_path):
    villages = read_finite_villages(data_dir)
    corr = (
        villages.loc[:, villages.nunique() > 1]
        .corr()
        .reindex(index=list(villages), columns=list(villages))
    )
    selected = []
    for row in dependence.corr_group_reduce(spark, data_dir, str(tmp_path)).collect():
        excluded_by = [
            other for other in selected if abs(corr.loc[row.feature, other]) > 0.8
        ]
        if excluded_by:
            assert row[1:] == (
                False,
                excluded_by[0],
                pytest.approx(corr.loc[row.feature, excluded_by[0]]),
            )
        else:
            assert row[1:] == (True, row.feature, None)
            selected.append(row.feature)
    assert spark.read.parquet(str(tmp_path / "decorrelated")).columns == [
        "row_id",
        "id_kel",
        "nama_kecamatan",
        *selected,
    ]
