"""The data reduction job: reduce dimensionality, columns, rows or cardinality, each from the same input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep import defaults
from tabprep.execution.frames import create_report_df
from tabprep.execution.parallel import run_concurrently
from tabprep.functions.sql import quote_all
from tabprep.operators import kmeans, sampling, tsne
from tabprep.operators.binning import BinningComparison
from tabprep.operators.forest import ForestSettings
from tabprep.operators.pca import Pca, component_names
from tabprep.operators.points import Points
from tabprep.operators.selection import SelectionConsensus
from tabprep.roles import Roles, require_columns


@dataclass(frozen=True)
class ReductionOptions:
    """Flags and parameters for each method. t-SNE is off by default: it is the most expensive and is not exported."""

    pca: bool = True
    embedding: bool = False
    selection: bool = True
    clustering: bool = True
    sampling: bool = True
    binning: bool = True
    variance_pcts: Sequence[int] = defaults.PCA_VARIANCE_PCTS
    selected_features: int = defaults.SELECTED_FEATURES
    lasso_alphas: Sequence[float] = defaults.LASSO_ALPHAS
    forest: ForestSettings = ForestSettings()
    cluster_counts: Sequence[int] = defaults.CLUSTER_COUNTS
    sample_pcts: Sequence[int] = defaults.SAMPLE_PCTS
    bin_counts: Sequence[int] = defaults.BIN_COUNTS
    seed: int = defaults.SEED


def narrow(df: DataFrame, roles: Roles, columns: Iterable[str]) -> DataFrame:
    """Select the row id and the given columns, ignoring duplicate names."""
    return df.select(*quote_all(dict.fromkeys([roles.row_id, *columns])))


def build_component_table(
    df: DataFrame, roles: Roles, pca: Pca, variance_pct: int
) -> DataFrame:
    """Return the principal components explaining ``variance_pct`` percent of the variance, and the unscaled targets."""
    n_components = pca.components_for(variance_pct)
    return narrow(
        pca.project(df, n_components),
        roles,
        [*component_names(n_components), *roles.targets],
    )


def build_hybrid_table(
    df: DataFrame, roles: Roles, pca: Pca | None, consensus_features: Sequence[str]
) -> DataFrame:
    """Return the consensus features, the targets and the leading principal components."""
    n_components = (
        min(
            defaults.HYBRID_COMPONENTS, pca.components_for(defaults.HYBRID_VARIANCE_PCT)
        )
        if pca
        else 0
    )
    return narrow(
        pca.project(df, n_components) if pca else df,
        roles,
        [*consensus_features, *roles.targets, *component_names(n_components)],
    )


@dataclass(frozen=True)
class ClusterReduction:
    """K-means fits for several values of k, and one representative input row per cluster of the lowest-inertia fit."""

    row_id: str
    clusterings: Mapping[int, kmeans.Clustering]
    representatives: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: Roles,
        k_values: Sequence[int] = defaults.CLUSTER_COUNTS,
        seed: int = defaults.SEED,
    ) -> ClusterReduction:
        points = Points.of(df, roles.row_id, roles.features(df))
        clusterings = kmeans.fit_kmeans(points, k_values, seed=seed)
        representatives_df = kmeans.representatives(
            points, clusterings[kmeans.select_best_k(clusterings)]
        )
        return cls(
            roles.row_id,
            clusterings,
            representatives_df.withColumnRenamed("id", roles.row_id),
        )

    def rows_of(self, df: DataFrame, with_clusters: bool = False) -> DataFrame:
        """Return representative rows, optionally with ``cluster``, ``distance``, ``centre`` and ``cluster_size``."""
        representatives_df = F.broadcast(self.representatives)
        return df.join(
            representatives_df, self.row_id, "inner" if with_clusters else "left_semi"
        )


@dataclass(frozen=True)
class ReductionResult:
    """The result of :func:`reduce_table`. Fields for disabled methods are ``None``."""

    source: DataFrame
    roles: Roles
    options: ReductionOptions
    pca: Pca | None = None
    embedding: DataFrame | None = None
    selection: SelectionConsensus | None = None
    clustering: ClusterReduction | None = None
    sampling: Mapping[str, sampling.Draws] | None = None
    binning: BinningComparison | None = None

    def tables(self) -> dict[str, DataFrame]:
        """Return the reduced tables by name, up to 14 with the default options. All include the row id."""
        df, roles, tables = self.source, self.roles, {}
        if self.pca:
            for pct in self.options.variance_pcts:
                tables[f"pca_{pct}"] = build_component_table(df, roles, self.pca, pct)
        if self.selection:
            for target in roles.targets:
                tables[f"rfe_{target}"] = narrow(
                    df, roles, [*self.selection.picks[target, "rfe"], target]
                )
            if consensus_features := self.selection.universal:
                tables["universal_features"] = narrow(
                    df, roles, [*consensus_features, *roles.targets]
                )
                tables["hybrid_optimized"] = build_hybrid_table(
                    df, roles, self.pca, consensus_features
                )
        if self.clustering:
            tables["clustering"] = self.clustering.rows_of(df)
        for strategy, predicates in (self.sampling or {}).items():
            for pct, predicate in predicates.items():
                tables[f"{strategy}_{pct}pct"] = df.filter(predicate)
        if self.binning and self.binning.best:
            tables["discretized"] = self.binning.best.apply(df)
        return tables

    def report(self) -> DataFrame:
        """Return a one-row summary of each method's output size and the percentage reduction in column count."""
        column_counts = {}
        metrics = {"n_rows long": self.source.count()}
        for pct in self.options.variance_pcts if self.pca else ():
            column_counts[f"pca_{pct}"] = metrics[f"components_{pct} int"] = (
                self.pca.components_for(pct)
            )
        if self.selection:
            column_counts["universal"] = metrics["universal_features int"] = len(
                self.selection.universal
            )
        if self.clustering:
            metrics["best_k int"] = kmeans.select_best_k(self.clustering.clusterings)
        for sample in (
            sampling.sampling_summary(self.source, self.sampling).collect()
            if self.sampling
            else ()
        ):
            metrics[f"{sample.strategy}_{sample.ratio_pct} double"] = (
                sample.actual_ratio
            )
        for name, n_columns in column_counts.items():
            metrics[f"saving_{name} double"] = 100 * (
                1 - n_columns / len(self.roles.data_columns(self.source))
            )
        return create_report_df(
            self.source.sparkSession, [list(metrics.values())], ", ".join(metrics)
        )


def reduce_table(
    df: DataFrame, roles: Roles, options: ReductionOptions = ReductionOptions()
) -> ReductionResult:
    """Fit the enabled reduction methods concurrently and independently on the numeric, non-key columns.

    Raises:
        MissingColumnsError: If the row id or a target column is missing.
    """
    if roles.row_id is None:
        raise ValueError("reduction needs a row id")
    require_columns(df, [roles.row_id, *roles.targets])
    features = roles.features(df)
    stratify_by = next(iter(roles.targets), None)
    forest = replace(options.forest, seed=options.seed)
    fit_tasks = {
        "pca": lambda: Pca.fit(df, features),
        "embedding": lambda: tsne.embed(df, roles.row_id, features, seed=options.seed),
        "selection": lambda: SelectionConsensus.fit(
            df, roles, options.selected_features, options.lasso_alphas, forest
        ),
        "clustering": lambda: ClusterReduction.fit(
            df, roles, options.cluster_counts, options.seed
        ),
        "sampling": lambda: sampling.fit_samples(
            df, roles.row_id, stratify_by, options.sample_pcts, options.seed
        ),
        "binning": lambda: BinningComparison.fit(df, features, options.bin_counts),
    }
    enabled = {
        method: task for method, task in fit_tasks.items() if getattr(options, method)
    }
    return ReductionResult(
        df,
        roles,
        options,
        **dict(zip(enabled, run_concurrently(df.sparkSession, *enabled.values()))),
    )
