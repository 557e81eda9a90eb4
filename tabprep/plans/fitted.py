"""Cleaning, feature and reduction models that are fitted once, saved, and applied to new data without refitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabprep import defaults
from tabprep.execution.lookup import Lookup
from tabprep.execution.parallel import run_concurrently, map_concurrently
from tabprep.functions.sql import conform_to_schema
from tabprep.operators.binning import Binning, BinningComparison
from tabprep.operators.groups import GroupComparison
from tabprep.operators.missing import fill_zero
from tabprep.operators.outliers import Fences, cap_outliers
from tabprep.operators.pca import Pca
from tabprep.plans.cleaning import CleaningResult
from tabprep.plans.features import (
    FeatureModel,
    FeatureSpec,
    RiskFeatures,
    StatisticalFeatures,
)
from tabprep.sources.filesystem import read_json, write_json
from tabprep.stats.moments import Moments
from tabprep.stats.spectrum import Spectrum


@dataclass(frozen=True)
class FittedPreparation:
    """The IQR fences from default cleaning and the feature model fitted on the cleaned data."""

    fences: Mapping[str, Fences]
    features: FeatureModel

    @classmethod
    def fit(cls, cleaning: CleaningResult, spec: FeatureSpec) -> FittedPreparation:
        """Fit the feature model on data cleaned with the default options."""
        return cls(
            cleaning.fences, FeatureModel.fit(cleaning.table, cleaning.roles, spec)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Zero-fill and cap the measures, then add the features. Each row is transformed independently."""
        return self.features.transform(
            cap_outliers(fill_zero(df, self.fences), self.fences)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the lookup tables, which grow with the data, as Parquet, then the remaining parameters as JSON."""
        model = self.features

        def write_lookup(index: int) -> None:
            model.lookups[index].table.write.parquet(
                f"{model_dir}/lookup-{index}", mode="overwrite"
            )

        map_concurrently(spark, write_lookup, range(len(model.lookups)))
        params = {
            "fences": {
                column: asdict(fences) for column, fences in self.fences.items()
            },
            "spec": asdict(model.spec),
            "low_variance": model.low_variance,
            "score_moments": {
                column: asdict(moments)
                for column, moments in model.score_moments.items()
            },
            "levels": model.levels,
            "lookups": [
                {
                    "schema": lookup.table.schema.jsonValue(),
                    "on": lookup.on,
                    "n_bytes": lookup.n_bytes,
                }
                for lookup in model.lookups
            ],
        }
        write_json(spark, f"{model_dir}/fitted.json", params)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FittedPreparation:
        """Load a model written by :meth:`save`. The training data is not required."""
        params = read_json(spark, f"{model_dir}/fitted.json")
        lookups = []
        for index, lookup in enumerate(params["lookups"]):
            lookup_df = spark.read.schema(
                StructType.fromJson(lookup["schema"])
            ).parquet(f"{model_dir}/lookup-{index}")
            lookups.append(Lookup(lookup_df, lookup["on"], lookup["n_bytes"]))
        moments = {
            column: Moments(**fields)
            for column, fields in params["score_moments"].items()
        }
        model = FeatureModel(
            _deserialize_spec(params["spec"]),
            params["low_variance"],
            moments,
            params["levels"],
            lookups,
        )
        return cls(
            {column: Fences(**fields) for column, fields in params["fences"].items()},
            model,
        )


@dataclass(frozen=True)
class FittedReduction:
    """The IQR fences from default cleaning, and the scaling, PCA and best binning fitted on the cleaned data."""

    fences: Mapping[str, Fences]
    pca: Pca
    components: int
    binning: Binning

    @classmethod
    def fit(
        cls,
        cleaning: CleaningResult,
        features: Sequence[str],
        variance_pct: int = max(defaults.PCA_VARIANCE_PCTS),
    ) -> FittedReduction:
        """Fit on data cleaned with the default options. Features dropped during cleaning are treated as constants."""
        df = conform_to_schema(cleaning.table, dict.fromkeys(features, "double"))
        pca, binnings = run_concurrently(
            df.sparkSession,
            lambda: Pca.fit(df, features),
            lambda: BinningComparison.fit(df, features),
        )
        return cls(
            cleaning.fences,
            pca,
            pca.components_for(variance_pct),
            binnings.best or Binning("none", 0, {}),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Cap the measures, add the PCA scores and ``reconstruction_error``, and discretize with the fitted bins.

        Each row is transformed independently. Values outside the fitted range fall into the first or last bin.
        """
        capped_df = cap_outliers(fill_zero(df, self.fences), self.fences)
        return self.binning.apply(
            self.pca.project(
                capped_df, self.components, error_as="reconstruction_error"
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all fitted parameters as one JSON document. Its size depends on the features, not the row count."""
        pca = self.pca
        params = {
            "fences": {
                column: asdict(fences) for column, fences in self.fences.items()
            },
            "features": pca.features,
            "n_rows": pca.n_rows,
            "scaling": [pca.mean.tolist(), pca.inverse_std.tolist()],
            "spectrum": [pca.spectrum.values.tolist(), pca.spectrum.vectors.tolist()],
            "components": self.components,
            "binning": [self.binning.strategy, self.binning.n_bins],
            "edges": {
                column: edges.tolist() for column, edges in self.binning.edges.items()
            },
        }
        write_json(spark, path, params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedReduction:
        """Load a model written by :meth:`save`. The training data is not required."""
        params = read_json(spark, path)
        spectrum = Spectrum(*map(np.array, params["spectrum"]))
        return cls(
            {column: Fences(**fields) for column, fields in params["fences"].items()},
            Pca(
                tuple(params["features"]),
                params["n_rows"],
                *map(np.array, params["scaling"]),
                spectrum,
            ),
            params["components"],
            Binning(
                *params["binning"],
                {column: np.array(edges) for column, edges in params["edges"].items()},
            ),
        )


def _deserialize_spec(spec_dict: dict) -> FeatureSpec:
    fields = dict(spec_dict)
    if risk := spec_dict["risk"]:
        fields["risk"] = RiskFeatures(**risk)
    if statistical := spec_dict["statistical"]:
        comparison = GroupComparison(**statistical["comparison"])
        fields["statistical"] = StatisticalFeatures(
            **{**statistical, "comparison": comparison}
        )
    return FeatureSpec(**fields)
