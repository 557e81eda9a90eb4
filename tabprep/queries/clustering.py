"""K-means clustering of villages and selection of a representative village per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.execution.scratch import make_output_path
from tabprep.operators import kmeans
from tabprep.operators.points import Points
from tabprep.plans.reduction import ClusterReduction
from tabprep.recaps import OUTCOMES, ROW_ID, VILLAGE_FEATURES, VILLAGE_ROLES, read_table
from tabprep.sources.filesystem import write_json
from tabprep.sources.parquet import write_parquet

N_VILLAGE_CLUSTERS = 10


def _load_village_points(spark: SparkSession, data_dir: str) -> Points:
    return Points.of(
        read_table(spark, data_dir, "village_indicators"), ROW_ID, VILLAGE_FEATURES
    )


def kmeans_assign(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each village to one of ten clusters, and write the centroids and inertia as JSON."""
    points = _load_village_points(spark, data_dir)
    model = kmeans.fit_kmeans(points, [N_VILLAGE_CLUSTERS])[N_VILLAGE_CLUSTERS]
    summary = kmeans.summarize_clustering(model, VILLAGE_FEATURES)
    write_json(
        spark, f"{output or make_output_path(spark, 'clusters')}/clusters.json", summary
    )
    return kmeans.assign_clusters(points, model).withColumnRenamed("id", ROW_ID)


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inertia for k = 5, 10, 15 and 20, for choosing k with the elbow method."""
    return kmeans.elbow_report(
        spark, kmeans.fit_kmeans(_load_village_points(spark, data_dir))
    )


def cluster_representatives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the village nearest each centroid of the best clustering, and write those rows with all columns."""
    df = read_table(spark, data_dir, "village_indicators")
    representatives_df = ClusterReduction.fit(df, VILLAGE_ROLES).rows_of(
        df, with_clusters=True
    )
    written_df = write_parquet(
        representatives_df,
        f"{output or make_output_path(spark, 'clusters')}/representatives",
    )
    return written_df.select(
        "cluster", "centre", "cluster_size", ROW_ID, "distance", "id_kel", *OUTCOMES
    )


def cluster_reduction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each village's cluster assignment and cluster representative for k = 5, 10, 15 and 20.

    The representatives are written with all columns, partitioned by ``k``, alongside the centroids and inertias.
    """
    output = output or make_output_path(spark, "clusters")
    points = _load_village_points(spark, data_dir)
    models = kmeans.fit_kmeans(points)
    summaries = {
        k: kmeans.summarize_clustering(model, VILLAGE_FEATURES)
        for k, model in models.items()
    }
    write_json(spark, f"{output}/clusters_by_size.json", summaries)
    memberships_df = kmeans.compute_memberships(points, models).withColumnRenamed(
        "id", ROW_ID
    )
    lookup_df = F.broadcast(
        memberships_df.filter(f"{ROW_ID} = representative_id").drop("representative_id")
    )
    representatives_df = read_table(spark, data_dir, "village_indicators").join(
        lookup_df, ROW_ID
    )
    write_parquet(
        representatives_df, f"{output}/representatives_by_size", partition_by="k"
    )
    return memberships_df
