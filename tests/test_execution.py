"""Test job scalability: physical plans, data skew, shared storage and concurrent actions."""

import os
from operator import add
from types import SimpleNamespace

import pytest

from tabprep.execution import lookup, scratch
from tabprep.execution.batches import aggregate_batches
from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.parallel import run_concurrently
from tabprep.operators.sampling import draw, fit_random_samples
from tabprep.queries import cleaning, features, outliers, profiling, sampling
from tabprep.sources.filesystem import find
from tests.helpers import physical_plan


@pytest.mark.usefixtures("nothing_fits_in_memory", "uncoalesced_shuffles")
@pytest.mark.parametrize(
    ("hot_key", "partitions"), [("-1", 1), ("-1", 16), ("NULL", 16), ("-99", 16)]
)
def test_skewed_join_key_is_spread_across_partitions(spark, hot_key, partitions):
    skewed_df = spark.range(0, 24_000, 1, partitions).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    doubled_lookup = Lookup.build(
        spark.range(-1, 24_000).selectExpr("id AS key", "2 * id AS twice"), ["key"]
    )
    joined = (
        join_lookups(skewed_df, doubled_lookup)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        len(joined) == 24_000
        and joined.twice.fillna(0).eq((2 * joined.key).where(joined.key >= -1, 0)).all()
    )
    assert joined.task.value_counts().max() < 24_000 / 4


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    small = Lookup.build(
        spark.range(10).selectExpr("id", "repeat('x', 1000) AS text"), ["id"]
    )
    assert small.n_bytes > 10_000 and "BroadcastHashJoin" in physical_plan(
        join_lookups(spark.range(5), small)
    )
    assert "Broadcast" not in physical_plan(
        join_lookups(spark.range(5), Lookup(small.table, small.on, 1 << 40))
    )


def test_label_encode_broadcasts_small_lookups_and_shuffles_large_ones(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 2000)
    joins = [
        line
        for line in physical_plan(features.label_encode(spark, small_dir)).splitlines()
        if "Join" in line
    ]
    assert any(
        "BroadcastHashJoin" in line and "nama_provinsi" in line for line in joins
    )
    assert any("SortMergeJoin" in line and "keterangan" in line for line in joins)


def test_scratch_tables_are_cleaned_up_after_result_is_written(
    spark, small_dir, tmp_path
):
    def list_scratch_tables():
        return set(find(spark, scratch.get_checkpoint_dir(spark), "tabprep/scratch-*"))

    before = list_scratch_tables()
    features_df = features.build_features(spark, small_dir, str(tmp_path))
    assert list_scratch_tables() == before and features_df.count() > 0
    result = scratch.store_job_result(
        spark, lambda: scratch.store(spark.range(3)).table
    )
    assert len(list_scratch_tables() - before) == 1 and result.table.count() == 3


def test_tree_aggregation_over_many_partitions(spark):
    df = spark.range(0, 50, numPartitions=70)
    assert aggregate_batches(
        df, lambda batch: sum(batch["id"].to_pylist()), add, 0
    ) == sum(range(50))


@pytest.mark.parametrize(
    "job",
    [
        sampling.sample_stratified,
        outliers.remove_outliers,
        features.approx_percentile_rank,
        features.standardize,
    ],
    ids=lambda job: job.__name__,
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "PushedFilters: [IsNotNull(" in physical_plan(
        cleaning.drop_null_rows(spark, small_dir)
    )
    plan = physical_plan(outliers.iqr_outlier_rows(spark, small_dir))
    assert "PushedFilters: [Or(LessThan(aid_budget" in plan
    assert "ReadSchema: struct<row_id:bigint,id_kel:string,aid_budget:double>" in plan


def test_preview_rows_avoids_global_sort(spark, small_dir):
    plan = physical_plan(profiling.preview_rows(spark, small_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "Window" not in plan
        and "rangepartitioning" not in plan
    )


def test_scratch_tables_use_checkpoint_dir_and_can_be_discarded(spark):
    stored = scratch.store(spark.range(3))
    path, *_ = (path.removeprefix("file://") for path in stored.table.inputFiles())
    assert (
        path.startswith(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
        and stored.n_rows == 3
    )
    stored.discard()
    assert not os.path.exists(path)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    assert run_concurrently(
        spark, lambda: context.getLocalProperty("owner"), spark.range(4).count
    ) == ["nightly", 4]
    context.setLocalProperty("owner", None)
