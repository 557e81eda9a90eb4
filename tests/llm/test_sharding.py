"""Test that shards are balanced and cover non-overlapping metadata ranges, regardless of the input distribution."""

import zlib
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tabprep.llm import queries
from tabprep.llm.sharding import fit_shards
from tests.helpers import assert_same_table
from tests.llm.made_up_texts import (
    assert_only_results_replace_columns,
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


def assert_contiguous_slots(manifest) -> None:
    assert (
        manifest.groupby("shard")
        .slot.agg(lambda slots: sorted(slots) == list(range(len(slots))))
        .all()
    )


def test_shard_manifest_on_sample_dataset(spark, small_dir):
    manifest = queries.shard_manifest(spark, small_dir).toPandas()
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_documents(spark, small_dir).collect()
    }
    assert sorted(manifest.doc_id) == sorted(texts) and set(manifest.shard) == set(
        range(24)
    )
    assert list(manifest["size"]) == [
        len(texts[doc_id]) + 8 for doc_id in manifest.doc_id
    ]
    assert list(manifest.text_crc32) == [
        zlib.crc32(texts[doc_id]) for doc_id in manifest.doc_id
    ]
    sizes = manifest.groupby("shard")["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= manifest["size"].max()
    assert_contiguous_slots(manifest)


def test_shards_meet_target_size_and_do_not_overlap(spark, tmp_path):
    df = spark.range(8000).selectExpr(
        "id AS doc_id",
        "repeat('é', id % 50) AS text",
        "hash(id, 1) % 100000 AS x",
        "hash(id, 2) % 1000 / 1e9 AS y",
    )
    sharding = fit_shards(df, ["x", "y"], target_bytes=70_000)
    manifest = sharding.manifest()
    shards = manifest.join(df, "doc_id").toPandas().groupby("shard")
    assert shards.ngroups == 7 and shards["size"].sum().to_numpy() == pytest.approx(
        8000 * 57 / 7, rel=0.005
    )
    low = shards[["x", "y"]].min().to_numpy()
    high = shards[["x", "y"]].max().to_numpy()
    assert all(
        ((high[a] <= low[b]) | (high[b] <= low[a])).any()
        for a, b in combinations(range(7), 2)
    )
    assert ((high - low) < 0.7 * (high.max(axis=0) - low.min(axis=0))).all()
    written_df = sharding.write(df.repartition(3), str(tmp_path / "shards"))
    assert_same_table(
        written_df.select("doc_id", "shard"), manifest.select("doc_id", "shard")
    )


def test_duplicates_with_identical_metadata_are_sharded_independently_of_partitioning(
    spark,
):
    df = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 3 > 0, 'copy', string(id)) AS text", "'hot' AS source"
    )
    manifest, repartitioned_manifest = (
        fit_shards(input_df, ["source"], n_shards=4).manifest()
        for input_df in (df, df.repartition(5))
    )
    assert_same_table(manifest, repartitioned_manifest)
    sizes = manifest.toPandas().groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.01 * sizes.min()


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_values = F.expr(
        "array(double('nan'), double('inf'), -1.7e308, 1.7e308, NULL)[int(doc_id % 5)]"
    )
    df = with_conflicting_columns(make_edge_case_documents(spark)).withColumn(
        "odd", edge_case_values
    )
    sharding = fit_shards(df, ["lang", "odd", "n_chars"], n_shards=5)
    manifest = sharding.manifest().toPandas()
    assert len(manifest) == df.count() and manifest.shard.between(0, 4).all()
    assert manifest[manifest.doc_id == 0][["size", "text_crc32"]].values.tolist() == [
        [8, 0]
    ]
    assert_contiguous_slots(manifest)
    assert_only_results_replace_columns(sharding.assign(df), ["shard"])
    assert (
        fit_shards(make_documents(spark, []), ["lang", "n_chars"], n_shards=2)
        .manifest()
        .collect()
        == []
    )
