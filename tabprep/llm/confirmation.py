"""Exact verification of near-duplicate candidate clusters, with no task or table that grows with the pair count.

A cluster that fits in one block is verified there. Larger clusters are hash-partitioned into blocks twice, which
connects nearly all true duplicates. Only members outside the largest component (``part``) must then be compared with
all others, one pair of blocks (tile) at a time. If there are many, as when unrelated texts share a long passage, the
cluster is first split by prefix filtering on its rarest shingles. None of these steps introduces false negatives.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.scratch import store
from tabprep.llm.arrays import factorize, flat_bytes, list_array, list_sums
from tabprep.llm.columns import Columns, append_arrow_columns, map_groups
from tabprep.llm.components import LINK_SCHEMA, connected_components, spanning_links
from tabprep.llm.minhash import MinHash

BLOCK_SHINGLES = 1 << 18
BLOCK_TEXTS = 128
MAX_TILED_BLOCKS = 16


def unpack_signatures(batch: pa.RecordBatch) -> np.ndarray:
    """Return the packed signatures of a batch as a uint64 matrix with one signature per row."""
    return (
        flat_bytes(batch["signature"])[0].copy().view(np.uint64).reshape(len(batch), -1)
    )


def confirm_links(
    members_df: DataFrame, minhash: MinHash, may_regroup: bool = True
) -> DataFrame:
    """Return links with the same connectivity as a pairwise comparison of full shingle sets within each cluster.

    Args:
        members_df: A materialized table of ``node``, ``cluster``, ``n_shingles``, ``signature`` and ``text``.
    """
    block_counts = Lookup.build(
        members_df.groupBy("cluster").agg(
            _block_count(F.sum(_load())).alias("n_blocks")
        ),
        ["cluster"],
    )
    sized_df = join_lookups(members_df, block_counts)
    block_assignments = (
        F.pmod(F.xxhash64("node", F.lit(seed)), F.col("n_blocks")) * 2 + seed
        for seed in (0, 1)
    )
    block_ids = F.when(F.col("n_blocks") > 1, F.array(*block_assignments)).otherwise(
        F.array(F.lit(0))
    )
    link_dfs = [
        _link_in_blocks(sized_df.withColumn("part", F.col("node")), block_ids, minhash)
    ]
    if block_counts.table.filter("n_blocks > 1").isEmpty():
        return link_dfs[0]

    components_df = sized_df.filter("n_blocks > 1").join(
        connected_components(link_dfs[0]).hint("merge"), "node", "left"
    )
    components_df = store(
        components_df.select(
            *members_df.columns, F.coalesce("component", "node").alias("part")
        )
    ).table
    layouts = _tile_layouts(components_df)
    unresolved_df = join_lookups(components_df, layouts).filter("n_outer > 0")
    max_outer_blocks = layouts.table.agg(F.max("n_outer")).first()[0]
    if may_regroup and max_outer_blocks > MAX_TILED_BLOCKS:
        oversized_df = unresolved_df.filter(F.col("n_outer") > MAX_TILED_BLOCKS).select(
            *members_df.columns
        )
        link_dfs.append(
            confirm_links(
                _regroup_by_rare_shingles(oversized_df, minhash),
                minhash,
                may_regroup=False,
            )
        )
        unresolved_df = unresolved_df.filter(F.col("n_outer") <= MAX_TILED_BLOCKS)
    if max_outer_blocks:
        link_dfs.append(_link_in_blocks(unresolved_df, _tiles(), minhash))
    return reduce(DataFrame.union, link_dfs)


def _load() -> Column:
    """Return the block capacity a member uses, accounting for both the text and shingle limits."""
    return F.least(
        F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_TEXTS)),
        F.lit(BLOCK_SHINGLES),
    )


def _block_count(load: Column) -> Column:
    return F.ceil(load / BLOCK_SHINGLES)


def _tile_layouts(components_df: DataFrame) -> Lookup:
    """Build a lookup of each cluster's largest component and the block counts for members inside and outside it."""
    component_loads_df = components_df.groupBy("cluster", "part").agg(
        F.sum(_load()).alias("load")
    )
    layouts_df = component_loads_df.groupBy("cluster").agg(
        F.max_by("part", "load").alias("largest"),
        _block_count(F.max("load")).alias("n_inner"),
        _block_count(F.sum("load") - F.max("load")).alias("n_outer"),
    )
    return Lookup.build(layouts_df, ["cluster"])


def _tiles() -> Column:
    """Return the IDs of a member's block pairs. Pairs within the largest component need no comparison."""
    is_inner = F.col("part") == F.col("largest")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_inner, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return F.transform(
        paired_blocks,
        lambda other: F.greatest(block_id, other) * n_outer + F.least(block_id, other),
    )


def _link_in_blocks(
    members_df: DataFrame, block_ids: Column, minhash: MinHash
) -> DataFrame:
    """Replicate each member to the given blocks of its cluster and link matching components within each block."""
    min_estimate = minhash.least_estimate()
    threshold_pct = minhash.threshold_percent

    def find_links(batch: pa.RecordBatch) -> Columns:
        signatures = unpack_signatures(batch)
        shingles, offsets = minhash.shingle_sets(batch["text"])
        shingle_sets = np.split(shingles, offsets[1:-1])
        sizes = np.diff(offsets)
        codes, _ = factorize(
            shingles + np.repeat(batch["block"].to_numpy().view(np.uint64), sizes)
        )
        n_shared = list_sums(np.bincount(codes)[codes] > 1, offsets)

        def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            min_overlap = -(
                -threshold_pct * (sizes[left] + sizes[right]) // (100 + threshold_pct)
            )
            is_linked = np.minimum(n_shared[left], n_shared[right]) >= min_overlap
            is_linked &= (
                minhash.estimate(signatures[left], signatures[right]) >= min_estimate
            )
            for pair in np.flatnonzero(is_linked):
                overlap = np.intersect1d(
                    shingle_sets[left[pair]],
                    shingle_sets[right[pair]],
                    assume_unique=True,
                )
                is_linked[pair] = len(overlap) >= min_overlap[pair]
            return is_linked

        return spanning_links(
            batch["block"].to_numpy(), batch["part"].to_numpy(), are_linked
        )

    exploded_df = members_df.select(
        "cluster", "part", "signature", "text", F.explode(block_ids).alias("block")
    )
    return map_groups(
        exploded_df.withColumn("block", F.xxhash64("cluster", "block")).drop("cluster"),
        "block",
        find_links,
        LINK_SCHEMA,
    )


def _regroup_by_rare_shingles(members_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Split clusters by prefix filtering, keeping linked pairs together and dropping members that cannot match.

    With shingles ordered by ascending document frequency, similar sets must share a shingle in a prefix of both,
    and in an even shorter prefix of the smaller set (Xiao et al., "Efficient similarity joins for near duplicate
    detection", 2008). It is therefore enough to join on the shingles in those prefixes.
    """

    def compute_shingles(texts: pa.Array) -> Columns:
        shingles, offsets = minhash.shingle_sets(texts)
        return {"shingles": list_array(shingles.view(np.int64), offsets)}

    threshold_pct = minhash.threshold_percent
    size = F.col("n_shingles")
    node_shingles = append_arrow_columns(
        members_df, [F.col("text")], compute_shingles, "shingles array<long>"
    )
    node_shingles = store(
        node_shingles.select(
            "node", "n_shingles", F.explode("shingles").alias("shingle")
        )
    )
    doc_freq_df = (
        node_shingles.table.groupBy("shingle")
        .agg(F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    shared_df = join_lookups(
        node_shingles.table, Lookup.unbounded(doc_freq_df, ["shingle"])
    ).filter("n_holders > 1")
    reverse_rank = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("n_holders"), "shingle"))
        .cast("long")
    )
    prefixes = store(
        shared_df.withColumn("n_left", reverse_rank).filter(
            100 * F.col("n_left") >= threshold_pct * size
        )
    )
    node_shingles.discard()

    short_prefixes_df = prefixes.table.filter(
        (100 + threshold_pct) * F.col("n_left") >= 2 * threshold_pct * size
    )
    hubs = Lookup.unbounded(
        short_prefixes_df.groupBy("shingle").agg(F.min("node").alias("hub")),
        ["shingle"],
    )
    clusters_df = connected_components(
        join_lookups(prefixes.table, hubs).selectExpr("node AS a", "hub AS b").dropna()
    )
    prefixes.discard()
    return store(
        members_df.drop("cluster").join(
            clusters_df.toDF("node", "cluster").hint("merge"), "node"
        )
    ).table
