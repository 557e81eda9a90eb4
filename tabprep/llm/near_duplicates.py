"""Near-duplicate document detection with b-bit MinHash, verified against the full shingle sets.

1. One scan computes a signature for every text. Texts with equal shingle sets collapse into one node, so exact
   duplicates add no cost downstream.
2. Nodes in the same LSH bucket are compared by their packed signatures, and possible matches are merged into candidate
   clusters. All nodes of an oversized bucket are merged, since it has too many pairs to compare.
3. A second scan fetches the candidate texts, and :mod:`~tabprep.llm.confirmation` links them by exact similarity.

Only the spanning links of a group are written, never all of its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.execution.batches import as_lists
from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.scratch import store
from tabprep.functions.sql import quote
from tabprep.llm.arrays import list_sums, mix64
from tabprep.llm.columns import (
    Columns,
    append_arrow_columns,
    join_lookups_by_keys,
    map_groups,
    sanitize_utf8,
)
from tabprep.llm.components import LINK_SCHEMA, connected_components, spanning_links
from tabprep.llm.confirmation import confirm_links, unpack_signatures
from tabprep.llm.minhash import MinHash

CROWDED_BUCKET = 1024
# Oversized buckets are detected from a 1-in-n sample of nodes, with n chosen so that a bucket at the size limit
# contributes about this many.
LARGE_BUCKET_REPRESENTATIVES = 64
SET_DIGEST = ("digest_a", "digest_b")
ROW_KEYS = ("id", "text_hash")


@dataclass(frozen=True)
class NearDuplicates:
    """The near-duplicate groups of a table.

    Attributes:
        rows: One row per input row, with ``id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``group``.
            ``group`` is null for a text without words.
    """

    table: DataFrame
    text: str
    row_id: str
    rows: DataFrame

    def components(self) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` flag.

        The minimum ignores null ids. A group with only null ids has a null ``component_id`` and is kept.
        """
        is_canonical = F.col("id").eqNullSafe(F.col("component_id"))
        return self.rows.select(
            F.col("id").alias(self.row_id),
            "n_shingles",
            "component_id",
            is_canonical.alias("kept"),
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the table, keeping one row with the smallest id per group and all rows without words."""
        has_min_id = F.col("id").eqNullSafe(F.col("component_id"))
        key_counts = store(
            self.rows.dropna(subset="group")
            .groupBy(*ROW_KEYS, "group", "component_id")
            .count()
        )
        canonical_hashes = (
            key_counts.table.filter(has_min_id)
            .groupBy("group")
            .agg(F.min("text_hash").alias("chosen"))
        )
        is_canonical = has_min_id & (F.col("text_hash") == F.col("chosen"))
        flagged_keys = join_lookups(
            key_counts.table, Lookup.unbounded(canonical_hashes, ["group"])
        ).withColumn("stays", is_canonical)
        # The lookup holds only the rows to drop and the canonical rows that are duplicated under the same id.
        duplicate_lookup = Lookup.build(
            flagged_keys.filter("NOT stays OR count > 1").select(*ROW_KEYS, "stays"),
            ROW_KEYS,
        )
        key_counts.discard()

        flagged_rows = join_lookups_by_keys(
            self.table, _row_keys(self.row_id, self.text), duplicate_lookup
        )
        deduplicated_rows = flagged_rows.filter("stays IS NULL")
        if not duplicate_lookup.table.filter("stays").isEmpty():
            deduplicated_rows = deduplicated_rows.union(
                flagged_rows.filter("stays").dropDuplicates(ROW_KEYS)
            )
        return deduplicated_rows.select("row.*")


def find_near_duplicates(
    df: DataFrame,
    text: str = "text",
    row_id: str = "doc_id",
    minhash: MinHash = MinHash(),
) -> NearDuplicates:
    """Group rows into connected components of similar texts.

    A text that is null or has no words has an empty shingle set and matches nothing. Ids may be duplicated or null;
    rows are grouped by text only.
    """
    keys = (key.alias(name) for name, key in _row_keys(row_id, text).items())
    texts = df.select(*keys, sanitize_utf8(text).alias("text"))
    signatures = store(_compute_signatures(texts, minhash).drop("text")).table
    distinct_sets = signatures.filter("n_shingles > 0").groupBy(
        *SET_DIGEST, "n_shingles", "signature", "buckets"
    )
    distinct_sets = distinct_sets.agg(
        F.min("id").alias("first_id"), F.min(F.struct(*ROW_KEYS)).alias("example")
    )
    nodes = store(distinct_sets.withColumn("node", F.monotonically_increasing_id()))

    clusters = connected_components(_candidate_links(nodes.table, minhash)).toDF(
        "node", "cluster"
    )
    candidates = nodes.table.select(
        "node", "example.*", "n_shingles", "signature"
    ).join(clusters.hint("merge"), "node")
    candidate_texts = join_lookups(texts, Lookup.build(candidates, ROW_KEYS)).dropna(
        subset="node"
    )
    members = store(candidate_texts.drop(*ROW_KEYS).dropDuplicates(["node"]))
    components = connected_components(confirm_links(members.table, minhash))
    members.discard()

    grouped = nodes.table.select("node", "first_id", *SET_DIGEST).join(
        components.hint("merge"), "node", "left"
    )
    grouped = store(
        grouped.select(
            "first_id", *SET_DIGEST, F.coalesce("component", "node").alias("group")
        )
    ).table
    nodes.discard()
    min_id_lookup = Lookup.unbounded(
        grouped.groupBy("group").agg(F.min("first_id").alias("smallest")), ["group"]
    )
    group_lookup = Lookup.unbounded(
        join_lookups(grouped, min_id_lookup).drop("first_id"), SET_DIGEST
    )
    rows = join_lookups(
        signatures.drop("signature", "buckets"), group_lookup
    ).withColumn("component_id", F.coalesce("smallest", "id"))
    return NearDuplicates(
        df, text, row_id, rows.select(*ROW_KEYS, "n_shingles", "component_id", "group")
    )


def _row_keys(row_id: str, text: str) -> dict[str, Column]:
    """Return the join keys that identify a row across scans, even if its id is null or duplicated."""
    return {"id": F.col(quote(row_id)), "text_hash": F.xxhash64(quote(text))}


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_slice(strings: pa.Array) -> Columns:
        shingles, offsets = minhash.shingle_sets(strings)
        min_hashes = minhash.minima(shingles, offsets)
        return {
            "n_shingles": np.diff(offsets),
            "digest_a": list_sums(shingles, offsets).view(np.int64),
            "digest_b": list_sums(mix64(shingles), offsets).view(np.int64),
            "signature": [
                signature.tobytes() for signature in minhash.pack(min_hashes)
            ],
            "buckets": as_lists(minhash.band_keys(min_hashes)),
        }

    schema = "n_shingles long, digest_a long, digest_b long, signature binary, buckets array<long>"
    return append_arrow_columns(texts, [F.col("text")], hash_slice, schema)


def _candidate_links(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return links connecting all nodes that share an LSH bucket and whose signatures indicate a possible match."""
    min_estimate = minhash.least_estimate()

    def link_candidates(batch: pa.RecordBatch) -> Columns:
        signatures = unpack_signatures(batch)

        def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return minhash.estimate(signatures[left], signatures[right]) >= min_estimate

        links = spanning_links(
            batch["bucket"].to_numpy(), batch["node"].to_numpy(), is_candidate_pair
        )
        hub_links = batch.select(["node", "hub"]).drop_null()
        return {
            "a": np.append(links["a"], hub_links["node"]),
            "b": np.append(links["b"], hub_links["hub"]),
        }

    entries = nodes.select(
        "node", "signature", "digest_a", F.explode("buckets").alias("bucket")
    )
    stride = max(CROWDED_BUCKET // LARGE_BUCKET_REPRESENTATIVES, 1)
    sample_by_bucket = entries.filter(F.pmod("digest_a", stride) == 0).groupBy("bucket")
    bucket_sizes = sample_by_bucket.agg(
        F.min("node").alias("hub"), (F.count("*") * stride).alias("size")
    )
    oversized_buckets = Lookup.build(
        bucket_sizes.filter(F.col("size") > CROWDED_BUCKET).drop("size"), ["bucket"]
    )
    # A node in an oversized bucket is linked only to the bucket's hub node, so it gets its own bucket key.
    bucket = F.when(F.col("hub").isNull(), F.col("bucket")).otherwise(
        F.xxhash64("node")
    )
    return map_groups(
        join_lookups(entries.drop("digest_a"), oversized_buckets).withColumn(
            "bucket", bucket
        ),
        "bucket",
        link_candidates,
        LINK_SCHEMA,
    )
