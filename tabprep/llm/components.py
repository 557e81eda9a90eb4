"""Connected components of a graph represented as an edge list of 64-bit node IDs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.scratch import store
from tabprep.llm.arrays import list_parent_indices, run_starts

LINK_SCHEMA = "a long, b long"
TASK_LINKS = 500_000


def connected_components(links_df: DataFrame, level: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another. The component ID is one of its node IDs.

    Each round contracts every node into the neighbour with the smallest hash, shrinking any graph by a constant
    factor (Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local contractions", 2018). To avoid
    skew, high-degree nodes only go through aggregations and salted joins. Once at most :data:`TASK_LINKS` edges
    remain, the graph is solved in a single task.
    """
    ordered_df = links_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = store(ordered_df.filter("a < b").distinct())
    if edges.n_rows <= TASK_LINKS:
        result = store(
            edges.table.coalesce(1).mapInArrow(
                _compute_local_components, "node long, component long"
            )
        )
    else:
        neighbours_df = edges.table.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        parent_col = F.min_by("other", F.xxhash64("other", F.lit(level)))
        parents = store(neighbours_df.groupBy("node").agg(parent_col.alias("parent")))
        lookups = (
            Lookup.unbounded(
                parents.table.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
            for endpoint in "ab"
        )
        contracted_df = join_lookups(edges.table, *lookups).selectExpr(
            "new_a AS a", "new_b AS b"
        )
        components = Lookup.unbounded(
            connected_components(contracted_df, level + 1).toDF("parent", "component"),
            ["parent"],
        )
        result = store(
            join_lookups(parents.table, components).selectExpr(
                "node", "coalesce(component, parent) AS component"
            )
        )
        parents.discard()
    edges.discard()
    return result.table


def spanning_links(
    groups: np.ndarray,
    nodes: np.ndarray,
    are_linked: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> dict[str, np.ndarray]:
    """Return at most one link per node, preserving the connectivity of all linked row pairs within each group.

    Rows are compared at increasing distances: 1, 2, and so on. Pairs that are already connected are skipped, so a
    group of near duplicates costs about one comparison per row.

    Args:
        groups: The group ID of each row, sorted.
        nodes: The node ID of each row. Rows with the same node ID are treated as connected.
        are_linked: A vectorized predicate on row pairs, passed as two arrays of row indices.
    """
    node_ids, vertices = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(node_ids))
    offsets = np.append(run_starts(groups), len(groups))
    group_ends = offsets[1:][list_parent_indices(offsets)]
    rows = np.arange(len(groups))
    for distance in count(1):
        rows = rows[rows + distance < group_ends[rows]]
        if not len(rows):
            break
        candidates = rows[roots[vertices[rows]] != roots[vertices[rows + distance]]]
        linked = (
            candidates[are_linked(candidates, candidates + distance)]
            if len(candidates)
            else candidates
        )
        roots = _union_find(roots, vertices[linked], vertices[linked + distance])
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return {"a": node_ids[non_roots], "b": node_ids[roots[non_roots]]}


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach higher-numbered roots to lower ones, compress paths, and repeat."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        node_ids, (left, right) = np.unique(np.hstack(edges), return_inverse=True)
        yield pa.record_batch(
            {
                "node": node_ids,
                "component": node_ids[
                    _union_find(np.arange(len(node_ids)), left, right)
                ],
            }
        )
