"""Histogram-based regression forests for large tables, with node splits cached across refits.

The trees follow MLlib: Poisson bootstrap weights on all rows, 32 bins per feature, and splits that minimize squared
error. MLlib aggregates every row for every tree and level of every fit. Here Spark aggregates a node's histograms
once and the best split per feature is cached, so a refit only scans for nodes below a split that has changed.
Only the smaller of two siblings is aggregated; the other is derived from their parent by histogram subtraction.
The weighted rows in the roots do not depend on the target, so one scan computes the root histograms for all targets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, pairwise
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.execution.frames import repartition_deterministically
from tabprep.operators.forest import ForestSettings, select_indexed_features

BINS = 32
# Approximate sample size for computing bin edges, as in MLlib. Splits are still evaluated on all rows.
EDGE_SAMPLE_ROWS = 10_000
ROWS_PER_BLOCK = 1 << 17
# The per-task histogram memory budget for one scan, and the number of nodes aggregated per shuffle key.
HISTOGRAM_BYTES = 32 << 20
NODES_PER_GROUP = 16
# Batch size limits for trees that share a node's rows. Rows are chunked so that their weights fit in the CPU cache.
MIN_TREES_TOGETHER, MAX_TREES_TOGETHER = 24, 128
ROWS_PER_PRODUCT = 1024
# Relative tolerances: gains within TIED of the best are ties; those below NOISE times the root's are rounding error.
TIED, NOISE = 1e-9, 1e-15

# Lookup table mapping each of the 65,536 values of a 16-bit random draw to a Poisson(1) count.
_POISSON = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class Node(NamedTuple):
    """A node identified by its tree and its path from the root. Each step is (feature, last left bin, goes left)."""

    tree: int
    turns: tuple[tuple[int, int, bool], ...] = ()


class Splits(NamedTuple):
    """The best split per feature for one node."""

    gains: np.ndarray
    last_bins: np.ndarray
    left_is_smaller: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray) -> Splits:
        """Find the best splits from a histogram of weight sums and weighted target sums, by feature and bin."""
        n_left, sum_left = left_stats = histogram.cumsum(axis=2)
        n_right, sum_right = left_stats[..., -1:] - left_stats
        mean_diffs = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(
            n_right, 1
        )
        gains = n_left * n_right / np.maximum(n_left + n_right, 1) * mean_diffs**2
        best = np.arange(len(gains)), _argmax_with_tolerance(gains)
        return cls(gains[best], best[1].astype(np.uint8), n_left[best] <= n_right[best])

    def children(self, node: Node, feature: int) -> list[Node]:
        """Return the two child nodes from splitting on ``feature``, smaller child first."""
        last_bin = int(self.last_bins[feature])
        left_is_smaller = bool(self.left_is_smaller[feature])
        return [
            Node(node.tree, (*node.turns, (feature, last_bin, goes_left)))
            for goes_left in (left_is_smaller, not left_is_smaller)
        ]


@dataclass(frozen=True)
class BinnedSet:
    """Training rows packed into binary blocks of random draws, feature bins and targets. Caching is recommended.

    The draws derive from deterministic partitioning by row id, so they do not depend on file layout or the cluster.
    """

    table: DataFrame
    features: tuple[str, ...]
    targets: tuple[str, ...]
    _splits: dict[tuple, dict[Node, Splits]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _roots: dict[tuple, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _roots_lock: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        row_id: str,
        features: Sequence[str],
        targets: Sequence[str],
        n_rows: int,
    ) -> BinnedSet:
        partitioned_df = repartition_deterministically(
            select_indexed_features(df, row_id, features), "id", n_rows
        )
        training_df = partitioned_df.drop("id").withColumn(
            "draw", F.xxhash64(F.monotonically_increasing_id())
        )
        sample = (
            training_df.filter(F.pmod("draw", F.lit(n_rows)) < EDGE_SAMPLE_ROWS)
            .drop("draw")
            .toArrow()
        )
        edges_by_col = {
            name: bin_edges(sample[name].to_numpy()) for name in sample.column_names
        }
        target_cols = [f"x{features.index(target)}" for target in targets]
        medians = {name: np.median(sample[name].to_numpy()) for name in target_cols}

        def flush_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
            block = pa.Table.from_batches(buffer)
            buffer.clear()
            bins = np.array(
                [
                    np.searchsorted(edges, block[name].to_numpy())
                    for name, edges in edges_by_col.items()
                ],
                np.uint8,
            )
            centred_targets = {
                name: block[name].to_numpy() - median
                for name, median in medians.items()
            }
            arrays = {
                "draws": block["draw"].to_numpy(),
                "bins": bins,
                **centred_targets,
            }
            return pa.record_batch(
                {name: [values.tobytes()] for name, values in arrays.items()}
            )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in batches:
                buffer.append(batch)
                if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
                    yield flush_block(buffer)
            if buffer:
                yield flush_block(buffer)

        schema = ", ".join(f"{name} binary" for name in ("draws", "bins", *medians))
        return cls(
            training_df.mapInArrow(pack_partition, schema),
            tuple(features),
            tuple(dict.fromkeys(targets)),
        )

    def importances(
        self,
        target: str,
        candidates: Sequence[str],
        depth: int,
        settings: ForestSettings,
    ) -> dict[str, float]:
        """Fit a forest and return each candidate feature's importance: its mean share of a tree's error reduction.

        Importances sum to 1 unless no tree found a split. Ties between candidates go to the one listed first.
        """
        if not candidates:
            return {}
        split_cache = self._splits.setdefault((target, settings.seed), {})
        candidate_indices = np.array([self.features.index(name) for name in candidates])
        total_gains = np.zeros((settings.trees, len(candidates)))
        sibling_groups, histograms = [
            (None, [Node(tree)]) for tree in range(settings.trees)
        ], {}
        roots = self._root_histograms(target, settings)
        for levels_below in reversed(range(depth)):
            uncached = [
                (histograms.get(parent), nodes)
                for parent, nodes in sibling_groups
                if nodes[0] not in split_cache
            ]
            histograms = {}
            for node, histogram in (
                roots
                if levels_below == depth - 1
                else self._histograms(target, uncached, settings.seed)
            ):
                split_cache[node] = Splits.of(histogram)
                if levels_below:
                    histograms[node] = histogram
            level_nodes, sibling_groups = [
                node for _, nodes in sibling_groups for node in nodes
            ], []
            for node in level_nodes:
                gains = split_cache[node].gains[candidate_indices]
                best = _argmax_with_tolerance(gains)
                if gains[best] > NOISE * split_cache[Node(node.tree)].gains.max():
                    total_gains[node.tree, best] += gains[best]
                    sibling_groups.append(
                        (
                            node,
                            split_cache[node].children(
                                node, int(candidate_indices[best])
                            ),
                        )
                    )
        nonzero_gains = total_gains[total_gains.any(axis=1)]
        scores = (nonzero_gains / nonzero_gains.sum(axis=1, keepdims=True)).sum(
            axis=0
        ) / max(len(nonzero_gains), 1)
        return dict(zip(candidates, scores.tolist()))

    def _root_histograms(
        self, target: str, settings: ForestSettings
    ) -> Iterator[tuple[Node, np.ndarray]]:
        """Yield each root with its histogram. Among concurrent fits, the first computes them for all targets."""
        roots = [Node(tree) for tree in range(settings.trees)]
        cache_key = (settings.trees, settings.seed)
        with self._roots_lock:
            if cache_key not in self._roots:
                self._roots[cache_key] = np.array(
                    list(self._sums(self.targets, roots, settings.seed))
                )
        for root, sums in zip(roots, self._roots[cache_key]):
            yield root, sums[[0, 1 + self.targets.index(target)]]

    def _histograms(
        self,
        target: str,
        sibling_groups: Sequence[tuple[np.ndarray | None, list[Node]]],
        seed: int,
    ) -> Iterator[tuple[Node, np.ndarray]]:
        """Yield each sibling with its histogram, using histogram subtraction when the parent's is available."""
        to_derive = {
            nodes[0]: (nodes[1], parent_hist)
            for parent_hist, nodes in sibling_groups
            if parent_hist is not None
        }
        to_scan = [
            node
            for parent_hist, nodes in sibling_groups
            for node in (nodes if parent_hist is None else nodes[:1])
        ]
        to_scan.sort(key=lambda node: node.turns)
        for node, histogram in zip(to_scan, self._sums([target], to_scan, seed)):
            yield node, histogram
            if node in to_derive:
                sibling, parent_hist = to_derive[node]
                yield sibling, parent_hist - histogram

    def _sums(
        self, targets: Sequence[str], nodes: Sequence[Node], seed: int
    ) -> Iterator[np.ndarray]:
        """Yield each node's weight sums followed by its weighted target sums, batching scans to bound memory."""
        node_bytes = 8 * (1 + len(targets)) * len(self.features) * BINS
        for node_batch in batched(nodes, max(1, HISTOGRAM_BYTES // node_bytes)):
            yield from self._scan(targets, node_batch, seed)

    def _scan(
        self, targets: Sequence[str], nodes: Sequence[Node], seed: int
    ) -> np.ndarray:
        """Compute node histograms over all rows: aggregate per partition, then shuffle by node group and merge."""
        shape = (len(nodes), 1 + len(targets), len(self.features), BINS)
        schema = "start long, sums binary"

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for block in (block for batch in batches for block in zip(*batch.columns)):
                draws, bins = map(
                    np.frombuffer,
                    (blob.as_py() for blob in block[:2]),
                    (np.uint64, np.uint8),
                )
                values = np.array([np.frombuffer(blob.as_py()) for blob in block[2:]])
                _update_histograms(
                    sums, nodes, draws, bins.reshape(shape[2], -1), values, seed
                )
            for start in range(0, len(nodes), NODES_PER_GROUP):
                yield pa.record_batch(
                    {
                        "start": [start],
                        "sums": [sums[start : start + NODES_PER_GROUP].tobytes()],
                    }
                )

        def merge_partials(partials: pa.Table) -> pa.Table:
            sums = sum(np.frombuffer(blob.as_py()) for blob in partials["sums"])
            return pa.table({"start": partials["start"][:1], "sums": [sums.tobytes()]})

        target_cols = [f"x{self.features.index(target)}" for target in targets]
        partials_df = self.table.select("draws", "bins", *target_cols).mapInArrow(
            aggregate_partition, schema
        )
        totals = (
            partials_df.groupBy("start")
            .applyInArrow(merge_partials, schema)
            .toArrow()
            .sort_by("start")
        )
        return np.frombuffer(b"".join(totals["sums"].to_pylist())).reshape(shape)


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges at midpoints between distinct values. A very frequent value occupies only one bin."""
    distinct, counts = np.unique(values, return_counts=True)
    edge_ids = np.arange(min(BINS, len(distinct)) - 1)
    split_indices = np.searchsorted(
        counts.cumsum(), (edge_ids + 1) * len(values) / BINS
    )
    split_indices = (
        np.minimum(
            np.maximum.accumulate(split_indices - edge_ids),
            len(distinct) - 1 - len(edge_ids),
        )
        + edge_ids
    )
    return distinct[split_indices] / 2 + distinct[split_indices + 1] / 2


def bootstrap_weights(draws: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """Return each row's Poisson bootstrap weight for a tree, derived from the row's random 64-bit draw."""
    return _poisson_counts(draws * _multiplier(tree, seed)).astype(float)


def _multiplier(tree: int, seed: int) -> np.ndarray:
    return (
        np.random.SeedSequence([seed % (1 << 64), tree]).generate_state(1, np.uint64)
        | 1
    )


def _poisson_counts(draws: np.ndarray) -> np.ndarray:
    return _POISSON.take((draws >> 48).view(np.int64))


def _update_histograms(
    sums: np.ndarray,
    nodes: Sequence[Node],
    draws: np.ndarray,
    bins: np.ndarray,
    values: np.ndarray,
    seed: int,
) -> None:
    """Add a block's rows to the node histograms in place. Rows are filtered once for all nodes with the same path."""
    indices_by_path = defaultdict(list)
    row_stats = np.vstack([np.ones(len(draws)), values])
    for index, node in enumerate(nodes):
        indices_by_path[node.turns].append(index)
    for path, node_indices in indices_by_path.items():
        in_node = np.ones(len(draws), bool)
        for feature, last_bin, goes_left in path:
            in_node &= (
                bins[feature] <= last_bin if goes_left else bins[feature] > last_bin
            )
        row_indices = np.flatnonzero(in_node)
        node_data = (
            draws[row_indices],
            bins.take(row_indices, axis=1),
            row_stats.take(row_indices, axis=1),
        )
        for batch in (
            batched(node_indices, MAX_TREES_TOGETHER) if len(row_indices) else ()
        ):
            build_fn = (
                _build_histograms_batched
                if len(batch) >= MIN_TREES_TOGETHER
                else _build_histograms_per_tree
            )
            sums[list(batch)] += build_fn(
                [nodes[index].tree for index in batch], *node_data, seed
            )


def _build_histograms_batched(
    trees: Sequence[int],
    draws: np.ndarray,
    bins: np.ndarray,
    row_stats: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Build histograms for many trees over the same rows, in one pass per feature.

    Rows are sorted by bin, and one matrix product aggregates each chunk of rows for all trees.
    """
    multipliers = np.concatenate([_multiplier(tree, seed) for tree in trees])
    chunk_starts = np.arange(0, len(draws), ROWS_PER_PRODUCT)
    weights = np.concatenate(
        [
            _poisson_counts(chunk[:, None] * multipliers)
            for chunk in np.split(draws, chunk_starts[1:])
        ]
    )
    sums = np.zeros((len(bins), BINS, len(row_stats), len(trees)))
    for totals, feature_bins in zip(sums, bins):
        order = feature_bins.argsort(kind="stable")
        sorted_bins = feature_bins.take(order)
        sorted_stats = row_stats.take(order, axis=1)
        starts = np.union1d(
            chunk_starts, np.flatnonzero(sorted_bins[1:] != sorted_bins[:-1]) + 1
        ).tolist()
        for start, end in pairwise([*starts, len(draws)]):
            totals[sorted_bins[start]] += sorted_stats[:, start:end] @ weights.take(
                order[start:end], axis=0
            ).astype(float)
    return sums.transpose(3, 2, 0, 1)


def _build_histograms_per_tree(
    trees: Sequence[int],
    draws: np.ndarray,
    bins: np.ndarray,
    row_stats: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Build histograms for a few trees over the same rows, one tree at a time.

    Pairing features halves the number of passes: the marginals of a joint histogram are the two feature histograms.
    """
    n_pairs = (len(bins) + 1) // 2
    ones = np.ones(BINS)
    joint_bins = (bins[:n_pairs].astype(np.uint16) * BINS + bins[-n_pairs:]).astype(
        np.intp
    )
    sums = np.zeros((len(trees), len(row_stats), len(bins), BINS))
    joint_hists = np.empty((n_pairs, BINS, BINS))
    for tree, histogram in zip(trees, sums):
        for totals, weighted_stats in zip(
            histogram, row_stats * bootstrap_weights(draws, tree, seed)
        ):
            for joint_hist, pair_bins in zip(
                joint_hists.reshape(n_pairs, -1), joint_bins
            ):
                joint_hist[:] = np.bincount(pair_bins, weighted_stats, BINS * BINS)
            totals[:-n_pairs] += joint_hists[: len(bins) - n_pairs] @ ones
            totals[-n_pairs:] += ones @ joint_hists
    return sums


def _argmax_with_tolerance(gains: np.ndarray) -> np.ndarray:
    return (gains >= (1 - TIED) * gains.max(axis=-1, keepdims=True)).argmax(axis=-1)
