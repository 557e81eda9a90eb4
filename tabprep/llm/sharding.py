"""Partition rows into size-balanced shards with similar metadata, using a k-d tree split at weighted medians.

The text column is scanned once. The tree is built level by level from a narrow materialized table of sizes and
metadata. Only histograms, whose size depends on the number of shards, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.scratch import store
from tabprep.functions.sql import quote
from tabprep.llm.columns import constant_array, join_lookups_by_keys, unpack_row
from tabprep.llm.numbering import number_rows_within_groups, store_with_serial_ids
from tabprep.operators.encoding import fit_label_codes
from tabprep.roles import numeric_columns
from tabprep.sources.parquet import write_parquet

ROW_OVERHEAD_BYTES = 8
# A row's key in each dimension packs its coordinate, then text checksum bits, then id hash bits.
# The tie-breaker bits allow a split between rows with identical metadata, and even between duplicate texts.
COORDINATE_BITS, TEXT_BITS, ID_BITS = 22, 16, 24
TIE_BITS = TEXT_BITS + ID_BITS
LARGEST_KEY = (1 << COORDINATE_BITS + TIE_BITS) - 1
HISTOGRAM_CELLS = 1 << 14
MIN_BINS = 16


@dataclass(frozen=True)
class ShardKeySpace:
    """Encoding of a row's metadata as one integer key per dimension.

    Attributes:
        facts: Expressions for the row's id, size, checksum and dimension values, keyed by internal column name.
        ranks: Lookups that map the values of non-numeric dimensions to their ranks.
        ranges: The minimum and maximum of each dimension, keyed by the name of its numeric column.
    """

    facts: Mapping[str, Column]
    ranks: Sequence[Lookup]
    ranges: Mapping[str, tuple[float, float]]

    def keys(self) -> Column:
        """Build the key array from the ``facts`` and rank columns, scaling all dimensions to the same range."""
        text_bits = F.shiftleft(F.col("text_crc32") % (1 << TEXT_BITS), ID_BITS)
        tie_breaker = text_bits + F.pmod(F.xxhash64("id"), 1 << ID_BITS)
        keys = []
        for name, (low, high) in self.ranges.items():
            scaled = F.try_divide(F.col(name) / 2 - low / 2, F.lit(high / 2 - low / 2))
            coordinate = F.floor(
                F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
                * ((1 << COORDINATE_BITS) - 1)
            )
            keys.append(F.shiftleft(coordinate, TIE_BITS) + tie_breaker)
        return F.array(*keys)


@dataclass
class KdTree:
    """An array-backed complete binary tree rooted at node 1. A row goes left if its key is at most the cut point.

    Attributes:
        quotas: The number of shards allocated to each leaf.
        dimensions: The split dimension of each internal node.
        cuts: The cut point of each internal node.
    """

    quotas: list[int]
    dimensions: list[int] = field(default_factory=lambda: [0])
    cuts: list[int] = field(default_factory=lambda: [LARGEST_KEY])

    def cell(self, keys: Column) -> Column:
        """Return the index of a row's leaf cell within the deepest level."""
        dimensions = constant_array(self.dimensions)
        cuts = constant_array(self.cuts)

        def descend(node: Column, _: Column) -> Column:
            return 2 * node + (keys[dimensions[node]] > cuts[node]).cast("int")

        levels = F.array_repeat(F.lit(0), len(self.quotas).bit_length() - 1)
        return F.aggregate(levels, F.lit(1), descend) - len(self.quotas)

    def shard(self, keys: Column) -> Column:
        """Return a row's shard id. Only valid once every quota is at most 1."""
        shard_ids, next_shard_id = [], 0
        for quota in self.quotas:
            shard_ids.append(next_shard_id)
            next_shard_id += quota
        return constant_array(shard_ids)[self.cell(keys)].cast("int")

    def split_level(self, df: DataFrame, n_dimensions: int, slack: float) -> None:
        """Split each cell with a quota above 1 along its widest dimension.

        The cut point is the byte-weighted median or, for an odd quota, the quantile that matches the child quotas.
        """
        cells_df = df.select(self.cell(F.col("keys")).alias("cell"), "keys", "size")
        key_cols = [F.col("keys")[dimension] for dimension in range(n_dimensions)]
        stats_df = cells_df.groupBy("cell").agg(
            F.sum("size"),
            F.array(*map(F.min, key_cols)),
            F.array(*map(F.max, key_cols)),
        )
        split_dims, searches = [0] * len(self.quotas), {}
        for cell, n_bytes, lows, highs in stats_df.collect():
            if (quota := self.quotas[cell]) > 1:
                widths = [
                    (high >> TIE_BITS) - (low >> TIE_BITS)
                    for low, high in zip(lows, highs)
                ]
                split_dims[cell] = dimension = widths.index(max(widths))
                searches[cell] = _CutSearchRange(
                    lows[dimension],
                    highs[dimension],
                    n_bytes * (quota - quota // 2) / quota,
                )
        weighted_df = cells_df.select(
            "cell",
            F.col("keys")[constant_array(split_dims)[F.col("cell")]].alias("key"),
            "size",
        )
        self.dimensions += split_dims
        self.cuts += _find_weighted_cuts(weighted_df, searches, len(self.quotas), slack)
        self.quotas = [
            child_quota
            for quota in self.quotas
            for child_quota in (quota - quota // 2, quota // 2)
        ]


@dataclass(frozen=True)
class Sharding:
    """A fitted k-d tree and the narrow table of rows it was fitted on."""

    space: ShardKeySpace
    tree: KdTree
    rows: DataFrame
    row_id: str

    def manifest(self) -> DataFrame:
        """Return each row's id, ``size``, ``text_crc32``, ``shard`` and ``slot`` (consecutive from 0 per shard)."""
        sharded_df = self.rows.withColumn("shard", self.tree.shard(F.col("keys"))).drop(
            "keys"
        )
        numbered_df = number_rows_within_groups(
            sharded_df, "shard", ["id", "text_crc32"]
        ).withColumnRenamed("position", "slot")
        return numbered_df.select(
            F.col("id").alias(self.row_id), "size", "text_crc32", "shard", "slot"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Append ``shard`` to full rows. Rows not seen during fitting are assigned to the nearest cell by metadata."""
        keyed_df = join_lookups_by_keys(
            df, self.space.facts, *self.space.ranks
        ).withColumn("keys", self.space.keys())
        return unpack_row(keyed_df, {"shard": self.tree.shard(F.col("keys"))})

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write full rows as Parquet partitioned by shard. Large shards are written by multiple tasks."""
        return write_parquet(
            self.assign(df).hint("rebalance", "shard"), path, partition_by="shard"
        )


def fit_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 256 << 20,
    n_shards: int | None = None,
    text: str = "text",
    row_id: str = "doc_id",
    tolerance: float = 0.001,
) -> Sharding:
    """Fit a k-d tree whose leaves each hold about ``target_bytes``, or ``1 / n_shards`` of the total if given.

    A row's size is the UTF-8 byte length of its text plus 8; null text is treated as empty. Null, NaN and infinite
    numbers map to the dimension's minimum, and null is its own category. Rows with identical id, text and metadata
    share a shard. Shards can be empty if the input has few or no rows, or if one row exceeds the shard size.

    Args:
        dimensions: Metadata columns. Numeric columns use their value; other types use their rank as strings.
        tolerance: Allowed deviation of a cut point from the exact median, as a fraction of the target shard size.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive target_bytes and n_shards"
        )
    dimension_cols = {
        f"value{position}": _dimension_value(df, name)
        for position, name in enumerate(dimensions)
    }
    text_bytes = F.coalesce(F.col(quote(text)), F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES
    metadata_cols = {
        "id": F.col(quote(row_id)),
        "size": size,
        "text_crc32": F.crc32(text_bytes),
        **dimension_cols,
    }
    stored_metadata = store_with_serial_ids(
        df.select(*(column.alias(name) for name, column in metadata_cols.items()))
    )

    categorical_cols = [
        name
        for name in dimension_cols
        if name not in numeric_columns(stored_metadata.table)
    ]
    rank_lookups = fit_label_codes(
        stored_metadata.table, categorical_cols, suffix="_rank"
    )
    ranked_df = join_lookups(stored_metadata.table, *rank_lookups)
    axes = [
        f"{name}_rank" if name in categorical_cols else name for name in dimension_cols
    ]
    range_exprs = (
        F.array(F.zeroifnull(F.min(axis)), F.zeroifnull(F.max(axis))) for axis in axes
    )
    n_bytes, *ranges = ranked_df.agg(F.zeroifnull(F.sum("size")), *range_exprs).first()
    key_space = ShardKeySpace(
        metadata_cols, rank_lookups, dict(zip(axes, map(tuple, ranges)))
    )
    keyed_df = store(
        ranked_df.select(
            "serial", "id", "size", "text_crc32", key_space.keys().alias("keys")
        )
    ).table
    stored_metadata.discard()

    n_shards = n_shards or max(math.ceil(n_bytes / target_bytes), 1)
    tree = KdTree([n_shards])
    while max(tree.quotas) > 1:
        tree.split_level(
            keyed_df, len(dimensions), slack=tolerance * n_bytes / n_shards
        )
    return Sharding(key_space, tree, keyed_df, row_id)


def _dimension_value(df: DataFrame, name: str) -> Column:
    if name not in numeric_columns(df):
        return F.col(quote(name)).cast("string")
    value = F.col(quote(name)).cast("double")
    return F.when(F.abs(value) < math.inf, value)


@dataclass
class _CutSearchRange:
    """The key range containing a cut point, and the target number of bytes in that range left of the cut."""

    low: int
    high: int
    wanted: float

    def narrow(self, bins: Sequence[Row], slack: float) -> int | None:
        """Narrow the range to the median's bin. Return a cut point if an edge is within ``slack`` or it has one key."""
        for median_bin in bins:
            if median_bin.size >= self.wanted or median_bin is bins[-1]:
                break
            self.wanted -= median_bin.size
        self.low, self.high = median_bin.low, median_bin.high
        if (
            min(self.wanted, median_bin.size - self.wanted) > slack
            and self.low < self.high
        ):
            return None
        return self.low - 1 if 2 * self.wanted < median_bin.size else self.high


def _find_weighted_cuts(
    weighted_df: DataFrame,
    searches: dict[int, _CutSearchRange],
    n_cells: int,
    slack: float,
) -> list[int]:
    """Find all cells' cut points in shared scans, each building byte-weighted histograms of the remaining ranges."""
    cuts = [LARGEST_KEY] * n_cells
    while searches:
        n_bins = max(HISTOGRAM_CELLS // len(searches), MIN_BINS)
        search_ranges = [
            searches.get(cell, _CutSearchRange(1, 0, 0)) for cell in range(n_cells)
        ]
        low = constant_array(search.low for search in search_ranges)[F.col("cell")]
        high = constant_array(search.high for search in search_ranges)[F.col("cell")]
        bin_width = F.call_function("div", high - low, F.lit(n_bins)) + 1
        histogram_df = (
            weighted_df.filter(F.col("key").between(low, high))
            .groupBy(
                "cell",
                F.call_function("div", F.col("key") - low, bin_width).alias("bin"),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("key").alias("low"),
                F.max("key").alias("high"),
            )
        )
        for cell, bins in groupby(
            sorted(histogram_df.collect()), key=lambda row: row.cell
        ):
            if (cut := searches[cell].narrow(list(bins), slack)) is not None:
                cuts[cell] = cut
                del searches[cell]
    return cuts
