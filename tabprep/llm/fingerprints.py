"""Document fingerprints: bottom-k sketches of word shingles, using only built-in Spark functions.

The k smallest hashes are a uniform sample of the distinct shingles that is consistent across texts. Sketches can
therefore be merged, and compared to estimate overlap (Broder, "On the resemblance and containment of documents",
1997). A sketch is a sorted ``array<bigint>``. With fewer than k entries it holds the complete set, and its estimates
are exact. Null texts and sketches are treated as empty throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.sql import quote, quote_all
from tabprep.llm.columns import bind

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LARGEST_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """A family of bottom-k sketches. Only sketches with the same ``k`` and ``shingle_words`` are comparable.

    Attributes:
        k: Maximum number of hashes per sketch. The estimation error is about ``1 / sqrt(k)`` or less.
        shingle_words: Words per shingle. A shorter text yields one shingle, and a text without words yields none.
        part_shingles: Shingles per chunk. Longer texts are sketched in overlapping chunks and merged incrementally.
            This bounds the size of each sort and does not affect the result.
    """

    k: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1 or self.part_shingles < 1:
            raise ValueError(
                "k must be at least 2, and shingle_words and part_shingles at least 1"
            )

    def sketch(self, text: Column) -> Column:
        """Compute the case-sensitive sketch of a text, ignoring the type and amount of whitespace."""
        return bind(
            F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), ""),
            self._sketch_words,
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return F.slice(
            F.sort_array(
                F.array_union(_sketch_or_empty(left), _sketch_or_empty(right))
            ),
            1,
            self.k,
        )

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge sketches by grouping key, for example across all parts of a book or all texts from a source.

        Each group's hashes are bucketed, and only the k smallest per bucket reach the final merge, so groups can be
        arbitrarily large. Null keys form their own group.
        """
        n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hashes_df = df.select(
            F.struct(*quote_all(keys)).alias("key"),
            F.explode_outer(quote(sketch_col)).alias("hash"),
        )
        per_bucket_df = self._smallest(
            hashes_df.distinct().withColumn("lane", F.pmod("hash", n_buckets)),
            "key",
            "lane",
        )
        bottom_k_df = self._smallest(per_bucket_df, "key")
        merged_df = bottom_k_df.groupBy("key").agg(
            F.sort_array(F.collect_list("hash")).alias("hashes")
        )
        return merged_df.select("key.*", F.col("hashes").alias(sketch_col))

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""
        range_fraction = (self._horizon(sketch).cast("double") + 2.0**63) / 2.0**64
        size = F.size(_sketch_or_empty(sketch))
        return F.when(size < self.k, size.cast("double")).otherwise(
            F.try_divide(F.lit(self.k - 1), range_fraction)
        )

    def resemblance(self, left_sketch: Column, right_sketch: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""

        def compute_jaccard(left: Column, right: Column) -> Column:
            similarity = F.try_divide(
                F.size(F.array_intersect(left, right)),
                F.size(F.array_union(left, right)),
            )
            return F.coalesce(similarity, F.lit(1.0))

        return self._on_common_range(left_sketch, right_sketch, compute_jaccard)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

        Returns 1 for an empty query, and null if the reference is so much larger that no query hash falls within
        the range its sketch covers.
        """

        def compute_containment(left: Column, right: Column) -> Column:
            return F.try_divide(F.size(F.array_intersect(left, right)), F.size(left))

        return F.when(F.size(_sketch_or_empty(query)) == 0, 1.0).otherwise(
            self._on_common_range(query, reference, compute_containment)
        )

    def _sketch_words(self, words: Column) -> Column:
        n_shingles = F.greatest(F.size(words) - (self.shingle_words - 1), F.lit(1))

        def merge_chunk(sketch: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + (self.part_shingles - 1), n_shingles)
            )
            hashes = F.transform(
                starts,
                lambda start: F.xxhash64(F.slice(words, start, self.shingle_words)),
            )
            return self.merge(sketch, hashes)

        chunk_starts = F.sequence(F.lit(1), n_shingles, F.lit(self.part_shingles))
        return _sketch_or_empty(
            F.when(
                F.size(words) > 0,
                F.aggregate(chunk_starts, _empty_sketch(), merge_chunk),
            )
        )

    def _smallest(self, hashes_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_last("hash"))
        )
        return (
            hashes_df.withColumn("rank", rank)
            .filter(F.col("rank") <= self.k)
            .drop("rank")
        )

    def _horizon(self, sketch: Column) -> Column:
        """Return the hash threshold up to which a sketch contains every shingle of its text."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(LARGEST_HASH))

    def _on_common_range(
        self, left: Column, right: Column, metric: Callable[[Column, Column], Column]
    ) -> Column:
        def apply_metric(threshold: Column) -> Column:
            truncated = (
                F.filter(_sketch_or_empty(sketch), lambda value: value <= threshold)
                for sketch in (left, right)
            )
            return bind(F.array(*truncated), lambda pair: metric(pair[0], pair[1]))

        return bind(F.least(self._horizon(left), self._horizon(right)), apply_metric)


def fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output: str = "sketch",
    family: BottomK = BottomK(),
) -> DataFrame:
    """Add a column with the sketch of each text, in one scan without a shuffle."""
    return df.withColumn(output, family.sketch(F.col(quote(text_col))))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(
                _sketch_or_empty(sketch), lambda value: F.lpad(F.hex(value), 16, "0")
            ),
            "",
        )
    )


def _empty_sketch() -> Column:
    return F.array().cast("array<bigint>")


def _sketch_or_empty(sketch: Column) -> Column:
    return F.coalesce(sketch, _empty_sketch())
