"""Exact counts of all words and all frequent word n-grams in a corpus.

An n-gram can be frequent only if both of its (n-1)-grams are. Each length therefore takes one scan that prunes the
other candidates with a bounded-size Bloom filter. False positives cost time but never change a count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.execution.scratch import store_and_release
from tabprep.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    mix64,
    lengths_to_offsets,
    ranges,
    run_starts,
    sort_hashes,
)
from tabprep.llm.bundles import (
    bundle_schema,
    find_bundle_offsets,
    partition_by_hash,
    compute_group_count,
    assign_groups,
    n_keys,
    pack,
    unpack_values,
)
from tabprep.llm.columns import iter_slices
from tabprep.llm.words import WordSpans

# End-of-text token, also used as the context of the first word.
BOUNDARY_TOKEN = GOLDEN_GAMMA
MAX_FILTER_WORDS = 1 << 22
CODEBOOK_BYTES = 8 << 20
# Tokens a task buffers before flushing partial counts, and bytes of input text per shuffle group.
BUFFERED_TOKENS = 1 << 22
TEXT_BYTES_PER_GROUP = 4 << 20
# Chunk sizes for scanning text and encoding tokens, chosen so that working arrays fit in the CPU cache.
WALKED_BYTES, CODED_TOKENS = 1 << 18, 1 << 15
GRAM_BUNDLE_SCHEMA = bundle_schema("codes", "others", "counts")


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of at most 32 MB, broadcast to every executor. It has no false negatives.

    ``false_share`` is the false positive rate, which rises once the filter reaches its size limit.
    """

    words: Broadcast
    shift: int
    false_share: float

    @classmethod
    def build(cls, bundles_df: DataFrame) -> BloomFilter:
        """Build a filter from the bundles' ``key`` column, with at least 16 bits per key up to the size limit."""
        key_count = bundles_df.agg(F.zeroifnull(F.sum(n_keys()))).first()[0]
        n_words = min(2 << (key_count // 8).bit_length(), MAX_FILTER_WORDS)
        shift = 65 - n_words.bit_length()

        def build_segment(group: pa.Table) -> pa.Table:
            keys = np.sort(unpack_values(group["key"], np.uint64))
            slots = (keys >> shift).view(np.int64)
            bits = (1 << (keys >> bit_offset & 63) for bit_offset in (0, 6, 12))
            starts = run_starts(slots)
            segment = np.zeros(slots[-1] - slots[0] + 1, np.uint64)
            segment[slots[starts] - slots[0]] = np.bitwise_or.reduceat(
                reduce(np.bitwise_or, bits), starts
            )
            return pa.table({"slot": slots[:1], "bits": [segment.tobytes()]})

        groups = bundles_df.select("group", "key").groupBy("group")
        segments = store_and_release(
            groups.applyInArrow(build_segment, "slot long, bits binary")
        )
        words = np.zeros(n_words, np.uint64)
        for slot, bits in zip(*segments.table.toArrow().columns):
            segment = np.frombuffer(bits.as_buffer(), np.uint64)
            words[slot.as_py() :][: len(segment)] |= segment
        segments.discard()
        false_positive_rate = float(
            np.mean((np.bitwise_count(words) / np.float32(64)) ** 3)
        )
        return cls(
            bundles_df.sparkSession.sparkContext.broadcast(words),
            shift,
            false_positive_rate,
        )

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False only for keys that are definitely absent."""
        words = self.words.value[(keys >> self.shift).view(np.int64)]
        return reduce(
            np.bitwise_and,
            (words >> (keys >> bit_offset & 63) for bit_offset in (0, 6, 12)),
            1,
        ).astype(bool)


def build_frequency_filter(
    table: DataFrame, row_bytes: Column, budget_bytes: int
) -> Column:
    """Use a small histogram to build a ``count`` predicate for the most frequent rows that fit in the budget."""
    histogram_df = table.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.min("count"), F.sum(row_bytes)
    )
    min_count = math.inf
    for _, count, n_bytes in sorted(histogram_df.collect(), reverse=True):
        budget_bytes -= n_bytes
        min_count = count if budget_bytes >= 0 else min_count
    return F.col("count") >= min_count


@dataclass(frozen=True)
class Codebook:
    """Dictionary encoding of the most frequent words as four-byte codes, halving the shuffle size of an n-gram."""

    index: Broadcast

    @classmethod
    def build(cls, word_counts_df: DataFrame) -> Codebook:
        """Build a codebook from ``key`` and ``count`` rows, with as many words as :data:`CODEBOOK_BYTES` allows."""
        keys = (
            word_counts_df.filter(
                build_frequency_filter(word_counts_df, F.lit(8), CODEBOOK_BYTES)
            )
            .select("key")
            .toArrow()[0]
            .to_numpy()
        )
        return cls(
            word_counts_df.sparkSession.sparkContext.broadcast(
                HashIndex(np.sort(keys.view(np.uint64)))
            )
        )

    def encode(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> dict[str, pa.BinaryArray]:
        """Encode token lists as packed ``codes``. Out-of-vocabulary tokens get -1 and are stored in ``others``."""
        codes = np.empty(len(tokens), np.int32)
        for start in range(0, len(tokens), CODED_TOKENS):
            codes[start : start + CODED_TOKENS] = self.index.value.find(
                tokens[start : start + CODED_TOKENS]
            )
        oov_indices = np.flatnonzero(codes < 0)
        return {
            "codes": pack(codes, offsets),
            "others": pack(tokens[oov_indices], np.searchsorted(oov_indices, offsets)),
        }

    def bundle(
        self,
        grams: np.ndarray,
        keys: np.ndarray,
        n_groups: int,
        **value_cols: np.ndarray,
    ) -> pa.Table:
        """Pack n-grams and their value columns into :data:`GRAM_BUNDLE_SCHEMA` bundles, partitioned by ``keys``."""
        order, groups, offsets = partition_by_hash(keys, n_groups)
        tokens = self.encode(
            grams.take(order, axis=0).ravel(), offsets * grams.shape[1]
        )
        packed = {
            name: pack(values[order], offsets) for name, values in value_cols.items()
        }
        return pa.table({"group": groups, **tokens, **packed})

    def decode(self, bundles: pa.Table) -> np.ndarray:
        """Decode all bundles into one flat token array."""
        codes = unpack_values(bundles["codes"], np.int32)
        tokens = self.index.value.hashes[codes]
        tokens[codes < 0] = unpack_values(bundles["others"], np.uint64)
        return tokens


@dataclass(frozen=True)
class TokenStream:
    """Hashed tokens for a batch of texts: each text's ASCII-lowercased words between two boundary tokens."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenStream:
        """Tokenize a batch of texts. Null texts are treated as empty."""
        words = WordSpans.split(texts, lower=True)
        offsets = lengths_to_offsets(words.counts() + 2)
        tokens = np.full(offsets[-1], BOUNDARY_TOKEN, np.uint64)
        tokens[ranges(offsets[:-1] + 1, words.counts())] = words.hashes()
        return cls(tokens, offsets)

    def walk(
        self,
        max_length: int,
        visit: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    ) -> None:
        """Call ``visit`` with the length, end positions and keys of the n-grams, shortest first.

        It returns a mask of the n-grams to extend. An n-gram is visited only if both of its (n-1)-grams were kept.
        """
        ends = np.delete(np.arange(len(self.tokens)), self.offsets[:-1])
        keys_by_end = self.tokens.copy()
        for length in range(1, max_length + 1):
            keys = keys_by_end[ends]
            keep_mask = visit(length, ends, keys)
            extendable = np.zeros(len(self.tokens), bool)
            extendable[ends] = keep_mask
            extendable[self.offsets[:-1]] = length == 1
            ends = ends[keep_mask & extendable[ends - 1]]
            keys_by_end[ends] = extend_key(keys_by_end[ends - 1], self.tokens[ends])


def extend_key(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the n-gram keys after appending one token. The key of a unigram is its token hash."""
    return mix64(keys + 1) + tokens


def count_words(texts_df: DataFrame, text_bytes: int) -> DataFrame:
    """Return the ``key`` and ``count`` of every token."""

    def to_count_table(words: np.ndarray, counts: np.ndarray) -> pa.Table:
        return pa.table({"key": keys_of(words).view(np.int64), "count": counts})

    empty_codebook = Codebook(
        texts_df.sparkSession.sparkContext.broadcast(HashIndex(np.empty(0, np.uint64)))
    )
    return _aggregate_grams(
        texts_df, text_bytes, [], empty_codebook, to_count_table, "key long, count long"
    )


def count_grams(
    texts_df: DataFrame,
    text_bytes: int,
    filters: Sequence[BloomFilter],
    min_count: int,
    codebook: Codebook,
    n_groups: int,
) -> DataFrame:
    """Count the n-grams of length ``len(filters) + 1`` that occur at least ``min_count`` times.

    Returns :data:`GRAM_BUNDLE_SCHEMA` bundles grouped by suffix (all tokens but the first).
    """

    def bundle_by_suffix(grams: np.ndarray, counts: np.ndarray) -> pa.Table:
        frequent = grams.compress(counts >= min_count, axis=0)
        return codebook.bundle(
            frequent,
            keys_of(frequent[:, 1:]),
            n_groups,
            counts=counts[counts >= min_count],
        )

    return _aggregate_grams(
        texts_df, text_bytes, filters, codebook, bundle_by_suffix, GRAM_BUNDLE_SCHEMA
    )


def _aggregate_grams(
    texts_df: DataFrame,
    text_bytes: int,
    filters: Sequence[BloomFilter],
    codebook: Codebook,
    build_output: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Count the n-grams that pass the filters and call ``build_output`` once per key range.

    Tasks pre-aggregate their n-grams map-side and shuffle them in bundles by key range. A task emits an n-gram at
    most once per buffer flush, regardless of its frequency.
    """
    length = len(filters) + 1
    n_groups = compute_group_count(text_bytes, TEXT_BYTES_PER_GROUP)

    def extract_candidates(strings: pa.Array) -> np.ndarray:
        stream = TokenStream.of(strings)
        token_columns = []

        def visit(n: int, ends: np.ndarray, keys: np.ndarray) -> np.ndarray:
            if n < length:
                return filters[n - 1].may_contain(keys)
            token_columns.extend(
                stream.tokens[ends - lag] for lag in reversed(range(length))
            )
            return np.zeros(len(ends), bool)

        stream.walk(length, visit)
        return np.stack(token_columns, axis=1)

    def flush_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.concatenate(buffer)
        buffer.clear()
        keys, grams, counts = _sum_gram_counts(grams)
        groups = assign_groups(keys, n_groups)
        offsets = find_bundle_offsets(groups)
        tokens = codebook.encode(grams.ravel(), offsets * length)
        counts = pack(counts.astype(np.int32), offsets)
        return pa.record_batch(
            {"group": groups[offsets[:-1]], **tokens, "counts": counts}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for strings in (
            batch[0][rows]
            for batch in batches
            for rows in iter_slices(batch[0], WALKED_BYTES)
        ):
            buffer.append(extract_candidates(strings))
            if sum(grams.size for grams in buffer) >= BUFFERED_TOKENS:
                yield flush_buffer(buffer)
        if buffer:
            yield flush_buffer(buffer)

    def merge_partial_counts(bundles: pa.Table) -> pa.Table:
        _, grams, counts = _sum_gram_counts(
            codebook.decode(bundles).reshape(-1, length),
            unpack_values(bundles["counts"], np.int32),
        )
        return build_output(grams, counts)

    partial_counts_df = texts_df.mapInArrow(count_partition, GRAM_BUNDLE_SCHEMA)
    return partial_counts_df.groupBy("group").applyInArrow(merge_partial_counts, schema)


def keys_of(grams: np.ndarray) -> np.ndarray:
    """Compute the key of each row of a token matrix."""
    return reduce(extend_key, grams.T)


def subgram_keys(grams: np.ndarray) -> np.ndarray:
    """Return the distinct keys of all shorter n-grams contained in the rows of a token matrix."""
    width = grams.shape[1]
    subgrams = (
        grams[:, start : start + length]
        for length in range(1, width)
        for start in range(width - length + 1)
    )
    keys = np.sort(np.concatenate([np.empty(0, np.uint64), *map(keys_of, subgrams)]))
    return keys[run_starts(keys)]


def _sum_gram_counts(
    grams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate the rows of a token matrix and return the keys, rows and summed counts, sorted by key.

    If ``counts`` is omitted, each row counts once.
    """
    keys, order = sort_hashes(keys_of(grams))
    starts = run_starts(keys)
    sums = (
        np.diff(starts, append=len(keys))
        if counts is None
        else np.add.reduceat(counts[order], starts, dtype=int)
    )
    return keys[starts], grams.take(order[starts], axis=0), sums
