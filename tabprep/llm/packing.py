"""Length-bucketed batching, with bucket boundaries that minimize padding and a per-batch token budget."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import quote
from tabprep.llm.columns import constant_array, passthrough_columns, unpack_row
from tabprep.llm.numbering import number_rows_within_groups, store_with_serial_ids


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` padded lengths that minimize total padding for a histogram of sequence lengths.

    Uses dynamic programming with the convex hull trick. ``cost[j]`` is the minimum padded size of the j shortest
    lengths. Adding a bucket gives the minimum over i of ``cost[i] + length[j] * (cum_counts[j] - cum_counts[i])``.
    These are lines in ``length[j]`` with decreasing slopes, so their lower envelope yields all minima in linear time,
    using exact integer arithmetic.
    """
    lengths = sorted(histogram)
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    cost = [0, *(length * count for length, count in zip(lengths, cum_counts[1:]))]
    backpointers = [[0] * len(cost)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        cost, splits = _add_bucket(lengths, cum_counts, cost)
        backpointers.append(splits)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    lengths: list[int], cum_counts: list[int], cost: list[int]
) -> tuple[list[int], list[int]]:
    def evaluate_line(i: int, length: int) -> int:
        return cost[i] - length * cum_counts[i]

    def is_dominated(a: int, b: int, c: int) -> bool:
        return (cost[c] - cost[a]) * (cum_counts[b] - cum_counts[a]) <= (
            cost[b] - cost[a]
        ) * (cum_counts[c] - cum_counts[a])

    envelope, new_cost, splits = deque(), [0], [0]
    for index, length in enumerate(lengths):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], index):
            envelope.pop()
        envelope.append(index)
        while len(envelope) > 1 and evaluate_line(envelope[1], length) <= evaluate_line(
            envelope[0], length
        ):
            envelope.popleft()
        new_cost.append(
            evaluate_line(envelope[0], length) + length * cum_counts[index + 1]
        )
        splits.append(envelope[0])
    return new_cost, splits


def pack(
    df: DataFrame,
    row_id: str = "doc_id",
    length: str = "n_tokens",
    tokens: str | None = None,
    max_length: int = 4096,
    n_buckets: int = 32,
    batch_tokens: int = 65536,
) -> DataFrame:
    """Return one row per training sequence, with its bucket and batch assignment.

    A document longer than ``max_length`` is split into several sequences, so no tokens are lost and the length
    histogram has at most ``max_length`` entries. A document with a null, zero or negative length becomes one empty
    sequence. Within a bucket, every batch but the last is full, and rows are ordered pseudorandomly by id,
    independent of the input partitioning.

    Input columns are repeated for each sequence of a document, so select only those that are needed. Adds
    ``part`` (zero-based), ``token_start``, ``length``, ``bucket``, ``padded_length``, ``batch_id`` (consecutive
    from 0) and ``batch_row``.

    Args:
        tokens: Array column of token ids to slice into the sequences, for use with :func:`collate`.
        batch_tokens: Maximum tokens per batch, including padding.
    """
    if not 1 <= max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "n_buckets must be positive, and max_length between 1 and batch_tokens"
        )
    sequences = store_with_serial_ids(
        _split_sequences(df, row_id, length, tokens, max_length)
    ).table
    histogram = dict(
        sequences.groupBy(F.greatest("length", F.lit(1))).count().collect()
    )
    boundaries = optimal_boundaries(histogram, n_buckets)
    batch_sizes = [batch_tokens // boundary for boundary in boundaries]
    bucket_sizes = [
        sum(
            count for seq_length, count in histogram.items() if low < seq_length <= high
        )
        for low, high in zip([0, *boundaries], boundaries)
    ]
    batch_offsets = accumulate(
        (-(-n // batch_size) for n, batch_size in zip(bucket_sizes, batch_sizes)),
        initial=0,
    )

    bucket = F.size(
        F.filter(
            constant_array(boundaries), lambda boundary: boundary < F.col("length")
        )
    )
    numbered = number_rows_within_groups(
        sequences.withColumn("bucket", bucket), "bucket", ["id", "part"]
    )
    batch_size, batch_offset, padded_length = (
        constant_array(v)[F.col("bucket")]
        for v in (batch_sizes, batch_offsets, boundaries)
    )
    output_columns = {
        **({tokens: F.col("tokens")} if tokens else {}),
        **{name: F.col(name) for name in ("part", "token_start", "length", "bucket")},
        "padded_length": padded_length,
        "batch_id": batch_offset
        + F.call_function("div", F.col("position"), batch_size),
        "batch_row": F.col("position") % batch_size,
    }
    return unpack_row(numbered, output_columns)


def collate(packed: DataFrame, tokens: str, pad_id: int) -> DataFrame:
    """Aggregate the output of :func:`pack` into one row per batch, with padded ``input_ids`` and unpadded ``lengths``.

    The token budget bounds the amount of data collected for each batch.
    """
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("padded_length") - F.col("length")).cast("int")
    )
    sequence = F.struct(
        "batch_row",
        "length",
        F.coalesce(F.concat(quote(tokens), padding), padding).alias("ids"),
    )
    batches = packed.groupBy("batch_id", "padded_length").agg(
        F.sort_array(F.collect_list(sequence)).alias("rows")
    )
    return batches.selectExpr(
        "batch_id", "padded_length", "rows.ids AS input_ids", "rows.length AS lengths"
    )


def _split_sequences(
    df: DataFrame, row_id: str, length: str, tokens: str | None, max_length: int
) -> DataFrame:
    total_tokens = F.greatest(F.col(quote(length)).cast("long"), F.lit(0))
    start_offsets = F.sequence(
        F.lit(0), F.greatest(total_tokens - 1, F.lit(0)), F.lit(max_length)
    )
    exploded = df.select(
        F.struct(*passthrough_columns(df, [tokens] if tokens else [])).alias("row"),
        F.col(quote(row_id)).alias("id"),
        total_tokens.alias("total"),
        *([F.col(quote(tokens)).alias("tokens")] if tokens else []),
        F.posexplode(start_offsets).alias("part", "token_start"),
    )
    sequence_columns = {
        "length": F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    }
    if tokens:
        sequence_columns["tokens"] = F.slice(
            "tokens", F.col("token_start").cast("int") + 1, max_length
        )
    return exploded.withColumns(sequence_columns).drop("total")
