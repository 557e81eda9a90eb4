"""Exact quantiles without a global sort, and cheaper approximate quantiles.

Spark's ``percentile`` collects every distinct value of a column in one task. Instead, each scan here builds a
bounded-size histogram and finds the bucket containing each target rank; the next scan subdivides only those
buckets. Small counts are resolved in the first scan, and a trillion distinct values in about three.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabprep.execution.frames import create_report_df
from tabprep.functions.sql import unpivot, alias_expressions, number

QUARTILES = (0.25, 0.5, 0.75)
SUB_BUCKETS = 1 << 16
SKETCH_ACCURACY = 4000

# Signed logarithmic buckets, each under 1% wide. Fewer than 400,000 of them cover all doubles.
_LOG_BUCKET_SQL = (
    "coalesce(int(signum(_value)) * (floor(ln(abs(double(_value))) * 128) + 100000), 0)"
)


@dataclass
class RankedValues:
    """A column's non-null count and its values at selected 0-based ranks."""

    count: int = 0
    at: dict[int, float] = field(default_factory=dict)


def order_statistics(
    df: DataFrame, values: Mapping[str, str], rank_exprs: Sequence[str]
) -> dict[str, RankedValues]:
    """Find each expression's exact values at the given ranks.

    Args:
        values: SQL expressions keyed by name, either all finite doubles or all bigints. Nulls are ignored.
        rank_exprs: SQL expressions for the 0-based ranks, in terms of the non-null count ``n``.
    """
    results = [RankedValues() for _ in values]
    if not values:
        return {}
    bucketed_df = (
        unpivot(df, values.values())
        .filter("_value IS NOT NULL")
        .selectExpr("*", f"{_LOG_BUCKET_SQL} AS bucket")
    )
    value_type = bucketed_df.schema["_value"].dataType.simpleString()
    candidates_df = bucketed_df.selectExpr(
        "*", "0L AS sub_bucket", "0L AS skipped", "bigint(NULL) AS known_n"
    )
    while True:
        search_ranges = []
        for bucket in _collect_rank_buckets(candidates_df, rank_exprs):
            values_by_rank = {
                rank: _value_at_rank(bucket, rank) for rank in bucket.ranks
            }
            results[bucket.slot].count = bucket.n
            results[bucket.slot].at.update(values_by_rank)
            if None in values_by_rank.values():
                search_ranges.append(
                    (
                        bucket.slot,
                        bucket.bucket,
                        bucket.low,
                        bucket.high,
                        bucket.below,
                        bucket.n,
                    )
                )
        if not search_ranges:
            return dict(zip(values, results))
        schema = f"_slot int, bucket long, low {value_type}, high {value_type}, skipped long, known_n long"
        search_ranges_df = F.broadcast(
            create_report_df(df.sparkSession, search_ranges, schema)
        )
        candidates_df = (
            bucketed_df.join(search_ranges_df, ["_slot", "bucket"])
            .filter("_value BETWEEN low AND high")
            .selectExpr(
                "*",
                f"floor((_value - low) / (high - low) * {SUB_BUCKETS}) AS sub_bucket",
            )
        )


def _collect_rank_buckets(
    bucketed_df: DataFrame, rank_exprs: Sequence[str]
) -> list[Row]:
    """Count the values per bucket and collect only the buckets that contain a target rank.

    ``skipped`` is the number of values below a row's search range, and ``known_n`` is the column's count once known.
    """
    window_prefix = (
        "PARTITION BY _slot, skipped ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        bucketed_df.groupBy("_slot", "skipped", "bucket", "sub_bucket")
        .agg(
            *alias_expressions(
                {
                    "size": "count(1)",
                    "low": "min(_value)",
                    "high": "max(_value)",
                    "known_n": "max(known_n)",
                }
            )
        )
        .selectExpr(
            "_slot AS slot",
            "bucket",
            "size",
            "low",
            "high",
            f"skipped + sum(size) OVER ({window_prefix} CURRENT ROW) - size AS below",
            f"coalesce(known_n, sum(size) OVER ({window_prefix} UNBOUNDED FOLLOWING)) AS n",
        )
        .selectExpr(
            "*",
            f"filter(array({', '.join(rank_exprs)}), r -> r >= below AND r < below + size) AS ranks",
        )
        .filter("cardinality(ranks) > 0")
        .collect()
    )


def _value_at_rank(bucket: Row, rank: int) -> float | None:
    """Return the value at ``rank`` if the bucket's minimum or maximum determines it, otherwise ``None``."""
    if rank == bucket.below or bucket.low == bucket.high:
        return bucket.low
    return bucket.high if rank == bucket.below + bucket.size - 1 else None


def exact_quantiles(
    df: DataFrame, values: Mapping[str, str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute quantiles by linear interpolation at position ``p * (n - 1)``. Empty or all-null columns are omitted.

    Positions use integer arithmetic, so a quantile that falls on a data point returns exactly that value.
    """
    fractions = [Fraction(p).limit_denominator(100_000) for p in probabilities]
    rank_exprs = [
        f"((n - 1) * {p.numerator} + {rounding_offset}) div {p.denominator}"
        for p in fractions
        for rounding_offset in (0, p.denominator - 1)
    ]
    return {
        name: [_interpolate(ranked, p) for p in fractions]
        for name, ranked in order_statistics(df, values, rank_exprs).items()
        if ranked.count
    }


def _interpolate(ranked: RankedValues, probability: Fraction) -> float:
    rank, weight = divmod(probability * (ranked.count - 1), 1)
    if not weight:
        return float(ranked.at[rank])
    return float(
        Fraction(ranked.at[rank]) * (1 - weight)
        + Fraction(ranked.at[rank + 1]) * weight
    )


def approximate_quantiles(
    df: DataFrame, values: Mapping[str, str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Estimate quantiles in one scan, with rank error up to about ``n / SKETCH_ACCURACY``. Min and max are exact."""
    if not values:
        return {}
    probabilities_sql = ", ".join(number(float(p)) for p in probabilities)
    agg_exprs = {
        "low": "min(_value)",
        "high": "max(_value)",
        "sketched": f"approx_percentile(_value, array({probabilities_sql}), {SKETCH_ACCURACY})",
    }
    rows = (
        unpivot(df, values.values())
        .filter("_value IS NOT NULL")
        .groupBy("_slot")
        .agg(*alias_expressions(agg_exprs))
        .collect()
    )
    names = list(values)
    return {
        names[slot]: [
            {0: minimum, 1: maximum}.get(p, estimate)
            for p, estimate in zip(probabilities, estimates)
        ]
        for slot, minimum, maximum, estimates in sorted(rows)
    }
