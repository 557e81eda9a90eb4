"""Distributed ranking of each column's distinct values.

Rows are first aggregated to value counts, so ties add no ranking cost. Value counts too large for one task are
range-partitioned, and each partition's running sum is offset by the total of the preceding partitions.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.execution.lookup import Lookup, join_lookups, fits_in_memory
from tabprep.execution.parallel import map_concurrently
from tabprep.execution.scratch import size_aggregates, store
from tabprep.functions.sql import (
    unpivot,
    alias_expressions,
    number,
    quote,
    quote_all,
    with_columns,
)


def running_counts(
    df: DataFrame, exprs: Sequence[str], by: Sequence[str] = (), distinct: bool = False
) -> tuple[DataFrame, dict[int, int]]:
    """Return running counts per group, expression (``_slot``) and non-null ``_value``, and each slot's size in bytes.

    ``_ties`` counts the rows with the value, ``_below`` those with a smaller value and ``_total`` the whole group.
    If ``distinct`` is true, each value is counted once.
    """
    group_cols = ["_slot", *by]
    stored_counts = store(
        unpivot(df, exprs, keep=by)
        .filter("_value IS NOT NULL")
        .groupBy(*quote_all(group_cols), "_value")
        .agg(*alias_expressions({"_ties": "max(1L)" if distinct else "count(1)"}))
    )
    slot_bytes = dict(
        stored_counts.table.groupBy("_slot")
        .agg(F.expr(size_aggregates(stored_counts.table)["n_bytes"]))
        .collect()
    )
    if fits_in_memory(stored_counts.n_bytes):
        return (
            _add_running_counts(stored_counts.table, group_cols, "_value"),
            slot_bytes,
        )

    # Range boundaries are sampled, so materialize the result to give both downstream jobs the same partitioning.
    repartitioned_df = stored_counts.table.repartitionByRange(
        *quote_all(group_cols), "_value"
    )
    ranges_df = store(
        with_columns(repartitioned_df, {"_range": "spark_partition_id()"})
    ).table
    stored_counts.discard()
    range_keys = [*group_cols, "_range"]
    range_totals_df = ranges_df.groupBy(*quote_all(range_keys)).agg(
        *alias_expressions({"_ties": "sum(_ties)"})
    )
    offsets_df = _add_running_counts(range_totals_df, group_cols, "_range").selectExpr(
        *quote_all(range_keys), "_below AS _start", "_total AS _all"
    )
    local_counts_df = _add_running_counts(
        join_lookups(ranges_df, Lookup.build(offsets_df, range_keys)),
        range_keys,
        "_value",
    )
    ranked_df = local_counts_df.selectExpr(
        *quote_all(group_cols),
        "_value",
        "_ties",
        "_start + _below AS _below",
        "_all AS _total",
    )
    return ranked_df, slot_bytes


def _add_running_counts(
    counts_df: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    window_prefix = f"PARTITION BY {', '.join(quote_all(partition_cols))} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return counts_df.selectExpr(
        "*",
        f"sum(_ties) OVER ({window_prefix} CURRENT ROW) - _ties AS _below",
        f"sum(_ties) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS _total",
    )


def build_rank_lookups(
    df: DataFrame,
    exprs: Mapping[str, str],
    result_expr: str,
    by: Sequence[str] = (),
    distinct: bool = False,
) -> list[Lookup]:
    """Build a lookup per output name, mapping its expression to ``result_expr`` (SQL over :func:`running_counts`).

    Expressions share one scan per data type, which avoids casts. Each lookup is sized separately, so a
    low-cardinality column's lookup is broadcast even if another is too large.
    """
    dtypes = dict(df.select(*alias_expressions(exprs)).dtypes)

    def build_lookups_for_type(dtype: str) -> dict[str, Lookup]:
        names = [name for name in exprs if dtypes[name] == dtype]
        ranked_df, slot_bytes = running_counts(
            df, [exprs[name] for name in names], by, distinct
        )
        return {
            name: Lookup(
                ranked_df.filter(f"_slot = {slot}").selectExpr(
                    *quote_all(by), "_value", f"{result_expr} AS {quote(name)}"
                ),
                {**{column: quote(column) for column in by}, "_value": exprs[name]},
                slot_bytes.get(slot, 0),
            )
            for slot, name in enumerate(names)
        }

    lookups = ChainMap(
        *map_concurrently(df.sparkSession, build_lookups_for_type, set(dtypes.values()))
    )
    return [lookups[name] for name in exprs]


def grouped_quantiles(
    df: DataFrame,
    exprs: Sequence[str],
    by: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact interpolated quantiles for any number of groups: a row per group and ``_slot``, a column per quantile."""

    def build_value_at_rank_sql(rank_expr: str) -> str:
        return f"max(IF(_below <= {rank_expr}, _value, NULL))"

    quantile_exprs = {}
    for name, p in probabilities.items():
        position = f"{number(p)} * (_total - 1)"
        low = build_value_at_rank_sql(f"floor({position})")
        high = build_value_at_rank_sql(f"ceil({position})")
        quantile_exprs[name] = f"{low} + ({high} - {low}) * max({position} % 1)"
    ranked_df, _ = running_counts(df, exprs, by)
    return ranked_df.groupBy("_slot", *quote_all(by)).agg(
        *alias_expressions(quantile_exprs)
    )
