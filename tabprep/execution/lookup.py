"""Many-to-one joins that handle large lookup tables and skewed keys."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.execution.scratch import store
from tabprep.functions.sql import (
    alias_expressions,
    number,
    quote,
    quote_all,
    with_columns,
)
from tabprep.roles import numeric_columns

BROADCAST_BYTES = 48 << 20
MAX_SALTS = 2000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key, and its measured size.

    Attributes:
        table: The join key columns and the columns to add.
        on: Maps each key column to the SQL expression it must equal on the left side. The comparison is null-safe.
        n_bytes: In-memory size, which determines the join strategy.
    """

    table: DataFrame
    on: Mapping[str, str]
    n_bytes: int

    @classmethod
    def build(cls, table: DataFrame, keys: Iterable[str]) -> Lookup:
        """Materialize and measure a lookup table whose join keys have the same names on both sides."""
        stored = store(table)
        return cls(stored.table, {key: quote(key) for key in keys}, stored.n_bytes)

    @classmethod
    def unbounded(cls, table: DataFrame, keys: Iterable[str]) -> Lookup:
        """Create a lookup that grows with the left side of the join. It is never measured or broadcast."""
        return cls(table, {key: quote(key) for key in keys}, sys.maxsize)


def fits_in_memory(n_bytes: int) -> bool:
    """Return whether a table of this size can be broadcast or processed by a single task."""
    return n_bytes <= BROADCAST_BYTES


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join lookups to ``df``, adding their non-key columns.

    A lookup is broadcast if its measured size allows. Otherwise it is shuffled, and keys with more rows than
    half an average shuffle partition are salted, so that no single task receives all rows of a hot key.
    """
    large_lookups = [lookup for lookup in lookups if not fits_in_memory(lookup.n_bytes)]
    n_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    hot_keys = iter(_hot_key_hashes(df, large_lookups, share=0.5 / n_salts))
    for lookup in lookups:
        join_keys = [f"_key{i}" for i in range(len(lookup.on))]
        table = lookup.table.withColumnsRenamed(dict(zip(lookup.on, join_keys)))
        on = dict(zip(join_keys, lookup.on.values()))
        if fits_in_memory(lookup.n_bytes):
            df = _left_join(df, F.broadcast(table), on)
        else:
            df = _salted_join(df, table, on, next(hot_keys), n_salts)
    return df


def _left_join(df: DataFrame, table: DataFrame, on: Mapping[str, str]) -> DataFrame:
    return df.join(
        table,
        F.expr(" AND ".join(f"({expr}) <=> {key}" for key, expr in on.items())),
        "left",
    ).drop(*on)


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    hashes: list[int],
    n_salts: int,
) -> DataFrame:
    """Left-join with salting: spread each hot key's rows across all salts and replicate its lookup row per salt.

    The salt hashes the partition id and the first numeric column, usually an id, so it is stable across task retries.
    """
    hot = ", ".join(map(number, hashes)) or "NULL"
    row_hash = _key_hash(["spark_partition_id()", *quote_all(numeric_columns(df)[:1])])
    left = with_columns(
        df,
        {
            "_salt": f"IF({_key_hash(on.values())} IN ({hot}), int(pmod({row_hash}, {n_salts})), 0)"
        },
    )
    right = with_columns(
        table,
        {
            "_copy": f"explode(sequence(0, IF({_key_hash(on)} IN ({hot}), {n_salts - 1}, 0)))"
        },
    )
    return _left_join(left, right.hint("merge"), {**on, "_copy": "_salt"}).drop("_salt")


def _key_hash(keys: Iterable[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _hot_key_hashes(
    df: DataFrame, lookups: list[Lookup], share: float
) -> list[list[int]]:
    """Return up to ``1 / share`` key hashes per lookup, including every key whose frequency exceeds ``share``."""
    if not lookups:
        return []
    hash_exprs = {
        f"hash{i}": _key_hash(lookup.on.values()) for i, lookup in enumerate(lookups)
    }
    return list(
        df.select(*alias_expressions(hash_exprs))
        .freqItems(list(hash_exprs), share)
        .first()
    )
