"""Shuffle and store many small records as bundles: rows that pack many values into each binary column.

This avoids per-record overhead, and the JVM copies the values without deserializing them. Each bundle belongs to one
``group``, a range of key hashes. Two tables bundled with the same number of groups can be joined by cogrouping.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.llm.arrays import (
    HashIndex,
    binary_array,
    flat_bytes,
    run_starts,
    sort_hashes,
)
from tabprep.llm.columns import iter_slices

BUFFERED_RECORDS = 1 << 19
# Spark reads thousands of stored rows per batch, so each row must stay small.
RECORDS_PER_BUNDLE = 1 << 10
MIN_GROUPS = 8

Records = dict[str, np.ndarray]


def compute_group_count(total_size: int, size_per_group: int) -> int:
    """Return the group count for a target group size. More groups would only split records across more bundles."""
    return MIN_GROUPS + total_size // size_per_group


def assign_groups(keys: np.ndarray, n_groups: int) -> np.ndarray:
    """Map each 64-bit hash to its group id."""
    return ((keys.view(np.uint64) >> 32) * n_groups >> 32).view(np.int64)


def find_bundle_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return bundle offsets such that every column is constant within each bundle."""
    n_records = len(columns[0])
    return np.union1d(
        run_starts(*columns),
        np.append(np.arange(0, n_records, RECORDS_PER_BUNDLE), n_records),
    )


def partition_by_hash(
    keys: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort 64-bit hashes by group, plus the group ids and offsets of the resulting bundles."""
    groups = assign_groups(keys, n_groups).astype(np.min_scalar_type(n_groups))
    order = np.argsort(groups, kind="stable")
    offsets = find_bundle_offsets(groups[order])
    return order, groups[order[offsets[:-1]]].astype(np.int64), offsets


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack values into a binary column, with one row per pair of consecutive offsets."""
    return binary_array(values, offsets * values.itemsize).cast(pa.binary())


def unpack_values(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> np.ndarray:
    """Unpack a column produced by :func:`pack` into a flat array."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate(
        [np.empty(0, np.uint8), *(flat_bytes(chunk)[0] for chunk in chunks if chunk)]
    ).view(dtype)


def repeat_per_key(bundles: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Repeat each value of a scalar column once per ``key`` in its bundle."""
    return np.repeat(
        bundles[name].to_numpy(), pc.binary_length(bundles["key"]).to_numpy() // 8
    )


def n_keys() -> Column:
    """Count the values packed in each bundle's ``key`` column."""
    return F.expr("octet_length(key) div 8")


def bundle(keys: np.ndarray, n_groups: int, records: Records) -> pa.Table:
    """Pack records into bundles, hash-partitioned by ``keys``."""
    order, groups, offsets = partition_by_hash(keys, n_groups)
    return pa.table(
        {
            "group": groups,
            **{name: pack(values[order], offsets) for name, values in records.items()},
        }
    )


def bundle_schema(*names: str) -> str:
    """Return the DDL schema for bundles with the given columns."""
    return ", ".join(["group long", *(f"{name} binary" for name in names)])


def bundle_by_key(df: DataFrame, n_groups: int) -> DataFrame:
    """Pack a DataFrame of non-null numeric values into bundles, hash-partitioned by ``key``.

    ``key`` holds either one hash or several packed hashes. Each hash forms a record with the row's other columns.
    """
    names = df.columns
    is_packed = dict(df.dtypes)["key"] == "binary"

    def iter_records(batch: pa.RecordBatch) -> Iterator[Records]:
        if not is_packed:
            yield {name: batch[name].to_numpy() for name in names}
            return
        for chunk in (batch[rows] for rows in iter_slices(batch["key"])):
            yield {
                name: (
                    unpack_values(chunk[name])
                    if name == "key"
                    else repeat_per_key(chunk, name)
                )
                for name in names
            }

    def flush(buffer: list[Records]) -> list[pa.RecordBatch]:
        records = {
            name: np.concatenate([chunk[name] for chunk in buffer]) for name in names
        }
        buffer.clear()
        return bundle(records["key"], n_groups, records).to_batches()

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for records in (
            records for batch in batches for records in iter_records(batch)
        ):
            buffer.append(records)
            if sum(len(chunk["key"]) for chunk in buffer) >= BUFFERED_RECORDS:
                yield from flush(buffer)
        if buffer:
            yield from flush(buffer)

    return df.mapInArrow(bundle_batches, bundle_schema(*names))


def meet(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two bundled tables and apply ``func`` to each group. Either side may be empty."""
    return (
        left.groupBy("group").cogroup(right.groupBy("group")).applyInArrow(func, schema)
    )


def locate(bundles: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the unpacked ``key`` column, or -1 if not found."""
    sorted_keys, order = sort_hashes(unpack_values(bundles["key"]))
    return np.append(order, -1)[HashIndex(sorted_keys).find(keys)]
