"""NumPy work on Arrow batches, for the matrix arithmetic that SQL has no functions for."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

DIRECT_MERGE_PARTITIONS = 64

Summary = TypeVar("Summary")


def aggregate_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    empty: Summary,
) -> Summary:
    """Reduce a table to one summary: batch by batch inside each task, and then up a tree if the tasks are many.

    A summary consists of plain arrays whose size does not depend on the number of rows.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = reduce(
            merge, (summarize(batch) for batch in batches if batch.num_rows), empty
        )
        yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    partials = df.mapInArrow(summarize_partition, "summary binary")
    if partials.rdd.getNumPartitions() <= DIRECT_MERGE_PARTITIONS:
        return reduce(
            merge, (pickle.loads(row.summary) for row in partials.collect()), empty
        )
    return partials.rdd.map(lambda row: pickle.loads(row.summary)).treeAggregate(
        empty, merge, merge, depth=3
    )


def select_doubles(df: DataFrame, values: Iterable[str]) -> DataFrame:
    """Just the given SQL expressions as double columns, ready for :func:`columns_as_matrix`."""
    return df.selectExpr(
        *(f"double({sql}) AS _{position}" for position, sql in enumerate(values))
    )


def columns_as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The double columns of a batch side by side, with NaN for null."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    ).T


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of an array column, one list after the other."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy()


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An array column whose lists are equally long, with one matrix row per list."""
    values = flatten_values(lists)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def as_lists(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.ListArray:
    """An array column from the rows of a matrix, or from flat values cut into the given lengths."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.ravel(values))
