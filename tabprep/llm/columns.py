"""Running batch functions over the columns and groups of a DataFrame."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.scratch import store
from tabprep.functions.sql import quote
from tabprep.llm.arrays import lengths_to_offsets, run_starts

SLICE_BYTES = 2 << 20

Columns = Mapping[str, Any]


def sanitize_utf8(name: str) -> Column:
    """A text column in which bytes that are not UTF-8 have become U+FFFD."""
    return F.make_valid_utf8(F.col(quote(name)).cast("string"))


def passthrough_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The quoted columns of a table that results with the given names do not replace."""
    replaced = {name.lower() for name in names}
    return [quote(name) for name in df.columns if name.lower() not in replaced]


def join_lookups_by_keys(
    df: DataFrame, keys: Mapping[str, Column], *lookups: Lookup
) -> DataFrame:
    """Attach lookups by computed keys. The table's columns come back in the struct ``row``, where none can clash."""
    keyed = df.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
    return join_lookups(keyed, *lookups)


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """The fields of the struct ``row`` as columns, followed by results that replace fields of the same name."""
    kept = (f"row.{name}" for name in passthrough_columns(df.select("row.*"), results))
    # In a single projection, a field could be taken for the working column of the same name.
    computed = df.select(
        "row",
        F.struct(*(result.alias(name) for name, result in results.items())).alias(
            "results"
        ),
    )
    return computed.select(*kept, "results.*")


def constant_array(values: Iterable[int]) -> Column:
    """An ``array<bigint>`` literal, which costs one call to the JVM however long it is."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<bigint>"
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even inside a loop over an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def iter_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column of texts or lists into runs of whole rows with about ``size`` bytes or elements."""
    measure = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    firsts = run_starts(
        lengths_to_offsets(measure(column).fill_null(0).to_numpy())[:-1] // size
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(column)])


def append_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Columns],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns that ``compute`` derives from Arrow arrays of the inputs, with no shuffle.

    Only the inputs leave the JVM. They are handed over in :func:`slices` of the first one, which bounds memory.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def over_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for rows in iter_slices(arrays[0], slice_size):
                yield pa.record_batch(
                    compute(*(array[rows] for array in arrays)), arrow_schema
                ).to_struct_array()

    results = F.arrow_udf(over_slices, fields)(*inputs)
    # Unpacking by a generator keeps a later filter from being pushed down into a second call of the function.
    return df.select(*passthrough_columns(df, fields.names), F.inline(F.array(results)))


def map_groups(
    df: DataFrame, key: str, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Shuffle by an integer key and hand ``compute`` batches of whole groups, sorted by that key.

    Unlike ``applyInArrow`` this costs nothing per group. The caller must have bounded the size of a group. A retried
    task may batch its groups differently, so the result is stored: no later stage can mix the rows of two attempts.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def over_whole_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in _split_batches(batches):
            last_group = run_starts(batch[key].to_numpy())[-1]
            if last_group:
                yield pa.record_batch(
                    compute(pa.concat_batches([*unfinished, batch[:last_group]])),
                    arrow_schema,
                )
                unfinished = []
            unfinished.append(batch[last_group:])
        if unfinished:
            yield pa.record_batch(compute(pa.concat_batches(unfinished)), arrow_schema)

    return store(
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(over_whole_groups, schema)
    ).table


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_rows = len(batch) * SLICE_BYTES // max(batch.nbytes, 1) + 1
        yield from (
            batch[first : first + n_rows] for first in range(0, len(batch), n_rows)
        )
