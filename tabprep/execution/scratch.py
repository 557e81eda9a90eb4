"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A table read by several jobs is written once. Unlike a cache, it survives executor loss, truncates the lineage and
allows column pruning for each reader.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tabprep.functions.sql import sum_terms, alias_expressions, quote
from tabprep.sources.filesystem import resolve_path

FIELD_BYTES = 16
MIN_BYTES_PER_SCAN_TASK = 32 << 20

# A SparkContext local property, so that concurrently submitted actions inherit it.
_SCOPE = "tabprep.scratch.scope"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tabprep-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def make_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique default output path under the checkpoint directory, and log it so results can be found."""
    output_dir = f"{get_checkpoint_dir(spark)}/tabprep/{prefix}-{uuid.uuid4().hex}"
    logging.getLogger("tabprep").warning(
        "no output folder was given; writing to %s", output_dir
    )
    return output_dir


def size_aggregates(df: DataFrame) -> dict[str, str]:
    """Build SQL aggregates for a DataFrame's row count and estimated in-memory size."""
    row_bytes = sum_terms(
        _value_bytes(quote(field.name), field.dataType) for field in df.schema
    )
    return {"n_rows": "count(1)", "n_bytes": f"coalesce(sum({row_bytes}), 0)"}


def _value_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"({FIELD_BYTES}L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        return sum_terms(
            _value_bytes(f"{expr}.{quote(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        array_bytes = f"aggregate({expr}, 0L, (_sum, _item) -> _sum + {_value_bytes('_item', data_type.elementType)})"
        if isinstance(data_type.elementType, NumericType):
            array_bytes = f"8L * array_size({expr})"
        return f"({FIELD_BYTES}L + coalesce({array_bytes}, 0))"
    return f"{FIELD_BYTES}L"


@dataclass(frozen=True)
class StoredTable:
    """An intermediate table materialized by :func:`store`, with size metrics collected during the write."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    _folder: str

    def for_many_scans(self) -> DataFrame:
        """Coalesce the table to a partition count based on its size, leaving cores free for concurrent scans."""
        return self.table.coalesce(2 + self.n_bytes // MIN_BYTES_PER_SCAN_TASK)

    def discard(self) -> None:
        """Delete the table's files now instead of at application exit."""
        filesystem, path = resolve_path(self.table.sparkSession, self._folder)
        filesystem.delete(path, True)


def store(df: DataFrame) -> StoredTable:
    """Materialize a DataFrame in a new scratch directory, deleted on scope exit or, if unscoped, application exit."""
    return _write(df, _make_scratch_path(df.sparkSession))


def store_and_release(df: DataFrame) -> StoredTable:
    """Like :func:`store`, but clean up the job's shuffle files immediately instead of on garbage collection.

    Peak shuffle disk usage for a series of such jobs is that of the largest job rather than the sum of all.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return store(df)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables stored within the block on exit. Use it around jobs that write their result elsewhere."""
    sc = spark.sparkContext
    scope_dir = _make_scratch_path(spark)
    outer_scope = sc.getLocalProperty(_SCOPE)
    sc.setLocalProperty(_SCOPE, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE, outer_scope)
        filesystem, path = resolve_path(spark, scope_dir)
        filesystem.delete(path, True)


def store_job_result(spark: SparkSession, job: Callable[[], DataFrame]) -> StoredTable:
    """Materialize a job's result and delete its intermediate tables."""
    output_dir = _make_scratch_path(spark)
    with scratch_scope(spark):
        return _write(job(), output_dir)


def _make_scratch_path(spark: SparkSession) -> str:
    scope_dir = (
        spark.sparkContext.getLocalProperty(_SCOPE)
        or f"{get_checkpoint_dir(spark)}/tabprep"
    )
    return f"{scope_dir}/scratch-{uuid.uuid4().hex}"


def _write(df: DataFrame, output_dir: str) -> StoredTable:
    spark = df.sparkSession
    observation = Observation()
    df.observe(observation, *alias_expressions(size_aggregates(df))).write.parquet(
        output_dir
    )
    filesystem, path = resolve_path(spark, output_dir)
    filesystem.deleteOnExit(path)
    return StoredTable(
        spark.read.schema(df.schema).parquet(output_dir),
        _folder=output_dir,
        **observation.get,
    )
