"""Helpers for building, partitioning and caching DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabprep.functions.sql import quote

MIN_ROWS_PER_TASK = 4000
MAX_ROWS_PER_TASK = 1_000_000


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of per-column or per-model metrics, converting NaN to null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    rows = list(rows)
    columns = [
        pa.array([row[i] for row in rows], field.type, from_pandas=True)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), spark_schema)


def pad_missing_slots(long_df: DataFrame, n_slots: int) -> DataFrame:
    """Append a null row per ``_slot`` to an unpivoted DataFrame, so that empty slots still appear after grouping."""
    slots = long_df.sparkSession.range(n_slots, numPartitions=1).selectExpr(
        "int(id) AS _slot"
    )
    return long_df.unionByName(slots, allowMissingColumns=True)


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column that holds each one's key in ``dfs``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()),
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[str], n_rows: int, rank_col: str
) -> DataFrame:
    """Return the first ``n_rows`` in ascending order of the SQL expressions, prepending a 1-based rank column.

    Each task keeps only its local top N, which avoids a global sort.
    """
    sort_keys = [f"{expr} AS key{i}" for i, expr in enumerate(order_by)]
    return (
        df.orderBy(*map(F.expr, order_by))
        .limit(n_rows)
        .selectExpr(
            f"sort_array(collect_list(struct({', '.join(sort_keys)}, struct(*) AS cells))) AS head"
        )
        .selectExpr("posexplode(head.cells) AS (position, cells)")
        .selectExpr(f"position + 1 AS {quote(rank_col)}", "cells.*")
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task count for iterative, CPU-bound work: one per core given enough rows, more for large inputs."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, n_rows // MAX_ROWS_PER_TASK)


def repartition_deterministically(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition and sort within partitions by a unique key, independently of the file layout and the cluster.

    Both partition count and partition size grow with the row count, since each task has a fixed overhead.
    """
    n_partitions = max(
        1, math.ceil(math.sqrt(n_rows / MIN_ROWS_PER_TASK)), n_rows // MAX_ROWS_PER_TASK
    )
    return df.repartition(n_partitions, quote(key)).sortWithinPartitions(quote(key))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of an iterative fit. Lost blocks are recomputed from the lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
