"""Consecutive row numbering within groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.scratch import StoredTable, store

HARMLESS_LANE_ROWS = 100_000


def store_with_serial_ids(df: DataFrame) -> StoredTable:
    """Add a ``serial`` id, unique even for duplicate rows, and materialize the table so it is stable across retries."""
    return store(df.withColumn("serial", F.monotonically_increasing_id()))


def number_rows_within_groups(
    df: DataFrame, group: str, order: Sequence[str]
) -> DataFrame:
    """Add ``position``, a zero-based row number within each group, in a pseudorandom order determined by ``order``.

    Each group is split into hash partitions (the ``lane`` column). Each partition is numbered independently and offset
    by the row count of the preceding ones. If duplicate ``order`` values would skew a partition, rows are partitioned
    by ``serial`` instead.

    Args:
        df: Output of :func:`store_with_serial_ids`. It is scanned more than once.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    preceding_window = (
        Window.partitionBy(group)
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for hash_columns in (order, ["serial"]):
        row_hash = F.shiftrightunsigned(F.xxhash64(*hash_columns), 24)
        partitioned = df.withColumn("lane", F.shiftright(row_hash * n_partitions, 40))
        partition_sizes = partitioned.groupBy(group, "lane").agg(
            F.count("*").alias("lane_rows")
        )
        offset_lookup = Lookup.build(
            partition_sizes.withColumn(
                "lane_start", F.sum("lane_rows").over(preceding_window)
            ),
            [group, "lane"],
        )
        max_partition_rows, n_rows = offset_lookup.table.agg(
            F.max("lane_rows"), F.sum("lane_rows")
        ).first()
        if not n_rows or max_partition_rows <= max(
            HARMLESS_LANE_ROWS, 2 * n_rows / n_partitions
        ):
            break
    local_row_number = F.row_number().over(
        Window.partitionBy(group, "lane").orderBy(row_hash, *order, "serial")
    )
    numbered = join_lookups(partitioned, offset_lookup).withColumn(
        "position", F.zeroifnull("lane_start") + local_row_number - 1
    )
    return numbered.drop("lane", "lane_rows", "lane_start")
