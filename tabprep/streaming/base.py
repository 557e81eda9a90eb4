"""Sources, deduplication and query startup shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabprep.functions.sql import quote_all
from tabprep.sources.filesystem import escape_glob, require_path
from tabprep.sources.records import to_records, configure_csv_reader, build_text_schema

MAX_BYTES_PER_BATCH = 64 << 30

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, or read a single file as a stream."""
    require_path(spark, path)
    return (
        _create_stream_reader(spark, max_bytes_per_batch)
        .schema(schema)
        .parquet(_to_glob_pattern(path))
    )


def read_record_stream(
    spark: SparkSession,
    path: str,
    n_fields: int,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream records from a folder of CSV files. Most records are expected to have ``n_fields`` fields."""
    reader = configure_csv_reader(
        _create_stream_reader(spark, max_bytes_per_batch), spark, path
    )
    return to_records(reader.csv(_to_glob_pattern(path), build_text_schema(n_fields)))


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob, since the file source rejects a single-file path but accepts a glob matching it."""
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def _create_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int
) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, across micro-batches and restarts.

    Streaming deduplication shuffles every row by key, so rows are first deduplicated map-side. This limits skew,
    since a hot key then shuffles only a few of its rows.
    """
    return deduplicate_within_batches(stream_df, keys).dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, without a shuffle. Only the key columns are sent to Python."""

    def is_first_occurrence(key_structs: pa.Array) -> pa.Array:
        row_idx = np.arange(len(key_structs))
        key_table = pa.Table.from_struct_array(key_structs)
        grouped = key_table.append_column("_row", [row_idx]).group_by(
            key_table.column_names, use_threads=False
        )
        return pa.array(
            np.isin(row_idx, grouped.aggregate([("_row", "min")])["_row_min"])
        )

    return df.filter(
        F.arrow_udf(is_first_occurrence, "boolean")(F.struct(*quote_all(keys)))
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. ``read`` returns the current contents of its output table."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, state_partitions: int | None = None, **trigger_options
    ) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``.

        State grows with the stream, so RocksDB is used unless the session already configures a state store.

        Args:
            state_partitions: Overrides ``spark.sql.shuffle.partitions``. Cannot be changed after the first start.
        """
        conf_overrides = {
            key: value
            for key, value in _ROCKSDB_STATE_CONF.items()
            if self.spark.conf.get(key, None) is None
        }
        if state_partitions:
            conf_overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _temporary_spark_conf(self.spark, conf_overrides):
            return self.writer.trigger(**trigger_options).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        return self.read()


def append_job(
    stream_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends a stream to a Parquet table. The sink's metadata log ensures exactly-once output."""
    spark = stream_df.sparkSession
    path = f"{folder}/table"
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        spark, folder, writer, lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration. A streaming query keeps the values it was started with."""
    original_conf = {key: spark.conf.get(key, None) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
