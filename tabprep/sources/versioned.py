"""A keyed, append-only Parquet table (merge-on-read) whose upsert cost is proportional to the changed rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.scratch import size_aggregates
from tabprep.functions.sql import alias_expressions, quote, quote_all
from tabprep.operators.duplicates import get_latest_per_key
from tabprep.sources.filesystem import find, read_json, write_json

# Compact when the number of deltas, or their total size relative to the snapshot, exceeds these limits.
MAX_CHANGES = 64
MAX_CHANGED_SHARE = 0.5


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored as numbered version folders under ``path``: a snapshot followed by deltas.

    A version is visible only after its commit marker is written, so readers never see an interrupted write. Versions
    are never deleted, since readers may still be using an older one. Keys are compared with null-safe equality.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the current rows. The snapshot is not shuffled as long as the deltas are small enough to broadcast."""
        version_sizes = self._current()
        snapshot_df = self._scan(list(version_sizes)[:1])
        delta_versions = list(version_sizes)[1:]
        if not delta_versions:
            return snapshot_df
        deltas_df = self._scan(delta_versions).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        latest_df = get_latest_per_key(deltas_df, self.keys, ["_file"]).drop("_file")
        join_keys = {key: quote(key) for key in self.keys}
        n_bytes = sum(version_sizes[version] for version in delta_versions)
        changed_keys = Lookup(
            latest_df.selectExpr(*quote_all(self.keys), "true AS _changed"),
            join_keys,
            n_bytes,
        )
        return (
            join_lookups(snapshot_df, changed_keys)
            .filter("_changed IS NULL")
            .drop("_changed")
            .unionByName(latest_df)
        )

    def is_empty(self) -> bool:
        return not self._current()

    def upsert(self, updates_df: DataFrame) -> None:
        """Update or insert rows by key. ``updates_df`` must contain at most one row per key."""
        self._write(updates_df, is_snapshot=self.is_empty())
        snapshot_bytes, *delta_bytes = self._current().values()
        if (
            len(delta_bytes) > MAX_CHANGES
            or sum(delta_bytes) > MAX_CHANGED_SHARE * snapshot_bytes
        ):
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a snapshot, which supersedes all earlier versions."""
        self._write(self.read(), is_snapshot=True)

    def superseded_folders(self) -> list[str]:
        """Return the version folders no longer in use, which a retention job can delete between writes."""
        active_versions = self._current()
        return [
            f"{self.path}/{version}"
            for version in self._versions()
            if version not in active_versions
        ]

    def _write(self, df: DataFrame, is_snapshot: bool) -> None:
        """Write and commit a new version, sorted by key so that filters on the first key skip most of each file."""
        version_path = (
            f"{self.path}/{max(map(int, self._versions()), default=0) + 1:08d}"
        )
        size_observation = Observation()
        sorted_df = df.select(*quote_all(self.schema.names)).sortWithinPartitions(
            *quote_all(self.keys)
        )
        sorted_df.observe(
            size_observation, *alias_expressions(size_aggregates(sorted_df))
        ).write.parquet(version_path)
        write_json(
            self.spark,
            f"{version_path}/_finished.json",
            {"is_snapshot": is_snapshot, **size_observation.get},
        )

    def _scan(self, versions: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{version}" for version in versions)
        )

    def _versions(self) -> list[str]:
        return [
            path.rpartition("/")[2] for path in find(self.spark, self.path, "[0-9]*")
        ]

    def _current(self) -> dict[str, int]:
        """Return byte sizes by version for the latest committed snapshot, then its non-empty committed deltas."""
        delta_sizes = {}
        for version in reversed(self._versions()):
            with suppress(FileNotFoundError, json.JSONDecodeError):
                commit_marker = read_json(
                    self.spark, f"{self.path}/{version}/_finished.json"
                )
                if commit_marker["is_snapshot"]:
                    return {version: commit_marker["n_bytes"], **delta_sizes}
                if commit_marker["n_rows"]:
                    delta_sizes = {version: commit_marker["n_bytes"], **delta_sizes}
        return {}
