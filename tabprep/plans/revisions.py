"""Upsert new and revised reports to maintain the latest record per key."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.scratch import scratch_scope
from tabprep.functions.sql import quote, quote_all, with_columns
from tabprep.operators.duplicates import get_latest_per_key
from tabprep.roles import Roles
from tabprep.sources.versioned import VersionedTable


@dataclass(frozen=True)
class LatestRecordsTable:
    """A persisted table holding the latest record for each key.

    Reports take precedence over rows from the initial load. They are ranked by latest timestamp (nulls last), then
    by highest id. The precedence columns are stored with each row, so merges are idempotent and order-independent.
    """

    roles: Roles
    store: VersionedTable

    @classmethod
    def open(cls, path: str, history_df: DataFrame, roles: Roles) -> LatestRecordsTable:
        """Open the table. If it is new, initialize it from the history, keeping the highest row id per key."""
        initial_df = history_df.selectExpr(
            *quote_all(roles.data_columns(history_df)),
            "true AS in_history",
            "false AS is_report",
            "CAST(NULL AS timestamp_ntz) AS reported_at",
            f"{quote(roles.row_id)} AS source_id",
        )
        store = VersionedTable(
            history_df.sparkSession, path, initial_df.schema, roles.keys
        )
        if store.is_empty():
            store.upsert(get_latest_per_key(initial_df, roles.keys, ["source_id"]))
        return cls(roles, store)

    def merge(
        self, reports_df: DataFrame, id_column: str, timestamp_column: str
    ) -> None:
        """Upsert the latest report for each key, replacing the entire stored row.

        Only reports for new keys or that supersede the stored row are written. Only the key and metadata columns of
        the stored rows are read.
        """
        changes_df = reports_df.selectExpr(
            *quote_all(self._data_columns),
            "false AS in_history",
            "true AS is_report",
            f"CAST({quote(timestamp_column)} AS timestamp_ntz) AS reported_at",
            f"{quote(id_column)} AS source_id",
        )
        keys = self.roles.keys
        precedence = ["is_report", "reported_at", "source_id"]
        rank_expr = f"struct({', '.join(precedence)})"
        with scratch_scope(reports_df.sparkSession):
            latest = Lookup.build(
                get_latest_per_key(changes_df, keys, precedence), keys
            )
            incoming_keys = replace(
                latest,
                table=latest.table.selectExpr(*quote_all(keys), "true AS _reported"),
            )
            stored_df = self.store.read().selectExpr(
                *quote_all(keys), "in_history AS _in_history", f"{rank_expr} AS _rank"
            )
            matched_rows = Lookup.build(
                join_lookups(stored_df, incoming_keys).filter("_reported"), keys
            )
            upserts_df = join_lookups(latest.table, matched_rows).filter(
                f"_rank IS NULL OR {rank_expr} > _rank"
            )
            self.store.upsert(
                with_columns(upserts_df, {"in_history": "coalesce(_in_history, false)"})
            )

    def read(self) -> DataFrame:
        """Return the latest records, each with its ``action`` (kept, updated or inserted) and ``source_id``."""
        action = "CASE WHEN NOT is_report THEN 'kept' WHEN in_history THEN 'updated' ELSE 'inserted' END AS action"
        return self.store.read().selectExpr(
            *quote_all(self._data_columns), action, "source_id"
        )

    @property
    def _data_columns(self) -> list[str]:
        names = self.store.schema.names
        return names[: names.index("in_history")]
