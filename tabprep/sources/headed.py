"""Load CSV files with arbitrary schemas, taking column names from each header and inferring types per file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabprep.execution.lookup import Lookup, join_lookups
from tabprep.execution.scratch import scratch_scope, store
from tabprep.functions.sql import alias_expressions
from tabprep.functions.text import INFERRED_TYPES, null_if_token, type_rank
from tabprep.sources.parquet import write_parquet


@dataclass(frozen=True)
class HeaderLoadResult:
    """Persisted output of :func:`load_by_header`.

    Attributes:
        layouts: Column ``names`` and ``types`` for each file with at least one accepted record.
        accepted: Records with no more fields than their header, as ``fields`` arrays.
        quarantined: Raw text of the rejected records.
    """

    layouts: DataFrame
    accepted: DataFrame
    quarantined: DataFrame

    def cells(self) -> DataFrame:
        """Unpivot all files to one row per record and column, with a separate value column for each type."""
        cells_df = join_lookups(
            self.accepted, Lookup.build(self.layouts, ["file_id"])
        ).selectExpr(
            "file_id",
            "record_no",
            "posexplode(arrays_zip(names, types, fields)) AS (position, cell)",
        )
        text_expr = null_if_token("cell.fields")
        value_exprs = {
            f"{dtype}_value": f"{dtype}(IF(cell.types = '{dtype}', {text_expr}, NULL))"
            for dtype in INFERRED_TYPES[1:]
        }
        metadata_exprs = {
            "column_position": "position + 1",
            "column_name": "cell.names",
            "inferred_type": "cell.types",
        }
        return cells_df.select(
            "file_id",
            "record_no",
            *alias_expressions(metadata_exprs),
            *alias_expressions(value_exprs),
        )

    def table(self, file_id: int) -> DataFrame:
        """Return one file as a DataFrame with its header names and inferred types. All-null columns are strings.

        Raises:
            KeyError: If the file is unknown or has no accepted records.
        """
        file_schema = self.layouts.filter(self.layouts.file_id == file_id).first()
        if file_schema is None:
            raise KeyError(f"no records were loaded from file {file_id}")
        dtypes = (
            "string" if dtype == "empty" else dtype for dtype in file_schema.types
        )
        cast_exprs = (
            f"{dtype}({null_if_token(f'get(fields, {position})')})"
            for position, dtype in enumerate(dtypes)
        )
        return (
            self.accepted.filter(self.accepted.file_id == file_id)
            .selectExpr(*cast_exprs)
            .toDF(*file_schema.names)
        )


def load_by_header(records: DataFrame, output_dir: str) -> HeaderLoadResult:
    """Parse the files once and write the result, overwriting any previous run. Short records are padded with nulls."""
    with scratch_scope(records.sparkSession):
        parsed_df = store(records).table
        headers = Lookup.build(
            parsed_df.filter("record_no = 0").selectExpr("file_id", "fields AS names"),
            ["file_id"],
        )
        widths = Lookup.build(
            headers.table.selectExpr("file_id", "size(names) AS width"), ["file_id"]
        )
        validated_df = join_lookups(
            parsed_df.filter("record_no > 0"), widths
        ).selectExpr("*", "size(fields) <= width AS accepted")
        payload_exprs = {
            "fields": "IF(accepted, fields, NULL)",
            "record": "IF(accepted, NULL, record)",
        }
        validated_df = validated_df.select(
            "file_id", "record_no", *alias_expressions(payload_exprs), "accepted"
        )
        stored_df = write_parquet(
            validated_df, f"{output_dir}/records", partition_by="accepted"
        )
        accepted_df = stored_df.filter("accepted").select(
            "file_id", "record_no", "fields"
        )
        schemas_df = write_parquet(
            _infer_file_schemas(accepted_df, headers), f"{output_dir}/layouts"
        )
    return HeaderLoadResult(
        schemas_df,
        accepted_df,
        stored_df.filter("NOT accepted").select("file_id", "record_no", "record"),
    )


def _infer_file_schemas(accepted_df: DataFrame, headers: Lookup) -> DataFrame:
    type_ranks_df = (
        accepted_df.selectExpr("file_id", "posexplode(fields) AS (position, field)")
        .groupBy("file_id", "position")
        .agg(*alias_expressions({"rank": f"max({type_rank(null_if_token('field'))})"}))
        .groupBy("file_id")
        .agg(
            *alias_expressions(
                {"ranks": "sort_array(collect_list(struct(position, rank))).rank"}
            )
        )
    )
    types_expr = f"zip_with(names, ranks, (name, rank) -> array{INFERRED_TYPES}[coalesce(rank, 0)]) AS types"
    return join_lookups(type_ranks_df, headers).selectExpr(
        "file_id", "names", types_expr
    )
