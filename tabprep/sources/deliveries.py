"""Load delivered CSV files into one typed table, quarantine malformed records, and report per-file quality.

The functions take a batch or streaming DataFrame of records produced by :mod:`tabprep.sources.records`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructType

from tabprep.execution.lookup import join_lookups
from tabprep.functions.sql import any_of, alias_expressions, quote, quote_all, slot_name
from tabprep.functions.text import (
    INFERRED_TYPES,
    is_null_token,
    null_if_token,
    parse_as,
    type_rank,
)
from tabprep.functions.values import count_missing_in_row
from tabprep.operators.duplicates import count_duplicates
from tabprep.roles import Roles
from tabprep.sources.parquet import write_parquet
from tabprep.stats.ranks import build_rank_lookups


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast the fields of each non-header record to the schema by position, and add an ``accepted`` flag.

    A record is accepted if it has one field per column and each field is null or parses as its column's type.
    Only rejected records retain their raw ``record`` text.
    """
    return _judge(records.filter("record_no > 0"), schema)


def _judge(records: DataFrame, schema: StructType) -> DataFrame:
    cast_exprs = {
        field.name: parse_as(f"get(fields, {position})", field.dataType)
        for position, field in enumerate(schema)
    }
    typed_df = records.select("*", *alias_expressions(cast_exprs))
    all_fields_parsed = f"size(filter(fields, text -> {is_null_token('text')})) = {count_missing_in_row(typed_df, cast_exprs)}"
    accepted_expr = f"IF(record_no > 0, size(fields) = {len(schema)} AND {all_fields_parsed}, NULL) AS accepted"
    raw_if_rejected = "IF(accepted, NULL, record) AS record"
    validated_df = typed_df.selectExpr("*", accepted_expr)
    return validated_df.selectExpr(
        "file_id", "record_no", *quote_all(cast_exprs), raw_if_rejected, "accepted"
    )


@dataclass(frozen=True)
class LoadResult:
    """Persisted output of :func:`parse_records`, with accepted and rejected records in separate partitions."""

    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid, typed records with their ``file_id`` and ``record_no``."""
        return self.records.filter("accepted").drop("record", "accepted")

    @property
    def quarantined(self) -> DataFrame:
        """The raw text of the rejected records with their ``file_id`` and ``record_no``."""
        return self.records.filter("NOT accepted").select(
            "file_id", "record_no", "record"
        )

    def numbered(self, row_id: str) -> DataFrame:
        """Return accepted records with a 1-based row ID ordered by file and position, independent of partitioning."""
        (offset_lookup,) = build_rank_lookups(
            self.records, {"_earlier": "file_id"}, "_below"
        )
        columns = quote_all(self.accepted.drop("file_id", "record_no").columns)
        return join_lookups(self.accepted, offset_lookup).selectExpr(
            f"_earlier + record_no AS {quote(row_id)}", *columns
        )


def load_deliveries(records: DataFrame, schema: StructType, path: str) -> LoadResult:
    """Parse the files once and write the accepted and quarantined records, overwriting any previous run."""
    return LoadResult(
        write_parquet(parse_records(records, schema), path, partition_by="accepted")
    )


def delivery_report(records: DataFrame, schema: StructType, roles: Roles) -> DataFrame:
    """Report per-file accepted and rejected counts, plus nulls, duplicates and negative measures in accepted rows."""
    has_negative = any_of(f"{measure} < 0" for measure in quote_all(roles.measures))
    parsed_df = _judge(records, schema)
    totals = {
        "missing": count_missing_in_row(parsed_df, schema.names),
        "negative": f"IF({has_negative}, 1, 0)",
    }
    counts_df = count_duplicates(
        parsed_df, schema.names, roles.keys, by=["file_id", "accepted"], totals=totals
    )

    def sum_accepted(metric: str) -> str:
        return f"sum(IF(accepted, {metric}, 0))"

    agg_exprs = {
        "accepted": sum_accepted("n_rows"),
        "rejected": "sum(IF(NOT accepted, n_rows, 0))",
        "missing_values": sum_accepted("missing"),
        "missing_pct": f"try_divide(100D * {sum_accepted('missing')}, {len(schema)} * {sum_accepted('n_rows')})",
        "duplicate_rows": sum_accepted("duplicate_rows"),
        "duplicate_keys": sum_accepted("duplicate_keys"),
        "has_negative_measure": f"{sum_accepted('negative')} > 0",
    }
    return counts_df.groupBy("file_id").agg(*alias_expressions(agg_exprs))


def infer_schemas(records: DataFrame, schema: StructType) -> DataFrame:
    """Infer the narrowest type for each file and column, and check that it is compatible with the declared type."""
    declared_ranks = [
        (
            1
            if isinstance(field.dataType, IntegralType)
            else 2 if isinstance(field.dataType, FractionalType) else 3
        )
        for field in schema
    ]
    return (
        records.filter(f"record_no > 0 AND cardinality(fields) = {len(schema)}")
        .selectExpr("file_id", "posexplode(fields) AS (_slot, field)")
        .selectExpr("*", f"{null_if_token('field')} AS text")
        .groupBy("file_id", "_slot")
        .agg(
            *alias_expressions(
                {"widest": f"max({type_rank('text')})", "non_null": "count(text)"}
            )
        )
        .select(
            "file_id",
            slot_name(schema.names).alias("column_name"),
            slot_name(INFERRED_TYPES, "widest").alias("inferred_type"),
            "non_null",
            F.expr(
                f"widest <= array({', '.join(map(str, declared_ranks))})[_slot] AS matches_schema"
            ),
        )
    )
