"""Read delivered CSV records from files on any storage, or from a table of file contents.

Both sources yield ``file_id``, ``record_no`` (0 for the header), the ``record`` text and its unquoted ``fields``.
Rows with only ``file_id`` set are placeholders, so that reports can also list files that have no records.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tabprep.execution.frames import create_report_df
from tabprep.sources.filesystem import escape_glob, find, is_folder, require_path

RECORD_COLUMNS = ("file_id", "record_no", "record", "fields")
CSV_FILES = "*.[cC][sS][vV]"
RECORDS_PER_CHUNK = 1024

# RFC 4180. Split on LF so that files can mix LF and CRLF endings and quoted line breaks are preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "raw",
}
_CSV_READ_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers prevent backtracking, so stack usage does not grow with field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]*+'
_RECORD_PATTERN = rf"(?:\A\x{{FEFF}})?+({_UNQUOTED_LINE_PATTERN}|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


class HiddenFilesWarning(UserWarning):
    """Some CSV files were skipped because Spark treats names starting with ``_`` or ``.`` as hidden metadata files."""


def split_records(deliveries: DataFrame, repartition: bool = False) -> DataFrame:
    """Split a batch or streaming DataFrame of ``file_id`` and ``content`` into records in a single scan.

    Args:
        repartition: Shuffle the records in chunks before parsing, to parallelize inputs with a few very large files.
    """
    lines_expr = f"array_remove(regexp_extract_all(content, r'{_RECORD_PATTERN}'), '')"
    records = deliveries.selectExpr(
        "file_id", f"posexplode_outer({lines_expr}) AS (record_no, record)"
    )
    if repartition:
        records = records.repartition(
            "file_id", F.expr(f"record_no div {RECORDS_PER_CHUNK}")
        )
    return records.selectExpr(
        "file_id",
        "bigint(record_no)",
        "record",
        _with_pushdown_barrier(_split_fields_sql("record")),
    )


def read_records(spark: SparkSession, path: str, width: int | None = None) -> DataFrame:
    """Read records from a CSV file or a directory of CSV files, using a hash of the file name as ``file_id``.

    Spark's CSV reader streams each file, so files need not fit in memory. It does not expose whether a field was
    quoted, so a trailing carriage return in a record's last field is always treated as part of the line ending.

    Args:
        width: Expected number of fields per record. Defaults to the header width of an arbitrary input file.
            Records with a different field count are still read, but more slowly.
    """
    reader = configure_csv_reader(spark.read, spark, path)
    width = width or max(len(reader.csv(escape_glob(path)).columns), 1)
    csv_df = reader.csv(escape_glob(path), build_text_schema(width))
    files_df = create_report_df(
        spark, ([name] for name in csv_df.inputFiles()), "path string"
    )
    return to_records(csv_df).unionByName(
        files_df.selectExpr(_file_id_sql("path")), allowMissingColumns=True
    )


def configure_csv_reader[Reader: (DataFrameReader, DataStreamReader)](
    reader: Reader, spark: SparkSession, path: str
) -> Reader:
    """Configure a reader for the CSV files at a path, and warn about hidden files that Spark will skip."""
    require_path(spark, path)
    if is_folder(spark, path):
        reader = reader.option("pathGlobFilter", CSV_FILES)
        hidden_files = find(spark, path, f"[_.]{CSV_FILES}")
    else:
        hidden_files = [path] if path.rpartition("/")[2].startswith(("_", ".")) else []
    if hidden_files:
        warnings.warn(
            f"rename these files to have them read: {', '.join(hidden_files)}",
            HiddenFilesWarning,
            stacklevel=3,
        )
    return reader.options(**_CSV_OPTIONS)


def build_text_schema(width: int) -> str:
    """Build a DDL schema of ``width`` string columns, plus ``raw`` for records with a different field count."""
    return ", ".join(
        f"{name} string"
        for name in (*(f"field{position}" for position in range(width)), "raw")
    )


def to_records(csv_df: DataFrame) -> DataFrame:
    """Convert CSV rows read with :func:`build_text_schema` into records, dropping empty lines."""
    *leading_columns, last_column = (
        name for name in csv_df.columns if name.startswith("field")
    )
    cell_exprs = [
        *leading_columns,
        rf"nullif(regexp_replace({last_column}, r'\r\z', ''), '')",
    ]
    raw_expr = r"regexp_replace(raw, r'\A\x{FEFF}?\n*+|\r\z', '')"
    fields_expr = f"IF(raw IS NULL, transform(array({', '.join(cell_exprs)}), cell -> nvl(cell, '')), {_split_fields_sql(raw_expr)})"
    record = F.coalesce(
        F.expr(raw_expr),
        F.to_csv(F.struct(*map(F.expr, cell_exprs)), _CSV_READ_OPTIONS),
    ).alias("record")
    is_blank = f"IF(raw IS NULL, {not leading_columns} AND {last_column} <=> char(13), {raw_expr} = '')"
    flagged_df = csv_df.selectExpr(
        _file_id_sql("_metadata.file_path"), "*", f"explode(array({is_blank})) AS blank"
    )
    record_no = (
        F.arrow_udf(_positions_in_runs, "long")
        .asNondeterministic()("file_id")
        .alias("record_no")
    )
    numbered_df = flagged_df.filter("NOT blank").select("*", record_no)
    return numbered_df.select(
        "file_id", "record_no", record, F.expr(_with_pushdown_barrier(fields_expr))
    )


def _positions_in_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number rows from 0 within each run of equal values. One task reads a file in order, so no shuffle is needed."""
    last_value, offset = None, 0
    for values in (batch.to_numpy() for batch in batches):
        indices = np.arange(len(values))
        is_run_start = np.append(values[0] != last_value, values[1:] != values[:-1])
        positions = indices - np.maximum.accumulate(
            np.where(is_run_start, indices, -offset)
        )
        last_value, offset = values[-1], positions[-1] + 1
        yield pa.array(positions)


def _file_id_sql(path: str) -> str:
    return f"xxhash64(substring_index({path}, '/', -1)) AS file_id"


def _split_fields_sql(record: str) -> str:
    unquote = """IF(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    quote_aware_split = f"transform(regexp_extract_all(concat({record}, ','), r'({_FIELD_PATTERN}),'), field -> {unquote})"
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def _with_pushdown_barrier(fields_expr: str) -> str:
    """Wrap the expression in a single-element explode to block filter pushdown, which would repeat the split."""
    return f"explode(array({fields_expr})) AS fields"
