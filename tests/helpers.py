"""Test helpers for reading tables without Spark and comparing results."""

from __future__ import annotations

import os
import time
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabprep.recaps import TABLES, VILLAGE_FEATURES, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = table_path(str(data_dir), name)
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sorted(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within 1e-9."""
    actual, expected = (
        _sorted(tbl.toArrow() if isinstance(tbl, DataFrame) else tbl)
        for tbl in (actual, expected)
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name}: {len(mismatches)} values differ, such as {mismatches[:3]}"
            )


def column(df: DataFrame, name: str, order: str = "id") -> list:
    return [row[name] for row in df.orderBy(order).collect()]


def numbered(spark, schema: str, *columns: list) -> DataFrame:
    """Create a DataFrame from the given columns, prepending a zero-based ``id`` column."""
    return spark.createDataFrame(
        [(index, *row) for index, row in enumerate(zip(*columns))], f"id long, {schema}"
    )


def from_matrix(spark, matrix: np.ndarray) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame with ``id`` and feature columns ``x0``, ``x1``, ..., along with the feature names."""
    names = [f"x{i}" for i in range(matrix.shape[1])]
    return (
        spark.createDataFrame(
            pa.table({"id": np.arange(len(matrix)), **dict(zip(names, matrix.T))})
        ),
        names,
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def read_csv_output(output_dir: Path) -> pd.DataFrame:
    """Read CSV part files into a single DataFrame, indexed and sorted by ``row_id``."""
    options = {
        "keep_default_na": False,
        "na_values": ["", "NaN"],
        "dtype": {"id_kel": str},
    }
    parts = [
        pd.read_csv(path, index_col="row_id", **options)
        for path in output_dir.glob("*.csv")
    ]
    return pd.concat([part for part in parts if len(part)]).sort_index()


def read_finite_villages(data_dir: str) -> pd.DataFrame:
    """Read the village features sorted by ``row_id``, replacing non-finite values with NaN."""
    features = (
        read_pandas(data_dir, "village_indicators")
        .set_index("row_id")
        .sort_index()[list(VILLAGE_FEATURES)]
    )
    return features.astype(float).replace([np.inf, -np.inf], np.nan)


def z_scores(pdf: pd.DataFrame) -> pd.DataFrame:
    """Compute population z-scores, returning 0 for constant columns."""
    return (pdf - pdf.mean()) / pdf.std(ddof=0).where(pdf.nunique() > 1, np.inf)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.array([((other_points - point) ** 2).sum(axis=1) for point in points])


@contextmanager
def assert_shuffle_files_go(spark, all_but_bytes: int):
    """Assert that shuffle files written in the block are cleaned up within 5s, leaving at most ``all_but_bytes``."""
    local_dirs = [
        Path(path)
        for path in spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    ]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    baseline = get_file_sizes()
    yield
    deadline = time.monotonic() + 5
    while (
        remaining := sum(
            size for path, size in get_file_sizes().items() if path not in baseline
        )
    ) > all_but_bytes:
        assert (
            time.monotonic() < deadline
        ), f"{remaining} bytes of shuffle files are left"
        time.sleep(0.1)
