"""Profile a table's shape, missing values and column distributions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep import defaults
from tabprep.execution.frames import rank_top_n, create_report_df, pad_missing_slots
from tabprep.execution.parallel import run_concurrently
from tabprep.execution.scratch import store
from tabprep.functions.sql import (
    sum_terms,
    unpivot,
    alias_expressions,
    quote,
    quote_all,
    slot_name,
)
from tabprep.functions.values import finite_values, count_missing_in_row, present
from tabprep.roles import Roles, numeric_columns, text_columns
from tabprep.stats.distinct import MODE_SQL
from tabprep.stats.moments import column_moments
from tabprep.stats.quantiles import QUARTILES, exact_quantiles

BYTES_PER_NUMBER = 8


def percent(part: float, total: float) -> float | None:
    """Return ``part`` as a percentage of ``total``, or ``None`` if ``total`` is zero."""
    return 100 * part / total if total else None


def missing_rating(n_missing: int, n_cells: int) -> str:
    """Return ``high`` if over 10% of the cells are missing, ``manageable`` if any are, otherwise ``complete``."""
    if not n_missing:
        return "complete"
    return "high" if n_missing / n_cells > defaults.HIGH_MISSING_SHARE else "manageable"


@dataclass(frozen=True)
class MissingCounts:
    """A table's row count and the number of null or NaN values in each column."""

    n_rows: int
    by_column: dict[str, int]

    @property
    def cells(self) -> int:
        return self.n_rows * len(self.by_column)

    @property
    def total(self) -> int:
        return sum(self.by_column.values())

    @property
    def completeness(self) -> float | None:
        """The percentage of non-missing cells."""
        return percent(self.cells - self.total, self.cells)

    def share(self, column: str) -> float:
        """Return the fraction of missing values in a column, from 0 to 1."""
        return self.by_column[column] / max(self.n_rows, 1)

    @property
    def empty_columns(self) -> list[str]:
        """Columns in which every value is missing, or an empty list if the table has no rows."""
        return [
            column
            for column, n_missing in self.by_column.items()
            if 0 < n_missing == self.n_rows
        ]


def count_missing(df: DataFrame, columns: Sequence[str]) -> MissingCounts:
    """Count the rows and each column's missing values in one scan."""
    count_exprs = [f"count({present(df, column)})" for column in columns]
    n_rows, *non_missing_counts = df.selectExpr("count(1)", *count_exprs).first()
    return MissingCounts(
        n_rows,
        {column: n_rows - count for column, count in zip(columns, non_missing_counts)},
    )


def missing_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report missing values per column, ranked by descending missing count and then by name."""
    counts = count_missing(df, columns)
    ranked = sorted(counts.by_column.items(), key=lambda item: (-item[1], item[0]))
    rows = [
        (
            column,
            n_missing,
            percent(n_missing, counts.n_rows),
            percent(counts.n_rows - n_missing, counts.n_rows),
            rank,
        )
        for rank, (column, n_missing) in enumerate(ranked, 1)
    ]
    schema = "column_name string, missing_count long, missing_pct double, completion_pct double, missing_rank int"
    return create_report_df(df.sparkSession, rows, schema)


def missing_per_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a histogram of the number of missing values per row."""
    histogram = sorted(
        df.groupBy(F.expr(count_missing_in_row(df, columns))).count().collect()
    )
    total_rows = sum(n_rows for _, n_rows in histogram)
    rows = [
        (n_missing, n_rows, percent(n_rows, total_rows))
        for n_missing, n_rows in histogram
    ]
    return create_report_df(
        df.sparkSession, rows, "null_count int, n_rows long, row_pct double"
    )


def table_profile(df: DataFrame, roles: Roles) -> DataFrame:
    """Return a single row with the table's shape, completeness, size and any absent key or measure columns."""
    columns = roles.data_columns(df)
    numeric_cols = [column for column in numeric_columns(df) if column in columns]
    text_bytes_expr = sum_terms(
        f"coalesce(bigint(octet_length({column})), 0)"
        for column in quote_all(text_columns(df))
    )
    n_rows, n_missing, n_complete_rows, n_text_bytes = (
        df.selectExpr(
            f"{count_missing_in_row(df, columns)} AS missing",
            f"{text_bytes_expr} AS bytes",
        )
        .selectExpr(
            "count(1)",
            "coalesce(sum(missing), 0)",
            "count_if(missing = 0)",
            "coalesce(sum(bytes), 0)",
        )
        .first()
    )
    n_cells = n_rows * len(columns)
    metrics = {
        "n_rows long": n_rows,
        "n_columns int": len(columns),
        "numeric_columns int": len(numeric_cols),
        "n_cells long": n_cells,
        "missing_cells long": n_missing,
        "completeness double": percent(n_cells - n_missing, n_cells),
        "missing_rating string": missing_rating(n_missing, n_cells),
        "complete_rows long": n_complete_rows,
        "complete_pct double": percent(n_complete_rows, n_rows),
        "data_bytes long": n_text_bytes + BYTES_PER_NUMBER * len(numeric_cols) * n_rows,
        "absent_roles string": ",".join(roles.absent(df)),
    }
    return create_report_df(
        df.sparkSession, [list(metrics.values())], ", ".join(metrics)
    )


def column_catalogue(df: DataFrame, roles: Roles) -> DataFrame:
    """Report each data column's position, data type, role, non-missing count and size in one scan."""
    columns = roles.data_columns(df)
    dtypes = dict(df.dtypes)
    numeric_cols = numeric_columns(df)

    def build_stats_expr(name: str) -> str:
        size_expr = (
            f"{BYTES_PER_NUMBER} * count(1)"
            if name in numeric_cols
            else f"sum(octet_length(string({quote(name)})))"
        )
        return f"array(count({present(df, name)}), coalesce({size_expr}, 0))"

    rows = [
        (name, position, dtypes[name], roles.role_of(name), *stats)
        for position, (name, stats) in enumerate(
            zip(columns, df.selectExpr(*map(build_stats_expr, columns)).first()), 1
        )
    ]
    schema = "column_name string, column_position int, data_type string, role string, n_values long, data_bytes long"
    return create_report_df(df.sparkSession, rows, schema)


def preview(
    df: DataFrame, roles: Roles, n_rows: int = 15, mask_width: int = 15
) -> DataFrame:
    """Return the first rows by row id, with a row number and a 0/1 ``null_mask`` for the leading data columns."""
    mask_cols = roles.data_columns(df)[:mask_width]
    mask_args = ", ".join(
        f"IF({present(df, column)} IS NULL, '1', '0')" for column in mask_cols
    )
    return rank_top_n(df, [quote(roles.row_id)], n_rows, "row_no").selectExpr(
        "*", f"concat({mask_args}) AS null_mask"
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    value_exprs = finite_values(df, columns)
    moments, quartiles = run_concurrently(
        df.sparkSession,
        lambda: column_moments(df, value_exprs),
        lambda: exact_quantiles(df, value_exprs, QUARTILES),
    )
    rows = [
        (
            column,
            stats.count,
            stats.mean,
            stats.sample_std,
            stats.minimum,
            *quartiles.get(column, [None] * 3),
            stats.maximum,
        )
        for column, stats in moments.items()
    ]
    schema = (
        "column_name string, n_values long, mean_value double, std_value double, "
        "min_value double, q1 double, median_value double, q3 double, max_value double"
    )
    return create_report_df(df.sparkSession, rows, schema)


def categorical_summary(df: DataFrame, row_id: str, max_values: int = 10) -> DataFrame:
    """Report the distinct count, null count, mode and first ``max_values`` distinct values of each text column."""
    columns = text_columns(df)
    counts_df = store(
        unpivot(df, quote_all(columns), keep=[row_id])
        .groupBy("_slot", "_value")
        .agg(
            *alias_expressions(
                {"count": "count(1)", "first_row": f"min({quote(row_id)})"}
            )
        )
    ).table
    agg_exprs = {
        "distinct_count": "count(_value)",
        "null_count": "sum(IF(_value IS NULL, coalesce(count, 0), 0))",
        "mode_value": MODE_SQL,
        "mode_count": "max(IF(_value IS NULL, 0, count))",
    }
    # Spark applies the rank limit before the shuffle, so each task sends only its own first values.
    first_values_df = (
        counts_df.filter("_value IS NOT NULL")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _slot ORDER BY first_row) AS position"
        )
        .filter(f"position <= {max_values}")
        .groupBy("_slot")
        .agg(
            *alias_expressions(
                {
                    "first_values": "array_join(sort_array(collect_list(struct(position, _value)))._value, '|')"
                }
            )
        )
    )
    return (
        pad_missing_slots(counts_df, len(columns))
        .groupBy("_slot")
        .agg(*alias_expressions(agg_exprs))
        .join(first_values_df, "_slot", "left")
        .select(slot_name(columns).alias("column_name"), *agg_exprs, "first_values")
    )
