"""DuckDB SQL equivalents of the queries in ``tabprep.queries.profiling``."""

from tabprep.queries.shared_sql import (
    NAN_AS_NULL,
    NEGATIVE_MEASURE,
    ODP_MISMATCH,
    PARTS_EXCEED_TOTAL,
    RECAP_COLUMNS,
    VILLAGE_CTES,
    render_per_column,
    null_count_sql,
    union_per_column,
)
from tabprep.recaps import (
    FOLLOW_UPS,
    KEYS,
    OUTCOMES,
    LOCATION_COLUMNS,
    REMARK,
    ROW_ID,
    TABLES,
)

_PROFILED_TABLES = ("case_recaps", "monitoring_recaps", "village_indicators")
_MEASURES = OUTCOMES + FOLLOW_UPS


def _get_columns(table: str, *types: str) -> list[str]:
    fields = [field for field in TABLES[table] if field.name != ROW_ID]
    return [
        field.name
        for field in fields
        if not types or field.dataType.simpleString() in types
    ]


def _nan_to_null_sql(table: str) -> str:
    double_columns = _get_columns(table, "double")
    select_exprs = [
        render_per_column(NAN_AS_NULL, [name]) if name in double_columns else name
        for name in _get_columns(table)
    ]
    return f"(SELECT {', '.join(select_exprs)} FROM {table})"


def _table_profile_sql(table: str) -> str:
    columns = _get_columns(table)
    numeric_columns = _get_columns(table, "bigint", "double")
    text_bytes_expr = render_per_column(
        "coalesce(strlen(@), 0)", _get_columns(table, "string"), " + "
    )
    return f"""
        SELECT '{table}' AS table_name, count(*) AS n_rows, {len(columns)} AS n_columns,
               {len(numeric_columns)} AS numeric_columns, n_rows * n_columns AS n_cells,
               sum({null_count_sql(columns)})::BIGINT AS missing_cells,
               100 * (n_cells - missing_cells) / n_cells AS completeness,
               CASE WHEN 10 * missing_cells > n_cells THEN 'high' WHEN missing_cells > 0 THEN 'manageable'
                    ELSE 'complete' END AS missing_rating,
               count(*) FILTER ({null_count_sql(columns)} = 0) AS complete_rows,
               100 * complete_rows / n_rows AS complete_pct,
               sum({8 * len(numeric_columns)} + {text_bytes_expr})::BIGINT AS data_bytes,
               '{",".join(sorted({*KEYS, *_MEASURES} - {*columns}))}' AS absent_roles
        FROM {_nan_to_null_sql(table)}"""


def _catalogue_row_sql(table: str, name: str) -> str:
    data_type = TABLES[table][name].dataType.simpleString()
    size_expr = (
        f"coalesce(sum(strlen({name})), 0)::BIGINT"
        if data_type == "string"
        else "8 * count(*)"
    )
    return f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, {_get_columns(table).index(name) + 1} AS column_position,
               '{data_type}' AS data_type,
               CASE WHEN '{name}' IN {KEYS} THEN 'key' WHEN '{name}' IN {_MEASURES} THEN 'measure'
                    ELSE 'other' END AS role,
               count({name}) AS n_values, {size_expr} AS data_bytes
        FROM {_nan_to_null_sql(table)}"""


def _integrity_check_sql(table: str) -> str:
    columns = _get_columns(table)
    has_infinite = render_per_column(
        "isinf(@::DOUBLE)", _get_columns(table, "bigint", "double"), " OR "
    )
    has_negative = render_per_column(
        "@ < 0", (name for name in _MEASURES if name in columns), " OR "
    )
    integer_type_check = render_per_column(
        "typeof(@) LIKE '%INT%'",
        (name for name in (KEYS[0], *_MEASURES) if name in columns),
        " AND ",
    )
    string_type_check = render_per_column(
        "typeof(@) = 'VARCHAR'", (name for name in KEYS[1:] if name in columns), " AND "
    )
    return f"""
        SELECT '{table}' AS table_name, count(*) FILTER ({null_count_sql(columns)} > 0) > 0 AS has_missing,
               count(*) > count(DISTINCT row({render_per_column("@", columns)})) AS has_duplicates,
               count(*) FILTER ({has_infinite}) > 0 AS has_infinite,
               count(*) FILTER ({has_negative}) > 0 AS has_negative_measure,
               bool_and({integer_type_check} AND {string_type_check}) AS types_consistent
        FROM {_nan_to_null_sql(table)}"""


def _missing_counts_sql(table: str) -> str:
    null_count_exprs = render_per_column("count(*) - count(@)", _get_columns(table))
    return f"""
        SELECT '{table}' AS table_name, unnest({_get_columns(table)}) AS column_name, unnest([{null_count_exprs}]) AS missing_count,
               count(*) AS n
        FROM {_nan_to_null_sql(table)}"""


TABLE_PROFILE = " UNION ALL ".join(map(_table_profile_sql, _PROFILED_TABLES))

INTEGRITY_CHECK = " UNION ALL ".join(map(_integrity_check_sql, _PROFILED_TABLES))

MISSING_SUMMARY = f"""
    SELECT table_name, column_name, missing_count, 100 * missing_count / n AS missing_pct,
           100 * (n - missing_count) / n AS completion_pct,
           row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, column_name)::INT AS missing_rank,
           missing_rank <= 10 AS in_top_ten
    FROM ({_missing_counts_sql("case_recaps")} UNION ALL {_missing_counts_sql("village_indicators")})"""

MISSING_PER_ROW = f"""
    SELECT {null_count_sql(RECAP_COLUMNS)} AS null_count, count(*) AS n_rows,
           100 * count(*) / sum(count(*)) OVER () AS row_pct
    FROM case_recaps GROUP BY 1"""

PREVIEW_ROWS = f"""
    SELECT row_number() OVER (ORDER BY row_id)::INT AS row_no, *,
           concat({render_per_column("(@ IS NULL)::INT", RECAP_COLUMNS[:15])}) AS null_mask
    FROM case_recaps ORDER BY row_id LIMIT 15"""

NUMERIC_SUMMARY = f"""
    WITH {VILLAGE_CTES}
    SELECT name AS column_name, count(x) AS n_values, avg(x) AS mean_value,
           stddev_samp(x) * (min(x) < max(x))::INT AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM finite_cells GROUP BY name"""

_VALUE_COUNTS = "SELECT '@' AS name, @ AS x, count(*) AS n, min(row_id) AS first_row FROM case_recaps GROUP BY @"

CATEGORICAL_SUMMARY = f"""
    WITH counts AS ({union_per_column(_VALUE_COUNTS, (*LOCATION_COLUMNS, REMARK))})
    SELECT name AS column_name, count(x) AS distinct_count,
           coalesce(max(n) FILTER (x IS NULL), 0) AS null_count,
           first(x ORDER BY n DESC, x) FILTER (x IS NOT NULL) AS mode_value,
           coalesce(max(n) FILTER (x IS NOT NULL), 0) AS mode_count,
           array_to_string((list(x ORDER BY first_row) FILTER (x IS NOT NULL))[:10], '|') AS first_values
    FROM counts GROUP BY name"""

DUPLICATE_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows,
               count(*) - count(DISTINCT row({render_per_column("@", _get_columns(table))})) AS duplicate_rows,
               count(*) - count(DISTINCT row({render_per_column("@", KEYS)})) AS duplicate_keys
        FROM {table}""" for table in ("case_recaps", "monitoring_recaps")
)

DUPLICATE_KEY_ROWS = f"""
    SELECT *, count(*) OVER (PARTITION BY {render_per_column("@", KEYS)}) AS key_rows FROM case_recaps QUALIFY key_rows > 1"""

CONSISTENCY_CHECK = f"""
    WITH rules(rule_name, column_name, violations) AS (
        {union_per_column("SELECT 'non_negative', '@', count(*) FROM monitoring_recaps WHERE @ < 0", _MEASURES)}
        UNION ALL
        SELECT 'sum_equals', 'odp', count(*) FROM monitoring_recaps
        WHERE coalesce(odp != odp_proses::HUGEINT + odp_selesai, true)
        UNION ALL
        SELECT 'parts_within_total', 'positif', count(*) FROM monitoring_recaps WHERE {PARTS_EXCEED_TOTAL})
    SELECT *, max(violations) OVER () = 0 AS all_passed FROM rules"""

ROW_QUALITY_FLAGS = f"""
    SELECT row_id, 1 - {null_count_sql(RECAP_COLUMNS)} / 18 AS completeness, {NEGATIVE_MEASURE} AS negative_measure,
           {ODP_MISMATCH} AS odp_mismatch, {PARTS_EXCEED_TOTAL} AS parts_exceed_total,
           NOT (negative_measure OR odp_mismatch OR parts_exceed_total) AS consistent
    FROM case_recaps"""

COLUMN_CATALOGUE = " UNION ALL ".join(
    _catalogue_row_sql(table, name)
    for table in _PROFILED_TABLES
    for name in _get_columns(table)
)
