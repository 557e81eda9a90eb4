"""DuckDB SQL equivalents of the queries in ``tabprep.queries.loading``."""

from tabprep.queries.shared_sql import (
    IS_INTEGER,
    NEGATIVE_MEASURE,
    PARSED_CTES,
    RECAP_COLUMNS,
    render_per_column,
    null_count_sql,
)
from tabprep.recaps import COUNTS, KEYS, PERIOD

LOAD_RECAP_FILES = (
    f"WITH {PARSED_CTES} SELECT * EXCLUDE (accepted) FROM parsed WHERE accepted"
)

LOAD_BY_HEADER = rf"""
    WITH {PARSED_CTES},
    cells AS (
        SELECT file_id, record_no, unnest(range(1, len(names) + 1))::INT AS column_position,
               unnest(names) AS column_name, unnest(fields) AS cell
        FROM records JOIN headers USING (file_id) WHERE len(fields) <= len(names)),
    types AS (
        SELECT file_id, column_position,
               CASE WHEN count(cell) = 0 THEN 'empty'
                    WHEN count(*) FILTER ({render_per_column(IS_INTEGER, ["cell"])}) = count(cell) THEN 'bigint'
                    WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
                    ELSE 'string' END AS inferred_type
        FROM cells GROUP BY file_id, column_position)
    SELECT file_id, record_no, column_position, column_name, inferred_type,
           {render_per_column("CASE WHEN inferred_type = '@' THEN cell::@ END AS @_value", ["bigint", "double", "string"])}
    FROM cells JOIN types USING (file_id, column_position)"""

VALIDATE_RECAP_FILES = f"""
    WITH {PARSED_CTES},
    per_file AS (
        SELECT file_id, count(*) FILTER (accepted) AS kept, count(*) FILTER (NOT accepted) AS rejected,
               coalesce(sum({null_count_sql(RECAP_COLUMNS)}) FILTER (accepted), 0)::BIGINT AS missing_values,
               count(DISTINCT row({render_per_column("@", RECAP_COLUMNS)})) FILTER (accepted) AS distinct_rows,
               count(DISTINCT row({render_per_column("@", KEYS)})) FILTER (accepted) AS distinct_keys,
               count(*) FILTER (accepted AND {NEGATIVE_MEASURE}) > 0 AS has_negative_measure
        FROM recap_files LEFT JOIN parsed USING (file_id) GROUP BY file_id)
    SELECT file_id, kept AS accepted, rejected, missing_values,
           100 * missing_values / nullif(18 * kept, 0) AS missing_pct,
           kept - distinct_rows AS duplicate_rows, kept - distinct_keys AS duplicate_keys, has_negative_measure
    FROM per_file"""

INFER_FILE_SCHEMAS = rf"""
    WITH {PARSED_CTES},
    cells AS (
        SELECT file_id, unnest({RECAP_COLUMNS}) AS column_name, unnest(fields) AS cell
        FROM records WHERE len(fields) = 18)
    SELECT file_id, column_name,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN count(*) FILTER ({render_per_column(IS_INTEGER, ["cell"])}) = count(cell) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(cell) AS non_null,
           NOT (column_name IN {(PERIOD, *COUNTS)} AND inferred_type IN ('double', 'string')) AS matches_schema
    FROM cells GROUP BY file_id, column_name"""

MERGE_REVISED_RECAPS = f"""
    WITH candidates AS (
        SELECT {render_per_column("@", RECAP_COLUMNS)}, 0 AS from_feed, NULL AS reported_at, row_id AS source_id FROM case_recaps
        UNION ALL
        SELECT {render_per_column("@", RECAP_COLUMNS)}, 1, reported_at, report_id FROM recap_feed)
    SELECT {render_per_column("@", RECAP_COLUMNS)},
           CASE WHEN from_feed = 0 THEN 'kept' WHEN min(from_feed) OVER same_key = 0 THEN 'updated'
                ELSE 'inserted' END AS action,
           source_id
    FROM candidates
    WINDOW same_key AS (PARTITION BY {render_per_column("@", KEYS)})
    QUALIFY row_number() OVER (same_key ORDER BY from_feed DESC, reported_at DESC NULLS LAST, source_id DESC) = 1"""
