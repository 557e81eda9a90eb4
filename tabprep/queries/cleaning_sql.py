"""DuckDB reference queries for ``tabprep.queries.cleaning``."""

from tabprep.queries.shared_sql import (
    CLEANED_CTES,
    DROPPABLE_COLUMNS,
    IS_OUTLIER,
    RECAP_COLUMNS,
    NON_REMARK_COLUMNS,
    render_per_column,
    fences,
    null_count_sql,
    union_per_column,
    z_score,
)
from tabprep.recaps import (
    CATEGORIES,
    COUNTS,
    KEYS,
    OUTCOMES,
    PERIOD,
    LOCATION_COLUMNS,
    TABLES,
)

_SPARSE_COLUMN_COUNT = f"(SELECT {render_per_column('@_sparse::INT', DROPPABLE_COLUMNS, ' + ')} FROM sparse)"
_EMPTY_KEYS, _EMPTY_MEASURES = (
    f"(SELECT {render_per_column('(count(@) = 0)::INT', columns, ' + ')} FROM case_recaps)"
    for columns in (KEYS, OUTCOMES)
)
_REMAINING_COLUMN_COUNT = (
    f"17 - {_SPARSE_COLUMN_COUNT} - {_EMPTY_KEYS} - {_EMPTY_MEASURES}"
)
_NULL_IF_EMPTY = "CASE WHEN (SELECT count(@) > 0 FROM case_recaps) THEN @ END AS @"
_FILL_MEDIAN = (
    "coalesce(@::DOUBLE, (SELECT quantile_cont(@::DOUBLE, 0.5) FROM case_recaps)) AS @"
)
_FILL_MODE = "coalesce(@, (SELECT @ FROM case_recaps WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)) AS @"
_LABEL_CODE = "CASE WHEN @ IS NOT NULL THEN dense_rank() OVER (ORDER BY @) - 1 END AS @"


def _remove_outliers_sql(table: str, measure: str) -> str:
    return f"SELECT {table}.* FROM {table}, ({fences(table, [measure])}) WHERE NOT {render_per_column(IS_OUTLIER, [measure])}"


def _count_outliers_sql(table: str) -> str:
    total_expr = render_per_column(f"count(*) FILTER ({IS_OUTLIER})", OUTCOMES, " + ")
    return f"(SELECT {total_expr} FROM {table}, ({fences(table, OUTCOMES)}))"


CLEAN_RECAPS = f"WITH {CLEANED_CTES} SELECT * REPLACE ({render_per_column(_NULL_IF_EMPTY, OUTCOMES)}) FROM cleaned"

FILL_MEDIAN_MODE = f"""
    SELECT * EXCLUDE (keterangan) REPLACE ({render_per_column(_FILL_MEDIAN, (PERIOD, *COUNTS))}, {render_per_column(_FILL_MODE, LOCATION_COLUMNS)})
    FROM case_recaps"""

CLEAN_ENCODE_SCALE = f"""
    WITH filled AS ({FILL_MEDIAN_MODE}),
    once AS (SELECT min(row_id) AS row_id, {render_per_column("@", NON_REMARK_COLUMNS)} FROM filled GROUP BY ALL),
    after_cases AS ({_remove_outliers_sql("once", "positif")}),
    after_recoveries AS ({_remove_outliers_sql("after_cases", "sembuh")}),
    survivors AS ({_remove_outliers_sql("after_recoveries", "meninggal")})
    SELECT * REPLACE ({render_per_column(_LABEL_CODE, CATEGORIES)}, {render_per_column(z_score("@") + " AS @", COUNTS)}) FROM survivors"""

_SPARSE_COLUMN_AUDIT = "SELECT 'drop_column', '@', count(*) - count(@) FROM case_recaps HAVING 2 * count(@) < count(*)"
_EMPTY_COLUMN_AUDIT = (
    "SELECT 'drop_column', '@', count(*) FROM case_recaps HAVING count(@) = 0"
)
_FILL_ZERO_AUDIT = "SELECT 'fill_zero', '@', CASE WHEN count(@) > 0 THEN count(*) - count(@) ELSE 0 END FROM case_recaps"

CLEANING_REPORT = f"""
    WITH {CLEANED_CTES}
    SELECT 'rows_before' AS step, '*' AS column_name, count(*) AS affected FROM case_recaps
    UNION ALL SELECT 'rows_after', '*', count(*) FROM cleaned
    UNION ALL SELECT 'columns_before', '*', 18
    UNION ALL SELECT 'columns_after', '*', {_REMAINING_COLUMN_COUNT}
    UNION ALL SELECT 'drop_duplicates', '*', count(*) - (SELECT count(*) FROM cleaned) FROM case_recaps
    UNION ALL SELECT 'drop_column', 'keterangan', count(*) - count(keterangan) FROM case_recaps
    UNION ALL {union_per_column(_SPARSE_COLUMN_AUDIT, DROPPABLE_COLUMNS)}
    UNION ALL {union_per_column(_EMPTY_COLUMN_AUDIT, KEYS + OUTCOMES)}
    UNION ALL {union_per_column(_FILL_ZERO_AUDIT, OUTCOMES)}
    UNION ALL {union_per_column(f"SELECT 'cap_outliers', '@', count(*) FROM deduplicated, bounds WHERE {IS_OUTLIER}", OUTCOMES)}"""

QUALITY_BEFORE_AFTER = f"""
    WITH {CLEANED_CTES},
    stages(stage, n_rows, n_columns, null_cells, outliers) AS (
        SELECT 'before', count(*), 18, sum({null_count_sql(RECAP_COLUMNS)})::BIGINT, {_count_outliers_sql("case_recaps")}
        FROM case_recaps
        UNION ALL
        SELECT 'after', count(*), {_REMAINING_COLUMN_COUNT},
               (sum({null_count_sql(NON_REMARK_COLUMNS)}) - count(*) * ({_SPARSE_COLUMN_COUNT} + {_EMPTY_KEYS}))::BIGINT,
               {_count_outliers_sql("cleaned")}
        FROM cleaned)
    SELECT *, 100 * (1 - null_cells / (n_rows * n_columns)) AS completeness,
           completeness - arg_max(completeness, stage) OVER () AS completeness_gain
    FROM stages"""

_DISTRIBUTION_STATS = (
    "SELECT '@', avg(@), stddev_samp(@) * (min(@) < max(@))::INT, max(@)::DOUBLE FROM "
)

DISTRIBUTION_SHIFT = f"""
    WITH {CLEANED_CTES},
    earlier(measure, mean_before, std_before, max_before) AS ({union_per_column(_DISTRIBUTION_STATS + "case_recaps", OUTCOMES)}),
    later(measure, mean_after, std_after, max_after) AS ({union_per_column(_DISTRIBUTION_STATS + "cleaned", OUTCOMES)})
    SELECT *, 100 * (std_before - std_after) / nullif(std_before, 0) AS std_reduction_pct
    FROM earlier JOIN later USING (measure)"""

_MONITORING_COLUMNS = TABLES["monitoring_recaps"].names

PRUNE_COLUMNS = f"""
    SELECT column_name, null_count, null_count / n AS null_share,
           CASE WHEN null_count = n THEN 'drop_empty'
                WHEN null_count > 0 AND regexp_full_match(column_name, 'positif|sembuh|meninggal|.*_(proses|selesai)')
                    THEN 'fill_zero'
                WHEN null_share > 0.5 AND NOT regexp_full_match(column_name, 'periode_data|id_kel|nama_.*')
                    THEN 'drop_sparse'
                ELSE 'keep' END AS action,
           CASE action WHEN 'keep' THEN null_count WHEN 'fill_zero' THEN 0 END AS nulls_after
    FROM (SELECT unnest({_MONITORING_COLUMNS}) AS column_name, count(*) AS n,
                 unnest([{render_per_column("count(*) - count(@)", _MONITORING_COLUMNS)}]) AS null_count
          FROM monitoring_recaps)"""

DROP_NULL_ROWS = f"""
    SELECT * EXCLUDE (keterangan) FROM case_recaps
    QUALIFY {render_per_column("(@ IS NOT NULL OR count(@) OVER () = 0)", NON_REMARK_COLUMNS, " AND ")}"""

FILL_ZERO = f"""SELECT {render_per_column("coalesce(@, '0') AS @", _MONITORING_COLUMNS)} FROM monitoring_recaps"""

DROP_DUPLICATE_ROWS = "SELECT *, count(*) AS copies FROM monitoring_recaps GROUP BY ALL"
