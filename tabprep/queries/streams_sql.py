"""DuckDB reference queries for the final results of ``tabprep.queries.streams``."""

from tabprep.queries.shared_sql import (
    CLAMPED,
    CLEANED_CTES,
    NEGATIVE_MEASURE,
    ODP_MISMATCH,
    PARSED_CTES,
    PARTS_EXCEED_TOTAL,
    RECAP_COLUMNS,
    NON_REMARK_COLUMNS,
    render_per_column,
    unpivot_sql,
    null_count_sql,
    pairwise_stats_sql,
)
from tabprep.recaps import COUNTS, KEYS, OUTCOMES

STREAM_LOAD_FILES = f"""
    WITH {PARSED_CTES}
    SELECT periode_data, count(DISTINCT file_id) AS n_files, count(*) AS n_records,
           sum({null_count_sql(RECAP_COLUMNS)})::BIGINT AS missing_values,
           try_cast(sum(coalesce(positif, 0)) AS BIGINT) AS positif_sum
    FROM parsed WHERE accepted GROUP BY periode_data"""

STREAM_CLEAN_RECAPS = f"""
    WITH {CLEANED_CTES},
    passed AS (
        SELECT DISTINCT {render_per_column("@", NON_REMARK_COLUMNS)}
        FROM (SELECT * REPLACE ({render_per_column("coalesce(@, 0) AS @", OUTCOMES)}) FROM recap_feed))
    SELECT passed.* REPLACE ({render_per_column(CLAMPED, OUTCOMES)}) FROM passed, bounds"""

STREAM_QUALITY_BY_DAY = f"""
    SELECT coalesce(reported_at, received_at)::DATE AS report_day, count(*) AS n_reports,
           sum({null_count_sql(RECAP_COLUMNS)})::BIGINT AS null_cells,
           100 * (1 - null_cells / (18 * n_reports)) AS completeness,
           count(*) FILTER ({NEGATIVE_MEASURE}) AS negative_measure, count(*) FILTER ({ODP_MISMATCH}) AS odp_mismatch,
           count(*) FILTER ({PARTS_EXCEED_TOTAL}) AS parts_exceed_total
    FROM (SELECT DISTINCT * FROM recap_feed) GROUP BY 1"""

STREAM_DISTRICT_STATS = f"""
    WITH latest AS (
        SELECT * FROM recap_feed WHERE periode_data IS NOT NULL AND nama_kecamatan IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {render_per_column("@", KEYS)} ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1)
    SELECT periode_data, nama_kecamatan, count(*) AS n_keys, avg(positif) AS positif_mean,
           stddev_samp(positif) AS positif_std, min(positif) AS positif_min, max(positif) AS positif_max,
           try_cast(coalesce(sum(positif), 0) AS BIGINT) AS positif_sum
    FROM latest GROUP BY ALL"""

STREAM_CORRELATIONS = f"""
    WITH reports AS (SELECT DISTINCT * FROM recap_feed), cells AS ({unpivot_sql("reports", "report_id", COUNTS)})
    SELECT col_a, col_b, n_pairs, covariance, r,
           CASE WHEN abs(r) > 0.9 THEN 'high' WHEN abs(r) >= 0.5 THEN 'moderate' WHEN abs(r) < 0.5 THEN 'low'
                END AS strength
    FROM ({pairwise_stats_sql("cells")}) WHERE in_order"""
