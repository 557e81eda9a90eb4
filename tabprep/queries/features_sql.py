"""DuckDB SQL equivalents of the queries in ``tabprep.queries.features``."""

from tabprep.queries.shared_sql import (
    CLAMPED,
    CLEANED_CTES,
    DERIVED_CTES,
    MORTALITY,
    NAN_AS_NULL,
    NON_REMARK_COLUMNS,
    render_per_column,
    fences,
    percentile_rank_sql,
    union_per_column,
    z_score,
)
from tabprep.recaps import CATEGORIES, COUNTS, OUTCOMES, REMARK

_TEXT_COLUMNS = (*CATEGORIES, REMARK)
_RANKED_COLUMNS = ("positif", "density", "mobility_change", "aid_budget")
_SCORE_COLUMNS = ("positif", "mortality", "in_care")
_SCORE_INPUTS = (
    f"SELECT *, {MORTALITY} AS mortality, coalesce(dirawat, 0) AS in_care FROM"
)
_ZERO_FILL_OUTCOMES = (
    f"""* REPLACE ({render_per_column("coalesce(@, 0) AS @", OUTCOMES)})"""
)

BUILD_FEATURES = f"WITH {DERIVED_CTES} SELECT * FROM derived"

_LEVELS = "CASE WHEN count(DISTINCT @) BETWEEN 1 AND 10 THEN list_sort(list_distinct(list(@))) ELSE [] END AS @_levels"
_ONE_HOT_FLAGS = "coalesce(array_to_string([(level IS NOT DISTINCT FROM {0})::INT FOR level IN {0}_levels[:{1}]], ''), '')"

ANALYSIS_VIEW = f"""
    WITH {DERIVED_CTES},
    levels AS (SELECT {render_per_column(_LEVELS, CATEGORIES)} FROM cleaned)
    SELECT cleaned.* REPLACE ({render_per_column("CASE WHEN var_pop(@) OVER () > 0.01 THEN @ END AS @", COUNTS)}),
           total_kasus, recovery_rate, mortality_rate, active_cases, risk_score,
           {render_per_column("kecamatan_positif_@", ["mean", "std", "min", "max", "sum"])},
           nama_provinsi_encoded, {_ONE_HOT_FLAGS.format("nama_provinsi", 4)} AS provinsi_flags,
           CASE WHEN len(nama_provinsi_levels) < 4 THEN nama_kota_encoded END AS nama_kota_encoded,
           {_ONE_HOT_FLAGS.format("nama_kota", "greatest(3 - len(nama_provinsi_levels), 0)")} AS kota_flags
    FROM cleaned JOIN derived USING (row_id), levels"""

TOP_RISK_RECAPS = f"""
    WITH {DERIVED_CTES}
    SELECT row_number() OVER (ORDER BY round(risk_score, 6) DESC, row_id)::INT AS risk_rank,
           row_id, periode_data, id_kel, nama_kecamatan, positif,
           risk_score, kecamatan_positif_mean, positif_vs_kecamatan_mean, positif_percentile
    FROM cleaned JOIN derived USING (row_id) QUALIFY risk_rank <= 20"""

TARGET_CORRELATIONS = f"""
    WITH {DERIVED_CTES},
    wide AS (SELECT {render_per_column("@", COUNTS)}, derived.* FROM cleaned JOIN derived USING (row_id)),
    cells AS (
        UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::DOUBLE FROM wide)
        ON COLUMNS(* EXCLUDE (row_id)) INTO NAME name VALUE x),
    pairs AS (
        SELECT a.name AS target, b.name AS feature, corr(a.x, b.x) AS r, count(*) AS n_pairs
        FROM cells a JOIN cells b USING (row_id) WHERE a.name IN {OUTCOMES} AND a.name != b.name
        GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x))
    SELECT target, row_number() OVER (PARTITION BY target ORDER BY round(abs(r), 9) DESC, feature)::INT AS corr_rank,
           feature, r, n_pairs
    FROM pairs QUALIFY corr_rank <= 10"""

PREPARE_BY_PERIOD = f"""
    WITH once AS (
        SELECT min(row_id) AS row_id, {render_per_column("@", NON_REMARK_COLUMNS)} FROM (SELECT {_ZERO_FILL_OUTCOMES} FROM case_recaps)
        GROUP BY ALL),
    capped AS (
        SELECT once.* REPLACE ({render_per_column(CLAMPED, OUTCOMES)})
        FROM once JOIN ({fences("once", OUTCOMES, by="periode_data")}) ON periode_data IS NOT DISTINCT FROM fenced),
    scored AS (
        SELECT *, ({render_per_column(z_score("@", "(PARTITION BY periode_data)"), _SCORE_COLUMNS, " + ")}) / 3 AS score
        FROM ({_SCORE_INPUTS} capped))
    SELECT row_id, periode_data, positif, sembuh, meninggal,
           CASE WHEN abs(score) <= 1e-9 THEN 0 ELSE score END AS risk_score,
           CASE WHEN nama_kecamatan IS NOT NULL THEN avg(positif) OVER (PARTITION BY periode_data, nama_kecamatan)
                END AS kecamatan_positif_mean,
           {percentile_rank_sql("positif", by="periode_data")} AS positif_percentile
    FROM scored"""

_SCALER_PARAMS = "avg(@) AS @_mean, CASE WHEN min(@) < max(@) THEN 1 / stddev_pop(@) ELSE 0 END AS @_scale"

APPLY_FITTED_PREPARATION = f"""
    WITH {CLEANED_CTES},
    fitted AS (SELECT {render_per_column(_SCALER_PARAMS, _SCORE_COLUMNS)} FROM ({_SCORE_INPUTS} cleaned)),
    districts AS (SELECT nama_kecamatan, avg(positif) AS kecamatan_positif_mean FROM cleaned GROUP BY 1),
    provinces AS (
        SELECT province, row_number() OVER (ORDER BY province) - 1 AS nama_provinsi_encoded
        FROM (SELECT DISTINCT coalesce(nama_provinsi, 'nan') AS province FROM cleaned)),
    capped AS (SELECT * REPLACE ({render_per_column(CLAMPED, OUTCOMES)}) FROM (SELECT DISTINCT {_ZERO_FILL_OUTCOMES} FROM recap_feed), bounds),
    reports AS ({_SCORE_INPUTS} capped, fitted)
    SELECT report_id, positif, sembuh, meninggal, ({render_per_column("(@ - @_mean) * @_scale", _SCORE_COLUMNS, " + ")}) / 3 AS risk_score,
           kecamatan_positif_mean, nama_provinsi_encoded
    FROM reports LEFT JOIN districts USING (nama_kecamatan)
    LEFT JOIN provinces ON province = coalesce(nama_provinsi, 'nan')"""

DISTRICT_STATS = """
    SELECT nama_kecamatan, avg(positif) AS kecamatan_positif_mean, stddev_samp(positif) AS kecamatan_positif_std,
           min(positif) AS kecamatan_positif_min, max(positif) AS kecamatan_positif_max,
           try_cast(coalesce(sum(positif), 0) AS BIGINT) AS kecamatan_positif_sum
    FROM case_recaps WHERE nama_kecamatan IS NOT NULL GROUP BY 1"""

ATTACH_DISTRICT_STATS = f"""
    WITH districts AS ({DISTRICT_STATS})
    SELECT row_id, nama_kecamatan, positif, districts.* EXCLUDE (nama_kecamatan),
           coalesce(positif / nullif(kecamatan_positif_mean, 0), 0) AS positif_vs_kecamatan_mean
    FROM case_recaps LEFT JOIN districts USING (nama_kecamatan)"""

PERCENTILE_RANK = f"""
    SELECT row_id, {render_per_column(percentile_rank_sql("@") + " AS @_percentile", _RANKED_COLUMNS)}
    FROM (SELECT row_id, {render_per_column(NAN_AS_NULL, _RANKED_COLUMNS)} FROM village_indicators)"""

LABEL_ENCODE = f"""
    SELECT row_id, {render_per_column("dense_rank() OVER (ORDER BY coalesce(@, 'nan')) - 1 AS @", _TEXT_COLUMNS)} FROM case_recaps"""

ONE_HOT = union_per_column(
    """SELECT row_id, '@' AS column_name,
              array_to_string(list_transform(levels, lambda x: (x IS NOT DISTINCT FROM @)::INT), '') AS flags
       FROM case_recaps, (SELECT list_sort(list(DISTINCT @)) AS levels FROM case_recaps WHERE @ IS NOT NULL)
       WHERE len(levels) <= 10""",
    _TEXT_COLUMNS,
)

STANDARDIZE = f"""SELECT row_id, periode_data, {render_per_column(z_score("@") + " AS @", COUNTS)} FROM case_recaps"""

PERIOD_PARTS = """
    SELECT row_id, periode_data, month[:4]::INT AS period_year, month[5:]::INT AS period_month
    FROM (SELECT *, nullif(regexp_extract(periode_data::VARCHAR, '^[0-9]{4}(0[1-9]|1[0-2])$'), '') AS month
          FROM case_recaps)"""
