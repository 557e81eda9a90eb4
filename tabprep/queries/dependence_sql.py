"""DuckDB reference queries for ``tabprep.queries.dependence``."""

from tabprep.queries.shared_sql import VILLAGE_CTES, unpivot_sql, pairwise_stats_sql
from tabprep.recaps import COUNT_FAMILIES, COUNTS, OUTCOMES

_COUNT_PAIRS = f"""cells AS ({unpivot_sql("case_recaps", "row_id", COUNTS)}), pairs AS ({pairwise_stats_sql("cells")})"""
_VILLAGE_PAIRS = f"""{VILLAGE_CTES}, pairs AS ({pairwise_stats_sql("finite_cells")})"""

CORR_MATRIX = f"""
    WITH {_COUNT_PAIRS}
    SELECT col_a, col_b, n_pairs, r,
           CASE WHEN col_a = col_b THEN 1
                WHEN abs(r) >= 0.3 OR col_a IN {OUTCOMES} AND col_b IN {OUTCOMES} THEN r END AS r_significant
    FROM pairs"""

CORR_BLOCKS = f"WITH {_COUNT_PAIRS} " + " UNION ALL ".join(
    f"SELECT '{family}' AS family, col_a, col_b, r FROM pairs WHERE col_a IN {columns} AND col_b IN {columns}"
    for family, columns in COUNT_FAMILIES.items()
)

COV_MATRIX = f"""
    WITH {_COUNT_PAIRS},
    scales AS (SELECT name, CASE WHEN min(x) < max(x) THEN 1 / stddev_pop(x) ELSE 0 END AS scale FROM cells GROUP BY 1)
    SELECT col_a, col_b, covariance, covariance * a.scale * b.scale AS scaled_covariance,
           coalesce(in_order AND abs(scaled_covariance) > 0.95, false) AS high_pair
    FROM pairs JOIN scales a ON a.name = col_a JOIN scales b ON b.name = col_b"""

CORR_PAIRS = f"""
    WITH {_VILLAGE_PAIRS}
    SELECT col_a, col_b, n_pairs, r, CASE WHEN abs(r) > 0.9 THEN 'high' ELSE 'moderate' END AS strength
    FROM pairs WHERE in_order AND abs(r) >= 0.5"""

REDUNDANT_FEATURES = f"""
    WITH {_VILLAGE_PAIRS},
    variances AS (SELECT name, var_samp(x ORDER BY x) AS variance FROM finite_cells GROUP BY name)
    SELECT CASE WHEN a.variance < b.variance THEN col_a ELSE col_b END AS feature,
           count(*)::INT AS times_named, max(abs(r)) AS max_abs_r
    FROM pairs JOIN variances a ON a.name = col_a JOIN variances b ON b.name = col_b
    WHERE in_order AND abs(r) > 0.9 GROUP BY 1"""

VARIANCE_SCREEN = f"""
    WITH {VILLAGE_CTES}
    SELECT name AS feature, var_samp(x) * (min(x) < max(x))::INT AS sample_variance,
           var_pop(x) * (min(x) < max(x))::INT AS population_variance,
           row_number() OVER (ORDER BY sample_variance DESC NULLS LAST, name)::INT AS variance_rank,
           coalesce(population_variance <= 0.01, true) AS dropped
    FROM finite_cells GROUP BY name"""
