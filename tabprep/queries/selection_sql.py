"""DuckDB SQL equivalents of the queries in ``tabprep.queries.selection``."""

from tabprep.queries.shared_sql import VILLAGE_CTES, pairwise_stats_sql
from tabprep.recaps import OUTCOMES

SELECT_UNIVARIATE = f"""
    WITH {VILLAGE_CTES}, pairs AS ({pairwise_stats_sql("zeroed_cells")})
    SELECT col_a AS target, col_b AS feature,
           row_number() OVER (PARTITION BY col_a ORDER BY round(abs(r), 9) DESC, col_b)::INT AS score_rank, r,
           CASE WHEN round(abs(r), 9) < 1 THEN r * r / (1 - r * r) * (n_pairs - 2) END AS f_score
    FROM pairs WHERE col_a IN {OUTCOMES} AND col_a != col_b AND r IS NOT NULL QUALIFY score_rank <= 10"""
