"""DuckDB reference queries for ``tabprep.queries.binning``."""

from tabprep.queries.shared_sql import VILLAGE_CTES, render_per_column
from tabprep.recaps import VILLAGE_FEATURES


def _build_binning_sql(inner_edges: str) -> str:
    return f"""
        WITH {VILLAGE_CTES},
        ranges AS (
            SELECT name, count(DISTINCT x) > 20 AS continuous, min(coalesce(x, 0)) AS low, max(coalesce(x, 0)) AS high,
                   quantile_cont(coalesce(x, 0), {[step / 10 for step in range(11)]}) AS deciles
            FROM finite_cells GROUP BY name),
        bins AS (
            SELECT id, name, CASE WHEN NOT continuous THEN x
                ELSE len(list_filter(edges, lambda edge: edge <= coalesce(x, 0) + 1e-9 * (high - low))) END AS bin
            FROM finite_cells JOIN (SELECT *, {inner_edges} AS edges FROM ranges) USING (name))
        SELECT id AS row_id, {render_per_column("max(bin) FILTER (name = '@') AS @", VILLAGE_FEATURES)} FROM bins GROUP BY id"""


CONTINUOUS_COLUMNS = f"""
    WITH {VILLAGE_CTES}
    SELECT name AS feature, count(DISTINCT x) AS distinct_count, distinct_count > 20 AS continuous
    FROM finite_cells GROUP BY name"""

BIN_UNIFORM = _build_binning_sql("[low + i * (high - low) / 10 FOR i IN range(1, 10)]")

BIN_QUANTILE = _build_binning_sql(
    "[deciles[i] FOR i IN range(1, 12) IF i = 1 OR deciles[i] - deciles[i - 1] > 1e-8][2:-2]"
)
