"""DuckDB SQL equivalents of the queries in ``tabprep.queries.sampling``."""

QUANTILE_STRATA = """
    WITH severities AS (SELECT row_id, coalesce(positif, 0)::DOUBLE AS x FROM case_recaps),
    cuts AS (
        SELECT list_sort(list_distinct(list_transform(
            quantile_cont(x, [0, 0.2, 0.4, 0.6, 0.8, 1]), lambda edge: round(edge, 6)))) AS edges
        FROM severities)
    SELECT row_id, stratum, edges[stratum + 1] AS lower_edge, coalesce(edges[stratum + 2], edges[1]) AS upper_edge
    FROM (SELECT *, len(list_filter(edges[2:], lambda edge: edge < x))::INT AS stratum FROM severities, cuts)"""

SAMPLING_SUMMARY = f"""
    WITH sizes AS (SELECT count(*) AS size FROM ({QUANTILE_STRATA}) GROUP BY stratum),
    ratios(ratio_pct, ratio) AS (VALUES (50, 0.5::DOUBLE), (70, 0.7::DOUBLE)),
    samples(strategy, ratio_pct, sampled_rows) AS (
        SELECT 'random', ratio_pct, floor(sum(size) * ratio)::BIGINT FROM sizes, ratios GROUP BY ratio_pct, ratio
        UNION ALL
        SELECT 'stratified', ratio_pct, sum(greatest(1, floor(size * ratio)))::BIGINT FROM sizes, ratios GROUP BY ALL)
    SELECT *, sampled_rows / (SELECT count(*) FROM case_recaps) AS actual_ratio FROM samples"""
