"""Building blocks of the DuckDB statements that the tests compare the jobs with."""

from __future__ import annotations

from collections.abc import Iterable

from tabprep.recaps import (
    CATEGORIES,
    KEYS,
    OUTCOMES,
    RECAP_SCHEMA,
    REMARK,
    VILLAGE_FEATURES,
)

RECAP_COLUMNS = RECAP_SCHEMA.names
NON_REMARK_COLUMNS = [column for column in RECAP_COLUMNS if column != REMARK]
DROPPABLE_COLUMNS = [
    column for column in NON_REMARK_COLUMNS if column not in KEYS + OUTCOMES
]


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """The template once per column, with ``@`` standing for the column's name."""
    return separator.join(template.replace("@", column) for column in columns)


def union_per_column(template: str, columns: Iterable[str]) -> str:
    """The union of one query per column."""
    return render_per_column(f"({template})", columns, " UNION ALL ")


def null_count_sql(columns: Iterable[str]) -> str:
    """How many of the columns are null in a row."""
    return f"({render_per_column('(@ IS NULL)::INT', columns, ' + ')})"


def fences(table: str, columns: Iterable[str], by: str = "") -> str:
    """A query for ``<column>_low`` and ``<column>_high``, over the table or per value of one column."""
    q1 = "quantile_cont(@::DOUBLE, 0.25)"
    q3 = "quantile_cont(@::DOUBLE, 0.75)"
    bounds = render_per_column(
        f"{q1} - 1.5 * ({q3} - {q1}) AS @_low, {q3} + 1.5 * ({q3} - {q1}) AS @_high",
        columns,
    )
    return (
        f"SELECT {by} AS fenced, {bounds} FROM {table} GROUP BY {by}"
        if by
        else f"SELECT {bounds} FROM {table}"
    )


def z_score(value: str, window: str = "()") -> str:
    """The population z-score within a window; 0 for a constant."""
    return (
        f"CASE WHEN min({value}) OVER {window} = max({value}) OVER {window} THEN 0 * {value}::DOUBLE "
        f"ELSE ({value} - avg({value}) OVER {window}) / stddev_pop({value}) OVER {window} END"
    )


def percentile_rank_sql(value: str, by: str = "1") -> str:
    """100 times the mean rank over the number of values, within each ``by``."""
    ties = f"count(*) OVER (PARTITION BY {by}, {value})"
    total = f"count({value}) OVER (PARTITION BY {by})"
    rank = f"rank() OVER (PARTITION BY {by} ORDER BY {value} NULLS LAST)"
    return f"CASE WHEN {value} IS NOT NULL THEN 100 * ({rank} + ({ties} - 1) / 2) / {total} END"


def pairwise_stats_sql(cells: str) -> str:
    """For a long table of ``id``, ``place``, ``name`` and ``x``: count, correlation and covariance of every pair."""
    both = "FILTER (a.x IS NOT NULL AND b.x IS NOT NULL)"
    varies = render_per_column(f"min(@.x) {both} < max(@.x) {both}", "ab", " AND ")
    return f"""
        SELECT a.name AS col_a, b.name AS col_b, a.place < b.place AS in_order, count(*) {both} AS n_pairs,
               CASE WHEN {varies} THEN corr(a.x, b.x) END AS r,
               covar_samp(a.x, b.x) * ({varies})::INT AS covariance
        FROM {cells} a JOIN {cells} b USING (id) GROUP BY ALL"""


def unpivot_sql(table: str, row_id: str, columns: Iterable[str]) -> str:
    """A query with one row per cell: ``id``, the column's ``place`` and ``name``, and the value ``x``."""
    return " UNION ALL ".join(
        f"SELECT {row_id} AS id, {place} AS place, '{name}' AS name, {name}::DOUBLE AS x FROM {table}"
        for place, name in enumerate(columns)
    )


CLAMPED = "CASE WHEN @ < @_low THEN @_low WHEN @ > @_high THEN @_high ELSE @ END AS @"
NAN_AS_NULL = "CASE WHEN NOT isnan(@) THEN @ END AS @"
IS_OUTLIER = "coalesce(@ < @_low OR @ > @_high, false)"
MORTALITY = "CASE WHEN positif > 0 THEN meninggal / positif ELSE 0 END"
NEGATIVE_MEASURE = "coalesce(least(positif, sembuh, meninggal) < 0, false)"
ODP_MISMATCH = "coalesce(odp != proses_pemantauan::HUGEINT + selesai_pemantauan, true)"
PARTS_EXCEED_TOTAL = "coalesce(positif < coalesce(dirawat, 0)::HUGEINT + coalesce(sembuh, 0) + coalesce(meninggal, 0), false)"

# Defines `finite`, `zeroed` and their long forms `finite_cells` and `zeroed_cells`.
VILLAGE_CTES = f"""
    finite AS (
        SELECT row_id, {render_per_column("CASE WHEN isfinite(@::DOUBLE) THEN @::DOUBLE END AS @", VILLAGE_FEATURES)}
        FROM village_indicators),
    zeroed AS (SELECT row_id, {render_per_column("coalesce(@, 0) AS @", VILLAGE_FEATURES)} FROM finite),
    finite_cells AS ({unpivot_sql("finite", "row_id", VILLAGE_FEATURES)}),
    zeroed_cells AS (SELECT * REPLACE (coalesce(x, 0) AS x) FROM finite_cells)"""

# Defines `sparse`, `deduplicated`, `bounds` and `cleaned`, in which a sparse column is all null.
CLEANED_CTES = f"""
    sparse AS (SELECT {render_per_column("2 * count(@) < count(*) AS @_sparse", DROPPABLE_COLUMNS)} FROM case_recaps),
    deduplicated AS (
        SELECT min(row_id) AS row_id, {render_per_column("@", NON_REMARK_COLUMNS)}
        FROM (SELECT * REPLACE ({render_per_column("coalesce(@, 0) AS @", OUTCOMES)},
                                {render_per_column("CASE WHEN NOT @_sparse THEN @ END AS @", DROPPABLE_COLUMNS)})
              FROM case_recaps, sparse)
        GROUP BY ALL),
    bounds AS ({fences("deduplicated", OUTCOMES)}),
    cleaned AS (SELECT deduplicated.* REPLACE ({render_per_column(CLAMPED, OUTCOMES)}) FROM deduplicated, bounds)"""

_DISTRICT_WINDOW_AGG = "CASE WHEN nama_kecamatan IS NOT NULL THEN {}(positif) OVER (PARTITION BY nama_kecamatan) END"

# Also defines `derived`: the row id and the 17 numeric features of each cleaned recap.
DERIVED_CTES = f"""{CLEANED_CTES},
    derived AS (
        SELECT row_id, positif AS total_kasus,
               CASE WHEN positif > 0 THEN sembuh / positif ELSE 0 END AS recovery_rate,
               mortality_rate, dirawat AS active_cases,
               ({z_score("positif")} + {z_score("mortality_rate")} + {z_score("in_care")}) / 3 AS risk_score,
               {_DISTRICT_WINDOW_AGG.format("avg")} AS kecamatan_positif_mean,
               {_DISTRICT_WINDOW_AGG.format("stddev_samp")} AS kecamatan_positif_std,
               {_DISTRICT_WINDOW_AGG.format("min")} AS kecamatan_positif_min,
               {_DISTRICT_WINDOW_AGG.format("max")} AS kecamatan_positif_max,
               {_DISTRICT_WINDOW_AGG.format("sum")} AS kecamatan_positif_sum,
               coalesce(positif / nullif({_DISTRICT_WINDOW_AGG.format("avg")}, 0), 0) AS positif_vs_kecamatan_mean,
               {render_per_column(percentile_rank_sql("@") + " AS @_percentile", OUTCOMES)},
               positif + 3 * meninggal + 1.5 * (positif - sembuh - meninggal) AS case_burden,
               {render_per_column("dense_rank() OVER (ORDER BY coalesce(@, 'nan')) - 1 AS @_encoded", CATEGORIES)}
        FROM (SELECT *, {MORTALITY} AS mortality_rate, coalesce(dirawat, 0) AS in_care FROM cleaned))"""

_TEXT_COLUMNS = [
    field.name for field in RECAP_SCHEMA if field.dataType.simpleString() == "string"
]
_FIELD_EXPRS = {name: f"fields[{place}]" for place, name in enumerate(RECAP_COLUMNS, 1)}
_TYPED_COLUMNS = ", ".join(
    (
        f"{field} AS {name}"
        if name in _TEXT_COLUMNS
        else f"try_cast({field} AS BIGINT) AS {name}"
    )
    for name, field in _FIELD_EXPRS.items()
)
IS_INTEGER = "(regexp_full_match(@, '-?[0-9]+') AND try_cast(@ AS BIGINT) IS NOT NULL)"
_IS_PARSEABLE = render_per_column(
    f"(@ IS NULL OR {IS_INTEGER})",
    (field for name, field in _FIELD_EXPRS.items() if name not in _TEXT_COLUMNS),
    " AND ",
)

# Defines `headers`, `records` (a list of fields each) and `parsed` (typed, with `accepted`).
PARSED_CTES = rf"""
    files AS (
        SELECT file_id, list_filter(
            list_transform(
                regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\n])+\n?'),
                lambda line: regexp_replace(line, '\r?\n$', '')),
            lambda line: line != '') AS lines
        FROM recap_files),
    unquoted AS (
        SELECT file_id, record_no, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS texts
        FROM (SELECT file_id, unnest(lines) AS line, unnest(range(len(lines))) AS record_no FROM files)),
    headers AS (SELECT file_id, texts AS names FROM unquoted WHERE record_no = 0),
    records AS (
        SELECT file_id, record_no, list_transform(
            texts,
            lambda field: CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
                               THEN field END) AS fields
        FROM unquoted WHERE record_no > 0),
    parsed AS (SELECT file_id, {_TYPED_COLUMNS}, len(fields) = 18 AND {_IS_PARSEABLE} AS accepted FROM records)"""
