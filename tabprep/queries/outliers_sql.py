"""DuckDB SQL equivalents of the queries in ``tabprep.queries.outliers``."""

from tabprep.queries.shared_sql import (
    CLAMPED,
    IS_OUTLIER,
    VILLAGE_CTES,
    render_per_column,
    fences,
    union_per_column,
)
from tabprep.recaps import COUNTS, FOLLOW_UPS, OUTCOMES, VILLAGE_FEATURES

IQR_OUTLIER_ROWS = f"""
    WITH {VILLAGE_CTES}
    SELECT row_id, id_kel, aid_budget, aid_budget_low AS lower_fence, aid_budget_high AS upper_fence,
           CASE WHEN aid_budget < aid_budget_low THEN 'low' ELSE 'high' END AS side
    FROM village_indicators, ({fences("finite", ["aid_budget"])})
    WHERE {render_per_column(IS_OUTLIER, ["aid_budget"])} AND NOT isnan(aid_budget)"""

OUTLIER_SUMMARY = union_per_column(
    f"""SELECT '@' AS measure, quantile_cont(@::DOUBLE, 0.25) AS q1, quantile_cont(@::DOUBLE, 0.5) AS median_value,
               quantile_cont(@::DOUBLE, 0.75) AS q3, q3 - q1 AS iqr,
               min(@_low) AS lower_fence, min(@_high) AS upper_fence,
               min(@) FILTER (NOT {IS_OUTLIER}) AS lower_whisker, max(@) FILTER (NOT {IS_OUTLIER}) AS upper_whisker,
               count(*) FILTER ({IS_OUTLIER}) AS outlier_count, 100 * outlier_count / count(*) AS outlier_pct,
               coalesce(array_to_string(list_sort(list(DISTINCT @) FILTER ({IS_OUTLIER})), ','), '') AS outlier_values
        FROM case_recaps, ({fences("case_recaps", ["@"])})""",
    OUTCOMES,
)

OUTLIER_VALUE_COUNTS = union_per_column(
    f"""SELECT '@' AS measure, @ AS value, count(*) AS n_rows
        FROM case_recaps, ({fences("case_recaps", ["@"])}) WHERE {IS_OUTLIER} GROUP BY @""",
    COUNTS,
)

OUTLIER_FLAGS = f"""
    SELECT row_id, {render_per_column(IS_OUTLIER + " AS @_outlier", COUNTS)}, {render_per_column("@_outlier", COUNTS, " OR ")} AS any_outlier
    FROM case_recaps, ({fences("case_recaps", COUNTS)})"""

CAP_OUTLIERS = f"""
    SELECT id_kel, {render_per_column(CLAMPED, OUTCOMES + FOLLOW_UPS)}
    FROM monitoring_recaps, ({fences("monitoring_recaps", OUTCOMES + FOLLOW_UPS)})"""


def _remove_outliers_sql(table: str, measure: str) -> str:
    keep_condition = render_per_column(
        f"NOT bool_or({IS_OUTLIER}) OVER () OR @ BETWEEN @_low AND @_high", [measure]
    )
    return f"SELECT {table}.* FROM {table}, ({fences(table, [measure])}) QUALIFY {keep_condition}"


REMOVE_OUTLIERS = f"""
    WITH after_cases AS ({_remove_outliers_sql("case_recaps", "positif")}),
    after_recoveries AS ({_remove_outliers_sql("after_cases", "sembuh")})
    {_remove_outliers_sql("after_recoveries", "meninggal")}"""

LOG_OUTLIERS = f"""
    WITH {VILLAGE_CTES},
    verdicts AS (
        SELECT {render_per_column(f"bool_or({IS_OUTLIER}) AND bool_and(coalesce(@ > 0, false)) AS @_logged", VILLAGE_FEATURES)}
        FROM finite, ({fences("finite", VILLAGE_FEATURES)}))
    SELECT row_id, {render_per_column("CASE WHEN @_logged THEN ln(1 + @) ELSE @ END AS @", VILLAGE_FEATURES)}
    FROM finite, verdicts"""
