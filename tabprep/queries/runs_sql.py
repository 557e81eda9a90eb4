"""DuckDB SQL equivalents of the queries in ``tabprep.queries.runs``."""

from tabprep.queries.shared_sql import DERIVED_CTES, render_per_column
from tabprep.recaps import COUNTS

RESUME_AFTER_STOP = f"""
    WITH {DERIVED_CTES}
    SELECT row_id, {render_per_column("CASE WHEN var_pop(@) OVER () > 0.01 THEN @ END AS @", COUNTS)}, derived.* EXCLUDE (row_id)
    FROM cleaned JOIN derived USING (row_id)"""
