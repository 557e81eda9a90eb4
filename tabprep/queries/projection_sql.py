"""DuckDB SQL equivalents of the queries in ``tabprep.queries.projection``."""

from tabprep.queries.shared_sql import VILLAGE_CTES, render_per_column, z_score
from tabprep.recaps import VILLAGE_FEATURES

FEATURE_MATRIX = f"""WITH {VILLAGE_CTES} SELECT row_id, {render_per_column(z_score("@") + " AS @", VILLAGE_FEATURES)} FROM zeroed"""
