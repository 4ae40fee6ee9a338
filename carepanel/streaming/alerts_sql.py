"""DuckDB reference query for the expected contents of the shortage alerts table."""

from carepanel.plans.panel_sql import PANEL_SQL, SERIES_SQL

SHORTAGE_ALERTS_SQL = f"""
SELECT {SERIES_SQL}, max(month_start) AS last_month, arg_max(profissionais_por_1000, month_start) AS last_rate,
       last_rate < 0.5 AS alert, count(*) AS n_months, count(*) FILTER (profissionais_por_1000 < 0.5) AS n_months_below,
       min(month_start) FILTER (profissionais_por_1000 < 0.5) AS first_month_below
FROM ({PANEL_SQL}) WHERE profissionais_por_1000 IS NOT NULL GROUP BY 1, 2
"""
