"""DuckDB SQL for the rate panel with ``month_start`` and its city cohorts."""

PANEL_SQL = "SELECT *, make_date(yyyy, mm, 1) AS month_start FROM rate_history"

ORDINARY_CITIES_SQL = (
    f"{PANEL_SQL} WHERE coalesce(no_municipio NOT IN ('SAO PAULO', 'JERIQUARA'), true)"
)

REPORTABLE_SQL = f"""
{PANEL_SQL}
WHERE no_municipio NOT IN ('SAO PAULO', 'JERIQUARA') AND profissionais_por_1000 IS NOT NULL AND growth_pct > 0
"""

LARGE_GROWING_CITIES_SQL = (
    f"{ORDINARY_CITIES_SQL} AND populacao >= 100000 AND growth_pct > 0"
)

SERIES_SQL = "co_municipio_sem_digito, ds_atividade_profissional"

SERIES_WINDOW_SQL = f"WINDOW w AS (PARTITION BY {SERIES_SQL} ORDER BY month_start)"
