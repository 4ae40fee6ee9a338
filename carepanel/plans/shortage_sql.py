"""DuckDB SQL versions of the shortage queries that do not require a model."""

from carepanel.plans.panel_sql import LARGE_GROWING_CITIES_SQL, SERIES_SQL

SPECIALTY_THRESHOLDS_SQL = f"""
SELECT ds_atividade_profissional, count(profissionais_por_1000) AS n_rates,
       coalesce(quantile_cont(profissionais_por_1000, 0.25), 0.5) AS threshold
FROM ({LARGE_GROWING_CITIES_SQL}) GROUP BY ALL
"""

_SERIES_STATUS_SQL = f"""
SELECT s.*, threshold AS limiar_usado,
       if(profissionais_por_1000 > threshold, 0, threshold - profissionais_por_1000) AS gap_por_1000,
       CAST(coalesce(ceil(gap_por_1000 * populacao_mensal / 1000), 0) AS BIGINT) AS faltam_profissionais
FROM (
    SELECT *, arg_max(profissionais_por_1000, month_start) OVER series AS last_known_rate
    FROM ({LARGE_GROWING_CITIES_SQL}) WINDOW series AS (PARTITION BY {SERIES_SQL})
    QUALIFY month_start = max(month_start) OVER series
) s JOIN ({SPECIALTY_THRESHOLDS_SQL}) USING (ds_atividade_profissional)
"""

TOP_DEFICITS_SQL = f"""
SELECT {SERIES_SQL}, CAST(row_number() OVER (ORDER BY faltam_profissionais DESC, {SERIES_SQL}) AS INT) AS rank_no,
       coalesce(no_municipio, CAST(co_municipio_sem_digito AS VARCHAR)) || ' — ' || ds_atividade_profissional AS label,
       profissionais_por_1000, limiar_usado, gap_por_1000, faltam_profissionais
FROM ({_SERIES_STATUS_SQL}) WHERE last_known_rate < limiar_usado QUALIFY rank_no <= 20
"""

TOP_GAPS_PER_CITY_SQL = f"""
SELECT {SERIES_SQL}, CAST(row_number() OVER (
           PARTITION BY co_municipio_sem_digito ORDER BY gap_por_1000 DESC NULLS LAST, ds_atividade_profissional
       ) AS INT) AS rank_no,
       no_municipio, profissionais_por_1000, limiar_usado, gap_por_1000
FROM ({_SERIES_STATUS_SQL}) QUALIFY rank_no <= 25
"""
