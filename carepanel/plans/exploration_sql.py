"""The exploration queries in DuckDB SQL."""

from carepanel.functions.duckdb_sql import trim_whitespace_sql
from carepanel.plans.panel_sql import (
    ORDINARY_CITIES_SQL,
    PANEL_SQL,
    REPORTABLE_SQL,
    SERIES_SQL,
)

_CITY_SQL = f"upper({trim_whitespace_sql('no_municipio')})"
_CORE_ROWS_SQL = f"{PANEL_SQL} WHERE ds_atividade_profissional IN ('MEDICO CLINICO', 'MEDICO GINECOLOGISTA E OBSTETRA')"

RATE_OUTLIERS_SQL = f"""
SELECT {SERIES_SQL}, yyyy, mm, no_municipio, total_profissionais, populacao_mensal, profissionais_por_1000
FROM rate_history WHERE profissionais_por_1000 >= 10
"""

MONTHLY_MEAN_RATE_SQL = f"""
SELECT month_start, count(profissionais_por_1000) AS n_rates, avg(profissionais_por_1000) AS mean_rate
FROM ({ORDINARY_CITIES_SQL}) GROUP BY ALL
"""

CITY_MONTH_COVERAGE_SQL = f"""
SELECT no_municipio, count(DISTINCT month_start) AS n_months, min(month_start) AS first_month,
       max(month_start) AS last_month, n_months >= 24 AS has_24_months
FROM ({REPORTABLE_SQL}) WHERE populacao > 100000 GROUP BY no_municipio
"""

TOP_SPECIALTIES_BY_ROWS_SQL = """
SELECT ds_atividade_profissional, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, ds_atividade_profissional) AS INT) AS rank_no
FROM rate_history GROUP BY 1 QUALIFY rank_no <= 15
"""

TOP_CITIES_BY_RATE_SQL = f"""
SELECT no_municipio_ibge, count(*) AS n_rows, avg(profissionais_por_1000) AS mean_rate,
       CAST(row_number() OVER (ORDER BY mean_rate DESC, no_municipio_ibge) AS INT) AS rank_no
FROM ({REPORTABLE_SQL}) WHERE populacao > 100000 AND no_municipio_ibge IS NOT NULL GROUP BY 1 QUALIFY rank_no <= 15
"""

CITY_SERIES_LOOKUP_SQL = f"""
SELECT {SERIES_SQL}, month_start, no_municipio, total_profissionais, populacao_mensal, profissionais_por_1000
FROM ({_CORE_ROWS_SQL}) WHERE {_CITY_SQL} = 'SAO PAULO'
"""

CITY_SPECIALTY_PIVOT_SQL = f"""
SELECT {_CITY_SQL} AS city, month_start,
       avg(profissionais_por_1000) FILTER (ds_atividade_profissional = 'MEDICO CLINICO') AS rate_clinico,
       avg(profissionais_por_1000) FILTER (ds_atividade_profissional <> 'MEDICO CLINICO') AS rate_ginecologista,
       max(populacao_mensal) AS populacao_mensal
FROM ({_CORE_ROWS_SQL}) WHERE no_municipio IS NOT NULL GROUP BY 1, 2
"""

CITY_POPULATION_SERIES_SQL = f"""
SELECT {_CITY_SQL} AS city, month_start, max(populacao_mensal) AS populacao_mensal
FROM ({PANEL_SQL}) WHERE no_municipio IS NOT NULL GROUP BY 1, 2
"""

CITY_TOP_SPECIALTIES_SQL = f"""
WITH monthly AS (
    SELECT {_CITY_SQL} AS city, ds_atividade_profissional, month_start, avg(profissionais_por_1000) AS monthly_rate
    FROM ({PANEL_SQL}) WHERE no_municipio IS NOT NULL AND profissionais_por_1000 IS NOT NULL GROUP BY ALL
), overall AS (
    SELECT *, avg(monthly_rate) OVER (PARTITION BY city, ds_atividade_profissional) AS overall_rate FROM monthly
)
SELECT *, CAST(dense_rank() OVER (
    PARTITION BY city ORDER BY round(overall_rate, 9) DESC, ds_atividade_profissional) AS INT) AS rank_no
FROM overall QUALIFY rank_no <= 6
"""

COHORT_CSV_EXPORT_SQL = f"""
SELECT if(populacao > 100000, 'above_100k', 'below_100k') AS cohort, * REPLACE (
    nullif(no_municipio, '') AS no_municipio, nullif(ds_atividade_profissional, '') AS ds_atividade_profissional,
    nullif(tp_sus_nao_sus, '') AS tp_sus_nao_sus, nullif(no_uf, '') AS no_uf, nullif(no_regiao, '') AS no_regiao,
    nullif(no_municipio_ibge, '') AS no_municipio_ibge)
FROM ({REPORTABLE_SQL}) WHERE populacao <> 100000
"""
