"""The gold queries in DuckDB SQL."""

from carepanel.functions.duckdb_sql import ascii_name_sql, parse_integer_sql
from carepanel.plans.population_sql import POPULATION_MONTHLY_SQL
from carepanel.plans.silver_sql import SILVER_PROFESSIONALS_SQL, SILVER_SERVICES_SQL

_PUBLIC_DOCTORS_SQL = f"""
FROM ({SILVER_PROFESSIONALS_SQL}) WHERE tp_sus_nao_sus = 'S' AND starts_with(ds_atividade_profissional, 'MEDICO')
"""

DOCTOR_HEADCOUNTS_SQL = f"""
SELECT {parse_integer_sql("co_municipio")} AS co_municipio_sem_digito, no_municipio, ds_atividade_profissional,
       CAST(yyyymm[1:4] AS INT) AS yyyy, yyyymm[5:6] AS mm, count(DISTINCT co_profissional_sus) AS total_profissionais
FROM ({_PUBLIC_DOCTORS_SQL}) GROUP BY ALL
"""

GOLD_RATE_PANEL_SQL = f"""
SELECT h.* EXCLUDE (total_profissionais), 'S' AS tp_sus_nao_sus, total_profissionais, co_uf, no_uf, no_regiao,
       no_municipio_ibge, populacao_mensal, populacao, growth_abs, growth_pct,
       total_profissionais / nullif(populacao_mensal, 0) * 1000 AS profissionais_por_1000,
       DATE '2025-01-15' AS data_ingestao
FROM ({DOCTOR_HEADCOUNTS_SQL}) h
LEFT JOIN ({POPULATION_MONTHLY_SQL}) p
  ON p.co_municipio_sem_digito = h.co_municipio_sem_digito AND p.yyyy = h.yyyy AND p.mm = CAST(h.mm AS INT)
"""

GOLD_PROFESSIONALS_EXPORT_SQL = f"""
SELECT co_unidade, co_profissional_sus, no_profissional, co_cbo,
       if(tp_sus_nao_sus IN ('S', 'N'), tp_sus_nao_sus, NULL) AS tp_sus_nao_sus,
       ds_atividade_profissional, no_fantasia, no_bairro, {ascii_name_sql("no_municipio")} AS no_municipio,
       {parse_integer_sql("co_municipio")} AS co_municipio_sem_digito, co_sigla_estado, co_cep, ds_localidade, sk_registro,
       data_ingestao, CAST(yyyymm[1:4] AS INT) AS yyyy, yyyymm[5:6] AS mm
FROM ({SILVER_PROFESSIONALS_SQL})
"""

HEADCOUNTS_BY_LEVEL_SQL = f"""
WITH doctors AS (
    SELECT yyyymm, co_unidade, co_profissional_sus, co_sigla_estado AS state, co_municipio AS municipality,
           ds_atividade_profissional AS specialty, facility_type
    FROM ({_PUBLIC_DOCTORS_SQL})
    JOIN (SELECT yyyymm, co_unidade, min(tp_unidade) AS facility_type FROM facilities GROUP BY ALL)
    USING (yyyymm, co_unidade)
)
SELECT yyyymm, level_name, level_value, count(DISTINCT co_profissional_sus) AS n_doctors,
       count(DISTINCT co_unidade) AS n_facilities, count(*) AS n_assignments
FROM doctors UNPIVOT INCLUDE NULLS (level_value FOR level_name IN (state, municipality, specialty, facility_type))
GROUP BY ALL
"""

SERVICE_COVERAGE_SQL = f"""
SELECT c.*, populacao_mensal, n_facilities / nullif(populacao_mensal, 0) * 1000 AS facilities_per_1000
FROM (
    SELECT yyyymm, co_municipio, co_servico, count(DISTINCT co_unidade) AS n_facilities,
           count(DISTINCT co_classificacao) AS n_classes
    FROM ({SILVER_SERVICES_SQL}) GROUP BY ALL
) c
LEFT JOIN ({POPULATION_MONTHLY_SQL})
  ON co_municipio_sem_digito = {parse_integer_sql("co_municipio")} AND yyyy * 100 + mm = CAST(yyyymm AS INT)
"""

EXACT_DOCTOR_HEADCOUNTS_SQL = """
SELECT ds_atividade_profissional, period, count(*) AS n_rows, count(DISTINCT co_profissional_sus) AS doctors
FROM (
    SELECT *, unnest([yyyymm, yyyymm[1:4], 'all']) AS period
    FROM assignments JOIN (SELECT DISTINCT * FROM occupations) USING (yyyymm, co_cbo)
    WHERE tp_sus_nao_sus = 'S' AND co_profissional_sus IS NOT NULL AND starts_with(ds_atividade_profissional, 'MEDICO')
) GROUP BY ALL
"""
