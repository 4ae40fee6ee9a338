"""DuckDB SQL versions of the data quality queries."""

from carepanel.plans.gold_sql import GOLD_RATE_PANEL_SQL
from carepanel.plans.silver_sql import IN_STATE_SQL

POPULATION_MISS_RATE_SQL = f"""
SELECT coalesce(period, 'all') AS yyyymm, count(*) AS n_rows, count(*) - count(no_municipio_ibge) AS n_missing,
       count(*) - count(profissionais_por_1000) AS n_without_rate, 100 * n_missing / nullif(n_rows, 0) AS pct_missing,
       count(DISTINCT co_municipio_sem_digito) FILTER (no_municipio_ibge IS NULL) AS n_municipalities_missing
FROM (SELECT *, yyyy || mm AS period FROM ({GOLD_RATE_PANEL_SQL})) GROUP BY ROLLUP (period)
"""

UNMATCHED_MUNICIPALITIES_SQL = f"""
SELECT co_municipio_sem_digito, no_municipio, count(DISTINCT yyyy || mm) AS n_months, min(yyyy || mm) AS first_yyyymm,
       max(yyyy || mm) AS last_yyyymm, count(*) AS n_rows
FROM ({GOLD_RATE_PANEL_SQL}) WHERE populacao_mensal IS NULL GROUP BY 1, 2
"""

SILVER_ROW_ACCOUNTING_SQL = f"""
WITH in_state AS (FROM facilities WHERE {IN_STATE_SQL}),
located AS (FROM in_state f SEMI JOIN municipalities m ON co_municipio_gestor = co_municipio AND f.yyyymm = m.yyyymm),
fates AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM occupations x WHERE x.yyyymm = a.yyyymm AND x.co_cbo = a.co_cbo) THEN 'occupation'
        WHEN NOT EXISTS (FROM facilities x WHERE x.yyyymm = a.yyyymm AND x.co_unidade = a.co_unidade) THEN 'facility'
        WHEN NOT EXISTS (FROM in_state x WHERE x.yyyymm = a.yyyymm AND x.co_unidade = a.co_unidade) THEN 'state'
        WHEN NOT EXISTS (FROM located x WHERE x.yyyymm = a.yyyymm AND x.co_unidade = a.co_unidade) THEN 'municipality'
        WHEN NOT EXISTS (
            FROM professionals x WHERE x.yyyymm = a.yyyymm AND x.co_profissional_sus = a.co_profissional_sus)
            THEN 'person'
        ELSE 'matched' END AS fate
    FROM assignments a
)
SELECT yyyymm, count(*) AS n_raw,
       count(*) FILTER (fate = 'occupation') AS n_no_occupation,
       count(*) FILTER (fate = 'facility') AS n_no_facility,
       count(*) FILTER (fate = 'state') AS n_other_state,
       count(*) FILTER (fate = 'municipality') AS n_no_municipality,
       count(*) FILTER (fate = 'person') AS n_no_person,
       count(*) FILTER (fate = 'matched')
           - count(DISTINCT (co_unidade, co_profissional_sus, co_cbo)) FILTER (fate = 'matched') AS n_repeated,
       count(DISTINCT (co_unidade, co_profissional_sus, co_cbo)) FILTER (fate = 'matched') AS n_kept
FROM fates GROUP BY yyyymm
"""

ASSIGNMENT_KEY_CONFLICTS_SQL = """
SELECT yyyymm, co_unidade, co_profissional_sus, co_cbo, count(*) AS n_rows,
       count(*) FILTER (tp_sus_nao_sus = 'S') AS n_public, count(*) FILTER (tp_sus_nao_sus = 'N') AS n_private,
       count(*) FILTER (coalesce(tp_sus_nao_sus NOT IN ('S', 'N'), true)) AS n_invalid
FROM assignments WHERE co_unidade IS NOT NULL AND co_profissional_sus IS NOT NULL AND co_cbo IS NOT NULL
GROUP BY ALL HAVING n_public > 0 AND n_private + n_invalid > 0
"""

SNAPSHOT_DISTINCT_COUNTS_SQL = """
SELECT yyyymm, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows,
       count(DISTINCT co_unidade) AS n_facilities, count(DISTINCT co_profissional_sus) AS n_persons,
       count(DISTINCT co_cbo) AS n_occupations
FROM (SELECT *, count(*) AS copies FROM assignments GROUP BY ALL) GROUP BY yyyymm
"""
