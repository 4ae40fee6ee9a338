"""DuckDB SQL versions of the silver queries. These join first, then deduplicate by ascending sort order."""

from carepanel.functions.duckdb_sql import parse_integer_sql

IN_STATE_SQL = f"{parse_integer_sql('co_estado_gestor')} = 35"

_FACILITY_LOOKUP_SQL = f"""
SELECT f.*, co_municipio, no_municipio, co_sigla_estado
FROM facilities f JOIN municipalities m ON co_municipio_gestor = co_municipio AND f.yyyymm = m.yyyymm
WHERE {IN_STATE_SQL}
"""

SILVER_PROFESSIONALS_SQL = f"""
SELECT co_unidade, co_profissional_sus, no_profissional, co_cbo, tp_sus_nao_sus, ds_atividade_profissional,
       no_fantasia, no_bairro, no_municipio, co_municipio, co_sigla_estado, co_cep,
       concat(co_cep, ',', no_municipio, ',', co_sigla_estado, ',Brasil') AS ds_localidade,
       concat(co_unidade, '_', co_profissional_sus, '_', co_cbo) AS sk_registro,
       DATE '2025-01-15' AS data_ingestao, yyyymm
FROM assignments
JOIN ({_FACILITY_LOOKUP_SQL}) USING (yyyymm, co_unidade)
JOIN occupations USING (yyyymm, co_cbo)
JOIN professionals USING (yyyymm, co_profissional_sus)
QUALIFY row_number() OVER (
    PARTITION BY yyyymm, co_unidade, co_profissional_sus, co_cbo
    ORDER BY no_profissional, tp_sus_nao_sus, ds_atividade_profissional, no_fantasia, no_bairro, no_municipio,
             co_municipio, co_sigla_estado, co_cep) = 1
"""

SILVER_SERVICES_SQL = f"""
SELECT co_unidade, no_municipio, co_municipio, co_servico, co_classificacao, ds_classificacao_servico,
       concat(co_unidade, '_', co_servico, '_', co_classificacao) AS sk_registro,
       DATE '2025-01-15' AS data_ingestao, s.yyyymm
FROM facility_services s
JOIN ({_FACILITY_LOOKUP_SQL}) USING (yyyymm, co_unidade)
JOIN service_classes c
  ON c.yyyymm = s.yyyymm AND co_servico = co_servico_especializado AND co_classificacao = co_classificacao_servico
QUALIFY row_number() OVER (
    PARTITION BY s.yyyymm, co_unidade, co_servico, co_classificacao
    ORDER BY no_municipio, co_municipio, ds_classificacao_servico) = 1
"""
