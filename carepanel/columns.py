"""English-named constants for the registry's Portuguese column names."""

PERIOD = "yyyymm"
YEAR = "yyyy"
MONTH_OF_YEAR = "mm"
MONTH = "month_start"
RUN_DATE = "data_ingestao"

FACILITY = "co_unidade"
PERSON = "co_profissional_sus"
OCCUPATION = "co_cbo"
PUBLIC_FLAG = "tp_sus_nao_sus"
SERVICE = "co_servico"
SERVICE_CLASS = "co_classificacao"

MUNICIPALITY = "co_municipio"
FULL_CITY_CODE = "co_municipio_completo"
CITY_CODE = "co_municipio_sem_digito"
CITY = "no_municipio"
OFFICIAL_CITY = "no_municipio_ibge"
SPECIALTY = "ds_atividade_profissional"

DOCTORS = "total_profissionais"
POPULATION = "populacao"
MONTHLY_POPULATION = "populacao_mensal"
GROWTH = "growth_pct"
RATE = "profissionais_por_1000"

# Composite keys list the most selective column first: Spark sorts several times faster when it has few ties.
ASSIGNMENT_KEY = (PERSON, FACILITY, OCCUPATION, PERIOD)
SERVICE_KEY = (FACILITY, SERVICE, SERVICE_CLASS, PERIOD)
SERIES_KEY = (CITY_CODE, SPECIALTY)
PANEL_KEY = (*SERIES_KEY, MONTH)
