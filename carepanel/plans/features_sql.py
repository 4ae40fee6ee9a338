"""The feature tables in DuckDB SQL."""

from carepanel.functions.bands import CITY_SIZE_BANDS
from carepanel.plans.panel_sql import (
    LARGE_GROWING_CITIES_SQL,
    ORDINARY_CITIES_SQL,
    PANEL_SQL,
    SERIES_SQL,
    SERIES_WINDOW_SQL,
)

_KEY_SQL = f"{SERIES_SQL}, month_start"
_SHORTAGE_FEATURES = (
    "lag1",
    "lag2",
    "lag3",
    "rolling6",
    "diff1",
    "populacao",
    "growth_pct",
    "mes_sin",
    "mes_cos",
)


def _mean_of_lags(first_lag: int, n_lags: int) -> str:
    return f"({' + '.join(f'lag(profissionais_por_1000, {first_lag + n}) OVER w' for n in range(n_lags))}) / {n_lags}"


def _indicator(band: str) -> str:
    suffix = band.lower().replace("-", "_").replace(".", "_")
    return f"CASE WHEN pop_bucket = '{band}' THEN 1 ELSE 0 END AS pop_{suffix}"


def _standardized(feature: str) -> str:
    mean, stddev = (
        f"{agg_func}({feature}) FILTER (split = 'train') OVER ()"
        for agg_func in ("avg", "stddev_pop")
    )
    return f"({feature} - {mean}) / if({stddev} = 0, 1, {stddev}) AS z_{feature}"


ROLLING_RATE_MEANS_SQL = f"""
SELECT {_KEY_SQL}, profissionais_por_1000, CAST(row_number() OVER w AS INT) AS time_index,
       lag(profissionais_por_1000) OVER w AS lag1, {_mean_of_lags(0, 3)} AS rolling3, {_mean_of_lags(0, 6)} AS rolling6,
       {_mean_of_lags(0, 12)} AS rolling12, {_mean_of_lags(0, 24)} AS rolling24
FROM ({ORDINARY_CITIES_SQL}) {SERIES_WINDOW_SQL}
"""

PANEL_BUCKETS_SQL = f"""
SELECT {_KEY_SQL}, populacao, profissionais_por_1000,
       CASE WHEN populacao < 0 THEN NULL
            WHEN populacao <= 10000 THEN '0-10k' WHEN populacao <= 20000 THEN '10-20k'
            WHEN populacao <= 30000 THEN '20-30k' WHEN populacao <= 40000 THEN '30-40k'
            WHEN populacao <= 50000 THEN '40-50k' WHEN populacao <= 70000 THEN '50-70k'
            WHEN populacao <= 100000 THEN '70-100k' WHEN populacao <= 200000 THEN '100-200k'
            WHEN populacao <= 300000 THEN '200-300k' WHEN populacao <= 400000 THEN '300-400k'
            WHEN populacao <= 500000 THEN '400-500k' WHEN populacao <= 700000 THEN '500-700k'
            WHEN populacao <= 1000000 THEN '700k-1M' WHEN populacao <= 1500000 THEN '1M-1.5M' END AS pop_bucket,
       CASE WHEN profissionais_por_1000 > 0.5 THEN '0.5+'
            WHEN profissionais_por_1000 >= 0 THEN printf('%.3f-%.3f', edges_below / 100, (edges_below + 1) / 100)
       END AS prof_bucket
FROM (
    SELECT *, len([i FOR i IN range(1, 51) IF i * CAST(0.01 AS DOUBLE) < profissionais_por_1000]) AS edges_below
    FROM ({ORDINARY_CITIES_SQL})
)
"""

SIZE_BAND_INDICATORS_SQL = f"""
SELECT {_KEY_SQL}, profissionais_por_1000, {", ".join(map(_indicator, CITY_SIZE_BANDS.labels))} FROM ({PANEL_BUCKETS_SQL})
"""

RATE_MODEL_FEATURES_SQL = f"""
WITH complete AS (
    SELECT {_KEY_SQL}, no_municipio, populacao_mensal, growth_pct, profissionais_por_1000,
           CAST(row_number() OVER w AS INT) AS time_index, lag(profissionais_por_1000) OVER w AS lag1,
           {_mean_of_lags(0, 3)} AS rolling3
    FROM ({ORDINARY_CITIES_SQL}) WHERE populacao_mensal >= 50000 AND profissionais_por_1000 <= 10 {SERIES_WINDOW_SQL}
    QUALIFY no_municipio IS NOT NULL AND growth_pct IS NOT NULL AND rolling3 IS NOT NULL
)
SELECT *, if(dense_rank() OVER (ORDER BY month_start) <= 4 * count(DISTINCT month_start) OVER () // 5, 'train', 'test')
    AS split
FROM complete
"""

ENCODE_CATEGORIES_SQL = f"""
WITH features AS ({RATE_MODEL_FEATURES_SQL}),
cities AS (
    SELECT no_municipio, rank() OVER (ORDER BY no_municipio) - 1 AS slot FROM features WHERE split = 'train' GROUP BY 1
),
specialties AS (
    SELECT ds_atividade_profissional,
           (SELECT count(*) FROM cities) + rank() OVER (ORDER BY ds_atividade_profissional) - 1 AS slot
    FROM features WHERE split = 'train' GROUP BY 1
)
SELECT {_KEY_SQL}, split,
       CAST((SELECT count(*) FROM cities) + (SELECT count(*) FROM specialties) + 5 AS INT) AS vector_size,
       CAST(cities.slot AS INT) AS city_slot, CAST(specialties.slot AS INT) AS specialty_slot,
       [populacao_mensal, growth_pct, lag1, rolling3, time_index] AS numeric_values
FROM features LEFT JOIN cities USING (no_municipio) LEFT JOIN specialties USING (ds_atividade_profissional)
"""

CITY_ROW_SPLIT_SQL = f"""
SELECT {_KEY_SQL}, no_municipio,
       row_number() OVER (city ORDER BY month_start, ds_atividade_profissional, co_municipio_sem_digito) AS row_no,
       count(*) OVER city AS n_city_rows, if(row_no <= 4 * n_city_rows // 5, 'train', 'test') AS split
FROM ({ROLLING_RATE_MEANS_SQL}) JOIN ({PANEL_SQL}) USING ({_KEY_SQL})
WHERE rolling3 IS NOT NULL AND no_municipio IS NOT NULL AND populacao_mensal IS NOT NULL AND growth_pct IS NOT NULL
  AND populacao BETWEEN 0 AND 1500000
WINDOW city AS (PARTITION BY no_municipio)
QUALIFY count(DISTINCT month_start) OVER city >= 24
"""

SHORTAGE_FEATURES_SQL = f"""
SELECT {_KEY_SQL}, no_municipio, total_profissionais, populacao, populacao_mensal, growth_abs, growth_pct,
       profissionais_por_1000, lag(profissionais_por_1000, 1) OVER w AS lag1,
       lag(profissionais_por_1000, 2) OVER w AS lag2, lag(profissionais_por_1000, 3) OVER w AS lag3,
       profissionais_por_1000 - lag1 AS diff1, {_mean_of_lags(1, 6)} AS rolling6,
       round(sin(2 * pi() * mm / 12), 12) AS mes_sin, round(cos(2 * pi() * mm / 12), 12) AS mes_cos,
       populacao_mensal * growth_pct AS pop_growth_interaction
FROM ({LARGE_GROWING_CITIES_SQL}) {SERIES_WINDOW_SQL}
"""

SHORTAGE_TRAINING_SET_SQL = f"""
WITH labelled AS (
    SELECT {_KEY_SQL}, {", ".join(_SHORTAGE_FEATURES)}, lead(profissionais_por_1000) OVER w AS y_next,
           CAST(y_next < 0.5 AS INT) AS target
    FROM ({SHORTAGE_FEATURES_SQL}) {SERIES_WINDOW_SQL}
    QUALIFY y_next + lag1 + lag2 + lag3 + rolling6 + diff1 IS NOT NULL
), divided AS (
    SELECT *, if(month_start < max(month_start) OVER () - INTERVAL 6 MONTH, 'train', 'valid') AS split FROM labelled
)
SELECT *, count(*) FILTER (split = 'train' AND target = 0) OVER ()
          / (count(*) FILTER (split = 'train' AND target = 1) OVER () + 1e-9) AS pos_weight
FROM divided
"""

QUARTILE_SHORTAGE_TRAINING_SET_SQL = f"""
WITH limited AS (
    SELECT *, coalesce(quantile_cont(y_next, 0.25) FILTER (split = 'train') OVER (), 0.5) AS threshold
    FROM ({SHORTAGE_TRAINING_SET_SQL})
), relabelled AS (
    SELECT * REPLACE (CAST(y_next < threshold AS INT) AS target) FROM limited
)
SELECT * REPLACE (
    count(*) FILTER (split = 'train' AND target = 0) OVER ()
    / (count(*) FILTER (split = 'train' AND target = 1) OVER () + 1e-9) AS pos_weight
)
FROM relabelled
"""

STANDARDIZE_FEATURES_SQL = f"""
SELECT {_KEY_SQL}, split, if(abs(COLUMNS('^z_')) < 1e-9, 0, COLUMNS('^z_'))
FROM (SELECT *, {", ".join(map(_standardized, _SHORTAGE_FEATURES))} FROM ({SHORTAGE_TRAINING_SET_SQL}))
"""

SERIES_LATEST_STATE_SQL = f"""
SELECT {SERIES_SQL}, max(month_start) AS last_month, last(no_municipio ORDER BY month_start) AS no_municipio,
       last(profissionais_por_1000 ORDER BY month_start) AS last_rate, count(profissionais_por_1000) AS n_rates,
       list_filter(list(profissionais_por_1000 ORDER BY month_start), lambda rate: rate IS NOT NULL)[-6:]
           AS recent_rates,
       list_avg(recent_rates) AS recent_mean,
       coalesce(arg_max(populacao, month_start), 0) AS populacao,
       coalesce(arg_max(growth_pct, month_start), 0) AS growth_pct
FROM ({PANEL_SQL}) GROUP BY 1, 2
"""
