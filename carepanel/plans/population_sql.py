"""The population queries in DuckDB SQL."""

from carepanel.functions.duckdb_sql import ascii_name_sql, parse_integer_sql

POPULATION_CLEANED_SQL = r"""
WITH cells AS (
    SELECT co_municipio_completo, CAST(year_column[5:] AS INT) AS yyyy, raw_value,
           regexp_replace(raw_value, '[^0-9,-]', '', 'g') AS bare
    FROM population_wide UNPIVOT INCLUDE NULLS (raw_value FOR year_column IN (COLUMNS('^ano_')))
), parsed AS (
    SELECT *, TRY_CAST(replace(regexp_extract(bare, '^-?(\d+,?\d*|,\d+)$'), ',', '.') AS DECIMAL(30, 12)) AS v
    FROM cells
), flagged AS (
    SELECT *, coalesce(median(v) OVER () >= 1000 AND v < 100 AND abs(v - trunc(v)) > 1e-9, false) AS scale_repaired
    FROM parsed
), scaled AS (
    SELECT *, CAST(if(scale_repaired, 10 * round_even(v * 100, 0), round_even(v, 0)) AS BIGINT) AS whole,
           length(CAST(abs(whole) AS VARCHAR)) AS digits
    FROM flagged
), usual AS (
    SELECT co_municipio_completo, digits AS usual_digits FROM scaled WHERE digits IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY co_municipio_completo ORDER BY count(*) DESC, digits) = 1
)
SELECT co_municipio_completo, yyyy, raw_value,
       whole * CASE usual_digits - digits WHEN 1 THEN 10 WHEN 2 THEN 100 ELSE 1 END AS populacao,
       scale_repaired, coalesce(usual_digits - digits IN (1, 2), false) AS digits_repaired
FROM scaled LEFT JOIN usual USING (co_municipio_completo)
"""

POPULATION_IMPUTED_SQL = f"""
WITH cleaned AS ({POPULATION_CLEANED_SQL}),
years AS (
    SELECT co_municipio_completo, CAST(unnest(generate_series(min(yyyy), max(yyyy))) AS INT) AS yyyy
    FROM cleaned GROUP BY 1
), anchors AS (SELECT co_municipio_completo AS code, yyyy AS y, populacao AS p FROM cleaned WHERE populacao > 0)
SELECT co_municipio_completo, yyyy, no_municipio, co_uf, no_uf, no_regiao,
       coalesce(populacao, CAST(round_even(a.p * pow(b.p / a.p, (yyyy - a.y) / (b.y - a.y)), 0) AS BIGINT), a.p, b.p)
           AS populacao,
       populacao IS NULL AS imputed
FROM years
JOIN population_wide USING (co_municipio_completo)
LEFT JOIN cleaned USING (co_municipio_completo, yyyy)
ASOF LEFT JOIN anchors a ON a.code = co_municipio_completo AND yyyy > a.y
ASOF LEFT JOIN anchors b ON b.code = co_municipio_completo AND yyyy < b.y
"""

POPULATION_MONTHLY_SQL = f"""
WITH yearly AS ({POPULATION_IMPUTED_SQL}),
anchors AS (
    SELECT co_municipio_completo, make_date(yyyy, 1, 1) AS d0, populacao AS p0,
           lead(d0) OVER w AS d1, lead(p0) OVER w AS p1
    FROM yearly WHERE populacao >= 0 WINDOW w AS (PARTITION BY co_municipio_completo ORDER BY yyyy)
), months AS (
    SELECT *, CAST(unnest(range(d0, coalesce(d1, d0 + INTERVAL 1 YEAR), INTERVAL 1 MONTH)) AS DATE) AS d FROM anchors
), spread AS (
    SELECT co_municipio_completo, CAST(year(d) AS INT) AS yyyy, CAST(month(d) AS INT) AS mm, (d - d0) / (d1 - d0) AS f,
           if(d1 IS NULL, p0, CAST(round_even(pow(p0, 1 - f) * pow(p1, f), 0) AS BIGINT)) AS populacao_mensal
    FROM months
)
SELECT CAST(co_municipio_completo AS BIGINT) // 10 AS co_municipio_sem_digito, yyyy, mm,
       {ascii_name_sql("no_municipio")} AS no_municipio_ibge, {parse_integer_sql("co_uf")} AS co_uf, no_uf, no_regiao,
       populacao, imputed, populacao_mensal,
       populacao_mensal - lag(populacao_mensal) OVER w AS growth_abs,
       growth_abs / nullif(lag(populacao_mensal) OVER w, 0) AS growth_pct
FROM spread JOIN yearly USING (co_municipio_completo, yyyy)
WINDOW w AS (PARTITION BY co_municipio_completo ORDER BY yyyy, mm)
"""

POPULATION_MONTHLY_LINEAR_SQL = f"""
WITH spans AS (
    SELECT co_municipio_completo, yyyy AS y0, populacao AS p0, lead(yyyy) OVER w AS y1,
           (lead(populacao) OVER w - populacao) / (12 * (y1 - y0)) AS step
    FROM ({POPULATION_CLEANED_SQL}) WHERE populacao IS NOT NULL
    WINDOW w AS (PARTITION BY co_municipio_completo ORDER BY yyyy)
), months AS (
    SELECT *, lag(step, 1, 0) OVER (PARTITION BY co_municipio_completo ORDER BY y0) AS last_step,
           unnest(generate_series(1, 12 * coalesce(y1 - y0, 1))) AS k
    FROM spans
)
SELECT co_municipio_completo, CAST(y0 + (k - 1) // 12 AS INT) AS yyyy, CAST((k - 1) % 12 + 1 AS INT) AS mm,
       CAST(round_even(if(y1 IS NULL, p0, p0 + step * k), 0) AS BIGINT) AS populacao_constant,
       CAST(round_even(p0 + if(y1 IS NULL, last_step, step) * k, 0) AS BIGINT) AS populacao_extrapolated
FROM months
"""
