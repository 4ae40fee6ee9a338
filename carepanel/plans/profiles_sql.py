"""DuckDB SQL versions of the rate panel profiling queries."""

from itertools import product

from carepanel.functions.bands import CITY_SIZE_BANDS, RATE_BANDS
from carepanel.plans.features_sql import (
    PANEL_BUCKETS_SQL,
    ROLLING_RATE_MEANS_SQL,
    SHORTAGE_FEATURES_SQL,
)
from carepanel.plans.panel_sql import ORDINARY_CITIES_SQL, PANEL_SQL, SERIES_SQL

_RATES_SQL = f"SELECT profissionais_por_1000 AS v FROM ({ORDINARY_CITIES_SQL}) WHERE v IS NOT NULL"
_BASIC_MEASURES = (
    "populacao",
    "growth_pct",
    "total_profissionais",
    "profissionais_por_1000",
)


def _city_sizes(condition: str) -> str:
    named_cities_sql = f"FROM ({ORDINARY_CITIES_SQL}) WHERE no_municipio IS NOT NULL"
    return f"SELECT max(populacao) AS v {named_cities_sql} AND {condition} GROUP BY no_municipio"


def _histograms(**scopes: str) -> str:
    values_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS scope, CAST(v AS DOUBLE) AS v FROM ({sql})"
        for name, sql in scopes.items()
    )
    return f"""
    WITH scoped AS ({values_sql}),
    extents AS (SELECT scope, min(v) AS low, (max(v) - min(v)) / 50 AS width, count(*) AS n FROM scoped GROUP BY scope),
    bins AS (SELECT *, if(width = 0, 1, 50) AS last_bin, unnest(generate_series(1, last_bin)) AS bin_no FROM extents)
    SELECT bins.scope, CAST(bin_no AS INT) AS bin_no, low + (bin_no - 1) * width AS bin_low,
           low + bin_no * width AS bin_high, count(v) AS n_values, 100 * count(v) / any_value(n) AS pct
    FROM bins LEFT JOIN scoped
      ON bins.scope = scoped.scope AND v >= low + (bin_no - 1) * width
     AND (v < low + bin_no * width OR bin_no = last_bin)
    GROUP BY ALL
    """


def _pearson(a: str, b: str) -> str:
    return f"if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL)"


def _correlations(source_sql: str, columns: tuple[str, ...]) -> str:
    pair_queries = (
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs, {_pearson(a, b)} AS correlation
            FROM measured WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a, b in product(columns, repeat=2)
    )
    return f"WITH measured AS MATERIALIZED ({source_sql}) {' UNION ALL '.join(pair_queries)}"


NULL_PROFILE_SQL = """
SELECT column_name, count(*) AS n_rows, count(*) FILTER (is_null) AS n_null
FROM (SELECT COLUMNS(*) IS NULL FROM rate_history) UNPIVOT (is_null FOR column_name IN (COLUMNS(*))) GROUP BY ALL
"""

DESCRIBE_NUMERIC_SQL = """
SELECT column_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT CAST(COLUMNS('^(co_|yyyy|mm|total_|populacao|growth_|profissionais_)') AS DOUBLE) FROM rate_history)
UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))) GROUP BY ALL
"""

RATE_HISTOGRAM_SQL = _histograms(all=_RATES_SQL, below_half=f"{_RATES_SQL} AND v < 0.5")

CITY_POPULATION_HISTOGRAM_SQL = _histograms(
    all=_city_sizes("populacao IS NOT NULL"),
    small=_city_sizes("populacao <= 20000"),
    middle=_city_sizes("populacao >= 50000 AND populacao < 200000"),
)

RATE_DENSITY_CURVE_SQL = f"""
WITH rates AS (
    SELECT v, min(v) OVER () AS low, max(v) OVER () AS high, stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM ({_RATES_SQL}) WHERE v < 0.5
), points AS (SELECT *, unnest(range(200)) AS i FROM rates WHERE low < high)
SELECT CAST(i + 1 AS INT) AS point_no, x AS rate_point,
       avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       h AS bandwidth
FROM (SELECT *, low + i * (high - low) / 199 AS x FROM points) GROUP BY ALL
"""

SHARE_BELOW_LIMITS_SQL = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, CAST({limit} AS DOUBLE) AS limit_value, count(v) AS n_values,
               count(*) FILTER (v < {limit}) AS n_below, 100 * n_below / nullif(n_values, 0) AS pct_below
        FROM ({values_sql})"""
    for measure, values_sql, limit in (
        ("rate", _RATES_SQL, 0.5),
        ("low_rate", f"{_RATES_SQL} AND v < 0.5", 0.2),
        ("city_population", _city_sizes("true"), 20000),
    )
)

RATE_BOX_SUMMARY_SQL = f"""
WITH rates AS (SELECT pop_bucket, profissionais_por_1000 AS v FROM ({PANEL_BUCKETS_SQL}) WHERE v < 0.5),
boxes AS (
    SELECT pop_bucket, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
    FROM rates GROUP BY ALL
)
SELECT pop_bucket, count(*) AS n_values, q1, q2, q3, min(v) FILTER (fenced) AS whisker_low,
       max(v) FILTER (fenced) AS whisker_high, count(*) FILTER (NOT fenced) AS n_outliers
FROM (
    SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS fenced FROM rates JOIN boxes USING (pop_bucket)
)
GROUP BY ALL
"""

CORRELATION_MATRIX_SQL = _correlations(
    f"{ORDINARY_CITIES_SQL} AND populacao < 100000 AND growth_pct > 0", _BASIC_MEASURES
)

FEATURE_CORRELATIONS_SQL = _correlations(
    SHORTAGE_FEATURES_SQL,
    _BASIC_MEASURES
    + (
        "growth_abs",
        "mes_sin",
        "mes_cos",
        "lag2",
        "lag3",
        "diff1",
        "rolling6",
        "pop_growth_interaction",
    ),
)


def _band_correlations(
    band: str, labels: tuple[str, ...], condition: str = "true"
) -> str:
    return f"""
WITH measured AS (
    SELECT {band} AS own_band, r.profissionais_por_1000, growth_pct, CAST(time_index AS DOUBLE) AS time_index,
           lag1, rolling3, rolling6, rolling12, rolling24
    FROM ({ROLLING_RATE_MEANS_SQL}) r
    JOIN ({PANEL_BUCKETS_SQL}) USING ({SERIES_SQL}, month_start)
    JOIN ({PANEL_SQL}) p USING ({SERIES_SQL}, month_start)
    WHERE {condition}
), per_label AS (
    SELECT *, unnest({list(labels)}) AS {band}
    FROM measured UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS(* EXCLUDE (own_band))))
)
SELECT {band}, measure, count(v) AS n_pairs, count(*) FILTER (indicator = 1) AS n_in_bucket,
       {_pearson("indicator", "v")} AS correlation
FROM (SELECT *, if(v IS NULL, NULL, CAST(own_band IS NOT DISTINCT FROM {band} AS INT)) AS indicator FROM per_label)
GROUP BY ALL
"""


_MID_CITY_SHORTAGE_FILTER = """
    p.populacao >= 20000 AND p.populacao < 200000 AND p.profissionais_por_1000 > 0 AND p.profissionais_por_1000 < 0.5
"""

BUCKET_CORRELATIONS_SQL = _band_correlations("pop_bucket", CITY_SIZE_BANDS.labels)

SHORTAGE_SIZE_BAND_CORRELATIONS_SQL = _band_correlations(
    "pop_bucket", CITY_SIZE_BANDS.labels, _MID_CITY_SHORTAGE_FILTER
)

SHORTAGE_RATE_BAND_CORRELATIONS_SQL = _band_correlations(
    "prof_bucket", RATE_BANDS.labels, _MID_CITY_SHORTAGE_FILTER
)
