"""DuckDB reference SQL for the persistence forecast's evaluation metrics."""

from carepanel.plans.panel_sql import PANEL_SQL, SERIES_WINDOW_SQL

_FORECAST_PAIRS_SQL = f"""
SELECT ds_atividade_profissional, profissionais_por_1000 AS forecast, lead(profissionais_por_1000) OVER w AS actual
FROM ({PANEL_SQL}) {SERIES_WINDOW_SQL} QUALIFY forecast IS NOT NULL AND actual IS NOT NULL
"""

REGRESSION_METRICS_SQL = f"""
SELECT ds_atividade_profissional, count(*) AS n_pairs, avg(abs(actual - forecast)) AS mae,
       sqrt(avg(pow(actual - forecast, 2))) AS rmse,
       if(min(actual) = max(actual), CAST(rmse = 0 AS DOUBLE), 1 - rmse * rmse / var_pop(actual)) AS r2,
       mae <= 0.008 AND rmse <= 0.01 AND r2 >= 0.25 AS passed
FROM ({_FORECAST_PAIRS_SQL}) GROUP BY 1
"""

PRECISION_RECALL_CURVE_SQL = f"""
SELECT row_number() OVER ascending AS cutoff_no, forecast AS cutoff, CAST(sum(n) OVER ascending AS BIGINT) AS n_flagged,
       CAST(sum(positives) OVER ascending AS BIGINT) AS n_true, n_true / n_flagged AS alert_precision,
       n_true / nullif(sum(positives) OVER (), 0) AS alert_recall
FROM (SELECT forecast, count(*) AS n, count(*) FILTER (actual < 0.5) AS positives FROM ({_FORECAST_PAIRS_SQL}) GROUP BY 1)
WINDOW ascending AS (ORDER BY forecast)
"""

ALERT_RANKING_SCORES_SQL = f"""
WITH steps AS (
    SELECT alert_precision, lag(alert_precision, 1, 1) OVER ascending AS precision_before,
           alert_recall - lag(alert_recall, 1, 0) OVER ascending AS gain
    FROM ({PRECISION_RECALL_CURVE_SQL}) WINDOW ascending AS (ORDER BY cutoff)
), ranked AS (
    SELECT actual < 0.5 AS positive,
           rank() OVER (ORDER BY forecast DESC) + (count(*) OVER (PARTITION BY forecast) - 1) / 2 AS mid_rank
    FROM ({_FORECAST_PAIRS_SQL})
)
SELECT count(*) AS n_pairs, count(*) FILTER (positive) AS n_positive,
       (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * (n_pairs - n_positive), 0) AS roc_auc,
       (SELECT sum(gain * alert_precision) FROM steps) AS average_precision,
       (SELECT sum(gain * (alert_precision + precision_before) / 2) FROM steps) AS pr_area
FROM ranked
"""

ALERT_CLASS_REPORT_SQL = f"""
WITH judged AS (SELECT actual < 0.5 AS truth, forecast < 0.5 AS guess, unnest([false, true]) AS class FROM ({_FORECAST_PAIRS_SQL})),
classes AS (
    SELECT if(class, '1', '0') AS label,
           coalesce(avg(CAST(truth = class AS INT)) FILTER (guess = class), 0) AS class_precision,
           coalesce(avg(CAST(guess = class AS INT)) FILTER (truth = class), 0) AS class_recall,
           coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS f1,
           count(*) FILTER (truth = class) AS support, avg(CAST(truth = guess AS INT)) AS accuracy
    FROM judged GROUP BY class
)
FROM classes
UNION ALL
SELECT mean, sum(class_precision * weight) / sum(weight), sum(class_recall * weight) / sum(weight),
       sum(f1 * weight) / sum(weight), CAST(sum(support) AS BIGINT), max(accuracy)
FROM (SELECT *, unnest(['macro', 'weighted']) AS mean, unnest([1, support]) AS weight FROM classes) GROUP BY mean
"""
