"""DuckDB reference SQL for alert model input drift. Compares the empirical CDFs at every value in either sample."""

from carepanel.plans.features_sql import SHORTAGE_TRAINING_SET_SQL

ALERT_DRIFT_MONITOR_SQL = f"""
WITH measured AS (
    FROM (
        SELECT month_start, split, CAST(target AS DOUBLE) AS target, lag1, lag2, lag3, growth_pct
        FROM ({SHORTAGE_TRAINING_SET_SQL})
    ) UNPIVOT (v FOR measure IN (target, lag1, lag2, lag3, growth_pct))
), both_sets AS (
    SELECT month_start, split, measure, v, true AS own FROM measured
    UNION ALL
    SELECT months.month_start, months.split, measure, v, false
    FROM (SELECT DISTINCT month_start, split, measure FROM measured) months
    JOIN (FROM measured WHERE split = 'train') USING (measure)
), gaps AS (
    SELECT *, count(*) FILTER (own) OVER so_far / count(*) FILTER (own) OVER whole
              - count(*) FILTER (NOT own) OVER so_far / nullif(count(*) FILTER (NOT own) OVER whole, 0) AS gap
    FROM both_sets WINDOW whole AS (PARTITION BY month_start, measure),
                          so_far AS (PARTITION BY month_start, measure ORDER BY v)
)
SELECT month_start, measure, split, count(*) FILTER (own) AS n_rows, count(*) FILTER (NOT own) AS n_train,
       avg(v) FILTER (own) AS month_mean, avg(v) FILTER (NOT own) AS train_mean, max(abs(gap)) AS ks_distance
FROM gaps GROUP BY ALL
"""
