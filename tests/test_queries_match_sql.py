"""Check that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from carepanel.plans import (
    alert_cycle,
    alert_cycle_sql,
    alerts,
    alerts_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    gold,
    gold_sql,
    population,
    population_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    shortage,
    shortage_sql,
    silver,
    silver_sql,
)
from carepanel.streaming import alerts as alert_stream
from carepanel.streaming import alerts_sql as alert_stream_sql
from carepanel.streaming import registry as registry_streams
from tests.support import assert_matches_sql

QUERIES = {
    silver.silver_professionals: silver_sql.SILVER_PROFESSIONALS_SQL,
    silver.silver_services: silver_sql.SILVER_SERVICES_SQL,
    population.population_cleaned: population_sql.POPULATION_CLEANED_SQL,
    population.population_imputed: population_sql.POPULATION_IMPUTED_SQL,
    population.population_monthly: population_sql.POPULATION_MONTHLY_SQL,
    population.population_monthly_linear: population_sql.POPULATION_MONTHLY_LINEAR_SQL,
    gold.gold_rate_panel: gold_sql.GOLD_RATE_PANEL_SQL,
    gold.gold_professionals_export: gold_sql.GOLD_PROFESSIONALS_EXPORT_SQL,
    gold.headcounts_by_level: gold_sql.HEADCOUNTS_BY_LEVEL_SQL,
    gold.service_coverage: gold_sql.SERVICE_COVERAGE_SQL,
    quality.population_miss_rate: quality_sql.POPULATION_MISS_RATE_SQL,
    quality.unmatched_municipalities: quality_sql.UNMATCHED_MUNICIPALITIES_SQL,
    quality.silver_row_accounting: quality_sql.SILVER_ROW_ACCOUNTING_SQL,
    quality.assignment_key_conflicts: quality_sql.ASSIGNMENT_KEY_CONFLICTS_SQL,
    quality.snapshot_distinct_counts: quality_sql.SNAPSHOT_DISTINCT_COUNTS_SQL,
    exploration.rate_outliers: exploration_sql.RATE_OUTLIERS_SQL,
    exploration.monthly_mean_rate: exploration_sql.MONTHLY_MEAN_RATE_SQL,
    exploration.city_month_coverage: exploration_sql.CITY_MONTH_COVERAGE_SQL,
    exploration.top_specialties_by_rows: exploration_sql.TOP_SPECIALTIES_BY_ROWS_SQL,
    exploration.top_cities_by_rate: exploration_sql.TOP_CITIES_BY_RATE_SQL,
    exploration.city_series_lookup: exploration_sql.CITY_SERIES_LOOKUP_SQL,
    exploration.city_specialty_pivot: exploration_sql.CITY_SPECIALTY_PIVOT_SQL,
    exploration.city_population_series: exploration_sql.CITY_POPULATION_SERIES_SQL,
    exploration.city_top_specialties: exploration_sql.CITY_TOP_SPECIALTIES_SQL,
    exploration.cohort_csv_export: exploration_sql.COHORT_CSV_EXPORT_SQL,
    profiles.null_profile: profiles_sql.NULL_PROFILE_SQL,
    profiles.describe_numeric: profiles_sql.DESCRIBE_NUMERIC_SQL,
    profiles.rate_histogram: profiles_sql.RATE_HISTOGRAM_SQL,
    profiles.city_population_histogram: profiles_sql.CITY_POPULATION_HISTOGRAM_SQL,
    profiles.rate_density_curve: profiles_sql.RATE_DENSITY_CURVE_SQL,
    profiles.share_below_limits: profiles_sql.SHARE_BELOW_LIMITS_SQL,
    profiles.rate_box_summary: profiles_sql.RATE_BOX_SUMMARY_SQL,
    profiles.correlation_matrix: profiles_sql.CORRELATION_MATRIX_SQL,
    profiles.feature_correlations: profiles_sql.FEATURE_CORRELATIONS_SQL,
    profiles.bucket_correlations: profiles_sql.BUCKET_CORRELATIONS_SQL,
    profiles.shortage_size_band_correlations: profiles_sql.SHORTAGE_SIZE_BAND_CORRELATIONS_SQL,
    profiles.shortage_rate_band_correlations: profiles_sql.SHORTAGE_RATE_BAND_CORRELATIONS_SQL,
    features.rolling_rate_means: features_sql.ROLLING_RATE_MEANS_SQL,
    features.panel_buckets: features_sql.PANEL_BUCKETS_SQL,
    features.size_band_indicators: features_sql.SIZE_BAND_INDICATORS_SQL,
    features.rate_model_features: features_sql.RATE_MODEL_FEATURES_SQL,
    features.encode_categories: features_sql.ENCODE_CATEGORIES_SQL,
    features.city_row_split: features_sql.CITY_ROW_SPLIT_SQL,
    features.shortage_features: features_sql.SHORTAGE_FEATURES_SQL,
    features.shortage_training_set: features_sql.SHORTAGE_TRAINING_SET_SQL,
    features.quartile_shortage_training_set: features_sql.QUARTILE_SHORTAGE_TRAINING_SET_SQL,
    features.standardize_features: features_sql.STANDARDIZE_FEATURES_SQL,
    features.series_latest_state: features_sql.SERIES_LATEST_STATE_SQL,
    alerts.regression_metrics: alerts_sql.REGRESSION_METRICS_SQL,
    alerts.alert_ranking_scores: alerts_sql.ALERT_RANKING_SCORES_SQL,
    alerts.precision_recall_curve: alerts_sql.PRECISION_RECALL_CURVE_SQL,
    alerts.alert_class_report: alerts_sql.ALERT_CLASS_REPORT_SQL,
    alert_cycle.alert_drift_monitor: alert_cycle_sql.ALERT_DRIFT_MONITOR_SQL,
    shortage.specialty_thresholds: shortage_sql.SPECIALTY_THRESHOLDS_SQL,
    shortage.top_deficits: shortage_sql.TOP_DEFICITS_SQL,
    shortage.top_gaps_per_city: shortage_sql.TOP_GAPS_PER_CITY_SQL,
    registry_streams.stream_silver_services: silver_sql.SILVER_SERVICES_SQL,
    registry_streams.stream_doctor_headcounts: gold_sql.DOCTOR_HEADCOUNTS_SQL,
    alert_stream.stream_shortage_alerts: alert_stream_sql.SHORTAGE_ALERTS_SQL,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), QUERIES[query], data_dir)
