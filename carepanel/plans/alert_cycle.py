"""Production shortage alert pipeline: monthly retraining, publishing and drift monitoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import GROWTH, MONTH, PANEL_KEY, PERIOD, RATE
from carepanel.functions.months import Months, validate_periods
from carepanel.models import PREDICTION
from carepanel.models.ridge import RidgeModel, fit_ridge_as_of
from carepanel.operators.drift import measure_drift
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.operators.quantiles import exact_quantiles
from carepanel.operators.splits import SPLIT, is_training
from carepanel.plans.features import (
    NEXT_RATE,
    SHORTAGE_FEATURES,
    SHORTAGE_QUANTILE,
    build_shortage_training_set,
    derive_shortage_features,
)
from carepanel.plans.panel import rate_series, read_panel
from carepanel.session import (
    create_local_dataframe,
    materialize,
    run_concurrently,
    scratch_scope,
)
from carepanel.sources.lake import Lake
from carepanel.sources.tables import resolve_months

DRIFT_MEASURES = ("target", "lag1", "lag2", "lag3", GROWTH)

_LABELLED_IN = "labelled_in"
_RUNS_SCHEMA = f"""
    {PERIOD} string, n_train bigint, threshold double, intercept double,
    means array<double>, deviations array<double>, slopes array<double>
"""


def build_alert_features(panel: DataFrame) -> DataFrame:
    """Return rows with complete shortage features, plus their period, next rate and the period of that next rate."""
    series = rate_series()
    features_df = derive_shortage_features(panel).select(
        *PANEL_KEY,
        *SHORTAGE_FEATURES,
        _period().alias(PERIOD),
        series.lead(RATE).alias(NEXT_RATE),
        series.lead(_period().cast("int")).alias(_LABELLED_IN),
    )
    return features_df.dropna(subset=list(SHORTAGE_FEATURES))


def generate_alerts(features_df: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Generate point-in-time alerts for the given periods from materialized :func:`build_alert_features` output.

    A period with fewer than two labelled rows available has no model and produces no rows.
    """
    spark = features_df.sparkSession
    run_periods = [int(period) for period in periods]
    labelled_df = features_df.filter(F.isnotnull(NEXT_RATE))
    training_jobs = [
        lambda: fit_ridge_as_of(
            labelled_df, F.col(_LABELLED_IN), run_periods, NEXT_RATE, SHORTAGE_FEATURES
        ),
        lambda: _thresholds_as_of(labelled_df, run_periods),
    ]
    joined_df = join_lookups(
        features_df,
        Lookup(
            _build_runs_table(spark, *run_concurrently(spark, training_jobs)), [PERIOD]
        ),
    )
    terms = (
        (F.col(name) - F.col("means")[i]) / F.col("deviations")[i] * F.col("slopes")[i]
        for i, name in enumerate(SHORTAGE_FEATURES)
    )
    return joined_df.withColumn(PREDICTION, sum(terms, F.col("intercept"))).select(
        *PANEL_KEY,
        "n_train",
        "threshold",
        PREDICTION,
        (F.col(PREDICTION) < F.col("threshold")).alias("alert"),
        (F.col("lag1") < F.col("threshold")).alias("baseline_alert"),
        PERIOD,
    )


def publish_alerts(panel: DataFrame, lake: Lake, months: Months = None) -> list[str]:
    """Retrain for the given months, overwrite their alerts and return the months processed.

    Defaults to all months that have rows with complete features. A month never uses later data, so scheduled runs,
    backfills and reruns produce the same result.
    """
    if months is not None:
        months = validate_periods(months)
        panel = panel.filter(_period() <= max(months, default=""))
    with scratch_scope():
        features_df = materialize(build_alert_features(panel))
        periods = resolve_months(features_df, months=months)
        lake.monthly_alerts.replace_months(
            generate_alerts(features_df, periods), periods
        )
    return periods


def monitor_drift(
    training_set: DataFrame, measures: Sequence[str] = DRIFT_MEASURES
) -> DataFrame:
    """Compute each measure's monthly mean and Kolmogorov-Smirnov distance from the training distribution."""
    return measure_drift(training_set, [MONTH, SPLIT], measures, is_training()).select(
        MONTH,
        "measure",
        SPLIT,
        "n_rows",
        F.col("n_baseline").alias("n_train"),
        F.col("mean").alias("month_mean"),
        F.col("baseline_mean").alias("train_mean"),
        "ks_distance",
    )


def _period() -> Column:
    return F.date_format(MONTH, "yyyyMM")


def _thresholds_as_of(
    labelled_df: DataFrame, run_periods: Sequence[int]
) -> dict[int, float]:
    """Return the lower quartile of the labels available as of each run.

    Only counts are shuffled, rather than a copy of each label per run.
    """
    exploded_df = labelled_df.select(
        NEXT_RATE,
        _LABELLED_IN,
        F.explode(F.lit(run_periods).cast("array<int>")).alias("run"),
    )
    available_df = exploded_df.filter(F.col(_LABELLED_IN) <= F.col("run"))
    quartiles_df = exact_quantiles(
        available_df, ["run"], NEXT_RATE, {"threshold": SHORTAGE_QUANTILE}
    )
    return dict(quartiles_df.select("run", "threshold").collect())


def _build_runs_table(
    spark: SparkSession,
    models: Mapping[int, RidgeModel],
    thresholds: Mapping[int, float],
) -> DataFrame:
    def to_row(run: int, model: RidgeModel) -> tuple:
        scaler = model.scaler
        return (
            str(run),
            scaler.n_rows,
            thresholds[run],
            model.intercept,
            scaler.means,
            scaler.deviations,
            model.slopes,
        )

    return create_local_dataframe(
        spark, map(to_row, models, models.values()), _RUNS_SCHEMA
    )


def monthly_alert_cycle(
    spark: SparkSession, data_dir: str, months: Months = None
) -> DataFrame:
    """Return next-period alerts from a ridge model retrained as of each month, alongside the persistence baseline."""
    lake = Lake.scratch(spark)
    return lake.monthly_alerts.read_stored(
        publish_alerts(read_panel(spark, data_dir), lake, months)
    ).drop(PERIOD)


def alert_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly drift in shortage labels, lagged rates and growth relative to the alert models' training data."""
    return monitor_drift(build_shortage_training_set(read_panel(spark, data_dir)))
