"""Doctor shortages by large city and specialty: current shortfalls and a one-year forecast.

A series is in shortage when its rate is below its specialty's *threshold*, the first quartile of that specialty's
rates in large growing cities.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import (
    CITY,
    CITY_CODE,
    MONTH,
    MONTHLY_POPULATION,
    PANEL_KEY,
    RATE,
    SERIES_KEY,
    SPECIALTY,
)
from carepanel.functions.arrays import array_mean, array_tail, nth_from_end
from carepanel.functions.months import encode_cyclical_month
from carepanel.functions.rates import headcount_shortfall, rate_gap
from carepanel.functions.text import join_parts
from carepanel.models import PREDICTION
from carepanel.models.recursion import forecast_recursively
from carepanel.models.ridge import RidgeModel
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.operators.quantiles import exact_quantiles
from carepanel.operators.ranking import RANK, top_k, top_k_per_group
from carepanel.plans.alerts import fit_next_rate_model
from carepanel.plans.features import (
    COHORT_COLUMNS,
    build_shortage_training_set,
    summarize_series,
)
from carepanel.plans.panel import SHORTAGE_RATE, is_large_growing_city, read_panel
from carepanel.session import materialize, run_concurrently

THRESHOLD_QUANTILE = 0.25
HORIZON_MONTHS = 12

NO_HISTORY = "no_history"
ALREADY_BELOW = "already_below"
FORECAST_HIT = "forecast_hit"
NO_HIT = "no_hit_in_H"

# Report columns: threshold used, months until crossing, crossing month, rate gap and headcount shortfall.
THRESHOLD = "limiar_usado"
MONTHS_TO_CROSSING = "meses_ate_cruzar"
CROSSING_MONTH = "data_prevista"
GAP = "gap_por_1000"
MISSING_DOCTORS = "faltam_profissionais"

_FORECAST_STEP_TYPE = "struct<horizon:int,month_start:date,predicted_rate:double>"


def derive_thresholds(
    panel: DataFrame,
    quantile: float = THRESHOLD_QUANTILE,
    default: float = SHORTAGE_RATE,
) -> DataFrame:
    """Compute each specialty's ``threshold`` over large growing cities, using ``default`` if it has no rates."""
    cohort_df = panel.filter(is_large_growing_city())
    quantiles_df = exact_quantiles(
        cohort_df, [SPECIALTY], RATE, {"threshold": quantile}
    )
    thresholds_df = (
        cohort_df.select(SPECIALTY).distinct().join(quantiles_df, SPECIALTY, "left")
    )
    return thresholds_df.fillna(
        {"n_values": 0, "threshold": default}
    ).withColumnRenamed("n_values", "n_rates")


def assess_series(panel: DataFrame, quantile: float = THRESHOLD_QUANTILE) -> DataFrame:
    """Compare the latest rate of each series in large growing cities with its threshold. No model is required."""
    cohort_df = panel.filter(is_large_growing_city())
    thresholds_df = materialize(
        derive_thresholds(panel, quantile).select(
            SPECIALTY, F.col("threshold").alias(THRESHOLD)
        )
    )
    summary_df = summarize_series(cohort_df).withColumnRenamed("last_rate", RATE)
    gap = rate_gap(RATE, THRESHOLD)
    return join_lookups(
        summary_df, Lookup(thresholds_df, [SPECIALTY]), key_source=cohort_df
    ).withColumns(
        {
            "is_below": nth_from_end("recent_rates", 1) < F.col(THRESHOLD),
            GAP: gap,
            MISSING_DOCTORS: headcount_shortfall(gap, MONTHLY_POPULATION),
        }
    )


def with_outlook(
    assessed_df: DataFrame, model: RidgeModel | None, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Add forecast columns to the output of :func:`assess_series`: the ``path`` through the first month below the
    threshold, the ``status``, a crossing flag, the months until crossing and the crossing month.
    """

    def predict_step(horizon: Column, rates: Column, _previous: Column) -> Column:
        month = F.add_months("last_month", horizon)
        lags = {f"lag{offset}": nth_from_end(rates, offset) for offset in (1, 2, 3)}
        trend = {
            "rolling6": array_mean(array_tail(rates, 6)),
            "diff1": lags["lag1"] - lags["lag2"],
        }
        return F.struct(
            horizon,
            month,
            model.predict(
                lags
                | trend
                | dict(zip(("mes_sin", "mes_cos"), encode_cyclical_month(month)))
            ),
        )

    path = F.array().cast(f"array<{_FORECAST_STEP_TYPE}>")
    if model:
        path = F.when(
            ~F.col("is_below"),
            forecast_recursively(
                F.col("recent_rates"), months, _FORECAST_STEP_TYPE, predict_step
            ),
        ).otherwise(path)
    crossing_horizon = F.get(
        F.filter("path", lambda step: step[PREDICTION] < F.col(THRESHOLD)), 0
    ).horizon
    months_to_crossing = F.col(MONTHS_TO_CROSSING)
    status = (
        F.when(F.isnull("is_below"), NO_HISTORY)
        .when(months_to_crossing == 0, ALREADY_BELOW)
        .when(months_to_crossing > 0, FORECAST_HIT)
        .otherwise(NO_HIT)
    )
    return (
        assessed_df.withColumn("path", path)
        .withColumn(
            MONTHS_TO_CROSSING, F.when(F.col("is_below"), 0).otherwise(crossing_horizon)
        )
        .withColumns(
            {
                "path": F.slice(
                    "path", 1, F.coalesce(months_to_crossing, F.lit(months))
                ),
                "status": status,
                "vai_cruzar": months_to_crossing.isNotNull(),
                CROSSING_MONTH: F.add_months("last_month", months_to_crossing),
            }
        )
    )


def build_outlook(
    panel: DataFrame, quantile: float = THRESHOLD_QUANTILE, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Train the ridge model, derive the thresholds and return a materialized forecast with one row per series."""
    cohort_df = materialize(
        panel.filter(is_large_growing_city()).select(*COHORT_COLUMNS)
    )
    assessed_df, model = run_concurrently(
        panel.sparkSession,
        [
            partial(assess_series, cohort_df, quantile),
            lambda: fit_next_rate_model(build_shortage_training_set(cohort_df)),
        ],
    )
    return materialize(with_outlook(assessed_df, model, months))


def select_report_columns(outlook: DataFrame) -> DataFrame:
    """Select the outlook columns reported to planners."""
    return outlook.select(
        *SERIES_KEY,
        CITY,
        RATE,
        THRESHOLD,
        "status",
        "vai_cruzar",
        MONTHS_TO_CROSSING,
        CROSSING_MONTH,
        GAP,
        MONTHLY_POPULATION,
        MISSING_DOCTORS,
    )


def explode_forecast_paths(outlook: DataFrame) -> DataFrame:
    """Return one row per forecast month for each series not already in shortage."""
    steps_df = outlook.select(
        *SERIES_KEY, F.inline("path"), F.col(THRESHOLD).alias("threshold")
    )
    return steps_df.withColumn("is_below", F.col(PREDICTION) < F.col("threshold"))


def build_trajectories(panel: DataFrame, outlook: DataFrame) -> DataFrame:
    """Union each series' history and forecast, including its threshold and a flag on the crossing month."""
    crossings_df = outlook.select(
        *SERIES_KEY, F.col(THRESHOLD).alias("threshold"), CROSSING_MONTH
    )
    history_df = (
        panel.filter(is_large_growing_city())
        .join(crossings_df, list(SERIES_KEY))
        .select(
            *PANEL_KEY,
            F.lit("history").alias("kind"),
            F.col(RATE).alias("rate"),
            "threshold",
            F.col(MONTH).eqNullSafe(F.col(CROSSING_MONTH)).alias("is_crossing"),
        )
    )
    forecast_df = explode_forecast_paths(outlook).select(
        *PANEL_KEY, F.lit("forecast"), PREDICTION, "threshold", "is_below"
    )
    return history_df.union(forecast_df)


def count_crossings(outlook: DataFrame) -> DataFrame:
    """Count the series forecast to fall below their threshold in each month."""
    return (
        outlook.filter(F.col("status") == FORECAST_HIT)
        .groupBy(CROSSING_MONTH)
        .agg(F.count("*").alias("n_series"))
    )


def rank_crossings(outlook: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` cities per specialty forecast to fall below the threshold first."""
    ranked_df = top_k_per_group(
        outlook.filter(F.col("status") == FORECAST_HIT),
        [SPECIALTY],
        [MONTHS_TO_CROSSING, CITY_CODE],
        k,
    )
    return ranked_df.select(
        *SERIES_KEY, RANK, CITY, MONTHS_TO_CROSSING, CROSSING_MONTH, RATE, THRESHOLD
    )


def rank_deficits(assessed_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` series already in shortage, ranked by headcount shortfall, with chart labels."""
    ranked_df = top_k(
        assessed_df.filter("is_below"), [F.desc(MISSING_DOCTORS), *SERIES_KEY], k
    )
    label = join_parts(
        " — ", F.coalesce(CITY, F.col(CITY_CODE).cast("string")), SPECIALTY
    )
    return ranked_df.select(
        *SERIES_KEY, RANK, label.alias("label"), RATE, THRESHOLD, GAP, MISSING_DOCTORS
    )


def rank_gaps(assessed_df: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` specialties per city with the largest gap to their threshold."""
    ranked_df = top_k_per_group(
        assessed_df, [CITY_CODE], [F.desc_nulls_last(GAP), SPECIALTY], k
    )
    return ranked_df.select(*SERIES_KEY, RANK, CITY, RATE, THRESHOLD, GAP)


def specialty_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specialty's shortage threshold for large cities."""
    return derive_thresholds(read_panel(spark, data_dir))


def shortage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shortage status, crossing month and current headcount shortfall per large city and specialty."""
    return select_report_columns(build_outlook(read_panel(spark, data_dir)))


def shortage_forecast_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly forecasts for each large-city series until it falls below its threshold, for up to a year."""
    return explode_forecast_paths(build_outlook(read_panel(spark, data_dir)))


def series_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history, forecast, threshold and crossing of each large-city series in long format for charts."""
    panel = read_panel(spark, data_dir)
    return build_trajectories(panel, build_outlook(panel))


def crossing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series forecast to enter a shortage in each upcoming month."""
    return count_crossings(build_outlook(read_panel(spark, data_dir)))


def earliest_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cities per specialty forecast to enter a shortage first."""
    return rank_crossings(build_outlook(read_panel(spark, data_dir)))


def top_deficits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 city-specialty pairs with the largest current headcount shortfall."""
    return rank_deficits(assess_series(read_panel(spark, data_dir)))


def top_gaps_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 specialties furthest below their threshold for each large city."""
    return rank_gaps(assess_series(read_panel(spark, data_dir)))
