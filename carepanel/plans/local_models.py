"""Per-series and per-city models: holdout predictions, forecasts and model comparisons."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import (
    CITY,
    CITY_CODE,
    GROWTH,
    MONTH,
    MONTHLY_POPULATION,
    PANEL_KEY,
    RATE,
    SERIES_KEY,
    SPECIALTY,
)
from carepanel.functions.arrays import array_mean, array_tail, nth_from_end
from carepanel.models import PREDICTION
from carepanel.models.forest import ForestConfig, forest_predictions
from carepanel.models.local_linear import MODEL, fit_per_group, local_prediction
from carepanel.models.metrics import error_metrics, fit_metrics
from carepanel.models.recursion import forecast_recursively
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    TRAIN_FRACTION,
    drop_last_months,
    is_training,
    split_by_months,
)
from carepanel.plans.features import (
    RATE_FEATURES,
    RATE_MODEL_MIN_POPULATION,
    SIZE_BAND,
    build_city_training_set,
    derive_rate_features,
)
from carepanel.plans.panel import rate_series, read_panel
from carepanel.plans.rate_model import predict_held_out
from carepanel.session import materialize, run_concurrently
from carepanel.sources.lake import Lake

SERIES_MODEL_MIN_ROWS = 12
SERIES_ARTIFACT = "series_models"

# Ties between tree splits are broken by feature order, so the lagged rate features come first.
_FOREST_FEATURES = ("rolling3", "lag1", MONTHLY_POPULATION, GROWTH)
_FORECAST_STEP_TYPE = "struct<horizon:int,populacao_mensal:bigint,lag1:double,rolling3:double,predicted_rate:double>"


def _derive_series_features(panel: DataFrame) -> DataFrame:
    return derive_rate_features(
        panel.filter(F.col(MONTHLY_POPULATION) >= RATE_MODEL_MIN_POPULATION)
    )


def build_series_training_set(
    panel: DataFrame, min_rows: int = SERIES_MODEL_MIN_ROWS
) -> DataFrame:
    """Materialize the rate model's features with a per-series training flag, ``is_early``.

    The flag is true for the first 80% of each series, and null for series with fewer than ``min_rows`` rows.
    """
    series = rate_series()
    n_rows = F.count("*").over(series.whole)
    is_early = series.position() <= F.floor(TRAIN_FRACTION * n_rows)
    return materialize(
        _derive_series_features(panel).withColumn(
            "is_early", F.when(n_rows >= min_rows, is_early)
        )
    )


def fit_series_models(features_df: DataFrame) -> DataFrame:
    """Fit a linear ``model`` per series on its training rows, skipping series that are too short."""
    return fit_per_group(
        features_df.filter("is_early"), SERIES_KEY, RATE, RATE_FEATURES, CITY
    )


def predict_holdout_rows(
    features_df: DataFrame, models: DataFrame, prediction_col: str = PREDICTION
) -> DataFrame:
    """Return each series' holdout rows with predictions from its model."""
    holdout = features_df.filter(~F.col("is_early")).join(models, list(SERIES_KEY))
    return holdout.withColumns(
        {
            "n_train": F.col(MODEL).n_train,
            prediction_col: local_prediction(RATE_FEATURES, CITY),
        }
    )


def score_series(predictions: DataFrame) -> DataFrame:
    """Compute evaluation metrics per series from its holdout predictions."""
    return predictions.groupBy(*SERIES_KEY, "n_train").agg(
        F.count("*").alias("n_test"), *fit_metrics(RATE, PREDICTION)
    )


def store_series_models(
    panel: DataFrame, lake: Lake, name: str = SERIES_ARTIFACT
) -> DataFrame:
    """Fit per-series models and overwrite the coefficients artifact and metrics report stored under ``name``.

    Returns the holdout predictions.
    """
    features_df = build_series_training_set(panel)
    model_table = lake.model_table(name)
    model_table.replace(fit_series_models(features_df))
    predictions = predict_holdout_rows(features_df, model_table.read())
    lake.report(name).replace(score_series(predictions))
    return predictions.select(*PANEL_KEY, "n_train", RATE, PREDICTION)


def forecast_series(
    features_df: DataFrame, models: DataFrame, months: int = 6
) -> DataFrame:
    """Forecast each series recursively from its last row, feeding predictions back in as lag features.

    Population grows at the mean rate of the last three rows. Predictions are not clamped. A series without a model
    is still returned, with a null ``n_train`` and null predictions.
    """
    series = rate_series()
    state = series.latest_state(
        features_df,
        [RATE, GROWTH],
        3,
        last_month=F.max(MONTH),
        last_index=F.max("time_index"),
        no_municipio=series.of_last_row(CITY),
        last_population=series.of_last_row(MONTHLY_POPULATION),
    )
    state = state.join(models, list(SERIES_KEY), "left")
    state = state.withColumns(
        {GROWTH: array_mean(f"recent_{GROWTH}"), "n_train": F.col(MODEL).n_train}
    )

    def forecast_step(horizon: Column, rates: Column, previous_step: Column) -> Column:
        projected_population = F.coalesce(
            previous_step[MONTHLY_POPULATION], F.col("last_population")
        ) * (1 + F.col(GROWTH))
        step_features = {
            MONTHLY_POPULATION: projected_population.try_cast("bigint"),
            "lag1": nth_from_end(rates, 1),
            "rolling3": array_mean(array_tail(rates, 3)),
        }
        prediction = local_prediction(
            RATE_FEATURES,
            CITY,
            {**step_features, "time_index": F.col("last_index") + horizon},
        )
        return F.struct(horizon, *step_features.values(), prediction)

    forecasts = forecast_recursively(
        F.col(f"recent_{RATE}"), months, _FORECAST_STEP_TYPE, forecast_step
    )
    return state.select(
        *SERIES_KEY, "last_month", "last_index", "n_train", GROWTH, F.inline(forecasts)
    ).select(
        *SERIES_KEY,
        "horizon",
        F.add_months("last_month", "horizon").alias(MONTH),
        "n_train",
        (F.col("last_index") + F.col("horizon")).alias("time_index"),
        GROWTH,
        MONTHLY_POPULATION,
        "lag1",
        "rolling3",
        PREDICTION,
    )


def forecast_with_stored_models(
    panel: DataFrame, lake: Lake, months: int = 6, name: str = SERIES_ARTIFACT
) -> DataFrame:
    """Forecast the panel's series with the models saved by :func:`store_series_models`, without refitting.

    The panel may include data added since training. Raises ``FileNotFoundError`` if no models are stored under ``name``.
    """
    return forecast_series(
        _derive_series_features(panel), lake.model_table(name).read(), months
    )


def _filter_modelled_series(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(F.isnotnull("n_train")).drop("n_train")


def compare_with_pooled(panel: DataFrame) -> DataFrame:
    """Compute pooled and per-series model errors by specialty, on the rows held out from both."""
    features_df = split_by_months(build_series_training_set(panel), MONTH)
    training_tasks = [
        partial(predict_held_out, features_df),
        partial(materialize, fit_series_models(features_df)),
    ]
    pooled_predictions, series_models = run_concurrently(
        panel.sparkSession, training_tasks
    )
    return (
        predict_holdout_rows(pooled_predictions, series_models, "local_rate")
        .groupBy(SPECIALTY)
        .agg(
            F.count_distinct(CITY_CODE).alias("n_series"),
            F.count("*").alias("n_rows"),
            *error_metrics(RATE, PREDICTION, "pooled_"),
            *error_metrics(RATE, "local_rate", "local_"),
        )
    )


def predict_per_city(
    panel: DataFrame,
    forest_config: ForestConfig = ForestConfig(),
    splits: Sequence[str] = (TEST,),
) -> DataFrame:
    """Fit a linear model and a random forest per eligible city and return predictions for the rows in ``splits``.

    The models are fitted on the training split only, regardless of ``splits``.
    """
    features_df = materialize(build_city_training_set(panel))
    chunk_id = F.floor(F.col("row_no") / forest_config.rows_per_task)
    linear_models = materialize(
        fit_per_group(
            features_df.filter(is_training()),
            [CITY],
            RATE,
            RATE_FEATURES,
            SIZE_BAND,
            chunk_id,
        )
    )
    is_requested_split = F.col(SPLIT).isin(*splits)
    forest_predictions_df = forest_predictions(
        features_df,
        is_training(),
        [CITY],
        RATE,
        _FOREST_FEATURES,
        SIZE_BAND,
        "forest_rate",
        forest_config,
        is_requested_split,
    )
    joined = join_lookups(
        forest_predictions_df, Lookup(linear_models, [CITY]), key_source=features_df
    )
    linear_rate = local_prediction(RATE_FEATURES, SIZE_BAND)
    return joined.select(
        *PANEL_KEY, CITY, SPLIT, RATE, linear_rate.alias("linear_rate"), "forest_rate"
    )


def score_cities(predictions: DataFrame) -> DataFrame:
    """Compute both models' evaluation metrics per city, sorted by descending linear MAE."""
    metrics = [
        *fit_metrics(RATE, "linear_rate", "linear_"),
        *fit_metrics(RATE, "forest_rate", "forest_"),
    ]
    return (
        predictions.groupBy(CITY)
        .agg(F.count("*").alias("n_test"), *metrics)
        .orderBy(F.desc("linear_mae"), CITY)
    )


def store_city_comparison(
    panel: DataFrame, lake: Lake, forest_config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Write the per-city metrics report and return the holdout predictions."""
    predictions = materialize(predict_per_city(panel, forest_config).drop(SPLIT))
    lake.report("city_models").replace(score_cities(predictions))
    return predictions


def series_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on the first 80% of each series with at least a year of data, and predict the rest."""
    return store_series_models(read_panel(spark, data_dir), Lake.scratch(spark))


def series_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MAE, RMSE and R2 for each series' linear model, to assess forecast reliability."""
    features_df = build_series_training_set(read_panel(spark, data_dir))
    return score_series(
        predict_holdout_rows(features_df, fit_series_models(features_df))
    )


def recursive_forecast(
    spark: SparkSession, data_dir: str, months: int = 6
) -> DataFrame:
    """Forecast each modelled series' rate ``months`` months ahead with its linear model."""
    features_df = build_series_training_set(read_panel(spark, data_dir))
    return _filter_modelled_series(
        forecast_series(features_df, fit_series_models(features_df), months)
    )


def stored_model_forecast(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Forecast each modelled series' rate ``months`` months ahead from saved and reloaded coefficients."""
    panel = read_panel(spark, data_dir)
    lake = Lake.scratch(spark)
    store_series_models(panel, lake)
    return _filter_modelled_series(forecast_with_stored_models(panel, lake, months))


def saved_series_forecast(
    spark: SparkSession, data_dir: str, months: int = 6, model_age_months: int = 3
) -> DataFrame:
    """Forecast each series from its latest data, using models trained as of ``model_age_months`` months earlier.

    Series that were too short to fit at training time are returned with null predictions.
    """
    panel = read_panel(spark, data_dir)
    lake = Lake.scratch(spark)
    store_series_models(drop_last_months(panel, MONTH, model_age_months), lake)
    return forecast_with_stored_models(panel, lake, months).select(
        *SERIES_KEY, "horizon", MONTH, "n_train", PREDICTION
    )


def pooled_versus_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout errors of the pooled model and the per-series models by specialty."""
    return compare_with_pooled(read_panel(spark, data_dir))


def city_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from each city's linear model and random forest."""
    return store_city_comparison(read_panel(spark, data_dir), Lake.scratch(spark))


def city_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-sample predictions from each city's two models. Errors far below holdout errors indicate overfitting."""
    return predict_per_city(read_panel(spark, data_dir), splits=[TRAIN]).drop(SPLIT)


def city_model_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's linear and random forest predictions for both the training and test splits."""
    return predict_per_city(read_panel(spark, data_dir), splits=[TRAIN, TEST])


def city_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MAE, RMSE and R2 for each city's linear model and random forest, sorted by descending linear MAE."""
    return score_cities(predict_per_city(read_panel(spark, data_dir)))
