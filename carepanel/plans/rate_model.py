"""Pooled linear model of the doctor rate: training with a quality gate, scoring and evaluation."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import MONTH, MONTHLY_POPULATION, PANEL_KEY, RATE
from carepanel.models import PREDICTION
from carepanel.models.fixed_effects import FixedEffectsModel, FixedEffectsRegression
from carepanel.models.metrics import MetricThreshold, error_metrics, fit_metrics
from carepanel.operators.splits import SPLIT, is_training, split_by_months
from carepanel.plans.features import (
    RATE_FACTORS,
    RATE_FEATURES,
    SIZE_BAND,
    build_rate_training_set,
    derive_banded_features,
    derive_rate_features,
)
from carepanel.plans.panel import read_panel
from carepanel.session import create_local_dataframe, materialize, run_concurrently
from carepanel.sources.lake import Lake

log = logging.getLogger(__name__)

DEFAULT_ARTIFACT = "rate_model"

# A model must meet these thresholds on the test months to be saved.
QUALITY_THRESHOLDS = (
    MetricThreshold("mae", 0.008),
    MetricThreshold("rmse", 0.01),
    MetricThreshold("r2", 0.25, is_floor=True),
)

# Overlapping city cohorts, defined by [low, high) bounds on monthly population.
SIZE_COHORTS = {
    "ge_20k": (20_000, math.inf),
    "ge_50k": (50_000, math.inf),
    "ge_100k": (100_000, math.inf),
    "lt_20k": (-math.inf, 20_000),
    "lt_100k": (-math.inf, 100_000),
}

_EVALUATION_SCHEMA = (
    "cut_month date, n_train bigint, n_test bigint, mae double, rmse double, r2 double"
)
_GATE_REPORT_SCHEMA = """
    metric string, metric_value double, threshold double, passed boolean, saved boolean, n_train bigint, n_test bigint
"""


@dataclass(frozen=True)
class TrainingResult:
    """Result of a training run. ``report`` has one row per quality gate metric."""

    n_train: int
    saved: bool
    report: DataFrame


def build_pooled_regression(
    factors: Sequence[str] = RATE_FACTORS,
) -> FixedEffectsRegression:
    return FixedEffectsRegression(RATE, RATE_FEATURES, factors)


def _fit(rows: DataFrame, estimator: Estimator | None = None) -> Model | None:
    train_df = rows.filter(is_training())
    return (
        None
        if train_df.isEmpty()
        else (estimator or build_pooled_regression()).fit(train_df)
    )


def _predict_test_rows(rows: DataFrame, model: Model | None) -> DataFrame:
    test_df = rows.filter(~is_training())
    return (
        model.transform(test_df)
        if model
        else test_df.withColumn(PREDICTION, F.lit(None).cast("double"))
    )


def predict_held_out(rows: DataFrame, estimator: Estimator | None = None) -> DataFrame:
    """Fit on the training split and score the test split. ``predicted_rate`` is null if there are no training rows."""
    return _predict_test_rows(rows, _fit(rows, estimator))


def _compute_evaluation_metrics(rows: DataFrame, model: Model | None) -> DataFrame:
    n_train = rows.agg(F.count_if(is_training())).scalar()
    metrics_df = _predict_test_rows(rows, model).agg(
        F.min(MONTH).alias("cut_month"),
        F.count("*").alias("n_test"),
        *fit_metrics(RATE, PREDICTION),
    )
    return metrics_df.select(
        "cut_month", n_train.alias("n_train"), "n_test", "mae", "rmse", "r2"
    )


def evaluate(rows: DataFrame, estimator: Estimator | None = None) -> DataFrame:
    """Fit a model and return one row with the first test month, both split sizes and the test metrics."""
    return _compute_evaluation_metrics(rows, _fit(rows, estimator))


def train_and_save_if_passing(
    panel: DataFrame,
    lake: Lake,
    artifact: str = DEFAULT_ARTIFACT,
    thresholds: Sequence[MetricThreshold] = QUALITY_THRESHOLDS,
    estimator: Estimator | None = None,
    past_only: bool = False,
) -> TrainingResult:
    """Train on a dated panel and save the model as ``artifact`` if it meets all ``thresholds``.

    Otherwise, any existing artifact is left unchanged.
    ``estimator`` may be any Spark ML estimator or pipeline whose model adds ``predicted_rate``.
    """
    destination = lake.artifact(artifact)
    rows = build_rate_training_set(panel, past_only)
    model = _fit(rows, estimator)
    metrics = (
        _compute_evaluation_metrics(rows, model)
        .withColumn("passed", F.array(*(check.is_met() for check in thresholds)))
        .first()
    )
    saved = model is not None and all(metrics.passed)
    if saved:
        model.write().overwrite().save(destination.uri)
    else:
        log.warning(
            "Model %s failed its quality gate and was not saved: %s",
            artifact,
            metrics.asDict(),
        )
    report_rows = [
        (
            check.metric.upper(),
            metrics[check.metric],
            check.threshold,
            passed,
            saved,
            metrics.n_train,
            metrics.n_test,
        )
        for check, passed in zip(thresholds, metrics.passed)
    ]
    return TrainingResult(
        metrics.n_train,
        saved,
        create_local_dataframe(lake.spark, report_rows, _GATE_REPORT_SCHEMA),
    )


def score_with_artifact(
    rows: DataFrame, lake: Lake, artifact: str = DEFAULT_ARTIFACT
) -> DataFrame:
    """Score feature rows with a saved pooled model. Raises ``FileNotFoundError`` if the artifact does not exist."""
    return FixedEffectsModel.load(lake.spark, lake.artifact(artifact).uri).transform(
        rows
    )


def backtest(panel: DataFrame) -> DataFrame:
    """Compare the model's errors on past-only features with a naive last-value baseline for each test month."""
    predictions_df = predict_held_out(
        build_rate_training_set(panel, past_only=True)
    ).filter(F.isnotnull(PREDICTION))
    return predictions_df.groupBy(MONTH).agg(
        F.count("*").alias("n_rows"),
        *error_metrics(RATE, PREDICTION),
        *error_metrics(RATE, "lag1", "baseline_"),
    )


def evaluate_cohorts(
    panel: DataFrame, cohorts: Mapping[str, tuple[float, float]] = SIZE_COHORTS
) -> DataFrame:
    """Run :func:`evaluate` for each cohort concurrently, deriving all features in a single scan and shuffle."""
    spark = panel.sparkSession
    population = F.col(MONTHLY_POPULATION)
    cohort_labels = [
        F.when((population >= low) & (population < high), name)
        for name, (low, high) in cohorts.items()
    ]
    tagged_df = panel.withColumn(
        "cohort", F.explode(F.array_compact(F.array(*cohort_labels)))
    )
    features_df = materialize(
        derive_rate_features(tagged_df, "cohort"), partition_by=["cohort"]
    )

    def evaluate_cohort(name: str) -> tuple:
        return (
            name,
            *evaluate(
                split_by_months(features_df.filter(F.col("cohort") == name), MONTH)
            ).first(),
        )

    results = run_concurrently(
        spark, [partial(evaluate_cohort, name) for name in cohorts]
    )
    return create_local_dataframe(
        spark, results, f"cohort string, {_EVALUATION_SCHEMA}"
    )


def train_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the pooled model and report each quality gate metric and whether the model was saved."""
    return train_and_save_if_passing(
        read_panel(spark, data_dir), Lake.scratch(spark)
    ).report


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the pooled model, bypassing the quality gate, then reload it by name and score all rows."""
    lake = Lake.scratch(spark)
    rows = build_rate_training_set(read_panel(spark, data_dir))
    if model := _fit(rows):
        model.write().overwrite().save(lake.artifact(DEFAULT_ARTIFACT).uri)
        scored_df = score_with_artifact(rows, lake)
    else:
        scored_df = rows.limit(0).withColumns(
            {PREDICTION: F.lit(0.0), "unseen_category": F.lit(False)}
        )
    return scored_df.select(*PANEL_KEY, SPLIT, RATE, PREDICTION, "unseen_category")


def rate_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the pooled model against a naive last-value baseline, using features free of target leakage."""
    return backtest(read_panel(spark, data_dir))


def cohort_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the pooled model on each of the five city size cohorts."""
    return evaluate_cohorts(read_panel(spark, data_dir))


def all_cities_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a single model on cities of all sizes, with an additional fixed effect per size band."""
    rows = split_by_months(
        materialize(derive_banded_features(read_panel(spark, data_dir))), MONTH
    )
    return evaluate(rows, build_pooled_regression((*RATE_FACTORS, SIZE_BAND)))
