"""Next-period doctor shortage alerts from three forecasting models.

The persistence (no-change) forecast is the baseline that the ridge regression and the boosted trees must beat.

The trees are never fitted concurrently with other jobs. Spark ML caches their training data on the executors that are
free at the start, so a concurrent job would skew the load across executors for all of the hundreds of passes.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import PANEL_KEY, RATE, SPECIALTY
from carepanel.models import PREDICTION
from carepanel.models.boosting import (
    PROBABILITY,
    BoostingConfig,
    boosted_importances,
    boosted_probabilities,
)
from carepanel.models.metrics import (
    alert_report,
    class_report,
    cutoff_curve,
    error_metrics,
    fit_metrics,
    meets_all_thresholds,
    operating_points,
    ranking_metrics,
)
from carepanel.models.ridge import RidgeModel, fit_ridge
from carepanel.operators.ranking import RANK, top_k
from carepanel.operators.splits import is_training
from carepanel.plans.features import (
    NEXT_RATE,
    SHORTAGE_FEATURES,
    build_shortage_training_set,
    is_shortage,
    label_shortages,
    training_quantile,
    with_positive_weight,
)
from carepanel.plans.panel import SHORTAGE_RATE, rate_series, read_panel
from carepanel.plans.rate_model import QUALITY_THRESHOLDS
from carepanel.session import create_local_dataframe, materialize, run_concurrently
from carepanel.sources.lake import Lake

# The trees' decision threshold is well below 0.5 because a missed shortage costs more than a false alarm.
ALERT_PROBABILITY = 0.3
TREE_FEATURES = tuple(feature for feature in SHORTAGE_FEATURES if feature != "lag1")
# Minimum shortage recall required of the high-recall operating point.
MIN_RECALL = 0.95

# Smaller coefficients on standardised features are treated as rounding error.
_SLOPE_TOLERANCE = 1e-9


def persistence_forecasts(panel: DataFrame) -> DataFrame:
    """Pair each rate (``forecast``) with the next rate in its series (``actual``), dropping pairs with a null."""
    forecasts_df = panel.select(
        SPECIALTY,
        F.col(RATE).alias("forecast"),
        rate_series().lead(RATE).alias("actual"),
    )
    return forecasts_df.dropna(subset=["forecast", "actual"])


def fit_next_rate_model(training_set: DataFrame) -> RidgeModel | None:
    """Fit a tuned ridge model of the next rate. Validation rows are excluded from scaling, tuning and fitting."""
    return fit_ridge(training_set.filter(is_training()), NEXT_RATE, SHORTAGE_FEATURES)


def ridge_alerts(
    training_set: DataFrame, threshold: float = SHORTAGE_RATE
) -> DataFrame:
    """Return the validation rows with the ridge prediction and alert flag, or no rows if there is no model."""
    model = fit_next_rate_model(training_set)
    validation_df = training_set.filter(~is_training())
    scored_df = validation_df.withColumn(
        PREDICTION, model.predict() if model else F.lit(None).cast("double")
    )
    alert = is_shortage(PREDICTION, threshold).alias("alert")
    alerts = scored_df.select(*PANEL_KEY, NEXT_RATE, "target", PREDICTION, alert)
    return alerts if model else alerts.limit(0)


def report_ridge_alerts(alerts: DataFrame) -> DataFrame:
    """Compute per-class and ranking metrics for the ridge alerts, plus error metrics for the predicted rate."""
    errors = alerts.agg(*error_metrics(NEXT_RATE, PREDICTION)).first().asDict()
    report_df = alert_report(alerts, F.col("target") == 1, F.col("alert"), PREDICTION)
    return report_df.withColumns(
        {name: F.lit(error).cast("double") for name, error in errors.items()}
    )


def _weighted_training_rows(training_set: DataFrame) -> DataFrame:
    weight = F.when(F.col("target") == 1, F.col("pos_weight")).otherwise(1.0)
    return (
        with_positive_weight(training_set)
        .filter(is_training())
        .withColumn("weight", weight)
    )


def _validation_probabilities(
    training_set: DataFrame, settings: BoostingConfig
) -> DataFrame:
    train_df = _weighted_training_rows(training_set)
    validation_df = training_set.filter(~is_training())
    return boosted_probabilities(
        train_df, validation_df, "target", "weight", TREE_FEATURES, settings
    )


def boosted_alerts(
    training_set: DataFrame,
    settings: BoostingConfig = BoostingConfig(),
    cutoff: float = ALERT_PROBABILITY,
) -> DataFrame:
    """Return the materialized validation rows with the boosted trees' shortage probability and alert flag."""
    scored_df = _validation_probabilities(training_set, settings)
    return materialize(
        scored_df.select(
            *PANEL_KEY,
            "target",
            PROBABILITY,
            (F.col(PROBABILITY) >= cutoff).alias("alert"),
        )
    )


def report_boosted_alerts(alerts: DataFrame) -> DataFrame:
    """Compute per-class metrics for the boosted-tree alerts and ranking metrics for their probabilities."""
    return alert_report(
        alerts, F.col("target") == 1, F.col("alert"), -F.col(PROBABILITY)
    )


def store_ridge_alerts(training_set: DataFrame, lake: Lake) -> DataFrame:
    """Write the ridge metrics report to the lake and return the alerts."""
    alerts = ridge_alerts(training_set)
    lake.report("ridge_alerts").replace(report_ridge_alerts(alerts))
    return alerts


def store_boosted_alerts(
    training_set: DataFrame, lake: Lake, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Write the boosted-tree metrics report to the lake and return the alerts."""
    alerts = boosted_alerts(training_set, settings)
    lake.report("boosted_alerts").replace(report_boosted_alerts(alerts))
    return alerts


def compare_alert_models(
    training_set: DataFrame,
    settings: BoostingConfig = BoostingConfig(),
    threshold: float = SHORTAGE_RATE,
) -> DataFrame:
    """Return one row per model with its validation metrics for the shortage class (next rate below ``threshold``).

    The model with the higher F1 is marked ``chosen``; average precision and then ROC AUC break ties.
    """
    labelled_df = label_shortages(training_set, threshold)
    report_fns = {
        "ridge": lambda: report_ridge_alerts(ridge_alerts(labelled_df, threshold)),
        "boosted_trees": lambda: report_boosted_alerts(
            boosted_alerts(labelled_df, settings)
        ),
    }

    def compute_shortage_metrics(model_name: str) -> DataFrame:
        return (
            report_fns[model_name]()
            .filter(F.col("label") == "1")
            .select(
                F.lit(model_name).alias("model"),
                F.col("support").alias("n_shortages"),
                "roc_auc",
                "average_precision",
                F.col("class_precision").alias("alert_precision"),
                F.col("class_recall").alias("alert_recall"),
                "f1",
                "accuracy",
            )
        )

    ridge_df, boosted_df = map(compute_shortage_metrics, report_fns)
    order_by = [
        F.desc("f1"),
        F.desc("average_precision"),
        F.desc("roc_auc"),
        F.desc("model"),
    ]
    return (
        top_k(ridge_df.union(boosted_df), order_by, len(report_fns))
        .withColumn("chosen", F.col(RANK) == 1)
        .drop(RANK)
    )


def score_with_both_models(
    training_set: DataFrame, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return the materialized validation rows with the ridge prediction and the boosted-tree probability.

    The result is empty if there is no ridge model.
    """
    ridge_model = fit_next_rate_model(training_set)
    scored_df = _validation_probabilities(training_set, settings)
    prediction = ridge_model.predict() if ridge_model else F.lit(None).cast("double")
    combined_df = scored_df.select(
        *PANEL_KEY, NEXT_RATE, "target", prediction.alias(PREDICTION), PROBABILITY
    )
    return materialize(combined_df if ridge_model else combined_df.limit(0))


def store_quartile_alerts(
    training_set: DataFrame, lake: Lake, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return both models' alerts for next rates below the training lower quartile and write their metrics reports."""
    threshold = training_quantile(training_set)
    alerts = score_with_both_models(
        label_shortages(training_set, threshold), settings
    ).select(
        *PANEL_KEY,
        NEXT_RATE,
        F.lit(threshold).alias("threshold"),
        "target",
        PREDICTION,
        is_shortage(PREDICTION, threshold).alias("ridge_alert"),
        PROBABILITY,
        (F.col(PROBABILITY) >= ALERT_PROBABILITY).alias("boosted_alert"),
    )
    report_fns = {
        "ridge_alert": report_ridge_alerts,
        "boosted_alert": report_boosted_alerts,
    }

    def store_report(alert_col: str) -> None:
        lake.report(f"quartile_{alert_col}s").replace(
            report_fns[alert_col](alerts.withColumnRenamed(alert_col, "alert"))
        )

    run_concurrently(
        lake.spark, [partial(store_report, alert_col) for alert_col in report_fns]
    )
    return alerts


def choose_operating_points(
    scored_df: DataFrame, min_recall: float = MIN_RECALL
) -> DataFrame:
    """Select each model's best cutoffs from the output of :func:`score_with_both_models`.

    The ridge model alerts at or below its cutoff; the boosted trees alert at or above theirs.
    """

    def find_cutoffs(model_name: str, score_col: str, sign: int) -> DataFrame:
        points_df = operating_points(
            scored_df, F.col("target") == 1, sign * F.col(score_col), min_recall
        )
        # Adding zero normalises -0.0 to 0.0.
        points_df = points_df.withColumn("cutoff", sign * F.col("cutoff") + 0.0)
        return points_df.select(
            F.lit(model_name).alias("model"), "*"
        ).withColumnRenamed("n_positive", "n_shortages")

    search_jobs = [
        partial(find_cutoffs, "ridge", PREDICTION, 1),
        partial(find_cutoffs, "boosted_trees", PROBABILITY, -1),
    ]
    ridge_df, boosted_df = run_concurrently(scored_df.sparkSession, search_jobs)
    return ridge_df.union(boosted_df)


def explain_alert_models(
    training_set: DataFrame, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return each feature's standardised ridge coefficient and its tree importance as a fraction of total gain.

    Features not passed to the trees have a null importance. The result is empty if there is no ridge model.
    """
    spark = training_set.sparkSession
    weighted_df = _weighted_training_rows(training_set)
    ridge_model = fit_next_rate_model(training_set)
    importances = boosted_importances(
        weighted_df, "target", "weight", TREE_FEATURES, settings
    )
    slopes = zip(SHORTAGE_FEATURES, ridge_model.slopes) if ridge_model else ()
    rows = [
        (name, slope if abs(slope) >= _SLOPE_TOLERANCE else 0.0, importances.get(name))
        for name, slope in slopes
    ]
    return create_local_dataframe(
        spark, rows, "feature string, ridge_slope double, tree_importance double"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the persistence forecast's errors per specialty and whether it would pass the model quality gate."""
    forecasts_df = persistence_forecasts(read_panel(spark, data_dir))
    metrics_df = forecasts_df.groupBy(SPECIALTY).agg(
        F.count("*").alias("n_pairs"), *fit_metrics("actual", "forecast")
    )
    return metrics_df.withColumn("passed", meets_all_thresholds(QUALITY_THRESHOLDS))


def alert_ranking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the persistence forecast's ranking metrics for next-period shortages, without binning scores."""
    return ranking_metrics(
        persistence_forecasts(read_panel(spark, data_dir)),
        is_shortage("actual"),
        "forecast",
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision and recall at every possible cutoff of the persistence forecast."""
    curve_df = cutoff_curve(
        persistence_forecasts(read_panel(spark, data_dir)),
        is_shortage("actual"),
        "forecast",
    )
    return curve_df.select(
        "cutoff_no", "cutoff", "n_flagged", "n_true", "alert_precision", "alert_recall"
    )


def alert_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics for the baseline that alerts whenever the current rate is already a shortage."""
    forecasts_df = persistence_forecasts(read_panel(spark, data_dir))
    return class_report(forecasts_df, is_shortage("actual"), is_shortage("forecast"))


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-rate model's leave-one-out error for each alpha, flagging the selected one."""
    model = fit_next_rate_model(
        build_shortage_training_set(read_panel(spark, data_dir))
    )
    candidates = enumerate(zip(model.alphas, model.loo_errors)) if model else ()
    rows = [
        (i, alpha, model.scaler.n_rows, error, i == model.chosen)
        for i, (alpha, error) in candidates
    ]
    return create_local_dataframe(
        spark,
        rows,
        "alpha_no int, alpha double, n_train bigint, loo_mse double, chosen boolean",
    )


def ridge_next_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's predicted next rate and alert for each validation row, and write its metrics report."""
    return store_ridge_alerts(
        build_shortage_training_set(read_panel(spark, data_dir)), Lake.scratch(spark)
    )


def ridge_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ridge model's validation errors, ranking metrics, and per-class precision, recall and F1."""
    return report_ridge_alerts(
        ridge_alerts(build_shortage_training_set(read_panel(spark, data_dir)))
    )


def boosted_shortage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trees' shortage probability and alert for each validation row, and write their metrics report."""
    return store_boosted_alerts(
        build_shortage_training_set(read_panel(spark, data_dir)), Lake.scratch(spark)
    )


def boosted_validation_report(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Report the boosted trees' validation ROC AUC, average precision, and per-class precision, recall and F1."""
    return report_boosted_alerts(
        boosted_alerts(
            build_shortage_training_set(read_panel(spark, data_dir)), settings
        )
    )


def alert_model_comparison(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Compare the ridge and boosted-tree alerts on the same validation months and flag the better model."""
    return compare_alert_models(
        build_shortage_training_set(read_panel(spark, data_dir)), settings
    )


def quartile_alert_comparison(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Compare both alert models using the lower quartile of the training rates as the shortage threshold."""
    training_set = build_shortage_training_set(read_panel(spark, data_dir))
    threshold = training_quantile(training_set)
    return compare_alert_models(training_set, settings, threshold).withColumn(
        "threshold", F.lit(threshold)
    )


def quartile_shortage_alerts(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return both models' validation alerts using the training rates' lower quartile as the shortage threshold."""
    training_set = build_shortage_training_set(read_panel(spark, data_dir))
    return store_quartile_alerts(training_set, Lake.scratch(spark), settings)


def alert_operating_points(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return each model's cutoffs for the best validation F1 and for the best precision with at least 95% recall."""
    training_set = build_shortage_training_set(read_panel(spark, data_dir))
    return choose_operating_points(score_with_both_models(training_set, settings))


def alert_model_drivers(
    spark: SparkSession, data_dir: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return each alert feature's ridge coefficient and boosted-tree importance."""
    return explain_alert_models(
        build_shortage_training_set(read_panel(spark, data_dir)), settings
    )
