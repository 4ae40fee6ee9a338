"""Regression and alert classification metrics, and the quality thresholds a model must meet to be saved."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName, as_column
from carepanel.operators.ranking import running_totals

# Errors within this tolerance, relative to the target, are rounding noise and treated as zero.
_TOLERANCE = 1e-12


def error_metrics(actual: str, predicted: str, prefix: str = "") -> list[Column]:
    """Return aggregate expressions for ``mae`` and ``rmse``."""
    error = F.col(predicted) - F.col(actual)
    return [
        F.avg(F.abs(error)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(error * error)).alias(f"{prefix}rmse"),
    ]


def fit_metrics(actual: str, predicted: str, prefix: str = "") -> list[Column]:
    """Return ``mae``, ``rmse`` and ``r2`` aggregates. For a constant target, ``r2`` is 1 for a perfect fit, else 0."""
    error = F.col(predicted) - F.col(actual)
    mse = F.avg(error * error)
    is_perfect_fit = F.sqrt(mse) <= _TOLERANCE * F.abs(F.max(actual))
    raw_r2 = 1 - F.try_divide(mse, F.var_pop(actual))
    r2 = F.when(
        F.min(actual) == F.max(actual), is_perfect_fit.cast("double")
    ).otherwise(raw_r2)
    return [*error_metrics(actual, predicted, prefix), r2.alias(f"{prefix}r2")]


@dataclass(frozen=True)
class MetricThreshold:
    """An upper or lower bound on one of the :func:`fit_metrics`."""

    metric: str
    threshold: float
    is_floor: bool = False

    def is_met(self) -> Column:
        """Return whether the metric meets the threshold. A null metric evaluates to false."""
        value = F.col(self.metric)
        return F.coalesce(
            value >= self.threshold if self.is_floor else value <= self.threshold,
            F.lit(False),
        )


def meets_all_thresholds(thresholds: Sequence[MetricThreshold]) -> Column:
    return reduce(and_, (threshold.is_met() for threshold in thresholds), F.lit(True))


def cutoff_curve(df: DataFrame, is_positive: Column, score: ColumnOrName) -> DataFrame:
    """Compute the precision and recall of flagging all rows at or below each distinct score, in ascending order.

    Lower scores indicate positives, so negate probabilities. Each row also has the underlying counts: at the cutoff
    (``n_here``, ``n_true_here``), cumulative (``n_flagged``, ``n_true``) and overall (``*_total``).
    """
    scored_df = df.select(
        as_column(score).alias("cutoff"), is_positive.alias("is_positive")
    ).dropna()
    counts = scored_df.groupBy("cutoff").agg(
        F.count("*").alias("n_here"), F.count_if("is_positive").alias("n_true_here")
    )
    increments = {
        "cutoff_no": F.lit(1),
        "n_flagged": F.col("n_here"),
        "n_true": F.col("n_true_here"),
    }
    return running_totals(counts, [], ["cutoff"], increments).withColumns(
        {
            "alert_precision": F.col("n_true") / F.col("n_flagged"),
            "alert_recall": F.try_divide("n_true", "n_true_total"),
        }
    )


def ranking_metrics(
    df: DataFrame, is_positive: Column, score: ColumnOrName
) -> DataFrame:
    """Return one row with the exact ROC AUC, average precision and trapezoidal PR AUC. Lower scores rank first."""
    tp_at_cutoff = F.col("n_true_here")
    precision = F.col("alert_precision")
    previous_tp = F.col("n_true") - tp_at_cutoff
    previous_precision = F.coalesce(
        F.try_divide(previous_tp, F.col("n_flagged") - F.col("n_here")), F.lit(1.0)
    )
    concordant_pairs = (F.col("n_here") - tp_at_cutoff) * (
        previous_tp + tp_at_cutoff / 2
    )
    n_rows = F.sum("n_here")
    n_positive = F.sum(tp_at_cutoff)
    return cutoff_curve(df, is_positive, score).agg(
        F.coalesce(n_rows, F.lit(0)).alias("n_pairs"),
        F.coalesce(n_positive, F.lit(0)).alias("n_positive"),
        F.try_divide(
            F.sum(concordant_pairs), n_positive.cast("double") * (n_rows - n_positive)
        ).alias("roc_auc"),
        F.try_divide(F.sum(tp_at_cutoff * precision), n_positive).alias(
            "average_precision"
        ),
        F.try_divide(
            F.sum(tp_at_cutoff * (precision + previous_precision) / 2), n_positive
        ).alias("pr_area"),
    )


def operating_points(
    df: DataFrame, is_positive: Column, score: ColumnOrName, min_recall: float
) -> DataFrame:
    """Select the best cutoff on the :func:`cutoff_curve` for each ``criterion``. Empty if there are no positives.

    ``max_f1`` maximizes F1, and ``min_recall`` maximizes precision among cutoffs that reach that recall. Ties go to
    the cutoff that flags the fewest rows.
    """
    n_positive = F.col("n_true_total")
    f1 = 2 * F.col("n_true") / (F.col("n_flagged") + n_positive)
    counts = n_positive.alias("n_positive"), "n_flagged", "n_true"
    point = F.struct(
        "cutoff", *counts, "alert_precision", "alert_recall", f1.alias("f1")
    )
    sort_keys = {
        "max_f1": F.struct(f1, -F.col("n_flagged")),
        "min_recall": F.when(
            F.col("alert_recall") >= min_recall,
            F.struct("alert_precision", -F.col("n_flagged")),
        ),
    }
    curve = cutoff_curve(df, is_positive, score).filter(n_positive > 0)
    best_points = curve.agg(
        *(
            F.max_by(point, sort_key).alias(criterion)
            for criterion, sort_key in sort_keys.items()
        )
    )
    return (
        best_points.unpivot([], list(sort_keys), "criterion", "point")
        .dropna()
        .select("criterion", "point.*")
    )


def class_report(df: DataFrame, is_positive: Column, is_flagged: Column) -> DataFrame:
    """Return precision, recall, F1 and support for classes ``0`` and ``1``, their ``macro`` and ``weighted`` averages,
    and accuracy. Division by zero yields 0. Empty input produces an empty report."""
    actual = F.col("actual")
    flagged = F.col("flagged")
    outcomes = df.select(
        is_positive.alias("actual"), is_flagged.alias("flagged")
    ).dropna()

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    def compute_class_metrics(is_actual: Column, is_predicted: Column) -> Column:
        n_correct = F.count_if(is_actual & is_predicted)
        support = F.count_if(is_actual)
        n_predicted = F.count_if(is_predicted)
        return F.struct(
            safe_divide(n_correct, n_predicted).alias("class_precision"),
            safe_divide(n_correct, support).alias("class_recall"),
            safe_divide(2 * n_correct, support + n_predicted).alias("f1"),
            support.alias("support"),
        )

    def build_report_row(
        label: str, positive_weight: Column, support: Column
    ) -> Column:
        means = [
            (
                F.col("zeros")[name] * (1 - positive_weight)
                + F.col("ones")[name] * positive_weight
            ).alias(name)
            for name in ("class_precision", "class_recall", "f1")
        ]
        return F.struct(
            F.lit(label).alias("label"), *means, support.alias("support"), "accuracy"
        )

    n_rows = F.col("n_rows")
    n_positive = F.col("ones.support")
    report_rows = F.array(
        build_report_row("0", F.lit(0), n_rows - n_positive),
        build_report_row("1", F.lit(1), n_positive),
        build_report_row("macro", F.lit(0.5), n_rows),
        build_report_row("weighted", safe_divide(n_positive, n_rows), n_rows),
    )
    return (
        outcomes.agg(
            F.count("*").alias("n_rows"),
            compute_class_metrics(~actual, ~flagged).alias("zeros"),
            compute_class_metrics(actual, flagged).alias("ones"),
            safe_divide(F.count_if(actual == flagged), F.count("*")).alias("accuracy"),
        )
        .filter(n_rows > 0)
        .select(F.inline(report_rows))
    )


def alert_report(
    df: DataFrame, is_positive: Column, is_flagged: Column, score: ColumnOrName
) -> DataFrame:
    """Return the :func:`class_report` with the ROC AUC and average precision of ``score`` added to each row."""
    metrics = ranking_metrics(df, is_positive, score).first()
    metric_cols = {
        name: F.lit(metrics[name]).cast("double")
        for name in ("roc_auc", "average_precision")
    }
    return class_report(df, is_positive, is_flagged).withColumns(metric_cols)
