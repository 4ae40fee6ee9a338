"""Distribution drift of each measure per period, relative to a baseline set of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.operators.ranking import running_totals


def measure_drift(
    df: DataFrame, period: Sequence[str], measures: Sequence[str], is_baseline: Column
) -> DataFrame:
    """Compute ``n_rows``, ``mean``, ``n_baseline``, ``baseline_mean`` and ``ks_distance`` per period and ``measure``.

    The distance is the exact two-sample Kolmogorov-Smirnov statistic; like ``baseline_mean`` it is null without
    baseline rows. Null values are skipped. The ``period`` columns must have low cardinality, as calendar columns do.

    A period's empirical CDF only increases at its own values, so its largest gap to the baseline CDF is at or just
    below one of them. Each value therefore needs only its rank in the baseline and in its own period, and the baseline
    is never replicated per period. Equal values are pre-aggregated before the first shuffle.
    """
    measure_columns = (F.col(name).cast("double").alias(name) for name in measures)
    values_df = df.select(*period, is_baseline.alias("is_baseline"), *measure_columns)
    values_df = values_df.unpivot(
        [*period, "is_baseline"], list(measures), "measure", "value"
    ).dropna(subset="value")
    value_counts_df = (
        values_df.groupBy("measure", "value", *period)
        .agg(
            F.count("*").alias("here"), F.count_if("is_baseline").alias("baseline_here")
        )
        .groupBy("measure", "value")
        .agg(
            F.sum("baseline_here").alias("baseline_here"),
            F.collect_list(F.struct(*period, "here")).alias("periods"),
        )
    )
    increments = {
        "baseline_rank": F.col("baseline_here"),
        "baseline_sum": F.col("baseline_here") * F.col("value"),
    }
    baseline_cdf_df = running_totals(
        value_counts_df, ["measure"], ["value"], increments
    ).select(
        "measure",
        "value",
        F.inline("periods"),
        F.col("baseline_rank_total").alias("n_baseline"),
        F.try_divide("baseline_sum_total", "baseline_rank_total").alias(
            "baseline_mean"
        ),
        F.try_divide("baseline_rank", "baseline_rank_total").alias("baseline_share"),
        F.try_divide(
            F.col("baseline_rank") - F.col("baseline_here"), "baseline_rank_total"
        ).alias("baseline_under"),
    )
    ranked_df = running_totals(
        baseline_cdf_df, ["measure", *period], ["value"], {"rank": F.col("here")}
    )
    d_plus = F.col("rank") / F.col("rank_total") - F.col("baseline_share")
    d_minus = F.col("baseline_under") - (F.col("rank") - F.col("here")) / F.col(
        "rank_total"
    )
    return ranked_df.groupBy(*period, "measure").agg(
        F.sum("here").alias("n_rows"),
        (F.sum(F.col("here") * F.col("value")) / F.sum("here")).alias("mean"),
        F.max("n_baseline").alias("n_baseline"),
        F.max("baseline_mean").alias("baseline_mean"),
        F.max(F.greatest(d_plus, d_minus)).alias("ks_distance"),
    )
