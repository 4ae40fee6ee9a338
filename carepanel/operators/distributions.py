"""Aggregations for distribution charts: histograms, density curves, box plots and percentages below a threshold."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.functions.rates import percentage
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.operators.quantiles import exact_quantiles
from carepanel.session import create_local_dataframe, materialize

_BINS_SCHEMA = (
    "scope string, bin_no int, bin_low double, bin_high double, n_in_scope bigint"
)

# Beyond this many bandwidths the normal density underflows a double.
_KERNEL_RADIUS = 39


def histograms(df: DataFrame, scopes: Mapping[str, Column], bins: int) -> DataFrame:
    """Compute an equal-width histogram for each named column, in two passes overall. Nulls are ignored.

    Empty bins are included. Bins include their lower edge, and only the last includes its upper edge. A scope whose
    values are all equal has a single bin, and one without values has none.
    """
    values = {scope: value.cast("double") for scope, value in scopes.items()}
    extents = df.agg(
        *(
            F.struct(F.min(value), F.max(value), F.count(value))
            for value in values.values()
        )
    ).first()
    grid, bin_exprs = [], []
    for (scope, value), (low, high, count) in zip(values.items(), extents):
        n_bins = 0 if count == 0 else 1 if low == high else bins
        width = (high - low) / n_bins if count else 0.0
        grid += [
            (scope, i, low + (i - 1) * width, low + i * width, count)
            for i in range(1, n_bins + 1)
        ]
        bin_no = _bin_no(value, low, width, n_bins) if width else F.lit(1)
        bin_exprs.append(
            F.struct(
                F.lit(scope).alias("scope"),
                F.when(value.isNotNull(), bin_no).alias("bin_no"),
            )
        )

    counts_df = (
        df.select(F.inline(F.array(*bin_exprs)))
        .groupBy("scope", "bin_no")
        .agg(F.count("*").alias("n_values"))
    )
    bins_df = (
        create_local_dataframe(df.sparkSession, grid, _BINS_SCHEMA)
        .join(counts_df, ["scope", "bin_no"], "left")
        .fillna(0)
    )
    return bins_df.withColumn("pct", percentage("n_values", "n_in_scope")).drop(
        "n_in_scope"
    )


def _bin_no(value: Column, low: float, width: float, bins: int) -> Column:
    """Return the 1-based bin, checked against the reported edges because division can be off by one at an edge."""
    estimate = F.floor((value - low) / width)
    correction = (
        F.when(value < low + estimate * width, 0)
        .when(value < low + (estimate + 1) * width, 1)
        .otherwise(2)
    )
    return F.least(estimate + correction, F.lit(bins)).cast("int")


def density_curve(
    df: DataFrame, value_column: str, n_points: int, point_column: str
) -> DataFrame:
    """Estimate the Gaussian kernel density, with Scott's bandwidth, at evenly spaced points from minimum to maximum.

    Each value is only paired with the points within the kernel radius. The bandwidth shrinks as the table grows, so
    that is about a dozen points at a trillion rows. The result is empty for fewer than two distinct values.
    """
    value = F.col(value_column).cast("double")
    count, stddev, low, high = df.agg(
        F.count(value), F.stddev_samp(value), F.min(value), F.max(value)
    ).first()
    schema = f"point_no int, {point_column} double, density double, bandwidth double"
    if low == high:
        return create_local_dataframe(df.sparkSession, [], schema)

    bandwidth = stddev * count**-0.2
    step = (high - low) / (n_points - 1)
    radius = math.ceil(_KERNEL_RADIUS * bandwidth / step)
    nearest_id = F.rint((value - low) / step).cast("int")
    nearby_ids = F.sequence(
        F.greatest(nearest_id - radius, F.lit(0)),
        F.least(nearest_id + radius, F.lit(n_points - 1)),
    )
    point = low + F.col("id") * step
    distance = (point - value) / bandwidth
    weights_df = (
        df.filter(value.isNotNull())
        .select(value_column, F.explode(nearby_ids).alias("id"))
        .groupBy("id")
        .agg(F.sum(F.exp(-0.5 * distance * distance)).alias("weight"))
    )
    return (
        df.sparkSession.range(n_points, numPartitions=1)
        .join(weights_df, "id", "left")
        .select(
            (F.col("id") + 1).cast("int").alias("point_no"),
            point.alias(point_column),
            (
                F.coalesce("weight", F.lit(0.0))
                / (count * bandwidth * math.sqrt(2 * math.pi))
            ).alias("density"),
            F.lit(bandwidth).alias("bandwidth"),
        )
    )


def box_summary(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute exact quartiles, whiskers (the extreme values within 1.5 IQR) and the outlier count per non-null key."""
    non_null_df = df.select(*keys, value_column).dropna()
    quartiles_df = materialize(
        exact_quantiles(
            non_null_df, keys, value_column, {"q1": 0.25, "q2": 0.5, "q3": 0.75}
        )
    )
    value = F.col(value_column)
    fence_offset = 1.5 * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return (
        join_lookups(non_null_df, Lookup(quartiles_df, keys))
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )


def shares_below(
    df: DataFrame, measures: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Compute the count and percentage of non-null values strictly below each measure's threshold, in one pass."""
    shares = [
        F.struct(
            F.lit(name).alias("measure"),
            F.lit(float(threshold)).alias("limit_value"),
            F.count(value).alias("n_values"),
            F.count_if(value < threshold).alias("n_below"),
        )
        for name, (value, threshold) in measures.items()
    ]
    counts_df = df.agg(F.array(*shares).alias("shares")).select(F.inline("shares"))
    return counts_df.withColumn("pct_below", percentage("n_below", "n_values"))
