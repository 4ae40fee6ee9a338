"""Exact and approximate quantiles per group.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module uses iterative bucketing
instead: each pass splits the candidate ranges into thousands of buckets, counts their values, and keeps only buckets
that contain a target rank. Only the few remaining values are sorted. A trillion values take two or three passes.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepanel.operators.joins import Lookup, join_lookups
from carepanel.session import materialize

MAX_VALUES_TO_SORT = 200_000
_NUM_BUCKETS = 32_768


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    sort_limit: int = MAX_VALUES_TO_SORT,
) -> DataFrame:
    """Compute ``n_values`` and one exact quantile column per named fraction, for each non-null key with values.

    Quantiles are interpolated linearly at position ``fraction * (n - 1)`` of the sorted finite values. No task
    sorts more than ``sort_limit`` values of a range. Without ``keys`` the whole DataFrame is one group.
    """
    if not keys:
        return exact_quantiles(
            df.withColumn("_all", F.lit(0)), ["_all"], column, fractions, sort_limit
        ).drop("_all")
    values_df = (
        df.select(*keys, F.col(column).cast("double").alias("value"))
        .dropna()
        .filter(F.abs("value") < math.inf)
    )
    bounds_df = values_df.groupBy(*keys).agg(*_range_aggregates())
    ranges_df = materialize(
        bounds_df.withColumns(
            {"n_values": F.col("inside"), "below": F.lit(0).cast("bigint")}
        )
    )

    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    # A range's maximum gets its own bucket, so every pass shrinks the range regardless of rounding.
    bucket = F.when(value < high, F.floor((value - low) / (high - low) * _NUM_BUCKETS))
    while not ranges_df.filter((F.col("inside") > sort_limit) & (low < high)).isEmpty():
        ranges_df = materialize(
            _narrow_ranges(values_df, ranges_df, keys, bucket, fractions.values())
        )

    ranked_df = _narrow_ranges(
        values_df, ranges_df, keys, F.col("value"), fractions.values()
    )
    return ranked_df.groupBy(*keys, "n_values").agg(
        *(_interpolate_quantile(q).alias(name) for name, q in fractions.items())
    )


def _range_aggregates() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("inside"),
    ]


def _quantile_position(fraction: float) -> Column:
    return fraction * (F.col("n_values") - 1)


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("inside"))


def _narrow_ranges(
    df: DataFrame,
    ranges_df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    fractions: Iterable[float],
) -> DataFrame:
    """Return the buckets of ``ranges_df`` that contain a target rank; ``below`` counts the group's smaller values."""
    low, high = F.col("low"), F.col("high")
    in_range_df = join_lookups(df, Lookup(ranges_df.filter(low < high), keys)).filter(
        F.col("value").between(low, high)
    )
    buckets_df = (
        in_range_df.groupBy(*keys, "n_values", "below", bucket.alias("cell"))
        .agg(*_range_aggregates())
        .drop("cell")
    )
    cum_count = F.sum("inside").over(Window.partitionBy(*keys, "below").orderBy("low"))
    filters = [
        _contains_rank(round_fn(_quantile_position(q)))
        for q in fractions
        for round_fn in (F.floor, F.ceil)
    ]
    target_df = buckets_df.withColumn(
        "below", F.col("below") + cum_count - F.col("inside")
    ).filter(reduce(or_, filters))
    return target_df.unionByName(ranges_df.filter(low == high))


def _interpolate_quantile(fraction: float) -> Column:
    position = _quantile_position(fraction)
    lower, upper = (
        F.max(F.when(_contains_rank(round_fn(position)), F.col("low")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Sequence[float],
    rank_error: float = 0.0001,
) -> DataFrame:
    """Compute ``n_values`` and ``quantiles`` in one pass for each group with values. ``quantiles`` is an array of
    observed values whose ranks are off by at most ``rank_error * n_values``."""
    quantiles = F.percentile_approx(column, list(fractions), round(1 / rank_error))
    non_null_df = df.filter(F.isnotnull(column))
    return non_null_df.groupBy(*keys).agg(
        F.count("*").alias("n_values"), quantiles.alias("quantiles")
    )
