"""Deterministic deduplication by key, independent of input row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per key, sorted ascending by the ``order_by`` columns with nulls last.

    All values come from the same row. ``order_by`` defaults to all non-key columns. This uses an aggregation instead
    of a window, so any number of duplicates are combined map-side before the shuffle.
    """
    order_by = list(order_by or (column for column in df.columns if column not in keys))
    if len(order_by) == 1:
        return df.groupBy(*keys).agg(F.min(order_by[0]).alias(order_by[0]))
    sort_key = F.struct(
        *(field for column in order_by for field in (F.isnull(column), column))
    )
    deduped_df = df.groupBy(*keys).agg(F.min(sort_key).alias("smallest"))
    return deduped_df.select(
        *keys, *(F.col("smallest")[column].alias(column) for column in order_by)
    )
