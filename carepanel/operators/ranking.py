"""Top-k, row numbering and running totals that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName
from carepanel.session import materialize

RANK = "rank_no"


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``rank_no``. Each task keeps only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(RANK, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``rank_no``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(RANK, rank).filter(F.col(RANK) <= k)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's running sum within the group as ``<name>``, and the group total as ``<name>_total``.

    ``order_by`` must be unique within a group. Without ``keys`` the table is one group. Rows are range-partitioned
    in sort order, each partition is summed independently, and the totals of preceding partitions are added as offsets.
    The partitions are materialized so that both passes see the same partitioning even if an executor is lost.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("_part", F.struct(*keys, "_slice"))

    offset_window = Window.partitionBy(*(F.col("_part")[key] for key in keys)).orderBy(
        "_part._slice"
    )
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy("_part")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_part",
            *(
                (F.sum(name).over(offset_window) - F.col(name)).alias(name)
                for name in amounts
            ),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(offsets_df, "_part")
        .withColumns(running_sums)
        .drop("_part", "_slice")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number within each group as ``row_no`` and the group size as ``row_no_total``."""
    return running_totals(df, keys, order_by, {"row_no": F.lit(1)})
