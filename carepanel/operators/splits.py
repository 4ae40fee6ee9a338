"""Time-based splits that keep a model from being evaluated on months it was trained on.

Cutoffs are computed eagerly with one scan of the month column, so pass a materialized DataFrame rather than an
expensive query plan.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.operators.ranking import number_rows

SPLIT = "split"
TRAIN, TEST, VALID = "train", "test", "valid"
TRAIN_FRACTION = 0.8


def is_training() -> Column:
    return F.col(SPLIT) == TRAIN


def cutoff_at_fraction(month_col: str, fraction: float = TRAIN_FRACTION) -> Column:
    """Return an aggregate expression for the month at index ``floor(fraction * n)`` of the n sorted distinct months.

    The collected set stays small because n is bounded by the date range.
    """
    months = F.sort_array(F.collect_set(month_col))
    return F.get(months, F.floor(fraction * F.size(months)).cast("int"))


def split_at(
    df: DataFrame, month_col: str, cutoff: date | None, holdout_name: str = TEST
) -> DataFrame:
    """Add a ``split`` column: ``train`` before the cutoff, otherwise ``holdout_name``."""
    return df.withColumn(
        SPLIT,
        F.when(F.col(month_col) < F.lit(cutoff).cast("date"), TRAIN).otherwise(
            holdout_name
        ),
    )


def split_by_months(
    df: DataFrame, month_col: str, fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Assign the first ``fraction`` of the distinct months to the training split and the rest to the test split."""
    return split_at(
        df, month_col, df.agg(cutoff_at_fraction(month_col, fraction)).first()[0]
    )


def split_last_months(df: DataFrame, month_col: str, offset: int) -> DataFrame:
    """Hold out the latest month and the ``offset`` months before it for validation, ``offset + 1`` months in total."""
    return split_at(
        df, month_col, df.agg(F.add_months(F.max(month_col), -offset)).first()[0], VALID
    )


def drop_last_months(df: DataFrame, month_col: str, n_months: int) -> DataFrame:
    """Drop the rows in the latest ``n_months`` distinct months."""
    cutoff = df.agg(
        F.get(F.sort_array(F.collect_set(month_col), asc=False), n_months)
    ).first()[0]
    return df.filter(F.col(month_col) <= F.lit(cutoff).cast("date"))


def split_by_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Assign the first ``fraction`` of each group's rows to training. Also adds ``row_no`` and ``row_no_total``."""
    is_train_row = F.col("row_no") <= F.floor(fraction * F.col("row_no_total"))
    return number_rows(df, keys, order_by).withColumn(
        SPLIT, F.when(is_train_row, TRAIN).otherwise(TEST)
    )
