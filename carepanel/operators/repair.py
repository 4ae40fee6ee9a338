"""Unpivot wide tables of yearly values and repair numbers corrupted by spreadsheet formatting."""

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepanel.columns import YEAR
from carepanel.functions import as_column
from carepanel.functions.numbers import digit_count

_YEAR_COLUMN = re.compile(r"(?:ano_)?([0-9]{4})", re.IGNORECASE)


def unpivot_years(
    wide_df: DataFrame, id_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot the year columns (``2020`` or ``ano_2020``) into rows, casting values to string and keeping nulls."""
    year_cols = {
        match[1]: column
        for column in wide_df.columns
        if (match := _YEAR_COLUMN.fullmatch(column))
    }
    if not year_cols:
        raise ValueError(f"No year column among {', '.join(wide_df.columns)}")
    stack_args = (
        arg
        for year, column in year_cols.items()
        for arg in (F.lit(int(year)), as_column(column).cast("string"))
    )
    return wide_df.select(
        *id_cols, F.stack(F.lit(len(year_cols)), *stack_args).alias(YEAR, value_col)
    )


def is_median_at_least(df: DataFrame, value_col: str, threshold: int) -> Column:
    """Return a scalar subquery that checks whether a column's exact median is at least ``threshold``.

    Counting the values on either side of the threshold avoids a sort.
    """
    value = F.col(value_col)
    count_diff = F.count_if(value >= threshold) - F.count_if(value < threshold)
    middle_pair_sum = F.max(F.when(value < threshold, value)) + F.min(
        F.when(value >= threshold, value)
    )
    return df.agg(
        F.when(count_diff == 0, middle_pair_sum >= 2 * threshold).otherwise(
            count_diff > 0
        )
    ).scalar()


def repair_scale(df: DataFrame, value_col: str, to_tens: bool = True) -> DataFrame:
    """Round a decimal column to integers, rescaling thousands that were parsed as decimals: 12,34 becomes 12340.

    A value is treated as misparsed if it is below 100 and has a fractional part while the column's median is at
    least 1000. Adds the flag ``scale_repaired``.
    """
    value = F.col(value_col)
    is_misparsed = (
        (value < 100)
        & (F.abs(value % 1) > Decimal("1e-9"))
        & is_median_at_least(df, value_col, 1000)
    )
    flagged_df = df.withColumn("scale_repaired", F.coalesce(is_misparsed, F.lit(False)))
    repaired = F.when(
        F.col("scale_repaired"), F.bround(value * 1000, -1 if to_tens else 0)
    )
    return flagged_df.withColumn(
        value_col, repaired.otherwise(F.bround(value)).cast("bigint")
    )


def repair_digits(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Restore up to two trailing zeros to values shorter than the most common digit count in their yearly series.

    Real growth past a power of ten is indistinguishable, so every change is flagged in ``digits_repaired``.
    """
    modal_digits = F.mode(digit_count(value_col), deterministic=True).over(
        Window.partitionBy(*keys)
    )
    digits_df = df.withColumn("_lost_digits", modal_digits - digit_count(value_col))
    missing_digits = F.col("_lost_digits")
    factor = F.when(missing_digits == 1, 10).when(missing_digits == 2, 100).otherwise(1)
    return digits_df.withColumns(
        {value_col: F.col(value_col) * factor, "digits_repaired": factor > 1}
    ).drop("_lost_digits")
