"""Fill gaps in yearly series and upsample them to monthly frequency.

Inputs have one row per key and ``yyyy``. An *anchor* is a year whose value is used to interpolate the others. All
operators use only windows over the same keys and generators, so chaining them needs one shuffle and no join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.columns import MONTH_OF_YEAR, YEAR
from carepanel.functions.months import month_start
from carepanel.functions.numbers import round_half_even
from carepanel.operators.series import TimeSeries


def densify_years(
    yearly_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Insert the missing interior years of each series with a null ``value_col``. Other columns are
    forward-filled, then backward-filled."""
    series = TimeSeries(keys, YEAR)
    filled_cols = {
        column: series.filled(column)
        for column in yearly_df.columns
        if column not in (*keys, YEAR, value_col)
    }
    spans_df = yearly_df.withColumns(
        {**filled_cols, "_until": F.coalesce(series.lead(YEAR) - 1, F.col(YEAR))}
    )
    dense_df = spans_df.withColumn("_year", F.explode(F.sequence(YEAR, "_until")))
    observed_value = F.when(F.col("_year") == F.col(YEAR), F.col(value_col))
    return dense_df.withColumns({value_col: observed_value, YEAR: F.col("_year")}).drop(
        "_until", "_year"
    )


def _with_surrounding_anchors(
    yearly_df: DataFrame, keys: Sequence[str], value_col: str, is_anchor: Column
) -> DataFrame:
    """Add the anchor at or before each year as ``_from`` and the next anchor as ``_to``."""
    series = TimeSeries(keys, YEAR)
    anchor = F.when(
        is_anchor, F.struct(F.col(YEAR).alias("year"), F.col(value_col).alias("value"))
    )
    return yearly_df.withColumns(
        {"_from": series.last_known(anchor), "_to": series.next_known(anchor)}
    )


def _explode_months(yearly_df: DataFrame) -> DataFrame:
    return yearly_df.withColumn(
        MONTH_OF_YEAR, F.explode(F.sequence(F.lit(1), F.lit(12)))
    )


def impute_geometric(
    yearly_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Fill nulls at a constant growth rate between positive values, and with the nearest one beyond them.

    Adds the flag ``imputed``, which is true wherever the value was null, even if nothing could fill it.
    """
    start, end = F.col("_from"), F.col("_to")
    fraction = (F.col(YEAR) - start.year) / (end.year - start.year)
    interpolated = round_half_even(
        start.value * F.pow(end.value / start.value, fraction)
    )
    return (
        _with_surrounding_anchors(yearly_df, keys, value_col, F.col(value_col) > 0)
        .withColumns(
            {
                "imputed": F.isnull(value_col),
                value_col: F.coalesce(value_col, interpolated, start.value, end.value),
            }
        )
        .drop("_from", "_to")
    )


def monthly_geometric(
    yearly_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Upsample to one row per month from the first anchor year through the last, keeping each year's other columns.

    Non-negative values are anchors dated 1 January. Between two anchors the value grows at a constant daily rate,
    and after the last it is held constant. The input must have no missing years; see :func:`densify_years`.
    """
    start, end = F.col("_from"), F.col("_to")
    anchored_df = _with_surrounding_anchors(
        yearly_df, keys, value_col, F.col(value_col) >= 0
    )
    in_range_df = anchored_df.filter(
        start.isNotNull() & (end.isNotNull() | (start.year == F.col(YEAR)))
    )
    start_date = month_start(start.year, F.lit(1))
    end_date = month_start(end.year, F.lit(1))
    fraction = F.datediff(month_start(YEAR, MONTH_OF_YEAR), start_date) / F.datediff(
        end_date, start_date
    )
    interpolated = round_half_even(
        F.pow(start.value, 1 - fraction) * F.pow(end.value, fraction)
    )
    return (
        _explode_months(in_range_df)
        .withColumn(output_col, F.coalesce(interpolated, start.value))
        .drop("_from", "_to")
    )


def monthly_linear(
    yearly_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Upsample to one row per month by linear interpolation, reaching each non-null value in the preceding December.

    The last year is held constant in ``<value_col>_constant`` and continues the previous slope in
    ``<value_col>_extrapolated``.
    """
    series = TimeSeries(keys, YEAR)
    anchor, year = F.col(value_col), F.col(YEAR)
    months_to_next_anchor = 12 * (series.lead(YEAR) - year)
    spans_df = yearly_df.filter(anchor.isNotNull()).withColumns(
        {
            "_months": F.coalesce(months_to_next_anchor, F.lit(12)),
            "_step": (series.lead(value_col) - anchor) / months_to_next_anchor,
            "_last_step": series.change(value_col) / (12 * series.change(YEAR)),
        }
    )
    steps = F.col("_steps")
    return spans_df.withColumn(
        "_steps", F.explode(F.sequence(F.lit(1), "_months"))
    ).select(
        *keys,
        (year + F.floor((steps - 1) / 12)).cast("int").alias(YEAR),
        ((steps - 1) % 12 + 1).alias(MONTH_OF_YEAR),
        round_half_even(anchor + F.coalesce("_step", F.lit(0.0)) * steps).alias(
            f"{value_col}_constant"
        ),
        round_half_even(
            anchor + F.coalesce("_step", "_last_step", F.lit(0.0)) * steps
        ).alias(f"{value_col}_extrapolated"),
    )
