"""Rate panel helpers and city cohort filters shared by the analyses and models.

These accept any table with the gold rate panel's columns: the stored gold table or the ``rate_history`` export.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import (
    CITY,
    GROWTH,
    MONTH,
    MONTH_OF_YEAR,
    POPULATION,
    RATE,
    SERIES_KEY,
    YEAR,
)
from carepanel.functions.months import month_start
from carepanel.operators.series import TimeSeries
from carepanel.sources.tables import read_table

# Excluded from most analyses: Sao Paulo is far larger than any other city, and Jeriquara has implausible rates.
OUTLIER_CITIES = ("SAO PAULO", "JERIQUARA")

# Minimum population of a large city, and rate thresholds in doctors per 1,000 inhabitants.
LARGE_CITY_POPULATION = 100_000
SHORTAGE_RATE = 0.5
IMPLAUSIBLE_RATE = 10


def with_month_start(panel: DataFrame) -> DataFrame:
    """Add ``month_start``, which all analyses order and group by."""
    return panel.withColumn(MONTH, month_start(YEAR, MONTH_OF_YEAR))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``rate_history`` export and add ``month_start``."""
    return with_month_start(read_table(spark, data_dir, "rate_history"))


def rate_series(*extra_partition_keys: str) -> TimeSeries:
    """Define a time series per municipality and specialty, ordered by month with city name as the tiebreaker."""
    return TimeSeries((*extra_partition_keys, *SERIES_KEY), MONTH, CITY)


def is_ordinary_city() -> Column:
    """Match rows outside ``OUTLIER_CITIES``, including those with a null city name."""
    return F.isnull(CITY) | ~F.col(CITY).isin(*OUTLIER_CITIES)


def is_growing_city() -> Column:
    """Match rows of non-outlier cities with positive population growth that month."""
    return is_ordinary_city() & (F.col(GROWTH) > 0)


def is_reportable() -> Column:
    """Match rows of growing cities with a non-null city name and rate."""
    return is_growing_city() & F.isnotnull(CITY) & F.isnotnull(RATE)


def is_large_growing_city() -> Column:
    """Match rows of large, growing cities, the cohort that the shortage models train on and forecast."""
    return is_growing_city() & (F.col(POPULATION) >= LARGE_CITY_POPULATION)
