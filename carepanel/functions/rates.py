"""Column expressions for per-capita rates and shortfalls against a target rate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName, as_column


def per_thousand(count: ColumnOrName, population: ColumnOrName) -> Column:
    """Return ``count`` per 1,000 inhabitants, or null if the population is zero or null."""
    return F.try_divide(count, population) * 1000


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(100.0 * as_column(part), total)


def rate_gap(rate: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Return ``threshold - rate`` floored at zero, or null if either input is null."""
    gap = as_column(threshold) - as_column(rate)
    return F.when(gap < 0, 0.0).otherwise(gap)


def headcount_shortfall(gap: ColumnOrName, population: ColumnOrName) -> Column:
    """Return the headcount needed to close a gap per 1,000 inhabitants, rounded up, or zero if either input is null."""
    return F.coalesce(F.ceil(as_column(gap) * as_column(population) / 1000), F.lit(0))
