"""Helpers for the three month representations: ``YYYYMM`` periods, year and month columns, and first-of-month dates."""

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName, as_column

PERIOD_PATTERN = r"[0-9]{4}(?:0[1-9]|1[0-2])"

# One period, several periods, or None for all periods.
Months = str | Iterable[str] | None


def validate_periods(months: str | Iterable[str]) -> list[str]:
    """Return one or more periods as a sorted, deduplicated list. Raise ``ValueError`` if any is not ``YYYYMM``."""
    periods = [months] if isinstance(months, str) else list(months)
    for period in periods:
        if not isinstance(period, str) or not re.fullmatch(PERIOD_PATTERN, period):
            raise ValueError(f"Malformed month {period!r}: expected YYYYMM")
    return sorted(set(periods))


def period_year(period: ColumnOrName) -> Column:
    """Extract the year of a period as an integer."""
    return F.substring(period, 1, 4).cast("int")


def period_month(period: ColumnOrName) -> Column:
    """Extract the month of a period as a two-digit string."""
    return F.substring(period, 5, 2)


def make_period(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Build a ``YYYYMM`` period from numeric or string year and month columns."""
    return F.concat(
        F.lpad(as_column(year).cast("string"), 4, "0"),
        F.lpad(as_column(month).cast("string"), 2, "0"),
    )


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Build a first-of-month date from numeric or string year and month columns."""
    return F.make_date(
        as_column(year).cast("int"), as_column(month).cast("int"), F.lit(1)
    )


def encode_cyclical_month(date: ColumnOrName) -> tuple[Column, Column]:
    """Encode a date's month as cyclical sine and cosine features, rounded so that equal angles give equal values."""
    angle = 2 * math.pi * F.month(date) / 12
    return F.round(F.sin(angle), 12), F.round(F.cos(angle), 12)
