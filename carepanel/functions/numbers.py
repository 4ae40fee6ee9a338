"""Column expressions for parsing and rounding numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName, as_column

_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)(?:\.0*)?\s*\z"


def whole_number(text: ColumnOrName) -> Column:
    """Parse text as a ``bigint``, returning null if it is not a valid integer.

    For example, ``035``, ``35.0`` and `` 35 `` parse to 35, while ``35d`` and ``35.5`` return null.
    """
    digits = F.regexp_extract(as_column(text).cast("string"), _INTEGER_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def local_number(text: ColumnOrName) -> Column:
    """Parse a number with a decimal comma as an exact decimal, returning null if it is invalid after cleaning.

    Cleaning strips everything but digits, commas and minus signs, including thousands separators, asterisks and
    footnote brackets.
    """
    cleaned = F.regexp_replace(as_column(text).cast("string"), r"[^0-9,-]", "")
    return F.translate(cleaned, ",", ".").try_cast("decimal(30,12)")


def round_half_even(value: ColumnOrName) -> Column:
    """Round to the nearest ``bigint``, with ties to even (banker's rounding)."""
    return F.rint(value).cast("bigint")


def digit_count(value: ColumnOrName) -> Column:
    """Count the digits in a number's integer part, excluding the sign. Zero has one digit."""
    return F.length(F.abs(as_column(value).cast("bigint")).cast("string"))


def without_check_digit(code: ColumnOrName) -> Column:
    """Strip a code's trailing check digit and return the rest as a ``bigint``."""
    code = as_column(code).cast("string")
    return whole_number(F.left(code, F.length(code) - 1))
