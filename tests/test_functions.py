import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carepanel.functions.arrays import array_mean, array_tail, nth_from_end
from carepanel.functions.bands import CITY_SIZE_BANDS, RATE_BANDS, Bands
from carepanel.functions.months import (
    validate_periods,
    month_start,
    period_month,
    make_period,
    period_year,
    encode_cyclical_month,
)
from carepanel.functions.numbers import (
    digit_count,
    local_number,
    round_half_even,
    whole_number,
    without_check_digit,
)
from carepanel.functions.rates import headcount_shortfall, per_thousand, rate_gap
from carepanel.functions.text import ascii_name, join_parts, name_key
from carepanel.session import create_local_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    def apply(function, data_type, values):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        ).coalesce(1)
        return [row[0] for row in df.select(function("value")).collect()]

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield apply
    spark.conf.unset("spark.sql.ansi.enabled")


def test_integer_parsing_allows_padding_but_not_suffixes(evaluate):
    assert (
        evaluate(whole_number, "string", ["35", "035", "35.0", " 35\t", "35\n", "+35"])
        == [35] * 6
    )
    assert (
        evaluate(
            whole_number, "string", ["35d", "35.5", "3 5", "nan", "", "9" * 30, None]
        )
        == [None] * 7
    )


def test_parses_locale_formatted_numbers(evaluate):
    inputs = ["1.234.567", "12,34", "12 345*", "12.345(1)", "-7", "12,", ",5"]
    expected = [1234567, Decimal("12.34"), 12345, 123451, -7, 12, Decimal("0.5")]
    assert evaluate(local_number, "string", inputs) == expected
    assert (
        evaluate(local_number, "string", ["...", "-", "", ",", "1,2,3", "1-2", None])
        == [None] * 7
    )


def test_rounding_and_digits(evaluate):
    assert evaluate(round_half_even, "double", [0.5, 1.5, 2.5, -2.5, None]) == [
        0,
        2,
        2,
        -2,
        None,
    ]
    assert evaluate(digit_count, "double", [0.0, 9.99, -1200.0, None]) == [
        1,
        1,
        4,
        None,
    ]
    assert evaluate(without_check_digit, "string", ["3500011", "12", None]) == [
        350001,
        1,
        None,
    ]


def test_ascii_name_matches_nfkd_for_every_character(evaluate):
    characters = [
        chr(code_point)
        for code_point in range(1, 0x30000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    names = [
        "".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    names = [name for name in names if name != unicodedata.normalize("NFKD", name)]
    names += [" São José ", "ﬁm ½", "東", ""]
    normalized = (
        unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
        for name in names
    )
    expected = [name.strip().upper() for name in normalized]
    assert evaluate(ascii_name, "string", [*names, None]) == [*expected, None]


def test_name_key_preserves_accents_and_inner_spaces(evaluate):
    assert evaluate(name_key, "string", ["\tSão  Paulo \n", None]) == [
        "SÃO  PAULO",
        None,
    ]


def test_join_parts_treats_null_as_empty_string(evaluate):
    keys = evaluate(
        lambda value: join_parts("_", F.lit("a"), value, F.lit(1)),
        "string",
        ["b", None],
    )
    assert keys == ["a_b_1", "a__1"]


def test_period_conversions_and_cyclical_encoding(evaluate):
    def convert_period(period):
        year = period_year(period)
        month = period_month(period)
        return F.struct(
            year, month, month_start(year, month), make_period(year, month.cast("int"))
        )

    assert evaluate(convert_period, "string", ["202402"]) == [
        (2024, "02", date(2024, 2, 1), "202402")
    ]
    days = [date(2024, 3, 1), date(2024, 6, 1)]
    assert evaluate(lambda day: F.array(*encode_cyclical_month(day)), "date", days) == [
        [1.0, 0.0],
        [0.0, -1.0],
    ]


@pytest.mark.parametrize(
    "month", ["202413", "202400", "2024-1", "20241", "202401\n", "../../", [202401]]
)
def test_rejects_malformed_months(month):
    with pytest.raises(ValueError, match="Malformed month"):
        validate_periods(month)


def test_band_upper_bounds_are_inclusive(evaluate):
    sizes = [-1, 0, 10_000, 10_001, 1_500_000, 1_500_001, None]
    assert evaluate(CITY_SIZE_BANDS.label, "bigint", sizes) == [
        None,
        "0-10k",
        "0-10k",
        "10-20k",
        "1M-1.5M",
        None,
        None,
    ]
    rates = [0.0, 0.01, 35 * 0.01, 0.5, 0.51, -0.1, float("nan")]
    labels = [
        "0.000-0.010",
        "0.000-0.010",
        "0.340-0.350",
        "0.490-0.500",
        "0.5+",
        None,
        None,
    ]
    assert evaluate(RATE_BANDS.label, "double", rates) == labels
    with pytest.raises(ValueError, match="ascending"):
        Bands((0, 2, 1), ("a", "b"))


def test_rates_and_shortfalls(evaluate):
    assert evaluate(
        lambda population: per_thousand(F.lit(5), population), "bigint", [2000, 0, None]
    ) == [2.5, None, None]

    def compute_shortfall(rate):
        gap = rate_gap(rate, F.lit(0.5))
        return F.struct(gap, headcount_shortfall(gap, F.lit(10_001)))

    assert evaluate(compute_shortfall, "double", [0.25, 0.75, None]) == [
        (0.25, 3),
        (0.0, 0),
        (None, 0),
    ]


def test_array_functions_handle_short_arrays(evaluate):
    def summarize(values):
        return F.struct(
            array_mean(values), array_tail(values, 2), nth_from_end(values, 2)
        )

    expected = [(3.0, [2.0, 6.0], 2.0), (4.0, [4.0], 4.0), (None, [], None)]
    assert (
        evaluate(summarize, "array<double>", [[1.0, 2.0, 6.0], [4.0], []]) == expected
    )
