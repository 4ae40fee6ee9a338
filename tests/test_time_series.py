from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carepanel.operators.repair import (
    is_median_at_least,
    repair_digits,
    repair_scale,
    unpivot_years,
)
from carepanel.operators.resample import (
    densify_years,
    impute_geometric,
    monthly_geometric,
    monthly_linear,
)
from carepanel.operators.series import TimeSeries
from carepanel.operators.splits import split_by_months, split_by_rows, split_last_months
from carepanel.plans.features import derive_shortage_features
from carepanel.plans.panel import read_panel
from carepanel.session import create_local_dataframe
from tests.support import assert_rows


def make_yearly_df(spark, values: dict, data_type="bigint"):
    return create_local_dataframe(
        spark,
        [("a", *pair) for pair in values.items()],
        f"key string, yyyy int, value {data_type}",
    )


def column(df, name="value"):
    return [row[name] for row in df.orderBy("yyyy").collect()]


def collect_by_month(df, name):
    return {(row.yyyy, row.mm): row[name] for row in df.collect()}


def test_unpivot_years_detects_year_columns_by_name(spark):
    wide_df = create_local_dataframe(
        spark,
        [("a", "1", None, "x")],
        "key string, `2020` string, ANO_2022 string, ano_20 string",
    )
    assert_rows(
        unpivot_years(wide_df, ["key"], "cell"), [("a", 2020, "1"), ("a", 2022, None)]
    )
    with pytest.raises(ValueError, match="No year column"):
        unpivot_years(wide_df.select("key"), ["key"], "cell")


@pytest.mark.parametrize(
    ("values", "reaches"),
    [
        ([1, 1000, 5000], True),
        ([1, 999, 5000], False),
        ([900, 1100], True),
        ([900, 1099], False),
    ],
)
def test_median_is_compared_to_threshold(spark, values, reaches):
    df = make_yearly_df(spark, dict(enumerate([*values, None])))
    assert df.select(is_median_at_least(df, "value", 1000)).first()[0] is reaches


def test_repair_scale_rescales_only_columns_with_median_in_thousands(spark):
    def repair_values(*values, **options):
        df = make_yearly_df(
            spark, dict(enumerate(map(Decimal, values))), "decimal(30,12)"
        )
        return column(repair_scale(df, "value", **options))

    large_values = ("5000",) * 5
    assert repair_values("12.34", "12.345", "99", "150.5", *large_values)[:4] == [
        12340,
        12340,
        99,
        150,
    ]
    assert repair_values("12.345", *large_values, to_tens=False)[0] == 12345
    assert repair_values("12.34", "99", "5000") == [12, 99, 5000]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [12100, 1220, 123, 12400, 12500, 13, None],
            [12100, 12200, 12300, 12400, 12500, 13, None],
        ),
        ([900, 1000], [900, 1000]),
        ([9990, 10010, 10050], [99900, 10010, 10050]),
    ],
)
def test_repair_digits_restores_trailing_zeros(spark, values, expected):
    repaired_df = repair_digits(
        make_yearly_df(spark, dict(enumerate(values))), ["key"], "value"
    )
    assert column(repaired_df) == expected
    assert column(repaired_df, "digits_repaired") == [
        old != new for old, new in zip(values, expected)
    ]


def test_impute_geometric_interpolates_gaps_and_fills_edges_with_nearest_value(spark):
    dense_df = densify_years(
        make_yearly_df(spark, {2019: None, 2020: 100, 2022: 400, 2023: None, 2024: 0}),
        ["key"],
        "value",
    )
    imputed_df = impute_geometric(dense_df, ["key"], "value")
    assert column(imputed_df) == [100, 100, 200, 400, 400, 0]
    assert column(imputed_df, "imputed") == [True, False, True, False, True, False]


def test_densify_years_forward_fills_then_backfills_attributes(spark):
    rows = [("a", 2018, 1, None), ("a", 2019, 1, "OLD"), ("a", 2021, 1, "NEW")]
    dense_df = densify_years(
        create_local_dataframe(
            spark, rows, "key string, yyyy int, value int, name string"
        ),
        ["key"],
        "value",
    )
    assert column(dense_df, "name") == ["OLD", "OLD", "OLD", "NEW"]


def test_monthly_geometric_interpolation_is_weighted_by_days(spark):
    yearly_df = make_yearly_df(spark, {2020: 1000, 2021: 2000})
    by_month = collect_by_month(
        monthly_geometric(yearly_df, ["key"], "value", "monthly"), "monthly"
    )
    assert len(by_month) == 24
    assert [
        by_month[2020, 1],
        by_month[2020, 2],
        by_month[2020, 7],
        by_month[2021, 1],
        by_month[2021, 12],
    ] == [
        1000,
        1060,
        1412,
        2000,
        2000,
    ]


def test_monthly_linear_interpolation_reaches_next_year_value_in_december(spark):
    monthly_df = monthly_linear(
        make_yearly_df(spark, {2020: 1200, 2021: 2400, 2022: None}), ["key"], "value"
    )
    constant = collect_by_month(monthly_df, "value_constant")
    extrapolated = collect_by_month(monthly_df, "value_extrapolated")
    assert len(constant) == 24
    assert [constant[2020, 1], constant[2020, 12], constant[2021, 12]] == [
        1300,
        2400,
        2400,
    ]
    assert [extrapolated[2021, 1], extrapolated[2021, 12]] == [2500, 3600]


def test_rolling_mean_requires_full_window(spark):
    series = TimeSeries(["key"], "yyyy")
    df = make_yearly_df(spark, dict(enumerate([1, 2, 3, 4, None, 6])))
    means_df = df.withColumns(
        {
            "now": series.rolling_mean("value", 3),
            "past": series.rolling_mean("value", 3, True),
        }
    )
    assert column(means_df, "now") == [None, None, 2, 3, None, None]
    assert column(means_df, "past") == [None, None, None, 2, 3, None]


def test_features_do_not_leak_future_data(spark, odd_dir):
    panel_df = read_panel(spark, odd_dir)
    is_before_cutoff = F.col("month_start") < date(2015, 1, 1)
    expected_df = derive_shortage_features(panel_df).filter(is_before_cutoff)
    assert_rows(
        derive_shortage_features(panel_df.filter(is_before_cutoff)),
        expected_df.collect(),
    )


def test_train_test_splits_are_chronological(spark):
    df = create_local_dataframe(
        spark,
        [("a", date(2024, month, 1)) for month in range(3, 13)],
        "key string, month date",
    )

    def get_training_months(split_df):
        return sorted(
            row.month.month for row in split_df.filter("split = 'train'").collect()
        )

    assert get_training_months(split_by_months(df, "month")) == list(range(3, 11))
    assert get_training_months(split_last_months(df, "month", 6)) == [3, 4, 5]
    assert get_training_months(split_by_rows(df.limit(9), ["key"], ["month"])) == list(
        range(3, 10)
    )
    assert get_training_months(split_by_months(df.limit(1), "month")) == []
    assert split_by_months(df.limit(0), "month").isEmpty()
