from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepanel.columns import RATE, SPECIALTY
from carepanel.operators.correlation import correlate_columns, correlate_indicators
from carepanel.operators.distributions import density_curve, histograms
from carepanel.operators.profiling import summarize_numeric_columns
from carepanel.operators.quantiles import exact_quantiles
from carepanel.operators.ranking import running_totals
from carepanel.plans.gold import approx_doctor_headcounts, estimate_doctors
from carepanel.plans.gold_sql import EXACT_DOCTOR_HEADCOUNTS_SQL
from carepanel.plans.profiles import approx_specialty_quartiles
from carepanel.session import create_local_dataframe
from tests.support import assert_rows, fetch_sql_rows


def make_values_df(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "value double")


@pytest.mark.parametrize("sortable", [3, 100_000])
def test_quantiles_are_exact_regardless_of_sort_threshold(spark, sortable):
    rng = np.random.default_rng(1)
    groups = {
        "skewed": np.append(rng.lognormal(size=3000), 1e9),
        "a third tied": np.append(rng.normal(size=2000), np.zeros(1000)),
        "two values": np.repeat([1.0, 2.0], 50),
        "extreme": np.array([-1e308, 0.0, 0.0, 0.0, 5e-324, 5e-324, 1.0, 1.0, 1e308]),
        "constant": np.full(40, 0.1),
        "single": np.array([-3.0]),
        "few": rng.uniform(size=11),
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows += [
        ("single", None),
        ("single", float("nan")),
        ("no value", None),
        (None, 1.0),
    ]
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "most": 1.0}
    df = create_local_dataframe(spark, rows, "key string, value double")
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())))
        for key, values in groups.items()
    ]
    assert_rows(
        exact_quantiles(df, ["key"], "value", probabilities, sortable), expected
    )


def test_quantiles_without_grouping_keys(spark, no_broadcasts):
    assert_rows(
        exact_quantiles(
            make_values_df(spark, [4.0, 1.0, 2.0, 3.0]), [], "value", {"q1": 0.25}
        ),
        [(4, 1.75)],
    )


def test_running_totals_accumulate_across_partitions(spark):
    groups = {"hot": range(900), None: range(50), "single": range(1)}
    rows = [(key, step, step % 7) for key, steps in groups.items() for step in steps]
    df = create_local_dataframe(spark, rows[::-1], "key string, step int, amount int")
    expected = [
        (key, step, step % 7, running_total, sum(s % 7 for s in steps))
        for key, steps in groups.items()
        for step, running_total in zip(steps, accumulate(s % 7 for s in steps))
    ]
    assert_rows(
        running_totals(df, ["key"], ["step"], {"so_far": F.col("amount")}), expected
    )


def test_histogram_counts_are_consistent_with_bin_edges(spark):
    values = [step * 0.01 for step in range(51)] + [step / 100 for step in range(51)]
    value = F.col("value")
    scopes = {
        "all": value,
        "constant": F.when(value == 0.5, value),
        "empty": F.when(value > 1, value),
    }
    bins = (
        histograms(make_values_df(spark, [*values, None]), scopes, 50)
        .orderBy("scope", "bin_no")
        .collect()
    )
    assert [row.n_values for row in bins[:50]] == np.histogram(values, 50)[0].tolist()
    assert bins[50:] == [("constant", 1, 0.5, 0.5, 2, 100.0)]


def test_density_with_truncated_kernel_matches_full_kde(spark):
    values = np.append(np.random.default_rng(2).normal(size=4000), 300.0)
    curve = (
        density_curve(make_values_df(spark, values), "value", 200, "point")
        .orderBy("point_no")
        .toPandas()
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (
        np.subtract.outer(np.linspace(values.min(), values.max(), 200), values)
        / bandwidth
    )
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(curve.density, expected, rtol=1e-8, atol=1e-300)
    assert density_curve(
        make_values_df(spark, [1.0, 1.0, None]), "value", 200, "point"
    ).isEmpty()


def test_correlation_is_null_for_constant_or_all_null_columns(spark):
    rows = [("x", float(step), 0.1, None) for step in range(30)]
    df = create_local_dataframe(
        spark, rows, "band string, varying double, constant double, unknown double"
    )
    correlations = {
        row[:2]: row[2:] for row in correlate_columns(df, df.columns[1:]).collect()
    }
    assert correlations["varying", "varying"] == (30, pytest.approx(1))
    assert correlations["varying", "constant"] == (30, None)
    assert correlations["unknown", "varying"] == (0, None)
    indicator_correlations = correlate_indicators(
        df, "band", ["x", "y"], ["varying", "unknown"]
    )
    expected = [
        ("x", "varying", 30, 30),
        ("y", "varying", 30, 0),
        ("x", "unknown", 0, 0),
        ("y", "unknown", 0, 0),
    ]
    assert_rows(indicator_correlations, [(*row, None) for row in expected])


def test_summary_handles_single_value_and_all_null_columns(spark):
    df = create_local_dataframe(
        spark, [("a", 7, None)], "text string, single int, unknown double"
    )
    assert_rows(
        summarize_numeric_columns(df),
        [("single", 1, 7.0, None, *[7.0] * 5), ("unknown", 0, *[None] * 7)],
    )


def test_approx_headcounts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(EXACT_DOCTOR_HEADCOUNTS_SQL, data_dir)
    }
    estimated = {
        row[:2]: row[2:] for row in approx_doctor_headcounts(spark, data_dir).collect()
    }
    assert exact and estimated.keys() == exact.keys()
    for key, (n_rows, n_doctors) in exact.items():
        assert estimated[key] == (n_rows, pytest.approx(n_doctors, rel=0.05, abs=2))


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    occupation_rows = [("1", "MEDICO X", "202401")]
    occupations = create_local_dataframe(
        spark,
        occupation_rows,
        "co_cbo string, ds_atividade_profissional string, yyyymm string",
    )

    def collect_estimates(ids_df):
        constant_columns = {
            "co_unidade": "1",
            "co_cbo": "1",
            "tp_sus_nao_sus": "S",
            "yyyymm": "202401",
        }
        assignments = ids_df.toDF("co_profissional_sus").withColumns(
            {name: F.lit(v) for name, v in constant_columns.items()}
        )
        rows = estimate_doctors(
            {"assignments": assignments, "occupations": occupations}
        ).collect()
        return {row.approx_doctors for row in rows}

    unique_ids_df = spark.range(50_000, numPartitions=1)
    (estimate,) = collect_estimates(unique_ids_df) | collect_estimates(
        spark.range(49_999, -1, -1).union(unique_ids_df)
    )
    assert estimate == pytest.approx(50_000, rel=0.05)


def test_approx_quartiles_are_observed_rates_within_rank_tolerance(spark, data_dir):
    rates = defaultdict(list)
    non_null_rates_sql = f"SELECT {SPECIALTY}, {RATE} FROM rate_history WHERE {RATE} IS NOT NULL ORDER BY 2"
    for specialty, rate in fetch_sql_rows(non_null_rates_sql, data_dir):
        rates[specialty].append(rate)
    quartiles = approx_specialty_quartiles(spark, data_dir).collect()
    assert len(quartiles) == 3 * len(rates)
    for specialty, quartile, n_rates, estimate in quartiles:
        ranks = [
            rank for rank, rate in enumerate(rates[specialty], 1) if rate == estimate
        ]
        assert n_rates == len(rates[specialty])
        assert (
            min(abs(rank - n_rates * quartile / 4) for rank in ranks)
            <= 0.001 * n_rates + 1
        )
