"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from carepanel.plans import exploration, features, population
from carepanel.plans.gold import build_rate_panel, count_doctors
from carepanel.plans.silver import (
    QUERY_RUN_DATE,
    build_professionals,
    build_services,
    professional_lookups,
    service_lookups,
    store_professionals,
)
from carepanel.plans.silver_sql import SILVER_PROFESSIONALS_SQL
from carepanel.session import estimate_size_bytes
from carepanel.sources.tables import (
    read_snapshots,
    read_table,
    filter_snapshots_by_months,
)
from tests.support import assert_matches_sql, get_physical_plan, settings


def count_hash_shuffles(plan: str) -> int:
    return len(re.findall(r"Arguments: hashpartitioning", plan))


@pytest.mark.parametrize(
    "query",
    [
        features.rolling_rate_means,
        features.shortage_features,
        features.series_latest_state,
    ],
)
def test_series_features_share_one_shuffle(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert count_hash_shuffles(plan) == 1 and "SinglePartition" not in plan


def test_monthly_population_uses_one_shuffle_and_no_join(spark, odd_dir):
    plan = get_physical_plan(
        population.build_monthly_population(
            read_table(spark, odd_dir, "population_wide")
        )
    )
    assert count_hash_shuffles(plan) == 1 and "Join" not in plan


def test_silver_and_gold_avoid_python_udfs_and_forced_broadcasts(
    spark, odd_dir, no_broadcasts
):
    snapshots = read_snapshots(spark, odd_dir)
    population_df = population.build_monthly_population(
        read_table(spark, odd_dir, "population_wide")
    )
    for df in (
        build_rate_panel(build_professionals(snapshots), population_df),
        build_services(snapshots),
    ):
        assert not re.search(
            r"Python|InArrow|Cartesian|Broadcast", get_physical_plan(df)
        )


def test_month_filter_is_pushed_down_to_every_snapshot_scan(spark, odd_dir):
    plan = get_physical_plan(
        build_professionals(
            filter_snapshots_by_months(read_snapshots(spark, odd_dir), "202312")
        )
    )
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == 6 and all(
        "EqualTo(yyyymm,202312)" in filters for filters in pushed_filters
    )


def test_assignments_are_filtered_by_state_then_shuffled_twice(spark, sample_dir):
    snapshots = read_snapshots(spark, sample_dir)
    occupation_lookup, *_ = professional_lookups(snapshots)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": estimate_size_bytes(
                occupation_lookup.table
            )
        },
    ):
        professionals_df = build_professionals(snapshots, QUERY_RUN_DATE)
        plan_nodes = get_physical_plan(professionals_df).split("\n\n")[1:]
        assert_matches_sql(professionals_df, SILVER_PROFESSIONALS_SQL, sample_dir)
    shuffle_indices = [
        i
        for i, node in enumerate(plan_nodes)
        if re.search(r" Exchange\n.*(tp_sus_nao_sus|buf)#", node)
    ]
    state_filter_index = next(
        i for i, node in enumerate(plan_nodes) if "LeftSemi" in node
    )
    assert len(shuffle_indices) == 2 and state_filter_index < shuffle_indices[0]


def test_gold_pushes_down_doctor_filters_and_prunes_columns_and_partitions(
    spark, odd_dir, lake
):
    store_professionals(read_snapshots(spark, odd_dir), lake)
    counts_df = count_doctors(lake.silver_professionals.read_months("202312"))
    plan = get_physical_plan(counts_df)
    assert (
        "EqualTo(tp_sus_nao_sus,S)" in plan
        and "StringStartsWith(ds_atividade_profissional,MEDICO)" in plan
    )
    assert "no_fantasia" not in plan
    assert all("yyyymm=202312" in file for file in counts_df.inputFiles())


def test_top_n_limits_are_applied_before_shuffle(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        exploration.top_cities_by_rate(spark, odd_dir)
    )
    assert "row_number(), 6, Partial" in get_physical_plan(
        exploration.city_top_specialties(spark, odd_dir)
    )


@pytest.mark.parametrize(
    ("build", "lookups"),
    [(build_professionals, professional_lookups), (build_services, service_lookups)],
)
def test_descriptions_from_small_lookups_are_not_shuffled_with_fact_rows(
    spark, odd_dir, build, lookups
):
    snapshots = read_snapshots(spark, odd_dir)
    description_lookup, *_ = lookups(snapshots)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": estimate_size_bytes(
                description_lookup.table
            )
        },
    ):
        shuffle_inputs = re.findall(
            r" Exchange\nInput .*co_unidade#.*", get_physical_plan(build(snapshots))
        )
    assert shuffle_inputs and not any(
        re.search(r"\bds_", columns) for columns in shuffle_inputs
    )
