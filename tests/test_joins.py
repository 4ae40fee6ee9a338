from datetime import date

import pytest
from pyspark.sql import functions as F

from carepanel.operators.conform import (
    conform_to_schema,
    numeric_columns,
    require_columns,
)
from carepanel.operators.dedup import deduplicate_by_key
from carepanel.operators.joins import Lookup, join_lookups, deduplicate_and_join
from carepanel.session import create_local_dataframe
from tests.support import assert_rows, get_physical_plan, settings


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half of the rows have key 0 and a tenth have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 600)
    return spark.range(6000, numPartitions=60).select(
        "id", key.cast("bigint").alias("key")
    )


@pytest.fixture
def names(spark):
    rows = [(key, f"name {key}") for key in range(500)] + [
        (0, "second name"),
        (None, "no key"),
    ]
    return create_local_dataframe(spark, rows, "key int, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(facts, names, no_broadcasts, how):
    joined_df = join_lookups(facts, Lookup(names, ["key"], how), rows_per_task=100)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows(joined_df, facts.join(names, "key", how).collect())


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_hot_key_is_distributed_across_partitions(
    spark, facts, names, no_broadcasts, columns
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = join_lookups(
            facts.select(*columns), Lookup(names, ["key"]), rows_per_task=100
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_deduplication_and_join_share_one_salted_shuffle(facts, names, no_broadcasts):
    df = facts.selectExpr(
        "key", "nullif(id % 97, 5) AS other", "nullif(id % 7, 0) AS value"
    )
    joined_df = deduplicate_and_join(
        df,
        ["key", "other"],
        Lookup(names.selectExpr("bigint(key)", "name"), ["key"]),
        100,
    )
    assert (
        "_salt" in get_physical_plan(joined_df)
        and get_physical_plan(joined_df).count("Arguments: hashpartitioning") == 2
    )
    expected_df = deduplicate_by_key(df, ["key", "other"]).join(names, "key")
    assert_rows(joined_df.select(expected_df.columns), expected_df.collect())


def test_only_lookups_that_pass_the_size_check_are_broadcast(facts, names, request):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookups(facts, Lookup(names, ["key"]))
    )
    request.getfixturevalue("no_broadcasts")
    assert "Broadcast" not in get_physical_plan(
        join_lookups(facts, Lookup(names, ["key"]))
    )


def test_join_maps_key_names_and_suffixes_conflicting_columns(spark):
    facilities_df = create_local_dataframe(
        spark, [("1", "POSTO"), (None, "SEM CIDADE")], "city_code string, name string"
    )
    cities_df = create_local_dataframe(
        spark, [("1", "ALFA"), (None, "NENHUMA")], "code string, name string"
    )
    joined_df = join_lookups(
        facilities_df, Lookup(cities_df, {"city_code": "code"}, suffix="_city")
    )
    assert [row.asDict() for row in joined_df.collect()] == [
        {"city_code": "1", "name": "POSTO", "name_city": "ALFA"}
    ]


def test_rejects_outer_joins_where_salting_would_duplicate_rows(names):
    with pytest.raises(ValueError, match="full"):
        Lookup(names, ["key"], "full")


def test_deduplication_keeps_smallest_row_intact_with_nulls_last(spark):
    rows = [(1, None, "a"), (1, "b", None), (1, "b", "z"), (1, "c", "a")]
    rows += [(2, None, None), (None, "É", "x"), (None, "Z", "y")]
    df = create_local_dataframe(spark, rows, "key int, first string, second string")
    assert_rows(
        deduplicate_by_key(df, ["key"]),
        [(1, "b", "z"), (2, None, None), (None, "Z", "y")],
    )
    assert_rows(
        deduplicate_by_key(df, ["key"], ["second"]), [(1, "a"), (2, None), (None, "x")]
    )


def test_conform_to_schema_replaces_invalid_values_with_null(spark):
    rows = [("035.0", "S", "2024-01-31", 1.5), ("x", "s", "2024-02-31", float("nan"))]
    df = create_local_dataframe(
        spark, rows, "CODE string, flag string, day string, rate double"
    )
    conformed_df = conform_to_schema(
        df,
        "code bigint, flag string, day date, rate double, absent int",
        {"flag": ("S", "N")},
    )
    assert_rows(conformed_df, [(35, "S", date(2024, 1, 31), 1.5, None), (None,) * 5])
    assert numeric_columns(conformed_df, exclude=["code"]) == ["rate", "absent"]
    with pytest.raises(ValueError, match="people lacks required columns: name, age"):
        require_columns(df, ["code", "name", "age"], "people")
