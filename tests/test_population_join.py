"""The monthly population must never be broadcast: it is 100 times larger than the table Spark uses to estimate its size."""

import re

from pyspark.sql import DataFrame

from carepanel.columns import CITY_CODE
from carepanel.plans import gold, quality
from tests.support import get_physical_plan


def get_population_join_strategies(df: DataFrame) -> list[str]:
    return re.findall(
        rf"(\w+Join).*\nLeft keys \[3\]: \[{CITY_CODE}#", get_physical_plan(df)
    )


def test_miss_rate_does_not_broadcast_population(spark, odd_dir):
    assert get_population_join_strategies(
        quality.population_miss_rate(spark, odd_dir)
    ) == ["SortMergeJoin"]


def test_service_coverage_does_not_broadcast_population(spark, odd_dir):
    assert get_population_join_strategies(gold.service_coverage(spark, odd_dir)) == [
        "SortMergeJoin"
    ]


def test_unmatched_municipalities_do_not_broadcast_population(spark, odd_dir):
    assert get_population_join_strategies(
        quality.unmatched_municipalities(spark, odd_dir)
    ) == ["SortMergeJoin"]
