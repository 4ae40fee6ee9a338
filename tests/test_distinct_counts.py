"""Tests that distinct counts of raw snapshots are exact and that partition size stays bounded as the table grows."""

import re

import pytest

from carepanel.columns import FACILITY, OCCUPATION, PERIOD, PERSON, PUBLIC_FLAG
from carepanel.plans.quality import count_distinct_keys
from carepanel.session import create_local_dataframe
from carepanel.sources.tables import INPUT_SCHEMAS
from tests.support import assert_rows, get_physical_plan


def test_partition_count_scales_with_input_without_expand(spark):
    column_exprs = [
        f"string(id) AS {name}" for name in (FACILITY, PERSON, OCCUPATION, PUBLIC_FLAG)
    ]
    for n_rows in (200_000, 400_000):
        plan = get_physical_plan(
            count_distinct_keys(
                spark.range(n_rows).selectExpr(*column_exprs, f"'202401' AS {PERIOD}"),
                1000,
            )
        )
        assert (
            re.search(rf"hashpartitioning\(.*{PERSON}#\d+, {n_rows // 1000}\)", plan)
            and "Expand" not in plan
        )


@pytest.mark.parametrize("hot_person", ["P", None])
def test_counts_are_exact_with_skewed_key_duplicates_and_nulls(spark, hot_person):
    rows = [(str(i % 7), hot_person, "1", "S", "202401") for i in range(300)]
    rows += [("", str(i % 20), None, None, "202401") for i in range(40)] + 2 * [
        (None, None, None, None, "202402")
    ]
    counts_df = count_distinct_keys(
        create_local_dataframe(spark, rows, INPUT_SCHEMAS["assignments"]), 50
    )
    assert_rows(
        counts_df,
        [
            ("202401", 340, 27, 8, 21 if hot_person else 20, 1),
            ("202402", 2, 1, 0, 0, 0),
        ],
    )
