"""Check that large silver builds reuse the join's sort to deduplicate rows and emit them in output partition order."""

from carepanel.columns import PERIOD
from carepanel.plans.silver import QUERY_RUN_DATE, build_professionals
from carepanel.plans.silver_sql import SILVER_PROFESSIONALS_SQL
from carepanel.sources.tables import read_snapshots
from tests.support import assert_matches_sql, get_physical_plan


def test_build_professionals_avoids_collect_set_and_sorts_partitions_by_month(
    spark, odd_dir, no_broadcasts
):
    df = build_professionals(read_snapshots(spark, odd_dir), QUERY_RUN_DATE)
    assert "collect_set" not in get_physical_plan(df)
    partition_periods = df.selectExpr("spark_partition_id()", PERIOD).collect()
    assert partition_periods == sorted(partition_periods)
    assert_matches_sql(df, SILVER_PROFESSIONALS_SQL, odd_dir)
