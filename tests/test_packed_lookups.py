"""Monthly snapshots compress so well that tables that are small on disk can be far too large to broadcast."""

import re

import pytest

from carepanel.columns import PERIOD
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.plans import gold, quality
from carepanel.plans.gold_sql import SERVICE_COVERAGE_SQL
from carepanel.plans.quality_sql import UNMATCHED_MUNICIPALITIES_SQL
from carepanel.plans.silver import professional_lookups
from carepanel.session import estimate_size_bytes, materialize
from carepanel.sources.tables import SNAPSHOTS, read_snapshots, read_table
from tests.support import assert_matches_sql, get_physical_plan, settings


@pytest.fixture(scope="module")
def packed_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Write the edge-case tables plus 10,000 synthetic municipalities, each with a facility, repeated for 12 months."""
    output_dir = tmp_path_factory.mktemp("packed")
    monthly_codes_df = spark.range(120_000, numPartitions=1).selectExpr(
        "string(abs(xxhash64(id % 10000))) AS code",
        f"string(202301 + id DIV 10000) AS {PERIOD}",
    )
    synthetic_exprs = {
        "municipalities": [
            "code AS co_municipio",
            "repeat('VILA ', 60) AS no_municipio",
        ],
        "facilities": [
            "code AS co_unidade",
            "'35' AS co_estado_gestor",
            "code AS co_municipio_gestor",
        ],
    }
    for name in (*SNAPSHOTS, "population_wide"):
        df = read_table(spark, odd_dir, name)
        if name in synthetic_exprs:
            df = df.unionByName(
                monthly_codes_df.selectExpr(*synthetic_exprs[name], PERIOD),
                allowMissingColumns=True,
            )
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def broadcasts_city_names(plan: str) -> bool:
    return bool(re.search(r"BroadcastExchange\nInput .*no_municipio#", plan))


def test_service_coverage_does_not_broadcast_lookups_that_are_only_small_on_disk(
    spark, packed_dir
):
    coverage_df = gold.service_coverage(spark, packed_dir)
    assert not broadcasts_city_names(get_physical_plan(coverage_df))
    assert_matches_sql(coverage_df, SERVICE_COVERAGE_SQL, packed_dir)


def test_lookup_that_is_small_in_memory_is_still_broadcast(spark):
    names_df = materialize(
        spark.range(50_000).selectExpr(
            "id", "md5(string(id)) AS name", "array(id) AS `all.ids`"
        )
    )
    assert estimate_size_bytes(names_df) > 1 << 20
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookups(spark.range(10**9), Lookup(names_df, ["id"]))
    )


def test_unmatched_municipalities_do_not_broadcast_facilities_after_column_pruning(
    spark, packed_dir
):
    *_, facility_lookup = professional_lookups(read_snapshots(spark, packed_dir))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": estimate_size_bytes(
                facility_lookup.table
            )
            - 1
        },
    ):
        assignments_df = spark.range(10**7).selectExpr(
            "string(id) AS co_unidade", f"string(id % 12) AS {PERIOD}"
        )
        assert not broadcasts_city_names(
            get_physical_plan(
                join_lookups(assignments_df, facility_lookup).select("no_municipio")
            )
        )
        unmatched_df = quality.unmatched_municipalities(spark, packed_dir)
        assert not broadcasts_city_names(get_physical_plan(unmatched_df))
        assert_matches_sql(unmatched_df, UNMATCHED_MUNICIPALITIES_SQL, packed_dir)
