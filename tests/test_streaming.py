"""Restart recovery tests. Each stream reads input shuffled across several files, fails after a micro-batch is applied
but before it is committed, and is restarted. Its final output must match the batch job's.
"""

from collections import defaultdict
from datetime import date
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from carepanel.plans.bronze import stored_members
from carepanel.plans.gold_sql import DOCTOR_HEADCOUNTS_SQL
from carepanel.plans.silver import (
    QUERY_RUN_DATE,
    professional_lookups,
    service_lookups,
    store_services,
)
from carepanel.plans.silver_sql import SILVER_SERVICES_SQL
from carepanel.session import materialize
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import read_snapshots
from carepanel.streaming import alerts, registry
from carepanel.streaming.alerts_sql import SHORTAGE_ALERTS_SQL
from carepanel.streaming.runner import read_input_stream, start_stream
from tests.brute_force import get_effective_members
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def run_with_restart(spark, odd_dir, tmp_path, monkeypatch):
    def run(module, table_name: str, start_query) -> None:
        source_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()
        for i, indices in enumerate(
            np.array_split(np.random.default_rng(12).permutation(len(source_table)), 3)
        ):
            pq.write_table(source_table.take(indices), input_dir / f"{i}.parquet")

        batch_results = []

        def start_failing_stream(stream, apply_batch, *options):
            def apply_and_fail_once(batch_df):
                batch_results.append(apply_batch(batch_df))
                if len(batch_results) == 2:
                    raise InterruptedError("stopped by the test")

            return start_stream(stream, apply_and_fail_once, *options)

        monkeypatch.setattr(module, "start_stream", start_failing_stream)
        input_stream = read_input_stream(
            spark, str(tmp_path), table_name, files_per_batch=1
        )
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_query(input_stream).awaitTermination()
        start_query(input_stream).awaitTermination()
        assert len(batch_results) == 4

    return run


def test_archive_stream_recovers_after_restart(run_with_restart, lake, odd_dir):
    run_with_restart(
        registry,
        "landed_archives",
        lambda stream: registry.start_archive_ingestion(stream, lake),
    )
    expected = [
        (*member[:4], len(member.content)) for member in get_effective_members(odd_dir)
    ]
    assert_rows(stored_members(lake).drop("sha256"), expected)
    assert_rows(lake.unreadable_archives.read().select("archive_id"), [(8,), (9,)])


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the partitions read from each stored table, keyed by table name."""
    partitions_by_table = defaultdict(set)
    original_read_partitions = StoredTable.read_partitions

    def spy_read_partitions(table, partitions=None):
        partitions = table.partitions() if partitions is None else list(partitions)
        partitions_by_table[table.location.name].update(partitions)
        return original_read_partitions(table, partitions)

    monkeypatch.setattr(StoredTable, "read_partitions", spy_read_partitions)
    return partitions_by_table


def test_services_stream_matches_batch_after_restart(
    spark, run_with_restart, lake, odd_dir, partitions_read
):
    snapshots = read_snapshots(spark, odd_dir)
    start_query = partial(
        registry.follow_services,
        snapshots=snapshots,
        lake=lake,
        run_date=QUERY_RUN_DATE,
        buckets=3,
    )
    run_with_restart(registry, "facility_services", start_query)

    late_df = materialize(
        lake.silver_services.read()
        .select(snapshots["facility_services"].columns)
        .limit(1)
    )
    partitions_read.clear()
    registry.add_services(late_df, service_lookups(snapshots), lake, date(2030, 1, 1))
    assert {
        table: len(partitions) for table, partitions in partitions_read.items()
    } == {"service_keys": 1}
    assert_matches_sql(lake.silver_services.read(), SILVER_SERVICES_SQL, odd_dir)


def test_add_services_does_not_duplicate_rows_written_by_batch_job(
    spark, lake, odd_dir
):
    snapshots = read_snapshots(spark, odd_dir)
    services_df = snapshots["facility_services"]
    lookups = service_lookups(snapshots)
    registry.add_services(services_df.filter("hash(co_unidade) > 0"), lookups, lake)
    store_services(snapshots, lake, run_date=QUERY_RUN_DATE)
    registry.add_services(services_df, lookups, lake, date(2030, 1, 1))
    assert_matches_sql(lake.silver_services.read(), SILVER_SERVICES_SQL, odd_dir)


def test_headcounts_stream_matches_batch_after_restart(
    spark, run_with_restart, lake, odd_dir, partitions_read
):
    snapshots = read_snapshots(spark, odd_dir)
    start_query = partial(
        registry.follow_assignments, snapshots=snapshots, lake=lake, buckets=3
    )
    run_with_restart(registry, "assignments", start_query)
    assert_matches_sql(
        registry.read_current_headcounts(lake), DOCTOR_HEADCOUNTS_SQL, odd_dir
    )

    late_df = materialize(
        lake.doctor_assignments.read().select(snapshots["assignments"].columns).limit(1)
    )
    partitions_read.clear()
    registry.update_headcounts(late_df, professional_lookups(snapshots), lake)
    assert list(map(len, partitions_read.values())) == [1, 1]

    late_df = (
        snapshots["assignments"]
        .filter("yyyymm = '202311'")
        .withColumn("tp_sus_nao_sus", F.lit("N"))
    )
    registry.update_headcounts(late_df, professional_lookups(snapshots), lake)
    assert_matches_sql(
        registry.read_current_headcounts(lake),
        f"FROM ({DOCTOR_HEADCOUNTS_SQL}) WHERE mm <> '11'",
        odd_dir,
    )


def test_alerts_stream_matches_batch_after_restart(run_with_restart, lake, odd_dir):
    run_with_restart(
        alerts, "rate_history", lambda stream: alerts.start_alerts_stream(stream, lake)
    )
    assert_matches_sql(alerts.read_current_alerts(lake), SHORTAGE_ALERTS_SQL, odd_dir)
