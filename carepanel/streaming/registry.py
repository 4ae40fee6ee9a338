"""Incrementally update bronze, silver services and doctor headcounts as registry data arrives."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepanel.columns import (
    ASSIGNMENT_KEY,
    DOCTORS,
    PERIOD,
    PERSON,
    PUBLIC_FLAG,
    SERVICE_KEY,
)
from carepanel.operators.conform import conform_to_schema
from carepanel.operators.dedup import deduplicate_by_key
from carepanel.operators.joins import Lookup, join_lookups, null_safe_join_condition
from carepanel.plans.bronze import ingest_archives, stored_members
from carepanel.plans.gold import HEADCOUNT_KEY, is_doctor, is_public, with_city_month
from carepanel.plans.silver import (
    PROFESSIONAL_LOOKUPS,
    QUERY_RUN_DATE,
    SERVICE_LOOKUPS,
    STATE_CODE,
    enrich_assignments,
    enrich_services,
    professional_lookups,
    service_lookups,
)
from carepanel.session import estimate_size_bytes, materialize, run_concurrently
from carepanel.sources.lake import DOCTOR_ASSIGNMENTS_SCHEMA, Lake
from carepanel.sources.stored import BUCKET
from carepanel.sources.tables import (
    Snapshots,
    resolve_months,
    filter_by_months,
    read_snapshots,
)
from carepanel.streaming.runner import read_input_stream, start_stream

# Target bucket size: roughly how much of a month is read to process one late-arriving row.
BUCKET_BYTES = 32 << 20


def start_archive_ingestion(
    archives_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Extract a stream of landed archives into bronze, which tracks the effective version of each volume."""
    return start_stream(
        archives_df,
        partial(ingest_archives, lake=lake),
        lake.stream_checkpoint("archives"),
        interval,
    )


def store_lookups(spark: SparkSession, lookups: list[Lookup]) -> list[Lookup]:
    """Materialize the deduplicated lookups once, partitioned by month, for reuse across micro-batches."""
    tables = run_concurrently(
        spark, [partial(materialize, lookup.table, [PERIOD]) for lookup in lookups]
    )
    return [replace(lookup, table=table) for lookup, table in zip(lookups, tables)]


def _filter_lookups_by_months(lookups: list[Lookup], months: list[str]) -> list[Lookup]:
    return [
        replace(lookup, table=filter_by_months(lookup.table, months))
        for lookup in lookups
    ]


def _estimate_bucket_count(lookups: list[Lookup]) -> int:
    """Estimate the number of buckets per month from the size of the materialized lookups."""
    n_months = max(len(resolve_months(lookups[0].table)), 1)
    return 1 + sum(estimate_size_bytes(lookup.table) for lookup in lookups) // (
        n_months * BUCKET_BYTES
    )


def add_services(
    services: DataFrame, lookups: list[Lookup], lake: Lake, run_date: date | None = None
) -> None:
    """Enrich raw service rows and append those with new keys to silver, reading only the affected key index buckets.

    The index records each silver month's file count and size as of their last sync. A batch rebuild or a failure
    between the two appends leaves this marker stale, in which case the month is reindexed.
    """
    silver = lake.silver_services
    index = lake.service_keys
    months = resolve_months(services)
    silver.finish_rewrite()
    index.finish_rewrite()
    markers = {month: index.location / f"_footprint_{month}" for month in months}
    file_stats = {month: silver.footprint((month,)) for month in months}
    if stale_months := [
        month
        for month, stats in file_stats.items()
        if any(stats) and markers[month].read_text() != str(stats)
    ]:
        stale_buckets = [
            partition
            for partition in index.partitions()
            if partition[0] in stale_months
        ]
        index.replace_partitions(
            index.with_bucket(silver.read_stored(stale_months)), stale_buckets
        )

    enriched_df = materialize(
        index.with_bucket(
            enrich_services(
                services, _filter_lookups_by_months(lookups, months), run_date
            )
        )
    )
    affected_buckets = index.touched_by(enriched_df)
    new_df = enriched_df.join(
        index.read_partitions(affected_buckets), list(SERVICE_KEY), "left_anti"
    )
    silver.append(new_df)
    index.append(new_df)
    silver.compact((month,) for month in months)
    index.compact(affected_buckets)
    for month, marker in markers.items():
        marker.write_text(str(silver.footprint((month,))))


def follow_services(
    services: DataFrame,
    snapshots: Snapshots,
    lake: Lake,
    run_date: date | None = None,
    state: int = STATE_CODE,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a stream that updates silver services from raw service rows. The other snapshots must be complete.

    The number of ``buckets`` per month is fixed on the first run and defaults to an estimate based on snapshot size.
    """
    lookups = store_lookups(lake.spark, service_lookups(snapshots, state))
    lake.service_keys.settle_buckets(buckets or _estimate_bucket_count(lookups))
    apply_batch = partial(add_services, lookups=lookups, lake=lake, run_date=run_date)
    return start_stream(
        services, apply_batch, lake.stream_checkpoint("services"), interval
    )


def update_headcounts(
    assignments: DataFrame, lookups: list[Lookup], lake: Lake
) -> None:
    """Recompute and upsert headcounts for the groups affected by raw assignments, deleting groups that drop to zero.

    A late row with a lower flag value supersedes a public row during deduplication, so counts can decrease and a
    running total would be wrong. Counts are instead derived from a history table of every flag seen for each doctor
    assignment. Both tables are bucketed by group, and only the affected buckets are read.
    """
    history = lake.doctor_assignments
    headcounts = lake.live_headcounts
    history.finish_rewrite()
    enriched_df = enrich_assignments(
        assignments, _filter_lookups_by_months(lookups, resolve_months(assignments))
    )
    incoming_df = materialize(
        history.with_bucket(
            conform_to_schema(
                enriched_df.filter(is_doctor()), DOCTOR_ASSIGNMENTS_SCHEMA
            )
        )
    )
    affected_buckets = history.touched_by(incoming_df)
    existing_df = history.read_partitions(affected_buckets)
    history.append(
        incoming_df.join(
            existing_df,
            null_safe_join_condition(
                incoming_df, existing_df, (*ASSIGNMENT_KEY, PUBLIC_FLAG)
            ),
            "left_anti",
        )
    )
    history.compact(affected_buckets)

    group_key = F.struct(*HEADCOUNT_KEY).alias("group")
    affected_groups = Lookup(
        with_city_month(incoming_df).select(group_key).distinct(),
        ["group"],
        "left_semi",
    )
    history_df = with_city_month(history.read_partitions(affected_buckets)).select(
        group_key, *ASSIGNMENT_KEY, PUBLIC_FLAG
    )
    deduplicated_df = deduplicate_by_key(
        join_lookups(history_df, affected_groups), ("group", *ASSIGNMENT_KEY)
    )
    counts_df = deduplicated_df.groupBy("group").agg(
        F.count_distinct(F.when(is_public(), F.col(PERSON))).alias(DOCTORS)
    )
    headcounts.upsert(
        materialize(headcounts.with_bucket(counts_df.select("group.*", DOCTORS))),
        HEADCOUNT_KEY,
        keep=f"{DOCTORS} > 0",
    )


def read_current_headcounts(lake: Lake) -> DataFrame:
    """Read public-system doctor counts by municipality, specialty and month for the data processed so far."""
    return lake.live_headcounts.read_partitions().drop(BUCKET)


def follow_assignments(
    assignments: DataFrame,
    snapshots: Snapshots,
    lake: Lake,
    state: int = STATE_CODE,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a stream that updates live headcounts from raw assignments. The other snapshots must be complete.

    The number of ``buckets`` per month is fixed on the first run and defaults to an estimate based on snapshot size.
    """
    lookups = store_lookups(lake.spark, professional_lookups(snapshots, state))
    lake.live_headcounts.settle_buckets(
        lake.doctor_assignments.settle_buckets(
            buckets or _estimate_bucket_count(lookups)
        )
    )
    apply_batch = partial(update_headcounts, lookups=lookups, lake=lake)
    return start_stream(
        assignments, apply_batch, lake.stream_checkpoint("headcounts"), interval
    )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available landed archives and return the CSV members stored in bronze."""
    lake = Lake.scratch(spark)
    start_archive_ingestion(
        read_input_stream(spark, data_dir, "landed_archives"), lake
    ).awaitTermination()
    return stored_members(lake)


def stream_silver_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available raw service rows and return the silver services table."""
    lake = Lake.scratch(spark)
    snapshots = read_snapshots(spark, data_dir, SERVICE_LOOKUPS)
    services = read_input_stream(spark, data_dir, "facility_services")
    follow_services(services, snapshots, lake, QUERY_RUN_DATE).awaitTermination()
    return lake.silver_services.read_partitions()


def stream_doctor_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available assignments and return public-system doctor counts by municipality, specialty and month."""
    lake = Lake.scratch(spark)
    snapshots = read_snapshots(spark, data_dir, PROFESSIONAL_LOOKUPS)
    follow_assignments(
        read_input_stream(spark, data_dir, "assignments"), snapshots, lake
    ).awaitTermination()
    return read_current_headcounts(lake)
