"""Pipeline orchestration: single jobs, backfills, corrections and the end-to-end monthly refresh.

Every step overwrites its output, so runs are idempotent and safe to retry after an interruption.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carepanel.columns import DOCTORS, MONTHLY_POPULATION, RATE
from carepanel.functions.months import Months, validate_periods
from carepanel.plans.bronze import (
    ingest_archives,
    load_tables,
    loaded_snapshots,
    missing_files,
)
from carepanel.plans.gold import HEADCOUNT_KEY, store_rate_panel
from carepanel.plans.panel import with_month_start
from carepanel.plans.population import store_population
from carepanel.plans.rate_model import (
    DEFAULT_ARTIFACT,
    TrainingResult,
    train_and_save_if_passing,
)
from carepanel.plans.silver import (
    QUERY_RUN_DATE,
    STATE_CODE,
    store_professionals,
    store_services,
)
from carepanel.session import create_local_dataframe, run_concurrently, scratch_scope
from carepanel.sources.lake import Lake
from carepanel.sources.tables import (
    Snapshots,
    resolve_months,
    read_snapshots,
    read_table,
    select_snapshot_as_strings,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Settings for a pipeline run. ``run_date`` is written to the output rows and defaults to today."""

    run_date: date | None = None
    state: int = STATE_CODE
    artifact: str = DEFAULT_ARTIFACT


class JobOutcome(NamedTuple):
    """The number of rows a job wrote or trained on, and whether its result was saved."""

    n_rows: int
    stored: bool


class RefreshResult(NamedTuple):
    """The rebuilt months, the skipped months with their missing snapshots, and the training result."""

    months: list[str]
    skipped: dict[str, list[str]]
    training: TrainingResult


def _run_silver_services(
    snapshots: Snapshots, lake: Lake, month: str, settings: RunSettings
) -> JobOutcome:
    store_services(snapshots, lake, month, settings.run_date, settings.state)
    return JobOutcome(lake.silver_services.read_months(month).count(), stored=True)


def _run_silver_professionals(
    snapshots: Snapshots, lake: Lake, month: str, settings: RunSettings
) -> JobOutcome:
    store_professionals(snapshots, lake, month, settings.run_date, settings.state)
    return JobOutcome(lake.silver_professionals.read_months(month).count(), stored=True)


def _run_gold_rate_panel(
    _snapshots: Snapshots, lake: Lake, _month: str, settings: RunSettings
) -> JobOutcome:
    store_rate_panel(lake, run_date=settings.run_date)
    return JobOutcome(lake.rate_panel.read().count(), stored=True)


def _train_rate_model(
    _snapshots: Snapshots, lake: Lake, _month: str, settings: RunSettings
) -> JobOutcome:
    result = train_and_save_if_passing(
        with_month_start(lake.rate_panel.read()), lake, settings.artifact
    )
    return JobOutcome(result.n_train, result.saved)


# In dependency order. Gold covers all stored silver months, and the model trains on gold.
JOBS: dict[str, Callable[[Snapshots, Lake, str, RunSettings], JobOutcome]] = {
    "silver_services": _run_silver_services,
    "silver_professionals": _run_silver_professionals,
    "gold_rate_panel": _run_gold_rate_panel,
    "train_rate_model": _train_rate_model,
}


@scratch_scope()
def run_job(
    name: str,
    snapshots: Snapshots,
    lake: Lake,
    month: str,
    settings: RunSettings = RunSettings(),
) -> JobOutcome:
    """Run one of the ``JOBS`` for a month. Raises ``ValueError`` for an unknown job name or a malformed month."""
    if name not in JOBS:
        raise ValueError(f"Unknown job {name!r}: use {', '.join(JOBS)}")
    return JOBS[name](snapshots, lake, validate_periods(month)[0], settings)


def run_jobs(
    snapshots: Snapshots, lake: Lake, month: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Run all ``JOBS`` for a month in dependency order and return one report row per job."""
    report_rows = [
        (name, run_order, month, *run_job(name, snapshots, lake, month, settings))
        for run_order, name in enumerate(JOBS, 1)
    ]
    return create_local_dataframe(
        lake.spark,
        report_rows,
        "job string, run_order int, yyyymm string, n_rows bigint, stored boolean",
    )


def store_silver(
    snapshots: Snapshots,
    lake: Lake,
    months: Months = None,
    settings: RunSettings = RunSettings(),
) -> None:
    """Rebuild both silver tables for the given months (all months by default)."""
    writers = (store_services, store_professionals)
    run_concurrently(
        lake.spark,
        [
            partial(writer, snapshots, lake, months, settings.run_date, settings.state)
            for writer in writers
        ],
    )


@scratch_scope()
def backfill(
    snapshots: Snapshots,
    lake: Lake,
    months: Months = None,
    last: int | None = None,
    settings: RunSettings = RunSettings(),
) -> list[str]:
    """Backfill silver, rebuild gold from all of silver, and return the backfilled months.

    Selects ``months`` if given, otherwise the ``last`` most recent months, otherwise all months.
    All months share one query plan per table, since the period is part of every key.
    """
    fact_tables = (
        select_snapshot_as_strings(snapshots, name)
        for name in ("assignments", "facility_services")
    )
    periods = resolve_months(*fact_tables, months=months, last=last)
    store_silver(snapshots, lake, periods, settings)
    store_rate_panel(lake, run_date=settings.run_date)
    return periods


@scratch_scope()
def apply_correction(
    snapshots: Snapshots, lake: Lake, month: str, settings: RunSettings = RunSettings()
) -> None:
    """Overwrite one month of silver professionals and gold without reading or writing other months' partitions."""
    store_professionals(snapshots, lake, month, settings.run_date, settings.state)
    store_rate_panel(lake, month, settings.run_date)


def refresh(
    archives: DataFrame,
    lake: Lake,
    month: str | None = None,
    months_back: int = 3,
    settings: RunSettings = RunSettings(),
) -> RefreshResult:
    """Load archives into silver for ``month`` or the latest ``months_back`` landed months, rebuild gold and retrain.

    A month missing any of its seven source files is skipped and reported; its silver data is left unchanged.
    """
    periods = resolve_months(archives, months=month, last=months_back)
    with scratch_scope():
        ingest_archives(archives, lake, periods)
        skipped = missing_files(lake, periods)
        for period, missing_snapshots in skipped.items():
            log.warning(
                "Month %s is left as it was: no volume has a file of %s",
                period,
                ", ".join(missing_snapshots),
            )
        if complete_periods := [period for period in periods if period not in skipped]:
            load_tables(lake, complete_periods)
            store_silver(
                loaded_snapshots(lake, complete_periods),
                lake,
                complete_periods,
                settings,
            )
        store_rate_panel(lake, run_date=settings.run_date)
    return RefreshResult(
        complete_periods,
        skipped,
        train_and_save_if_passing(
            with_month_start(lake.rate_panel.read()), lake, settings.artifact
        ),
    )


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a lake with population and all earlier months, then run the four jobs for the latest assignments month."""
    lake = Lake.scratch(spark)
    snapshots = read_snapshots(spark, data_dir)
    months = resolve_months(snapshots["assignments"])
    if not months:
        raise ValueError("There is no month to run the jobs for: assignments is empty")
    *earlier_months, latest_month = months
    seed_tasks = [
        partial(store_population, read_table(spark, data_dir, "population_wide"), lake),
        partial(store_professionals, snapshots, lake, earlier_months, QUERY_RUN_DATE),
    ]
    run_concurrently(spark, seed_tasks)
    return run_jobs(snapshots, lake, latest_month, RunSettings(QUERY_RUN_DATE))


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a lake from the snapshots, refresh the latest three landed months, and return the gold rate panel."""
    lake = Lake.scratch(spark)
    settings = RunSettings(QUERY_RUN_DATE)
    seed_tasks = [
        partial(store_population, read_table(spark, data_dir, "population_wide"), lake),
        partial(store_silver, read_snapshots(spark, data_dir), lake, None, settings),
    ]
    run_concurrently(spark, seed_tasks)
    refresh(read_table(spark, data_dir, "landed_archives"), lake, settings=settings)
    return lake.rate_panel.read().select(
        *HEADCOUNT_KEY, DOCTORS, MONTHLY_POPULATION, RATE
    )
