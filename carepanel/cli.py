"""The command line: ``python -m carepanel COMMAND``, or ``spark-submit carepanel/__main__.py COMMAND``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from carepanel.plans import jobs
from carepanel.plans.alert_cycle import publish_alerts
from carepanel.plans.bronze import ingest_archives
from carepanel.plans.gold import publish_professionals
from carepanel.plans.local_models import (
    SERIES_ARTIFACT,
    forecast_with_stored_models,
    store_series_models,
)
from carepanel.plans.panel import with_month_start
from carepanel.plans.population import store_population
from carepanel.plans.rate_model import DEFAULT_ARTIFACT
from carepanel.plans.shortage import build_outlook, select_report_columns
from carepanel.plans.silver import PROFESSIONAL_LOOKUPS, SERVICE_LOOKUPS, STATE_CODE
from carepanel.session import build_session
from carepanel.sources.archives import read_landing_folder
from carepanel.sources.formats import read_extract, write_extract
from carepanel.sources.lake import Lake
from carepanel.sources.tables import read_snapshots, read_table
from carepanel.streaming.alerts import start_alerts_stream
from carepanel.streaming.registry import (
    start_archive_ingestion,
    follow_assignments,
    follow_services,
)
from carepanel.streaming.runner import read_input_stream


def _build_run_settings(args: argparse.Namespace) -> jobs.RunSettings:
    return jobs.RunSettings(args.run_date, args.state, args.artifact)


def _read_landed_archives(lake: Lake, args: argparse.Namespace) -> DataFrame:
    if args.landing:
        return read_landing_folder(lake.spark, args.landing)
    return read_table(lake.spark, args.data, "landed_archives")


def _read_rate_panel(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return with_month_start(
        read_extract(lake.spark, args.panel, "parquet")
        if args.panel
        else lake.rate_panel.read()
    )


def _population(lake: Lake, args: argparse.Namespace) -> None:
    """Replace the monthly population from a wide table of yearly estimates."""
    store_population(read_extract(lake.spark, args.estimates), lake, args.compression)


def _ingest(lake: Lake, args: argparse.Namespace) -> None:
    """Unpack landed archives into bronze."""
    ingest_archives(_read_landed_archives(lake, args), lake, args.month)


def _refresh(lake: Lake, args: argparse.Namespace) -> None:
    """Take the newest archives through bronze, silver and gold, then retrain the model."""
    outcome = jobs.refresh(
        _read_landed_archives(lake, args),
        lake,
        args.month,
        args.months_back,
        _build_run_settings(args),
    )
    print("Refreshed:", ", ".join(outcome.months) or "no month")
    outcome.training.report.show()


def _backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild silver months from the snapshot tables, then gold."""
    months = jobs.backfill(
        read_snapshots(lake.spark, args.data),
        lake,
        args.month,
        args.last,
        _build_run_settings(args),
    )
    print("Rebuilt:", ", ".join(months) or "no month")


def _correct(lake: Lake, args: argparse.Namespace) -> None:
    """Replace one month of the silver professionals and of gold."""
    jobs.apply_correction(
        read_snapshots(lake.spark, args.data),
        lake,
        args.month,
        _build_run_settings(args),
    )


def _run(lake: Lake, args: argparse.Namespace) -> None:
    """Run one job, or all of them in order, for a month."""
    snapshots = read_snapshots(lake.spark, args.data)
    if args.job == "all":
        jobs.run_jobs(snapshots, lake, args.month, _build_run_settings(args)).show(
            truncate=False
        )
    else:
        print(
            jobs.run_job(
                args.job, snapshots, lake, args.month, _build_run_settings(args)
            )
        )


def _publish(lake: Lake, args: argparse.Namespace) -> None:
    """Publish the silver professionals in folders by year and month."""
    publish_professionals(lake, args.month, args.overwrite)


def _shortages(lake: Lake, args: argparse.Namespace) -> None:
    """Store the shortage report for the gold rate panel, or for an export of it."""
    report = lake.report("shortages")
    report.replace(select_report_columns(build_outlook(_read_rate_panel(lake, args))))
    report.read().groupBy("status").count().orderBy("status").show()


def _alerts(lake: Lake, args: argparse.Namespace) -> None:
    """Retrain the alert model for one month, or for each, and publish that month's alerts."""
    print(
        "Published:",
        ", ".join(publish_alerts(_read_rate_panel(lake, args), lake, args.month))
        or "no month",
    )


def _forecast(lake: Lake, args: argparse.Namespace) -> None:
    """Store every series' forecast from the saved per-series models."""
    panel = _read_rate_panel(lake, args)
    if args.refit:
        store_series_models(panel, lake, args.artifact)
    lake.report("series_forecast").replace(
        forecast_with_stored_models(panel, lake, args.horizon, args.artifact)
    )


def _follow(lake: Lake, args: argparse.Namespace) -> None:
    """Keep the lake current from the files that arrive in an input table, resuming where the last run stopped."""
    spark = lake.spark
    arrivals = read_input_stream(spark, args.data, args.table)
    if args.table == "landed_archives":
        stream = start_archive_ingestion(arrivals, lake, args.interval)
    elif args.table == "rate_history":
        stream = start_alerts_stream(arrivals, lake, interval=args.interval)
    elif args.table == "facility_services":
        snapshots = read_snapshots(spark, args.data, SERVICE_LOOKUPS)
        stream = follow_services(
            arrivals, snapshots, lake, state=args.state, interval=args.interval
        )
    else:
        snapshots = read_snapshots(spark, args.data, PROFESSIONAL_LOOKUPS)
        stream = follow_assignments(
            arrivals, snapshots, lake, args.state, args.interval
        )
    stream.awaitTermination()


def _query(lake: Lake, args: argparse.Namespace) -> None:
    """Run a query on a folder of input tables and export its result."""
    try:
        query = pkgutil.resolve_name(f"carepanel.plans.{args.name}")
    except (ImportError, AttributeError):
        query = None
    if (
        not inspect.isfunction(query)
        or "data_dir" not in inspect.signature(query).parameters
    ):
        raise ValueError(
            f"Unknown query {args.name!r}: name it as MODULE.QUERY, such as shortage.top_deficits"
        )
    destination = lake.export(f"{query.__name__}.{args.format}").uri
    write_extract(query(lake.spark, args.data), destination)
    print("Exported:", destination)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="carepanel", description="Keep a lake of health-registry tables current."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        sub.add_argument("--lake", required=True, help="root URI of the lake")
        return sub

    population, ingest, refresh, backfill, correct, run, publish = map(
        command, (_population, _ingest, _refresh, _backfill, _correct, _run, _publish)
    )
    shortages, alerts, forecast, follow, query = map(
        command, (_shortages, _alerts, _forecast, _follow, _query)
    )
    population.add_argument(
        "estimates", help="Parquet, CSV or JSON with one column per year"
    )
    population.add_argument("--compression", default="snappy", help="Parquet codec")
    for sub in (ingest, refresh):
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--landing", help="folder of downloaded ZIP files")
        source.add_argument("--data", help="folder that holds landed_archives.parquet")
    for sub in (backfill, correct, run, follow, query):
        sub.add_argument("--data", required=True, help="folder of input tables")
    for sub in (ingest, refresh, backfill, correct, run, publish, alerts):
        sub.add_argument("--month", required=sub in (correct, run), metavar="YYYYMM")
    for sub in (refresh, backfill, correct, run):
        sub.add_argument(
            "--run-date",
            type=date.fromisoformat,
            help="stamped on new rows (default: today)",
        )
        sub.add_argument(
            "--artifact", default=DEFAULT_ARTIFACT, help="name to save the model under"
        )
    for sub in (refresh, backfill, correct, run, follow):
        sub.add_argument(
            "--state",
            type=int,
            default=STATE_CODE,
            help="code of the state that silver covers",
        )
    refresh.add_argument(
        "--months-back",
        type=int,
        default=3,
        help="how many of the newest landed months to take",
    )
    backfill.add_argument(
        "--last", type=int, help="how many of the newest months to take (default: all)"
    )
    run.add_argument("job", choices=[*jobs.JOBS, "all"])
    publish.add_argument(
        "--overwrite", action=argparse.BooleanOptionalAction, default=True
    )
    for sub in (shortages, alerts, forecast):
        sub.add_argument(
            "--panel",
            help="Parquet export of a rate panel (default: the lake's gold table)",
        )
    forecast.add_argument(
        "--artifact",
        default=SERIES_ARTIFACT,
        help="name that the models are saved under",
    )
    forecast.add_argument(
        "--refit", action="store_true", help="fit and save the models first"
    )
    forecast.add_argument(
        "--horizon", type=int, default=6, help="how many months to look ahead"
    )
    follow.add_argument(
        "table",
        choices=["landed_archives", "facility_services", "assignments", "rate_history"],
    )
    follow.add_argument(
        "--interval", help="keep running with a batch this often, such as '5 minutes'"
    )
    query.add_argument(
        "name", metavar="MODULE.QUERY", help="such as shortage.top_deficits"
    )
    query.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.action(Lake(build_session(), args.lake), args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
