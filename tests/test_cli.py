import pytest

from carepanel import cli
from carepanel.plans.bronze import stored_members
from carepanel.plans.exploration_sql import RATE_OUTLIERS_SQL
from carepanel.plans.gold_sql import DOCTOR_HEADCOUNTS_SQL, GOLD_RATE_PANEL_SQL
from carepanel.plans.silver_sql import SILVER_SERVICES_SQL
from carepanel.streaming.alerts import read_current_alerts
from carepanel.streaming.alerts_sql import SHORTAGE_ALERTS_SQL
from carepanel.streaming.registry import read_current_headcounts
from tests.brute_force import get_effective_members
from tests.support import assert_matches_sql


@pytest.fixture
def run(lake):
    return lambda *args: cli.main([*args, "--lake", lake.root.uri])


def test_builds_and_publishes_lake(run, lake, odd_dir, capsys):
    run("population", f"{odd_dir}/population_wide.parquet")
    run("backfill", "--data", odd_dir, "--run-date", "2025-01-15")
    assert "Rebuilt: 202311, 202312, 202401" in capsys.readouterr().out
    run("correct", "--data", odd_dir, "--month", "202312", "--run-date", "2025-01-15")
    assert_matches_sql(lake.rate_panel.read(), GOLD_RATE_PANEL_SQL, odd_dir)
    run("publish", "--month", "202401", "--no-overwrite")
    assert lake.published_professionals.months() == ["202401"]


def test_streams_process_all_available_input(run, lake, odd_dir):
    run("ingest", "--data", odd_dir, "--month", "202402")
    for table in (
        "landed_archives",
        "facility_services",
        "assignments",
        "rate_history",
    ):
        run("follow", table, "--data", odd_dir)
    assert stored_members(lake).count() == len(get_effective_members(odd_dir))
    sql_without_ingestion_date = (
        f"SELECT * EXCLUDE (data_ingestao) FROM ({SILVER_SERVICES_SQL})"
    )
    assert_matches_sql(
        lake.silver_services.read().drop("data_ingestao"),
        sql_without_ingestion_date,
        odd_dir,
    )
    assert_matches_sql(read_current_headcounts(lake), DOCTOR_HEADCOUNTS_SQL, odd_dir)
    assert_matches_sql(read_current_alerts(lake), SHORTAGE_ALERTS_SQL, odd_dir)


def test_writes_alerts_and_forecasts_from_exported_panel(run, lake, odd_dir, capsys):
    panel_args = "--panel", f"{odd_dir}/rate_history.parquet"
    run("alerts", *panel_args, "--month", "201503")
    assert (
        lake.monthly_alerts.months() == ["201503"]
        and not lake.monthly_alerts.read().isEmpty()
    )
    with pytest.raises(SystemExit, match="1"):
        run("forecast", *panel_args)
    assert "No table is stored" in capsys.readouterr().err
    run("forecast", *panel_args, "--refit", "--horizon", "2")
    assert {row.horizon for row in lake.report("series_forecast").read().collect()} == {
        1,
        2,
    }


def test_exports_query_result(run, spark, lake, odd_dir):
    run("query", "exploration.rate_outliers", "--data", odd_dir)
    assert_matches_sql(
        spark.read.parquet(lake.export("rate_outliers.parquet").uri),
        RATE_OUTLIERS_SQL,
        odd_dir,
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "silver_services", "--month", "2024"], "Malformed month '2024'"),
        (["run", "gold_rate_panel", "--month", "202401"], "No month is stored"),
        (["query", "exploration.nothing"], "Unknown query"),
        (["query", "exploration.find_outliers"], "Unknown query"),
    ],
)
def test_user_errors_exit_with_message_and_nonzero_code(
    run, odd_dir, capsys, arguments, message
):
    with pytest.raises(SystemExit, match="1"):
        run(*arguments, "--data", odd_dir)
    assert message in capsys.readouterr().err
