from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carepanel.columns import RATE
from carepanel.plans import jobs
from carepanel.plans.exploration import pivot_specialties
from carepanel.plans.features import RATE_FACTORS, RATE_FEATURES
from carepanel.plans.features_sql import RATE_MODEL_FEATURES_SQL
from carepanel.plans.gold import (
    build_rate_panel,
    publish_professionals,
    store_rate_panel,
)
from carepanel.plans.gold_sql import GOLD_PROFESSIONALS_EXPORT_SQL, GOLD_RATE_PANEL_SQL
from carepanel.plans.panel import read_panel
from carepanel.plans.population import store_population
from carepanel.plans.silver import (
    QUERY_RUN_DATE,
    build_professionals,
    store_professionals,
)
from carepanel.plans.silver_sql import SILVER_PROFESSIONALS_SQL, SILVER_SERVICES_SQL
from carepanel.session import create_local_dataframe
from carepanel.sources.tables import SNAPSHOTS, read_snapshots, read_table
from tests.brute_force import (
    get_accepted_rows,
    compute_regression_metrics,
    fit_least_squares,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    fetch_sql_dataframe,
    fetch_sql_rows,
)

SETTINGS = jobs.RunSettings(QUERY_RUN_DATE)
REFRESHED_COLUMNS = """
    co_municipio_sem_digito, no_municipio, ds_atividade_profissional, yyyy, mm, total_profissionais, populacao_mensal,
    profissionais_por_1000
"""


@pytest.fixture
def snapshots(spark, odd_dir):
    return read_snapshots(spark, odd_dir)


@pytest.fixture
def populated(spark, odd_dir, lake):
    store_population(
        read_table(spark, odd_dir, "population_wide"), lake, compression="zstd"
    )
    return lake


def write_refreshed_snapshots(data_dir: str, output_dir) -> str:
    """Write the snapshot tables, replacing or adding each month that has landed for every table."""
    landed_rows = {name: get_accepted_rows(data_dir, name) for name in SNAPSHOTS}
    complete_months = set.intersection(
        *({row[0] for row in rows} for rows in landed_rows.values())
    )
    for name, snapshot in SNAPSHOTS.items():
        rows = [
            row
            for row in fetch_sql_rows(f"FROM {name}", data_dir)
            if row[-1] not in complete_months
        ]
        rows += [
            (*values, month)
            for month, _, *values in landed_rows[name]
            if month in complete_months
        ]
        pq.write_table(
            pa.table(list(zip(*rows)), [*snapshot.columns, "yyyymm"]),
            output_dir / f"{name}.parquet",
        )
    pq.write_table(
        pq.read_table(f"{data_dir}/population_wide.parquet"),
        output_dir / "population_wide.parquet",
    )
    return str(output_dir)


def test_silver_reports_missing_column_or_table(snapshots):
    with pytest.raises(ValueError, match="facilities lacks required columns: co_cep"):
        build_professionals(
            {**snapshots, "facilities": snapshots["facilities"].drop("co_cep")}
        )
    with pytest.raises(ValueError, match="occupations is absent"):
        build_professionals(
            {name: df for name, df in snapshots.items() if name != "occupations"}
        )


def test_silver_is_unchanged_with_duplicate_rows_and_broadcasts_disabled(
    snapshots, odd_dir, no_broadcasts
):
    duplicated_snapshots = {
        name: df.union(df).repartition(3) for name, df in snapshots.items()
    }
    assert_matches_sql(
        build_professionals(duplicated_snapshots, QUERY_RUN_DATE),
        SILVER_PROFESSIONALS_SQL,
        odd_dir,
    )


def test_gold_requires_silver_and_population_keys_but_not_descriptive_columns(
    spark, snapshots, populated
):
    with pytest.raises(FileNotFoundError, match="No month"):
        store_rate_panel(populated)
    professionals_df = create_local_dataframe(
        spark,
        [
            (professional_id, "S", "MEDICO X", "0350001", "ALFA", "202401")
            for professional_id in "aab"
        ],
        "co_profissional_sus string, tp_sus_nao_sus string, ds_atividade_profissional string, co_municipio string,"
        "no_municipio string, yyyymm string",
    )
    minimal_population_df = create_local_dataframe(
        spark,
        [("350001.0", "2024", "1", 4000)],
        "co_municipio_sem_digito string, yyyy string, mm string, populacao_mensal int",
    )
    panel_df = build_rate_panel(professionals_df, minimal_population_df)
    assert_rows(
        panel_df.select("mm", "total_profissionais", "profissionais_por_1000", "no_uf"),
        [("01", 2, 0.5, None)],
    )
    with pytest.raises(ValueError, match="population lacks required columns: mm"):
        build_rate_panel(professionals_df, minimal_population_df.drop("mm"))
    assert all(
        ".zstd." in file.name
        for file in list_data_files(populated.population.location.uri)
    )


def test_overlapping_backfills_match_single_run(snapshots, populated, odd_dir):
    assert jobs.backfill(snapshots, populated, last=2, settings=SETTINGS) == [
        "202312",
        "202401",
    ]
    jobs.backfill(snapshots, populated, ["202311", "202312"], settings=SETTINGS)
    assert_matches_sql(populated.silver_services.read(), SILVER_SERVICES_SQL, odd_dir)
    assert_matches_sql(
        populated.silver_professionals.read(), SILVER_PROFESSIONALS_SQL, odd_dir
    )
    assert_matches_sql(populated.rate_panel.read(), GOLD_RATE_PANEL_SQL, odd_dir)
    with pytest.raises(ValueError, match="Malformed month"):
        jobs.backfill(snapshots, populated, "2024-01")


def test_correction_can_empty_its_partition_without_affecting_others(
    snapshots, populated, odd_dir
):
    store_professionals(snapshots, populated, run_date=QUERY_RUN_DATE)
    store_rate_panel(populated, run_date=QUERY_RUN_DATE)
    unaffected_files = {
        file for file in list_data_files(populated.root.uri) if "=2024" not in str(file)
    }
    non_sus_snapshots = {
        **snapshots,
        "assignments": snapshots["assignments"].withColumn(
            "tp_sus_nao_sus", F.lit("N")
        ),
    }
    jobs.apply_correction(
        non_sus_snapshots, populated, "202401", jobs.RunSettings(date(2025, 2, 15))
    )
    assert_matches_sql(
        populated.rate_panel.read(),
        f"FROM ({GOLD_RATE_PANEL_SQL}) WHERE yyyy = 2023",
        odd_dir,
    )
    assert unaffected_files <= list_data_files(populated.root.uri)


def test_publish_is_idempotent_and_respects_overwrite_flag(snapshots, lake, odd_dir):
    store_professionals(snapshots, lake, run_date=QUERY_RUN_DATE)
    publish_professionals(lake, "202312", overwrite=False)
    with pytest.raises(FileExistsError, match="202312"):
        publish_professionals(lake, overwrite=False)
    publish_professionals(lake)
    assert_matches_sql(
        lake.published_professionals.read(), GOLD_PROFESSIONALS_EXPORT_SQL, odd_dir
    )


def test_all_jobs_run_in_order(spark, sample_dir):
    def count_rows(sql: str, condition: str = "yyyymm = '202406'") -> int:
        return fetch_sql_rows(
            f"SELECT count(*) FROM ({sql}) WHERE {condition}", sample_dir
        )[0][0]

    history_cte = f"WITH rate_history AS (SELECT * REPLACE (CAST(mm AS INT) AS mm) FROM ({GOLD_RATE_PANEL_SQL}))"
    features_sql = f"{history_cte} FROM ({RATE_MODEL_FEATURES_SQL})"
    report = jobs.run_all_jobs(spark, sample_dir).collect()
    assert [row[:4] for row in report] == [
        ("silver_services", 1, "202406", count_rows(SILVER_SERVICES_SQL)),
        ("silver_professionals", 2, "202406", count_rows(SILVER_PROFESSIONALS_SQL)),
        ("gold_rate_panel", 3, "202406", count_rows(GOLD_RATE_PANEL_SQL, "true")),
        ("train_rate_model", 4, "202406", count_rows(features_sql, "split = 'train'")),
    ]
    train_df, test_df = (
        fetch_sql_dataframe(
            f"FROM ({features_sql}) WHERE split = '{split}'", sample_dir
        )
        for split in ("train", "test")
    )
    mae, rmse, r2 = compute_regression_metrics(
        test_df[RATE],
        fit_least_squares(train_df, RATE, RATE_FEATURES, RATE_FACTORS)(test_df),
    )
    assert [row.stored for row in report] == [
        True,
        True,
        True,
        mae <= 0.008 and rmse <= 0.01 and r2 >= 0.25,
    ]


def test_rejects_unknown_jobs(snapshots, lake):
    with pytest.raises(ValueError, match="Unknown job 'bronze'"):
        jobs.run_job("bronze", snapshots, lake, "202401")


def test_monthly_refresh_adds_landed_months_to_gold(spark, data_dir, tmp_path):
    expected_sql = f"SELECT {REFRESHED_COLUMNS} FROM ({GOLD_RATE_PANEL_SQL})"
    assert_matches_sql(
        jobs.monthly_refresh(spark, data_dir),
        expected_sql,
        write_refreshed_snapshots(data_dir, tmp_path),
    )


def test_rerun_completes_interrupted_refresh(
    spark, populated, odd_dir, tmp_path, monkeypatch
):
    def interrupt(*_args):
        raise InterruptedError

    archives_df = read_table(spark, odd_dir, "landed_archives")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "store_professionals", interrupt)
        jobs.refresh(archives_df, populated, settings=SETTINGS)
    result = jobs.refresh(archives_df, populated, settings=SETTINGS)
    assert (result.months, result.skipped) == (
        ["202401", "202402"],
        {"202403": ["occupations"]},
    )
    assert (
        not result.training.saved and not populated.artifact(SETTINGS.artifact).exists()
    )
    refreshed_dir = write_refreshed_snapshots(odd_dir, tmp_path)
    assert_matches_sql(
        populated.rate_panel.read(),
        f"FROM ({GOLD_RATE_PANEL_SQL}) WHERE yyyy = 2024",
        refreshed_dir,
    )
    services_sql = f"FROM ({SILVER_SERVICES_SQL}) WHERE yyyymm > '2024'"
    assert_matches_sql(populated.silver_services.read(), services_sql, refreshed_dir)


def test_city_views_fall_back_to_yearly_population(spark, odd_dir):
    panel_df = read_panel(spark, odd_dir)
    expected_df = pivot_specialties(
        panel_df.withColumn("populacao_mensal", F.col("populacao"))
    )
    assert_rows(
        pivot_specialties(panel_df.drop("populacao_mensal")), expected_df.collect()
    )
