"""Data lake layout: table schemas and locations under a single root."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from carepanel.columns import (
    CITY,
    FACILITY,
    MONTH_OF_YEAR,
    PERIOD,
    SERVICE,
    SERVICE_CLASS,
    SPECIALTY,
    YEAR,
)
from carepanel.session import create_scratch_folder
from carepanel.sources.filesystem import StoragePath
from carepanel.sources.stored import BUCKET, BucketedTable, MonthlyTable, StoredTable
from carepanel.sources.tables import INPUT_SCHEMAS, SNAPSHOTS

MEMBER_BLOCKS_SCHEMA = """
    yyyymm string, load int, file_name string, archive_id bigint, landed_at timestamp_ntz, member string,
    block_no int, records_before bigint, head binary, content binary, n_bytes bigint, sha256 string, fault string
"""
UTF8_BLOCKS_SCHEMA = """
    yyyymm string, file_name string, member string, block_no int, is_last boolean, encoding string, text string
"""
UNREADABLE_ARCHIVES_SCHEMA = (
    INPUT_SCHEMAS["landed_archives"] + ", path string, fault string"
)
REJECTED_RECORDS_SCHEMA = """
    yyyymm string, file_name string, member string, record_no bigint, n_fields int, n_header_fields int, raw_text string
"""
# Union of all snapshot columns. Columns missing from a record's source table are null and use no storage.
RAW_COLUMNS = tuple(
    dict.fromkeys(
        column for snapshot in SNAPSHOTS.values() for column in snapshot.columns
    )
)
PARSED_RECORDS_SCHEMA = f"""
    kept_in string, table_name string, {REJECTED_RECORDS_SCHEMA}, n_null_fields int,
    {", ".join(f"{column} string" for column in RAW_COLUMNS)}
"""
SILVER_PROFESSIONALS_SCHEMA = """
    co_unidade string, co_profissional_sus string, no_profissional string, co_cbo string, tp_sus_nao_sus string,
    ds_atividade_profissional string, no_fantasia string, no_bairro string, no_municipio string, co_municipio string,
    co_sigla_estado string, co_cep string, ds_localidade string, sk_registro string, data_ingestao date, yyyymm string
"""
SILVER_SERVICES_SCHEMA = """
    co_unidade string, no_municipio string, co_municipio string, co_servico string, co_classificacao string,
    ds_classificacao_servico string, sk_registro string, data_ingestao date, yyyymm string
"""
SERVICE_KEYS_SCHEMA = (
    "co_unidade string, co_servico string, co_classificacao string, yyyymm string"
)
DOCTOR_ASSIGNMENTS_SCHEMA = """
    co_unidade string, co_profissional_sus string, co_cbo string, tp_sus_nao_sus string,
    ds_atividade_profissional string, no_municipio string, co_municipio string, yyyymm string
"""
HEADCOUNTS_SCHEMA = """
    co_municipio_sem_digito bigint, no_municipio string, ds_atividade_profissional string, yyyy int, mm string,
    total_profissionais bigint
"""
RATE_PANEL_SCHEMA = """
    co_municipio_sem_digito bigint, no_municipio string, ds_atividade_profissional string, yyyy int, mm string,
    tp_sus_nao_sus string, total_profissionais bigint, co_uf bigint, no_uf string, no_regiao string,
    no_municipio_ibge string, populacao_mensal bigint, populacao bigint, growth_abs bigint, growth_pct double,
    profissionais_por_1000 double, data_ingestao date
"""
PUBLISHED_PROFESSIONALS_SCHEMA = """
    co_unidade string, co_profissional_sus string, no_profissional string, co_cbo string, tp_sus_nao_sus string,
    ds_atividade_profissional string, no_fantasia string, no_bairro string, no_municipio string,
    co_municipio_sem_digito bigint, co_sigla_estado string, co_cep string, ds_localidade string, sk_registro string,
    data_ingestao date, yyyy int, mm string
"""
SHORTAGE_ALERTS_SCHEMA = """
    co_municipio_sem_digito bigint, ds_atividade_profissional string, last_month date, last_rate double, alert boolean,
    n_months bigint, n_months_below bigint, first_month_below date, shard int
"""
MONTHLY_ALERTS_SCHEMA = """
    co_municipio_sem_digito bigint, ds_atividade_profissional string, month_start date, n_train bigint,
    threshold double, predicted_rate double, alert boolean, baseline_alert boolean, yyyymm string
"""

# Megabyte-sized rows need small row groups, since a row group is the unit of both parallelism and read buffering.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
}
_YEAR_AND_MONTH = (YEAR, MONTH_OF_YEAR)


def _build_bucketed_table(
    location: StoragePath,
    schema: str,
    bucket_keys: tuple[str, ...],
    month_columns: tuple[str, ...] = (PERIOD,),
) -> BucketedTable:
    return BucketedTable(
        location,
        f"{schema}, {BUCKET} int",
        (*month_columns, BUCKET),
        bucket_by=bucket_keys,
    )


class Lake:
    """The bronze, quarantine, silver, gold, artifact, report and export folders under one root URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root_path = StoragePath(spark, root)

        self.member_blocks = StoredTable(
            root_path / "bronze/members",
            MEMBER_BLOCKS_SCHEMA,
            (PERIOD, "load"),
            _LARGE_ROW_WRITE_OPTIONS,
        )
        self.utf8_blocks = MonthlyTable(
            root_path / "bronze/members_utf8",
            UTF8_BLOCKS_SCHEMA,
            write_options=_LARGE_ROW_WRITE_OPTIONS,
        )
        self.parsed_records = StoredTable(
            root_path / "bronze/records", PARSED_RECORDS_SCHEMA, ("kept_in", PERIOD)
        )
        self.unreadable_archives = StoredTable(
            root_path / "quarantine/archives", UNREADABLE_ARCHIVES_SCHEMA, (PERIOD,)
        )
        self.rejected_records = MonthlyTable(
            root_path / "quarantine/records", REJECTED_RECORDS_SCHEMA
        )

        self.silver_professionals = MonthlyTable(
            root_path / "silver/professionals", SILVER_PROFESSIONALS_SCHEMA
        )
        self.silver_services = MonthlyTable(
            root_path / "silver/services", SILVER_SERVICES_SCHEMA
        )
        self.service_keys = _build_bucketed_table(
            root_path / "silver/service_keys",
            SERVICE_KEYS_SCHEMA,
            (FACILITY, SERVICE, SERVICE_CLASS),
        )
        self.doctor_assignments = _build_bucketed_table(
            root_path / "silver/doctor_assignments",
            DOCTOR_ASSIGNMENTS_SCHEMA,
            (CITY, SPECIALTY),
        )

        self.population = StoredTable(root_path / "gold/population_monthly")
        self.rate_panel = MonthlyTable(
            root_path / "gold/rate_panel", RATE_PANEL_SCHEMA, _YEAR_AND_MONTH
        )
        self.published_professionals = MonthlyTable(
            root_path / "gold/professionals",
            PUBLISHED_PROFESSIONALS_SCHEMA,
            _YEAR_AND_MONTH,
        )
        self.headcounts_by_level = StoredTable(root_path / "gold/headcounts_by_level")
        self.live_headcounts = _build_bucketed_table(
            root_path / "gold/live_headcounts",
            HEADCOUNTS_SCHEMA,
            (CITY, SPECIALTY),
            _YEAR_AND_MONTH,
        )
        self.shortage_alerts = StoredTable(
            root_path / "gold/shortage_alerts", SHORTAGE_ALERTS_SCHEMA, ("shard",)
        )
        self.monthly_alerts = MonthlyTable(
            root_path / "gold/monthly_alerts", MONTHLY_ALERTS_SCHEMA
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch space, deleted when its scratch scope or the application ends."""
        return cls(spark, create_scratch_folder(spark, "lake").uri)

    def bronze_table(self, name: str) -> MonthlyTable:
        """Return a snapshot's table of accepted records, with string columns and the source archive's file name."""
        schema = INPUT_SCHEMAS[name] + ", file_name string"
        return MonthlyTable(self.parsed_records.location / f"kept_in={name}", schema)

    def report(self, name: str) -> StoredTable:
        return StoredTable(self._named("reports", name))

    def artifact(self, name: str) -> StoragePath:
        return self._named("artifacts", name)

    def model_table(self, name: str) -> StoredTable:
        """Return an artifact table with one fitted model per row."""
        return StoredTable(self.artifact(name))

    def export(self, name: str) -> StoragePath:
        return self._named("exports", name)

    def stream_checkpoint(self, name: str) -> StoragePath:
        return self._named("checkpoints", name)

    def _named(self, layer: str, name: str) -> StoragePath:
        """Return the path for ``name`` in ``layer``, rejecting path traversal because these paths get overwritten."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(f"Not a plain name: {name!r}")
        return self.root / layer / name
