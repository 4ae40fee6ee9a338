"""Schemas and readers for the input tables, delivered as ``<name>.parquet`` in a single directory."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import PERIOD
from carepanel.functions.months import Months, validate_periods
from carepanel.operators.conform import require_columns
from carepanel.session import run_concurrently


class SnapshotSpec(NamedTuple):
    """A monthly snapshot table's CSV file stem and the string columns that jobs read."""

    file_stem: str
    columns: tuple[str, ...]


# The registry's seven source files and their columns.
SNAPSHOTS = {
    "facilities": SnapshotSpec(
        "tbEstabelecimento",
        (
            "co_unidade",
            "co_estado_gestor",
            "co_municipio_gestor",
            "no_fantasia",
            "no_bairro",
            "co_cep",
            "tp_unidade",
        ),
    ),
    "municipalities": SnapshotSpec(
        "tbMunicipio", ("co_municipio", "no_municipio", "co_sigla_estado")
    ),
    "assignments": SnapshotSpec(
        "tbCargaHorariaSus",
        ("co_unidade", "co_profissional_sus", "co_cbo", "tp_sus_nao_sus"),
    ),
    "occupations": SnapshotSpec(
        "tbAtividadeProfissional", ("co_cbo", "ds_atividade_profissional")
    ),
    "professionals": SnapshotSpec(
        "tbDadosProfissionalSus", ("co_profissional_sus", "no_profissional")
    ),
    "facility_services": SnapshotSpec(
        "rlEstabServClass", ("co_unidade", "co_servico", "co_classificacao")
    ),
    "service_classes": SnapshotSpec(
        "tbClassificacaoServico",
        (
            "co_servico_especializado",
            "co_classificacao_servico",
            "ds_classificacao_servico",
        ),
    ),
}

INPUT_SCHEMAS = {
    **{
        name: ", ".join(f"{c} string" for c in (*snapshot.columns, PERIOD))
        for name, snapshot in SNAPSHOTS.items()
    },
    "landed_archives": "archive_id bigint, file_name string, yyyymm string, landed_at timestamp_ntz, content binary",
    "rate_history": """
        co_municipio_sem_digito bigint, no_municipio string, ds_atividade_profissional string, tp_sus_nao_sus string,
        yyyy int, mm int, total_profissionais bigint, co_uf bigint, no_uf string, no_regiao string,
        no_municipio_ibge string, populacao_mensal bigint, populacao bigint, growth_abs bigint, growth_pct double,
        profissionais_por_1000 double
    """,
}

# Snapshot tables by name. Each DataFrame is the union of that table's monthly snapshots.
Snapshots = Mapping[str, DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_snapshots(
    spark: SparkSession, data_dir: str, names: Iterable[str] = SNAPSHOTS
) -> Snapshots:
    """Read the named snapshot tables (all seven by default)."""
    readers = {name: partial(read_table, spark, data_dir, name) for name in names}
    return dict(zip(readers, run_concurrently(spark, readers.values())))


def select_snapshot_as_strings(
    snapshots: Snapshots, name: str, *columns: str
) -> DataFrame:
    """Select the period and the given snapshot columns (all declared columns by default), cast to string.

    Raises ``ValueError`` if the table or any of the columns is missing.
    """
    if name not in snapshots:
        raise ValueError(f"Required input table {name} is absent")
    required_cols = (*(columns or SNAPSHOTS[name].columns), PERIOD)
    df = require_columns(snapshots[name], required_cols, name)
    return df.select(
        *(F.col(column).cast("string").alias(column) for column in required_cols)
    )


def filter_by_months(df: DataFrame, months: Months) -> DataFrame:
    """Filter ``df`` to the given periods, or return all rows if ``months`` is ``None``."""
    return (
        df
        if months is None
        else df.filter(F.col(PERIOD).isin(validate_periods(months)))
    )


def filter_snapshots_by_months(snapshots: Snapshots, months: Months) -> Snapshots:
    """Filter every snapshot table to the given periods, or keep all rows if ``months`` is ``None``."""
    month_filter = (
        F.lit(True) if months is None else F.col(PERIOD).isin(validate_periods(months))
    )
    return {
        name: require_columns(df, [PERIOD], name).filter(month_filter)
        for name, df in snapshots.items()
    }


def resolve_months(
    *dfs: DataFrame, months: Months = None, last: int | None = None
) -> list[str]:
    """Return the periods to process in ascending order.

    Uses ``months`` if given, otherwise the periods found in ``dfs``, limited to the most recent ``last`` if set.
    """
    if months is not None:
        return validate_periods(months)
    if last is not None and last < 1:
        raise ValueError(f"The number of months must be positive, not {last}")
    periods_df = dfs[0].select(PERIOD)
    for df in dfs[1:]:
        periods_df = periods_df.union(df.select(PERIOD))
    available = validate_periods(
        str(period) for period in periods_df.agg(F.collect_set(PERIOD)).first()[0]
    )
    return available[-last:] if last else available
