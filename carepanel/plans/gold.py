"""Gold layer: per-capita doctor and service rates, dashboard headcounts, and the published professionals table."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import (
    CITY,
    CITY_CODE,
    DOCTORS,
    FACILITY,
    MONTH_OF_YEAR,
    MONTHLY_POPULATION,
    MUNICIPALITY,
    OCCUPATION,
    PERIOD,
    PERSON,
    PUBLIC_FLAG,
    RATE,
    RUN_DATE,
    SERVICE,
    SERVICE_CLASS,
    SPECIALTY,
    YEAR,
)
from carepanel.functions.months import (
    Months,
    validate_periods,
    period_month,
    period_year,
)
from carepanel.functions.numbers import whole_number
from carepanel.functions.rates import per_thousand
from carepanel.functions.text import ascii_name
from carepanel.operators.conform import conform_to_schema, require_columns
from carepanel.operators.dedup import deduplicate_by_key
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.plans.population import build_monthly_population, store_population
from carepanel.plans.silver import (
    PROFESSIONAL_INPUTS,
    QUERY_RUN_DATE,
    SERVICE_INPUTS,
    build_professionals,
    build_services,
    run_date_column,
    store_professionals,
)
from carepanel.session import run_concurrently
from carepanel.sources.lake import (
    PUBLISHED_PROFESSIONALS_SCHEMA,
    RATE_PANEL_SCHEMA,
    Lake,
)
from carepanel.sources.tables import (
    Snapshots,
    read_snapshots,
    read_table,
    select_snapshot_as_strings,
)

# Registry flags for public- and private-system assignments, and the prefix of doctors' occupation titles.
PUBLIC, PRIVATE = "S", "N"
DOCTOR_PREFIX = "MEDICO"

HEADCOUNT_KEY = (CITY_CODE, CITY, SPECIALTY, YEAR, MONTH_OF_YEAR)

_CITY_MONTH_KEY = (CITY_CODE, YEAR, MONTH_OF_YEAR)
_POPULATION_SCHEMA = """
    co_municipio_sem_digito bigint, yyyy int, mm int, co_uf bigint, no_uf string, no_regiao string,
    no_municipio_ibge string, populacao_mensal bigint, populacao bigint, growth_abs bigint, growth_pct double
"""
_DASHBOARD_LEVELS = {
    "state": "co_sigla_estado",
    "municipality": MUNICIPALITY,
    "specialty": SPECIALTY,
    "facility_type": "tp_unidade",
}
# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def is_doctor() -> Column:
    return F.col(SPECIALTY).startswith(DOCTOR_PREFIX)


def is_public() -> Column:
    return F.col(PUBLIC_FLAG) == PUBLIC


def with_city_month(silver_df: DataFrame) -> DataFrame:
    """Add the gold key columns: numeric municipality code, year and two-digit month."""
    return silver_df.withColumns(
        {
            CITY_CODE: whole_number(MUNICIPALITY),
            YEAR: period_year(PERIOD),
            MONTH_OF_YEAR: period_month(PERIOD),
        }
    )


def count_doctors(professionals: DataFrame) -> DataFrame:
    """Count distinct public-system doctors per municipality, specialty and month."""
    doctors = with_city_month(professionals.filter(is_public() & is_doctor()))
    return doctors.groupBy(*HEADCOUNT_KEY).agg(F.count_distinct(PERSON).alias(DOCTORS))


def with_population(counts: DataFrame, population: DataFrame) -> DataFrame:
    """Left join the monthly population on the keys added by :func:`with_city_month`.

    ``population`` must have the three join keys, as numbers or strings. Other missing columns are filled with null.
    Skew is not a concern: ``counts`` is aggregated, so even the largest city has one row per category and join key.
    """
    conformed = conform_to_schema(
        require_columns(population, _CITY_MONTH_KEY, "population"),
        _POPULATION_SCHEMA,
        {MONTH_OF_YEAR: range(1, 13)},
    )
    population_lookup = conformed.withColumn(
        MONTH_OF_YEAR, F.lpad(F.col(MONTH_OF_YEAR).cast("string"), 2, "0")
    )
    # Force a sort-merge join. Spark estimates the monthly population's size from the small wide table it is
    # exploded from, and would otherwise broadcast millions of rows.
    return counts.join(population_lookup.hint("merge"), list(_CITY_MONTH_KEY), "left")


def build_rate_panel(
    professionals: DataFrame, population: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute public-system doctors per 1,000 inhabitants by municipality, specialty and month."""
    derived_columns = {
        RATE: per_thousand(DOCTORS, MONTHLY_POPULATION),
        PUBLIC_FLAG: F.lit(PUBLIC),
        RUN_DATE: run_date_column(run_date),
    }
    return conform_to_schema(
        with_population(count_doctors(professionals), population).withColumns(
            derived_columns
        ),
        RATE_PANEL_SCHEMA,
    )


def store_rate_panel(
    lake: Lake, months: Months = None, run_date: date | None = None
) -> None:
    """Rebuild the gold rate panel from silver, overwriting the given months or, by default, the full table."""
    if months is None:
        panel = build_rate_panel(
            lake.silver_professionals.read_months(), lake.population.read(), run_date
        )
        lake.rate_panel.replace(panel)
    else:
        periods = validate_periods(months)
        panel = build_rate_panel(
            lake.silver_professionals.read_months(periods),
            lake.population.read(),
            run_date,
        )
        lake.rate_panel.replace_months(panel, periods)


def publish_professionals(
    lake: Lake, months: Months = None, overwrite: bool = True
) -> None:
    """Publish silver professionals partitioned by year and month, with ASCII city names and an enforced schema.

    Raises ``FileExistsError`` if ``overwrite`` is false and a month is already published.
    """
    periods = (
        lake.silver_professionals.months()
        if months is None
        else validate_periods(months)
    )
    professionals = with_city_month(
        lake.silver_professionals.read_months(periods)
    ).withColumn(CITY, ascii_name(CITY))
    conformed = conform_to_schema(
        professionals, PUBLISHED_PROFESSIONALS_SCHEMA, {PUBLIC_FLAG: (PUBLIC, PRIVATE)}
    )
    lake.published_professionals.replace_months(conformed, periods, overwrite)


def count_by_level(professionals: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Count public-system doctors, their facilities and their assignments per month at each dashboard level."""
    facility_key = (FACILITY, PERIOD)
    facility_types = deduplicate_by_key(
        select_snapshot_as_strings(snapshots, "facilities", FACILITY, "tp_unidade"),
        facility_key,
    )
    doctors = join_lookups(
        professionals.filter(is_public() & is_doctor()).select(
            *facility_key, PERSON, "co_sigla_estado", MUNICIPALITY, SPECIALTY
        ),
        Lookup(facility_types, facility_key, "left"),
        key_source=snapshots.get("assignments"),
    )
    levels = doctors.withColumnsRenamed(
        {column: level for level, column in _DASHBOARD_LEVELS.items()}
    )
    return (
        levels.unpivot(
            [*facility_key, PERSON],
            list(_DASHBOARD_LEVELS),
            "level_name",
            "level_value",
        )
        .groupBy(PERIOD, "level_name", "level_value")
        .agg(
            F.count_distinct(PERSON).alias("n_doctors"),
            F.count_distinct(FACILITY).alias("n_facilities"),
            F.count("*").alias("n_assignments"),
        )
    )


def build_service_coverage(services: DataFrame, population: DataFrame) -> DataFrame:
    """Compute facilities offering each service per 1,000 inhabitants, by municipality and month."""
    counts = services.groupBy(PERIOD, MUNICIPALITY, SERVICE).agg(
        F.count_distinct(FACILITY).alias("n_facilities"),
        F.count_distinct(SERVICE_CLASS).alias("n_classes"),
    )
    return with_population(with_city_month(counts), population).select(
        *counts.columns,
        MONTHLY_POPULATION,
        per_thousand("n_facilities", MONTHLY_POPULATION).alias("facilities_per_1000"),
    )


def estimate_doctors(snapshots: Snapshots) -> DataFrame:
    """Estimate distinct public-system doctors per specialty across all states, by month, by year and overall.

    Assignments are scanned once into a HyperLogLog sketch per specialty and month; rollups merge those sketches.
    """
    specialties = (
        select_snapshot_as_strings(snapshots, "occupations")
        .filter(is_doctor())
        .distinct()
    )
    assignments = select_snapshot_as_strings(snapshots, "assignments").filter(
        is_public() & F.col(PERSON).isNotNull()
    )
    monthly_sketches = (
        join_lookups(assignments, Lookup(specialties, (OCCUPATION, PERIOD)))
        .groupBy(SPECIALTY, PERIOD)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(PERSON), _SKETCH_BITS).alias("sketch"),
        )
    )
    rollup_periods = F.array(F.col(PERIOD), F.substring(PERIOD, 1, 4), F.lit("all"))
    # Union the sketch with itself so that its estimate does not depend on insertion order.
    merged_sketch = F.hll_union(F.hll_union_agg("sketch"), F.hll_union_agg("sketch"))
    return (
        monthly_sketches.withColumn("period", F.explode(rollup_periods))
        .groupBy(SPECIALTY, "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(merged_sketch).alias("approx_doctors"),
        )
    )


def gold_rate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold; return public-system doctors per 1,000 inhabitants by municipality, specialty and month."""
    lake = Lake.scratch(spark)
    snapshots = read_snapshots(spark, data_dir, PROFESSIONAL_INPUTS)
    upstream_tasks = [
        partial(store_professionals, snapshots, lake, run_date=QUERY_RUN_DATE),
        partial(store_population, read_table(spark, data_dir, "population_wide"), lake),
    ]
    run_concurrently(spark, upstream_tasks)
    store_rate_panel(lake, run_date=QUERY_RUN_DATE)
    return lake.rate_panel.read()


def gold_professionals_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver professionals for downstream teams and read them back from the year and month partitions."""
    lake = Lake.scratch(spark)
    store_professionals(
        read_snapshots(spark, data_dir, PROFESSIONAL_INPUTS),
        lake,
        run_date=QUERY_RUN_DATE,
    )
    publish_professionals(lake)
    return lake.published_professionals.read()


def headcounts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of monthly public-system doctor counts by state, municipality, facility type and specialty."""
    lake = Lake.scratch(spark)
    snapshots = read_snapshots(spark, data_dir, PROFESSIONAL_INPUTS)
    lake.headcounts_by_level.replace(
        count_by_level(build_professionals(snapshots), snapshots)
    )
    return lake.headcounts_by_level.read()


def service_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of facilities offering each service per 1,000 inhabitants, by municipality and month."""
    services = build_services(read_snapshots(spark, data_dir, SERVICE_INPUTS))
    return build_service_coverage(
        services,
        build_monthly_population(read_table(spark, data_dir, "population_wide")),
    )


def approx_doctor_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of public-system doctors per specialty, directly from the raw snapshots."""
    return estimate_doctors(
        read_snapshots(spark, data_dir, ("assignments", "occupations"))
    )
