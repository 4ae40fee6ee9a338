"""Silver layer: monthly tables of professional assignments and facility services for one state.

Snapshot keys are not unique. When a join has several matching row combinations, the first in ascending sort order
is kept. That combination consists of the first row of each input, so every input is deduplicated by key *before*
the joins, and duplicate keys never cause join fan-out.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import (
    ASSIGNMENT_KEY,
    CITY,
    FACILITY,
    MUNICIPALITY,
    OCCUPATION,
    PERIOD,
    PERSON,
    RUN_DATE,
    SERVICE,
    SERVICE_CLASS,
)
from carepanel.functions.months import Months
from carepanel.functions.numbers import whole_number
from carepanel.functions.text import join_parts
from carepanel.operators.conform import conform_to_schema
from carepanel.operators.dedup import deduplicate_by_key
from carepanel.operators.joins import (
    Lookup,
    fits_broadcast,
    join_lookups,
    deduplicate_and_join,
)
from carepanel.session import materialize
from carepanel.sources.lake import (
    SILVER_PROFESSIONALS_SCHEMA,
    SILVER_SERVICES_SCHEMA,
    Lake,
)
from carepanel.sources.tables import (
    Snapshots,
    resolve_months,
    read_snapshots,
    select_snapshot_as_strings,
    filter_snapshots_by_months,
)

# Default state for the silver tables, and the country appended to every address.
STATE_CODE = 35
COUNTRY = "Brasil"

# Queries use a fixed run date instead of the current date so that results are reproducible.
QUERY_RUN_DATE = date(2025, 1, 15)

PROFESSIONAL_LOOKUPS = ("facilities", "municipalities", "occupations", "professionals")
PROFESSIONAL_INPUTS = ("assignments", *PROFESSIONAL_LOOKUPS)
SERVICE_LOOKUPS = ("facilities", "municipalities", "service_classes")
SERVICE_INPUTS = ("facility_services", *SERVICE_LOOKUPS)

# Facility and municipality columns of each silver table, in deduplication tie-break order.
_WORKPLACE_COLUMNS = (
    "no_fantasia",
    "no_bairro",
    CITY,
    MUNICIPALITY,
    "co_sigla_estado",
    "co_cep",
)
_SERVICE_LOCATION_COLUMNS = (CITY, MUNICIPALITY)

# The month comes first so that the last join leaves rows sorted by partition column and the write can skip its sort.
_FACILITY_JOIN_KEYS = (PERIOD, FACILITY)

# Enough for about two million facility codes.
_MAX_FACILITY_BROADCAST_BYTES = 16 << 20


def run_date_column(run_date: date | None) -> Column:
    """Return the run date as a column, defaulting to the current date."""
    return F.current_date() if run_date is None else F.lit(run_date)


def is_managed_by_state(state: int) -> Column:
    """Return whether a facility's managing state code, parsed as an integer, equals ``state``."""
    return whole_number("co_estado_gestor") == state


def filter_facts_by_state(
    snapshots: Snapshots, table_name: str, state: int = STATE_CODE
) -> DataFrame:
    """Prefilter a snapshot to facilities managed by the state in any month, to avoid shuffling other rows.

    Uses a broadcast semi join if the facility codes are small enough. Otherwise, filtering is left to the
    downstream facility join.
    """
    facts = select_snapshot_as_strings(snapshots, table_name)
    codes = select_snapshot_as_strings(
        snapshots, "facilities", FACILITY, "co_estado_gestor"
    ).filter(is_managed_by_state(state))
    codes = codes.select(FACILITY).distinct()
    if not fits_broadcast(codes, _MAX_FACILITY_BROADCAST_BYTES):
        # Until the codes are materialized, Spark's size estimate covers all states and months.
        codes = materialize(codes)
    return (
        facts.join(F.broadcast(codes), FACILITY, "left_semi")
        if fits_broadcast(codes, _MAX_FACILITY_BROADCAST_BYTES)
        else facts
    )


def build_facility_lookup(
    snapshots: Snapshots, attributes: tuple[str, ...], state: int = STATE_CODE
) -> DataFrame:
    """Return one row per month and state facility with a known municipality, keeping the smallest ``attributes``."""
    municipalities = deduplicate_by_key(
        select_snapshot_as_strings(snapshots, "municipalities"), (MUNICIPALITY, PERIOD)
    )
    facility_columns = [
        column for column in attributes if column not in municipalities.columns
    ]
    facilities = (
        select_snapshot_as_strings(
            snapshots,
            "facilities",
            FACILITY,
            "co_estado_gestor",
            "co_municipio_gestor",
            *facility_columns
        )
        .filter(is_managed_by_state(state))
        .select(
            PERIOD,
            FACILITY,
            F.col("co_municipio_gestor").alias(MUNICIPALITY),
            *facility_columns
        )
    )
    joined = join_lookups(facilities, Lookup(municipalities, (MUNICIPALITY, PERIOD)))
    return deduplicate_by_key(joined, _FACILITY_JOIN_KEYS, attributes)


def professional_lookups(snapshots: Snapshots, state: int = STATE_CODE) -> list[Lookup]:
    """Build the occupation, person and facility lookups that an assignment must match in the same month."""
    occupation_keys = (OCCUPATION, PERIOD)
    person_keys = (PERSON, PERIOD)
    return [
        Lookup(
            deduplicate_by_key(
                select_snapshot_as_strings(snapshots, "occupations"), occupation_keys
            ),
            occupation_keys,
        ),
        Lookup(
            deduplicate_by_key(
                select_snapshot_as_strings(snapshots, "professionals"), person_keys
            ),
            person_keys,
        ),
        Lookup(
            build_facility_lookup(snapshots, _WORKPLACE_COLUMNS, state),
            _FACILITY_JOIN_KEYS,
        ),
    ]


def service_lookups(snapshots: Snapshots, state: int = STATE_CODE) -> list[Lookup]:
    """Build the service class and facility lookups that a service row must match in the same month."""
    class_join_keys = {
        SERVICE: "co_servico_especializado",
        SERVICE_CLASS: "co_classificacao_servico",
        PERIOD: PERIOD,
    }
    return [
        Lookup(
            deduplicate_by_key(
                select_snapshot_as_strings(snapshots, "service_classes"),
                list(class_join_keys.values()),
            ),
            class_join_keys,
        ),
        Lookup(
            build_facility_lookup(snapshots, _SERVICE_LOCATION_COLUMNS, state),
            _FACILITY_JOIN_KEYS,
        ),
    ]


def _order_broadcast_lookups_last(lookups: list[Lookup]) -> list[Lookup]:
    """Order broadcast lookups after shuffle joins so that their string columns are not shuffled with every row."""
    return sorted(lookups, key=lambda lookup: lookup.is_small)


def enrich_assignments(
    assignments: DataFrame, lookups: list[Lookup], run_date: date | None = None
) -> DataFrame:
    """Join raw assignments to :func:`professional_lookups` and conform them to the silver schema."""
    occupations, persons, facilities = lookups
    with_persons = deduplicate_and_join(assignments, ASSIGNMENT_KEY, persons)
    matched = join_lookups(
        with_persons,
        *_order_broadcast_lookups_last([occupations, facilities]),
        key_source=assignments
    )
    derived_columns = {
        "ds_localidade": join_parts(
            ",", "co_cep", CITY, "co_sigla_estado", F.lit(COUNTRY)
        ),
        "sk_registro": join_parts("_", FACILITY, PERSON, OCCUPATION),
        RUN_DATE: run_date_column(run_date),
    }
    return conform_to_schema(
        matched.withColumns(derived_columns), SILVER_PROFESSIONALS_SCHEMA
    )


def enrich_services(
    services: DataFrame, lookups: list[Lookup], run_date: date | None = None
) -> DataFrame:
    """Join raw service rows to :func:`service_lookups` and conform them to the silver schema."""
    matched = join_lookups(
        services.distinct(),
        *_order_broadcast_lookups_last(lookups),
        key_source=services
    )
    derived_columns = {
        "sk_registro": join_parts("_", FACILITY, SERVICE, SERVICE_CLASS),
        RUN_DATE: run_date_column(run_date),
    }
    return conform_to_schema(
        matched.withColumns(derived_columns), SILVER_SERVICES_SCHEMA
    )


def build_professionals(
    snapshots: Snapshots, run_date: date | None = None, state: int = STATE_CODE
) -> DataFrame:
    """Build one row per month, facility, person and occupation, dropping assignments unmatched in any lookup."""
    assignments = filter_facts_by_state(snapshots, "assignments", state)
    return enrich_assignments(
        assignments, professional_lookups(snapshots, state), run_date
    )


def build_services(
    snapshots: Snapshots, run_date: date | None = None, state: int = STATE_CODE
) -> DataFrame:
    """Build one row per month, facility, service and class, dropping service rows unmatched in any lookup."""
    services = filter_facts_by_state(snapshots, "facility_services", state)
    return enrich_services(services, service_lookups(snapshots, state), run_date)


def store_professionals(
    snapshots: Snapshots,
    lake: Lake,
    months: Months = None,
    run_date: date | None = None,
    state: int = STATE_CODE,
) -> None:
    """Overwrite the given months of the silver professionals table, by default all months with assignments."""
    periods = resolve_months(
        select_snapshot_as_strings(snapshots, "assignments"), months=months
    )
    professionals = build_professionals(
        filter_snapshots_by_months(snapshots, periods), run_date, state
    )
    lake.silver_professionals.replace_months(professionals, periods)


def store_services(
    snapshots: Snapshots,
    lake: Lake,
    months: Months = None,
    run_date: date | None = None,
    state: int = STATE_CODE,
) -> None:
    """Overwrite the given months of the silver services table, by default all months with service rows."""
    periods = resolve_months(
        select_snapshot_as_strings(snapshots, "facility_services"), months=months
    )
    services = build_services(
        filter_snapshots_by_months(snapshots, periods), run_date, state
    )
    lake.silver_services.replace_months(services, periods)


def silver_professionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state's monthly professional assignments to a scratch silver table and read them back."""
    lake = Lake.scratch(spark)
    store_professionals(
        read_snapshots(spark, data_dir, PROFESSIONAL_INPUTS),
        lake,
        run_date=QUERY_RUN_DATE,
    )
    return lake.silver_professionals.read()


def silver_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state's monthly facility services and classes to a scratch silver table and read them back."""
    lake = Lake.scratch(spark)
    store_services(
        read_snapshots(spark, data_dir, SERVICE_INPUTS), lake, run_date=QUERY_RUN_DATE
    )
    return lake.silver_services.read()
