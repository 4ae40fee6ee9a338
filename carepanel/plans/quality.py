"""Data quality checks on snapshots and unmatched join rows. Run these before relying on a month's figures."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import (
    ASSIGNMENT_KEY,
    CITY,
    CITY_CODE,
    FACILITY,
    MONTH_OF_YEAR,
    MONTHLY_POPULATION,
    MUNICIPALITY,
    OCCUPATION,
    OFFICIAL_CITY,
    PERIOD,
    PERSON,
    PUBLIC_FLAG,
    RATE,
    YEAR,
)
from carepanel.functions.months import make_period
from carepanel.functions.rates import percentage
from carepanel.operators.joins import (
    ROWS_PER_TASK,
    Lookup,
    partition_by_key,
    join_lookups,
)
from carepanel.plans.gold import PRIVATE, build_rate_panel, is_public
from carepanel.plans.population import build_monthly_population
from carepanel.plans.silver import (
    PROFESSIONAL_INPUTS,
    STATE_CODE,
    build_professionals,
    is_managed_by_state,
)
from carepanel.session import create_local_dataframe
from carepanel.sources.tables import (
    Snapshots,
    read_snapshots,
    read_table,
    select_snapshot_as_strings,
)


def measure_population_misses(panel: DataFrame) -> DataFrame:
    """Count rate panel rows with no population match, per month and overall.

    The ``all`` row is returned even if the panel is empty.
    """
    is_missing = F.isnull(OFFICIAL_CITY)
    counts_df = (
        panel.withColumn(
            PERIOD, F.explode(F.array(make_period(YEAR, MONTH_OF_YEAR), F.lit("all")))
        )
        .groupBy(PERIOD)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_missing).alias("n_missing"),
            F.count_if(F.isnull(RATE)).alias("n_without_rate"),
            percentage(F.count_if(is_missing), F.count("*")).alias("pct_missing"),
            F.count_distinct(F.when(is_missing, F.col(CITY_CODE))).alias(
                "n_municipalities_missing"
            ),
        )
    )
    overall_df = create_local_dataframe(
        panel.sparkSession, [("all",)], f"{PERIOD} string"
    )
    return counts_df.join(overall_df, PERIOD, "full").fillna(
        0, [c for c in counts_df.columns if c.startswith("n_")]
    )


def find_unmatched_cities(panel: DataFrame) -> DataFrame:
    """Return rate panel municipalities with no population match, along with the affected months and row counts."""
    period = make_period(YEAR, MONTH_OF_YEAR)
    return (
        panel.filter(F.isnull(MONTHLY_POPULATION))
        .groupBy(CITY_CODE, CITY)
        .agg(
            F.count_distinct(period).alias("n_months"),
            F.min(period).alias("first_yyyymm"),
            F.max(period).alias("last_yyyymm"),
            F.count("*").alias("n_rows"),
        )
    )


def _snapshot_keys_with_flag(
    snapshots: Snapshots, table_name: str, key_col: str, flag_col: str
) -> DataFrame:
    """Return a snapshot's distinct keys per month, with ``flag_col`` set to true."""
    return (
        select_snapshot_as_strings(snapshots, table_name, key_col)
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )


def _facility_match_flags(snapshots: Snapshots, state: int) -> DataFrame:
    """Flag, per facility and month, whether any row is in the state and any in-state row matches a municipality."""
    facilities = select_snapshot_as_strings(
        snapshots, "facilities", FACILITY, "co_estado_gestor", "co_municipio_gestor"
    )
    municipalities = _snapshot_keys_with_flag(
        snapshots, "municipalities", MUNICIPALITY, "has_municipality"
    )
    lookup = Lookup(
        municipalities, {"co_municipio_gestor": MUNICIPALITY, PERIOD: PERIOD}, "left"
    )
    facilities = facilities.withColumn(
        "in_state", is_managed_by_state(state).eqNullSafe(True)
    ).drop("co_estado_gestor")
    return (
        join_lookups(facilities.distinct(), lookup, key_source=facilities)
        .groupBy(FACILITY, PERIOD)
        .agg(
            F.bool_or("in_state").alias("in_state"),
            F.bool_or(F.col("in_state") & F.isnotnull("has_municipality")).alias(
                "is_located"
            ),
        )
    )


def reconcile_assignments(snapshots: Snapshots, state: int = STATE_CODE) -> DataFrame:
    """Count the raw assignments kept in silver, removed as duplicates, or dropped, per month.

    Each dropped row is attributed to the first check it fails.
    """
    assignments = select_snapshot_as_strings(
        snapshots, "assignments", FACILITY, PERSON, OCCUPATION
    )
    joined_df = join_lookups(
        assignments.groupBy(*ASSIGNMENT_KEY).agg(F.count("*").alias("copies")),
        Lookup(
            _snapshot_keys_with_flag(
                snapshots, "occupations", OCCUPATION, "has_occupation"
            ),
            (OCCUPATION, PERIOD),
            "left",
        ),
        Lookup(_facility_match_flags(snapshots, state), (FACILITY, PERIOD), "left"),
        Lookup(
            _snapshot_keys_with_flag(snapshots, "professionals", PERSON, "has_person"),
            (PERSON, PERIOD),
            "left",
        ),
        key_source=assignments,
    )
    drop_reasons = {
        "n_no_occupation": F.isnull("has_occupation"),
        "n_no_facility": F.isnull("in_state"),
        "n_other_state": ~F.col("in_state"),
        "n_no_municipality": ~F.col("is_located"),
        "n_no_person": F.isnull("has_person"),
    }
    drop_reason = F.col("loss")
    row_count = F.col("copies")
    return (
        joined_df.withColumn(
            "loss",
            F.coalesce(
                *(F.when(condition, name) for name, condition in drop_reasons.items())
            ),
        )
        .groupBy(PERIOD)
        .agg(
            F.sum(row_count).alias("n_raw"),
            *(
                F.sum(F.when(drop_reason == name, row_count).otherwise(0)).alias(name)
                for name in drop_reasons
            ),
            F.sum(F.when(drop_reason.isNull(), row_count - 1).otherwise(0)).alias(
                "n_repeated"
            ),
            F.count_if(drop_reason.isNull()).alias("n_kept"),
        )
    )


def find_flag_conflicts(assignments: DataFrame) -> DataFrame:
    """Return assignment keys that have both public and non-public (private or invalid) rows."""
    n_rows = F.col("n_rows")
    n_public = F.col("n_public")
    return (
        assignments.dropna(subset=ASSIGNMENT_KEY)
        .groupBy(PERIOD, FACILITY, PERSON, OCCUPATION)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_public()).alias("n_public"),
            F.count_if(F.col(PUBLIC_FLAG) == PRIVATE).alias("n_private"),
        )
        .filter((n_public > 0) & (n_public < n_rows))
        .withColumn("n_invalid", n_rows - n_public - F.col("n_private"))
    )


def count_distinct_keys(
    assignments: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Per month: rows, distinct rows, and distinct facilities, persons and occupations, all exact.

    Rows and persons hardly repeat, so they are counted in tasks of bounded size. Facilities and occupations repeat
    often enough to collapse where they are read.
    """

    def count_rows_and_persons(df: DataFrame) -> DataFrame:
        distinct_df = df.groupBy(PERIOD, PERSON, FACILITY, OCCUPATION, PUBLIC_FLAG).agg(
            F.count("*").alias("copies")
        )
        persons_df = distinct_df.groupBy(PERIOD, PERSON).agg(
            F.sum("copies").alias("copies"), F.count("*").alias("different")
        )
        return persons_df.groupBy(PERIOD).agg(
            F.sum("copies").alias("n_rows"),
            F.sum("different").alias("n_distinct_rows"),
            F.count(PERSON).alias("n_persons"),
        )

    count_dfs = [
        count_rows_and_persons(df)
        for df in partition_by_key(assignments, (PERIOD, PERSON), rows_per_task)
    ]
    for name, column in (("n_facilities", FACILITY), ("n_occupations", OCCUPATION)):
        count_dfs.append(
            assignments.groupBy(PERIOD).agg(F.count_distinct(column).alias(name))
        )
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    count_cols = (
        "n_rows",
        "n_distinct_rows",
        "n_facilities",
        "n_persons",
        "n_occupations",
    )
    return unioned_df.groupBy(PERIOD).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )


def _rate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    professionals = build_professionals(
        read_snapshots(spark, data_dir, PROFESSIONAL_INPUTS)
    )
    return build_rate_panel(
        professionals,
        build_monthly_population(read_table(spark, data_dir, "population_wide")),
    )


def population_miss_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of gold rate panel rows with no population to use as the rate denominator."""
    return measure_population_misses(_rate_panel(spark, data_dir))


def unmatched_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List municipalities with doctors but no population data, for follow-up with the statistics office."""
    return find_unmatched_cities(_rate_panel(spark, data_dir))


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile assignment row counts between the raw snapshots and the silver layer."""
    return reconcile_assignments(read_snapshots(spark, data_dir, PROFESSIONAL_INPUTS))


def assignment_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate assignments with conflicting public flags, where the headcount depends on which row is kept."""
    return find_flag_conflicts(read_table(spark, data_dir, "assignments"))


def snapshot_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct keys in each raw assignment snapshot to detect incomplete or duplicated months."""
    return count_distinct_keys(read_table(spark, data_dir, "assignments"))
