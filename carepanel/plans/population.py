"""Build the monthly population (the rate denominator) from the statistics office's wide table of yearly estimates."""

from pyspark.sql import DataFrame, SparkSession

from carepanel.columns import (
    CITY,
    CITY_CODE,
    FULL_CITY_CODE,
    GROWTH,
    MONTH_OF_YEAR,
    MONTHLY_POPULATION,
    OFFICIAL_CITY,
    POPULATION,
    YEAR,
)
from carepanel.functions.numbers import local_number, whole_number, without_check_digit
from carepanel.functions.text import ascii_name
from carepanel.operators.conform import require_columns
from carepanel.operators.repair import repair_digits, repair_scale, unpivot_years
from carepanel.operators.resample import (
    densify_years,
    impute_geometric,
    monthly_geometric,
    monthly_linear,
)
from carepanel.operators.series import TimeSeries
from carepanel.session import estimate_compute_partitions
from carepanel.sources.lake import Lake
from carepanel.sources.tables import read_table

_KEY = (FULL_CITY_CODE,)
_REGION = ("co_uf", "no_uf", "no_regiao")
_ATTRIBUTES = (CITY, *_REGION)


def clean_estimates(wide: DataFrame, attributes: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot to one row per municipality and year, parse the estimates, and repair scale errors and missing digits."""
    id_columns = (*_KEY, *attributes)
    unpivoted = unpivot_years(
        require_columns(wide, id_columns, "population_wide"), id_columns, "raw_value"
    )
    parsed = unpivoted.withColumn(POPULATION, local_number("raw_value"))
    # The only shuffle in the monthly population plan. Each row later explodes into twelve, so keep partitions small.
    repartitioned = repair_scale(parsed, POPULATION).repartition(
        estimate_compute_partitions(wide), *_KEY
    )
    return repair_digits(repartitioned, _KEY, POPULATION)


def impute_yearly_population(wide: DataFrame) -> DataFrame:
    """Return one row per municipality and year, interpolating missing and unparseable estimates."""
    yearly = clean_estimates(wide, _ATTRIBUTES).select(
        *_KEY, YEAR, *_ATTRIBUTES, POPULATION
    )
    return impute_geometric(densify_years(yearly, _KEY, POPULATION), _KEY, POPULATION)


def build_monthly_population(wide: DataFrame) -> DataFrame:
    """Compute population and growth per municipality and month, keyed by the registry's municipality code."""
    require_columns(wide, (*_KEY, *_ATTRIBUTES), "population_wide")
    normalized = wide.withColumns(
        {
            FULL_CITY_CODE: without_check_digit(FULL_CITY_CODE),
            CITY: ascii_name(CITY),
            "co_uf": whole_number("co_uf"),
        }
    )
    yearly = impute_yearly_population(normalized).withColumnsRenamed(
        {FULL_CITY_CODE: CITY_CODE, CITY: OFFICIAL_CITY}
    )
    series = TimeSeries([CITY_CODE], YEAR, MONTH_OF_YEAR)
    return monthly_geometric(
        yearly, [CITY_CODE], POPULATION, MONTHLY_POPULATION
    ).select(
        CITY_CODE,
        YEAR,
        MONTH_OF_YEAR,
        OFFICIAL_CITY,
        *_REGION,
        POPULATION,
        "imputed",
        MONTHLY_POPULATION,
        series.change(MONTHLY_POPULATION).alias("growth_abs"),
        series.relative_change(MONTHLY_POPULATION).alias(GROWTH),
    )


def store_population(wide: DataFrame, lake: Lake, compression: str = "snappy") -> None:
    """Overwrite the gold monthly population table."""
    lake.population.replace(build_monthly_population(wide), compression)


def population_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned yearly estimates with their raw values and repair flags."""
    return clean_estimates(read_table(spark, data_dir, "population_wide"))


def population_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled yearly population per municipality, with imputed years flagged."""
    return impute_yearly_population(read_table(spark, data_dir, "population_wide"))


def population_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly population and its growth to gold and read the table back."""
    lake = Lake.scratch(spark)
    store_population(read_table(spark, data_dir, "population_wide"), lake)
    return lake.population.read()


def population_monthly_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate the monthly population, with both constant and linear extrapolation for the last year."""
    return monthly_linear(population_cleaned(spark, data_dir), _KEY, POPULATION)
