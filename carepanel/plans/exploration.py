"""Exploratory queries on the rate panel: trends, rankings, city views, and cohort exports for analysts."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import (
    CITY,
    DOCTORS,
    MONTH,
    MONTH_OF_YEAR,
    MONTHLY_POPULATION,
    OFFICIAL_CITY,
    PANEL_KEY,
    POPULATION,
    RATE,
    SERIES_KEY,
    SPECIALTY,
    YEAR,
)
from carepanel.functions.text import name_key
from carepanel.operators.conform import available_columns
from carepanel.operators.ranking import RANK, top_k, top_k_per_group
from carepanel.plans.panel import (
    IMPLAUSIBLE_RATE,
    LARGE_CITY_POPULATION,
    is_ordinary_city,
    is_reportable,
    read_panel,
)
from carepanel.session import run_concurrently
from carepanel.sources.formats import read_extract, write_extract
from carepanel.sources.lake import Lake

# Default specialties for city views, mapped to their pivot column names.
CORE_SPECIALTIES = {
    "MEDICO CLINICO": "rate_clinico",
    "MEDICO GINECOLOGISTA E OBSTETRA": "rate_ginecologista",
}


def _filter_large_reportable_cities(panel: DataFrame) -> DataFrame:
    return panel.filter(is_reportable() & (F.col(POPULATION) > LARGE_CITY_POPULATION))


def find_outliers(panel: DataFrame, threshold: float = IMPLAUSIBLE_RATE) -> DataFrame:
    """Return the rows whose rate is at least ``threshold``."""
    outliers = panel.filter(F.col(RATE) >= threshold)
    return outliers.select(
        *SERIES_KEY, YEAR, MONTH_OF_YEAR, CITY, DOCTORS, MONTHLY_POPULATION, RATE
    )


def monthly_trend(panel: DataFrame) -> DataFrame:
    """Compute the monthly mean rate across ordinary cities, not weighted by population."""
    by_month = panel.filter(is_ordinary_city()).groupBy(MONTH)
    return by_month.agg(F.count(RATE).alias("n_rates"), F.avg(RATE).alias("mean_rate"))


def months_per_city(panel: DataFrame) -> DataFrame:
    """Return the distinct month count and the first and last month of each large growing city, grouped by name."""
    by_city = _filter_large_reportable_cities(panel).groupBy(CITY)
    coverage = by_city.agg(
        F.count_distinct(MONTH).alias("n_months"),
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
    )
    return coverage.withColumn("has_24_months", F.col("n_months") >= 24)


def rank_specialties(panel: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` specialties by row count."""
    return top_k(
        panel.groupBy(SPECIALTY).agg(F.count("*").alias("n_rows")),
        [F.desc("n_rows"), SPECIALTY],
        k,
    )


def rank_cities(panel: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` large growing cities by mean rate. Means that differ only by floating-point error tie."""
    by_city = (
        _filter_large_reportable_cities(panel)
        .filter(F.isnotnull(OFFICIAL_CITY))
        .groupBy(OFFICIAL_CITY)
    )
    means = by_city.agg(F.count("*").alias("n_rows"), F.avg(RATE).alias("mean_rate"))
    return top_k(means, [F.round("mean_rate", 12).desc(), OFFICIAL_CITY], k)


def look_up_city(
    panel: DataFrame, city: str, specialties: Sequence[str] = tuple(CORE_SPECIALTIES)
) -> DataFrame:
    """Return a city's rows for the given specialties, ignoring case and surrounding whitespace in its name."""
    rows = panel.filter(
        F.col(SPECIALTY).isin(*specialties) & (name_key(CITY) == name_key(F.lit(city)))
    )
    return rows.select(*PANEL_KEY, CITY, DOCTORS, MONTHLY_POPULATION, RATE)


def _population_column(panel: DataFrame) -> str:
    """Return the name of the monthly population column, falling back to the yearly one if it is missing."""
    return (available_columns(panel, [MONTHLY_POPULATION]) or [POPULATION])[0]


def population_by_city(panel: DataFrame) -> DataFrame:
    """Return the population per city and month, deduplicated across specialties."""
    by_city_month = panel.filter(F.isnotnull(CITY)).groupBy(
        name_key(CITY).alias("city"), MONTH
    )
    return by_city_month.agg(F.max(_population_column(panel)).alias(MONTHLY_POPULATION))


def pivot_specialties(
    panel: DataFrame, specialties: Mapping[str, str] = CORE_SPECIALTIES
) -> DataFrame:
    """Pivot to one row per city and month, with a mean rate column for each specialty and the population."""
    rates = [
        F.avg(F.when(F.col(SPECIALTY) == value, F.col(RATE))).alias(alias)
        for value, alias in specialties.items()
    ]
    return (
        panel.filter(F.isnotnull(CITY) & F.col(SPECIALTY).isin(*specialties))
        .groupBy(name_key(CITY).alias("city"), MONTH)
        .agg(*rates, F.max(_population_column(panel)).alias(MONTHLY_POPULATION))
    )


def best_staffed_specialties(panel: DataFrame, k: int = 6) -> DataFrame:
    """Return the monthly rates of each city's top ``k`` specialties by mean monthly rate."""
    monthly = (
        panel.dropna(subset=[CITY, RATE])
        .groupBy(name_key(CITY).alias("city"), SPECIALTY, MONTH)
        .agg(F.avg(RATE).alias("monthly_rate"))
    )
    overall = monthly.groupBy("city", SPECIALTY).agg(
        F.avg("monthly_rate").alias("overall_rate")
    )
    top_specialties = top_k_per_group(
        overall, ["city"], [F.round("overall_rate", 9).desc(), SPECIALTY], k
    )
    return monthly.join(top_specialties, ["city", SPECIALTY]).select(
        *monthly.columns, "overall_rate", RANK
    )


def export_cohorts(panel: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the CSV exports of growing cities above and below 100,000 inhabitants, and read them back."""
    reportable = panel.filter(is_reportable())
    population = F.col(POPULATION)
    cohorts = {
        "above_100k": population > LARGE_CITY_POPULATION,
        "below_100k": population < LARGE_CITY_POPULATION,
    }

    def export(cohort: str) -> DataFrame:
        path = lake.export(f"{cohort}.csv").uri
        write_extract(reportable.filter(cohorts[cohort]), path)
        return read_extract(lake.spark, path, schema=panel.schema).select(
            F.lit(cohort).alias("cohort"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(lake.spark, [partial(export, cohort) for cohort in cohorts]),
    )


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows with an implausible rate of ten or more doctors per 1,000 inhabitants."""
    return find_outliers(read_panel(spark, data_dir))


def monthly_mean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall monthly trend of the doctor rate."""
    return monthly_trend(read_panel(spark, data_dir))


def city_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each large growing city's month coverage and whether it has the two years that a model needs."""
    return months_per_city(read_panel(spark, data_dir))


def top_specialties_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 specialties present in the most city-months."""
    return rank_specialties(read_panel(spark, data_dir))


def top_cities_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 large growing cities by mean doctor rate."""
    return rank_cities(read_panel(spark, data_dir))


def city_series_lookup(
    spark: SparkSession, data_dir: str, city: str = " Sao Paulo "
) -> DataFrame:
    """Return one city's monthly time series for the core specialties."""
    return look_up_city(read_panel(spark, data_dir), city)


def city_specialty_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pivoted core specialty rates and the population per city and month."""
    return pivot_specialties(read_panel(spark, data_dir))


def city_population_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's monthly population, as context for its rates."""
    return population_by_city(read_panel(spark, data_dir))


def city_top_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly rates of each city's top six specialties by mean rate."""
    return best_staffed_specialties(read_panel(spark, data_dir))


def cohort_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the large and small growing city cohorts to CSV and return the rows as analysts would read them."""
    return export_cohorts(read_panel(spark, data_dir), Lake.scratch(spark))
