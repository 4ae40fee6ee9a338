"""Statistical profiles of the rate panel: null counts, summary statistics, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import CITY, DOCTORS, GROWTH, POPULATION, RATE, SPECIALTY
from carepanel.functions.bands import CITY_SIZE_BANDS, RATE_BANDS
from carepanel.operators.correlation import (
    correlate_columns,
    correlate_indicators,
    correlate_with_categories,
)
from carepanel.operators.distributions import (
    box_summary,
    density_curve,
    histograms,
    shares_below,
)
from carepanel.operators.profiling import count_nulls, summarize_numeric_columns
from carepanel.operators.quantiles import approximate_quantiles
from carepanel.plans.features import (
    ROLLING_ROWS,
    SIZE_BAND,
    derive_shortage_features,
    is_shortage,
    with_bands,
    with_rolling_means,
)
from carepanel.plans.panel import (
    LARGE_CITY_POPULATION,
    SHORTAGE_RATE,
    is_growing_city,
    is_ordinary_city,
    read_panel,
)
from carepanel.sources.tables import read_table

# Population bounds for the city sizes profiled separately, and the rate threshold for a severe shortage.
SMALL_CITY_POPULATION = 20_000
MID_CITY_POPULATION_RANGE = (50_000, 200_000)
SEVERE_SHORTAGE_RATE = 0.2

_BASIC_MEASURES = (POPULATION, GROWTH, DOCTORS, RATE)
_BAND_MEASURES = (
    RATE,
    GROWTH,
    "time_index",
    "lag1",
    *(f"rolling{window}" for window in ROLLING_ROWS),
)
_FORECAST_MEASURES = (
    "growth_abs",
    "mes_sin",
    "mes_cos",
    "lag2",
    "lag3",
    "diff1",
    "rolling6",
    "pop_growth_interaction",
)


def _read_ordinary_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_panel(spark, data_dir).filter(is_ordinary_city())


def city_sizes(panel: DataFrame) -> DataFrame:
    """Return the maximum population per city name, over ``all`` rows and in the ``small`` and ``middle`` ranges."""
    population = F.col(POPULATION)
    is_mid_sized = (population >= MID_CITY_POPULATION_RANGE[0]) & (
        population < MID_CITY_POPULATION_RANGE[1]
    )
    return (
        panel.filter(F.isnotnull(CITY))
        .groupBy(CITY)
        .agg(
            F.max(population).alias("all"),
            F.max(F.when(population <= SMALL_CITY_POPULATION, population)).alias(
                "small"
            ),
            F.max(F.when(is_mid_sized, population)).alias("middle"),
        )
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the rate panel."""
    return count_nulls(read_table(spark, data_dir, "rate_history"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric column of the rate panel."""
    return summarize_numeric_columns(read_table(spark, data_dir, "rate_history"))


def rate_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute rate histograms for ordinary cities, overall and within the shortage range."""
    scopes = {"all": F.col(RATE), "below_half": F.when(is_shortage(RATE), F.col(RATE))}
    return histograms(_read_ordinary_cities(spark, data_dir), scopes, bins)


def city_population_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute population histograms for ordinary cities, overall and for the small and mid-sized subsets."""
    sizes_df = city_sizes(_read_ordinary_cities(spark, data_dir)).drop(CITY)
    return histograms(
        sizes_df, {scope: F.col(scope) for scope in sizes_df.columns}, bins
    )


def rate_density_curve(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of ordinary cities' rates in the shortage range."""
    return density_curve(
        _read_ordinary_cities(spark, data_dir).filter(is_shortage(RATE)),
        RATE,
        points,
        "rate_point",
    )


def share_below_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rates that are shortages, of shortages that are severe, and of cities that are small."""
    df = _read_ordinary_cities(spark, data_dir)
    rate = F.col(RATE)
    rate_limits = {
        "rate": (rate, SHORTAGE_RATE),
        "low_rate": (F.when(is_shortage(RATE), rate), SEVERE_SHORTAGE_RATE),
    }
    size_limits = {"city_population": (F.col("all"), SMALL_CITY_POPULATION)}
    return shares_below(df, rate_limits).union(
        shares_below(city_sizes(df), size_limits)
    )


def rate_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per city size band for rates in the shortage range."""
    return box_summary(
        with_bands(read_panel(spark, data_dir)).filter(is_shortage(RATE)),
        [SIZE_BAND],
        RATE,
    )


def approx_specialty_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rate quartiles per specialty in one pass over the full panel; cheaper than exact thresholds."""
    approx_df = approximate_quantiles(
        read_panel(spark, data_dir), [SPECIALTY], RATE, (0.25, 0.5, 0.75)
    )
    quartiles_df = approx_df.select(
        SPECIALTY, "n_values", F.posexplode("quantiles").alias("place", "approx_rate")
    )
    return quartiles_df.select(
        SPECIALTY,
        (F.col("place") + 1).alias("quartile"),
        F.col("n_values").alias("n_rates"),
        "approx_rate",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of population, growth, headcount and rate for small growing cities."""
    cohort_df = read_panel(spark, data_dir).filter(
        is_growing_city() & (F.col(POPULATION) < LARGE_CITY_POPULATION)
    )
    return correlate_columns(cohort_df, _BASIC_MEASURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the large-city forecasting features to identify redundant ones."""
    features_df = derive_shortage_features(read_panel(spark, data_dir))
    return correlate_columns(features_df, (*_BASIC_MEASURES, *_FORECAST_MEASURES))


def bucket_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city size band indicator with the rate and its history."""
    df = with_rolling_means(read_panel(spark, data_dir))
    return correlate_indicators(df, SIZE_BAND, CITY_SIZE_BANDS.labels, _BAND_MEASURES)


def _read_mid_city_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shortage rows with a positive rate and a population in [20,000, 200,000).

    Lags and rolling means are computed over all rows before filtering.
    """
    is_mid_sized = (F.col(POPULATION) >= SMALL_CITY_POPULATION) & (
        F.col(POPULATION) < MID_CITY_POPULATION_RANGE[1]
    )
    return with_rolling_means(read_panel(spark, data_dir)).filter(
        is_mid_sized & (F.col(RATE) > 0) & is_shortage(RATE)
    )


def shortage_size_band_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city size band indicator with the rate and its history for shortages in mid-sized cities."""
    df = _read_mid_city_shortages(spark, data_dir)
    return correlate_indicators(df, SIZE_BAND, CITY_SIZE_BANDS.labels, _BAND_MEASURES)


def shortage_rate_band_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each rate band indicator with growth and rate history for shortages in mid-sized cities."""
    df = _read_mid_city_shortages(spark, data_dir).withColumn(
        "prof_bucket", RATE_BANDS.label(RATE)
    )
    return correlate_indicators(df, "prof_bucket", RATE_BANDS.labels, _BAND_MEASURES)


def mid_city_band_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two full correlation matrices for shortages in mid-sized cities.

    One covers rate history and size bands; the other covers rate history and rate bands.
    """
    df = _read_mid_city_shortages(spark, data_dir).withColumn(
        "prof_bucket", RATE_BANDS.label(RATE)
    )
    bands = {SIZE_BAND: CITY_SIZE_BANDS.labels, "prof_bucket": RATE_BANDS.labels}
    return correlate_with_categories(
        df, _BAND_MEASURES, bands, "bucket_"
    ).withColumnRenamed("category", "band_kind")
