"""Feature tables for model training, derived from the dated rate panel.

Cohort filters are always applied first, so lags and rolling means span a series' remaining rows, not calendar months.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import (
    CITY,
    CITY_CODE,
    DOCTORS,
    GROWTH,
    MONTH,
    MONTHLY_POPULATION,
    PANEL_KEY,
    POPULATION,
    RATE,
    SERIES_KEY,
    SPECIALTY,
)
from carepanel.functions.arrays import array_mean
from carepanel.functions.bands import CITY_SIZE_BANDS, RATE_BANDS
from carepanel.functions.months import encode_cyclical_month
from carepanel.models.encoding import Scaler, encode_one_hot
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.operators.quantiles import exact_quantiles
from carepanel.operators.splits import (
    SPLIT,
    is_training,
    split_by_months,
    split_by_rows,
    split_last_months,
)
from carepanel.plans.panel import (
    IMPLAUSIBLE_RATE,
    SHORTAGE_RATE,
    is_large_growing_city,
    is_ordinary_city,
    rate_series,
    read_panel,
)
from carepanel.session import materialize

SIZE_BAND = "pop_bucket"
ROLLING_ROWS = (3, 6, 12, 24)

RATE_MODEL_MIN_POPULATION = 50_000
RATE_FACTORS = (CITY, SPECIALTY)
RATE_FEATURES = (MONTHLY_POPULATION, GROWTH, "lag1", "rolling3", "time_index")

# The panel columns required by the shortage features and forecasts.
COHORT_COLUMNS = (
    *PANEL_KEY,
    CITY,
    DOCTORS,
    POPULATION,
    MONTHLY_POPULATION,
    "growth_abs",
    GROWTH,
    RATE,
)
NEXT_RATE = "y_next"
SHORTAGE_FEATURES = (
    "lag1",
    "lag2",
    "lag3",
    "rolling6",
    "diff1",
    POPULATION,
    GROWTH,
    "mes_sin",
    "mes_cos",
)
VALIDATION_OFFSET = 6
# Quantile of the training rates to use when the shortage threshold is learned from the data.
SHORTAGE_QUANTILE = 0.25

CITY_MODEL_MIN_MONTHS = 24


def with_rolling_means(panel: DataFrame) -> DataFrame:
    """Filter to ordinary cities and add the size band, time index, lagged rate and rolling means."""
    series = rate_series()
    return panel.filter(is_ordinary_city()).withColumns(
        {
            SIZE_BAND: CITY_SIZE_BANDS.label(POPULATION),
            "time_index": series.position(),
            "lag1": series.lag(RATE),
            **{
                f"rolling{window_size}": series.rolling_mean(RATE, window_size)
                for window_size in ROLLING_ROWS
            },
        }
    )


def with_bands(panel: DataFrame) -> DataFrame:
    """Filter to ordinary cities and add the population and rate bands."""
    bands = {
        SIZE_BAND: CITY_SIZE_BANDS.label(POPULATION),
        "prof_bucket": RATE_BANDS.label(RATE),
    }
    return panel.filter(is_ordinary_city()).withColumns(bands)


def derive_rate_features(
    cohort: DataFrame, *cohort_keys: str, past_only: bool = False
) -> DataFrame:
    """Derive rate model features for one cohort, or several keyed by ``cohort_keys``, dropping incomplete rows.

    ``rolling3`` includes the current rate, which suits a descriptive fit but leaks the target into a forecast;
    ``past_only`` uses the three preceding rates instead.
    """
    series = rate_series(*cohort_keys)
    plausible = cohort.filter(is_ordinary_city() & (F.col(RATE) <= IMPLAUSIBLE_RATE))
    return plausible.select(
        *cohort_keys,
        *PANEL_KEY,
        CITY,
        MONTHLY_POPULATION,
        GROWTH,
        RATE,
        series.position().alias("time_index"),
        series.lag(RATE).alias("lag1"),
        series.rolling_mean(RATE, 3, past_only).alias("rolling3"),
    ).dropna(subset=[CITY, *RATE_FEATURES])


def build_rate_training_set(panel: DataFrame, past_only: bool = False) -> DataFrame:
    """Materialize the rate model features for cities of 50,000 or more and split them 80/20 by month."""
    cohort = panel.filter(F.col(MONTHLY_POPULATION) >= RATE_MODEL_MIN_POPULATION)
    return split_by_months(
        materialize(derive_rate_features(cohort, past_only=past_only)), MONTH
    )


def derive_banded_features(panel: DataFrame) -> DataFrame:
    """Derive features for ordinary cities in every size band, dropping incomplete rows but keeping rate outliers."""
    features = with_rolling_means(panel).select(
        *PANEL_KEY, CITY, SIZE_BAND, RATE, *RATE_FEATURES
    )
    return features.dropna(subset=[CITY, SIZE_BAND, *RATE_FEATURES])


def build_city_training_set(
    panel: DataFrame, min_months: int = CITY_MODEL_MIN_MONTHS
) -> DataFrame:
    """Build banded features for city names with at least ``min_months`` months, split 80/20 by time per city."""
    features = materialize(derive_banded_features(panel))
    eligible = (
        features.groupBy(CITY)
        .agg(F.count_distinct(MONTH).alias("n_months"))
        .filter(F.col("n_months") >= min_months)
    )
    filtered = join_lookups(
        features, Lookup(eligible.select(CITY), [CITY], "left_semi")
    )
    return split_by_rows(
        filtered, [CITY], [MONTH, SPECIALTY, CITY_CODE]
    ).withColumnRenamed("row_no_total", "n_city_rows")


def derive_shortage_features(panel: DataFrame) -> DataFrame:
    """Derive lag, difference, trailing mean and seasonal features for large growing cities, without look-ahead."""
    series = rate_series()
    sine, cosine = encode_cyclical_month(MONTH)
    return panel.filter(is_large_growing_city()).select(
        *COHORT_COLUMNS,
        *(series.lag(RATE, offset).alias(f"lag{offset}") for offset in (1, 2, 3)),
        series.change(RATE).alias("diff1"),
        series.rolling_mean(RATE, 6, past_only=True).alias("rolling6"),
        sine.alias("mes_sin"),
        cosine.alias("mes_cos"),
        (F.col(MONTHLY_POPULATION) * F.col(GROWTH)).alias("pop_growth_interaction"),
    )


def is_shortage(rate_column: str, threshold: float = SHORTAGE_RATE) -> Column:
    return F.col(rate_column) < threshold


def build_shortage_training_set(
    panel: DataFrame, threshold: float = SHORTAGE_RATE
) -> DataFrame:
    """Materialize complete feature rows with the next rate and label them with a shortage ``target``.

    The last months are held out for validation. A series' last row has no next rate, so it is dropped, not labelled.
    """
    features = derive_shortage_features(panel).withColumn(
        NEXT_RATE, rate_series().lead(RATE)
    )
    complete = features.select(*PANEL_KEY, *SHORTAGE_FEATURES, NEXT_RATE).dropna(
        subset=[*SHORTAGE_FEATURES, NEXT_RATE]
    )
    return split_last_months(
        label_shortages(materialize(complete), threshold), MONTH, VALIDATION_OFFSET
    )


def label_shortages(df: DataFrame, threshold: float) -> DataFrame:
    return df.withColumn("target", is_shortage(NEXT_RATE, threshold).cast("int"))


def training_quantile(
    training_set: DataFrame, quantile: float = SHORTAGE_QUANTILE
) -> float:
    """Return a quantile of the training split's next rate, as a threshold that keeps shortages the minority class.

    Validation rows are excluded. Falls back to the fixed threshold if there are no training rows.
    """
    row = exact_quantiles(
        training_set.filter(is_training()), [], NEXT_RATE, {"threshold": quantile}
    ).first()
    return row.threshold if row else SHORTAGE_RATE


def with_positive_weight(training_set: DataFrame) -> DataFrame:
    """Add ``pos_weight``, the ratio of negative to positive training rows, to balance the classes."""
    n_positives = F.count_if(F.col("target") == 1)
    weight = training_set.filter(is_training()).agg(
        (F.count("*") - n_positives) / (n_positives + 1e-9)
    )
    return training_set.withColumn("pos_weight", F.lit(weight.first()[0]))


def summarize_series(panel: DataFrame, n_recent: int = 6) -> DataFrame:
    """Return each series' last row, last ``n_recent`` rates, and last non-null population and growth (default zero)."""
    series = rate_series()
    state = series.latest_state(
        panel,
        [RATE],
        n_recent,
        last_month=F.max(MONTH),
        no_municipio=series.of_last_row(CITY),
        last_rate=series.of_last_row(RATE),
        populacao_mensal=series.of_last_row(MONTHLY_POPULATION),
        n_rates=F.count(RATE),
        populacao=F.coalesce(series.last_non_null(POPULATION), F.lit(0)),
        growth_pct=F.coalesce(series.last_non_null(GROWTH), F.lit(0.0)),
    )
    state = state.withColumnRenamed(f"recent_{RATE}", "recent_rates")
    return state.withColumn("recent_mean", array_mean("recent_rates"))


def rolling_rate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling mean rates over 3, 6, 12 and 24 rows for every ordinary city's series."""
    mean_columns = [f"rolling{window_size}" for window_size in ROLLING_ROWS]
    return with_rolling_means(read_panel(spark, data_dir)).select(
        *PANEL_KEY, RATE, "time_index", "lag1", *mean_columns
    )


def panel_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every ordinary city's rows with a city size band and a rate band."""
    return with_bands(read_panel(spark, data_dir)).select(
        *PANEL_KEY, POPULATION, RATE, SIZE_BAND, "prof_bucket"
    )


def size_band_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ordinary city's rates with the size band one-hot encoded, for tools that need numeric input."""
    banded = with_bands(read_panel(spark, data_dir)).select(*PANEL_KEY, RATE, SIZE_BAND)
    return banded.withColumns(CITY_SIZE_BANDS.indicators(SIZE_BAND, "pop_")).drop(
        SIZE_BAND
    )


def rate_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train/test dataset for the pooled rate model."""
    return build_rate_training_set(read_panel(spark, data_dir))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the rate model's rows as sparse vectors: fitted city and specialty one-hot indices plus numeric values."""
    dataset = build_rate_training_set(read_panel(spark, data_dir))
    encoded = encode_one_hot(
        dataset,
        dataset.filter(is_training()),
        {CITY: "city_slot", SPECIALTY: "specialty_slot"},
    )
    return encoded.select(
        *PANEL_KEY,
        SPLIT,
        (F.col("n_slots") + len(RATE_FEATURES)).alias("vector_size"),
        "city_slot",
        "specialty_slot",
        F.array(*(F.col(feature).cast("double") for feature in RATE_FEATURES)).alias(
            "numeric_values"
        ),
    )


def city_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-city models' train/test split, for cities with at least two years of usable rows."""
    return build_city_training_set(read_panel(spark, data_dir)).select(
        *PANEL_KEY, CITY, "row_no", "n_city_rows", SPLIT
    )


def shortage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecasting features for the large growing cities."""
    return derive_shortage_features(read_panel(spark, data_dir))


def shortage_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled, split and class-weighted training set for both shortage alert models."""
    return with_positive_weight(
        build_shortage_training_set(read_panel(spark, data_dir))
    )


def quartile_shortage_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert models' dataset, labelling next rates below the training split's lower quartile as shortages."""
    dataset = build_shortage_training_set(read_panel(spark, data_dir))
    threshold = training_quantile(dataset)
    return with_positive_weight(label_shortages(dataset, threshold)).withColumn(
        "threshold", F.lit(threshold)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the shortage features to z-scores, fitting on the training split only to avoid data leakage."""
    dataset = build_shortage_training_set(read_panel(spark, data_dir))
    scaled = Scaler.fit(dataset.filter(is_training()), SHORTAGE_FEATURES).scaled()
    z_scores = (
        F.when(F.abs(z) < 1e-9, 0.0).otherwise(z).alias(f"z_{name}")
        for name, z in scaled.items()
    )
    return dataset.select(*PANEL_KEY, SPLIT, *z_scores)


def series_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every series, the starting point for forecasts."""
    return summarize_series(read_panel(spark, data_dir)).select(
        *SERIES_KEY,
        "last_month",
        CITY,
        "last_rate",
        "n_rates",
        "recent_rates",
        "recent_mean",
        POPULATION,
        GROWTH,
    )
