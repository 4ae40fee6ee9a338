"""Weighted quantile binning of numeric features, using the same candidate splits as Spark ML's trees."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepanel.models.batches import lists_to_matrix

_MIN_SAMPLE_ROWS = 10_000


def find_bin_edges(
    examples: DataFrame, weight_col: str, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute bin edges for each element of the ``features`` array from a sample of about ``max_bins`` squared rows."""
    n_rows, total_weight = examples.agg(
        F.count("*"), F.sum(weight_col).cast("double")
    ).first()
    fraction = min(max(max_bins**2, _MIN_SAMPLE_ROWS) / n_rows, 1.0)
    sample = _sample_rows(
        examples.select(F.col(weight_col).cast("double"), "features"), fraction, seed
    ).toArrow()
    weights = sample.column(0).to_numpy()
    return [
        _compute_feature_edges(values, weights, fraction * total_weight, max_bins)
        for values in lists_to_matrix(sample.column(1)).T
    ]


def to_bins(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Convert a feature matrix to bin indices of shape (features, rows). A value on an edge goes to the lower bin."""
    bin_indices = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, values.T, strict=True)
    ]
    return np.array(bin_indices, np.min_scalar_type(max(map(len, edges))))


def _sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as Spark ML for this seed. ``DataFrame.sample`` would pick others and change the edges."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, df._jdf.schema()), spark
    )


def _compute_feature_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, max_bins: int
) -> np.ndarray:
    """Compute one feature's bin edges. Zero is weighted by ``expected_weight`` minus the weight of nonzero values."""
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 100 * len(values) * np.finfo(
        float
    ).eps:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, value_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    cumulative_weights = np.bincount(value_indices, weights).cumsum().tolist()
    edges = []
    target_weight = expected_weight / max_bins
    for midpoint, current_weight, next_weight in zip(
        midpoints.tolist(), cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            edges.append(midpoint)
            target_weight += expected_weight / max_bins
    return np.array(edges)
