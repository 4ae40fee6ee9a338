"""Ridge regression on standardised features, with the penalty chosen by exact leave-one-out error.

A row's leave-one-out residual is its residual divided by one minus its leverage, and the moments of an expanding
training window can be merged from per-period moments. Any number of rows, penalties and refits therefore takes three
passes, which shuffle only aggregates: the means, the scatter matrices and the errors.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.models.batches import batch_to_matrix, sum_over_batches
from carepanel.models.encoding import Scaler

# Log-spaced from 0.001 to 1,000.
ALPHAS = tuple(10 ** (-3 + 0.3 * step) for step in range(21))

# Errors within this relative tolerance of the minimum are tied. Ties go to the first penalty.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RidgeModel:
    """A ridge model fitted with ``alphas[chosen]``, and the leave-one-out mean squared error of each alpha."""

    scaler: Scaler
    intercept: float
    slopes: tuple[float, ...]
    alphas: tuple[float, ...]
    loo_errors: tuple[float, ...]
    chosen: int

    def predict(self, values: Mapping[str, Column] | None = None) -> Column:
        """Return the prediction. Unscaled features come from ``values``, falling back to columns of the same name."""
        scaled = self.scaler.scaled(values).values()
        return sum(
            (feature * slope for feature, slope in zip(scaled, self.slopes)),
            F.lit(self.intercept),
        )


@dataclass(frozen=True)
class _Moments:
    """Sufficient statistics for fitting a set of rows. Columns are the features followed by the target."""

    n_rows: int
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: _Moments) -> _Moments:
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        return _Moments(
            n_rows,
            self.means + delta * (other.n_rows / n_rows),
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n_rows * other.n_rows / n_rows),
        )


class _RegularizationPath:
    """Ridge solutions for one training set across all penalties."""

    def __init__(self, moments: _Moments, alphas: Sequence[float]):
        has_variance = (moments.lows < moments.highs) & (np.diag(moments.scatter) > 0)
        self.n_rows = moments.n_rows
        self.alphas = tuple(alphas)
        self.means = np.where(has_variance, moments.means, moments.lows)
        self.units = np.append(
            np.where(
                has_variance, np.sqrt(np.diag(moments.scatter) / self.n_rows), 1.0
            )[:-1],
            1.0,
        )
        scatter = moments.scatter * np.outer(
            has_variance / self.units, has_variance / self.units
        )
        eigenvalues, self.directions = np.linalg.eigh(scatter[:-1, :-1])
        self.shrinkage = 1 / np.add.outer(np.maximum(eigenvalues, 0), alphas)
        slopes = self.directions @ (
            self.shrinkage * (self.directions.T @ scatter[:-1, -1:])
        )
        self.slopes = np.where(has_variance[:-1, None], slopes, 0.0)

    def squared_loo_errors(self, rows: np.ndarray) -> np.ndarray:
        """Sum the squared leave-one-out errors over a batch of training rows, for each penalty."""
        x, y = np.hsplit((rows - self.means) / self.units, [-1])
        leverage = 1 / self.n_rows + (x @ self.directions) ** 2 @ self.shrinkage
        return (((y - x @ self.slopes) / (1 - leverage)) ** 2).sum(axis=0)

    def best(self, features: Sequence[str], squared_errors: np.ndarray) -> RidgeModel:
        mse = squared_errors / self.n_rows
        best_index = int(np.argmax(mse <= mse.min() * (1 + _TIE_TOLERANCE)))
        *means, intercept = self.means.tolist()
        scaler = Scaler(
            tuple(features), tuple(means), tuple(self.units[:-1].tolist()), self.n_rows
        )
        slopes = tuple(self.slopes[:, best_index].tolist())
        return RidgeModel(
            scaler, intercept, slopes, self.alphas, tuple(mse.tolist()), best_index
        )


def fit_ridge(
    training_df: DataFrame,
    target: str,
    features: Sequence[str],
    alphas: Sequence[float] = ALPHAS,
) -> RidgeModel | None:
    """Fit ridge regression with an unpenalised intercept on null-free rows. Return None for fewer than two rows."""
    return fit_ridge_as_of(training_df, F.lit(0), [0], target, features, alphas).get(0)


def fit_ridge_as_of(
    training_df: DataFrame,
    available_from: Column,
    cutoffs: Sequence[int],
    target: str,
    features: Sequence[str],
    alphas: Sequence[float] = ALPHAS,
) -> dict[int, RidgeModel]:
    """Fit one model per cutoff, as in :func:`fit_ridge`, on the rows with ``available_from`` at or before that cutoff.

    Periods are integer calendar keys, such as 202401; one small matrix per period is collected to the driver. Each
    cutoff has its own scaling and penalty, and cutoffs with fewer than two rows are omitted.
    """
    value_cols = (F.col(name).cast("double") for name in (*features, target))
    design_df = training_df.select(available_from.alias("_period"), *value_cols)
    period_moments = _moments_by_period(design_df)
    periods = list(period_moments)
    cumulative_moments = [None, *accumulate(period_moments.values())]
    cutoff_moments = {
        cutoff: cumulative_moments[bisect_right(periods, cutoff)] for cutoff in cutoffs
    }
    paths = {
        cutoff: _RegularizationPath(moments, alphas)
        for cutoff, moments in cutoff_moments.items()
        if moments and moments.n_rows >= 2
    }
    if not paths:
        return {}

    def sum_squared_loo_errors(batch: pa.RecordBatch) -> np.ndarray:
        rows = batch_to_matrix(batch)
        return np.array(
            [
                path.squared_loo_errors(rows[rows[:, 0] <= cutoff, 1:])
                for cutoff, path in paths.items()
            ]
        )

    errors = sum_over_batches(
        design_df, sum_squared_loo_errors, (len(paths), len(alphas))
    )
    return {
        cutoff: path.best(features, path_errors)
        for (cutoff, path), path_errors in zip(paths.items(), errors)
    }


def _moments_by_period(design_df: DataFrame) -> dict[int, _Moments]:
    """Return moments in period order, each centred on its own means so that later rows cannot affect earlier fits."""
    period_col, *value_cols = design_df.columns
    stats = (F.array(*map(agg_fn, value_cols)) for agg_fn in (F.avg, F.min, F.max))
    summary_rows = sorted(
        design_df.groupBy(period_col).agg(F.count("*"), *stats).collect()
    )
    if not summary_rows:
        return {}
    periods, counts, *stats = zip(*summary_rows)
    means, mins, maxs = np.array(stats)
    shape = (len(periods), len(value_cols), len(value_cols))

    def compute_scatter(batch: pa.RecordBatch) -> np.ndarray:
        rows = batch_to_matrix(batch)
        scatter = np.zeros(shape)
        period_indices = np.searchsorted(periods, rows[:, 0])
        for index in np.unique(period_indices):
            centred = rows[period_indices == index, 1:] - means[index]
            scatter[index] = centred.T @ centred
        return scatter

    return dict(
        zip(
            periods,
            map(
                _Moments,
                counts,
                means,
                mins,
                maxs,
                sum_over_batches(design_df, compute_scatter, shape),
            ),
        )
    )
