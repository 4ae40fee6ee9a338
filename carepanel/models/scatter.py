"""The normal equations of :mod:`carepanel.models.fixed_effects` and their minimum-norm solution.

The system is two matrices over the columns [features, dense levels, target, 1]. *Within* is the scatter of the rows
around their absorbed level's mean; the constant has zero scatter, so its entry stores the row count. *Between* is the
sum of those means' outer products. A narrow system is built in one pass and solved by eigendecomposition. A wide one is
solved by matrix-free conjugate gradients, with Spark computing a few matrix-vector products per iteration. Both solvers
give the same coefficients.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carepanel.models.batches import stable_mean, sum_over_batches
from carepanel.session import materialize

# Maximum width for building the matrices explicitly, which costs 16 bytes per pair of columns in every task.
BUILT_COLUMNS = 2048

# Rounding-noise thresholds for a column's standard deviation relative to its magnitude, and correlation eigenvalues.
_CONSTANT_TOLERANCE = 1e-12
_COLLINEARITY_TOLERANCE = 1e-11

MatrixProduct = Callable[[np.ndarray], np.ndarray]


def minimum_norm_fit(
    levels: DataFrame, n_features: int, width: int
) -> tuple[float, np.ndarray]:
    """Fit the intercept and the ``width`` feature and dense-level coefficients from each absorbed level's cells."""
    size = width + 2
    if width <= BUILT_COLUMNS:
        matrices = sum_over_batches(
            levels,
            lambda batch: _Cells(batch, n_features, size).matrices(),
            (2, size, size),
        )
        matmul, diagonals, solve = (
            matrices.__matmul__,
            matrices.diagonal(axis1=1, axis2=2),
            _solve_by_eigenvalues,
        )
    else:
        levels = materialize(levels)
        diagonals = sum_over_batches(
            levels, lambda batch: _Cells(batch, n_features, size).diagonals(), (2, size)
        )
        matmul, solve = (
            partial(_compute_matrix_products, levels, n_features),
            _solve_by_conjugate_gradients,
        )

    def multiply_predictor_block(vectors: np.ndarray) -> np.ndarray:
        return matmul(np.pad(vectors, ((0, 2), (0, 0))))[:, :-2]

    (n_rows, n_levels), (within, between) = diagonals[:, -1], matmul(
        np.eye(size, 2, -width)
    )
    std = np.sqrt(diagonals[0, :-2] / n_rows)
    has_variance = std > _CONSTANT_TOLERANCE * np.sqrt(diagonals[1, :-2] / n_levels)
    safe_std = np.where(has_variance, std, 1.0)
    scale = (has_variance / safe_std)[:, None]
    moment = scale * within[:-2, :1] / n_rows
    coefficients, null_basis = solve(
        lambda vectors: scale * multiply_predictor_block(scale * vectors)[0] / n_rows,
        moment,
    )
    coefficients = scale * coefficients

    # Shifting the coefficients within the null space leaves fitted values unchanged, as the absorbed effects offset it.
    # Choose the shift that minimises the joint norm of the coefficients and the absorbed effects.
    mean_level = between[:-2, 1:] / n_levels
    mean_target = between[-2, 1] / n_levels
    null_basis = (
        null_basis
        * (
            (np.linalg.norm(null_basis, axis=1) > np.sqrt(_COLLINEARITY_TOLERANCE))
            / safe_std
        )[:, None]
    )
    weights = np.sqrt(
        1 + np.maximum(diagonals[1, :-2, None] - n_levels * mean_level**2, 0)
    )
    null_basis = np.linalg.qr(null_basis * weights)[0] / weights
    stacked = np.hstack([coefficients, null_basis])
    penalized = stacked + (
        multiply_predictor_block(stacked)[1]
        - n_levels * mean_level @ (mean_level.T @ stacked)
    )
    rhs = between[:-2, :1] - n_levels * mean_level * mean_target - penalized[:, :1]
    coefficients = (
        coefficients
        + null_basis
        @ np.linalg.solve(null_basis.T @ penalized[:, 1:], null_basis.T @ rhs)
    )[:, 0]
    return float(mean_target - mean_level[:, 0] @ coefficients), coefficients


def _compute_matrix_products(
    levels: DataFrame, n_features: int, vectors: np.ndarray
) -> np.ndarray:
    shape = (2, *vectors.shape)
    return sum_over_batches(
        levels,
        lambda batch: _Cells(batch, n_features, len(vectors)).products(vectors),
        shape,
    )


def _solve_by_eigenvalues(
    gram: MatrixProduct, moment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a particular solution and an orthonormal null-space basis, using eigendecomposition."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram(np.eye(len(moment))))
    is_zero = eigenvalues < _COLLINEARITY_TOLERANCE
    range_basis = eigenvectors[:, ~is_zero]
    return (
        range_basis @ (range_basis.T @ moment / eigenvalues[~is_zero, None]),
        eigenvectors[:, is_zero],
    )


def _solve_by_conjugate_gradients(
    gram: MatrixProduct, moment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a solution and an orthonormal null-space basis, using more random probes until some are redundant."""
    rng, n_probes = np.random.default_rng(0), 12
    while True:
        probes = rng.normal(size=(len(moment), n_probes))
        solutions = _conjugate_gradients(gram, np.hstack([moment, gram(probes)]))
        # The component of a probe that the solver cannot recover lies in the null space.
        singular_vectors, singular_values, _ = np.linalg.svd(
            probes - solutions[:, 1:], full_matrices=False
        )
        null_basis = singular_vectors[:, singular_values > 1e-2]
        if null_basis.shape[1] <= n_probes - 4:
            return solutions[:, :1], null_basis
        n_probes *= 4


def _conjugate_gradients(gram: MatrixProduct, rhs: np.ndarray) -> np.ndarray:
    """Solve for all columns of ``rhs`` at once. A column has converged when only rounding error remains."""
    solution = np.zeros(rhs.shape)
    residual = rhs
    direction = rhs
    sq_norm = initial_sq_norm = (rhs**2).sum(axis=0)
    is_active = sq_norm > 0
    while is_active.any():
        gram_direction = gram(direction)
        curvature = (direction * gram_direction).sum(axis=0)
        is_active &= curvature > _COLLINEARITY_TOLERANCE * (direction**2).sum(axis=0)
        step = is_active * sq_norm / np.where(is_active, curvature, 1)
        solution = solution + step * direction
        residual = residual - step * gram_direction
        prev_sq_norm = sq_norm
        sq_norm = (residual**2).sum(axis=0)
        is_active &= sq_norm > _CONSTANT_TOLERANCE**2 * initial_sq_norm
        direction = is_active * (
            residual + sq_norm / np.where(is_active, prev_sq_norm, 1) * direction
        )
    return solution


class _Cells:
    """Aggregated cells for a batch of absorbed levels: one per combination of dense levels, regardless of row count."""

    def __init__(self, levels: pa.RecordBatch, n_features: int, size: int):
        cells = levels["cells"].flatten()
        self.size = size
        self.numeric = np.r_[:n_features, size - 2]
        self.bounds = np.r_[0, np.cumsum(levels["cells"].value_lengths())]
        self.level_of = np.arange(len(levels)).repeat(np.diff(self.bounds))
        self.counts = cells.field("n").to_numpy().astype(float)
        self.level_counts = np.bincount(self.level_of, self.counts)
        self.means, covariances, self.places = (
            cells.field(name).flatten().to_numpy().reshape(len(cells), -1)
            for name in ("means", "spread", "places")
        )
        # Only the numeric columns vary within a cell.
        self.inside = np.zeros((len(self.numeric), len(self.numeric)))
        i, j = np.triu_indices(len(self.numeric))
        self.inside[i, j] = self.inside[j, i] = self.counts @ covariances

    def matrices(self) -> np.ndarray:
        within, between = result = np.zeros((2, self.size, self.size))
        within[np.ix_(self.numeric, self.numeric)], within[-1, -1] = (
            self.inside,
            self.counts.sum(),
        )
        for start, end in pairwise(self.bounds):
            weights = self.counts[start:end]
            indicator_cols = np.unique(self.places[start:end])
            indicators = (self.places[start:end, :, None] == indicator_cols).any(axis=1)
            design = np.column_stack(
                [self.means[start:end], indicators, np.ones(end - start)]
            )
            level_mean = stable_mean(design, weights)
            columns = np.r_[self.numeric, indicator_cols, self.size - 1]
            within[np.ix_(columns, columns)] += (
                (design - level_mean).T * weights @ (design - level_mean)
            )
            between[np.ix_(columns, columns)] += np.outer(level_mean, level_mean)
        return result

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply :meth:`matrices` by ``vectors`` without using memory quadratic in the width."""
        cell_weights = (self.counts / self.level_counts[self.level_of])[:, None]

        def demean_by_level(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            offsets = values[self.bounds[:-1]]
            means = offsets + np.add.reduceat(
                cell_weights * (values - offsets[self.level_of]), self.bounds[:-1]
            )
            return means, values - means[self.level_of]

        slopes = vectors[self.numeric]
        (level_means, deviations), (level_effects, effects) = demean_by_level(
            self.means
        ), demean_by_level(vectors[self.places].sum(1))
        cell_products = self.counts[:, None] * (deviations @ slopes + effects)
        level_products = level_means @ slopes + level_effects + vectors[-1]
        within, between = result = np.zeros((2, *vectors.shape))
        within[self.numeric] = deviations.T @ cell_products + self.inside @ slopes
        between[self.numeric] = level_means.T @ level_products
        within[-1], between[-1] = self.counts.sum() * vectors[-1], level_products.sum(
            axis=0
        )
        np.add.at(within, self.places, cell_products[:, None])
        np.add.at(
            between,
            self.places,
            (cell_weights * level_products[self.level_of])[:, None],
        )
        return result

    def diagonals(self) -> np.ndarray:
        pairs, pair_indices = np.unique(
            self.level_of[:, None] * self.size + self.places, return_inverse=True
        )
        row_counts = np.bincount(
            pair_indices.ravel(), self.counts.repeat(self.places.shape[1])
        )
        fractions = row_counts / self.level_counts[pairs // self.size]
        result = np.zeros((2, self.size))
        np.add.at(
            result.T,
            pairs % self.size,
            np.column_stack([row_counts * (1 - fractions), fractions**2]),
        )
        columns = np.r_[self.numeric, self.size - 1]
        result[:, columns] = self.products(
            1.0 * (np.arange(self.size)[:, None] == columns)
        )[:, columns, range(len(columns))]
        return result
