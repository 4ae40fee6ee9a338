"""Small linear models, fitted on a bounded sample or on aggregated counts."""

from collections.abc import Sequence

import numpy as np

# The indices and values of a vector's non-zero components.
SparseVector = tuple[np.ndarray, np.ndarray]

_MAX_ITERATIONS = 100


def fit_svm(
    positives: Sequence[SparseVector],
    negatives: Sequence[SparseVector],
    num_features: int,
    cost: float = 1.0,
    slack: float = 0.1,
) -> np.ndarray:
    """Fit a linear support vector machine by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    ``cost`` is the hinge loss penalty (C). ``slack`` is the convergence tolerance on the largest optimality violation.
    """
    examples = [
        (*vector, label)
        for label, vectors in ((1, positives), (-1, negatives))
        for vector in vectors
    ]
    squared_norms = [float(values @ values) for _, values, _ in examples]
    weights = np.zeros(num_features, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_ITERATIONS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values, label = examples[i]
            gradient = label * float(weights.take(indices) @ values) - 1
            dual = min(max(duals[i] - gradient / squared_norms[i], 0.0), cost)
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * label * values
                duals[i], max_violation = dual, max(max_violation, abs(gradient))
        if max_violation < slack:
            break
    return weights


def logistic(values: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(values / 2)) / 2


def fit_logistic_curve(
    inputs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior_mean: Sequence[float],
    prior_std: Sequence[float],
) -> tuple[float, float]:
    """Fit the MAP intercept and slope for weighted 0/1 labels under a Gaussian prior, using damped Newton steps."""
    design = np.column_stack([np.ones(len(inputs)), inputs])
    precision = np.array(prior_std) ** -2.0

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + precision @ (coefficients - prior_mean) ** 2 / 2
        )

    coefficients = np.array(prior_mean)
    for _ in range(_MAX_ITERATIONS):
        probabilities = logistic(design @ coefficients)
        gradient = design.T @ (weights * (probabilities - labels)) + precision * (
            coefficients - prior_mean
        )
        step = np.linalg.solve(
            design.T * (weights * probabilities * (1 - probabilities)) @ design
            + np.diag(precision),
            gradient,
        )
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefficients[0]), float(coefficients[1])
