"""Recursive multi-step forecasting, where each prediction is an input to later steps.

A window function cannot read its own results, so this folds over the horizon instead. The fold runs in the JVM on one
row of state per series, forecasting all series together without a shuffle or a separate job per step.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepanel.models import PREDICTION


def forecast_recursively(
    history: Column,
    n_steps: int,
    step_type: str,
    step_fn: Callable[[Column, Column, Column], Column],
) -> Column:
    """Return an array with one struct of ``step_type`` for each horizon from 1 to ``n_steps``.

    ``step_fn(horizon, values, previous)`` builds the next struct, which must have a ``predicted_rate`` field. It
    receives ``history`` extended with all earlier predictions, and the previous struct (null on the first step).
    """
    if n_steps < 1:
        raise ValueError(f"The horizon must be at least 1, not {n_steps}")

    def append_forecast(acc: Column, horizon: Column) -> Column:
        # Mapping over a one-element array evaluates the extended history once, however often step_fn references it.
        extended = F.array(F.concat(history, acc[PREDICTION]))
        previous = F.try_element_at(acc, F.lit(-1))
        return F.concat(
            acc,
            F.transform(
                extended,
                lambda values: step_fn(horizon, values, previous).cast(step_type),
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(n_steps)),
        F.array().cast(f"array<{step_type}>"),
        append_forecast,
    )
