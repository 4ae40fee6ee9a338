"""Per-group least-squares regression with a fixed effect for each level of a categorical column.

Short series have nearly collinear features, which make the normal equations numerically unstable. Instead, each chunk
of rows is reduced to its mean and the R factor of a QR decomposition, and each group is solved from those summaries.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from carepanel.models.batches import stable_mean
from carepanel.session import parse_schema

MODEL = "model"

_SUMMARY_SCHEMA = "n bigint, mean array<double>, triangle array<double>"
_MODEL_SCHEMA = (
    "n_train bigint, intercept double, slopes array<double>, effects map<string,double>"
)

# Variation in any direction below this fraction of the feature norms is treated as rounding error.
_TOLERANCE = 1e-10


def minimum_norm_solution(
    design: np.ndarray, target: np.ndarray, column_norms: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm least-squares coefficients for a centred design matrix.

    Constant and collinear columns are detected relative to ``column_norms``, their norms before centring, so
    that a population in the millions and a growth rate in the millionths are treated alike.
    """
    coefficients = np.zeros(len(column_norms))
    is_nonconstant = np.linalg.norm(design, axis=0) > _TOLERANCE * column_norms
    if not is_nonconstant.any():
        return coefficients
    column_norms = column_norms[is_nonconstant]
    u, singular_values, vt = np.linalg.svd(
        design[:, is_nonconstant] / column_norms,
        full_matrices=len(design) < len(column_norms),
    )
    rank = np.count_nonzero(singular_values > _TOLERANCE)
    solution = (
        vt[:rank].T @ (u[:, :rank].T @ target / singular_values[:rank]) / column_norms
    )
    if rank < len(column_norms):
        null_space = vt[rank:].T
        is_collinear = (
            np.linalg.norm(null_space, axis=1)
            > 64 * np.finfo(float).eps / singular_values[rank - 1]
        )
        null_space = null_space * (is_collinear / column_norms)[:, None]
        solution -= null_space @ np.linalg.lstsq(null_space, solution)[0]
    coefficients[is_nonconstant] = solution
    return coefficients


def _summarize(rows: np.ndarray) -> dict:
    mean = stable_mean(rows)
    return {
        "n": len(rows),
        "mean": mean,
        "triangle": np.linalg.qr(rows - mean, mode="r").ravel(),
    }


def _solve_least_squares(chunks: list[dict]) -> dict:
    """Fit one group's model, representing each chunk by its R factor plus one weighted row for its mean."""
    levels, level_indices = np.unique(
        [chunk["level"] for chunk in chunks], return_inverse=True
    )
    counts = np.array([chunk["n"] for chunk in chunks], dtype=float)
    means = np.column_stack(
        [np.eye(len(levels))[level_indices], [chunk["mean"] for chunk in chunks]]
    )
    r_factors = np.concatenate([chunk["triangle"] for chunk in chunks]).reshape(
        -1, means.shape[1] - len(levels)
    )

    group_mean = stable_mean(means, counts)
    within_chunk = np.column_stack([np.zeros((len(r_factors), len(levels))), r_factors])
    centred = np.vstack([within_chunk, np.sqrt(counts)[:, None] * (means - group_mean)])
    column_norms = np.sqrt((centred**2).sum(axis=0) + counts.sum() * group_mean**2)
    coefficients = minimum_norm_solution(
        centred[:, :-1], centred[:, -1], column_norms[:-1]
    )
    return {
        "n_train": int(counts.sum()),
        "intercept": group_mean[-1] - group_mean[:-1] @ coefficients,
        "slopes": coefficients[len(levels) :],
        "effects": list(zip(levels.tolist(), coefficients)),
    }


def fit_per_group(
    train_df: DataFrame,
    group_keys: Sequence[str],
    target: str,
    features: Sequence[str],
    factor: str,
    chunk_key: Column | None = None,
) -> DataFrame:
    """Return one row per group with its fitted ``model``: ``n_train``, ``intercept``, ``slopes`` and level ``effects``.

    If the solution is not unique, the minimum-norm slopes and effects are used. The input must have no nulls.
    If group size is unbounded, ``chunk_key`` must split each group into chunks that fit in a task.
    """
    summary_type = parse_schema(_SUMMARY_SCHEMA)
    model_type = parse_schema(_MODEL_SCHEMA)
    n_columns = len(features) + 1

    @F.arrow_udf(summary_type)
    def summarize(chunks: pa.Array) -> pa.Array:
        summaries = [
            _summarize(rows.values.to_numpy().reshape(-1, n_columns)) for rows in chunks
        ]
        return pa.array(summaries, to_arrow_type(summary_type))

    @F.arrow_udf(model_type)
    def solve(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_solve_least_squares(chunks) for chunks in groups.to_pylist()],
            to_arrow_type(model_type),
        )

    row = F.array(*(F.col(name).cast("double") for name in (*features, target)))
    chunks = train_df.groupBy(
        *group_keys,
        F.col(factor).alias("level"),
        *([] if chunk_key is None else [chunk_key])
    )
    summaries = chunks.agg(F.flatten(F.sort_array(F.collect_list(row))).alias("rows"))
    summaries = summaries.withColumn("summary", summarize("rows"))
    groups = summaries.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(F.struct("level", "summary.*"))).alias("chunks")
    )
    return groups.select(*group_keys, solve("chunks").alias(MODEL))


def local_prediction(
    features: Sequence[str], factor: str, overrides: Mapping[str, Column] | None = None
) -> Column:
    """Return the prediction of each row's ``model``. Expressions in ``overrides`` replace features of the same name."""
    model = F.col(MODEL)
    level_intercept = model.intercept + F.coalesce(
        F.try_element_at(model.effects, F.col(factor)), F.lit(0.0)
    )
    return sum(
        (
            model.slopes[i] * (overrides or {}).get(name, F.col(name))
            for i, name in enumerate(features)
        ),
        level_intercept,
    )
