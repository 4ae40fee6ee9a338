"""NumPy helpers for Arrow batches, used for sums of matrix products that would be slow as Column expressions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Stack a batch's numeric columns into a float matrix."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    ).astype(float)


def lists_to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a matrix with one row per list."""
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )


def stable_mean(matrix: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Compute column means using the first row as an offset, so that a constant column centres to exactly zero."""
    return matrix[0] + np.average(matrix - matrix[0], axis=0, weights=weights)


def sum_over_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``summarize`` over all batches. Spark aggregates the per-partition sums, so only one array is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += summarize(batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            [nonzero_indices, total.flat[nonzero_indices]], ["place", "amount"]
        )

    sums = (
        df.mapInArrow(sum_partition, "place bigint, amount double")
        .groupBy("place")
        .agg(F.sum("amount"))
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return result
