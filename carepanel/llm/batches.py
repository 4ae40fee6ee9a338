"""Executor-side helpers for converting between Arrow batches and Python rows with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

Batches = Iterator[pa.RecordBatch]
Item = TypeVar("Item")

_CONVERSION_BATCH_ROWS = 512


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    return df.mapInArrow(func, from_arrow_schema(schema))


def values(column: pa.Array) -> Iterator:
    """Lazily convert the column's values to Python objects."""
    for start in range(0, len(column), _CONVERSION_BATCH_ROWS):
        yield from column.slice(start, _CONVERSION_BATCH_ROWS).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values, batch.columns))


def to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its weight reaches ``limit``. The minimum item weight is 1."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += max(weight_fn(item), 1)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch
