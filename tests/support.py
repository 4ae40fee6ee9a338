"""Test helpers for comparing Spark results with expected rows and reference SQL."""

import contextlib
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Relative and absolute tolerances for comparing two implementations of the same model fit.
FLOAT_TOLERANCES = {"rel": 1e-6, "tolerance": 1e-8}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "DOUBLE[]": "array<double>"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    exact_keys = [
        (value is None, repr(value))
        for value in row
        if not isinstance(value, float | list)
    ]
    return exact_keys, [value for value in row if isinstance(value, float)]


def _is_close(left, right, rel: float, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, rel, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=rel, abs_tol=tolerance)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable,
    expected: Iterable,
    rel: float = 1e-9,
    tolerance: float = 1e-12,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within the given tolerances."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not _is_close(a, b, rel, tolerance)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}; first difference: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, such as {mismatches[0]}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(type_), str(type_).lower()) for type_ in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{actual_df.dtypes} != {expected.columns}, {expected_types}"
        assert_rows(actual_df, expected.fetchall())


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def fetch_sql_dataframe(sql: str, data_dir: str) -> pd.DataFrame:
    """Return the query result as a pandas DataFrame, with dates as ``datetime.date``."""
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(sql)).to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def list_data_files(directory: str) -> set[Path]:
    """List part files recursively. Each write uses new file names, so an unchanged set means nothing was rewritten."""
    return set(Path(directory).rglob("part-*"))


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set Spark config options. On exit they revert to their defaults, not their previous values."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
