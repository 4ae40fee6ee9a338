"""Validate a DataFrame's columns and conform them to a declared schema."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
)

from carepanel.functions import as_column
from carepanel.functions.numbers import whole_number
from carepanel.session import parse_schema


def available_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given. Matching is case-insensitive, as in Spark."""
    present = {column.lower() for column in df.columns}
    return [column for column in columns if column.lower() in present]


def require_columns(
    df: DataFrame, required: Sequence[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``ValueError`` listing every missing required column."""
    present = available_columns(df, required)
    if missing := [column for column in required if column not in present]:
        raise ValueError(
            f"Table {table_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns that are not in ``exclude``."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def conform_to_schema(
    df: DataFrame, schema: str, domains: Mapping[str, Sequence[object]] | None = None
) -> DataFrame:
    """Select, order and cast columns to match a DDL ``schema`` exactly.

    Missing columns, unparseable values, NaN and values not allowed by a column's ``domains`` entry all become null.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    columns = []
    for field in parse_schema(schema):
        value = _cast_column(
            field.name, source_types.get(field.name.lower()), field.dataType
        )
        if domains and field.name in domains:
            value = F.when(value.isin(*domains[field.name]), value)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def _cast_column(
    name: str, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return whole_number(name).try_cast(target_type)
    value = (
        as_column(name)
        if source_type == target_type
        else as_column(name).try_cast(target_type)
    )
    return (
        F.nanvl(value, F.lit(None).cast(target_type))
        if isinstance(target_type, DoubleType)
        else value
    )
