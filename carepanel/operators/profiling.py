"""Column profiling: null counts, data types and summary statistics."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from carepanel.functions import as_column
from carepanel.operators.conform import numeric_columns
from carepanel.operators.quantiles import exact_quantiles

_NAME = "column_name"


def _aggregate_per_column(
    df: DataFrame,
    names: Iterable[str],
    build_metrics: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Aggregate the named columns in one pass and return one row per column."""
    profiles = [
        F.struct(
            F.lit(name).alias(_NAME),
            *(value.alias(metric) for metric, value in build_metrics(name).items())
        )
        for name in names
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the row count and null count of every column."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "n_rows": F.count("*"),
            "n_null": F.count("*") - F.count(as_column(name)),
        }

    return _aggregate_per_column(df, df.columns, build_metrics)


def profile_column_types(df: DataFrame) -> DataFrame:
    """Return each column's position, kind (``empty``, ``integer``, ``float`` or ``text``), count and numeric range."""

    def build_metrics(name: str) -> dict[str, Column]:
        data_type = df.schema[name].dataType
        value = as_column(name)
        is_numeric = isinstance(data_type, NumericType)
        kind = (
            "integer"
            if isinstance(data_type, IntegralType)
            else "float" if is_numeric else "text"
        )
        numeric_value = (value if is_numeric else F.lit(None)).cast("double")
        return {
            "column_no": F.lit(df.columns.index(name) + 1),
            "kind": F.when(F.count(value) == 0, "empty").otherwise(kind),
            "n_values": F.count(value),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
        }

    return _aggregate_per_column(df, df.columns, build_metrics)


def summarize_numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of every numeric column."""
    names = numeric_columns(df, exclude)
    numeric_df = df.select(
        *(as_column(name).cast("double").alias(name) for name in names)
    )

    def build_metrics(name: str) -> dict[str, Column]:
        value = as_column(name)
        return {
            "n_values": F.count(value),
            "mean_value": F.avg(value),
            "std_value": F.when(F.min(value) < F.max(value), F.stddev_samp(value)).when(
                F.count(value) > 1, 0.0
            ),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    values_df = numeric_df.unpivot(
        [], [as_column(name) for name in names], _NAME, "value"
    )
    quartiles_df = exact_quantiles(
        values_df, [_NAME], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    ).drop("n_values")
    stats_df = _aggregate_per_column(numeric_df, names, build_metrics).join(
        quartiles_df, _NAME, "left"
    )
    return stats_df.select(
        _NAME,
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )
