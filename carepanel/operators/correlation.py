"""Pearson correlations over rows where both values are non-null. The result is null if either column is constant."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepanel.functions import as_column
from carepanel.session import create_local_dataframe, materialize

_CORRELATION_SCHEMA = (
    "column_a string, column_b string, n_pairs bigint, correlation double"
)


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a long-form correlation matrix in one pass: ``column_a``, ``column_b``, ``n_pairs``, ``correlation``.

    Grouping by matrix cell keeps the aggregate narrow enough for code generation regardless of the number of
    columns, and only one partial aggregate per cell and task is shuffled.
    """
    size = len(columns)
    cells = [a * size + b for a, b in combinations_with_replacement(range(size), 2)]
    values = F.array(*(as_column(column).cast("double") for column in columns))
    cell = F.col("cell")
    pairs_df = (
        df.select(values.alias("values"))
        .select("values", F.explode(F.lit(cells)).alias("cell"))
        .select(
            cell,
            F.get("values", (cell / size).cast("int")).alias("a"),
            F.get("values", cell % size).alias("b"),
        )
        .dropna()
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    corr_df = pairs_df.groupBy(cell).agg(
        F.count("*").alias("n_pairs"), F.when(both_vary, pearson).alias("correlation")
    )

    matrix = [
        (columns[a], columns[b], min(a, b) * size + max(a, b))
        for a, b in product(range(size), repeat=2)
    ]
    matrix_df = create_local_dataframe(
        df.sparkSession, matrix, "column_a string, column_b string, cell int"
    )
    return matrix_df.join(corr_df, "cell", "left").drop("cell").fillna(0, "n_pairs")


def correlate_indicators(
    df: DataFrame, category: str, labels: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Correlate each measure with the indicator ``category == label`` for each label.

    The correlation is derived from the measure's count, mean and variance per label, so no indicator
    column is ever built. Rows with a different or null label count as zeros.
    """
    label = F.when(F.col(category).isin(*labels), F.col(category))
    numeric_df = df.select(
        label.alias(category),
        *(F.col(name).cast("double").alias(name) for name in measures),
    )
    label_stats_df = (
        numeric_df.unpivot(category, list(measures), "measure", "value")
        .dropna(subset="value")
        .groupBy("measure", category)
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    grid_df = create_local_dataframe(
        df.sparkSession, product(measures, labels), f"measure string, {category} string"
    )

    window = Window.partitionBy("measure")
    n = F.col("n")
    centred_df = (
        grid_df.join(label_stats_df, ["measure", category], "full")
        .fillna(0, "n")
        .withColumns(
            {
                "n_pairs": F.sum(n).over(window),
                "offset": F.col("mean")
                - F.try_divide(
                    F.sum(n * F.col("mean")).over(window), F.sum(n).over(window)
                ),
            }
        )
    )
    total, offset = F.col("n_pairs"), F.col("offset")
    sum_of_squares = F.sum(n * (F.col("variance") + offset * offset)).over(window)
    has_variance = F.min("low").over(window) < F.max("high").over(window)
    pearson = offset * F.sqrt(
        F.try_divide(total, sum_of_squares) * F.try_divide(n, total - n)
    )
    return centred_df.select(
        category,
        "measure",
        total,
        n.alias("n_in_bucket"),
        F.when(has_variance, pearson).alias("correlation"),
    ).filter(F.isnotnull(category))


def correlate_with_categories(
    df: DataFrame,
    measures: Sequence[str],
    categories: Mapping[str, Sequence[str]],
    prefix: str,
) -> DataFrame:
    """Compute the full :func:`correlate_columns` matrix per ``category``, over the measures and label indicators.

    Indicators are named ``prefix`` plus their label. The cost per row does not grow with the number of labels.
    """
    df = materialize(df.select(*measures, *categories))
    measure_corr_df = correlate_columns(df, measures)

    def build_matrix(category: str, labels: Sequence[str]) -> DataFrame:
        names = F.concat(F.lit(prefix), category), F.col("measure")
        name_pairs = F.array(
            *(
                F.struct(a.alias("column_a"), b.alias("column_b"))
                for a, b in (names, names[::-1])
            )
        )
        label_corr_df = correlate_indicators(df, category, labels, measures)
        label_corr_df = label_corr_df.select(
            F.inline(name_pairs), "n_pairs", "correlation"
        )
        matrix_df = measure_corr_df.union(label_corr_df).union(
            _correlate_indicator_pairs(df, category, labels, prefix)
        )
        return matrix_df.select(F.lit(category).alias("category"), "*")

    return reduce(DataFrame.union, map(build_matrix, categories, categories.values()))


def _correlate_indicator_pairs(
    df: DataFrame, category: str, labels: Sequence[str], prefix: str
) -> DataFrame:
    """Correlate pairs of mutually exclusive labels as the negative geometric mean of their odds."""
    counts = dict(
        df.groupBy(F.when(F.col(category).isin(*labels), F.col(category)))
        .count()
        .collect()
    )
    total = sum(counts.values())
    odds = {
        label: count / (total - count)
        for label, count in counts.items()
        if count < total
    }

    def correlate_labels(a: str, b: str) -> float | None:
        if a not in odds or b not in odds:
            return None
        return 1.0 if a == b else -min(math.sqrt(odds[a] * odds[b]), 1.0)

    cells = [
        (prefix + a, prefix + b, total, correlate_labels(a, b))
        for a, b in product(labels, repeat=2)
    ]
    return create_local_dataframe(df.sparkSession, cells, _CORRELATION_SCHEMA)
