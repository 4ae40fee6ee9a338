"""Feature scaling and one-hot encoding, both fitted on training data only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.operators.joins import Lookup, join_lookups
from carepanel.operators.ranking import number_rows
from carepanel.session import materialize


@dataclass(frozen=True)
class Scaler:
    """Standardize features by population standard deviation (Spark's ``StandardScaler`` uses the sample estimate).

    A constant feature gets a standard deviation of 1, so it is only centred. If the training set is empty, all means
    and standard deviations are ``None``.
    """

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    deviations: tuple[float | None, ...]
    n_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaler:
        def mean_and_stddev(value: Column) -> Column:
            stats = F.array(F.avg(value), F.stddev_pop(value))
            return F.when(
                F.min(value) == F.max(value), F.array(F.min(value), F.lit(1.0))
            ).otherwise(stats)

        n_rows, *feature_stats = train_df.agg(
            F.count("*"),
            *(mean_and_stddev(F.col(name).cast("double")) for name in features),
        ).first()
        means, stddevs = zip(*feature_stats)
        return cls(tuple(features), means, stddevs, n_rows)

    def scaled(
        self, overrides: Mapping[str, Column] | None = None
    ) -> dict[str, Column]:
        """Return a z-score expression per feature. Expressions in ``overrides`` replace columns of the same name."""
        return {
            name: (
                (overrides or {}).get(name, F.col(name)).cast("double") - F.lit(mean)
            )
            / F.lit(stddev)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        }


def encode_one_hot(
    df: DataFrame, train_df: DataFrame, index_columns: Mapping[str, str]
) -> DataFrame:
    """Add each categorical column's index into a combined one-hot vector, and the vector size as ``n_slots``.

    Indices follow the given column order, then each column's training values in ascending order. Unseen values get a
    null index. The vocabulary stays in a DataFrame, whereas ``StringIndexer`` would collect it to the driver.
    """
    level_structs = [
        F.struct(F.lit(i).alias("factor"), F.col(name).alias("level"))
        for i, name in enumerate(index_columns)
    ]
    levels = train_df.select(F.inline(F.array(*level_structs))).dropna().distinct()
    vocabulary = materialize(number_rows(levels, [], ["factor", "level"]))
    index = (F.col("row_no") - 1).cast("int")
    lookups = [
        Lookup(
            vocabulary.filter(F.col("factor") == i).select(
                "level", index.alias(index_col)
            ),
            {name: "level"},
            "left",
        )
        for i, (name, index_col) in enumerate(index_columns.items())
    ]
    return join_lookups(df, *lookups).withColumn("n_slots", F.lit(vocabulary.count()))
