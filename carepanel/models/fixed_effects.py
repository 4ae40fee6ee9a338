"""Exact least squares with fixed effects for categorical *factors*, one of which may have millions of levels.

One-hot encoding a city column adds one design matrix column per city, and beyond 4,096 columns Spark's
``LinearRegression`` only supports an iterative solver. Instead, the highest-cardinality factor is *absorbed*: by the
Frisch-Waugh-Lovell theorem, regressing on data demeaned within its levels gives all other coefficients, and its own
effects are the mean residuals per level. Those effects stay in a DataFrame from fitting to scoring.

The training data is scanned once and aggregated into a count, means and covariances per *cell* (combination of levels).
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.models import PREDICTION
from carepanel.models.scatter import minimum_norm_fit
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.session import create_local_dataframe, materialize
from carepanel.sources.filesystem import StoragePath
from carepanel.sources.stored import StoredTable

_TERMS_SCHEMA = "kind string, name string, level string, coefficient double"


class FixedEffectsModel(Model, MLWritable):
    """A fitted model backed by a ``terms`` DataFrame of the intercept, slopes, factor names and effects."""

    def __init__(self, terms: DataFrame):
        super().__init__()
        self.terms = terms
        local_terms = terms.filter(F.col("kind") != "effect").collect()
        self.intercept = next(
            term.coefficient for term in local_terms if term.kind == "intercept"
        )
        self.slopes = dict(
            sorted(
                (term.name, term.coefficient)
                for term in local_terms
                if term.kind == "slope"
            )
        )
        self.factors = sorted(
            term.name for term in local_terms if term.kind == "factor"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rate`` and ``unseen_category``. Levels not seen in training have an effect of 0."""
        effect_cols = {factor: f"_effect_of_{factor}" for factor in self.factors}
        lookups = []
        for factor, effect_col in effect_cols.items():
            levels = self.terms.filter(
                (F.col("kind") == "effect") & (F.col("name") == factor)
            )
            levels = levels.select("level", F.col("coefficient").alias(effect_col))
            lookups.append(Lookup(levels, {factor: "level"}, "left"))
        prediction = sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )
        prediction = sum(
            (F.coalesce(effect_col, F.lit(0.0)) for effect_col in effect_cols.values()),
            prediction,
        )
        is_unseen = F.isnull(sum(map(F.col, effect_cols.values())))
        joined_df = join_lookups(df, *lookups)
        return joined_df.select(
            *df.columns,
            prediction.alias(PREDICTION),
            is_unseen.alias("unseen_category"),
        )

    def write(self) -> MLWriter:
        return _TermsWriter(self.terms)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FixedEffectsModel:
        """Load the model saved at ``path``, or raise ``FileNotFoundError`` if there is none."""
        table = StoredTable(StoragePath(spark, path), _TERMS_SCHEMA)
        if not table.exists():
            raise FileNotFoundError(f"No model is saved at {path}")
        return cls(table.read())


class _TermsWriter(MLWriter):
    def __init__(self, terms: DataFrame):
        super().__init__()
        self.terms = terms

    def save(self, path: str) -> None:
        """Save the model terms. A failed write leaves the previous model in place."""
        StoredTable(StoragePath(self.terms.sparkSession, path), _TERMS_SCHEMA).replace(
            self.terms, overwrite=self.shouldOverwrite
        )


class FixedEffectsRegression(Estimator):
    """Unregularised least squares of ``target`` on an intercept, ``features`` and the string columns ``factors``.

    If the solution is not unique, the one whose slopes and effects have the minimum Euclidean norm is used, so each
    factor's effects sum to zero and an unseen level gets the average effect. Rows with nulls are ignored.
    """

    def __init__(self, target: str, features: Sequence[str], factors: Sequence[str]):
        super().__init__()
        self.target = target
        self.features = tuple(features)
        self.factors = tuple(factors)

    def _fit(self, df: DataFrame) -> FixedEffectsModel:
        cells = materialize(self._summarize(df))
        absorbed, dense_levels = self._choose_absorbed(cells)
        n_coefficients = len(self.features) + len(dense_levels)
        indexed_cells = _with_design_indices(cells, dense_levels, len(self.features))
        levels = indexed_cells.groupBy(absorbed).agg(
            F.collect_list(F.struct("n", "means", "spread", "places")).alias("cells")
        )
        intercept, coefficients = minimum_norm_fit(
            levels.select("cells"), len(self.features), n_coefficients
        )

        slopes, dense_effects = np.split(coefficients, [len(self.features)])
        local_terms = [
            ("intercept", None, None, intercept),
            *(("factor", factor, None, None) for factor in self.factors),
            *(
                ("slope", name, None, slope)
                for name, slope in zip(self.features, slopes)
            ),
            *(
                ("effect", *level, effect)
                for level, effect in zip(dense_levels, dense_effects)
            ),
        ]
        residual = _mean_residual(intercept, coefficients.tolist(), len(self.features))
        absorbed_effects = indexed_cells.groupBy(
            F.lit("effect"), F.lit(absorbed).alias("name"), absorbed
        ).agg(residual)
        return FixedEffectsModel(
            materialize(
                create_local_dataframe(df.sparkSession, local_terms, _TERMS_SCHEMA)
                .coalesce(1)
                .union(absorbed_effects)
            )
        )

    def _summarize(self, df: DataFrame) -> DataFrame:
        """Compute the count, means and upper triangle of the covariance matrix for each combination of levels."""
        values = [F.col(name).cast("double") for name in (*self.features, self.target)]
        covariances = [
            F.covar_pop(values[i], values[j])
            for i, j in zip(*np.triu_indices(len(values)))
        ]
        complete_df = df.dropna(subset=[*self.factors, *self.features, self.target])
        return complete_df.groupBy(*self.factors).agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, values)).alias("means"),
            F.array(*covariances).alias("spread"),
        )

    def _choose_absorbed(self, cells: DataFrame) -> tuple[str, list[tuple[str, str]]]:
        """Return the highest-cardinality factor and the (factor, level) pairs of all other factors."""
        levels = cells.unpivot([], list(self.factors), "factor", "level").distinct()
        cardinalities = dict(levels.groupBy("factor").count().collect())
        if not cardinalities:
            raise ValueError("Cannot fit a model without complete training rows")
        absorbed = max(self.factors, key=cardinalities.get)
        return absorbed, sorted(
            map(tuple, levels.filter(F.col("factor") != absorbed).collect())
        )


def _with_design_indices(
    cells: DataFrame, dense_levels: Sequence[tuple[str, str]], start_index: int
) -> DataFrame:
    """Add ``places``, the design matrix column indices of each cell's dense levels."""
    indices_by_factor: dict[str, list[tuple[str, int]]] = {
        factor: [] for factor, _ in dense_levels
    }
    for index, (factor, level) in enumerate(dense_levels, start_index):
        indices_by_factor[factor].append((level, index))
    for factor, level_indices in indices_by_factor.items():
        lookup = create_local_dataframe(
            cells.sparkSession,
            level_indices,
            f"{factor} string, _place_of_{factor} int",
        )
        cells = join_lookups(cells, Lookup(lookup, [factor]))
    return cells.withColumn(
        "places",
        F.array(*(f"_place_of_{factor}" for factor in indices_by_factor)).cast(
            "array<int>"
        ),
    )


def _mean_residual(
    intercept: float, coefficients: list[float], n_features: int
) -> Column:
    """Return an aggregate for the row-weighted mean residual of cells, before applying the absorbed effect."""
    means = F.col("means")
    coefficient_array = F.from_json(F.lit(json.dumps(coefficients)), "array<double>")
    linear_term = sum(
        (means[index] * coefficients[index] for index in range(n_features)),
        F.lit(intercept),
    )
    prediction = F.aggregate(
        "places", linear_term, lambda acc, index: acc + coefficient_array[index]
    )
    return F.sum(F.col("n") * (means[n_features] - prediction)) / F.sum("n")
