"""Gradient-boosted classification using Spark ML, or the same algorithm on packed rows for large datasets."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.models.metrics import ranking_metrics
from carepanel.models.packed_boosting import PackedBooster, PackedModel
from carepanel.session import checkpoint_root, run_concurrently

PROBABILITY = "probability"

BoostedModel = GBTClassificationModel | PackedModel

# One in this many training rows is held out as a validation set for early stopping.
_VALIDATION_FOLDS = 8
# Each tree level launches two tasks per partition, and a launch costs more than processing tens of thousands of rows.
# Once there are 12 partitions (divisible by most executor counts), let them grow large before adding more.
_FEW_ROWS = 20_000
_TASKS_AT_A_TIME = 12
_MANY_ROWS = 1_000_000


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. Depth 6 allows 64 leaves.

    The number of trees starts at ``first_trees`` and doubles, up to ``max_trees``, until validation ROC AUC improves
    by less than ``tolerance``. Early stopping is checked per doubling rather than per tree, because on noisy labels
    the gain from one tree is negligible even when the cumulative gain is not.

    Training sets with at least ``packed_from_rows`` rows use :mod:`carepanel.models.packed_boosting`, which is much
    cheaper per row.
    """

    learning_rate: float = 0.05
    max_depth: int = 6
    min_rows_per_leaf: int = 50
    feature_share: float = 0.9
    row_share: float = 0.8
    first_trees: int = 32
    max_trees: int = 3000
    tolerance: float = 5e-4
    bins: int = 255
    seed: int = 42
    packed_from_rows: int = 200_000


def boosted_probabilities(
    train_df: DataFrame,
    predict_df: DataFrame,
    label: str,
    weight: str,
    features: Sequence[str],
    settings: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train on weighted binary labels and add the positive-class ``probability`` to ``predict_df``.

    ``predict_df`` never influences training. If the training set has only one class, its label is used as the
    probability. If the training set is empty, no rows are returned.
    """
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return predict_df.withColumn(
            PROBABILITY, F.lit(min_label).cast("double")
        ).filter(F.isnotnull(PROBABILITY))
    model = fit_boosted_trees(train_df, label, weight, features, settings)
    return with_probability(predict_df, model, features)


def boosted_importances(
    train_df: DataFrame,
    label: str,
    weight: str,
    features: Sequence[str],
    settings: BoostingConfig = BoostingConfig(),
) -> dict[str, float]:
    """Return each feature's share of the total split gain. All are 0 if there are no splits, e.g. with one class."""
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return dict.fromkeys(features, 0.0)
    model = fit_boosted_trees(train_df, label, weight, features, settings)
    importances = (
        model.importances()
        if isinstance(model, PackedModel)
        else model.featureImportances.toArray()
    )
    return dict(zip(features, importances.tolist(), strict=True))


def fit_boosted_trees(
    train_df: DataFrame,
    label: str,
    weight: str,
    features: Sequence[str],
    settings: BoostingConfig = BoostingConfig(),
) -> BoostedModel:
    """Fit with early stopping. Spark ML has no warm start, so its fits together cost twice as much as the last one."""
    # Set the checkpoint directory, needed both for the examples and to truncate the lineage that grows with each tree.
    checkpoint_root(train_df.sparkSession)
    is_validation = (
        F.pmod(F.xxhash64(*train_df.columns), F.lit(_VALIDATION_FOLDS)) == 0
    ).alias("judges")
    ordered_df = _order_deterministically(
        train_df.select(label, weight, *features, is_validation)
    )
    is_packed = train_df.count() >= settings.packed_from_rows
    # Checkpoint the feature vectors too, so the code that builds them is not shipped with thousands of training tasks.
    examples = ordered_df.select(
        label,
        weight,
        "judges",
        _assemble_features(features, is_packed).alias("features"),
    ).checkpoint()
    fit_df, validation_df = examples.filter(~F.col("judges")), examples.filter("judges")
    if examples.select(label, "judges").distinct().count() < 4:
        # Too few rows to have both classes in both the training and validation splits.
        fit_df = validation_df = examples
    trainer = (
        PackedBooster(fit_df, label, weight, settings).fit
        if is_packed
        else _make_spark_ml_trainer(fit_df, label, weight, settings)
    )

    def fit(n_trees: int) -> BoostedModel:
        return trainer(min(n_trees, settings.max_trees))

    def compute_auc(scored_df: DataFrame) -> float:
        return (
            ranking_metrics(scored_df, F.col(label) == 1, -F.col(PROBABILITY))
            .first()
            .roc_auc
        )

    # A smaller ensemble is a prefix of a larger one, so a single fit is enough to evaluate the first two sizes.
    previous_model, model = None, fit(2 * settings.first_trees)
    previous_auc, current_auc = run_concurrently(
        train_df.sparkSession,
        [
            lambda: compute_auc(
                _score_with_first_trees(validation_df, model, settings.first_trees)
            ),
            lambda: compute_auc(_score_examples(validation_df, model)),
        ],
    )
    while (
        current_auc >= previous_auc + settings.tolerance
        and model.getNumTrees < settings.max_trees
    ):
        previous_model, previous_auc = model, current_auc
        model = fit(2 * previous_model.getNumTrees)
        current_auc = compute_auc(_score_examples(validation_df, model))
    return (
        model
        if current_auc > previous_auc - settings.tolerance
        else previous_model or fit(settings.first_trees)
    )


def with_probability(
    df: DataFrame, model: BoostedModel, features: Sequence[str]
) -> DataFrame:
    examples = df.withColumn(
        "features", _assemble_features(features, isinstance(model, PackedModel))
    )
    return _score_examples(examples, model).select(*df.columns, PROBABILITY)


def _make_spark_ml_trainer(
    examples: DataFrame, label: str, weight: str, settings: BoostingConfig
) -> Callable[[int], BoostedModel]:
    """Return a function that fits a ``GBTClassifier`` with a given number of trees."""
    classifier = GBTClassifier(
        labelCol=label,
        weightCol=weight,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        featureSubsetStrategy=str(settings.feature_share),
        subsamplingRate=settings.row_share,
        maxBins=settings.bins,
        seed=settings.seed,
    )
    return lambda n_trees: classifier.fit(examples, {classifier.maxIter: n_trees})


def _score_examples(examples: DataFrame, model: BoostedModel) -> DataFrame:
    if isinstance(model, PackedModel):
        return examples.withColumn(PROBABILITY, model.probability(F.col("features")))
    return model.transform(examples).withColumn(
        PROBABILITY, vector_to_array(F.col(PROBABILITY))[1]
    )


def _score_with_first_trees(
    examples: DataFrame, model: BoostedModel, n_trees: int
) -> DataFrame:
    """Add the ``probability`` predicted by the first ``n_trees`` trees of the model."""
    if isinstance(model, PackedModel):
        return _score_examples(examples, model.first_trees(n_trees))
    margin = F.lit(0.0)
    for i, (tree, weight) in enumerate(zip(model.trees[:n_trees], model.treeWeights)):
        examples = tree.setPredictionCol(f"_tree{i}").transform(examples)
        margin += weight * F.col(f"_tree{i}")
    return examples.withColumn(PROBABILITY, 1 / (1 + F.exp(-2 * margin)))


def _order_deterministically(examples: DataFrame) -> DataFrame:
    """Repartition and sort so the trees do not depend on the input layout, since Spark ML samples rows by position."""
    return examples.repartition(
        _num_partitions(examples.count()), *examples.columns
    ).sortWithinPartitions(*examples.columns)


def _num_partitions(n_rows: int) -> int:
    """Derive the partition count from the row count alone, so training is reproducible on any cluster."""
    n_waves = math.ceil(n_rows / (_TASKS_AT_A_TIME * _MANY_ROWS))
    return max(min(n_rows // _FEW_ROWS, _TASKS_AT_A_TIME * n_waves), 1)


def _assemble_features(features: Sequence[str], as_array: bool) -> Column:
    values = F.array(*(F.col(name).cast("double") for name in features))
    return values if as_array else array_to_vector(values)
