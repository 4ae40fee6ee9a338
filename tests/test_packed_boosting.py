"""Boosting uses packed rows for large datasets and must produce the same model as Spark ML at lower cost."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from carepanel.models import packed_boosting
from carepanel.models.boosting import (
    BoostingConfig,
    boosted_importances,
    fit_boosted_trees,
    with_probability,
)

FEATURES = ["smooth", "stepped", "often_zero", "constant"]


def make_noisy_training_df(spark, n_rows: int):
    df = spark.range(0, n_rows, 1, 2).selectExpr(
        "randn(1) AS smooth",
        "id % 7 - 3 AS stepped",
        "greatest(randn(20), 0) AS often_zero",
        "1.5D AS constant",
    )
    df = df.selectExpr(
        "*", "int(smooth * stepped + often_zero + randn(300) > 1.5) AS label"
    )
    return df.selectExpr("*", "if(label = 1, 2.718281D, 1.0D) AS weight")


def test_large_dataset_uses_packed_boosting_and_leaves_nothing_cached(
    spark, monkeypatch
):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("The rows were boosted one by one")
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    config = BoostingConfig(max_trees=2, max_depth=2)
    importances = boosted_importances(
        make_noisy_training_df(spark, 200_000), "label", "weight", FEATURES, config
    )
    assert (
        sum(importances.values()) == pytest.approx(1) and importances["constant"] == 0
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize(
    ("count", "bins"),
    [(5_000, 255), (45_000, 32)],
    ids=["all_rows_binned", "sample_binned"],
)
def test_packed_boosting_matches_spark_ml(spark, monkeypatch, count, bins):
    monkeypatch.setattr(packed_boosting, "_TREES_PER_PACKING", 3)
    df = make_noisy_training_df(spark, count)
    config = BoostingConfig(max_depth=4, first_trees=2, max_trees=4, bins=bins)
    spark_ml_model = fit_boosted_trees(df, "label", "weight", FEATURES, config)
    packed_model = fit_boosted_trees(
        df, "label", "weight", FEATURES, replace(config, packed_from_rows=0)
    )
    assert packed_model.getNumTrees == spark_ml_model.getNumTrees == 4
    np.testing.assert_allclose(
        packed_model.importances(),
        spark_ml_model.featureImportances.toArray(),
        rtol=1e-9,
    )
    actual, expected = (
        with_probability(df, model, FEATURES).toArrow()["probability"]
        for model in (packed_model, spark_ml_model)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_packed_boosting_does_not_split_with_too_few_rows_for_two_leaves(spark):
    df = make_noisy_training_df(spark, 60)
    config = BoostingConfig(max_trees=2, packed_from_rows=0)
    assert boosted_importances(
        df, "label", "weight", FEATURES, config
    ) == dict.fromkeys(FEATURES, 0)
