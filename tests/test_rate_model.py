import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from carepanel.columns import PANEL_KEY, RATE
from carepanel.models import scatter
from carepanel.models.fixed_effects import FixedEffectsModel, FixedEffectsRegression
from carepanel.models.metrics import MetricThreshold
from carepanel.plans import rate_model
from carepanel.plans.features import RATE_FACTORS, RATE_FEATURES
from carepanel.plans.features_sql import RATE_MODEL_FEATURES_SQL
from carepanel.plans.panel import read_panel
from tests.brute_force import (
    compute_regression_metrics,
    fit_least_squares,
    build_feature_rows,
)
from tests.support import (
    FLOAT_TOLERANCES,
    assert_rows,
    list_data_files,
    fetch_sql_dataframe,
)


def held_out(pdf: pd.DataFrame, factors=RATE_FACTORS) -> pd.DataFrame:
    months = sorted(set(pdf.month_start))
    is_train = pdf.month_start < months[len(months) * 4 // 5]
    return pdf[~is_train].assign(
        predicted=fit_least_squares(pdf[is_train], RATE, RATE_FEATURES, factors)
    )


def expected_evaluation(pdf: pd.DataFrame, factors=RATE_FACTORS) -> tuple:
    test = held_out(pdf, factors)
    return (
        test.month_start.min(),
        len(pdf) - len(test),
        len(test),
        *compute_regression_metrics(test[RATE], test.predicted),
    )


def make_random_design(kind: str) -> pd.DataFrame:
    rng = np.random.default_rng(6)
    city = rng.integers(0, 6, 150)
    occupation = rng.integers(0, 3, 150)
    pdf = pd.DataFrame(
        {"x": rng.normal(size=150), "z": rng.integers(0, 50, 150).astype(float)}
    )
    match kind:
        case "disconnected":
            occupation = np.where(city < 2, 0, 1 + occupation % 2)
        case "constant within cities":
            pdf["z"] = 50_000.0 + 7_000 * city
        case "constant and collinear":
            pdf["x"], pdf["z"] = 0.1, 3.0 * (occupation == 1)
        case "collinear features":
            pdf["x"] = 100_000 + 40 * pdf.z
        case "one city":
            city = 0 * city
    y = pdf.x / pdf.x.max() + 0.3 * city - occupation + rng.normal(size=150)
    return pdf.assign(
        city=city.astype(str),
        work=occupation.astype(str),
        band=(city // 3).astype(str),
        y=y,
    )


@pytest.mark.parametrize(
    ("kind", "factors"),
    [
        ("plain", ["city"]),
        ("plain", ["city", "work", "band"]),
        ("disconnected", ["city", "work"]),
        ("constant within cities", ["city", "work"]),
        ("constant and collinear", ["city", "work"]),
        ("collinear features", ["city", "work"]),
        ("one city", ["city", "work"]),
    ],
)
@pytest.mark.parametrize(
    "built_columns", [scatter.BUILT_COLUMNS, 0], ids=["decomposed", "iterated"]
)
def test_rank_deficient_fit_returns_minimum_norm_solution(
    spark, monkeypatch, kind, factors, built_columns
):
    monkeypatch.setattr(scatter, "BUILT_COLUMNS", built_columns)
    train = make_random_design(kind)
    permuted = train.assign(work=train.work.to_numpy()[::-1])
    unseen = [
        train.assign(city="new"),
        train.assign(work="new", z=train.z + 5),
        permuted,
    ]
    test = pd.concat([train, *unseen])
    model = FixedEffectsRegression("y", ["x", "z"], factors).fit(
        spark.createDataFrame(train)
    )
    scored = model.transform(spark.createDataFrame(test)).toPandas()
    np.testing.assert_allclose(
        scored.predicted_rate,
        fit_least_squares(train, "y", ["x", "z"], factors)(scored),
        atol=1e-7,
    )
    assert (scored.unseen_category == (scored[factors] == "new").any(axis=1)).all()


def test_fit_supports_two_high_cardinality_factors(spark):
    rng = np.random.default_rng(7)
    city = np.arange(50_000) % 5000
    occupation = rng.permutation(50_000) % 4500
    pdf = pd.DataFrame(
        {
            "city": city.astype(str),
            "work": occupation.astype(str),
            "x": rng.normal(size=50_000),
        }
    )
    pdf["y"] = 2 * pdf.x + city % 7 - occupation % 5 + rng.normal(size=50_000)
    df = spark.createDataFrame(pa.table(pdf))
    model = FixedEffectsRegression("y", ["x"], ["work", "city"]).fit(df)

    scored = model.transform(df).toPandas().eval("error = y - predicted_rate")
    assert abs(scored.error @ scored.x) < 1e-5
    assert all(
        scored.groupby(factor).error.sum().abs().max() < 1e-7
        for factor in ("city", "work")
    )
    effect_sums = (
        model.terms.where("kind = 'effect'").groupBy("name").sum("coefficient")
    )
    assert_rows(effect_sums, [("city", 0.0), ("work", 0.0)], tolerance=1e-5)


def test_failed_save_preserves_previous_model(spark, tmp_path):
    model = FixedEffectsRegression("y", ["x"], ["city"]).fit(
        spark.createDataFrame(make_random_design("plain"))
    )
    model.save(str(tmp_path / "model"))
    saved_terms, model.terms = model.terms, model.terms.where(
        "assert_true(kind = 'slope', 'failed by the test') IS NULL"
    )
    with pytest.raises(Exception, match="failed by the test"):
        model.write().overwrite().save(str(tmp_path / "model"))
    assert_rows(
        FixedEffectsModel.load(spark, str(tmp_path / "model")).terms,
        saved_terms.collect(),
    )


def test_quality_gate_report(spark, data_dir):
    _, n_train, n_test, mae, rmse, r2 = expected_evaluation(
        fetch_sql_dataframe(RATE_MODEL_FEATURES_SQL, data_dir)
    )
    checks = [
        ("MAE", mae, 0.008, mae <= 0.008),
        ("RMSE", rmse, 0.01, rmse <= 0.01),
        ("R2", r2, 0.25, r2 >= 0.25),
    ]
    saved = all(check[3] for check in checks)
    expected = [
        (*check[:3], bool(check[3]), saved, n_train, n_test) for check in checks
    ]
    assert_rows(
        rate_model.train_rate_model(spark, data_dir), expected, **FLOAT_TOLERANCES
    )


def test_loaded_model_scores_every_row(spark, data_dir):
    pdf = fetch_sql_dataframe(RATE_MODEL_FEATURES_SQL, data_dir)
    train = pdf[pdf.split == "train"]
    is_seen = np.all(
        [pdf[factor].isin(train[factor]) for factor in RATE_FACTORS], axis=0
    )
    expected = pdf[[*PANEL_KEY, "split", RATE]].assign(
        predicted=fit_least_squares(train, RATE, RATE_FEATURES, RATE_FACTORS)(pdf),
        unseen=~is_seen,
    )
    assert_rows(
        rate_model.score_saved_model(spark, data_dir),
        expected.itertuples(index=False),
        **FLOAT_TOLERANCES,
    )


def test_backtest(spark, data_dir):
    test = held_out(
        build_feature_rows(
            data_dir, f"populacao_mensal >= 50000 AND {RATE} <= 10", past_only=True
        )
    )
    expected = [
        (
            month,
            len(group),
            *compute_regression_metrics(group[RATE], group.predicted)[:2],
            *compute_regression_metrics(group[RATE], group.lag1)[:2],
        )
        for month, group in test.groupby("month_start")
    ]
    assert_rows(
        rate_model.rate_model_backtest(spark, data_dir), expected, **FLOAT_TOLERANCES
    )


def test_cohort_evaluation(spark, data_dir):
    cohort_filters = {f"ge_{size}k": f">= {size}000" for size in (20, 50, 100)}
    cohort_filters |= {f"lt_{size}k": f"< {size}000" for size in (20, 100)}
    expected = [
        (
            cohort,
            *expected_evaluation(
                build_feature_rows(
                    data_dir, f"populacao_mensal {condition} AND {RATE} <= 10"
                )
            ),
        )
        for cohort, condition in cohort_filters.items()
    ]
    assert_rows(
        rate_model.cohort_evaluation(spark, data_dir), expected, **FLOAT_TOLERANCES
    )


def test_all_cities_with_size_band_effects(spark, data_dir):
    expected = expected_evaluation(
        build_feature_rows(data_dir, "true").dropna(subset="pop_bucket"),
        (*RATE_FACTORS, "pop_bucket"),
    )
    assert_rows(
        rate_model.all_cities_regression(spark, data_dir),
        [expected],
        **FLOAT_TOLERANCES,
    )


def test_failed_quality_gate_preserves_previous_model(spark, odd_dir, lake, caplog):
    panel = read_panel(spark, odd_dir)
    with pytest.raises(FileNotFoundError, match="No model"):
        rate_model.score_with_artifact(panel, lake, "weekly")
    assert rate_model.train_and_save_if_passing(
        panel, lake, "weekly", [MetricThreshold("mae", 1.0)]
    ).saved
    files = list_data_files(lake.artifact("weekly").uri)
    failing_thresholds = [
        MetricThreshold("mae", 1.0),
        MetricThreshold("r2", 1.0, is_floor=True),
    ]
    assert not rate_model.train_and_save_if_passing(
        panel, lake, "weekly", failing_thresholds
    ).saved
    assert files and list_data_files(lake.artifact("weekly").uri) == files
    assert "failed its quality gate" in caplog.text


def test_metrics_are_null_without_training_rows(spark, odd_dir, lake):
    panel = read_panel(spark, odd_dir).where(F.col("month_start") < "2013-04-01")
    report = rate_model.train_and_save_if_passing(panel, lake).report.collect()
    assert {
        (row.metric_value, row.passed, row.saved, row.n_train) for row in report
    } == {(None, False, False, 0)}
    assert report[0].n_test > 0
    assert_rows(
        rate_model.evaluate_cohorts(panel, {"none": (10**9, 10**10)}),
        [("none", None, 0, 0, None, None, None)],
    )


def test_quality_gate_supports_spark_ml_pipeline(spark, odd_dir, lake):
    stages = [
        VectorAssembler(inputCols=["lag1"], outputCol="features"),
        LinearRegression(labelCol=RATE, predictionCol="predicted_rate"),
    ]
    thresholds = [MetricThreshold("r2", 0.9, is_floor=True)]
    assert rate_model.train_and_save_if_passing(
        read_panel(spark, odd_dir), lake, "simple", thresholds, Pipeline(stages=stages)
    ).saved
    assert PipelineModel.load(lake.artifact("simple").uri).stages[1].coefficients[
        0
    ] == pytest.approx(1, abs=0.05)
