import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carepanel.columns import CITY, PANEL_KEY, RATE, SERIES_KEY, SPECIALTY
from carepanel.models import forest
from carepanel.models.forest import ForestConfig, forest_predictions
from carepanel.models.local_linear import fit_per_group, local_prediction
from carepanel.models.trees import bootstrap_weights, sum_tree_predictions
from carepanel.plans import local_models
from carepanel.plans.features import RATE_FACTORS, RATE_FEATURES
from carepanel.plans.features_sql import CITY_ROW_SPLIT_SQL, RATE_MODEL_FEATURES_SQL
from carepanel.plans.panel import read_panel
from tests.brute_force import (
    compute_regression_metrics,
    fit_least_squares,
    build_feature_rows,
    predict_with_full_tree,
)
from tests.support import FLOAT_TOLERANCES, assert_rows, fetch_sql_dataframe


def fit_series_models(data_dir: str):
    """Yield the key, rows, training row count and fitted predictor for each series with at least 12 rows."""
    for key, series_df in fetch_sql_dataframe(
        f"{RATE_MODEL_FEATURES_SQL} ORDER BY month_start", data_dir
    ).groupby(list(SERIES_KEY)):
        if len(series_df) >= 12:
            n_train = len(series_df) * 4 // 5
            yield (int(key[0]), key[1]), series_df, n_train, fit_least_squares(
                series_df[:n_train], RATE, RATE_FEATURES, [CITY]
            )


def predict_test_rows(data_dir: str) -> pd.DataFrame:
    return pd.concat(
        df[n:].assign(n_train=n, local=predict)
        for _, df, n, predict in fit_series_models(data_dir)
    )


def test_series_predictions_and_scores(spark, data_dir, lake):
    test_df = predict_test_rows(data_dir)
    predictions = test_df[[*PANEL_KEY, "n_train", RATE, "local"]].itertuples(
        index=False
    )
    assert_rows(
        local_models.series_regression(spark, data_dir), predictions, **FLOAT_TOLERANCES
    )
    scores = [
        (
            int(code),
            specialty,
            int(n_train),
            len(series_df),
            *compute_regression_metrics(series_df[RATE], series_df.local),
        )
        for (code, specialty, n_train), series_df in test_df.groupby(
            [*SERIES_KEY, "n_train"]
        )
    ]
    assert_rows(
        local_models.series_model_scores(spark, data_dir), scores, **FLOAT_TOLERANCES
    )
    local_models.store_series_models(read_panel(spark, data_dir), lake)
    assert_rows(lake.report("series_models").read(), scores, **FLOAT_TOLERANCES)


def test_stored_and_freshly_fitted_models_give_same_forecasts(spark, odd_dir, lake):
    expected = local_models.recursive_forecast(spark, odd_dir, months=3).collect()
    assert_rows(
        local_models.stored_model_forecast(spark, odd_dir), expected, **FLOAT_TOLERANCES
    )
    with pytest.raises(FileNotFoundError):
        local_models.forecast_with_stored_models(read_panel(spark, odd_dir), lake)


def forecast_steps(series_df: pd.DataFrame, predict):
    """Yield the horizon, month, features and prediction for each of the next six months of a series."""
    last_row = series_df.iloc[-1]
    rates = series_df[RATE].tolist()
    growth = sum(series_df.growth_pct[-3:]) / 3
    population = last_row.populacao_mensal
    for horizon in range(1, 7):
        population = int(population * (1 + growth))
        features = {
            "time_index": int(last_row.time_index) + horizon,
            "growth_pct": growth,
            "populacao_mensal": population,
            "lag1": rates[-1],
            "rolling3": np.mean(rates[-3:]),
        }
        rates.append(predict(pd.DataFrame([features | {CITY: last_row[CITY]}]))[0])
        yield horizon, (
            last_row.month_start + pd.DateOffset(months=horizon)
        ).date(), *features.values(), rates[-1]


def test_recursive_forecast_uses_previous_predictions(spark, data_dir):
    series_models = fit_series_models(data_dir)
    expected = [
        (*key, *step)
        for key, df, _, predict in series_models
        for step in forecast_steps(df, predict)
    ]
    assert_rows(
        local_models.recursive_forecast(spark, data_dir), expected, **FLOAT_TOLERANCES
    )


def test_older_models_forecast_from_latest_rows_and_series_without_models_are_kept(
    spark, data_dir
):
    months = fetch_sql_dataframe(
        "SELECT DISTINCT make_date(yyyy, mm, 1) AS month FROM rate_history ORDER BY 1",
        data_dir,
    ).month
    features_df = fetch_sql_dataframe(
        f"{RATE_MODEL_FEATURES_SQL} ORDER BY month_start", data_dir
    )
    expected = []
    for (code, specialty), series_df in features_df.groupby(list(SERIES_KEY)):
        n_before_cutoff = int((series_df.month_start < months.iloc[-3]).sum())
        n_train = n_before_cutoff * 4 // 5 if n_before_cutoff >= 12 else None
        predict = (
            fit_least_squares(series_df[:n_train], RATE, RATE_FEATURES, [CITY])
            if n_train
            else lambda _: [np.nan]
        )
        for horizon, month, *_, rate in forecast_steps(series_df, predict):
            expected.append(
                (
                    int(code),
                    specialty,
                    horizon,
                    month,
                    n_train,
                    rate if n_train else None,
                )
            )
    assert {row[4] is None for row in expected} == {True, False}
    assert_rows(
        local_models.saved_series_forecast(spark, data_dir),
        expected,
        **FLOAT_TOLERANCES,
    )


def test_models_are_replaced_and_loaded_by_name(spark, odd_dir, lake):
    panel_df = read_panel(spark, odd_dir)
    for history_df, has_models in (
        (panel_df, True),
        (panel_df.where("yyyy = 2013"), False),
    ):
        local_models.store_series_models(history_df, lake, "quarterly")
        forecasts_df = local_models.forecast_with_stored_models(
            panel_df, lake, 2, "quarterly"
        ).toPandas()
        assert (
            set(forecasts_df.horizon) == {1, 2}
            and forecasts_df.predicted_rate.notna().any() == has_models
        )
    with pytest.raises(FileNotFoundError, match="yearly"):
        local_models.forecast_with_stored_models(panel_df, lake, name="yearly")


def test_pooled_versus_local(spark, data_dir):
    train_df = fetch_sql_dataframe(
        f"FROM ({RATE_MODEL_FEATURES_SQL}) WHERE split = 'train'", data_dir
    )
    predict_pooled = fit_least_squares(train_df, RATE, RATE_FEATURES, RATE_FACTORS)
    predictions_df = (
        predict_test_rows(data_dir)
        .query("split == 'test'")
        .assign(pooled=predict_pooled)
    )
    expected = [
        (specialty, specialty_df[SERIES_KEY[0]].nunique(), len(specialty_df))
        + compute_regression_metrics(specialty_df[RATE], specialty_df.pooled)[:2]
        + compute_regression_metrics(specialty_df[RATE], specialty_df.local)[:2]
        for specialty, specialty_df in predictions_df.groupby(SPECIALTY)
    ]
    assert_rows(
        local_models.pooled_versus_local(spark, data_dir), expected, **FLOAT_TOLERANCES
    )


@pytest.mark.parametrize("rows_per_chunk", [1, 7, 100])
def test_constant_and_collinear_features_get_minimum_norm_coefficients(
    spark, rows_per_chunk
):
    rng = np.random.default_rng(8)
    step = np.arange(24.0)
    population = 200_000 + 35 * step
    groups = {
        "flat population": {"people": 200_000.0, "growth": 0.0},
        "constant growth": {
            "people": population + rng.integers(0, 9, 24),
            "growth": 0.1,
        },
        "even steps": {"people": population, "growth": 35 / population},
        "renamed": {
            "people": 60_000.0 + 1000 * (step >= 9),
            "growth": 0.0,
            "name": np.where(step < 9, "A", "B"),
        },
    }
    group_dfs = [
        pd.DataFrame({"key": key, "step": step, "name": "A", **columns})
        for key, columns in groups.items()
    ]
    train_df = pd.concat([*group_dfs, group_dfs[1][:2].assign(key="two rows")])
    train_df["y"] = rng.normal(size=len(train_df))
    features = ["people", "growth", "step"]
    test_df = train_df.assign(people=train_df.people + 3, name="unseen")

    chunk_id = F.floor(F.col("step") / rows_per_chunk)
    models_df = fit_per_group(
        spark.createDataFrame(train_df), ["key"], "y", features, "name", chunk_id
    )
    scored_df = spark.createDataFrame(pd.concat([train_df, test_df])).join(
        models_df, "key"
    )
    scored_df = (
        scored_df.withColumn("predicted", local_prediction(features, "name"))
        .drop("model")
        .toPandas()
    )
    for key, group_df in scored_df.groupby("key"):
        expected = fit_least_squares(
            train_df[train_df.key == key], "y", features, ["name"]
        )(group_df)
        np.testing.assert_allclose(
            group_df.predicted, expected, rtol=1e-6, atol=1e-7, err_msg=key
        )


def test_city_models(spark, data_dir):
    split_df = fetch_sql_dataframe(
        f"SELECT {', '.join(PANEL_KEY)}, split FROM ({CITY_ROW_SPLIT_SQL})", data_dir
    )
    features_df = build_feature_rows(data_dir, "true").merge(split_df)
    predictions_df = local_models.city_model_comparison(spark, data_dir).toPandas()
    assert (
        len(predictions_df)
        == len(predictions_df.merge(features_df))
        == (features_df.split == "test").sum()
    )
    for city, test_df in predictions_df.merge(features_df).groupby(CITY):
        train_df = features_df[
            (features_df[CITY] == city) & (features_df.split == "train")
        ]
        expected = fit_least_squares(train_df, RATE, RATE_FEATURES, ["pop_bucket"])(
            test_df
        )
        np.testing.assert_allclose(
            test_df.linear_rate, expected, rtol=1e-6, atol=1e-8, err_msg=city
        )
        assert test_df.forest_rate.between(
            train_df[RATE].min(), train_df[RATE].max()
        ).all()

    # Trees cannot extrapolate, so the best possible forest predicts the true rate clipped to the training range.
    bounds = (
        features_df[features_df.split == "train"]
        .groupby(CITY)[RATE]
        .agg(["min", "max"])
        .loc[predictions_df[CITY]]
        .to_numpy()
        .T
    )
    best_r2 = compute_regression_metrics(
        predictions_df[RATE], predictions_df[RATE].clip(*bounds)
    )[2]
    assert (
        compute_regression_metrics(predictions_df[RATE], predictions_df.forest_rate)[2]
        > best_r2 - 0.02
    )


def test_city_forest_is_independent_of_other_cities_and_partitioning(spark, odd_dir):
    panel_df = read_panel(spark, odd_dir)
    is_alfa = F.col(CITY) == "ALFA"
    expected = local_models.predict_per_city(panel_df).where(is_alfa).collect()
    single_city_df = local_models.predict_per_city(
        panel_df.where(F.col(SERIES_KEY[0]).isin(350_004, 350_005)).repartition(5)
    )
    assert expected
    assert_rows(single_city_df, expected, rel=0, tolerance=0)


def test_city_scores_match_predictions_and_sort_by_descending_linear_mae(
    spark, odd_dir, lake
):
    predictions_df = local_models.store_city_comparison(
        read_panel(spark, odd_dir), lake
    ).toPandas()
    expected = [
        (
            city,
            len(df),
            *compute_regression_metrics(df[RATE], df.linear_rate),
            *compute_regression_metrics(df[RATE], df.forest_rate),
        )
        for city, df in predictions_df.groupby(CITY)
    ]
    scores = local_models.city_model_scores(spark, odd_dir).collect()
    assert_rows(scores, expected, **FLOAT_TOLERANCES)
    assert_rows(lake.report("city_models").read(), expected, **FLOAT_TOLERANCES)
    assert len(scores) > 2 and scores == sorted(scores, key=lambda row: -row.linear_mae)


def test_fitted_values_cover_the_training_rows(spark, odd_dir):
    train_keys_df = fetch_sql_dataframe(
        f"SELECT {', '.join(PANEL_KEY)} FROM ({CITY_ROW_SPLIT_SQL}) WHERE split = 'train'",
        odd_dir,
    )
    fitted_df = local_models.city_fitted_values(spark, odd_dir).toPandas()
    assert len(fitted_df) == len(fitted_df.merge(train_keys_df)) == len(train_keys_df)
    for _, train_df in fitted_df.merge(build_feature_rows(odd_dir, "true")).groupby(
        CITY
    ):
        expected = fit_least_squares(train_df, RATE, RATE_FEATURES, ["pop_bucket"])(
            train_df
        )
        np.testing.assert_allclose(train_df.linear_rate, expected, rtol=1e-6, atol=1e-8)
        assert (
            compute_regression_metrics(train_df[RATE], train_df.forest_rate)[2] > 0.85
        )


def test_combined_predictions_match_per_split_predictions(spark, odd_dir):
    combined_df = local_models.city_model_fitted_values(spark, odd_dir).toPandas()
    for split, query in (
        ("train", local_models.city_fitted_values),
        ("test", local_models.city_model_comparison),
    ):
        split_df = combined_df[combined_df.split == split].drop(columns="split")
        assert_rows(query(spark, odd_dir), split_df.itertuples(index=False), rel=1e-12)


def test_bootstrap_samples_each_row_once_on_average():
    weights = bootstrap_weights(np.arange(2000), np.arange(50), seed=42)
    assert (weights.mean(), weights.var(), (weights == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.02
    )
    assert len(np.unique(weights, axis=0)) == 50


def test_batched_trees_match_individually_fitted_trees():
    rng = np.random.default_rng(9)
    x = rng.integers(0, 4, (500, 2)).astype(float)
    y = x[:, 0] * x[:, 1] + rng.normal(size=500)
    weights, x_test = rng.multinomial(500, np.full(500, 1 / 500), 5), rng.uniform(
        -1, 4, (12, 2)
    )
    expected = [
        sum(predict_with_full_tree(x.repeat(w, 0), y.repeat(w), point) for w in weights)
        for point in x_test
    ]
    np.testing.assert_allclose(sum_tree_predictions(x, y, weights, x_test), expected)

    x, y, x_test = (
        rng.normal(size=(40, 1)),
        rng.normal(size=40),
        rng.normal(size=(12, 1)),
    )
    expected = [
        sum(
            predict_with_full_tree(x.repeat(w, 0), y.repeat(w), point)
            for w in weights[:, :40]
        )
        for point in x_test
    ]
    np.testing.assert_allclose(
        sum_tree_predictions(x, y, weights[:, :40], x_test), expected
    )


def test_tree_splits_on_highest_gain_feature_until_leaves_are_pure():
    x = np.array([[0.0, 0], [0, 1], [1, 0], [1, 0]])
    y = np.array([0.0, 1, 10, 10])
    assert sum_tree_predictions(x, y, np.ones((1, 4), int), np.array([[1.0, 1]])) == [
        10
    ]
    assert sum_tree_predictions(
        x[:, ::-1], y, np.ones((1, 4), int), np.array([[1.0, 1]])
    ) == [10]
    rng = np.random.default_rng(10)
    x = rng.normal(size=(300, 3))
    y = rng.normal(size=300)
    np.testing.assert_allclose(sum_tree_predictions(x, y, np.ones((1, 300), int), x), y)


def test_task_size_does_not_change_forest_predictions(spark, monkeypatch):
    rng = np.random.default_rng(11)
    pandas_df = pd.DataFrame(
        {
            "a": rng.integers(0, 30, 1200),
            "b": rng.uniform(size=1200),
            "band": rng.choice(["x", "y"], 1200),
        }
    )
    # Two sets of rows exceed the task size: one with identical features (unsplittable) and one with a constant target.
    pandas_df.loc[500:850, ["a", "b", "band"]] = 40, 0.5, "x"
    pandas_df.loc[:199, "a"] = -20
    y = (
        pandas_df.a
        + (pandas_df.a > -20)
        * (5 * pandas_df.b + 9 * (pandas_df.band == "x") + rng.normal(size=1200))
    ).round(1)
    pandas_df = pandas_df.assign(
        y=y,
        no=pandas_df.index,
        key=np.where(pandas_df.index % 30, "hot", "small"),
        trains=pandas_df.index < 750,
    )
    df = spark.createDataFrame(pandas_df)

    def collect_predictions(rows_per_task: int):
        config = ForestConfig(trees=8, rows_per_task=rows_per_task)
        return forest_predictions(
            df, F.col("trains"), ["key"], "y", ["a", "b"], "band", "guess", config
        ).collect()

    single_task_predictions = collect_predictions(20_000)
    task_dfs = []
    assign_tasks = forest._deal_into_tasks
    monkeypatch.setattr(
        forest,
        "_deal_into_tasks",
        lambda *args: task_dfs.append(assign_tasks(*args)) or task_dfs[0],
    )
    assert len(single_task_predictions) == 450
    assert_rows(collect_predictions(100), single_task_predictions, rel=1e-12)
    assert (
        task_dfs[0]
        .groupBy("group", "node", "batch", "trains")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 100
    )


def test_in_bag_rows_get_fitted_values_without_tree_traversal(monkeypatch):
    rng = np.random.default_rng(14)
    x = rng.normal(size=(60, 1))
    y = rng.integers(0, 1000, 60).astype(float)
    # Give two rows different targets but identical features, so no split can separate them.
    x[1], y[:2] = x[0], (0, 10)
    weights = rng.poisson(1, (6, 60))
    expected = [
        sum(predict_with_full_tree(x.repeat(w, 0), y.repeat(w), point) for w in weights)
        for point in x
    ]
    np.testing.assert_allclose(sum_tree_predictions(x, y, weights, x), expected)

    monkeypatch.setattr(
        "carepanel.models.trees.midpoint", lambda *_: pytest.fail("A node was split")
    )
    np.testing.assert_array_equal(
        sum_tree_predictions(x, y, weights + 1, x[2:]), 6 * y[2:]
    )
