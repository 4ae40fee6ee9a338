from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from carepanel.columns import PANEL_KEY, RATE, SERIES_KEY
from carepanel.models.boosting import (
    BoostingConfig,
    fit_boosted_trees,
    with_probability,
)
from carepanel.models.metrics import class_report, fit_metrics, ranking_metrics
from carepanel.models.ridge import ALPHAS, fit_ridge
from carepanel.plans import alerts, shortage
from carepanel.plans.features import (
    SHORTAGE_FEATURES,
    build_shortage_training_set,
    training_quantile,
)
from carepanel.plans.features_sql import (
    SHORTAGE_FEATURES_SQL,
    SHORTAGE_TRAINING_SET_SQL,
)
from carepanel.plans.panel import read_panel
from carepanel.plans.shortage_sql import SPECIALTY_THRESHOLDS_SQL
from carepanel.session import create_local_dataframe
from tests.brute_force import (
    compute_regression_metrics,
    leave_one_out_error,
    ridge,
    roc_auc,
)
from tests.support import assert_rows, fetch_sql_dataframe, fetch_sql_rows

SMALL_BOOSTING_CONFIG = BoostingConfig(max_trees=5)
CLASS_ROWS_FILTER = "label IN ('0', '1')"


def scaled_training_rows(data_dir: str):
    train = fetch_sql_dataframe(
        f"FROM ({SHORTAGE_TRAINING_SET_SQL}) WHERE split = 'train'", data_dir
    )
    x = train[list(SHORTAGE_FEATURES)].to_numpy(float)

    def standardize(values):
        return (np.asarray(values, float) - x.mean(axis=0)) / x.std(axis=0)

    return standardize(x), train.y_next.to_numpy(), standardize


def fit_next_rate_model(spark, data_dir: str):
    x_scaled, y, standardize = scaled_training_rows(data_dir)
    model = ridge(
        x_scaled,
        y,
        alerts.ridge_alpha_search(spark, data_dir).where("chosen").first().alpha,
    )
    return lambda values: model(standardize(values))


def test_metrics_match_known_values(spark):
    df = create_local_dataframe(
        spark, [(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "actual double, guess double"
    )
    assert_rows(
        df.agg(*fit_metrics("actual", "guess")), [(2 / 3, (4 / 3) ** 0.5, -1.0)]
    )
    assert_rows(
        df.groupBy("actual").agg(fit_metrics("actual", "guess")[2]),
        [(1.0, 1.0), (2.0, 1.0), (3.0, 0.0)],
    )

    scored = create_local_dataframe(
        spark,
        [(False, 0.1), (False, 0.4), (True, 0.35), (True, 0.8)],
        "short boolean, p double",
    )
    is_shortage, score = F.col("short"), -F.col("p")
    assert_rows(
        ranking_metrics(scored, is_shortage, score), [(4, 2, 0.75, 5 / 6, 19 / 24)]
    )
    assert_rows(
        ranking_metrics(scored.where(is_shortage), is_shortage, score),
        [(2, 2, None, 1.0, 1.0)],
    )
    assert_rows(
        ranking_metrics(scored.limit(0), is_shortage, score), [(0, 0, None, None, None)]
    )
    assert_rows(
        class_report(scored, is_shortage, F.lit(False)).where("label = '1'"),
        [("1", 0.0, 0.0, 0.0, 2, 0.5)],
    )
    assert class_report(scored.limit(0), is_shortage, is_shortage).isEmpty()


def test_leave_one_out_errors_match_explicit_refits(spark, odd_dir):
    x_scaled, y, _ = scaled_training_rows(odd_dir)
    errors = [leave_one_out_error(x_scaled, y, alpha) for alpha in ALPHAS]
    expected = [
        (i, 10 ** (0.3 * i - 3), len(y), error, error == min(errors))
        for i, error in enumerate(errors)
    ]
    assert_rows(alerts.ridge_alpha_search(spark, odd_dir), expected)


def test_ridge_handles_constant_feature_and_requires_two_rows(spark):
    df = create_local_dataframe(
        spark, [(0.0, 0.1, 1.0), (2.0, 0.1, 4.0)], "x double, constant double, y double"
    )
    model = fit_ridge(df, "y", ["x", "constant"])
    assert model.loo_errors == pytest.approx([9.0] * 21) and model.slopes[1] == 0
    assert fit_ridge(df.limit(1), "y", ["x"]) is None


def test_ridge_alerts_and_validation_report(spark, data_dir, lake):
    valid = fetch_sql_dataframe(
        f"FROM ({SHORTAGE_TRAINING_SET_SQL}) WHERE split = 'valid'", data_dir
    )
    predicted = fit_next_rate_model(spark, data_dir)(valid[list(SHORTAGE_FEATURES)])
    expected = valid[[*PANEL_KEY, "y_next", "target"]].assign(
        predicted=predicted, alert=predicted < 0.5
    )
    assert_rows(
        alerts.ridge_next_rate(spark, data_dir),
        expected.itertuples(index=False),
        rel=1e-7,
    )

    report = (
        alerts.ridge_validation_report(spark, data_dir).where("label = '1'").first()
    )
    assert (report.mae, report.rmse) == pytest.approx(
        compute_regression_metrics(valid.y_next, predicted)[:2]
    )
    assert report.roc_auc == pytest.approx(roc_auc(valid.target, -predicted))
    assert report.class_recall == pytest.approx(
        expected.alert[expected.target == 1].mean()
    )
    alerts.store_ridge_alerts(
        build_shortage_training_set(read_panel(spark, data_dir)), lake
    )
    assert_rows(lake.report("ridge_alerts").read().where("label = '1'"), [report])


def expected_report(target, alert, score) -> list[tuple]:
    """Return one row per class with precision, recall, F1, support, accuracy, ROC AUC and average precision."""
    target, alert, score = np.asarray(target) == 1, np.asarray(alert), np.asarray(score)
    precision_at_positives = [
        target[score >= cutoff].mean() for cutoff in score[target]
    ]
    overall_metrics = (
        (target == alert).mean(),
        roc_auc(target, score),
        np.mean(precision_at_positives),
    )
    rows = []
    for label in (0, 1):
        actual = target == label
        predicted = alert == label
        class_metrics = (
            actual[predicted].mean(),
            predicted[actual].mean(),
            2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()),
        )
        rows.append((str(label), *class_metrics, int(actual.sum()), *overall_metrics))
    return rows


def test_boosted_trees_rank_held_out_shortages_and_report_metrics(
    spark, sample_dir, lake
):
    valid = fetch_sql_dataframe(
        f"FROM ({SHORTAGE_TRAINING_SET_SQL}) WHERE split = 'valid'", sample_dir
    )
    scored = alerts.store_boosted_alerts(
        build_shortage_training_set(read_panel(spark, sample_dir)), lake
    )
    scored = scored.toPandas().merge(valid)
    assert len(scored) == len(valid) and scored.probability.between(0, 1).all()
    assert (scored.alert == (scored.probability >= 0.3)).all()
    assert (
        roc_auc(scored.target, scored.probability)
        > roc_auc(scored.target, -scored.lag2) - 0.01
    )
    report = lake.report("boosted_alerts").read().where(CLASS_ROWS_FILTER)
    assert_rows(
        report, expected_report(scored.target, scored.alert, scored.probability)
    )


def test_boosting_on_noisy_labels_stops_only_when_auc_plateaus(spark):
    rng = np.random.default_rng(13)
    features = ["a", "b"]
    pdf = pd.DataFrame(rng.integers(-1, 2, (16_000, 2)), columns=features)
    pdf = pdf.assign(
        label=(pdf.sum(axis=1) + rng.normal(0, 2, 16_000) > 0).astype(int), weight=1.0
    )
    train_df, test_df = (
        spark.createDataFrame(pa.table(split)).coalesce(1)
        for split in (pdf[:10_000], pdf[10_000:])
    )

    def fit_and_evaluate(first_trees: int, max_trees: int) -> tuple[int, float]:
        config = BoostingConfig(
            learning_rate=0.3, max_depth=1, first_trees=first_trees, max_trees=max_trees
        )
        model = fit_boosted_trees(train_df, "label", "weight", features, config)
        scored = with_probability(test_df, model, features).toPandas()
        return model.getNumTrees, roc_auc(scored.label, scored.probability)

    n_trees, auc = fit_and_evaluate(2, 3000)
    assert auc > fit_and_evaluate(1, 1)[1] + 0.02
    assert auc > fit_and_evaluate(2 * n_trees, 2 * n_trees)[1] - 0.002


def test_boosting_with_one_class_or_no_training_rows(spark, odd_dir):
    df = build_shortage_training_set(read_panel(spark, odd_dir))
    for label in (0, 1):
        scored = alerts.boosted_alerts(df.where(f"split = 'valid' OR target = {label}"))
        assert_rows(
            scored.select("probability", "alert").distinct(),
            [(float(label), bool(label))],
        )
    assert alerts.boosted_alerts(df.where("split = 'valid'")).isEmpty()


@pytest.mark.parametrize(
    "query", [alerts.alert_model_comparison, alerts.quartile_alert_comparison]
)
def test_model_comparison_reports_metrics_and_selects_best_f1(spark, odd_dir, query):
    chosen, other = (
        query(spark, odd_dir, SMALL_BOOSTING_CONFIG).orderBy(F.desc("chosen")).collect()
    )
    assert chosen.chosen and not other.chosen and chosen.f1 >= other.f1 > 0.5

    threshold = chosen.asDict().get("threshold", 0.5)
    df = build_shortage_training_set(read_panel(spark, odd_dir), threshold)
    ridge_pdf = alerts.ridge_alerts(df, threshold).toPandas()
    boosted_pdf = alerts.boosted_alerts(df, SMALL_BOOSTING_CONFIG).toPandas()
    reports = {
        "ridge": expected_report(
            ridge_pdf.y_next < threshold,
            ridge_pdf.predicted_rate < threshold,
            -ridge_pdf.predicted_rate,
        ),
        "boosted_trees": expected_report(
            boosted_pdf.target, boosted_pdf.alert, boosted_pdf.probability
        ),
    }
    for row in (chosen, other):
        metrics = (
            row.alert_precision,
            row.alert_recall,
            row.f1,
            row.n_shortages,
            row.accuracy,
        )
        assert (*metrics, row.roc_auc, row.average_precision) == pytest.approx(
            reports[row.model][1][1:]
        )
    if query is alerts.alert_model_comparison:
        report = alerts.boosted_validation_report(spark, odd_dir, SMALL_BOOSTING_CONFIG)
        assert_rows(report.where(CLASS_ROWS_FILTER), reports["boosted_trees"])


def test_training_quantile_ignores_validation_rows(spark, odd_dir):
    df = build_shortage_training_set(read_panel(spark, odd_dir))
    perturbed_df = df.withColumn("y_next", F.expr("if(split = 'valid', -9, y_next)"))
    assert training_quantile(perturbed_df) == pytest.approx(
        np.quantile(scaled_training_rows(odd_dir)[1], 0.25)
    )


def test_quartile_alerts_and_reports_for_both_models(spark, data_dir, lake):
    threshold = float(np.quantile(scaled_training_rows(data_dir)[1], 0.25))
    valid = fetch_sql_dataframe(
        f"SELECT * EXCLUDE (target) FROM ({SHORTAGE_TRAINING_SET_SQL}) WHERE split = 'valid'",
        data_dir,
    )
    df = build_shortage_training_set(read_panel(spark, data_dir))
    scored = (
        alerts.store_quartile_alerts(df, lake, SMALL_BOOSTING_CONFIG)
        .toPandas()
        .merge(valid)
    )
    assert len(scored) == len(valid) and scored.threshold.unique().tolist() == [
        pytest.approx(threshold)
    ]
    predicted = fit_next_rate_model(spark, data_dir)(scored[list(SHORTAGE_FEATURES)])
    np.testing.assert_allclose(scored.predicted_rate, predicted, rtol=1e-7)
    assert (scored.target == (scored.y_next < threshold)).all() and (
        scored.ridge_alert == (predicted < threshold)
    ).all()
    assert (
        scored.probability.between(0, 1).all()
        and (scored.boosted_alert == (scored.probability >= 0.3)).all()
    )
    for alert_col, score in (
        ("ridge_alert", -scored.predicted_rate),
        ("boosted_alert", scored.probability),
    ):
        report = (
            lake.report(f"quartile_{alert_col}s")
            .read()
            .where(CLASS_ROWS_FILTER)
            .drop("mae", "rmse")
        )
        assert_rows(report, expected_report(scored.target, scored[alert_col], score))


def test_models_are_independent_of_validation_labels_and_row_order(spark, odd_dir):
    df = build_shortage_training_set(read_panel(spark, odd_dir))
    perturbed_df = df.withColumns(
        {
            name: F.expr(f"if(split = 'valid', 0, {name})")
            for name in ("y_next", "target")
        }
    )
    scores = [
        alerts.score_with_both_models(input_df, SMALL_BOOSTING_CONFIG)
        .drop("y_next", "target")
        .collect()
        for input_df in (df, perturbed_df.repartition(5))
    ]
    assert scores[0]
    assert_rows(*scores)


def brute_force_best_cutoffs(
    model: str, target: np.ndarray, score: np.ndarray, is_flagged
) -> list[tuple]:
    """Find the best operating point for each criterion by evaluating every distinct score as a cutoff."""
    points, n_shortages = [], int(target.sum())
    for cutoff in np.unique(score).tolist():
        n_flagged = int(is_flagged(score, cutoff).sum())
        true_positives = int(target[is_flagged(score, cutoff)].sum())
        metrics = (
            true_positives / n_flagged,
            true_positives / n_shortages,
            2 * true_positives / (n_flagged + n_shortages),
        )
        points.append((cutoff, n_shortages, n_flagged, true_positives, *metrics))
    high_recall_points = [point for point in points if point[5] >= 0.95]
    return [
        (model, "max_f1", *max(points, key=lambda point: (point[6], -point[2]))),
        (
            model,
            "min_recall",
            *max(high_recall_points, key=lambda point: (point[4], -point[2])),
        ),
    ]


def test_operating_points_match_exhaustive_search(spark, odd_dir):
    df = build_shortage_training_set(read_panel(spark, odd_dir))
    ridge_pdf = alerts.ridge_alerts(df).toPandas()
    boosted_pdf = alerts.boosted_alerts(df, SMALL_BOOSTING_CONFIG).toPandas()
    expected = brute_force_best_cutoffs(
        "ridge", ridge_pdf.target, ridge_pdf.predicted_rate, np.less_equal
    )
    expected += brute_force_best_cutoffs(
        "boosted_trees", boosted_pdf.target, boosted_pdf.probability, np.greater_equal
    )
    assert_rows(
        alerts.alert_operating_points(spark, odd_dir, SMALL_BOOSTING_CONFIG), expected
    )


def test_operating_points_break_ties_by_fewest_alerts_and_are_empty_without_shortages(
    spark,
):
    rows = [(1, 0.1, 0.0), (0, 0.2, 0.0), (0, 0.3, 0.0), (1, 0.4, 0.0)]
    scored = create_local_dataframe(
        spark, rows, "target int, predicted_rate double, probability double"
    )
    expected = [("ridge", "max_f1", 0.1, 1), ("ridge", "min_recall", 0.4, 4)]
    expected += [
        ("boosted_trees", "max_f1", 0.0, 4),
        ("boosted_trees", "min_recall", 0.0, 4),
    ]
    assert_rows(
        alerts.choose_operating_points(scored).select(
            "model", "criterion", "cutoff", "n_flagged"
        ),
        expected,
    )
    assert alerts.choose_operating_points(scored.where("target = 0")).isEmpty()


def test_explanation_reports_ridge_coefficients_and_feature_importances(spark, odd_dir):
    x_scaled, y, _ = scaled_training_rows(odd_dir)
    predict = ridge(
        x_scaled,
        y,
        min(ALPHAS, key=lambda alpha: leave_one_out_error(x_scaled, y, alpha)),
    )
    actual = (
        alerts.alert_model_drivers(spark, odd_dir, SMALL_BOOSTING_CONFIG)
        .toPandas()
        .set_index("feature")
    )
    assert tuple(actual.index) == SHORTAGE_FEATURES
    np.testing.assert_allclose(
        actual.ridge_slope, predict(np.eye(9)) - predict(np.zeros(9)), atol=1e-9
    )
    importances = actual.tree_importance.dropna()
    assert (
        tuple(importances.index) == alerts.TREE_FEATURES
        and importances.min() >= 0
        and importances.sum() == pytest.approx(1)
    )
    assert importances.idxmax() in ("lag2", "lag3", "rolling6")


def test_explanation_handles_constant_feature_single_class_and_too_few_rows(
    spark, odd_dir
):
    df = build_shortage_training_set(read_panel(spark, odd_dir))
    constant_feature_result = alerts.explain_alert_models(
        df.withColumn("lag2", F.lit(0.1)), SMALL_BOOSTING_CONFIG
    )
    assert_rows(
        constant_feature_result.where("feature = 'lag2'"),
        [("lag2", 0.0, 0.0)],
        tolerance=0,
    )
    single_class_result = alerts.explain_alert_models(df.where("target = 1"))
    assert_rows(
        single_class_result.select("tree_importance").distinct(), [(0.0,), (None,)]
    )
    one_train_row_df = df.where("split = 'valid'").union(
        df.where("split = 'train'").orderBy(*PANEL_KEY).limit(1)
    )
    assert (
        alerts.explain_alert_models(one_train_row_df).isEmpty()
        and alerts.score_with_both_models(one_train_row_df).isEmpty()
    )


def expected_outlook(spark, data_dir: str) -> tuple[list, list, list]:
    """Compute the expected report, forecast paths and trajectories by iterating over each series and month."""
    predict = fit_next_rate_model(spark, data_dir)
    thresholds = {
        specialty: threshold
        for specialty, _, threshold in fetch_sql_rows(
            SPECIALTY_THRESHOLDS_SQL, data_dir
        )
    }
    series_sql = f"""
        SELECT {", ".join(SERIES_KEY)}, list((month_start, {RATE}) ORDER BY month_start),
               last((no_municipio, populacao, growth_pct, populacao_mensal) ORDER BY month_start)
        FROM ({SHORTAGE_FEATURES_SQL}) GROUP BY ALL
    """
    report, paths, trajectories = [], [], []
    for *key, history, (name, population, growth, monthly_population) in fetch_sql_rows(
        series_sql, data_dir
    ):
        threshold, (month, last_rate) = thresholds[key[1]], history[-1]
        rates = [rate for _, rate in history if rate is not None]
        horizon = 0
        while rates and rates[-1] >= threshold and horizon < 12:
            horizon = horizon + 1
            month = (month + pd.DateOffset(months=1)).date()
            lags = (rates[::-1] + rates[:1] * 2)[:3]
            angle = 2 * np.pi * month.month / 12
            features = [
                *lags,
                np.mean(rates[-6:]),
                lags[0] - lags[1],
                population,
                growth,
                np.sin(angle),
                np.cos(angle),
            ]
            rates.append(float(predict(features)))
            paths.append(
                (*key, horizon, month, rates[-1], threshold, rates[-1] < threshold)
            )
            trajectories.append((*key, month, "forecast", *paths[-1][-3:]))
        crosses_threshold = bool(rates) and rates[-1] < threshold
        if crosses_threshold:
            status = "forecast_hit" if horizon else "already_below"
        else:
            status = "no_hit_in_H" if rates else "no_history"
        gap = None if last_rate is None else max(threshold - last_rate, 0.0)
        headcount_deficit = int(np.ceil((gap or 0) * (monthly_population or 0) / 1000))
        crossing = (horizon, month) if crosses_threshold else (None, None)
        report.append(
            (
                *key,
                name,
                last_rate,
                threshold,
                status,
                crosses_threshold,
                *crossing,
                gap,
                monthly_population,
                headcount_deficit,
            )
        )
        trajectories += [
            (*key, past_month, "history", rate, threshold, past_month == crossing[1])
            for past_month, rate in history
        ]
    return report, paths, trajectories


def test_outlook_and_downstream_queries_match_reference(spark, data_dir):
    report, paths, trajectories = expected_outlook(spark, data_dir)
    assert {row[5] for row in report} == {
        "no_history",
        "already_below",
        "forecast_hit",
        "no_hit_in_H",
    }
    assert_rows(shortage.shortage_report(spark, data_dir), report)
    assert_rows(shortage.shortage_forecast_paths(spark, data_dir), paths, rel=1e-6)
    assert_rows(shortage.series_trajectory(spark, data_dir), trajectories, rel=1e-6)

    crossings = sorted(
        (row for row in report if row[5] == "forecast_hit"),
        key=lambda row: (row[7], row[0]),
    )
    assert_rows(
        shortage.crossing_calendar(spark, data_dir),
        Counter(row[8] for row in crossings).items(),
    )
    ranks, earliest = Counter(), []
    for code, specialty, name, rate, threshold, _, _, horizon, month, *_ in crossings:
        ranks[specialty] += 1
        if ranks[specialty] <= 5:
            earliest.append(
                (
                    code,
                    specialty,
                    ranks[specialty],
                    name,
                    horizon,
                    month,
                    rate,
                    threshold,
                )
            )
    assert_rows(shortage.earliest_crossings(spark, data_dir), earliest)


def test_current_shortages_are_reported_without_model(spark, odd_dir):
    outlook = shortage.build_outlook(read_panel(spark, odd_dir).where("yyyy = 2013"))
    assert {row.status for row in outlook.collect()} == {
        "no_history",
        "already_below",
        "no_hit_in_H",
    }
    assert shortage.explode_forecast_paths(outlook).isEmpty()


def test_first_tree_count_doubling_is_evaluated_with_single_fit(spark, monkeypatch):
    df = spark.range(2000).selectExpr(
        "id % 50 AS a", "int(id % 50 < 20) AS label", "1.0D AS weight"
    )
    fitted_models = []
    original_fit = GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[-1],
    )
    model = fit_boosted_trees(
        df, "label", "weight", ["a"], BoostingConfig(max_depth=1, first_trees=2)
    )
    assert (
        [fitted.getNumTrees for fitted in fitted_models] == [model.getNumTrees] == [4]
    )
