import numpy as np
import pytest
from pyspark.sql import functions as F

from carepanel.columns import PANEL_KEY, RATE, SERIES_KEY
from carepanel.models.ridge import ALPHAS, fit_ridge_as_of
from carepanel.operators.drift import measure_drift
from carepanel.plans import alert_cycle
from carepanel.plans.features import SHORTAGE_FEATURES
from carepanel.plans.features_sql import SHORTAGE_FEATURES_SQL
from carepanel.plans.panel import read_panel
from carepanel.session import create_local_dataframe
from tests.brute_force import ridge
from tests.support import (
    FLOAT_TOLERANCES,
    assert_rows,
    list_data_files,
    fetch_sql_dataframe,
)


def hat_matrix_error(z: np.ndarray, y: np.ndarray, alpha: float) -> float:
    """Compute the leave-one-out MSE from the hat matrix diagonal, with an explicit, unpenalised intercept."""
    design = np.column_stack([z, np.ones(len(y))])
    ridge_pinv = np.linalg.solve(
        design.T @ design + np.diag([alpha] * z.shape[1] + [0]), design.T
    )
    return float(
        np.mean(
            (
                (y - design @ (ridge_pinv @ y))
                / (1 - (design * ridge_pinv.T).sum(axis=1))
            )
            ** 2
        )
    )


def expected_monthly_alerts(data_dir: str) -> list[tuple]:
    pdf, feature_cols = fetch_sql_dataframe(
        f"FROM ({SHORTAGE_FEATURES_SQL}) ORDER BY month_start", data_dir
    ), [*SHORTAGE_FEATURES]
    by_series = pdf.assign(
        day=[month.toordinal() for month in pdf.month_start]
    ).groupby(list(SERIES_KEY))
    pdf = pdf.assign(
        label=by_series[RATE].shift(-1), known=by_series.day.shift(-1)
    ).dropna(subset=feature_cols)
    expected = []
    for month, scoring_pdf in pdf.groupby("month_start"):
        train_pdf = pdf[(pdf.known <= month.toordinal()) & pdf.label.notna()]
        if len(train_pdf) < 2:
            continue
        x, y = train_pdf[feature_cols].to_numpy(float), train_pdf.label.to_numpy()
        mean = x.mean(axis=0)
        std = np.where(np.ptp(x, axis=0), x.std(axis=0), 1)
        z, threshold = (x - mean) / std, np.quantile(y, 0.25)
        predict = ridge(
            z, y, min(ALPHAS, key=lambda alpha: hat_matrix_error(z, y, alpha))
        )
        predicted = predict((scoring_pdf[feature_cols].to_numpy(float) - mean) / std)
        predictions_pdf = scoring_pdf[list(PANEL_KEY)].assign(
            n_train=len(y), threshold=threshold, predicted=predicted
        )
        expected += predictions_pdf.assign(
            alert=predicted < threshold, baseline=scoring_pdf.lag1 < threshold
        ).itertuples(index=False)
    return expected


def test_all_months_batch_matches_monthly_retraining(spark, data_dir):
    assert_rows(
        alert_cycle.monthly_alert_cycle(spark, data_dir),
        expected_monthly_alerts(data_dir),
        **FLOAT_TOLERANCES,
    )


def test_single_month_overwrites_only_its_partition_without_future_leakage(
    spark, odd_dir, lake
):
    panel_df = read_panel(spark, odd_dir)
    table = lake.monthly_alerts
    alert_cycle.publish_alerts(panel_df, lake)
    rows_before = table.read().collect()
    files_before = list_data_files(table.location.uri)
    perturbed_df = panel_df.withColumn(
        RATE, F.expr(f"if(month_start > '2015-03-01', 9, {RATE})")
    )
    assert alert_cycle.publish_alerts(perturbed_df, lake, "201503") == ["201503"]
    assert {
        path.parent.name for path in files_before ^ list_data_files(table.location.uri)
    } == {"yyyymm=201503"}
    assert_rows(table.read(), rows_before)


def test_no_alerts_for_empty_input_or_before_labels_are_available(spark, odd_dir, lake):
    assert alert_cycle.publish_alerts(read_panel(spark, odd_dir).limit(0), lake) == []
    assert alert_cycle.monthly_alert_cycle(spark, odd_dir, "201307").isEmpty()
    with pytest.raises(ValueError, match="Malformed month"):
        alert_cycle.monthly_alert_cycle(spark, odd_dir, "2013")


def test_as_of_fit_scales_per_cutoff_and_requires_two_rows(spark):
    df = create_local_dataframe(
        spark,
        [(2, 0.1, 1.0), (4, 0.1, 3.0), (6, 0.7, 8.0)],
        "known int, x double, y double",
    )
    models = fit_ridge_as_of(df, F.col("known"), [1, 2, 5, 6], "y", ["x"])
    assert {cutoff: model.scaler.n_rows for cutoff, model in models.items()} == {
        5: 2,
        6: 3,
    }
    assert (models[5].scaler.means, models[5].scaler.deviations, models[5].slopes) == (
        (0.1,),
        (1.0,),
        (0.0,),
    )
    assert models[5].intercept == 2 and models[6].scaler.deviations == pytest.approx(
        [np.std([0.1, 0.1, 0.7])]
    )


def test_drift_matches_hand_computed_values(spark):
    values_by_period = {
        "base": [1, 2, 2, 3],
        "same": [3, 2, 1, 2],
        "above": [4, 5],
        "below": [0, None],
        "between": [2.5],
    }
    rows = [
        (period, value)
        for period, values in values_by_period.items()
        for value in values
    ]
    df = create_local_dataframe(spark, rows, "period string, x double")
    drift_df = measure_drift(df, ["period"], ["x"], F.col("period") == "base").select(
        "period", "n_rows", "ks_distance"
    )
    assert_rows(
        drift_df,
        [
            ("base", 4, 0.0),
            ("same", 4, 0.0),
            ("above", 2, 1.0),
            ("below", 1, 1.0),
            ("between", 1, 0.75),
        ],
    )
    no_baseline_df = measure_drift(
        df.filter("period = 'above'"), ["period"], ["x"], F.lit(False)
    )
    assert_rows(no_baseline_df, [("above", "x", 2, 4.5, 0, None, None)])
    assert measure_drift(df.limit(0), ["period"], ["x"], F.lit(True)).isEmpty()
