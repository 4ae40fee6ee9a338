"""Boosting runs hundreds of jobs over the same partitions, so partition count and placement determine its runtime."""

import re

import pytest

from carepanel.models import boosting
from carepanel.plans import alerts
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("rows", "tasks"), [(10, 1), (50_000, 2), (3_000_000, 12), (20_000_000, 24)]
)
def test_boosting_exceeds_twelve_partitions_only_when_they_are_full(spark, rows, tasks):
    plan = get_physical_plan(boosting._order_deterministically(spark.range(rows)))
    partition_counts = re.findall(
        r"Arguments: (?:SinglePartition|hashpartitioning\(id#\w+, (\d+)\))", plan
    )
    assert [int(count or 1) for count in partition_counts] == [tasks]


def record_fit_events(spark, odd_dir, monkeypatch, job) -> list[str]:
    """Run a job and return the model names recorded at the start and end of each ridge or boosted tree fit."""
    events = []

    def spy_on(module, function_name: str, model_name: str) -> None:
        fit = getattr(module, function_name)

        def wrapper(*args):
            events.append(model_name)
            result = fit(*args)
            events.append(model_name)
            return result

        monkeypatch.setattr(module, function_name, wrapper)

    spy_on(alerts, "fit_ridge", "ridge")
    spy_on(boosting, "fit_boosted_trees", "trees")
    spy_on(alerts, "_validation_probabilities", "trees")
    spy_on(alerts, "boosted_importances", "trees")
    job(spark, odd_dir, boosting.BoostingConfig(max_trees=1, max_depth=1))
    return events


def test_model_comparison_fits_ridge_and_trees_sequentially(
    spark, odd_dir, monkeypatch
):
    assert record_fit_events(
        spark, odd_dir, monkeypatch, alerts.alert_model_comparison
    ) == 2 * ["ridge"] + 4 * ["trees"]


@pytest.mark.parametrize(
    "job", [alerts.alert_operating_points, alerts.alert_model_drivers]
)
def test_jobs_using_both_models_fit_ridge_and_trees_sequentially(
    spark, odd_dir, monkeypatch, job
):
    assert record_fit_events(spark, odd_dir, monkeypatch, job) == 2 * ["ridge"] + 4 * [
        "trees"
    ]


def test_quartile_alerts_fit_ridge_and_trees_sequentially(spark, odd_dir, monkeypatch):
    assert record_fit_events(
        spark, odd_dir, monkeypatch, alerts.quartile_shortage_alerts
    ) == 2 * ["ridge"] + 4 * ["trees"]
