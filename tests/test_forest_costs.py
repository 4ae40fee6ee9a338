"""Forests skip work that cannot change their predictions."""

import numpy as np
import pyarrow as pa

from carepanel.models import forest, trees
from tests.brute_force import predict_with_full_tree


def test_two_row_nodes_are_split_without_scoring_candidates(monkeypatch):
    rng = np.random.default_rng(15)
    x, y = rng.normal(size=(60, 1)), rng.integers(0, 1 << 30, 60).astype(float)
    x[:10] = x[10:20]
    weights, x_test = rng.poisson(1, (6, 60)), np.vstack([x, rng.normal(size=(30, 1))])
    expected = [
        sum(predict_with_full_tree(x.repeat(w, 0), y.repeat(w), point) for w in weights)
        for point in x_test
    ]

    scored_sizes = []
    best_splits = trees._TreeBatch._best_splits
    monkeypatch.setattr(
        trees._TreeBatch,
        "_best_splits",
        lambda self: scored_sizes.extend(self.sizes) or best_splits(self),
    )
    # A constant feature cannot be split, and ties between duplicate features resolve to the first one.
    x, x_test = np.hstack([0 * x, x, x]), np.hstack([0 * x_test, x_test, -x_test])
    np.testing.assert_allclose(
        trees.sum_tree_predictions(x, y, weights, x_test), expected, rtol=1e-12
    )
    assert min(scored_sizes) == 3


def test_small_groups_are_batched_but_fit_independent_forests():
    rng = np.random.default_rng(16)
    config = forest.ForestConfig()
    tables = []
    expected = {}
    for group, n_train in enumerate([1, 2, 3, *[30] * 20, 400]):
        # Groups share their feature values but not their targets.
        x = rng.integers(0, 5, (n_train + 4, 2)).astype(float)
        y = rng.integers(0, 1 << 30, n_train + 4)
        hashes, nulls = np.arange(n_train + 4), pa.nulls(n_train + 4, pa.int64())
        columns = {
            "group": np.full(len(x), group),
            "row": hashes,
            "trains": hashes < n_train,
            "x": list(x),
            "y": y,
        }
        tables.append(pa.table({**columns, "node": nulls, "batch": nulls}))
        weights = trees.bootstrap_weights(
            hashes[:n_train], np.arange(config.trees), config.seed
        )
        weights = weights[weights.any(axis=1)]
        totals = trees.sum_tree_predictions(
            x[:n_train], y[:n_train].astype(float), weights, x[n_train:]
        )
        expected |= {
            (group, row): (total, len(weights))
            for row, total in zip(hashes[n_train:], totals)
        }

    record_batches = pa.concat_tables(tables).combine_chunks().to_batches(50)
    task_batches = list(forest._batch_tasks(forest._read_tasks(record_batches, config)))
    results = pa.Table.from_batches(
        map(forest._fit_and_predict, task_batches)
    ).to_pylist()
    assert {
        (result["_group"], result["_row"]): (result["total"], result["trees"])
        for result in results
    } == expected
    assert len(results) == len(expected) and len(task_batches) <= 4
    assert all(
        sum(task.draws.size for task in batch) <= trees.ROWS_PER_BATCH
        for batch in task_batches
    )
