"""Per-group random forests, trained and applied on the executors without being persisted.

Spark ML trains one forest per job with a maximum depth of 30, which suits neither thousands of groups nor fully grown
trees. Here each task builds the subtrees of nodes small enough to fit in it, expanding only the branches reached by
prediction rows. Larger nodes are first split across tasks (:mod:`carepanel.models.tree_tops`) using the same rules.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepanel.models.batches import lists_to_matrix
from carepanel.models.tree_tops import NODE_KEY, assign_rows_to_nodes
from carepanel.models.trees import (
    ROWS_PER_BATCH,
    bootstrap_weights,
    sum_tree_predictions,
)
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.operators.ranking import number_rows
from carepanel.session import materialize, estimate_compute_partitions

# Half a megabyte of stored rows keeps a core busy for several seconds.
_TASK_BYTES = 512 << 10
# Targets are quantized to integer steps of their group's training range, so sums are exact in any order.
_TARGET_QUANTIZATION_STEPS = 1 << 30


@dataclass(frozen=True)
class ForestConfig:
    """Forest settings. ``rows_per_task`` caps both training and prediction rows per task without changing the trees."""

    trees: int = 100
    seed: int = 42
    rows_per_task: int = 20_000


class _Task(NamedTuple):
    """Training data for a group's forest or one node's subtree, plus prediction rows and their group and row hashes."""

    x: np.ndarray
    y: np.ndarray
    draws: np.ndarray
    unseen: np.ndarray
    groups: np.ndarray
    hashes: np.ndarray


def forest_predictions(
    df: DataFrame,
    is_training: Column,
    group_keys: Sequence[str],
    target: str,
    features: Sequence[str],
    factor: str,
    prediction_col: str,
    forest: ForestConfig = ForestConfig(),
    should_predict: Column | None = None,
) -> DataFrame:
    """Fit a random forest per group and return the rows matching ``should_predict`` with ``prediction_col`` added.

    By default, all non-training rows are scored. The input must have no nulls. Groups without training rows are dropped.
    """
    metadata_cols = {
        "_group": F.xxhash64(*group_keys),
        "_row": F.xxhash64(*df.columns),
        "_trains": is_training,
    }
    prepared_df = materialize(
        _with_target_encoding(
            _with_quantized_target(df.withColumns(metadata_cols), target), factor
        )
    )
    predict_df = prepared_df.filter(
        ~is_training if should_predict is None else should_predict
    )

    x = F.array(*(F.col(name).cast("double") for name in (*features, "_level_mean")))
    examples = prepared_df.filter("_trains").union(
        predict_df.withColumn("_trains", F.lit(False))
    )
    examples = examples.select(
        "_group", "_row", "_trains", x, F.coalesce("_steps", F.lit(0)), "_size"
    )
    tasks = _deal_into_tasks(
        examples.toDF("group", "row", "trains", "x", "y", "size"),
        len(features) + 1,
        forest,
    )
    tasks = tasks.repartition(
        estimate_compute_partitions(df, _TASK_BYTES), *NODE_KEY, "batch"
    )
    partial_sums = tasks.sortWithinPartitions(*NODE_KEY, "batch").mapInArrow(
        lambda batches: map(
            _fit_and_predict, _batch_tasks(_read_tasks(batches, forest))
        ),
        "_group long, _row long, total double, trees long",
    )

    quantized_mean = F.try_divide(
        F.sum(F.col("total").cast("decimal(30, 6)")).cast("double"), F.sum("trees")
    )
    means = partial_sums.groupBy("_group", "_row").agg(
        (quantized_mean / _TARGET_QUANTIZATION_STEPS).alias("_share")
    )
    low, high = F.col("_low"), F.col("_high")
    prediction = F.least(low + F.col("_share") * (high - low), high).alias(
        prediction_col
    )
    return predict_df.join(means, ["_group", "_row"]).select(*df.columns, prediction)


def _with_quantized_target(df: DataFrame, target: str) -> DataFrame:
    train_target = F.when(F.col("_trains"), F.col(target))
    low = F.col("_low")
    high = F.col("_high")
    aggregates = (
        F.min(train_target).alias("_low"),
        F.max(train_target).alias("_high"),
        F.count("*").alias("_size"),
    )
    ranges = materialize(df.groupBy("_group").agg(*aggregates).dropna())
    quantized_target = F.rint(
        F.try_divide(train_target - low, high - low) * _TARGET_QUANTIZATION_STEPS
    ).cast("long")
    return join_lookups(df, Lookup(ranges, ["_group"])).withColumn(
        "_steps", quantized_target
    )


def _with_target_encoding(df: DataFrame, factor: str) -> DataFrame:
    """Encode each level as its mean training target within the group. Unseen levels get the group mean.

    A regression tree's optimal categorical split is a threshold on this ordering, so one column handles any cardinality.
    """
    level_stats = df.groupBy("_group", factor).agg(
        F.sum("_steps").alias("total"), F.count("_steps").alias("n")
    )
    group_totals = (
        F.sum(name).over(Window.partitionBy("_group")) for name in ("total", "n")
    )
    mean = F.coalesce(
        F.try_divide("total", "n"), F.try_divide(*group_totals), F.lit(0.0)
    ).alias("_level_mean")
    return join_lookups(
        df,
        Lookup(
            materialize(level_stats.select("_group", factor, mean)), ["_group", factor]
        ),
    )


def _deal_into_tasks(uses: DataFrame, width: int, forest: ForestConfig) -> DataFrame:
    """Add ``node`` and ``batch``, which identify a task within a group. Both are null if the group fits in one task."""
    is_large = F.col("size") > forest.rows_per_task
    small_groups = uses.filter(~is_large).withColumns(
        dict.fromkeys(("node", "batch", "weight"), F.lit(None).cast("long"))
    )
    if uses.filter(is_large).isEmpty():
        return small_groups

    nodes = assign_rows_to_nodes(
        uses.filter(is_large), width, forest.trees, forest.seed, forest.rows_per_task
    )
    nodes = materialize(nodes.withColumn("trains", F.col("weight") > 0))
    predict_df = number_rows(nodes.filter(~F.col("trains")), NODE_KEY, ["row"])
    predict_df = predict_df.select(
        *nodes.columns,
        F.floor((F.col("row_no") - 1) / forest.rows_per_task).alias("batch"),
    )
    train_df = nodes.filter("trains").join(
        predict_df.select(*NODE_KEY, "batch").distinct(), NODE_KEY
    )
    return small_groups.unionByName(
        train_df.unionByName(predict_df), allowMissingColumns=True
    )


def _read_tasks(
    batches: Iterable[pa.RecordBatch], forest: ForestConfig
) -> Iterator[_Task]:
    """Yield one task at a time from Arrow batches sorted by task key."""

    def split_by_task() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            task_keys = np.column_stack(
                [batch[name].fill_null(-1).to_numpy() for name in (*NODE_KEY, "batch")]
            )
            starts = np.flatnonzero(
                np.r_[True, (task_keys[1:] != task_keys[:-1]).any(axis=1)]
            ).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield task_keys[start].tolist(), batch[start:end]

    for _, chunks in groupby(split_by_task(), key=lambda item: item[0]):
        table = pa.Table.from_batches(chunk for _, chunk in chunks)
        table = table.sort_by([("trains", "descending"), ("row", "ascending")])
        n_train = int(table["trains"].to_numpy().sum())
        x = lists_to_matrix(table["x"])
        y = table["y"].to_numpy()[:n_train].astype(float)
        hashes = table["row"].to_numpy()
        if (is_nonconstant := np.ptp(x[:n_train], axis=0) > 0).any():
            x = x[:, is_nonconstant]
        if table["node"].null_count:
            weights = bootstrap_weights(
                hashes[:n_train], np.arange(forest.trees), forest.seed
            )
        else:
            weights = table["weight"].to_numpy()[None, :n_train]
        yield _Task(
            x[:n_train],
            y,
            weights,
            x[n_train:],
            table["group"].to_numpy()[n_train:],
            hashes[n_train:],
        )


def _batch_tasks(tasks: Iterable[_Task]) -> Iterator[list[_Task]]:
    """Batch small tasks with the same tree and feature counts to amortize the fixed overhead of each tree level.

    Each batch is fitted in one pass, so a task's summation order does not depend on the other tasks in it.
    """
    pending = defaultdict(list)
    for task in tasks:
        shape = len(task.draws), task.x.shape[1]
        # A row that summarizes a large leaf has a fractional target, which would add rounding error to other tasks' sums.
        if task.draws.size > ROWS_PER_BATCH // 2 or (task.y % 1).any():
            yield [task]
            continue
        if (
            task.draws.size + sum(other.draws.size for other in pending[shape])
            > ROWS_PER_BATCH
        ):
            yield pending.pop(shape)
        pending[shape].append(task)
    yield from pending.values()


def _fit_and_predict(bundle: Sequence[_Task]) -> pa.RecordBatch:
    """Fit each task's trees and return the prediction sum and tree count per row, ignoring trees with empty samples."""
    x, y, weights, x_predict, groups, hashes = zip(*bundle)
    train_task_ids, predict_task_ids = (
        np.arange(len(bundle)).repeat([len(matrix) for matrix in matrices])
        for matrices in (x, x_predict)
    )
    prediction_sums = sum_tree_predictions(
        np.vstack(x),
        np.hstack(y),
        np.hstack(weights),
        np.vstack(x_predict),
        np.r_[train_task_ids, predict_task_ids],
    )
    tree_counts = np.array(
        [task_weights.any(axis=1).sum() for task_weights in weights]
    )[predict_task_ids]
    return pa.record_batch(
        [np.hstack(groups), np.hstack(hashes), prediction_sums, tree_counts],
        ["_group", "_row", "total", "trees"],
    )
