"""Distributed splitting of forest nodes too large for one task, using the split rules of :mod:`carepanel.models.trees`.

A group's rows are sorted once per feature and partitioned into slices. At each tree level, every slice aggregates its
rows by node, Spark computes prefix sums over the preceding slices, and each slice then scores its candidate splits.
All trees share the same slices, since a row's bootstrap weights and nodes are determined by its hash and features.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from carepanel.models.batches import lists_to_matrix
from carepanel.models.trees import bootstrap_weights, split_gain, midpoint, splitmix64
from carepanel.operators.ranking import number_rows
from carepanel.session import create_local_dataframe, materialize, parse_schema

NODE_KEY = ["group", "node"]

_SLICE_KEY = ["group", "sorted_by", "slice"]
# Sentinel feature index for slices of prediction rows, and for leaves, which store their value as the threshold.
_NO_FEATURE = -1
_PAIRS_PER_BATCH = 250_000

_SPLITS_SCHEMA = "group long, node long, feature int, threshold double"
_SUMS_SCHEMA = (
    "node long, n long, weight long, total long, lowest long, highest long, last double"
)
_CANDIDATE_SPLITS_SCHEMA = "node long, gain double, threshold double"
_ROUTED_ROWS_SCHEMA = "node long, row long, weight long, x array<double>, y double"


def assign_rows_to_nodes(
    df: DataFrame, n_features: int, trees: int, seed: int, max_rows: int
) -> DataFrame:
    """Assign each row a ``node`` and ``weight`` per tree that uses it, with at most ``max_rows`` training rows per node.

    ``df`` has ``group``, ``row``, ``trains``, an array ``x`` of length ``n_features`` and an integer ``y``. Prediction
    rows have weight 0. An oversized node that no split improves is represented by one training row with its mean.
    """
    sorted_by = F.explode(
        F.when(F.col("trains"), F.lit([*range(n_features)])).otherwise(
            F.lit([_NO_FEATURE])
        )
    )
    exploded = df.withColumn("sorted_by", sorted_by).withColumn(
        "value", F.get("x", "sorted_by")
    )
    numbered = number_rows(exploded, ["group", "sorted_by"], ["value", "row"])
    slices = numbered.withColumn("slice", F.floor((F.col("row_no") - 1) / max_rows))
    slices = materialize(slices.select(*_SLICE_KEY, "row_no", "row", "x", "y"))
    slice_keys = materialize(slices.select(*_SLICE_KEY).distinct())

    def map_slices(
        slice_fn: Callable,
        output_ddl: str,
        splits: DataFrame,
        offsets: DataFrame | None = None,
    ) -> DataFrame:
        schema = parse_schema(f"group long, sorted_by int, slice long, {output_ddl}")
        arrow_schema = to_arrow_schema(schema)

        def process_slice(
            key: tuple, slice_rows: pa.Table, known: pa.Table
        ) -> pa.Table:
            results = slice_fn(_Slice(key[1].as_py(), slice_rows, known, trees, seed))
            keyed = (
                [*(pa.repeat(key_value, len(result[0])) for key_value in key), *result]
                for result in results
            )
            return pa.Table.from_batches(
                (pa.record_batch(cols, schema=arrow_schema) for cols in keyed),
                arrow_schema,
            )

        node_state = slice_keys.join(splits, "group")
        node_state = (
            node_state
            if offsets is None
            else node_state.unionByName(offsets, allowMissingColumns=True)
        )
        return (
            slices.groupBy(*_SLICE_KEY)
            .cogroup(node_state.groupBy(*_SLICE_KEY))
            .applyInArrow(process_slice, schema)
        )

    splits = create_local_dataframe(df.sparkSession, [], _SPLITS_SCHEMA)
    while (
        offsets := materialize(
            _compute_slice_offsets(
                map_slices(_Slice.sums, _SUMS_SCHEMA, splits), max_rows
            )
        )
    ).count():
        splits = materialize(
            splits.union(
                _choose_splits(
                    offsets,
                    map_slices(_Slice.cuts, _CANDIDATE_SPLITS_SCHEMA, splits, offsets),
                )
            )
        )

    leaves = splits.where(F.col("feature") == _NO_FEATURE)
    placeholder_rows = leaves.select(
        *NODE_KEY, F.lit(0), F.lit(1), F.lit([0.0] * n_features), "threshold"
    )
    return (
        map_slices(_Slice.routed, _ROUTED_ROWS_SCHEMA, splits)
        .drop("sorted_by", "slice")
        .union(placeholder_rows)
    )


def _compute_slice_offsets(slice_sums: DataFrame, max_rows: int) -> DataFrame:
    """Compute each oversized node's totals and, for every slice, its prefix sums over the preceding slices."""
    node_window = Window.partitionBy(*NODE_KEY, "sorted_by")
    running_window = node_window.orderBy("slice")
    offsets = slice_sums.where(F.col("sorted_by") != _NO_FEATURE).select(
        *_SLICE_KEY,
        "node",
        *(
            F.sum(name).over(node_window).alias(name)
            for name in ("n", "weight", "total")
        ),
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(f"{name}_before")
            for name in ("weight", "total")
        ),
        F.lag("last").over(running_window).alias("value_before"),
        (F.min("lowest").over(node_window) < F.max("highest").over(node_window)).alias(
            "is_mixed"
        ),
    )
    return offsets.where(F.col("n") > max_rows)


def _choose_splits(offsets: DataFrame, candidates: DataFrame) -> DataFrame:
    sort_key = F.struct(
        (-F.col("gain")).alias("loss"), F.col("sorted_by").alias("feature"), "threshold"
    )
    best_splits = candidates.groupBy(*NODE_KEY).agg(F.min(sort_key).alias("best"))
    nodes = offsets.select(
        *NODE_KEY, "is_mixed", (F.col("total") / F.col("weight")).alias("mean")
    ).distinct()
    split = F.when(F.col("is_mixed"), F.col("best"))
    split_cols = F.coalesce(split["feature"], F.lit(_NO_FEATURE)), F.coalesce(
        split["threshold"], "mean"
    )
    return nodes.join(best_splits, NODE_KEY, "left").select(*NODE_KEY, *split_cols)


class _Slice:
    """One task's rows sorted by a feature, with the existing splits and the offsets of the nodes still to be split."""

    def __init__(
        self,
        sorted_by: int,
        slice_rows: pa.Table,
        known: pa.Table,
        trees: int,
        seed: int,
    ):
        self.sorted_by = sorted_by
        self.trees = trees
        self.seed = seed
        self.members = slice_rows.sort_by("row_no")
        self.known = known.sort_by("node")
        self.x, self.y = (
            lists_to_matrix(self.members["x"]),
            self.members["y"].to_numpy(),
        )

    def _look_up(self, nodes: np.ndarray, *columns: str) -> list[np.ndarray]:
        """Look up ``columns`` for each node, returning NaN for missing values."""
        known_nodes = self.known["node"].to_numpy()
        indices = known_nodes.searchsorted(nodes)
        indices[np.append(known_nodes, 0)[indices] != nodes] = len(known_nodes)
        return [
            np.append(self.known[name].to_numpy(), np.nan)[indices] for name in columns
        ]

    def _visits(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the nodes, row indices and weights for each batch of trees, sorted by node, with node start offsets."""
        trees_per_batch = max(_PAIRS_PER_BATCH // len(self.x), 1)
        is_training = self.sorted_by != _NO_FEATURE
        for first_tree in range(0, self.trees, trees_per_batch):
            tree_ids = np.arange(
                first_tree, min(first_tree + trees_per_batch, self.trees)
            )
            weights = (
                bootstrap_weights(self.members["row"].to_numpy(), tree_ids, self.seed)
                * is_training
            )
            tree_indices, rows = np.nonzero((weights > 0) | (not is_training))
            nodes, active, keep_mask = (
                tree_ids[tree_indices],
                np.arange(len(rows)),
                np.ones(len(rows), bool),
            )
            while len(active):
                feature, threshold = self._look_up(
                    nodes[active], "feature", "threshold"
                )
                keep_mask[active[feature == _NO_FEATURE]] = not is_training
                active, threshold, feature = (
                    column[feature >= 0] for column in (active, threshold, feature)
                )
                nodes[active] = splitmix64(nodes[active]) + (
                    self.x[rows[active], feature.astype(int)] > threshold
                )
            if len(
                order := np.flatnonzero(keep_mask)[
                    np.argsort(nodes[keep_mask], kind="stable")
                ]
            ):
                starts = np.flatnonzero(np.r_[True, np.diff(nodes[order]) != 0])
                yield nodes[order], rows[order], weights[tree_indices, rows][
                    order
                ], starts

    def sums(self) -> Iterator[list]:
        for nodes, rows, weights, starts in self._visits():
            sizes = np.diff(starts, append=len(nodes))
            y = self.y[rows]
            totals = np.add.reduceat(weights, starts), np.add.reduceat(
                weights * y, starts
            )
            y_range = np.minimum.reduceat(y, starts), np.maximum.reduceat(y, starts)
            yield [
                nodes[starts],
                sizes,
                *totals,
                *y_range,
                self.x[rows[starts + sizes - 1], self.sorted_by],
            ]

    def cuts(self) -> Iterator[list]:
        """Yield each oversized node's best candidate splits, among the thresholds just before this slice's rows."""
        for nodes, rows, weights, starts in self._visits():
            sizes, values = (
                np.diff(starts, append=len(nodes)),
                self.x[rows, self.sorted_by],
            )
            weight, total, *offsets, value_before = self._look_up(
                nodes[starts],
                "weight",
                "total",
                "weight_before",
                "total_before",
                "value_before",
            )
            prefix_sums = (
                np.cumsum(terms) - terms for terms in (weights, weights * self.y[rows])
            )
            left_sums = (
                sums + (offset - sums[starts]).repeat(sizes)
                for sums, offset in zip(prefix_sums, offsets)
            )
            prev_values = np.roll(values, 1)
            prev_values[starts] = value_before
            gains = np.where(
                prev_values < values,
                split_gain(*left_sums, weight.repeat(sizes), total.repeat(sizes)),
                np.nan,
            )
            best_indices = np.flatnonzero(
                gains == np.fmax.reduceat(gains, starts).repeat(sizes)
            )
            yield [
                nodes[best_indices],
                gains[best_indices],
                midpoint(prev_values[best_indices], values[best_indices]),
            ]

    def routed(self) -> Iterator[list]:
        """Yield rows with their nodes. Training rows come only from the first feature's slices, to avoid duplicates."""
        if self.sorted_by <= 0:
            for nodes, rows, weights, _ in self._visits():
                row_hashes, x = (
                    self.members[name].take(rows).combine_chunks()
                    for name in ("row", "x")
                )
                yield [nodes, row_hashes, weights, x, self.y[rows].astype(float)]
