"""Gradient boosting for large datasets, using binned rows that Spark caches in packed blocks.

Binning, row subsampling, loss and split criterion match Spark ML's ``GBTClassifier``. The trees match too, except with
tied splits or per-node feature subsampling. Spark ML stores several objects per row and aggregates every row at every
level of every tree. Here a row takes about 30 bytes, and each level's job builds histograms only for the smaller child
of each split; the sibling's come from histogram subtraction. Only the histograms leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import islice
from operator import add
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from carepanel.models.batches import lists_to_matrix
from carepanel.models.binning import find_bin_edges, to_bins

if TYPE_CHECKING:
    from carepanel.models.boosting import BoostingConfig

# A block stores subsampling masks for this many trees. Rows are then repacked, which also truncates the RDD lineage.
_TREES_PER_PACKING = 32
_BATCHES_PER_BLOCK = 10
_ROOT = 1


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    gain: float


@dataclass
class _Tree:
    """A binary tree where node ``n`` has children ``2n`` and ``2n + 1``. Leaves store their margin contribution."""

    splits: dict[int, _Split] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)

    def route(self, bins: np.ndarray, row_mask: np.ndarray) -> dict[int, np.ndarray]:
        """Route the rows selected by ``row_mask`` through the tree and return a row mask for each unsplit node."""
        node_masks = {_ROOT: row_mask}
        for node, split in sorted(self.splits.items()):
            parent_mask = node_masks.pop(node)
            node_masks[2 * node] = parent_mask & (
                bins[split.feature] <= split.last_left_bin
            )
            node_masks[2 * node + 1] = parent_mask ^ node_masks[2 * node]
        return node_masks


class _Block(NamedTuple):
    """Packed rows along each array's last axis. ``signs`` holds -1/1 labels; ``draws`` has a sampling bit per tree."""

    bins: np.ndarray
    signs: np.ndarray
    weights: np.ndarray
    draws: np.ndarray
    margins: np.ndarray


@dataclass(frozen=True)
class PackedModel:
    """A boosted tree ensemble and the bin edges its splits refer to."""

    edges: Sequence[np.ndarray]
    trees: Sequence[_Tree]

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match Spark ML so that callers can use either model."""
        return len(self.trees)

    def first_trees(self, n_trees: int) -> PackedModel:
        return replace(self, trees=self.trees[:n_trees])

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for an array column of features."""

        @F.arrow_udf("double")
        def score(values: pa.Array) -> pa.Array:
            margins = _predict_margins(
                self.trees, _bin_features(values, self.edges), np.zeros(len(values))
            )
            return pa.array(1 / (1 + np.exp(-2 * margins)))

        # Mark the UDF nondeterministic so that Spark does not duplicate it in every filter on its result.
        return score.asNondeterministic()(features)

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or zeros if there are no splits."""
        gains = np.zeros(len(self.edges))
        for tree in self.trees:
            for split in tree.splits.values():
                gains[split.feature] += split.gain
        return gains / (gains.sum() or 1)


class PackedBooster:
    """Train on materialized examples with a ``features`` array. Sampling is by row position, which must be stable."""

    def __init__(
        self, examples: DataFrame, label: str, weight: str, settings: BoostingConfig
    ):
        self.examples = examples
        self.label = label
        self.weight = weight
        self.settings = settings
        self.edges = find_bin_edges(examples, weight, settings.bins, settings.seed)
        self.trees: list[_Tree] = []

    def fit(self, n_trees: int) -> PackedModel:
        """Fit a model with ``n_trees`` trees, reusing the trees from earlier calls."""
        while len(self.trees) < n_trees:
            self._add_trees(min(n_trees - len(self.trees), _TREES_PER_PACKING))
        return PackedModel(self.edges, self.trees[:n_trees])

    def _add_trees(self, n_trees: int) -> None:
        blocks, cached_rdds = self._blocks(n_trees), []
        try:
            for draw in range(n_trees):
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                self.trees.append(self._grow(blocks, draw))
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                blocks = blocks.map(partial(_update_margins, self.trees[-1]))
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()

    def _blocks(self, n_trees: int) -> RDD:
        """Pack rows into blocks with their current margins and subsampling masks for the next ``n_trees`` trees."""
        seed = self.settings.seed + len(self.trees) + 1
        fraction = self.settings.row_share
        draws = F.array(
            *(F.rand(seed + draw) < fraction for draw in range(n_trees))
        ).alias("draws")
        label = F.col(self.label).cast("byte")
        weight = F.col(self.weight).cast("double")
        training_df = self.examples.select("features", label, weight, draws)
        packed_df = training_df.mapInArrow(
            partial(_pack_batches, self.edges, tuple(self.trees)),
            "arrays array<binary>",
        )
        return packed_df.rdd.mapPartitions(_concat_batches)

    def _grow(self, blocks: RDD, draw: int) -> _Tree:
        tree, is_first = _Tree(), not self.trees
        learning_rate = 1.0 if is_first else self.settings.learning_rate
        rng = np.random.default_rng([abs(self.settings.seed), len(self.trees)])
        width = max(map(len, self.edges)) + 1
        # Limit the treeReduce fan-in to about 64 tasks per process.
        reduce_depth = max(math.ceil(math.log(blocks.getNumPartitions(), 64)), 1)

        def aggregate_histograms(nodes: list[int]) -> dict[int, np.ndarray]:
            hists = blocks.map(
                partial(_build_histograms, tree, nodes, draw, is_first, width)
            ).treeReduce(add, reduce_depth)
            return dict(zip(nodes, hists))

        level_hists = aggregate_histograms([_ROOT])
        totals = {_ROOT: level_hists[_ROOT][:, 0].sum(axis=1)}
        for depth in range(1, self.settings.max_depth + 1):
            smaller_children = []
            for node, hist in level_hists.items():
                if best_split := _best_split(hist, self.settings, rng):
                    tree.splits[node], totals[2 * node], totals[2 * node + 1] = (
                        best_split
                    )
                    smaller_children.append(
                        min(2 * node, 2 * node + 1, key=lambda child: totals[child][0])
                    )
            if not smaller_children or depth == self.settings.max_depth:
                break
            child_hists = aggregate_histograms(smaller_children)
            level_hists = child_hists | {
                node ^ 1: _subtract_histograms(level_hists[node // 2], hist)
                for node, hist in child_hists.items()
            }
        for node, (_, weight, residual) in totals.items():
            if node not in tree.splits:
                tree.leaves[node] = (
                    float(learning_rate * (residual / weight)) if weight else 0.0
                )
        return tree


def _bin_features(features: pa.Array, edges: Sequence[np.ndarray]) -> np.ndarray:
    return to_bins(lists_to_matrix(pa.chunked_array([features])), edges)


def _predict_margins(
    trees: Sequence[_Tree], bins: np.ndarray, base_margins: np.ndarray
) -> np.ndarray:
    margins = base_margins.copy()
    all_rows_mask = np.ones(len(base_margins), bool)
    for tree in trees:
        for node, leaf_mask in tree.route(bins, all_rows_mask).items():
            margins[leaf_mask.nonzero()] += tree.leaves[node]
    return margins


def _update_margins(tree: _Tree, block: _Block) -> _Block:
    return block._replace(margins=_predict_margins([tree], block.bins, block.margins))


def _pack_batches(
    edges: Sequence[np.ndarray],
    trees: Sequence[_Tree],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch, containing a block's arrays serialized as Arrow tensors."""

    def serialize_tensor(array: np.ndarray) -> bytes:
        stream = pa.BufferOutputStream()
        pa.ipc.write_tensor(pa.Tensor.from_numpy(array), stream)
        return stream.getvalue().to_pybytes()

    for batch in batches:
        features, labels, weights, draws = batch.columns
        bins = _bin_features(features, edges)
        is_sampled = draws.flatten().to_numpy(False).reshape(len(batch), -1)
        bitmasks = is_sampled @ (1 << np.arange(is_sampled.shape[1], dtype=np.uint32))
        margins = _predict_margins(trees, bins, np.zeros(len(batch)))
        block = _Block(
            bins, 2 * labels.to_numpy() - 1, weights.to_numpy(), bitmasks, margins
        )
        yield pa.record_batch(
            [pa.array([list(map(serialize_tensor, block))])], ["arrays"]
        )


def _concat_batches(rows: Iterator[Row]) -> Iterator[_Block]:
    batches = (
        [pa.ipc.read_tensor(pa.BufferReader(data)).to_numpy() for data in row.arrays]
        for row in rows
    )
    while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
        yield _Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*chunk)))


def _build_histograms(
    tree: _Tree, nodes: list[int], draw: int, is_first: bool, width: int, block: _Block
) -> np.ndarray:
    """Sum the count, weight and weighted residual of the sampled rows by node, feature and bin.

    The first tree is fitted to the labels, the others to the negative gradient of the logistic loss.
    """
    node_masks = tree.route(block.bins, (block.draws & (1 << draw)) != 0)
    hists = np.zeros((len(nodes), 3, len(block.bins), width))
    for hist, node in zip(hists, nodes):
        rows = np.flatnonzero(node_masks[node])
        if not len(rows):
            continue
        signs = block.signs[rows]
        weights = block.weights[rows]
        residuals = weights * (
            signs
            if is_first
            else 4 * signs / (1 + np.exp(2 * signs * block.margins[rows]))
        )
        for feature, bins in enumerate(block.bins):
            bin_indices = bins[rows].astype(np.intp)
            for stat_index, stat_values in enumerate((None, weights, residuals)):
                hist[stat_index, feature] = np.bincount(bin_indices, stat_values, width)
    return hists


def _subtract_histograms(parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    """Return the sibling's histogram. Empty bins are exactly zero so that rounding error cannot favour one of them."""
    return np.where(parent[0] > child[0], parent - child, 0.0)


def _best_split(
    hist: np.ndarray, settings: BoostingConfig, rng: np.random.Generator
) -> tuple[_Split, np.ndarray, np.ndarray] | None:
    """Return the split that most reduces squared error and its left and right totals, or None if no split has gain."""
    left = hist.cumsum(axis=2)
    right = left[:, :, -1:] - left
    n_features = hist.shape[1]
    feature_mask = rng.permutation(n_features) < math.ceil(
        settings.feature_share * n_features
    )
    min_count, min_weight = np.minimum(left[:2], right[:2])
    is_valid = (
        feature_mask[:, None]
        & (min_count >= settings.min_rows_per_leaf)
        & (min_weight > 0)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        left_mean = left[2] / left[1]
        right_mean = right[2] / right[1]
        gains = (
            left[1] * right[1] / (left[1] + right[1]) * (left_mean - right_mean) ** 2
        )
        gains = np.where(
            is_valid & ~np.isclose(left_mean, right_mean, rtol=1e-9, atol=0), gains, 0.0
        )
    feature, split_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
    if not gains[feature, split_bin]:
        return None
    return (
        _Split(feature, split_bin, float(gains[feature, split_bin])),
        left[:, feature, split_bin],
        right[:, feature, split_bin],
    )
