"""Vantage-point trees over 64-bit fingerprints under the Hamming distance.

A node partitions its points by their distance to one vantage point. By the triangle inequality, two points within
``radius`` of each other differ by at most ``radius`` in that distance. The inner branch therefore extends ``radius``
beyond the boundary, and every close pair stays together in at least one branch; all pairs across branches are pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_VANTAGE_CANDIDATES = 8
_SPLIT_SAMPLE_SIZE = 2048
_LEAF_POINTS = 384
_COMPARISON_BATCH_SIZE = 1 << 20


class Split(NamedTuple):
    """A node split: the inner branch holds distances up to ``reach``, and the outer branch those above ``boundary``."""

    vantage: np.uint64
    boundary: int
    reach: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count(points ^ self.vantage)
        return points[distances <= self.reach], points[distances > self.boundary]


def choose_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> Split | None:
    """Return the candidate split with the fewest pairs to compare, or ``None`` if branch overlap cancels any gain."""
    sample = points[:: max(len(points) // _SPLIT_SAMPLE_SIZE, 1)]
    candidates = points[rng.integers(len(points), size=_VANTAGE_CANDIDATES)]
    distances = np.bitwise_count(candidates[:, None] ^ sample)
    cumulative_counts = np.array(
        [np.bincount(row, minlength=65 + radius) for row in distances]
    ).cumsum(axis=1)
    pair_counts = (
        cumulative_counts[:, radius:] ** 2
        + (len(sample) - cumulative_counts[:, :65]) ** 2
    )
    best_index, boundary = np.unravel_index(pair_counts.argmin(), pair_counts.shape)
    if pair_counts[best_index, boundary] >= len(sample) ** 2:
        return None
    return Split(candidates[best_index], int(boundary), int(boundary) + radius)


class VantageTree:
    """A vantage-point tree built from ``points`` with a target ``leaf_size``. Node n has children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, radius: int, leaf_size: int):
        self._splits: dict[int, Split] = {}
        self._leaves: dict[int, int] = {}
        rng = np.random.default_rng(0)
        stack = [(1, np.sort(points))]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > leaf_size and (
                split := choose_split(node_points, radius, rng)
            ):
                self._splits[node] = split
                stack += enumerate(split.branches(node_points), 2 * node)
            else:
                self._leaves[node] = len(self._leaves)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route ``points`` to leaves and yield (leaf id, leaf points). Points near a boundary go to both branches."""
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if node in self._leaves:
                yield self._leaves[node], node_points
            else:
                branches = enumerate(self._splits[node].branches(node_points), 2 * node)
                stack += (branch for branch in branches if len(branch[1]))


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of distinct ``points`` within ``radius`` in batches, smaller value first. Pairs may repeat."""
    for _, leaf in VantageTree(points, radius, _LEAF_POINTS).route(np.sort(points)):
        step = max(_COMPARISON_BATCH_SIZE // max(len(leaf), 1), 1)
        for start in range(0, len(leaf), step):
            queries = leaf[start : start + step]
            candidates = leaf[start:]
            left, right = np.nonzero(
                np.bitwise_count(queries[:, None] ^ candidates) <= radius
            )
            if (is_pair := left < right).any():
                yield queries[left[is_pair]], candidates[right[is_pair]]
