"""Best-fit-decreasing bin packing over a histogram of sizes, with the open bins in a balanced search tree.

The best-fit bin for an item remains the best fit for items of the same size until it runs out of capacity. Equal-sized
items are therefore placed in bulk, so runtime scales with the number of distinct sizes and bins, not the item count.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

# (remaining capacity, bin id)
_Bin = tuple[int, int]


class Placement(NamedTuple):
    """Assignment of the next ``count`` items of a given ``size`` to a bin."""

    size: int
    count: int
    bin: int


class _Node(NamedTuple):
    left: _Node | None
    bin: _Bin
    right: _Node | None
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, bin_: _Bin, right: _Node | None) -> _Node:
    return _Node(left, bin_, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, bin_: _Bin, right: _Node | None) -> _Node:
    """Build a balanced AVL node from subtrees whose heights differ by at most two."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _make_node(left.left, left.bin, _make_node(inner, bin_, right))
        return _make_node(
            _make_node(left.left, left.bin, inner.left),
            inner.bin,
            _make_node(inner.right, bin_, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _make_node(_make_node(left, bin_, inner), right.bin, right.right)
        return _make_node(
            _make_node(left, bin_, inner.left),
            inner.bin,
            _make_node(inner.right, right.bin, right.right),
        )
    return _make_node(left, bin_, right)


def _insert(node: _Node | None, bin_: _Bin) -> _Node:
    if node is None:
        return _make_node(None, bin_, None)
    if bin_ < node.bin:
        return _rebalance(_insert(node.left, bin_), node.bin, node.right)
    return _rebalance(node.left, node.bin, _insert(node.right, bin_))


def _pop_best_fit(node: _Node | None, size: int) -> tuple[_Bin | None, _Node | None]:
    """Return the bin with the least remaining capacity that fits ``size``, if any, and the tree without that bin."""
    if node is None:
        return None, None
    if node.bin[0] < size:
        best_fit, right = _pop_best_fit(node.right, size)
        return best_fit, _rebalance(node.left, node.bin, right)
    best_fit, left = _pop_best_fit(node.left, size)
    if best_fit:
        return best_fit, _rebalance(left, node.bin, node.right)
    successor, right = _pop_best_fit(node.right, size)
    return node.bin, _rebalance(left, successor, right) if successor else left


def pack_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack items using best-fit decreasing. ``histogram`` maps each positive size to its item count.

    Ties go to the lowest bin id. A new bin is opened only when no open bin fits the item, and an item larger than
    ``capacity`` gets its own bin.
    """
    placements, tree, num_bins = [], None, 0
    for size, count in sorted(histogram.items(), reverse=True):
        while count:
            best_fit, tree = _pop_best_fit(tree, size)
            free_space, bin_id = best_fit or (max(capacity, size), num_bins)
            num_bins += best_fit is None
            num_placed = min(count, free_space // size)
            placements.append(Placement(size, num_placed, bin_id))
            tree = _insert(tree, (free_space - num_placed * size, bin_id))
            count = count - num_placed
    return placements


def pack_into_bins(histogram: Mapping[int, int], num_bins: int) -> list[Placement]:
    """Run :func:`pack_best_fit`, increasing the capacity from the average bin load until the items fit in ``num_bins``.

    Items larger than the average need a bin each, so the average is computed over the remaining items and bins.
    """
    total = sum(size * count for size, count in histogram.items())
    shared_bins = num_bins
    for size, count in sorted(histogram.items(), reverse=True):
        if size * shared_bins <= total:
            break
        total = total - size * count
        shared_bins = shared_bins - count
    capacity = -(-total // shared_bins)
    step = max(capacity >> 14, 1)
    while True:
        placements = pack_best_fit(histogram, capacity)
        if all(placement.bin < num_bins for placement in placements):
            return placements
        capacity = capacity + step
        step = step + (step + 1) // 2
