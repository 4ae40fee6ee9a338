"""Fully grown regression trees for data that fits in one task, plus the split criteria shared with larger nodes.

With integer targets all sums are exact, so a node's best split does not depend on summation order.
Ties between splits are broken by the first feature, then by the lowest threshold.
"""

import numpy as np

# Trees are grown in batches, sized so that the arrays fit in the CPU cache.
ROWS_PER_BATCH = 50_000
_CHILD_OFFSETS = np.array([[1], [2]], np.int8)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each 64-bit integer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> 31).view(np.int64)


def bootstrap_weights(
    row_hashes: np.ndarray, tree_ids: np.ndarray, seed: int
) -> np.ndarray:
    """Return Poisson bootstrap weights per tree and row, reproducible in any task from the row hash alone."""
    poisson_cdf = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 16)]))
    salts = splitmix64(splitmix64(np.array([seed])) + tree_ids)
    return poisson_cdf.searchsorted(
        splitmix64(row_hashes ^ salts[:, None]) / 2.0**64 + 0.5
    )


def split_gain(
    left_weight: np.ndarray, left_sum: np.ndarray, weight: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Return a split's reduction in squared error times the node weight, or 0 if either child is empty."""
    return np.square(left_sum * weight - total * left_weight) / np.maximum(
        left_weight * (weight - left_weight), 1
    )


def midpoint(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return a threshold that separates two values, even if they are adjacent floats."""
    middle = (lower + upper) / 2
    return np.where(middle < upper, middle, lower)


def sum_tree_predictions(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    x_test: np.ndarray,
    forest_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Grow one tree per row of bootstrap ``weights`` and return their summed predictions for ``x_test``.

    A fully grown tree predicts an in-bag row's own target, unless a row with identical features has a different one.
    Only the remaining (tree, row) pairs need a tree traversal.

    To grow several forests at once, pass ``forest_ids`` with the forest ID of each training row, ascending from 0,
    followed by that of each test row.
    """
    forest_ids = (
        np.zeros(len(x) + len(x_test), int) if forest_ids is None else forest_ids
    )
    train_forest, test_forest = np.split(forest_ids, [len(x)])
    match = _find_matching_training_rows(
        np.column_stack([x, train_forest]), y, np.column_stack([x_test, test_forest])
    )
    has_in_bag_match = (weights[:, match] > 0) & (match >= 0)
    total = has_in_bag_match.sum(axis=0) * y[match].astype(float)
    sort_idx = [np.lexsort((values, train_forest)) for values in x.T]
    starts = np.flatnonzero(np.diff(train_forest, prepend=-1))
    batch_size = max(ROWS_PER_BATCH // len(x), 1)
    for batch_start in range(0, len(weights), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        total += _TreeBatch(x, y, weights[batch], sort_idx, starts).predict(
            x_test, test_forest, ~has_in_bag_match[batch]
        )
    return total


def _find_matching_training_rows(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Map each test row to a training row with equal features, or to -1 if none exists or their targets conflict."""
    rows = np.ascontiguousarray(np.vstack([x, x_test]) + 0.0)
    _, first_idx, groups = np.unique(
        rows.view(f"V{rows[0].nbytes}").ravel(), return_index=True, return_inverse=True
    )
    train_groups = groups[: len(x)]
    first_idx[train_groups[y != y[first_idx[train_groups]]]] = len(x)
    return np.where(first_idx < len(x), first_idx, -1)[groups[len(x) :]]


class _TreeBatch:
    """A batch of trees whose active nodes are split together, one level at a time.

    For each feature, ``order`` lists the samples by node and then by value. Splits preserve that order, so nothing is
    sorted twice. A sample's weight and weighted target are packed into one complex number to sum both in one pass.
    """

    def __init__(
        self,
        x: np.ndarray,
        y: np.ndarray,
        weights: np.ndarray,
        sort_idx: list[np.ndarray],
        starts: np.ndarray,
    ):
        is_in_bag = weights > 0
        in_bag_idx = np.flatnonzero(is_in_bag)
        row = np.tile(np.arange(len(x)), len(weights)).take(in_bag_idx)
        self.values = x.T.take(row, axis=1)
        self.amounts = weights.take(in_bag_idx) * (1 + 1j * y).take(row)
        sample_ids = np.full(weights.shape, -1)
        sample_ids.put(in_bag_idx, np.arange(len(in_bag_idx)))
        sorted_samples = (sample_ids.take(rows, axis=1).ravel() for rows in sort_idx)
        self.order = np.stack(
            [samples.compress(samples >= 0) for samples in sorted_samples]
        )
        sizes = np.add.reduceat(is_in_bag, starts, axis=1, dtype=int)
        # Root node of each tree in each forest; -1 if the tree has no in-bag rows.
        self.roots = np.where(
            sizes > 0, np.cumsum(sizes > 0).reshape(sizes.shape) - 1, -1
        )
        self.sizes = sizes[sizes > 0]
        self.totals = np.add.reduceat(self.amounts, self.sizes.cumsum() - self.sizes)
        self.places = np.arange(len(row))
        # Child assignment per sample: 1 for left, 2 for right, 0 for a child that is not split further.
        self.side = np.zeros(len(row), np.int8)
        # Reuse buffers across levels, since allocating arrays of this size costs more than computing the sums.
        self.sums, self.scratch = np.empty(self.order.size, complex), np.empty(
            (3, self.order.size)
        )

    def predict(
        self, x_test: np.ndarray, forest_ids: np.ndarray, query_mask: np.ndarray
    ) -> np.ndarray:
        """Sum each row's predictions over the trees selected by ``query_mask``, growing only the branches visited."""
        roots = self.roots.take(forest_ids, axis=1)
        query_idx = np.flatnonzero(query_mask & (roots >= 0))
        node = roots.take(query_idx)
        row = np.tile(np.arange(len(x_test)), len(roots)).take(query_idx)
        features = x_test.T.ravel()
        total = np.zeros(len(x_test))
        pairs = []
        while len(node):
            feature, threshold, sizes, totals = self._best_splits()
            goes_right = features.take(
                (feature * len(x_test)).take(node) + row
            ) > threshold.take(node)
            child = node + len(feature) * goes_right
            is_active = np.zeros(sizes.shape, bool)
            is_active.ravel()[child] = True
            is_active &= (sizes > 2) & ~np.isnan(threshold)
            samples = self._descend(feature, sizes, is_active)

            is_pending = is_active.take(child)
            if len(done_idx := (~is_pending).nonzero()[0]):
                is_pair = sizes.take(child.take(done_idx)) == 2
                if len(pair_idx := done_idx.compress(is_pair)):
                    ends = self.sizes.cumsum()
                    end = np.concatenate([ends - sizes[1], ends]).take(
                        child.take(pair_idx)
                    )
                    pairs.append(
                        [
                            row.take(pair_idx),
                            samples.take(end - 2),
                            samples.take(end - 1),
                        ]
                    )
                    done_idx = done_idx.compress(~is_pair)
                leaf = totals.take(child.take(done_idx))
                total += np.bincount(
                    row.take(done_idx), leaf.imag / leaf.real, len(x_test)
                )
                pending_idx = is_pending.nonzero()[0]
                child = child.take(pending_idx)
                row = row.take(pending_idx)
            active_idx = np.flatnonzero(is_active)
            node_ids = np.empty(is_active.size, int)
            node_ids[active_idx] = self.places[: len(active_idx)]
            node, self.sizes, self.totals = (
                node_ids.take(child),
                sizes.take(active_idx),
                totals.take(active_idx),
            )
        return total + self._sum_of_pairs(x_test, *np.hstack(pairs)) if pairs else total

    def _sum_of_pairs(
        self, x_test: np.ndarray, row: np.ndarray, idx_a: np.ndarray, idx_b: np.ndarray
    ) -> np.ndarray:
        """Sum each row's predictions from two-sample nodes. All their splits tie, so no gain is computed."""
        feature = np.zeros(len(row), int)
        is_equal = np.ones(len(row), bool)
        for values in self.values[:-1]:
            is_equal &= values.take(idx_a) == values.take(idx_b)
            feature += is_equal
        values_a, values_b = (
            self.values.take(feature * len(self.amounts) + sample)
            for sample in (idx_a, idx_b)
        )
        threshold = midpoint(
            np.minimum(values_a, values_b), np.maximum(values_a, values_b)
        )
        goes_to_a = (x_test.take(row * x_test.shape[1] + feature) > threshold) == (
            values_a > values_b
        )
        is_equal = values_a == values_b
        leaf = self.amounts.take(idx_a) * (goes_to_a | is_equal) + self.amounts.take(
            idx_b
        ) * (~goes_to_a | is_equal)
        return np.bincount(row, leaf.imag / leaf.real, len(x_test))

    def _best_splits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best feature and threshold, and the sizes and totals of its left and right children.

        If no split reduces the squared error, the threshold is NaN and all samples go to the left child.
        """
        order = self.order
        sizes = self.sizes
        n_samples = self.order.shape[1]
        last_idx = sizes.cumsum() - 1
        starts = last_idx - sizes + 1
        left_totals = self.amounts.take(
            order, out=self.sums[: order.size].reshape(order.shape), mode="clip"
        )
        for sums in left_totals:
            np.subtract.at(sums, starts[1:], self.totals[:-1])
        left_totals.cumsum(axis=1, out=left_totals)

        # In-place version of split_gain.
        gain, term, left_weight = (
            buffer[: order.size].reshape(order.shape) for buffer in self.scratch
        )
        weight = self.totals.real.repeat(sizes)
        np.copyto(left_weight, left_totals.real)
        np.multiply(left_totals.imag, weight, out=gain)
        gain -= np.multiply(left_weight, self.totals.imag.repeat(sizes), out=term)
        np.square(gain, out=gain)
        weight[last_idx] += 1
        gain /= np.multiply(
            np.subtract(weight, left_weight, out=term), left_weight, out=term
        )

        # Every prefix of a node has the node's mean only if all its targets are equal.
        is_impure = np.add.reduceat(gain[0], starts) > 0

        for values, samples, sorted_x in zip(self.values, order, term):
            values.take(samples, out=sorted_x, mode="clip")
        sorted_x = term.ravel()
        np.putmask(gain.ravel()[:-1], sorted_x[:-1] == sorted_x[1:], -1.0)
        for feature_gains in gain:
            feature_gains[last_idx] = -1.0

        best_gain = np.maximum.reduceat(gain.max(axis=0), starts)
        node_ids = self.places[: len(sizes)].repeat(sizes)
        candidates = (gain == best_gain.take(node_ids)).ravel().nonzero()[0]
        split = np.full(len(sizes), order.size)
        np.minimum.at(split, node_ids.take(candidates, mode="wrap"), candidates)

        has_split = is_impure & (best_gain >= 0)
        split = np.where(has_split, split, last_idx)
        threshold = np.where(
            has_split,
            midpoint(sorted_x.take(split), sorted_x.take(split + 1, mode="clip")),
            np.nan,
        )
        feature = split // n_samples
        n_left = split - feature * n_samples - starts + 1
        left_total = left_totals.take(split)
        return (
            feature,
            threshold,
            np.array([n_left, sizes - n_left]),
            np.array([left_total, self.totals - left_total]),
        )

    def _descend(
        self, feature: np.ndarray, sizes: np.ndarray, is_active: np.ndarray
    ) -> np.ndarray:
        """Keep the samples of active children, left children first. Return all children's samples, grouped by node."""
        order, n_samples = self.order, self.order.shape[1]
        child_samples = order.take(
            (feature * n_samples).repeat(self.sizes) + self.places[:n_samples],
            mode="clip",
        )
        self.side[child_samples] = (
            (is_active * _CHILD_OFFSETS).T.ravel().repeat(sizes.T.ravel())
        )
        sides = self.side.take(order, mode="clip")
        n_left, n_right = (sizes * is_active).sum(axis=1)
        self.order = np.empty((len(order), n_left + n_right), int)
        for samples, is_left, is_right, next_order in zip(
            order, sides == 1, sides == 2, self.order
        ):
            samples.take(is_left.nonzero()[0], out=next_order[:n_left], mode="clip")
            samples.take(is_right.nonzero()[0], out=next_order[n_left:], mode="clip")
        return child_samples
