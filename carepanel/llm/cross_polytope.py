"""Multiprobe cross-polytope LSH (Andoni et al., 2015) and exact reranking of candidate blocks."""

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). Length must be a power of two."""
    dimensions, num_columns = columns.shape
    result = np.ascontiguousarray(columns / columns.dtype.type(np.sqrt(dimensions)))
    for bit in range(dimensions.bit_length() - 1):
        halves = result.reshape(dimensions >> bit + 1, 2, num_columns << bit)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


class CrossPolytopeHash:
    """LSH for unit vectors with ``dimensions`` components, using ``tables`` hash tables of ``2**bits`` buckets each.

    A vector is rotated by random sign flips and Hadamard transforms, then hashed to the nearest signed axis. Each table
    concatenates enough hashes to fill ``bits`` bits, and the last hash may use only a subset of the axes. Bucket ids
    are unique across tables.
    """

    def __init__(self, dimensions: int, bits: int, tables: int, seed: int = 0):
        self.bits, self.tables = bits, tables
        self._width = 1 << (dimensions - 1).bit_length()
        self._axes = [
            min(self._width, 1 << bits_left - 1)
            for bits_left in range(bits, 0, -self._width.bit_length())
        ]
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    @property
    def bucket_count(self) -> int:
        return self.tables << self.bits

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every table."""
        return np.hstack(
            [self._nearest(unit_vectors, table, 1)[0] for table in range(self.tables)]
        )

    def probes(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's ``num_probes`` nearest buckets across all tables, nearest first."""
        buckets, scores = map(
            np.hstack,
            zip(
                *(
                    self._nearest(unit_vectors, table, num_probes)
                    for table in range(self.tables)
                )
            ),
        )
        return np.take_along_axis(buckets, _top_k(scores, num_probes)[0], axis=1)

    def _nearest(
        self, unit_vectors: np.ndarray, table: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``k`` nearest buckets in one table, with their scores.

        Scores are additive over a table's hashes, so only the top ``k`` prefixes need to be extended at each step.
        """
        padded = np.zeros((self._width, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        buckets = np.full((len(unit_vectors), 1), table)
        scores = np.zeros((len(unit_vectors), 1), np.float32)
        for num_axes, round_signs in zip(self._axes, self._signs[table]):
            rotated = padded
            for signs in round_signs:
                rotated = hadamard_transform(rotated * signs)
            vertices, vertex_scores = _top_k(
                np.hstack([rotated[:num_axes].T, -rotated[:num_axes].T]), k
            )
            candidates = (
                buckets[:, :, None] * 2 * num_axes + vertices[:, None, :]
            ).reshape(len(unit_vectors), -1)
            top_idx, scores = _top_k(
                (scores[:, :, None] + vertex_scores[:, None, :]).reshape(
                    len(unit_vectors), -1
                ),
                k,
            )
            buckets = np.take_along_axis(candidates, top_idx, axis=1)
        return buckets, scores


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` highest scores, in descending order."""
    top_idx = (
        scores.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-scores, axis=1, kind="stable")[:, :k]
    )
    return top_idx, np.take_along_axis(scores, top_idx, axis=1)


def rerank(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and inner products of each query's top ``k`` matches.

    Self-matches are excluded and ties go to the smaller id. Candidates are selected with a matrix product, whose
    rounding depends on the block shape. They are then rescored by left-to-right summation, so a pair gets the same
    score in every block.
    """
    is_not_self = query_ids[:, None] != ids
    approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
    kth_score = np.partition(approx_scores, max(len(ids) - k, 0), axis=1)[
        :, max(len(ids) - k, 0)
    ]
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_idx, vector_idx = np.nonzero(
        is_not_self & (approx_scores >= (kth_score - tolerance)[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_axis, vector_axis in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_axis[query_idx] * vector_axis[vector_idx]
    order = np.lexsort((ids[vector_idx], -scores, query_idx))
    order = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
    return query_idx[order], vector_idx[order], scores[order]
