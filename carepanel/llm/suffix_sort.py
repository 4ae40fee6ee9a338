"""Suffix sorting by merge sort, where each comparison is a binary search over polynomial prefix hashes."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Odd multipliers for hashing modulo 2**64. Later bases are fallbacks, used only after a hash collision.
HASH_BASES = (
    0x9E3779B97F4A7C15,
    0xD1B54A32D192ED03,
    0x94D049BB133111EB,
    0xDB4F0B9175AE2165,
)

_RADIX_BYTES = 5
_VERIFY_BATCH_PAIRS = 4096


class PrefixHashes:
    """Polynomial hashes of every prefix of ``data``, for constant-time substring hashing."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASES[0]):
        self.data = data
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(data), base, np.uint64)) * data, out=self._sums[1:]
        )
        self._unshift = np.cumprod(
            np.full(len(data) + 1, pow(base, -1, 1 << 64), np.uint64)
        )

    def sliding(self, length: int) -> np.ndarray:
        """Return the rolling hash of every window of ``length`` bytes."""
        return (self._sums[length:] - self._sums[:-length]) * self._unshift[:-length]

    def substrings(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hash of each substring given by ``starts`` and ``lengths``."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]

    def common_extensions(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the hash-based longest common prefix (LCP) length of each suffix pair, capped at ``depth`` bytes."""
        lcp = np.full(len(left), depth)
        differing = np.flatnonzero(~self._agreement(left, right)(depth))
        prefixes_match = self._agreement(left[differing], right[differing])
        matched_lengths = np.zeros(len(differing), np.int64)
        for bit in reversed(range((depth - 1).bit_length())):
            matched_lengths += prefixes_match(
                np.minimum(matched_lengths + (1 << bit), depth)
            ) * (1 << bit)
        lcp[differing] = matched_lengths
        return lcp

    def _agreement(self, left: np.ndarray, right: np.ndarray):
        sums = self._sums
        left_scale = self._unshift[left]
        right_scale = self._unshift[right]
        start_diff = sums[left] * left_scale - sums[right] * right_scale
        return (
            lambda length: sums[left + length] * left_scale
            - sums[right + length] * right_scale
            == start_diff
        )

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each left suffix sorts at or before the right one, based on the first differing byte."""
        compare_offsets = np.minimum(
            self.common_extensions(left, right, depth), depth - 1
        )
        return self.data[left + compare_offsets] <= self.data[right + compare_offsets]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    bases: Sequence[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's suffix array, sorted to ``depth`` bytes, and each suffix's LCP with its in-group predecessor.

    Every start must be followed by ``depth`` bytes, and group ids must be below 2**24. The sort is stable. The
    result is verified against the raw bytes; on a hash collision the sort is retried with the next base.
    """
    buckets = groups.astype(np.uint64)
    for offset in range(min(_RADIX_BYTES, depth)):
        buckets = buckets << np.uint64(8) | data[starts + offset]
    order = np.argsort(buckets, kind="stable")
    successors = np.flatnonzero(np.diff(groups[order]) == 0) + 1
    for base in bases:
        hashes = PrefixHashes(data, base)
        suffixes = _merge_sort(hashes, starts[order], buckets[order], depth)
        lcp = np.zeros(len(starts), np.int64)
        lcp[successors] = hashes.common_extensions(
            suffixes[successors - 1], suffixes[successors], depth
        )
        if _is_valid_suffix_order(
            data, suffixes[successors - 1], suffixes[successors], lcp[successors], depth
        ):
            return suffixes, lcp
    raise ArithmeticError("The suffix hashes collided under every base")


def _merge_sort(
    hashes: PrefixHashes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Run a bottom-up merge sort within each bucket, vectorized across all merges of the same width."""
    bucket_starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(bucket_starts, append=len(buckets))
    indices = np.arange(len(buckets))
    ranks = indices - np.repeat(bucket_starts, sizes)
    sizes = np.repeat(sizes, sizes)
    width = 1
    while len(indices := indices[sizes[indices] > width]):
        is_right = (ranks[indices] & width) != 0
        left_indices = indices[~is_right]
        right_indices = indices[is_right]
        run_offsets = ranks[right_indices] % width
        left_starts = right_indices - run_offsets - width
        targets = (
            left_starts
            + run_offsets
            + _count_preceding_suffixes(
                hashes, suffixes, left_starts, width, suffixes[right_indices], depth
            )
        )
        is_free = np.ones(len(suffixes), bool)
        is_free[targets] = False
        suffixes[targets], suffixes[indices[is_free[indices]]] = (
            suffixes[right_indices],
            suffixes[left_indices],
        )
        width *= 2
    return suffixes


def _count_preceding_suffixes(
    hashes: PrefixHashes,
    suffixes: np.ndarray,
    run_starts: np.ndarray,
    width: int,
    queries: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Count the suffixes preceding each query in its sorted run. The run length ``width`` must be a power of two."""
    counts = np.full(len(run_starts), width)
    search_indices = np.flatnonzero(
        ~hashes.in_order(suffixes[run_starts + width - 1], queries, depth)
    )
    run_starts = run_starts[search_indices]
    queries = queries[search_indices]
    lower_bounds = np.zeros(len(search_indices), np.int64)
    while width := width // 2:
        lower_bounds += (
            hashes.in_order(
                suffixes[run_starts + lower_bounds + width - 1], queries, depth
            )
            * width
        )
    counts[search_indices] = lower_bounds
    return counts


def _is_valid_suffix_order(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, lcp: np.ndarray, depth: int
) -> bool:
    """Check that adjacent suffixes share ``lcp`` bytes and then ascend, which validates the whole ordering.

    A pair with equal first bytes is implied by the pair starting one byte later, so a long repeat is scanned only once.
    """
    has_mismatch = lcp < depth
    if (
        data[left[has_mismatch] + lcp[has_mismatch]]
        >= data[right[has_mismatch] + lcp[has_mismatch]]
    ).any():
        return False
    next_suffix = np.full(len(data) + 1, -1)
    lcp_by_start = np.zeros(len(data) + 1, np.int64)
    next_suffix[left], lcp_by_start[left] = right, lcp
    is_implied = (
        (data[left] == data[right])
        & (next_suffix[left + 1] == right + 1)
        & (lcp_by_start[left + 1] >= lcp - 1)
    )
    unverified = np.flatnonzero(~is_implied & (lcp > 0))
    unverified = unverified[np.argsort(lcp[unverified])]
    for start in range(0, len(unverified), _VERIFY_BATCH_PAIRS):
        pairs = unverified[start : start + _VERIFY_BATCH_PAIRS]
        max_lcp = lcp[pairs[-1]]
        windows = sliding_window_view(data, max_lcp)
        if (
            (windows[left[pairs]] != windows[right[pairs]])
            & (np.arange(max_lcp) < lcp[pairs, None])
        ).any():
            return False
    return True
