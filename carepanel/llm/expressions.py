"""Executor-side n-gram extraction, counting and lift lookup for :mod:`carepanel.llm.kneser_ney`.

A word's *forms* are the word itself and its stems, which are fixed-length prefixes. Each form, bigram and history is
encoded as a 64-bit key: a bigram packs the ids of its two words, a form uses the bitwise complement of its id, and a
history (the preceding word) uses ``~(id + HISTORY_MULTIPLIER)``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from carepanel.llm.batches import Batches, batch_by_weight, iter_rows
from carepanel.llm.documents import word_aligned_slices
from carepanel.llm.suffix_sort import HASH_BASES, PrefixHashes

WORD_BITS = 31
HISTORY_MULTIPLIER = 1 << WORD_BITS
STEM_LENGTHS = (5, 4)

CLASSES = ("ordinary", "toxic")
COUNT_COLUMNS = [f"{name}_count" for name in CLASSES]
DOC_COUNT_COLUMNS = [f"{name}_documents" for name in CLASSES]
STEM_COLUMNS = [f"stem_{length}" for length in STEM_LENGTHS]
# Stem columns are populated only for whole words and are zero in all other rows.
NGRAM_COUNT_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        **dict.fromkeys(
            (*COUNT_COLUMNS, *DOC_COUNT_COLUMNS, *STEM_COLUMNS), pa.int32()
        ),
    }
)

_FORM_LENGTHS = np.array([np.iinfo(np.int32).max, *STEM_LENGTHS])
# Salt stem hashes so a stem does not collide with a whole word of the same spelling.
_FORM_SALTS = np.array([0, *[HASH_BASES[2]] * len(STEM_LENGTHS)], np.uint64)
_BOUNDARY_IDS = np.zeros((1, len(_FORM_LENGTHS)), np.int64)
_COUNT_BATCH_KEYS = 200_000
_FILTER_SLOTS_PER_KEY = 8


def encode_word_forms(text: bytes) -> np.ndarray:
    """Encode each case-folded word as a row of ids (word, then stems, longest first), between two boundary rows."""
    return np.concatenate(
        [
            _BOUNDARY_IDS,
            *map(_hash_word_forms, word_aligned_slices(text)),
            _BOUNDARY_IDS,
        ]
    )


def _hash_word_forms(part: bytes) -> np.ndarray:
    code_points = np.frombuffer(
        f" {part.decode(errors='replace').casefold()} ".encode("utf-32-le"), "<u4"
    )
    in_word = np.strings.isalnum(code_points.view("<U1"))
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1)
        .reshape(-1, 2, 1)
        .swapaxes(0, 1)
    )
    hashes = PrefixHashes(code_points).substrings(
        starts, np.minimum(ends - starts, _FORM_LENGTHS)
    )
    return (
        (hashes ^ _FORM_SALTS) * np.uint64(HASH_BASES[1]) >> np.uint64(64 - WORD_BITS)
    ).view(np.int64)


def bigram_keys(word_ids: np.ndarray) -> np.ndarray:
    return word_ids[:-1] << WORD_BITS | word_ids[1:]


def needed_keys(text: bytes) -> np.ndarray:
    """Return the distinct lookup keys needed to score the text."""
    forms = encode_word_forms(text)
    return np.unique(
        np.concatenate(
            [
                bigram_keys(forms[:, 0]),
                ~forms.ravel(),
                ~(forms[:, 0] + HISTORY_MULTIPLIER),
            ]
        )
    )


def tally_expressions(batches: Batches) -> Batches:
    """Aggregate (label, text) rows into per-class occurrence and document counts for each form and bigram."""

    def count_document_ngrams(label: int, text: bytes) -> tuple[np.ndarray, ...]:
        forms = encode_word_forms(text)
        keys, counts = np.unique(
            np.concatenate([bigram_keys(forms[:, 0]), ~forms[1:].ravel()]),
            return_counts=True,
        )
        return (
            keys,
            counts,
            np.full(len(keys), label, np.int8),
            forms[np.unique(forms[:, 0], return_index=True)[1]],
        )

    documents = (count_document_ngrams(*row) for row in iter_rows(batches))
    for batch in batch_by_weight(
        documents, lambda document: len(document[0]), _COUNT_BATCH_KEYS
    ):
        keys, counts, labels, forms = map(np.concatenate, zip(*batch))
        keys, key_indices = np.unique(keys, return_inverse=True)
        sums = (
            np.bincount(key_indices, weights * (labels == label))
            for weights in (counts, 1)
            for label in (0, 1)
        )
        stems = np.zeros((len(STEM_COLUMNS), len(keys)), np.int32)
        stems[:, keys.searchsorted(~forms[:, 0])] = forms[:, 1:].T
        yield pa.record_batch(
            [keys, *(column.astype(np.int32) for column in sums), *stems],
            schema=NGRAM_COUNT_SCHEMA,
        )


class LiftTable:
    """In-memory lookup of model ``entries`` (a key and a value per class), with ``default_lifts`` for missing words."""

    def __init__(self, entries: pa.StructArray, default_lifts: Sequence[float]):
        keys, *class_values = (column.to_numpy() for column in entries.flatten())
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._numbers = np.column_stack(class_values)[order]
        self._neutral = default_lifts
        # Nearly all words have no entry, so prefilter on the key's low bits to skip the binary search.
        self._may_hold = np.zeros(
            1 << (_FILTER_SLOTS_PER_KEY * len(keys)).bit_length(), bool
        )
        self._may_hold[keys & len(self._may_hold) - 1] = True

    def _overwrite(self, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
        (candidates,) = self._may_hold[keys & len(self._may_hold) - 1].nonzero()
        indices = self._keys.searchsorted(keys := keys[candidates])
        is_found = self._keys[indices] == keys
        rows[candidates[is_found]] = self._numbers[indices[is_found]]
        return rows

    def lifts(self, text: bytes) -> np.ndarray:
        """Return each word's per-class lift given the preceding word. The end of the text counts as a word."""
        forms = encode_word_forms(text)
        word_ids = forms[:, 0]
        unigram_lifts = np.tile(self._neutral, (len(forms) - 1, 1))
        for ids in forms[1:].T[::-1]:
            self._overwrite(unigram_lifts, ~ids)
        backoff_weights = self._overwrite(
            np.ones_like(unigram_lifts), ~(word_ids[:-1] + HISTORY_MULTIPLIER)
        )
        return (
            self._overwrite(np.zeros_like(unigram_lifts), bigram_keys(word_ids))
            + backoff_weights * unigram_lifts
        )

    def log_ratio(self, text: bytes) -> float:
        """Return the mean per-word log-likelihood ratio of the toxic class to the ordinary class."""
        ordinary, toxic = self.lifts(text).T
        return float(np.log(toxic / ordinary).mean())
