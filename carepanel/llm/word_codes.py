"""Encode text as one fixed-width code per word, so that a fixed-size byte window always covers the same number of words.

Words are delimited by ASCII whitespace, and each word's code is its 32-bit hash.
"""

import re
from collections.abc import Iterator
from itertools import islice

from xxhash import xxh32_digest

from carepanel.llm.documents import word_aligned_slices

CODE_BYTES = 4

_WORD_RE = re.compile(rb"\S+")

# A half-open range: ``start`` is inclusive and ``end`` is exclusive.
Span = dict[str, int]


def encode_words(text: bytes) -> bytes:
    return b"".join(
        b"".join(map(xxh32_digest, chunk.split()))
        for chunk in word_aligned_slices(text)
    )


def add_word_spans(
    text: bytes | None, spans: list[Span] | None, word_spans: list[Span] | None
) -> list[Span] | None:
    """Merge byte ``spans`` with sorted, disjoint ``word_spans`` and return the union as sorted, maximal byte spans."""
    if not word_spans:
        return spans
    merged = []
    for span in sorted(
        [*(spans or ()), *_to_byte_spans(text, word_spans)],
        key=lambda span: span["start"],
    ):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(dict(span))
    return merged


def _to_byte_spans(text: bytes, word_spans: list[Span]) -> Iterator[Span]:
    """Convert word spans to byte spans. Each span must cover at least two words."""
    words, words_consumed = _WORD_RE.finditer(text), 0
    for span in word_spans:
        first_word = next(islice(words, span["start"] - words_consumed, None))
        last_word = next(islice(words, span["end"] - span["start"] - 2, None))
        words_consumed = span["end"]
        yield {"start": first_word.start(), "end": last_word.end()}
