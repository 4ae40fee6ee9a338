"""Byte-level BPE as a tree reduction: encodings form a monoid whose product re-encodes the boundary between two halves.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to itself: the first
merge to cross a token boundary would also occur with only those two tokens present. Joining two encodings therefore
re-encodes a window around the boundary and expands it until the pairs at both of its edges pass that check.
"""

import base64
import heapq
import os
from array import array
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from carepanel.llm.batches import Batches, batch_by_weight, values
from carepanel.llm.documents import DOC_ID, utf8_bytes

# Pre-tokenization pattern that the public 50k rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_MAX_ENTRIES = 300_000
_CACHE_MAX_KEY_LENGTH = 48
# Runs of a repeated byte merge in powers of two. An unaligned split would shift and re-encode the entire right half.
_RUN_ALIGNMENT = 64
_SPLIT_CHUNK_SIZE = 1 << 20
_DECODE_LEAF_SIZE = 1024
_BATCH_BYTES = 1 << 21

Tokens = tuple[int, ...]


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks and the pre-tokenization pattern. A token's rank is both its id and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )


def read_vocabulary(
    file_name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a rank file (one base64 token and its rank per line) from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        .read_bytes()
        .splitlines()
    )
    entries = (line.split() for line in lines if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


class _BoundedCache(dict):
    """Memoizes a function for short keys. Evicts the newest entries when full, as the oldest tend to be used most."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable):
        result = self._compute(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                for _ in range(_CACHE_MAX_ENTRIES // 4):
                    self.popitem()
            self[key] = result
        return result


class TreeEncoder:
    """BPE encoder that caches encoded pieces, halves and boundary windows across texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._bytes = {rank: token for token, rank in vocabulary.ranks.items()}
        self._pattern = regex.compile(vocabulary.pattern)
        self._pieces = _BoundedCache(self._encode_piece)
        self._halves = _BoundedCache(self.reduce)
        self._windows = _BoundedCache(self._reencode)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= _SPLIT_CHUNK_SIZE:
            pieces = self._pattern.findall(text, concurrent=False)
            return np.frombuffer(
                b"".join(map(self._pieces.__getitem__, pieces)), np.int32
            )
        ids = bytearray()
        for match in self._pattern.finditer(text, concurrent=False):
            ids += self._pieces[match[0]]
        return np.frombuffer(ids, np.int32)

    def _encode_piece(self, piece: str) -> bytes:
        """Encode one piece. A piece in the vocabulary maps directly to its token, even if no merges produce it."""
        data = piece.encode()
        return array(
            "i", (self._ranks[data],) if data in self._ranks else self.reduce(data)
        ).tobytes()

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` by recursively encoding each half and joining the results."""
        if len(data) < 2:
            return (self._ranks[data],) if data else ()
        middle = len(data) // 2
        if middle > _RUN_ALIGNMENT:
            middle -= middle % _RUN_ALIGNMENT
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left or right
        window_cache = self._windows
        num_left = 1
        num_right = 1
        while True:
            window = window_cache[left[-num_left:] + right[:num_right]]
            if (
                num_left < len(left)
                and window_cache[pair := (left[-num_left - 1], window[0])] != pair
            ):
                num_left *= 2
            elif (
                num_right < len(right)
                and window_cache[pair := (window[-1], right[num_right])] != pair
            ):
                num_right *= 2
            else:
                return left[:-num_left] + window + right[num_right:]

    def _reencode(self, window: Tokens) -> Tokens:
        """Re-encode the window's bytes by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        data = b"".join(map(self._bytes.__getitem__, window))
        get_rank = self._ranks.get
        size = len(data)
        # Tokens form a linked list over byte offsets; ends[i] is None once no token starts at offset i.
        ends = [*range(1, size + 1), None]
        starts = list(range(-1, size))
        merges = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(merges)
        while merges:
            _, start, end = heapq.heappop(merges)
            middle = ends[start]
            if middle is None or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, None, start
            if start > 0 and (rank := get_rank(data[starts[start] : end])) is not None:
                heapq.heappush(merges, (rank, starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(merges, (rank, start, ends[end]))
        return tuple(
            [
                get_rank(data[start:end])
                for start, end in enumerate(ends)
                if end is not None
            ]
        )


class TreeDecoder:
    """Decodes token ids to bytes by recursively decoding each half and concatenating the results."""

    def __init__(self, vocabulary: Vocabulary):
        self._bytes = {rank: token for token, rank in vocabulary.ranks.items()}

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Return the decoded bytes, or ``None`` if any id is null or not in the vocabulary."""
        try:
            return self._concatenate(ids)
        except KeyError:
            return None

    def _concatenate(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _DECODE_LEAF_SIZE:
            return b"".join(map(self._bytes.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self._concatenate(ids[:middle]) + self._concatenate(ids[middle:])


def encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's full text without a shuffle, returning ``doc_id`` and token ``ids``.

    Each match of the split pattern is encoded independently, with no special tokens or limit on text or piece length.
    Null or empty text yields an empty array. Null or duplicate document ids and duplicate rows are encoded as usual,
    other columns are ignored, and empty input yields empty output.
    """

    def encode_batches(batches: Batches) -> Batches:
        encoder = TreeEncoder(vocabulary)
        for batch in batches:
            encoded = (
                encoder.encode(text.decode(errors="replace"))
                for text in values(batch.column(1))
            )
            offset = 0
            for chunk in batch_by_weight(encoded, lambda ids: ids.nbytes, _BATCH_BYTES):
                ids = pa.array(chunk, pa.list_(pa.int32()))
                yield pa.record_batch(
                    [batch.column(0).slice(offset, len(chunk)), ids], [DOC_ID, "ids"]
                )
                offset += len(chunk)

    texts_df = docs_df.select(DOC_ID, utf8_bytes())
    return texts_df.mapInArrow(
        encode_batches,
        StructType([texts_df.schema[0], StructField("ids", ArrayType(IntegerType()))]),
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    A null or empty array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """

    def decode_batches(batches: Batches) -> Batches:
        decoder = TreeDecoder(vocabulary)
        for batch in batches:
            texts = [
                decoder.decode(ids.values.to_numpy(zero_copy_only=False))
                for ids in batch["ids"]
            ]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    ids_df = encoded_df.select(DOC_ID, F.coalesce("ids", F.array()).alias("ids"))
    return ids_df.mapInArrow(
        decode_batches,
        StructType([*ids_df.schema, StructField("decoded", BinaryType())]),
    )
