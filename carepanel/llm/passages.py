"""Executor-side processing for :mod:`carepanel.llm.repeats`.

A *window* is the ``length`` bytes at some position. Its *anchor* is the minimum hash of its ``gram``-byte substrings (a
minimizer), so equal windows have equal anchors. A *run* is a range of consecutive windows, and a *passage* is their bytes.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

from carepanel.llm.batches import Batches, to_record_batch, batch_by_weight, iter_rows
from carepanel.llm.suffix_sort import PrefixHashes, sort_suffixes

_RUN_FIELDS = {
    "id_hash": pa.int64(),
    "text_hash": pa.int64(),
    "start": pa.int32(),
    "windows": pa.int32(),
}
ANCHORED_RUN_SCHEMA = pa.schema(
    {**_RUN_FIELDS, "anchor": pa.int64(), "recurs": pa.bool_()}
)
# A null passage marks a confirmed repeat. ``parts`` is the number of salts that the run's anchor is split across.
PASSAGE_SCHEMA = pa.schema(
    {
        **_RUN_FIELDS,
        "anchor": pa.int64(),
        "salt": pa.int32(),
        "parts": pa.int32(),
        "passage": pa.binary(),
    }
)

_SCAN_CHUNK_SIZE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)

# A document's row key and a byte offset in its text.
Occurrence = tuple[int, int, int]
# Maps a text's UTF-8 bytes to the bytes that are searched for repeats.
Encoding = Callable[[bytes], bytes]


class _Windows:
    """Concatenated passages, with the offset of every window that lies entirely within one passage."""

    def __init__(self, passages: Sequence[bytes], length: int):
        sizes = np.fromiter(map(len, passages), np.int64, len(passages))
        self.length = length
        self.data = np.frombuffer(b"".join(passages), np.uint8)
        self.begins = np.cumsum(sizes) - sizes
        self.owners = np.repeat(np.arange(len(passages)), sizes - length + 1)
        self.starts = np.arange(len(self.owners)) + self.owners * (length - 1)

    def runs(
        self, selection: np.ndarray | slice, breaks: np.ndarray | bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return the passage index, offset and size of each run of selected windows. ``breaks`` marks extra splits."""
        starts = self.starts[selection]
        first_idx = np.flatnonzero(
            np.r_[len(starts) > 0, (np.diff(starts) != 1) | breaks]
        )
        passage_ids = self.owners[selection][first_idx]
        return (
            passage_ids,
            starts[first_idx] - self.begins[passage_ids],
            np.diff(first_idx, append=len(starts)),
        )

    def anchored_runs(
        self, gram: int, selection: np.ndarray | slice
    ) -> tuple[np.ndarray, ...]:
        """Return :meth:`runs` split where the anchor changes, plus each anchor and whether it recurs within its run."""
        hashes = PrefixHashes(self.data).sliding(gram)
        sliding_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, self.length - gram + 1 - covered):
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            covered += step
        positions = (sliding_min[self.starts[selection]] & _POSITION_MASK).view(
            np.int64
        )
        anchors = hashes[positions].view(np.int64)
        passage_ids, offsets, sizes = self.runs(
            selection, (anchors[1:] != anchors[:-1]) | (gram == self.length)
        )
        last_idx = np.cumsum(sizes) - 1
        return (
            passage_ids,
            offsets,
            sizes,
            anchors[last_idx],
            positions[last_idx] != positions[last_idx - sizes + 1],
        )


def list_anchors(
    batches: Batches, length: int, gram: int, encode: Encoding = bytes
) -> Batches:
    """Map (row key, text) rows to anchored runs that cover every window of the encoded text."""
    encoded = ((*key, encode(text)) for *key, text in iter_rows(batches))
    slices = (
        (id_hash, text_hash, start, text[start : start + _SCAN_CHUNK_SIZE + length - 1])
        for id_hash, text_hash, text in encoded
        for start in range(0, len(text) - length + 1, _SCAN_CHUNK_SIZE)
    )
    for chunk in batch_by_weight(slices, lambda row: len(row[-1]), _SCAN_CHUNK_SIZE):
        *occurrence_columns, passages = zip(*chunk)
        passage_ids, offsets, *run_columns = _Windows(passages, length).anchored_runs(
            gram, slice(None)
        )
        id_hashes, text_hashes, starts = np.array(occurrence_columns, np.int64)[
            :, passage_ids
        ]
        yield pa.record_batch(
            [id_hashes, text_hashes, starts + offsets, *run_columns],
            schema=ANCHORED_RUN_SCHEMA,
        )


def cut_passages(batches: Batches, length: int, encode: Encoding = bytes) -> Batches:
    """Extract each run's passage from the encoded text of (row key, text, runs) rows."""
    texts = (
        batch.select(["id_hash", "text_hash", "bytes", "runs"]) for batch in batches
    )
    encoded = ((*key, encode(text), runs) for *key, text, runs in iter_rows(texts))
    rows = (
        (
            *key,
            start,
            windows,
            anchor,
            hash((*key, start)) % parts,
            parts,
            text[start : start + windows + length - 1],
        )
        for *key, text, runs in encoded
        for start, windows, anchor, parts in map(dict.values, runs)
    )
    for chunk in batch_by_weight(rows, lambda row: len(row[-1]), 1 << 21):
        yield to_record_batch(chunk, PASSAGE_SCHEMA)


class _AnchorGroup:
    """Distinct passages that share an anchor, with their occurrences. ``is_whole`` if no other group has the anchor."""

    def __init__(self, is_whole: bool = True):
        self.places: dict[bytes, list[Occurrence]] = {}
        self.is_whole = is_whole
        self.parts = 1
        self.size = 0

    def add(self, passage: bytes, occurrence: Occurrence, parts: int) -> None:
        self.places.setdefault(passage, []).append(occurrence)
        self.size += len(passage)
        if parts > self.parts:
            self.is_whole, self.parts = False, parts


class SuffixSortPass:
    """Sorts the suffixes of each passage group and emits the runs of windows that match an adjacent suffix.

    If a group holds only some of its anchor's passages, its distinct windows go to the next pass with a longer anchor
    of ``next_gram`` bytes. In the final pass, ``next_gram`` is None and each passage is a single window.
    """

    def __init__(self, length: int, next_gram: int | None, group_bytes: int):
        self.length = length
        self.next_gram = next_gram
        self.group_bytes = group_bytes

    def __call__(self, batches: Batches) -> Batches:
        """Run the pass. ``batches`` must hold confirmed repeats first, then passages sorted by anchor, salt and bytes."""
        splits = (
            split
            for batch in batches
            for split in self._settled_and_open(batch)
            if len(split)
        )
        for is_confirmed, sub_batches in groupby(
            splits, lambda split: split["passage"].null_count > 0
        ):
            if is_confirmed:
                yield from sub_batches
            else:
                for groups in batch_by_weight(
                    self._groups(iter_rows(sub_batches)),
                    lambda group: group.size,
                    self.group_bytes,
                ):
                    yield to_record_batch(list(self._settle(groups)), PASSAGE_SCHEMA)

    @staticmethod
    def _settled_and_open(
        batch: pa.RecordBatch,
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        return batch.filter(batch["passage"].is_null()), batch.filter(
            batch["passage"].is_valid()
        )

    def _groups(self, rows: Iterable[tuple]) -> Iterator[_AnchorGroup]:
        for _, group_rows in groupby(rows, lambda row: row[4:6]):
            group, previous = _AnchorGroup(), None
            for id_hash, text_hash, start, _, _, _, parts, passage in group_rows:
                if group.size > 2 * self.group_bytes:
                    group.is_whole = False
                    yield group
                    group = _AnchorGroup(is_whole=False)
                    if self.next_gram is None:
                        # Equal windows are adjacent, so one row of overlap catches duplicates across the split.
                        group.add(*previous)
                previous = passage, (id_hash, text_hash, start), parts
                group.add(*previous)
            yield group

    def _settle(self, groups: Sequence[_AnchorGroup]) -> Iterator[tuple]:
        entries = (
            (group_id, *entry)
            for group_id, group in enumerate(groups)
            for entry in group.places.items()
        )
        group_ids, passages, occurrences = zip(*entries)
        windows = _Windows(passages, self.length)
        window_group_ids = np.array(group_ids)[windows.owners]
        suffixes, lcp_lengths = sort_suffixes(
            windows.data, windows.starts, window_group_ids, self.length
        )

        equals_previous, equals_next = np.zeros((2, len(windows.data)), bool)
        equals_previous[suffixes] = lcp_lengths == self.length
        equals_next[suffixes[:-1]] = lcp_lengths[1:] == self.length
        has_duplicates = np.array([len(locations) > 1 for locations in occurrences])[
            windows.owners
        ]
        repeated = windows.runs(
            (equals_previous | equals_next)[windows.starts] | has_duplicates
        )
        for passage_id, offset, size in zip(*(column.tolist() for column in repeated)):
            for id_hash, text_hash, start in occurrences[passage_id]:
                yield id_hash, text_hash, start + offset, size, id_hash ^ text_hash, 0, 1, None

        needs_next_pass = (
            np.array([not group.is_whole for group in groups])[window_group_ids]
            & ~equals_previous[windows.starts]
        )
        if self.next_gram is None or not needs_next_pass.any():
            return
        anchor_counts = Counter()
        runs = windows.anchored_runs(self.next_gram, needs_next_pass)
        for passage_id, offset, size, anchor, _ in zip(
            *(column.tolist() for column in runs)
        ):
            id_hash, text_hash, start = occurrence = occurrences[passage_id][0]
            passage = passages[passage_id][offset : offset + size + self.length - 1]
            salt, parts = self._deal(
                occurrence, anchor_counts[anchor], groups[group_ids[passage_id]].parts
            )
            anchor_counts[anchor] += 1
            yield id_hash, text_hash, start + offset, size, anchor, salt, parts, passage

    def _deal(
        self, occurrence: Occurrence, seen_count: int, parent_parts: int
    ) -> tuple[int, int]:
        """Return a passage's salt and part count, given its new anchor's ``seen_count`` in one of ``parent_parts`` groups.

        The first passage that needs more than one part still gets salt 0, so that group can detect the split.
        """
        if self.next_gram == self.length:
            return 0, 1
        passage_bytes = parent_parts * self.length
        parts = 1 + seen_count * passage_bytes // self.group_bytes
        was_split = (seen_count - 1) * passage_bytes >= self.group_bytes
        return (hash(occurrence) % parts if was_split else 0), parts
