"""Exact substring deduplication: remove every span of text that occurs more than once in the corpus.

A suffix array of the whole corpus would not fit in memory, so it is built in groups that can be sorted independently:

1. Every window of ``length`` bytes gets an anchor that depends only on its bytes (:mod:`carepanel.llm.passages`).
   Only anchors are shuffled at first, since a window whose anchor occurs once must be unique.
2. The remaining windows are shuffled by anchor. Their suffixes are sorted by a mergesort that compares hashes, and
   verified against the bytes (:mod:`carepanel.llm.suffix_sort`). Adjacent suffixes sharing ``length`` bytes are repeats.
3. An anchor with too many bytes for one group is salted. Each part finds its local repeats and sends its distinct
   windows to the next pass, with a longer anchor that fewer windows share. The final anchor is the whole window.

Word-level repeats are found the same way, in texts encoded word by word (:mod:`carepanel.llm.word_codes`).
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.llm.batches import map_batches, values
from carepanel.llm.documents import (
    DOC_ID,
    DOCUMENT,
    ROW_KEY,
    TEXT,
    pack_documents,
    row_key_columns,
    unpack_documents,
    utf8_bytes,
)
from carepanel.llm.passages import (
    ANCHORED_RUN_SCHEMA,
    PASSAGE_SCHEMA,
    Encoding,
    SuffixSortPass,
    cut_passages,
    list_anchors,
)
from carepanel.llm.word_codes import CODE_BYTES, add_word_spans, encode_words
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.session import materialize, short_lived_shuffles

REPEAT_BYTES = 400
GROUP_BYTES = 1 << 19


def find_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    group_bytes: int = GROUP_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` as (start, end) byte offsets, and ``kept`` bytes.

    A byte is repeated if it lies in a ``length``-byte UTF-8 substring that also occurs at another position, in any
    document. Every occurrence counts, including the first, and matches never cross documents. Spans are maximal and
    sorted. Null text is treated as empty, texts shorter than ``length`` are unchanged, and long ones are scanned in chunks.
    Duplicate rows count as repeats, ids may be null or duplicated, other columns are ignored, and empty input gives
    empty output. ``group_bytes`` controls how much is sorted at once and does not affect the result.

    If ``words`` is set, a ``word_spans`` column is appended: the maximal spans, as (start, end) word offsets, covered
    by repeated sequences of that many words, regardless of byte length. Words are split and compared as in
    :func:`remove_repeats`. These repeats are only reported; ``spans`` and ``kept`` are unaffected.
    """
    _validate_lengths(length, words)
    docs = docs.select(DOC_ID, TEXT)
    columns = [
        F.col(DOCUMENT)[DOC_ID].alias(DOC_ID),
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        _concat_gaps(_slice_bytes).cast("binary").alias("kept"),
    ]
    if words is None:
        return _with_gaps(docs, length, group_bytes).select(*columns)
    # Each search shuffles more than twice the corpus size, so free the first one's shuffle files before the second starts.
    word_spans = _find_repeated_word_spans(
        docs, pack_documents(docs), words, group_bytes
    )
    with short_lived_shuffles(docs.sparkSession):
        word_spans = materialize(word_spans)
    with_spans = _with_gaps(docs, length, group_bytes).join(word_spans, ROW_KEY, "left")
    return with_spans.select(
        *columns, F.coalesce("word_spans", F.array()).alias("word_spans")
    )


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    group_bytes: int = GROUP_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Remove the spans reported by :func:`find_repeats` from each document, preserving all columns.

    Characters partly covered by a span are also removed, so texts stay valid UTF-8. Documents with no text left are
    dropped; documents without repeats, including those with null or empty text, are returned unchanged.

    If ``words`` is set, repeated sequences of that many words are also removed, regardless of byte length. Words are
    split on ASCII whitespace, and the kind of whitespace is ignored. They are compared by 32-bit hash, so there are
    no false negatives, but about one in four billion pairs of distinct words collides.
    """
    _validate_lengths(length, words)
    has_no_repeats = F.size("spans") == 0
    text = F.when(has_no_repeats, F.col(DOCUMENT)[TEXT]).otherwise(
        _concat_gaps(_slice_utf8)
    )
    cleaned = _with_gaps(docs, length, group_bytes, words).withColumn(
        DOCUMENT, F.col(DOCUMENT).withField(TEXT, text)
    )
    return unpack_documents(
        cleaned.filter(has_no_repeats | (F.col(DOCUMENT)[TEXT] != ""))
    )


def _validate_lengths(length: int, words: int | None) -> None:
    if length < 2:
        raise ValueError(f"A repeat must be at least 2 bytes long, not {length}")
    if words is not None and words < 2:
        raise ValueError(f"A repeat must be at least 2 words long, not {words}")


def _with_gaps(
    docs: DataFrame, length: int, group_bytes: int, words: int | None = None
) -> DataFrame:
    """Return the packed documents with their ``bytes``, repeated ``spans`` and the bounds of the gaps around the spans."""
    content = utf8_bytes(f"{DOCUMENT}.{TEXT}")
    # All joins use the same document columns, so Spark shuffles them once and reuses that exchange.
    packed = pack_documents(docs)

    with_spans = packed.join(
        _merge_runs_into_spans(
            _find_repeated_runs(docs, packed, length, group_bytes), length
        ),
        ROW_KEY,
        "left",
    )
    if words is not None:
        with_spans = with_spans.join(
            _find_repeated_word_spans(docs, packed, words, group_bytes), ROW_KEY, "left"
        )
        with_spans = with_spans.withColumn("spans", _union_byte_and_word_spans(content))

    spans = F.coalesce("spans", F.array())
    return with_spans.select(
        DOCUMENT,
        *ROW_KEY,
        content.alias("bytes"),
        spans.alias("spans"),
        F.array_prepend(spans["end"], 0).alias("gap_starts"),
        F.array_append(spans["start"], F.length(content)).alias("gap_ends"),
    )


def _find_repeated_runs(
    docs: DataFrame,
    packed: DataFrame,
    length: int,
    group_bytes: int,
    encode: Encoding = bytes,
) -> DataFrame:
    """Find the runs of windows that occur more than once in the encoded texts. ``packed`` is ``pack_documents(docs)``."""
    gram_sizes = sorted({max(length // 4, 1), length - max(length // 25, 1), length})
    candidates = packed.join(
        _runs_with_shared_anchors(docs, length, gram_sizes[0], group_bytes, encode),
        ROW_KEY,
    )
    extract_passages = partial(cut_passages, length=length, encode=encode)
    runs = map_batches(
        candidates.withColumn("bytes", utf8_bytes(f"{DOCUMENT}.{TEXT}")),
        extract_passages,
        PASSAGE_SCHEMA,
    )
    sort_keys = [
        F.when(F.isnotnull("passage"), F.col("anchor")),
        "salt",
        "passage",
        *ROW_KEY,
        "start",
    ]
    for next_gram in (*gram_sizes[1:], None):
        partitioned = runs.repartition("anchor", "salt").sortWithinPartitions(
            *sort_keys
        )
        runs = map_batches(
            partitioned, SuffixSortPass(length, next_gram, group_bytes), PASSAGE_SCHEMA
        )
    return runs


def _find_repeated_word_spans(
    docs: DataFrame, packed: DataFrame, words: int, group_bytes: int
) -> DataFrame:
    """Return each row key's ``word_spans``: the word offset ranges covered by repeats of ``words`` words."""
    runs = _find_repeated_runs(
        docs, packed, words * CODE_BYTES, group_bytes, encode_words
    )
    # Only windows aligned to a word code boundary contain whole words.
    start, end = (
        F.ceil(offset / CODE_BYTES).cast("int")
        for offset in (F.col("start"), F.col("start") + F.col("windows"))
    )
    aligned_runs = runs.select(
        *ROW_KEY, start.alias("start"), (end - start).alias("windows")
    ).filter(F.col("windows") > 0)
    return _merge_runs_into_spans(aligned_runs, words).withColumnRenamed(
        "spans", "word_spans"
    )


def _union_byte_and_word_spans(content: Column) -> Column:
    """Merge ``spans`` and ``word_spans`` into byte spans. Only texts that have word spans are sent to the Python UDF."""

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def union_spans(texts: pa.Array, spans: pa.Array, word_spans: pa.Array) -> pa.Array:
        merged = map(add_word_spans, values(texts), values(spans), values(word_spans))
        return pa.array(
            merged, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )

    # Spark would inline a deterministic UDF into every filter on its result.
    return union_spans.asNondeterministic()(
        F.when(F.isnotnull("word_spans"), content), "spans", "word_spans"
    )


def _runs_with_shared_anchors(
    docs: DataFrame, length: int, gram: int, group_bytes: int, encode: Encoding
) -> DataFrame:
    """Return, for each row key, the ``runs`` whose anchor occurs more than once in the corpus."""
    scan_anchors = partial(list_anchors, length=length, gram=gram, encode=encode)
    runs = materialize(
        map_batches(
            docs.select(*row_key_columns(), utf8_bytes()),
            scan_anchors,
            ANCHORED_RUN_SCHEMA,
        )
    )
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(
            ((F.count("*") > 1) | F.bool_or("recurs")).alias("is_shared"),
            F.ceil(F.sum(F.col("windows") + length - 1) / group_bytes)
            .cast("int")
            .alias("parts"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    candidates = join_lookups(runs.drop("recurs"), Lookup(shared_anchors, ["anchor"]))
    return candidates.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "windows", "anchor", "parts")).alias("runs")
    )


def _merge_runs_into_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge the byte ranges covered by each row key's runs into disjoint spans.

    With starts and ends sorted separately, the union has a gap exactly where a start exceeds the previous end.
    """
    intervals = F.collect_set(
        F.struct("start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    )
    starts, ends = F.col("starts"), F.col("ends")
    span_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    span_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return (
        runs.groupBy(*ROW_KEY)
        .agg(
            F.sort_array(intervals["start"]).alias("starts"),
            F.sort_array(intervals["end"]).alias("ends"),
        )
        .select(
            *ROW_KEY,
            F.arrays_zip(span_starts.alias("start"), span_ends.alias("end")).alias(
                "spans"
            ),
        )
    )


def _concat_gaps(slice_fn: Callable[[Column, Column, Column], Column]) -> Column:
    """Concatenate the bytes that ``slice_fn`` extracts from each gap. Casts to and from string preserve invalid UTF-8."""

    def concat_slices(content: Column) -> Column:
        slices = F.zip_with(
            "gap_starts",
            "gap_ends",
            lambda start, end: slice_fn(content, start, end).cast("string"),
        )
        return F.array_join(slices, "")

    # Spark copies a binary column on every read, so bind it to a lambda variable once for all gaps.
    return F.transform(F.array("bytes"), concat_slices)[0]


def _slice_bytes(content: Column, start: Column, end: Column) -> Column:
    return F.substring(content, start + 1, F.greatest(end - start, F.lit(0)))


def _slice_utf8(content: Column, start: Column, end: Column) -> Column:
    return _slice_bytes(
        content,
        _nearest_char_boundary(content, start, 1),
        _nearest_char_boundary(content, end, -1),
    )


def _nearest_char_boundary(content: Column, offset: Column, direction: int) -> Column:
    """Return the offset of the nearest UTF-8 character boundary in the given direction."""

    def is_boundary(pos: Column) -> Column:
        return ~F.substring(content, pos + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))

    candidates = [offset + step * direction for step in range(4)]
    return F.coalesce(*(F.when(is_boundary(pos), pos) for pos in candidates), offset)
