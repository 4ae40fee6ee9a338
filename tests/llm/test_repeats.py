import hashlib
import re
import time
from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carepanel.llm import queries
from carepanel.llm.batches import to_record_batch, iter_rows
from carepanel.llm.passages import PASSAGE_SCHEMA, SuffixSortPass
from carepanel.llm.repeats import find_repeats, remove_repeats
from carepanel.llm.suffix_sort import HASH_BASES, sort_suffixes
from carepanel.session import SHUFFLE_CLEANUP_SETTING, materialize, short_lived_shuffles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, get_physical_plan, fetch_sql_rows


def brute_force_repeats(rows, length):
    """Yield each row's document ID, size in bytes, repeated spans and remaining segments."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        yield doc_id, len(text), spans, [
            text[slice(*match.span())] for match in re.finditer(b"\0+", repeat_mask)
        ]


def brute_force_word_spans(rows, length):
    """Yield each row's word spans covered by repeated n-grams of ``length`` words."""
    tokenized_texts = [tuple((text or "").encode().split()) for _, text in rows]
    counts = Counter(
        words[i : i + length]
        for words in tokenized_texts
        for i in range(len(words) - length + 1)
    )
    for words in tokenized_texts:
        repeat_mask = bytearray(len(words))
        for i in range(len(words) - length + 1):
            if counts[words[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        yield [match.span() for match in re.finditer(b"\1+", repeat_mask)]


def assert_repeats(repeats_df, rows, length):
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], row.kept)
        for row in repeats_df.collect()
    ]
    assert_rows(
        actual,
        [
            (*fields, b"".join(segments))
            for *fields, segments in brute_force_repeats(rows, length)
        ],
    )


@settings(deadline=None)
@given(st.text("ab", min_size=12, max_size=300), st.integers(1, 12))
def test_suffix_array_matches_naive_sort(text, depth):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text) - depth + 1)
    suffixes, lcp = sort_suffixes(data, starts, starts % 2, depth)
    keys, expected = zip(*sorted((f"{i % 2}{text[i : i + depth]}", i) for i in starts))
    assert suffixes.tolist() == list(expected)
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)[1:]) for pair in pairwise(keys)),
    ]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 a hash is the sum of the bytes, so these two halves collide.
    data = np.frombuffer(b"xxxxxbayxxxxxaby", np.uint8)
    starts = np.array([0, 8])
    with pytest.raises(ArithmeticError):
        sort_suffixes(data, starts, np.zeros(2, int), 8, bases=[1])
    suffixes, lcp = sort_suffixes(
        data, starts, np.zeros(2, int), 8, bases=[1, *HASH_BASES]
    )
    assert (suffixes.tolist(), lcp.tolist()) == ([8, 0], [0, 5])


def test_word_and_byte_repeat_removal_matches_brute_force(spark, no_broadcasts):
    shared_words = generate_text(1, 40).split()
    passages = [" ".join(shared_words[i % 17 :][: 5 + i % 11]) for i in range(150)]
    rows = [
        (i, f"{passage} {generate_text(i + 2, 9)}\n{passages[-i]}")
        for i, passage in enumerate(passages)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, f"a{'xy' * 70} {passages[10]} b"),
        (201, f"c{'yz' * 70}d"),
        (202, "so " * 13),
    ]
    windows = [
        [
            (tuple(w[0] for w in window), window[0].start(), window[-1].end())
            for window in zip(*(words[n:] for n in range(12)))
        ]
        for words in (
            list(re.finditer(rb"\S+", (text or "").encode())) for _, text in rows
        )
    ]
    counts = Counter(words for doc_windows in windows for words, _, _ in doc_windows)
    expected = []
    for (doc_id, text), doc_windows, (_, size, spans, _) in zip(
        rows, windows, brute_force_repeats(rows, 120)
    ):
        keep_mask = np.ones(size, bool)
        for start, end in (
            *spans,
            *(span for words, *span in doc_windows if counts[words] > 1),
        ):
            keep_mask[start:end] = False
        if keep_mask.all():
            expected.append((doc_id, text))
        elif (
            remaining_text := np.frombuffer(text.encode(), np.uint8)[keep_mask]
            .tobytes()
            .decode(errors="ignore")
        ):
            expected.append((doc_id, remaining_text))
    cleaned_df = remove_repeats(
        make_documents_df(spark, rows), 120, group_bytes=2000, words=12
    )
    assert_rows(cleaned_df.select("doc_id", "text"), expected)


def test_edge_case_rows_and_length_boundaries(spark, no_broadcasts):
    at_threshold, below_threshold, split_text = (
        generate_text(seed, 300, "abcdefgh")[:size]
        for seed, size in ((1, 400), (2, 399), (3, 500))
    )
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                f"<{at_threshold}>",
                f"[{at_threshold}]",
                f"<{below_threshold}>",
                f"[{below_threshold}]",
                split_text,
                split_text[:250],
                split_text[250:],
            ]
        ),
        *enumerate(
            [
                "q" * 400,
                "r" * 401,
                "s" * 70_000,
                generate_text(4, 8) * 12,
                generate_text(5, 99) + "|" + generate_text(5, 99),
            ],
            10,
        ),
    ]
    repeats_df = find_repeats(make_documents_df(spark, rows))
    assert_repeats(repeats_df, rows, 400)
    assert "ReusedExchange" in get_physical_plan(repeats_df)


def test_splitting_skewed_group_preserves_result(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 3, "ab")
            + generate_text(0, 25)
            + generate_text(-doc_id - 1, 3, "ab"),
        )
        for doc_id in range(300)
    ]
    assert_repeats(
        find_repeats(make_documents_df(spark, rows), 50, group_bytes=600), rows, 50
    )


def test_detects_duplicate_windows_in_oversized_group():
    rows = [(i, 0, 0, 1, 7, 0, 1, b"same" if i < 10 else b"solo") for i in range(11)]
    actual = iter_rows(
        SuffixSortPass(4, None, group_bytes=5)(
            iter([to_record_batch(rows, PASSAGE_SCHEMA)])
        )
    )
    assert {row[0] for row in actual} == set(range(10))


def test_removal_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(1, 100)
    # In UTF-8, é and ǩ share their last byte, and é and ñ share their first.
    rows = [*EDGE_CASE_ROWS, (1, f"aé{passage}éb"), (2, f"cǩ{passage}ñd"), (3, passage)]
    docs_df = make_documents_df(spark, rows)
    cleaned_df = remove_repeats(docs_df)
    actual = cleaned_df.collect()
    assert_columns_preserved(cleaned_df, actual, docs_df)
    assert_rows(
        [row[:2] for row in actual],
        [*(row for row in EDGE_CASE_ROWS if row[0] != 9007), (1, "ab"), (2, "cd")],
    )


def test_removes_many_repeats_that_split_multibyte_characters(spark):
    separators = [
        f"{chr(0x4E00 + i)} {generate_text(i, 99)} {chr(0x4E00 + i)}"
        for i in range(1001)
    ]
    rows = [(1, generate_text(7777, 80).join(separators))]
    [(*_, spans, segments)] = brute_force_repeats(rows, 400)
    expected = "".join(segment.decode(errors="ignore") for segment in segments)
    assert (
        len(spans) == 1000
        and remove_repeats(make_documents_df(spark, rows)).first().text == expected
    )


def test_empty_input(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir)
    expected = brute_force_repeats(rows, 400)
    expected = [
        (
            doc_id,
            size,
            size - sum(map(len, segments)),
            len(spans),
            hashlib.sha256(b"".join(segments)).hexdigest(),
        )
        for doc_id, size, spans, segments in expected
    ]
    repeated_word_counts = [
        sum(end - start for start, end in spans)
        for spans in brute_force_word_spans(rows, 51)
    ]
    expected = [
        (*row, word_count, row[2] > 0 or word_count > 0)
        for row, word_count in zip(expected, repeated_word_counts)
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_query_reports_repeats_over_50_words_below_byte_threshold(spark, tmp_path):
    short_passage = generate_text(1, 51)
    fifty_words = generate_text(2, 50)
    long_word = generate_text(3, 300, "abcdefgh").replace(" ", "")[:398]
    assert len(short_passage.encode()) < 398 and len(fifty_words.encode()) < 398
    rows = [(100, None)]
    expected = [(100, 0, 0, 0, hashlib.sha256().hexdigest(), 0, False)]
    cases = [
        (short_passage, 0, 51, True),
        (fifty_words, 0, 0, False),
        (long_word, 400, 0, True),
    ]
    for doc_id, (passage, removed_bytes, repeated_words, has_repeats) in enumerate(
        2 * cases
    ):
        text = f"{doc_id} {passage} {doc_id}"
        digest = hashlib.sha256(
            (f"{doc_id}{doc_id}" if removed_bytes else text).encode()
        ).hexdigest()
        rows.append((doc_id, text))
        expected.append(
            (
                doc_id,
                len(text.encode()),
                removed_bytes,
                int(removed_bytes > 0),
                digest,
                repeated_words,
                has_repeats,
            )
        )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(queries.repeated_passages(spark, str(tmp_path)), expected)


def test_word_spans_match_brute_force_without_changing_byte_spans(spark, no_broadcasts):
    shared_words = generate_text(1, 40).split()
    passages = [
        " \n\t"[i % 3].join(shared_words[i % 17 :][: 5 + i % 11]) for i in range(150)
    ]
    rows = [
        (i, f"{passage} {generate_text(i + 2, 9)}\n{passages[-i]}")
        for i, passage in enumerate(passages)
    ]
    rows += [*EDGE_CASE_ROWS, (200, "so " * 13), (201, "ka " * 12)]
    expected = [
        (*fields, b"".join(segments), word_spans)
        for (*fields, segments), word_spans in zip(
            brute_force_repeats(rows, 120), brute_force_word_spans(rows, 12)
        )
    ]
    assert_rows(
        find_repeats(make_documents_df(spark, rows), 120, group_bytes=2000, words=12),
        expected,
    )
    assert find_repeats(make_documents_df(spark, []), words=12).collect() == []


def test_shuffle_files_are_cleaned_up_after_materialization(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*")
        }

    initial_files = list_shuffle_files()
    initial_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with short_lived_shuffles(spark):
        materialized_df = materialize(spark.range(1000).repartition(4))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        list_shuffle_files() <= initial_files
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == initial_setting
    )
    assert_rows(materialized_df, [(i,) for i in range(1000)])
