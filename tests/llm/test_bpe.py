import hashlib
import unicodedata

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carepanel.llm import queries
from carepanel.llm.bpe import (
    TreeDecoder,
    TreeEncoder,
    Vocabulary,
    decode_documents,
    encode_documents,
    read_vocabulary,
)
from carepanel.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, get_physical_plan, fetch_sql_rows


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


VOCABULARY = read_vocabulary(queries.VOCABULARY_FILE)
ENCODER = TreeEncoder(VOCABULARY)
DECODER = TreeDecoder(VOCABULARY)
expected_ids = make_tiktoken_encoder(VOCABULARY)


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("aenst'l1 \n\x1c\x85\xa0é.-"))
def test_encoding_matches_tiktoken_and_round_trips(text):
    ids = ENCODER.encode(text)
    assert ids.tolist() == expected_ids(text)
    assert DECODER.decode(ids) == text.encode()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.text("ab", max_size=60),
)
def test_boundary_merges_match_tiktoken_for_any_rank_order(tokens, text):
    all_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(all_tokens)})
    assert TreeEncoder(vocabulary).encode(text).tolist() == make_tiktoken_encoder(
        vocabulary
    )(text)


@settings(deadline=None)
@given(st.lists(st.text("aenst", max_size=9).map(str.encode), min_size=3, max_size=3))
def test_join_is_associative(parts):
    a, b, c = map(ENCODER.reduce, parts)
    assert (
        ENCODER.join(ENCODER.join(a, b), c)
        == ENCODER.join(a, ENCODER.join(b, c))
        == ENCODER.reduce(b"".join(parts))
    )


def test_round_trips_long_inputs_and_assigned_unicode_characters():
    assigned_chars = (
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    )
    long_word = generate_text(1, 2000).replace(" ", "")
    for text in (
        "a" * 9001,
        " " * 5000 + "x",
        long_word,
        generate_text(2, 230_000),
        "<|endoftext|>",
        "'s a".join(assigned_chars),
    ):
        ids = ENCODER.encode(text)
        assert (
            np.array_equal(ids, expected_ids(text))
            and DECODER.decode(ids) == text.encode()
        )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_documents_round_trip_without_shuffle(spark, rows):
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, rows), VOCABULARY), VOCABULARY
    )
    assert_rows(
        decoded_df,
        [
            (doc_id, expected_ids(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_unknown_ids_decode_to_null(spark):
    encoded_df = create_local_dataframe(
        spark,
        [(1, None), (2, [64, None]), (3, [-1]), (4, [64])],
        "doc_id long, ids array<int>",
    )
    assert_rows(
        decode_documents(encoded_df, VOCABULARY).drop("ids"),
        [(1, b""), (2, None), (3, None), (4, b"a")],
    )


def test_query_digests_match_tiktoken(spark, sample_dir):
    expected = []
    for doc_id, text in fetch_sql_rows(
        "SELECT doc_id, text FROM documents", sample_dir
    ):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.token_round_trip(spark, sample_dir), expected)
