import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carepanel.llm.imatch import (
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from carepanel.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, get_physical_plan

CORPUS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id, 150)) for doc_id in range(200)),
]


def extract_terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


TEXTS = {text or "" for _, text in CORPUS}
DOCUMENT_FREQUENCIES = Counter(term for text in TEXTS for term in extract_terms(text))
MID_FREQUENCY_TERMS = {
    term for term, count in DOCUMENT_FREQUENCIES.items() if 1 < count <= len(TEXTS) / 10
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_documents_df(spark, CORPUS))


def test_lexicon_contains_terms_within_idf_range(spark, lexicon):
    assert_rows(
        lexicon,
        create_local_dataframe(spark, zip(MID_FREQUENCY_TERMS), "word string")
        .select(F.xxhash64("word"))
        .collect(),
    )
    narrow_lexicon = build_lexicon(
        make_documents_df(spark, CORPUS),
        (math.log(len(TEXTS) / 8), math.log(len(TEXTS) / 6)),
    )
    assert narrow_lexicon.count() == sum(
        6 <= count <= 8 for count in DOCUMENT_FREQUENCIES.values()
    )


def test_heavily_duplicated_text_stays_similar_to_edited_copy(
    spark, lexicon, no_broadcasts
):
    text = generate_text(1, 150)
    rebuilt_lexicon = build_lexicon(
        make_documents_df(
            spark, [*CORPUS, *((doc_id, text) for doc_id in range(1000, 1106))]
        )
    )
    fingerprints_df = fingerprint_texts(
        make_documents_df(
            spark, [(1, text), (2, f"unheardof {text.partition(' ')[2]}")]
        ),
        rebuilt_lexicon,
    )
    assert (
        fingerprints_df.agg(
            fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
        ).first()[0]
        > 0.5
    )
    assert_rows(rebuilt_lexicon, lexicon.collect())


def test_fingerprints_match_iff_lexicon_terms_match(spark, lexicon, no_broadcasts):
    reworded = (
        " ".join(reversed(generate_text(1, 150).upper().split())) + ", ka lo: unheardof"
    )
    rows = [*CORPUS, (500, reworded), (501, "ka lo"), (502, "lo ka")]
    actual = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, fingerprint in fingerprint_texts(
        make_documents_df(spark, rows), lexicon
    ).collect():
        actual[fingerprint].append(str(doc_id))
    for doc_id, text in set(rows):
        expected[
            frozenset(extract_terms(text) & MID_FREQUENCY_TERMS) or text or ""
        ].append(str(doc_id))
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )
    assert ["1", "500"] in map(sorted, actual.values())


def test_similarity_decreases_with_edit_size(spark, lexicon):
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *generate_text(doc_id, 150).split()[num_changed:],
                    generate_text(doc_id + 100, num_changed),
                ]
            ),
            num_changed,
        )
        for doc_id in range(60)
        for num_changed in (0, 3, 50, 150)
    ]
    docs_df = make_documents_df(spark, rows, "doc_id long, text string, changed int")
    fingerprints_df = fingerprint_texts(docs_df, lexicon, ["doc_id", "changed"])
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(fingerprints_df))
    originals_df = fingerprints_df.where("changed = 0").select(
        "doc_id", F.col("fingerprint").alias("original")
    )
    similarity_df = (
        fingerprints_df.join(originals_df, "doc_id")
        .groupBy("changed")
        .agg(F.avg(fingerprint_similarity("fingerprint", "original")))
    )
    no_edit, small_edit, large_edit, full_rewrite = (
        mean for _, mean in sorted(similarity_df.collect())
    )
    assert no_edit == 1 > small_edit > 0.5 > large_edit > 0.05 > full_rewrite


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert fingerprint_texts(empty_df, build_lexicon(empty_df)).collect() == []
