import zlib

import numpy as np
import pytest

from carepanel.llm import queries
from carepanel.llm.language import identify_languages, train_languages
from carepanel.llm.linear import fit_svm
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, make_documents_df, generate_text
from tests.support import assert_rows, get_physical_plan, fetch_sql_rows

DDL = "doc_id long, text string, lang string"

# Synthetic languages with real language codes. Related languages share all but two of their syllables.
LANGUAGES = {
    "es": (*SYLLABLES, "cion", "dad"),
    "pt": (*SYLLABLES, "ção", "lh"),
    "gl": (*SYLLABLES, "xe", "nh"),
    "de": ("sch", "ung", "ein", "ge", "st", "ß"),
    "nl": ("sch", "ij", "een", "ge", "st", "ß"),
    "el": ("κα", "λο", "μι", "νε"),
}


def make_language_samples(seeds):
    return [
        (seed, generate_text(seed, 80, LANGUAGES[lang]), lang)
        for seed in seeds
        for lang in LANGUAGES
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "xx"),
        (2, "123", "xx"),
        (None, generate_text(1, 50), None),
    ]
    return train_languages(
        make_documents_df(
            spark,
            make_language_samples(range(80))
            + 200 * make_language_samples([0])
            + invalid_rows,
            DDL,
        ),
        sample_rows=360,
    )


def test_svm_maximizes_margin():
    points = (2, 1), (2, -1), (5, 3)
    positives, negatives = (
        [(np.arange(2), np.float32([sign * x, y])) for x, y in points]
        for sign in (1, -1)
    )
    np.testing.assert_allclose(
        fit_svm(positives, negatives, 2, cost=100, slack=1e-5), [0.5, 0], atol=1e-3
    )


def test_trains_one_vs_one_classifiers_within_each_family(model):
    classifier_counts = {
        family.languages: family.duels.shape[1] for family in model.families
    }
    assert classifier_counts == {("de", "nl"): 1, ("el",): 0, ("es", "gl", "pt"): 3}


def test_distinguishes_related_languages_without_shuffle(spark, model):
    rows = make_language_samples(range(100, 130))
    predictions_df = identify_languages(
        make_documents_df(spark, [(*row[:2], "misleading") for row in rows], DDL), model
    )
    assert_rows(
        predictions_df.drop("score"), [(doc_id, lang) for doc_id, _, lang in rows]
    )
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_prediction_uses_full_text(model):
    text = f"{generate_text(1, 50_000, LANGUAGES['de'])} {generate_text(2, 200_000, LANGUAGES['el'])}"
    assert model.predict(text.encode())[0] == "el"


def test_edge_case_rows(spark, model):
    actual = identify_languages(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    expected = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows([(row.doc_id, row.lang_pred in LANGUAGES) for row in actual], expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in actual
    )


def test_empty_and_single_language_training_sets(spark):
    docs_df = make_documents_df(spark, [(1, "some words", "en")], DDL)
    empty_model = train_languages(docs_df.limit(0))
    assert identify_languages(docs_df.limit(0), empty_model).collect() == []
    assert_rows(identify_languages(docs_df, empty_model), [(1, "und", 0.0)])
    assert_rows(identify_languages(docs_df, train_languages(docs_df)), [(1, "en", 1.0)])


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(fetch_sql_rows("SELECT doc_id, lang FROM documents", sample_dir))
    actual = queries.predicted_languages(spark, sample_dir).collect()
    assert len(actual) == len(labels) and all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.97
    )
