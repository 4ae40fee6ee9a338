import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from carepanel.llm import queries
from carepanel.llm.kneser_ney import fit_class_models
from carepanel.llm.linear import fit_logistic_curve, logistic
from carepanel.llm.toxicity import (
    _label_texts,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from carepanel.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, get_physical_plan, fetch_sql_rows


def generate_comment(doc_id: int) -> str:
    """Generate a synthetic comment. Every fifth has a toxic word, and the next has two words toxic only as a bigram."""
    phrase = ("GRONK!", "sour melon", "melon so sour", "sour ka", "ka melon")[
        doc_id % 5
    ]
    return " ".join(
        f"{generate_text(3 * doc_id + part, 12)} {phrase}" for part in range(3)
    )


@pytest.fixture(scope="module")
def examples(spark):
    # Near-duplicates of one toxic text must not make its harmless words look toxic.
    near_duplicates = [
        (doc_id, f"{generate_comment(0)} a kind word from a friend {doc_id}")
        for doc_id in range(1000, 1200)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((doc_id, generate_comment(doc_id)) for doc_id in range(400)),
            *near_duplicates,
        ],
    )
    labels = [
        *((doc_id, int(doc_id % 5 < 2)) for doc_id in range(400)),
        *((doc_id, 1) for doc_id, _ in near_duplicates),
    ]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9005, None),
        (9007, 0),
        (9007, 0),
        (7777, 1),
    ]
    return docs_df, create_local_dataframe(
        spark, labels + edge_case_labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_probabilities_match_kneser_ney_formula_and_sum_to_one(spark):
    # Synthetic toxic texts: one toxic word, one toxic stem with a unique suffix per text, and one toxic bigram.
    toxic_rows = [(1, f"w{i} ugh gronk{i} sour melon") for i in range(20)]
    non_toxic_rows = [(0, f"w{i % 20} melon w{i % 7} sour w{i % 3}") for i in range(80)]
    ngram_table = fit_class_models(
        create_local_dataframe(
            spark, toxic_rows + non_toxic_rows, "label int, text string"
        ),
        [80, 20],
    ).carried

    def count_contexts(rows):
        return Counter(
            word
            for _, word in {
                bigram
                for _, text in rows
                for bigram in pairwise(["", *text.split(), ""])
            }
        )

    context_counts = count_contexts(toxic_rows + non_toxic_rows)
    toxic_total = count_contexts(toxic_rows).total()
    oov_prob = (
        0.75 * len(context_counts) / context_counts.total() / (len(context_counts) + 1)
    )
    background_probs = {
        word: (count - 0.75) / context_counts.total() + oov_prob
        for word, count in context_counts.items()
    } | {"new": oov_prob}

    def get_probabilities(history, word):
        return (
            ngram_table.lifts(f"{history} {word}".encode())[1] * background_probs[word]
        )

    for history in ("sour", "ugh", "w3", "new"):
        np.testing.assert_allclose(
            sum(get_probabilities(history, word) for word in background_probs), 1
        )
    discounted_prob = 19.25 / toxic_total
    backoff_weight = 1 - 2 * discounted_prob
    expected = {
        ("w3", "ugh"): discounted_prob + backoff_weight * background_probs["ugh"],
        ("w3", "gronk7"): discounted_prob / 20
        + backoff_weight * background_probs["gronk7"],
        ("sour", "melon"): 19.25 / 20
        + 0.75 / 20 * backoff_weight * background_probs["melon"],
    }
    for (history, word), toxic_prob in expected.items():
        np.testing.assert_allclose(
            get_probabilities(history, word), [background_probs[word], toxic_prob]
        )
    assert (
        ngram_table.log_ratio("Gronkées".encode())
        == ngram_table.log_ratio(b"gronk7")
        > 0
        > ngram_table.log_ratio(b"grouse")
    )


def test_toxic_word_requires_both_document_and_context_evidence(spark):
    # Synthetic toxic texts: "ranting" occurs in only one text, "footer" in only one context, and "gronk" in many of each.
    toxic_rows = [(1, f"w{i} gronk w0 footer") for i in range(10)]
    toxic_rows.append((1, " ".join(f"w{i} ranting" for i in range(40))))
    non_toxic_rows = [
        (0, " ".join(f"w{i * step % 41}" for step in range(12))) for i in range(90)
    ]
    ngram_table = fit_class_models(
        create_local_dataframe(
            spark, toxic_rows + non_toxic_rows, "label int, text string"
        ),
        [90, 11],
    ).carried
    gronk, ranting, footer, unseen = (
        ngram_table.lifts(word)[0, 1]
        for word in (b"gronk", b"ranting", b"footer", b"unseen")
    )
    assert gronk > 1 > ranting == footer == unseen


def test_deduplicates_only_near_duplicates_with_same_label(spark, no_broadcasts):
    footer = generate_text(999, 30)
    unrelated = [
        (doc_id, f"{generate_text(doc_id, 60)}\n{footer}", doc_id % 2)
        for doc_id in range(100)
    ]
    conflicting = [(200 + label, generate_text(200, 60), label) for label in (0, 1)]
    near_duplicates = [
        (doc_id, f"{generate_text(300, 120)} {doc_id}\n{footer}", 1)
        for doc_id in range(300, 340)
    ]
    df = create_local_dataframe(
        spark,
        unrelated + conflicting + near_duplicates,
        "doc_id long, text string, toxic int",
    )
    labelled_df, _ = _label_texts(df.drop("toxic"), df.drop("text"))
    example_counts = Counter((row.text, row.label) for row in labelled_df.collect())
    assert [
        doc_id
        for doc_id, *example in unrelated + conflicting
        if example_counts[tuple(example)] != 1
    ] == []
    assert sum(example_counts[text, label] for _, text, label in near_duplicates) == 1


def test_calibration_recovers_known_logistic_curve():
    inputs = np.tile(np.linspace(-1, 2, 30), 2)
    outcomes = np.repeat([0.0, 1.0], 30)
    weights = 1e6 * np.abs(1 - outcomes - logistic(-1 + 3 * inputs))
    assert fit_logistic_curve(
        inputs, outcomes, weights, (-4.0, 10.0), (2.0, 20.0)
    ) == pytest.approx((-1, 3), abs=1e-3)


def test_scores_unseen_texts_by_unigrams_and_bigrams_without_shuffle(spark, model):
    rows = [
        *((doc_id, generate_comment(doc_id)) for doc_id in range(500, 600)),
        (604, "a kind word from a friend"),
    ]
    scored_df = score_toxicity(make_documents_df(spark, rows), model)
    assert_rows(
        scored_df.drop("score"), [(doc_id, int(doc_id % 5 < 2)) for doc_id, _ in rows]
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_edge_case_rows_score_low_and_are_retained(spark, model):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, generate_comment(505))])
    scores = {row.doc_id: row.score for row in score_toxicity(docs_df, model).collect()}
    assert scores[9001] == scores[9002] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = drop_toxic(docs_df, model)
    actual_rows = filtered_df.collect()
    assert_columns_preserved(filtered_df, actual_rows, docs_df)
    assert_rows([row[:2] for row in actual_rows], EDGE_CASE_ROWS)


def test_join_fallback_for_large_model_gives_same_scores(
    spark, examples, model, no_broadcasts
):
    join_model = train_toxicity(*examples, carried_entries=1)
    assert join_model.models.carried is None
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((doc_id, generate_comment(doc_id)) for doc_id in range(500, 520)),
        ],
    )
    assert_rows(
        score_toxicity(docs_df, join_model),
        [tuple(row) for row in score_toxicity(docs_df, model).collect()],
    )


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_toxicity(
        make_documents_df(spark, []),
        create_local_dataframe(spark, [], "doc_id long, toxic int"),
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    assert (
        score_toxicity(make_documents_df(spark, [(1, generate_comment(0))]), model)
        .first()
        .predicted
        == 0
    )


def test_query_precision_and_recall_on_held_out_labels(spark, sample_dir):
    scored_rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    labels = dict(fetch_sql_rows("SELECT doc_id, toxic FROM labels", sample_dir))
    pairs = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in scored_rows
            if row.held_out and row.doc_id in labels
        ]
    )
    true_positives = pairs.all(axis=1).sum()
    # The sample has only about 30 toxic training examples across four languages.
    assert (
        true_positives / pairs[:, 1].sum() > 0.9
        and true_positives / pairs[:, 0].sum() > 0.6
    )
