from collections import Counter

import numpy as np

import corpus_pipeline
from carepanel.llm.bpe import TreeDecoder, read_vocabulary
from carepanel.llm.queries import VOCABULARY_FILE
from carepanel.session import create_local_dataframe, materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows

DDL = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, rows, labels):
    rows_with_metadata = [
        (*row, None, ("a", "b", None)[i % 3], len(row[1] or ""))
        for i, row in enumerate(rows)
    ]
    make_documents_df(spark, rows_with_metadata, DDL).write.parquet(
        str(output_dir / "documents.parquet")
    )
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 100) for doc_id in range(120)}
    # "gronk" is a placeholder for a toxic word.
    toxic_docs = {
        doc_id: " gronk ".join(
            generate_text(5 * doc_id + part, 20) for part in range(5)
        )
        for doc_id in range(200, 240)
    }
    duplicate_docs = {
        300: clean_docs[0],
        301: clean_docs[1].replace("a", "A").replace(" ", "\n"),
    }
    overlapping_docs = {
        400: f"{generate_text(400, 150)}<{generate_text(7777, 90)}>",
        401: f"{generate_text(401, 150)}[{generate_text(7777, 90)}]",
    }
    labels = [
        (doc_id, int(doc_id in toxic_docs))
        for doc_id in (*clean_docs, *toxic_docs)
        if doc_id % 5
    ]
    write_tables(
        spark,
        tmp_path,
        [
            *(clean_docs | toxic_docs | duplicate_docs | overlapping_docs).items(),
            *EDGE_CASE_ROWS,
        ],
        labels,
    )

    docs_df = source_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        results.append(docs_df.collect())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert_columns_preserved(docs_df, results[-1], source_df)
    non_toxic, deduplicated, trimmed, mixed, encoded = results

    assert_rows(
        [row[:2] for row in non_toxic],
        [*(clean_docs | duplicate_docs | overlapping_docs).items(), *EDGE_CASE_ROWS],
    )
    retained_edge_cases = {
        row for row in EDGE_CASE_ROWS if row[0] == 9001 or (row[1] or "").strip()
    }
    assert_rows(
        [row[:2] for row in deduplicated],
        [*(clean_docs | overlapping_docs).items(), *retained_edge_cases],
    )
    expected_trimmed = {
        400: f"{generate_text(400, 150)}<>",
        401: f"{generate_text(401, 150)}[]",
    }
    assert_rows(
        [row[:2] for row in trimmed],
        [*(clean_docs | expected_trimmed).items(), *retained_edge_cases],
    )
    assert all(row.n_chars == len(row.text or "") for row in trimmed)
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 3
    decode = TreeDecoder(read_vocabulary(VOCABULARY_FILE)).decode
    decoded = [(row.doc_id, decode(np.array(row.ids)).decode()) for row in encoded]
    assert_rows(decoded, [(row.doc_id, row.text or "") for row in mixed])


def test_removes_repeats_over_50_words_regardless_of_byte_length(spark):
    typical_passage = generate_text(1, 51, ("kal", "lom", "mi", "ne", "pu"))
    fifty_words = generate_text(3, 50, ("kal", "lom", "mi", "dé"))
    short_passage = " ".join(generate_text(2, 51, "abcde").replace(" ", "")[:51])
    assert (
        280 < len(typical_passage) < 340
        and len(short_passage) == 101
        and 250 < len(fifty_words.encode()) < 390
    )
    rows = [(100, typical_passage), (101, short_passage.replace(" ", "\n"))]
    expected = []
    for doc_id, (passage, remaining) in enumerate(
        2 * [(typical_passage, ""), (short_passage, ""), (fifty_words, fifty_words)]
    ):
        rows.append((doc_id, f"{doc_id}début {passage} fin{doc_id}"))
        expected.append((doc_id, f"{doc_id}début {remaining} fin{doc_id}"))
    cleaned_df = corpus_pipeline.remove_repeated_passages(
        spark, make_documents_df(spark, rows), ""
    )
    assert_rows(cleaned_df.select("doc_id", "text"), expected)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "ids", "n_tokens"],
        [],
    )
