import re
from collections import Counter
from itertools import cycle

import pytest

from carepanel.llm import queries
from carepanel.llm.mixing import MixConfig, describe_mix, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, get_physical_plan, fetch_sql_rows

DDL = "doc_id long, text string, source string"


def count_words(text):
    return len((text or "").encode().split())


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((1, 2, 3))
        )
    )
    capped_targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(capped_targets.values())) / sum(
            weights[source] for source in weights.keys() - capped_targets
        )
        targets = {
            source: capped_targets.get(source, words_per_weight * weight)
            for source, weight in weights.items()
        }
        if not (
            newly_capped := {
                source: 3.0 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return sizes, targets
        capped_targets |= newly_capped


def assert_mix(actual, input_rows):
    """Assert that sizes and targets match and no source misses its target by more than half its largest document."""
    sizes, targets = compute_expected_targets(input_rows)
    expected = [
        (doc_id, count_words(text), sizes[source], targets[source])
        for doc_id, text, source in input_rows
    ]
    assert_rows([row[:4] for row in actual], expected)
    for source in {row[2:4] for row in actual}:
        source_rows = [row for row in actual if row[2:4] == source]
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - source[1])
            <= (max(row.size for row in source_rows) + 1) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_edge_case_rows_and_capped_sources(spark, no_broadcasts):
    # The emoji sorts last by code point, but would sort before the full-width letter in UTF-16.
    counts = {"B": 300, "a": 1, "\uff21": 40, "\U0001f600": 500, None: 200}
    rows = [
        (n, generate_text(n, 30 + n % 40), source)
        for n, source in enumerate(Counter(counts).elements())
    ]
    rows += [*((*row, "odd") for row in EDGE_CASE_ROWS), (7777, "", "wordless")]
    docs_df = make_documents_df(spark, rows, DDL)
    mix_stats = describe_mix(docs_df).collect()
    assert_mix(mix_stats, rows)

    mixed_df = mix_sources(docs_df.repartition(5))
    actual = mixed_df.collect()
    assert_columns_preserved(mixed_df, actual, docs_df)
    assert_rows(
        [row[:1] for row in actual],
        [row[:1] for row in mix_stats for _ in range(row.copies)],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))


def test_refined_thresholds_produce_exact_nested_samples(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "'word' AS text", "char(ascii('a') + id % 3) AS source"
    )
    small_sample, large_sample = (
        mix_sources(docs_df, MixConfig({"a": 1, "b": 3}, fraction)).collect()
        for fraction in (0.1, 0.3)
    )
    assert Counter(row.source for row in small_sample) == {"a": 1500, "b": 4500}
    assert Counter(row.source for row in large_sample) == {"a": 4500, "b": 13_500}
    assert set(small_sample) < set(large_sample)


def test_empty_input_and_invalid_config(spark):
    assert describe_mix(make_documents_df(spark, [], DDL)).collect() == []
    for kwargs in ({"weights": ()}, {"weights": {"a": -1}}, {"share": -1}):
        with pytest.raises(ValueError, match="recipe"):
            MixConfig(**kwargs)


def test_query_meets_source_targets(spark, sample_dir):
    actual = queries.source_mix(spark, sample_dir).collect()
    assert_mix(
        actual, fetch_sql_rows("SELECT doc_id, text, source FROM documents", sample_dir)
    )
    assert all(row.taken == row.size * row.copies for row in actual)
