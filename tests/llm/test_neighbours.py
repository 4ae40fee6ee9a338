import math
from collections import defaultdict
from functools import reduce

import numpy as np

from carepanel.llm import queries
from carepanel.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from carepanel.llm.neighbours import SearchSettings, find_neighbours
from tests.llm.corpus import make_documents_df
from tests.support import assert_rows, fetch_sql_rows

DDL = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    vectors: dict, query_ids
) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = {}
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).cumsum(axis=1)[:, -1]
        neighbours[query_id] = [
            (int(ids[i]), float(scores[i]))
            for i in np.lexsort((ids, -scores))
            if ids[i] != query_id
        ]
    return neighbours


def compute_recall(neighbours_df, vectors: dict, query_ids, k: int = 20) -> float:
    """Return recall@k, asserting that every query has k neighbours in rank order with exact scores."""
    actual = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        actual[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(actual[row.query_id])
    expected = brute_force_neighbours(vectors, query_ids)
    assert actual.keys() == expected.keys()
    for query_id, neighbours in actual.items():
        assert len(neighbours) == k and neighbours == [
            pair for pair in expected[query_id] if pair in neighbours
        ]
    return np.mean(
        [
            pair in actual[query_id]
            for query_id in expected
            for pair in expected[query_id][:k]
        ]
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]]) / math.sqrt(2)] * 4)
    columns = np.random.default_rng(1).normal(size=(16, 5))
    np.testing.assert_allclose(hadamard_transform(columns), matrix @ columns)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    vectors = np.random.default_rng(2).normal(size=(30, 7))
    hasher = CrossPolytopeHash(7, bits=6, tables=2)
    all_probes = hasher.probes(vectors, hasher.bucket_count)
    assert (np.sort(all_probes) == np.arange(128)).all()
    assert (all_probes[:, :1] == hasher.buckets(vectors)).any(axis=1).all()
    assert (hasher.probes(vectors, 9) == all_probes[:, :9]).all()


def test_recall_with_varying_norms_duplicates_and_skewed_buckets(spark, no_broadcasts):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(1500, 12)) * rng.uniform(0.3, 3, (1500, 1))).astype(
        np.float32
    )
    matrix[:500] = matrix[0]
    matrix[500:900] = matrix[500] + rng.normal(size=(400, 12)) / 1000
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_documents_df(spark, vectors.items(), DDL)
    settings = SearchSettings(
        tables=6, bucket_rows=64, cell_rows=150, cell_queries=20, sampled_queries=50
    )
    result = find_neighbours(vectors_df.filter("vec_id % 20 = 0"), vectors_df, settings)
    assert result.sampled_recall >= 0.95 and result.probes < 6 * 16 / 2
    assert compute_recall(result.neighbours, vectors, range(0, 1500, 20)) >= 0.9


def test_search_expands_for_queries_with_too_few_candidates(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(4).normal(size=(60, 8)).astype(np.float32).tolist()
        )
    )
    vectors_df = make_documents_df(spark, vectors.items(), DDL)
    result = find_neighbours(
        vectors_df, vectors_df, SearchSettings(recall=0.01, tables=1, bucket_rows=15)
    )
    assert (
        result.probes == 1 and compute_recall(result.neighbours, vectors, vectors) > 0.5
    )


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [9.0, 9.0]),
        (4, [-1.0, 1.0, 7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    vectors_df = make_documents_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 5)], DDL
    )
    neighbours_df = find_neighbours(
        vectors_df.filter("vec_id = 1 or vec_id > 4"), vectors_df
    ).neighbours
    assert_rows(neighbours_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [], DDL)
    assert find_neighbours(empty_df, empty_df).neighbours.collect() == []


def test_query_meets_recall_target(spark, sample_dir):
    vectors = dict(
        fetch_sql_rows("SELECT vec_id, embedding FROM embeddings", sample_dir)
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, sample_dir), vectors, query_ids
        )
        >= 0.9
    )
