import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from carepanel.llm import queries
from carepanel.llm.components import connected_components
from carepanel.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    compute_simhash,
)
from carepanel.llm.vantage import VantageTree, find_pairs_within_radius
from carepanel.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, fetch_sql_rows

NEAR_DUPLICATES = [
    (doc_id, generate_text(doc_id % 3, 1500) + f" edit {doc_id // 6}")
    for doc_id in range(24)
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(rows):
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    min_ids = np.array([np.inf if doc_id is None else doc_id for doc_id, _ in rows])
    while not np.array_equal(
        next_min_ids := np.where(adjacency, min_ids, np.inf).min(axis=1), min_ids
    ):
        min_ids = next_min_ids
    return [
        (row[0], int(fingerprint), None if np.isinf(min_id) else int(min_id))
        for row, fingerprint, min_id in zip(rows, fingerprints, min_ids)
    ]


def make_clustered_points():
    """Generate random 64-bit points, including close pairs and one dense cluster."""
    rng = np.random.default_rng(1)
    base_points = rng.integers(0, 2**64, 2500, np.uint64)
    bit_masks = np.uint64(1) << rng.integers(0, 64, (4, 1500), np.uint64)
    cluster = base_points[0] ^ np.bitwise_xor.reduce(bit_masks * (bit_masks < 1 << 24))
    return np.unique(
        np.r_[base_points, base_points[:1500] ^ bit_masks[0] ^ bit_masks[1], cluster]
    )


def brute_force_close_pairs(points, radius):
    left, right = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    )
    return set(zip(points[left].tolist(), points[right].tolist()))


def test_simhash_matches_reference_implementation():
    for text in (
        "",
        " \n",
        "One",
        "one\x0bTWO",
        "ÉA b\xa0c d",
        "a b a b a b a",
        "a" + " " * 600_000 + "b",
    ):
        assert compute_simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_vantage_tree_pairs_match_brute_force(radius):
    points = make_clustered_points()
    actual = {
        pair
        for low, high in find_pairs_within_radius(points, radius)
        for pair in zip(low.tolist(), high.tolist())
    }
    assert actual == brute_force_close_pairs(points, radius)


def test_vantage_tree_prunes_most_pairs():
    points = np.random.default_rng(2).integers(0, 2**64, 50_000, np.uint64)
    leaf_sizes = np.array(
        [len(leaf) for _, leaf in VantageTree(points, 2, 500).route(points)]
    )
    assert leaf_sizes.max() <= 500 and (leaf_sizes**2).sum() < 0.1 * len(points) ** 2


def test_overlapping_shards_find_all_close_pairs(spark):
    points = make_clustered_points()
    fingerprints_df = create_local_dataframe(
        spark, zip(points.view(np.int64).tolist()), "fingerprint long"
    )
    actual = link_fingerprints(fingerprints_df, 2, shard_points=512).collect()
    assert {
        (low % 2**64, high % 2**64) for low, high in actual
    } == brute_force_close_pairs(points, 2)


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [
        *((node, node + 1) for node in range(120)),
        *((1000, leaf) for leaf in range(500, 600)),
        (-1, -2),
    ]
    edges = np.random.default_rng(3).permutation(edges).tolist()
    nodes_by_root = defaultdict(list)
    for node, root in sorted(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), 60
        ).collect()
    ):
        nodes_by_root[root].append(node)
    assert sorted(nodes_by_root.values()) == [
        [-2, -1],
        [*range(121)],
        [*range(500, 600), 1000],
    ]


def test_groups_edge_case_rows_and_near_duplicates(spark, no_broadcasts):
    rows = [*EDGE_CASE_ROWS, *NEAR_DUPLICATES]
    actual = group_near_duplicates(make_documents_df(spark, rows)).collect()
    expected = brute_force_groups(rows)
    assert_rows(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in actual
        ],
        expected,
    )
    assert (
        len({fingerprint for _, fingerprint, _ in expected[len(EDGE_CASE_ROWS) :]}) > 3
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, *NEAR_DUPLICATES])
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    assert_columns_preserved(deduplicated_df, actual, docs_df)
    assert_rows(
        [row[:1] for row in actual],
        zip([0, 1, 2, 9001, None, 9004, 9005, 9005, 9007, -9008]),
    )


def test_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_groups(
        fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
