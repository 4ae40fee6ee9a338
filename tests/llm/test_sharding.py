import math
import zlib
from collections import Counter, defaultdict
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from carepanel.llm import bin_packing, queries
from carepanel.llm.bin_packing import pack_best_fit, pack_into_bins
from carepanel.llm.sharding import assign_shards, shard_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, fetch_sql_rows


def pack_sequentially(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def get_bin_contents(placements):
    bins = defaultdict(list)
    for size, count, bin_id in placements:
        bins[bin_id] += [size] * count
    return [bins[bin_id] for bin_id in range(len(bins))]


def get_shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [
        sum(row.size or 0 for row in shards[shard_id])
        for shard_id in range(len(shards))
    ]


@given(st.lists(st.integers(1, 40), max_size=80), st.integers(1, 60))
def test_histogram_packing_matches_sequential_packing(sizes, capacity):
    assert get_bin_contents(
        pack_best_fit(Counter(sizes), capacity)
    ) == pack_sequentially(sizes, capacity)


@given(st.lists(st.integers(1, 1000), max_size=60), st.integers(1, 8))
def test_packing_never_exceeds_max_bins(sizes, max_bins):
    packed = get_bin_contents(pack_into_bins(Counter(sizes), max_bins))
    assert len(packed) <= max_bins and sorted(
        size for items in packed for size in items
    ) == sorted(sizes)


def test_tree_stays_balanced_on_sorted_input():
    tree = reduce(
        bin_packing._insert,
        ((free_space, free_space) for free_space in range(4096)),
        None,
    )
    for free_space in range(1000, 3000):
        best_fit, tree = bin_packing._pop_best_fit(tree, 1000)
        assert best_fit == (free_space, free_space)
    assert tree.height <= 1.45 * math.log2(2096)


def test_sharding_by_capacity_matches_sequential_packing(spark, no_broadcasts):
    rows = [
        (None if i == 0 else i % 70, None if i == 1 else 1 + i % 9) for i in range(200)
    ]
    group_sizes = Counter()
    for group, size in rows:
        group_sizes[group] += size or 0
    actual = assign_shards(
        make_documents_df(spark, rows, "group long, size int"),
        "group",
        "size",
        capacity=40,
    ).collect()
    assert_rows([row[:2] for row in actual], rows)
    assert get_shard_sizes(actual) == [
        sum(items) for items in pack_sequentially(group_sizes.values(), 40)
    ]
    assert len({(row.group, row.shard) for row in actual}) == len(group_sizes)


def test_edge_case_rows_and_oversized_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, 20 + doc_id % 30)) for doc_id in range(300)),
    ]
    rows += [(doc_id, generate_text(-1, 70)) for doc_id in range(1000, 1200)]
    actual = shard_documents(make_documents_df(spark, rows), shards=6).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows(
        [row[:3] for row in actual],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    assert len({(row.text_crc32, row.shard) for row in actual}) == len(
        {text for _, text in texts}
    )
    longest_doc_size, duplicate_group_size, *other_sizes = get_shard_sizes(actual)
    assert (longest_doc_size, duplicate_group_size) == (
        max(row.size for row in actual),
        200 * (len(texts[-1][1]) + 1),
    )
    assert len(other_sizes) == 4 and max(other_sizes) < 1.03 * min(other_sizes)


def test_empty_input_and_invalid_arguments(spark):
    empty_df = make_documents_df(spark, [])
    assert shard_documents(empty_df, shards=4).collect() == []
    for kwargs in ({}, {"shards": 0}, {"shards": 2, "capacity": 9}):
        with pytest.raises(ValueError, match="either"):
            shard_documents(empty_df, **kwargs)


def test_query_produces_sixteen_balanced_shards(spark, sample_dir):
    actual = queries.shard_manifest(spark, sample_dir).collect()
    assert_rows(
        [row[:2] for row in actual],
        fetch_sql_rows("SELECT doc_id, strlen(text) + 1 FROM documents", sample_dir),
    )
    sizes = get_shard_sizes(actual)
    assert len(sizes) == 16 and max(sizes) < 1.01 * min(sizes)
    assert {(row.law, row.grown_shard) for row in actual} == {("bytes", None)}
