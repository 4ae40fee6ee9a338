"""Near-duplicate detection with SimHash fingerprints and vantage-point trees.

Only distinct fingerprints are searched, so exact duplicates collapse to one point, and each fingerprint has a bounded
number of possible neighbours (2,080 within 2 bits). The top of the tree is built from a sample and partitions the
fingerprints into shards that overlap at their boundaries. Each shard builds its own tree and runs an exact pair search.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepanel.functions import as_column
from carepanel.llm.batches import Batches, batch_by_weight, map_batches, values
from carepanel.llm.components import connected_components
from carepanel.llm.documents import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    pack_documents,
    row_key_columns,
    unpack_documents,
    utf8_bytes,
    word_aligned_slices,
)
from carepanel.llm.vantage import VantageTree, find_pairs_within_radius
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_FEWEST_SHARD_POINTS = 4096
_MOST_SHARD_POINTS = 4_000_000
# The sample only affects shard balance; every pair is found regardless of which points are sampled.
_SAMPLED_PER_SHARD, _MOST_SAMPLED = 128, 2_000_000
_ROUTING_BATCH_SIZE = 1_000_000

_ROUTED_SCHEMA = pa.schema({"shard": pa.int32(), "fingerprint": pa.int64()})


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit fingerprint made of the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is treated as one shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count), "little", signed=True
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    words, word_count = [], 0
    for chunk in word_aligned_slices(text):
        chunk_words = chunk.lower().split()
        words = words[max(len(words) - size + 1, 0) :] + chunk_words
        word_count += len(chunk_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < word_count < size:
        yield iter([b" ".join(words)])


def simhash(text_col: str = TEXT, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply :func:`compute_simhash` to a text column, treating null as empty."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(content, shingle_words) for content in values(texts)],
            pa.int64(),
        )

    return fingerprint(utf8_bytes(text_col))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_points: int | None = None,
) -> DataFrame:
    """Return all (``low``, ``high``) pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    A pair in the overlap of two branches is emitted by both. ``fingerprints`` is read three times, so materialize it first.
    """
    fingerprints = fingerprints.select("fingerprint")
    count = max(fingerprints.count(), 1)
    if shard_points is None:
        points_per_partition = count // int(
            fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shard_points = min(
            max(points_per_partition, _FEWEST_SHARD_POINTS), _MOST_SHARD_POINTS
        )
    stride = max(shard_points // _SAMPLED_PER_SHARD, count // _MOST_SAMPLED, 1)
    sample = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0
    ).toArrow()
    tree = VantageTree(_to_uint64(sample), max_distance, max(shard_points // stride, 1))

    def assign_shards(batches: Batches) -> Batches:
        for batch_group in batch_by_weight(batches, len, _ROUTING_BATCH_SIZE):
            for shard, points in tree.route(
                _to_uint64(pa.Table.from_batches(batch_group))
            ):
                yield pa.record_batch(
                    [np.full(len(points), shard, np.int32), points.view(np.int64)],
                    schema=_ROUTED_SCHEMA,
                )

    def find_shard_pairs(
        shard_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for low, high in find_pairs_within_radius(
            _to_uint64(pa.Table.from_batches(shard_batches)), max_distance
        ):
            yield pa.record_batch(
                [low.view(np.int64), high.view(np.int64)], ["low", "high"]
            )

    return (
        map_batches(fingerprints, assign_shards, _ROUTED_SCHEMA)
        .groupBy("shard")
        .applyInArrow(find_shard_pairs, "low long, high long")
    )


def _to_uint64(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null, empty and blank texts have fingerprint 0 and are linked like any other; very long texts are hashed in
    chunks. Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints, representatives = _find_representatives(
        docs, shingle_words, max_distance
    )
    components = materialize(
        representatives.select(
            "fingerprint", F.col("leader")[DOC_ID].alias("component_id")
        )
    )
    grouped = join_lookups(
        fingerprints.select(DOC_ID, "fingerprint"), Lookup(components, ["fingerprint"])
    )
    return grouped.select(DOC_ID, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id, with all its columns, from each :func:`group_near_duplicates` group.

    Ties between rows with the same id are broken by content, so the result is deterministic.
    """
    _, representatives = _find_representatives(docs, shingle_words, max_distance)
    representative_keys = representatives.filter(
        F.col("first") == F.col("leader")
    ).select(*(f"leader.{key}" for key in ROW_KEY))
    non_text_values = F.struct(
        *(as_column(name) for name in docs.columns if name != TEXT)
    ).cast("string")
    # Spark also applies the row_number limit before the shuffle, so heavily duplicated rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("rest"))
    deduplicated = (
        pack_documents(docs, F.xxhash64(non_text_values).alias("rest"))
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
    )
    return unpack_documents(
        deduplicated.join(representative_keys, ROW_KEY, "left_semi")
    )


def _find_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``first`` row and component representative (``leader``)."""
    fingerprints = materialize(
        docs.select(
            DOC_ID,
            *row_key_columns(),
            simhash(TEXT, shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull(DOC_ID).alias("is_unnamed"), DOC_ID, *ROW_KEY)
    first_rows = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = connected_components(
        link_fingerprints(first_rows, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    linked = materialize(first_rows.join(roots, "fingerprint"))
    representatives = linked.groupBy("root").agg(F.min("first").alias("leader"))
    with_representative = join_lookups(
        linked.select("fingerprint", "root"), Lookup(representatives, ["root"])
    )
    return fingerprints, first_rows.join(
        with_representative, "fingerprint", "left"
    ).select("fingerprint", "first", F.coalesce("leader", "first").alias("leader"))
