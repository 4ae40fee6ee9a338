"""Approximate nearest neighbours by inner product, using cross-polytope LSH (:mod:`carepanel.llm.cross_polytope`).

Vectors are scaled into the unit ball and mapped onto the unit sphere with an extra component, which is 0 for queries,
so the largest inner product becomes the smallest angle. Vectors in a query's buckets are reranked by exact score.
The number of probes per query is tuned by measuring recall against brute force on a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from carepanel.llm.batches import Batches
from carepanel.llm.cross_polytope import CrossPolytopeHash, rerank
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.operators.ranking import RANK, top_k_per_group
from carepanel.session import materialize

_BLOCK_ROWS = 8192
_BLOCK_PROBES = 1 << 14


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. ``recall`` is the target recall, measured on at most ``sampled_queries`` queries.

    Hash tables are sized for about ``bucket_rows`` vectors per bucket. A task compares at most about ``cell_rows``
    vectors with ``cell_queries`` queries at once, regardless of bucket skew.
    """

    k: int = 20
    recall: float = 0.95
    tables: int = 16
    bucket_rows: int = 512
    sampled_queries: int = 256
    cell_rows: int = 2048
    cell_queries: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the number of buckets probed per query, and the recall measured on the sample."""

    neighbours: DataFrame
    probes: int
    sampled_recall: float


@dataclass(frozen=True)
class _VectorSpace:
    """The parameters a task needs to read vectors from Arrow and hash them."""

    dimensions: int
    radius: float
    hasher: CrossPolytopeHash

    def read(self, batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and a zero-padded float64 matrix of the vectors."""
        vectors = pa.table(batch)["vector"].combine_chunks()
        matrix = np.zeros((len(vectors), self.dimensions))
        matrix[
            np.arange(self.dimensions) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        return batch["id"].to_numpy(), matrix

    def buckets(self, vectors: np.ndarray, probes: int | None) -> np.ndarray:
        """Return each vector's index buckets or, if ``probes`` is given, the buckets it probes as a query."""
        if probes:
            return self.hasher.probes(
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True), probes
            )
        scaled = vectors / self.radius
        extra_component = np.sqrt(
            np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0)
        )
        return self.hasher.buckets(np.hstack([scaled, extra_component]))


def find_neighbours(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> SearchResult:
    """Find each query's approximate top ``k`` vectors by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and gets
    fewer than ``k`` results only if no more exist. Scores are exact, in double precision, and ties go to the smaller
    id. Rows with a null id, or a vector that is null, zero or has a null or non-finite component, are dropped. Duplicate
    ids keep the smallest vector, shorter vectors are zero-padded, and empty input gives empty output.
    """
    pending = materialize(_prepare_vectors(queries))
    # Ties go to the smaller id, so only the first k + 1 copies of a duplicate vector can appear in a result.
    corpus = materialize(
        top_k_per_group(
            _prepare_vectors(vectors), ["vector"], ["id"], settings.k + 1
        ).drop(RANK)
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    vector_count, max_squared_norm = corpus.agg(
        F.count("*"), F.max(squared_norm)
    ).first()
    dimensions = corpus.union(pending).agg(F.max(F.size("vector"))).first()[0] or 1
    bits = max(math.ceil(vector_count / settings.bucket_rows) - 1, 1).bit_length()
    hasher = CrossPolytopeHash(dimensions + 1, bits, settings.tables, settings.seed)
    space = _VectorSpace(dimensions, math.sqrt(max_squared_norm or 1), hasher)

    index = _with_buckets(corpus, space)
    probes, recall = _tune_probes(pending, index, space, settings)
    results, probe_limit = [], probes
    while True:
        matches = materialize(
            _search(_with_buckets(pending, space, probe_limit), index, space, settings)
        )
        completed_ids = matches.filter(
            F.col("rank") == max(min(settings.k, vector_count - 1), 1)
        ).select("query_id")
        pending = pending.join(completed_ids.toDF("id"), "id", "left_anti")
        if probe_limit == hasher.bucket_count or not pending.count():
            return SearchResult(
                reduce(DataFrame.union, results, matches), probes, recall
            )
        # Retry with more probes for queries whose buckets held too few vectors.
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        pending = materialize(pending)
        probe_limit = min(4 * probe_limit, hasher.bucket_count)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    df = df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return df.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(vector).alias("vector")
    )


def _blocks(batches: Batches, max_rows: int) -> Batches:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _with_buckets(
    df: DataFrame, space: _VectorSpace, probes: int | None = None
) -> DataFrame:
    def add_buckets(batches: Batches) -> Batches:
        for block in _blocks(
            batches, max(_BLOCK_PROBES // max(probes or 0, space.hasher.tables), 1)
        ):
            yield block.append_column(
                "buckets", pa.array(list(space.buckets(space.read(block)[1], probes)))
            )

    schema = StructType([*df.schema, StructField("buckets", ArrayType(LongType()))])
    return materialize(df.mapInArrow(add_buckets, schema))


def _tune_probes(
    queries: DataFrame, index: DataFrame, space: _VectorSpace, settings: SearchSettings
) -> tuple[int, float]:
    """Return the minimum probe count that reaches the target recall on sampled queries, and the recall achieved."""
    sample = queries.orderBy(F.xxhash64("id")).limit(settings.sampled_queries).toArrow()
    if not len(sample):
        return 1, 1.0
    sample_ids, sample_vectors = space.read(sample)
    k = settings.k

    def search_brute_force(batches: Batches) -> Batches:
        for block in _blocks(batches, _BLOCK_ROWS):
            query_idx, vector_idx, scores = rerank(
                sample_ids, sample_vectors, *space.read(block), k
            )
            top_k = block.select(["id", "buckets"]).take(vector_idx)
            yield top_k.append_column("query", pa.array(query_idx)).append_column(
                "score", pa.array(scores)
            )

    scored = index.mapInArrow(
        search_brute_force, "id long, buckets array<long>, query long, score double"
    )
    ground_truth = (
        top_k_per_group(scored, ["query"], [F.desc("score"), "id"], k)
        .select("query", "buckets")
        .collect()
    )
    if len(ground_truth) < k * len(sample):
        return space.hasher.bucket_count, 1.0
    probe_limit = settings.tables
    while True:
        ranks = [
            dict(zip(row, range(1, probe_limit + 1)))
            for row in space.buckets(sample_vectors, probe_limit).tolist()
        ]
        depths = np.sort(
            [
                min(ranks[query].get(bucket, math.inf) for bucket in buckets)
                for query, buckets in ground_truth
            ]
        )
        probes = depths[math.ceil(settings.recall * len(depths)) - 1]
        if probes <= probe_limit:
            return int(probes), float((depths <= probes).mean())
        probe_limit *= 2


def _search(
    queries: DataFrame, index: DataFrame, space: _VectorSpace, settings: SearchSettings
) -> DataFrame:
    """Rerank the vectors in every probed bucket. Skewed buckets are split into a grid of cells, vectors by queries."""
    is_query = F.col("is_query")
    combined = index.withColumn("is_query", F.lit(False)).union(
        queries.withColumn("is_query", F.lit(True))
    )
    entries = combined.select(
        "id", "vector", is_query, F.explode("buckets").alias("bucket")
    )
    grids = entries.groupBy("bucket").agg(
        F.ceil(F.count_if(~is_query) / settings.cell_rows).alias("height"),
        F.ceil(F.count_if(is_query) / settings.cell_queries).alias("width"),
    )
    grids = materialize(grids.filter((F.col("height") > 0) & (F.col("width") > 0)))
    entries = join_lookups(entries, Lookup(grids, ["bucket"], broadcast_bytes=16 << 20))

    salt = F.pmod(
        F.xxhash64("id"), F.when(is_query, F.col("width")).otherwise(F.col("height"))
    )
    replica_idx = F.explode(
        F.sequence(
            F.lit(0), F.when(is_query, F.col("height")).otherwise(F.col("width")) - 1
        )
    )
    row = F.when(is_query, F.col("across")).otherwise(salt)
    column = F.when(is_query, salt).otherwise(F.col("across"))
    cell = (row * F.col("width") + column).alias("cell")
    cells = entries.withColumn("across", replica_idx).select(
        "bucket", cell, is_query, "id", "vector"
    )
    k = settings.k

    def rerank_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids, vectors = space.read(table)
        query_mask = table["is_query"].to_numpy()
        if query_mask.any() and not query_mask.all():
            query_idx, vector_idx, scores = rerank(
                ids[query_mask],
                vectors[query_mask],
                ids[~query_mask],
                vectors[~query_mask],
                k,
            )
            yield pa.record_batch(
                [ids[query_mask][query_idx], ids[~query_mask][vector_idx], scores],
                ["query_id", "vec_id", "score"],
            )

    candidates = cells.groupBy("bucket", "cell").applyInArrow(
        rerank_cell, "query_id long, vec_id long, score double"
    )
    # Duplicate matches from different hash tables share a dense rank, so only the top k need to be deduplicated.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )
