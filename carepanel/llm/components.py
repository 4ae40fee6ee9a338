"""Connected components of a large edge list, computed by iterative partition-local graph contraction."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepanel.llm.batches import Batches, batch_by_weight, map_batches
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.session import materialize

EDGES_PER_TASK = 250_000

_STAR_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a ``root`` that uniquely identifies its connected component.

    ``edges_df`` must have two non-null long columns. Tasks contract ``edges_per_task`` edges at a time into star
    graphs. A node shared by several stars links their roots, and those links form the next, smaller graph. Roots are
    re-randomized at each level, so long chains shrink geometrically.
    """
    levels = []
    while True:
        contract = partial(
            _contract_edges, edges_per_task=edges_per_task, seed=len(levels)
        )
        stars_df = materialize(map_batches(edges_df, contract, _STAR_EDGE_SCHEMA))
        root_bounds_df = stars_df.groupBy("node").agg(
            F.min("root").alias("lead"), F.max("root").alias("last")
        )
        levels.append(root_bounds_df.select("node", F.col("lead").alias("root")))
        multi_root_df = join_lookups(
            stars_df,
            Lookup(root_bounds_df.filter(F.col("lead") != F.col("last")), ["node"]),
        )
        root_edges_df = materialize(
            multi_root_df.filter(F.col("root") != F.col("lead"))
            .select("root", "lead")
            .distinct()
        )
        if not (num_edges := root_edges_df.count()):
            break
        edges_df = root_edges_df.repartition(
            math.ceil(num_edges / edges_per_task), "root"
        )

    roots_df = levels.pop()
    for level_df in reversed(levels):
        joined_df = join_lookups(
            level_df,
            Lookup(materialize(roots_df.toDF("root", "top")), ["root"], "left"),
        )
        roots_df = joined_df.select("node", F.coalesce("top", "root").alias("root"))
    return roots_df


def _contract_edges(batches: Batches, edges_per_task: int, seed: int) -> Batches:
    slices = (
        batch.slice(i, edges_per_task)
        for batch in batches
        for i in range(0, len(batch), edges_per_task)
    )
    for chunk in batch_by_weight(slices, len, edges_per_task):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        permutation = np.random.default_rng(seed).permutation(len(nodes))
        nodes[permutation] = nodes.copy()
        yield pa.record_batch(
            [nodes, nodes[_find_component_roots(len(nodes), *permutation[node_idx])]],
            schema=_STAR_EDGE_SCHEMA,
        )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find: repeatedly link each root to its smallest neighbour, then compress paths."""
    parents = np.arange(num_nodes)
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return parents
