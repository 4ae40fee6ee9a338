"""Shard indivisible groups using best-fit-decreasing bin packing (:mod:`carepanel.llm.bin_packing`).

Spark computes a histogram of group sizes, and only that histogram is packed. The resulting plan maps rank ranges within
each size to shards. Spark then ranks the groups and joins them to the plan, which is equivalent to packing them individually.
"""

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName, as_column
from carepanel.functions.arrays import count_below
from carepanel.llm.bin_packing import pack_best_fit, pack_into_bins
from carepanel.llm.documents import DOC_ID, utf8_bytes
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.operators.ranking import number_rows
from carepanel.session import create_local_dataframe, materialize

# Group sizes are rounded up to this many significant bits (under 0.05% error), capping the histogram at 108,544 rows.
_SIZE_BITS = 12


def assign_shards(
    df: DataFrame,
    group_col: ColumnOrName,
    size_col: ColumnOrName,
    *,
    shards: int | None = None,
    capacity: int | None = None
) -> DataFrame:
    """Add each row's zero-based ``shard`` and ``slot`` within it, keeping rows with the same ``group_col`` together.

    Pass either ``capacity``, to use as few shards as the heuristic allows, or ``shards``, to balance a fixed number of
    shards. A group larger than the capacity or the average shard size gets its own shard, and with too few groups some
    shards stay empty. Null is a valid group key, a null size counts as 0, and the minimum group size is 1. Equal-sized
    groups are ordered by hash, and duplicate rows get consecutive slots. Existing ``shard`` or ``slot`` columns are
    replaced, and empty input gives empty output. All columns are shuffled, so pass narrow rows.
    """
    if (shards is None) == (capacity is None) or (
        capacity if shards is None else shards
    ) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity"
        )
    passthrough_cols = [
        as_column(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    packing_cols = [
        F.xxhash64(as_column(group_col)).alias("group"),
        as_column(size_col).cast("long").alias("size"),
    ]
    items = materialize(
        df.select(F.struct(*passthrough_cols).alias("item"), *packing_cols)
    )

    totals = items.groupBy("group").agg(
        F.greatest(F.sum("size"), F.lit(1)).alias("total")
    )
    groups = materialize(
        totals.select("group", _round_up_size(F.col("total")).alias("weight"))
    )
    histogram = dict(groups.groupBy("weight").count().collect())
    runs_by_size = defaultdict(list)
    for placement in (
        pack_best_fit(histogram, capacity)
        if shards is None
        else pack_into_bins(histogram, shards)
    ):
        runs_by_size[placement.size].append(placement)
    rows = (
        (
            runs[0].size,
            [*accumulate(run.count for run in runs)],
            [run.bin for run in runs],
        )
        for runs in runs_by_size.values()
    )
    plan = create_local_dataframe(
        df.sparkSession, rows, "weight long, last_ranks array<long>, shards array<int>"
    )

    ranked = join_lookups(
        number_rows(groups, ["weight"], ["group"]),
        Lookup(plan, ["weight"]),
        key_source=groups,
    )
    shard = F.get("shards", count_below(F.col("last_ranks"), F.col("row_no")))
    assigned = join_lookups(
        items,
        Lookup(materialize(ranked.select("group", shard.alias("shard"))), ["group"]),
    )
    assigned = assigned.select(
        "item",
        "shard",
        "group",
        F.xxhash64(F.col("item").cast("string")).alias("content"),
    )
    numbered = number_rows(assigned, ["shard"], ["group", "content"])
    return numbered.select("item.*", "shard", (F.col("row_no") - 1).alias("slot"))


def shard_documents(
    docs: DataFrame, *, shards: int | None = None, capacity: int | None = None
) -> DataFrame:
    """Build a manifest that keeps identical texts in one shard: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    A document's size is the UTF-8 byte length of its text plus one for a separator. Null text is treated as empty,
    ids may be null or duplicated, and other columns are ignored. See :func:`assign_shards` for details.
    """
    manifest = docs.select(
        DOC_ID,
        (F.length(utf8_bytes()).cast("long") + 1).alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
        F.xxhash64(utf8_bytes()).alias("text_hash"),
    )
    return assign_shards(
        manifest, "text_hash", "size", shards=shards, capacity=capacity
    ).drop("text_hash")


def _round_up_size(size: Column) -> Column:
    excess_bits = F.greatest(F.length(F.bin(size)) - _SIZE_BITS, F.lit(0))
    return size + F.pmod(-size, F.pow(2, excess_bits).cast("long"))
