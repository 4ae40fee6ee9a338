"""Skew-aware lookup joins for large fact tables, where a single key may account for a third of the rows."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from carepanel.operators.dedup import deduplicate_by_key
from carepanel.session import estimate_size_bytes

ROWS_PER_TASK = 250_000

# Only the most frequent keys are salted. Any other key has under 1/4096 of the rows and is joined unsalted.
_MAX_HOT_KEYS = 4096
# Key frequencies are estimated from about this many sampled rows for each task's worth of rows.
_SAMPLES_PER_TASK = 200
_SALT = "_salt"
# Spark estimates size from compressed files, which may expand 100x. Up to this size a broadcast is still safe.
_SAFE_BROADCAST_BYTES = 256 << 10
# Typical ratio of a table's in-memory size to its size on disk.
_TYPICAL_COMPRESSION_RATIO = 3

# The hashes of a lookup's hot keys, grouped by their number of salt buckets.
_HotKeys = dict[int, list[int]]


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, and the options for joining it to a fact table.

    ``on`` lists the shared join keys, or maps fact key columns to lookup key columns. ``how`` is ``inner``,
    ``left`` or ``left_semi``. Non-key columns that collide with fact columns get ``suffix``. If shuffling the facts
    is very expensive, ``broadcast_bytes`` can allow a larger broadcast than the session's threshold does.
    """

    table: DataFrame
    on: Sequence[str] | Mapping[str, str]
    how: str = "inner"
    suffix: str = "_lookup"
    broadcast_bytes: int = 0

    def __post_init__(self) -> None:
        if self.how not in ("inner", "left", "left_semi"):
            raise ValueError(f"A lookup cannot be joined as {self.how!r}")

    @property
    def keys(self) -> list[str]:
        return list(self.on)

    @cached_property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast. Cached, because the check may scan the table."""
        return fits_broadcast(self.table, self.broadcast_bytes)

    def named_for(self, fact_df: DataFrame) -> DataFrame:
        """Return the lookup with its join keys renamed to match ``fact_df`` and other colliding columns suffixed."""
        key_map = (
            {key: fact_key for fact_key, key in self.on.items()}
            if isinstance(self.on, Mapping)
            else {}
        )
        shared_keys = set() if key_map else set(self.on)
        collisions = {
            c: c + self.suffix
            for c in self.table.columns
            if c in fact_df.columns and c not in shared_keys
        }
        renames = collisions | key_map
        return (
            self.table.toDF(*(renames.get(name, name) for name in self.table.columns))
            if renames
            else self.table
        )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build a join condition under which null keys match each other."""
    return [left[key].eqNullSafe(right[key]) for key in keys]


def fits_broadcast(df: DataFrame, allowed_bytes: int = 0) -> bool:
    """Whether the table's size, as Spark knows it, is within ``spark.sql.autoBroadcastJoinThreshold`` or ``allowance``.

    Monthly dumps repeat themselves, so a few megabytes of files can hold millions of rows. Unless the allowance covers
    the table, its rows are therefore measured too. Nothing fits in a session that has turned broadcasts off.
    """
    limit = _broadcast_limit(df)
    size = estimate_size_bytes(df)
    if limit < 0 or size > max(limit, allowed_bytes):
        return False
    return (
        size <= max(_SAFE_BROADCAST_BYTES, allowed_bytes)
        or _estimate_in_memory_bytes(df) <= _TYPICAL_COMPRESSION_RATIO * limit
    )


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    key_source: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join the fact table ``df`` to each lookup in turn. Null keys never match.

    A lookup that passes the size check is broadcast. For the others, keys with more than ``rows_per_task`` fact rows
    are detected in one pass and salted: their rows are spread across several tasks, each with a copy of the key's
    lookup rows. The estimate only affects partitioning; every row is joined either way. ``key_source`` can be
    a table with the same keys that is cheaper to scan, such as the fact table before deduplication.
    """
    key_source = df if key_source is None else key_source
    shuffle_keys = {
        index: lookup.keys
        for index, lookup in enumerate(lookups)
        if not lookup.is_small
    }
    hot_keys = (
        _find_hot_keys(key_source, shuffle_keys, rows_per_task)
        if shuffle_keys and not _estimate_fits_broadcast(key_source)
        else {}
    )
    for index, lookup in enumerate(lookups):
        lookup_df = lookup.named_for(df)
        if index in hot_keys:
            df = _salted_join(df, lookup_df, lookup, hot_keys[index])
        elif index in shuffle_keys:
            df = _shuffled_join(df, lookup_df, lookup.keys, lookup.how)
        else:
            df = df.join(F.broadcast(lookup_df), lookup.keys, lookup.how)
    return df


def deduplicate_and_join(
    df: DataFrame,
    keys: Sequence[str],
    lookup: Lookup,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Keep the minimum row per key and join a lookup on a subset of those keys, shuffling ``df`` only once.

    If the lookup is too large to broadcast, ``df`` is repartitioned by the join key, and one sort serves both steps. A
    hot join key is salted by the remaining keys, and each task first collects the distinct rows per key to remove
    duplicates before the shuffle. That costs much more per row, so it is only done when there are hot keys.
    """
    if lookup.is_small:
        return join_lookups(deduplicate_by_key(df, keys), lookup)
    other_keys = [key for key in keys if key not in lookup.keys]
    values = [c for c in df.columns if c not in keys]
    lookup_df, on = lookup.named_for(df), lookup.keys
    if _estimate_fits_broadcast(df) or not (
        hot_keys := _find_hot_keys(df, {0: on}, rows_per_task).get(0)
    ):
        return _shuffled_join(
            deduplicate_by_key(df.repartition(*on), [*on, *other_keys]),
            lookup_df,
            on,
            lookup.how,
        )

    df, lookup_df, on = *_add_salt(
        df, lookup_df, on, hot_keys, F.xxhash64(*other_keys)
    ), [*on, _SALT]
    record = F.struct(
        F.struct(*other_keys).alias("rest"),
        *(field for c in values for field in (F.isnull(c), c)),
    )
    grouped_df = df.groupBy(*on).agg(
        F.sort_array(F.collect_set(record)).alias("_members")
    )
    first_per_key = F.filter(
        "_members",
        lambda row, i: ~row["rest"].eqNullSafe(F.get("_members", i - 1)["rest"]),
    )
    joined_df = _shuffled_join(grouped_df, lookup_df, on, lookup.how).withColumn(
        "_member", F.explode(first_per_key)
    )
    flattened_df = joined_df.select(
        "*", "_member.rest.*", *(f"_member.{name}" for name in values)
    )
    return flattened_df.drop(_SALT, "_members", "_member")


def partition_by_key(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> list[DataFrame]:
    """Split ``df`` into DataFrames with disjoint keys, for aggregations with nearly as many groups as rows.

    The first is repartitioned by ``keys`` to about ``rows_per_task`` rows per task, so grouping by those keys or a
    superset holds no more than that and needs no further shuffle. Hot keys, if any, form a second DataFrame that is
    not repartitioned, so a regular aggregation can combine its rows map-side and then distribute them.
    """
    n_rows = df.count()
    n_partitions = max(
        math.ceil(n_rows / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    hot_keys = (
        _find_hot_keys(df, {0: keys}, rows_per_task).get(0)
        if n_rows > rows_per_task
        else None
    )
    if not hot_keys:
        return [df.repartition(n_partitions, *keys)]
    is_hot = _key_hash(keys).isin(
        [key_hash for hashes in hot_keys.values() for key_hash in hashes]
    )
    return [df.filter(~is_hot).repartition(n_partitions, *keys), df.filter(is_hot)]


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_fits_broadcast(df: DataFrame) -> bool:
    limit = _broadcast_limit(df)
    return limit >= 0 and estimate_size_bytes(df) <= limit


def _estimate_in_memory_bytes(df: DataFrame) -> int:
    """Estimate in-memory size as 8 bytes per row and per field, plus the byte length of all non-numeric values."""
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    strings = (
        F.col(f.name).cast("string")
        for f in renamed_df.schema
        if not isinstance(f.dataType, NumericType)
    )
    n_rows, *lengths = renamed_df.agg(
        F.count("*"), *(F.sum(F.octet_length(column)) for column in strings)
    ).first()
    return 8 * (1 + len(renamed_df.columns)) * n_rows + sum(filter(None, lengths))


def _shuffled_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join without letting Spark auto-broadcast either side just because its files are small.

    Spark estimates each side's size after column pruning, which may leave only the join keys.
    """
    broadcast_candidates = (
        side for side in (lookup_df, df) if _estimate_fits_broadcast(side.select(*keys))
    )
    needs_merge_hint = any(
        estimate_size_bytes(side) > _SAFE_BROADCAST_BYTES
        for side in broadcast_candidates
    )
    return df.join(
        lookup_df.hint("merge") if needs_merge_hint else lookup_df, keys, how
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so that both sides of a join agree even if their integer widths differ."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def _find_hot_keys(
    df: DataFrame, key_sets: Mapping[int, Sequence[str]], rows_per_task: int
) -> dict[int, _HotKeys]:
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    samples_per_task = rows_per_task * sample_fraction
    keys = [
        F.struct(F.lit(index).alias("lookup"), _key_hash(on).alias("hash"))
        for index, on in key_sets.items()
    ]
    top_keys_df = (
        df.sample(sample_fraction, seed=0)
        .select(F.inline(F.array(*keys)))
        .groupBy("lookup", "hash")
        .count()
        .filter(F.col("count") > samples_per_task)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS * len(key_sets))
    )
    max_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = defaultdict(lambda: defaultdict(list))
    for index, key_hash, n_samples in top_keys_df.collect():
        # Round up to a power of four to limit the distinct bucket counts, and so the conditions evaluated per row.
        n_buckets = 4 ** math.ceil(math.log(n_samples / samples_per_task, 4))
        hot_keys[index][min(n_buckets, max_buckets)].append(key_hash)
    return hot_keys


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, lookup: Lookup, hot_keys: _HotKeys
) -> DataFrame:
    """Join with a salt hashed from each row and its source partition ID, which also spreads exact duplicates.

    Neither input depends on row order, so a retried task assigns the same salts as the failed attempt.
    """
    left, right = _add_salt(
        df,
        lookup_df,
        lookup.keys,
        hot_keys,
        F.xxhash64(*df.columns, F.spark_partition_id()),
    )
    return _shuffled_join(left, right, [*lookup.keys, _SALT], lookup.how).drop(_SALT)


def _add_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: _HotKeys,
    salt_hash: Column,
) -> tuple[DataFrame, DataFrame]:
    """Assign fact rows to their key's salt buckets by ``salt_hash``, and replicate lookup rows to all those buckets."""
    key_hash = _key_hash(keys)
    n_buckets = F.coalesce(
        *(F.when(key_hash.isin(hashes), count) for count, hashes in hot_keys.items()),
        F.lit(1),
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    return df.withColumn(
        _SALT, F.pmod(salt_hash, n_buckets).cast("int")
    ), lookup_df.withColumn(_SALT, all_salts)
