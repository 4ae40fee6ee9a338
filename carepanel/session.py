"""Spark session setup and job utilities: scratch space, materialized intermediates and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carepanel.sources.filesystem import StoragePath, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Size estimates can be far too high, so cap the partition count at this many task waves.
_MAX_TASK_WAVES = 8

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single refresh or micro-batch exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's default settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("carepanel").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    If none is configured, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="carepanel-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> StoragePath:
    """Create a folder under the checkpoint root, deleted when its :func:`scratch_scope` or the application ends."""
    folder = TemporaryFolder(StoragePath(spark, checkpoint_root(spark)), prefix)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so that long-running applications do not leak storage."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet in shared scratch space and read them back.

    Unlike a cache, the copy survives executor loss, and its known size lets Spark choose join strategies.
    """
    spark = rows.sparkSession
    path = (create_scratch_folder(spark, "stage") / "rows").uri
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for stored data and overestimates after joins."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_compute_partitions(rows: DataFrame, bytes_per_task: int = 2 << 20) -> int:
    """Estimate a partition count for compute-heavy work on small inputs, which Spark would otherwise coalesce."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_partitions = _MAX_TASK_WAVES * max(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(max(estimate_size_bytes(rows) // bytes_per_task, cores), max_partitions)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL string into a schema. The result is cached and shared, so do not mutate it."""
    return StructType.fromDDL(ddl)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Convert a few Python tuples to a local relation, which Spark reads without starting Python workers."""
    schema = parse_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
