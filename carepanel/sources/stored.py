"""Parquet tables with idempotent writes: jobs overwrite the whole table, selected partitions or selected months."""

import dataclasses
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from carepanel.columns import MONTH_OF_YEAR, PERIOD, YEAR
from carepanel.functions.months import Months, validate_periods, make_period
from carepanel.operators.joins import null_safe_join_condition
from carepanel.session import create_local_dataframe, parse_schema
from carepanel.sources.filesystem import StoragePath

# The values of a table's partition columns, as they appear in directory names.
Partition = tuple[str, ...]

# Up to this many partitions, writing one file per task and partition is cheaper than another shuffle of wide rows.
_FILES_PER_TASK = 24

MAX_SMALL_FILES = 16
_SMALL_FILE_BYTES = 16 << 20

BUCKET = "bucket"


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A table stored as a Parquet directory. If ``schema`` is not declared, it is inferred from the files."""

    location: StoragePath
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    write_options: Mapping[str, str] = dataclasses.field(default_factory=dict)

    def partitions(self) -> list[Partition]:
        """List the existing partitions in ascending order."""
        depth = len(self.partition_by)
        paths = (
            self.location.glob("/".join(f"{column}=*" for column in self.partition_by))
            if depth
            else []
        )
        return sorted(
            tuple(part.partition("=")[2] for part in path.uri.split("/")[-depth:])
            for path in paths
        )

    def exists(self) -> bool:
        if self.partition_by:
            return self.location.exists()
        return bool(self.location.glob("*.parquet") or self._parked_partitions())

    def read(self) -> DataFrame:
        """Read the whole table. Raises ``FileNotFoundError`` if it was never written."""
        if not self.partition_by and self._parked_partitions():
            return self._parked_rows()
        if not self.exists():
            raise FileNotFoundError(f"No table is stored at {self.location.uri}")
        return self._scan([self.location])

    def read_partitions(
        self, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) without listing the files of any others.

        Missing partitions are skipped, so the result may be empty.
        """
        existing = (
            self.partitions()
            if partitions is None
            else sorted(set(partitions) & set(self.partitions()))
        )
        if not existing:
            return create_local_dataframe(self.location.spark, [], self.schema)
        return self._scan([self._folder(partition) for partition in existing])

    def replace(
        self, df: DataFrame, compression: str = "snappy", overwrite: bool = True
    ) -> None:
        """Overwrite the whole table with ``df``. Raises ``FileExistsError`` if it exists and ``overwrite`` is false.

        Existing rows are retained until all new rows are written, so a failed job leaves the table unchanged.
        """
        if not overwrite and self.location.exists():
            raise FileExistsError(f"A table is already stored at {self.location.uri}")
        table = dataclasses.replace(
            self, write_options={**self.write_options, "compression": compression}
        )
        if self.partition_by:
            table._swap_in(self._in_even_files(df), set(self.partitions()))
        elif self.exists():
            table.rewrite_partitions(df, [()])
        else:
            table.put_partitions(df)

    def append(self, df: DataFrame) -> None:
        self._writer(self._in_even_files(df)).parquet(self.location.uri, mode="append")

    def put_partitions(self, df: DataFrame) -> None:
        """Write ``df`` with dynamic partition overwrite and no shuffle, committing once all partitions are written."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.location.uri, mode="overwrite"
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Partition], may_shuffle: bool = True
    ) -> None:
        """Overwrite the given partitions with ``df``, truncating those for which it has no rows."""
        targets = set(partitions)
        self._swap_in(
            (
                self._in_even_files(df)
                if may_shuffle and len(targets) > _FILES_PER_TASK
                else df
            ),
            targets,
        )

    def rewrite_partitions(
        self, df: DataFrame, partitions: Sequence[Partition]
    ) -> None:
        """Overwrite partitions with a DataFrame derived from those same partitions.

        The rows cannot be recomputed if the job fails mid-write, so they are first staged next to the table.
        Call :meth:`finish_rewrite` before reading a partitioned table that is updated this way. An unpartitioned
        table is treated as the single partition ``()``, and :meth:`read` picks up its staged rows automatically.
        """
        self.finish_rewrite()
        self._declared(df).write.parquet((self._pending / "rows").uri, mode="overwrite")
        (self._pending / "partitions.json").write_text(json.dumps(partitions))
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Commit any staged rows left by an earlier rewrite."""
        if partitions := self._parked_partitions():
            self.replace_partitions(
                self._parked_rows(), partitions if self.partition_by else []
            )
            (self._pending / "partitions.json").write_text("")

    def compact(
        self, partitions: Iterable[Partition], most_files: int = MAX_SMALL_FILES
    ) -> None:
        """Compact any of the given partitions that have too many files and a small average file size.

        A large partition is therefore rewritten only after appends have added files in proportion to its size.
        """
        file_stats = {partition: self.footprint(partition) for partition in partitions}
        fragmented = [
            p
            for p, (n_files, size) in file_stats.items()
            if n_files > max(most_files, size // _SMALL_FILE_BYTES)
        ]
        if fragmented:
            self.rewrite_partitions(
                self._in_even_files(self.read_partitions(fragmented)), fragmented
            )

    def footprint(self, partition: Partition) -> tuple[int, int]:
        """Return a partition's file count and total size in bytes."""
        return self._folder(partition).footprint()

    def touched_by(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return [
            tuple(map(str, row))
            for row in df.select(*self.partition_by).distinct().collect()
        ]

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], keep: str = "true"
    ) -> None:
        """Upsert ``changes_df`` on ``keys``. Changes that fail the ``keep`` predicate act as deletes.

        Only affected partitions are rewritten. ``changes_df`` is evaluated several times, so materialize it first.
        """
        self.finish_rewrite()
        affected_partitions = self.touched_by(changes_df)
        if set(affected_partitions).isdisjoint(self.partitions()):
            self.put_partitions(self._in_even_files(changes_df.filter(keep)))
            return
        existing_df = self.read_partitions(affected_partitions)
        unchanged_df = existing_df.join(
            changes_df,
            null_safe_join_condition(existing_df, changes_df, keys),
            "left_anti",
        )
        self.rewrite_partitions(
            unchanged_df.unionByName(self._declared(changes_df.filter(keep))),
            affected_partitions,
        )

    def _swap_in(self, df: DataFrame, targets: set[Partition]) -> None:
        """Overwrite the target partitions, including those that receive no rows.

        Spark only overwrites partitions that receive rows. The rest are detected by their old files and truncated.
        """
        old_files = {
            partition: self._folder(partition).any_file()
            for partition in targets & set(self.partitions())
        }
        self.put_partitions(df)
        stale_partitions = {
            partition
            for partition, old_file in old_files.items()
            if old_file and old_file.exists()
        }
        for partition in stale_partitions | (targets - set(self.partitions())):
            empty_df = self._declared(df).drop(*self.partition_by).limit(0)
            empty_df.write.parquet(self._folder(partition).uri, mode="overwrite")

    @property
    def _pending(self) -> StoragePath:
        return StoragePath(
            self.location.spark, f"{self.location.uri.rstrip('/')}.pending"
        )

    def _parked_partitions(self) -> list[Partition]:
        return [
            tuple(partition)
            for partition in json.loads(
                (self._pending / "partitions.json").read_text() or "[]"
            )
        ]

    def _parked_rows(self) -> DataFrame:
        return self.location.spark.read.load(
            (self._pending / "rows").uri, "parquet", self.schema
        )

    def _folder(self, partition: Partition) -> StoragePath:
        return self.location / "/".join(
            f"{c}={value}"
            for c, value in zip(self.partition_by, partition, strict=True)
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        columns = parse_schema(self.schema).names if self.schema else df.columns
        return df if columns == df.columns else df.selectExpr(*columns)

    def _scan(self, paths: Sequence[StoragePath]) -> DataFrame:
        reader = self.location.spark.read.option("basePath", self.location.uri)
        if self.schema:
            reader = reader.schema(self.schema)
        return self._declared(reader.parquet(*(path.uri for path in paths)))

    def _in_even_files(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions are written as one file each and large ones are split across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            self._declared(df)
            .write.options(**self.write_options)
            .partitionBy(*self.partition_by)
        )


@dataclasses.dataclass(frozen=True)
class MonthlyTable(StoredTable):
    """A table partitioned by period (``yyyymm=202401``) or by year and month (``yyyy=2024/mm=01``)."""

    partition_by: tuple[str, ...] = (PERIOD,)

    def months(self) -> list[str]:
        """List the stored periods in ascending order, including months that were written with no rows."""
        return ["".join(partition).zfill(6) for partition in self.partitions()]

    def read_months(self, months: Months = None) -> DataFrame:
        """Read the given months (all by default). Raises ``FileNotFoundError`` if none exist or any is missing."""
        existing = self.months()
        if months is None and not existing:
            raise FileNotFoundError(f"No month is stored at {self.location.uri}")
        requested = existing if months is None else validate_periods(months)
        if missing := sorted(set(requested) - set(existing)):
            raise FileNotFoundError(
                f"{', '.join(missing)} is not stored at {self.location.uri}"
            )
        return self.read_stored(requested)

    def read_stored(self, months: Iterable[str]) -> DataFrame:
        """Read the given months, skipping missing ones. The result may be empty."""
        return self.read_partitions(map(self._partition, months))

    def replace_months(
        self, df: DataFrame, months: str | Iterable[str], overwrite: bool = True
    ) -> None:
        """Overwrite the given months with their rows in ``df`` and leave all other months unchanged.

        If ``overwrite`` is false and any of the months exists, raises ``FileExistsError`` without writing anything.
        """
        periods = validate_periods(months)
        if not overwrite and (conflicts := sorted(set(periods) & set(self.months()))):
            raise FileExistsError(
                f"{', '.join(conflicts)} is already stored at {self.location.uri}"
            )
        self.finish_rewrite()
        period = (
            F.col(PERIOD)
            if self.partition_by == (PERIOD,)
            else make_period(YEAR, MONTH_OF_YEAR)
        )
        self.replace_partitions(
            df.filter(period.isin(periods)), map(self._partition, periods)
        )

    def _partition(self, period: str) -> Partition:
        return (
            (period,)
            if self.partition_by == (PERIOD,)
            else (str(int(period[:4])), period[4:])
        )


@dataclasses.dataclass(frozen=True)
class BucketedTable(StoredTable):
    """A table whose last partition column, ``bucket``, is a hash of the ``bucket_by`` columns.

    Updating a few keys reads and rewrites only their buckets rather than entire months.
    """

    bucket_by: tuple[str, ...] = ()

    def settle_buckets(self, num_buckets: int = 1) -> int:
        """Return the bucket count. The first call persists ``num_buckets``; later calls cannot change it."""
        marker = StoragePath(
            self.location.spark, f"{self.location.uri.rstrip('/')}.buckets"
        )
        if not marker.read_text():
            marker.write_text(str(num_buckets))
        return int(marker.read_text())

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            BUCKET,
            F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.settle_buckets())).cast(
                "int"
            ),
        )
