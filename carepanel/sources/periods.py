"""Read monthly tables stored in flat, partitioned or mixed layouts.

A plain Spark read of a folder with mixed layouts silently skips the flat files, so months are discovered by path:

- ``flat``: ``202401.parquet``
- ``partition``: ``year_month=202401/data.parquet``, or ``yyyymm=202401`` as in this library's own lake

Each may be a file or a folder of files, at any depth. All other paths are ignored.
"""

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import PERIOD
from carepanel.functions.months import PERIOD_PATTERN, Months, validate_periods
from carepanel.session import create_local_dataframe
from carepanel.sources.filesystem import StoragePath

_FLAT_LAYOUT_PATTERN = rf"{PERIOD_PATTERN}\.parquet"
_PARTITIONED_LAYOUT_PATTERN = (
    rf"year_month={PERIOD_PATTERN}/data\.parquet|{PERIOD}={PERIOD_PATTERN}"
)
_PERIOD_SUFFIX_RE = re.compile(
    rf"/(?:(?P<flat>{_FLAT_LAYOUT_PATTERN})|(?P<partition>{_PARTITIONED_LAYOUT_PATTERN}))\Z"
)


class StoredPeriod(NamedTuple):
    period: str
    layout: str
    uri: str


def _iter_periods(folder: StoragePath) -> Iterator[StoredPeriod]:
    for entry in folder.glob("[!_.]*"):
        if match := _PERIOD_SUFFIX_RE.search(entry.uri):
            yield StoredPeriod(
                re.search(PERIOD_PATTERN, match[0])[0], match.lastgroup, entry.uri
            )
        elif not entry.name.endswith(".parquet") and entry.is_folder():
            yield from _iter_periods(entry)


def find_periods(spark: SparkSession, path: str) -> list[StoredPeriod]:
    """Return the months stored under ``path`` in ascending order, without listing the files inside each month."""
    return sorted(_iter_periods(StoragePath(spark, path)))


def latest_period(spark: SparkSession, path: str) -> str | None:
    """Return the latest stored period, or ``None`` if there is none."""
    return max((month.period for month in find_periods(spark, path)), default=None)


def _scan(
    spark: SparkSession, stored_periods: list[StoredPeriod], schema: str | None
) -> DataFrame:
    """Read and union the months. Each period is a literal, which has no per-row cost and lets filters prune months."""
    reader = spark.read.option("recursiveFileLookup", True)
    reader = reader.schema(
        schema
        or reader.parquet(
            *(month.uri for month in stored_periods), mergeSchema=True
        ).schema
    )
    monthly_dfs = (
        reader.parquet(month.uri).withColumn(PERIOD, F.lit(month.period))
        for month in stored_periods
    )
    return reduce(DataFrame.union, monthly_dfs)


def read_periods(
    spark: SparkSession, path: str, months: Months = None, schema: str | None = None
) -> DataFrame:
    """Read the given months (by default all), aligning columns by name and deriving ``yyyymm`` from the path.

    Uses ``schema`` if given, otherwise the merged schema of the files read. Columns missing from a month are null.
    Raises ``FileNotFoundError`` if the table has no periods or a requested period is missing.
    """
    stored_periods = find_periods(spark, path)
    if months is not None:
        requested_periods = validate_periods(months)
        if missing_periods := sorted(
            set(requested_periods) - {month.period for month in stored_periods}
        ):
            raise FileNotFoundError(
                f"{', '.join(missing_periods)} is not stored at {path}"
            )
        stored_periods = [
            month for month in stored_periods if month.period in requested_periods
        ]
    if not stored_periods:
        raise FileNotFoundError(f"No period is stored at {path}")
    return _scan(spark, stored_periods, schema)


def read_period(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """Read one month, by default the latest, without opening files from other months."""
    return read_periods(spark, path, month or latest_period(spark, path))


def describe_periods(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored month with its layout, chronological rank, latest-month flag and row count."""
    stored_periods = find_periods(spark, path)
    layouts = {month.period: month.layout for month in stored_periods}
    periods_df = create_local_dataframe(
        spark,
        [
            (period, layouts[period], period_no, period_no == len(layouts))
            for period_no, period in enumerate(layouts, 1)
        ],
        f"{PERIOD} string, layout string, period_no int, is_latest boolean",
    )
    df = (
        _scan(spark, stored_periods, f"{PERIOD} string")
        if stored_periods
        else periods_df.select(PERIOD)
    )
    row_counts = df.groupBy(PERIOD).agg(F.count("*").alias("n_rows"))
    return periods_df.join(row_counts, PERIOD, "left").fillna(0, "n_rows")
