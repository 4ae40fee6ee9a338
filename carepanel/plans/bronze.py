"""The bronze layer: extract raw CSV members from landed ZIP archives and parse them into string-typed tables.

A monthly dump is split into *volumes*, identified by file name. A volume may be downloaded again or corrected weeks
later; only its latest readable *version* is kept.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.columns import PERIOD
from carepanel.functions.months import Months, validate_periods
from carepanel.operators.conform import conform_to_schema, require_columns
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.session import materialize, run_concurrently, estimate_compute_partitions
from carepanel.sources.archives import archive_open_error, unpack_csv_members
from carepanel.sources.lake import RAW_COLUMNS, Lake
from carepanel.sources.raw_csv import (
    BLOCK_BYTES,
    LATIN_1,
    block_encoding,
    block_text,
    parse_records,
)
from carepanel.sources.tables import INPUT_SCHEMAS, SNAPSHOTS, Snapshots, read_table

_VOLUME_KEY = (PERIOD, "file_name")
_MEMBER_KEY = (*_VOLUME_KEY, "member")
_VERSION_KEY = (*_VOLUME_KEY, "landed_at", "archive_id")
_RECORD_METADATA_COLUMNS = (*_MEMBER_KEY, "record_no", "n_fields", "n_header_fields")
_TABLE = "table_name"
_REJECTED = "rejected"

# Large enough to broadcast two million archive IDs, which avoids shuffling the archive contents in the join.
_ARCHIVE_IDS_BYTES = 16 << 20


def ingest_archives(
    archives: DataFrame,
    lake: Lake,
    months: Months = None,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Incrementally ingest landed archives into bronze, for all months or the given ones.

    Archives that are unreadable or have no month are quarantined. A newer version of a volume is unpacked into a new
    load before the superseded version is removed from its load. No other version is decompressed, so ingestion is
    idempotent and independent of arrival order, and a rerun completes an interrupted run.
    """
    landed = _filter_landed_archives(archives, months)
    validated = _validate_archives(landed)
    error_counts = dict(validated.groupBy(PERIOD).agg(F.count("fault")).collect())
    periods = validate_periods(error_counts.keys() - {None})

    lake.member_blocks.finish_rewrite()
    opened = validated.filter(F.isnull("fault")).join(
        lake.unreadable_archives.read_partitions(), "archive_id", "anti"
    )
    steps = [
        partial(_store_latest_versions, landed, opened, lake, periods, block_bytes)
    ]
    if any(error_counts.values()):
        steps.append(
            partial(_quarantine_archives, validated.filter(F.isnotnull("fault")), lake)
        )
    # Quarantine allows only one writer at a time, so extraction failures are written after the failures to open.
    superseded, *_ = run_concurrently(lake.spark, steps)
    if superseded is not None:
        corrupt = (
            superseded.filter(F.isnotnull("fault"))
            .select("archive_id", "fault")
            .distinct()
        )
        if not corrupt.isEmpty():
            _quarantine_archives(landed.join(corrupt, "archive_id"), lake)
        _remove_superseded_versions(superseded, lake)


def _filter_landed_archives(archives: DataFrame, months: Months) -> DataFrame:
    require_columns(archives, (*_VERSION_KEY, "content"), "landed_archives")
    landed = conform_to_schema(
        archives, INPUT_SCHEMAS["landed_archives"] + ", path string"
    )
    return (
        landed
        if months is None
        else landed.filter(
            F.isnull(PERIOD) | F.col(PERIOD).isin(validate_periods(months))
        )
    )


def _validate_archives(landed: DataFrame) -> DataFrame:
    """Add each archive's validation error as ``fault``. Only invalid archives keep their content, for quarantine."""
    error = F.when(
        F.isnull(PERIOD), "Neither its name nor its folder has a month"
    ).otherwise(archive_open_error())
    validated = landed.withColumn("fault", error)
    return materialize(
        validated.withColumn("content", F.when(F.isnotnull("fault"), F.col("content")))
    )


def _quarantine_archives(faulty: DataFrame, lake: Lake) -> None:
    lake.unreadable_archives.append(
        faulty.join(
            lake.unreadable_archives.read_partitions(), "archive_id", "left_anti"
        )
    )


def _store_latest_versions(
    landed: DataFrame,
    opened: DataFrame,
    lake: Lake,
    periods: list[str],
    block_bytes: int,
) -> DataFrame | None:
    """Unpack each volume's latest version unless already stored, falling back to the next latest if extraction fails.

    Returns the superseded or corrupt stored versions with their ``load`` and ``fault``, or ``None`` on an initial load.
    """
    while True:
        loads = [
            partition
            for partition in lake.member_blocks.partitions()
            if partition[0] in periods
        ]
        stored = (
            lake.member_blocks.read_partitions(loads)
            .groupBy(*_VERSION_KEY, "load")
            .agg(F.max("fault").alias("fault"))
        )
        versions = opened.select(*_VERSION_KEY).unionByName(
            stored, allowMissingColumns=True
        )
        versions = versions.join(
            stored.filter(F.isnotnull("fault")).select("archive_id"),
            "archive_id",
            "left_anti",
        )
        latest = versions.groupBy(*_VOLUME_KEY).agg(
            F.max(F.struct("landed_at", "archive_id", "load")).alias("issue")
        )
        current = materialize(latest.select("issue.archive_id", "issue.load"))

        new_ids = current.filter(F.isnull("load")).select("archive_id")
        pending = join_lookups(
            landed,
            Lookup(
                new_ids, ["archive_id"], "left_semi", broadcast_bytes=_ARCHIVE_IDS_BYTES
            ),
        )
        next_load = 1 + max((int(load) for _, load in loads), default=0)
        lake.member_blocks.put_partitions(
            unpack_csv_members(pending, block_bytes).withColumn(
                "load", F.lit(next_load)
            )
        )
        unpacked = lake.member_blocks.read_partitions(
            (period, str(next_load)) for period in periods
        )
        if not unpacked.filter(F.isnotnull("fault")).count():
            return (
                materialize(stored.join(current, ["archive_id", "load"], "left_anti"))
                if loads
                else None
            )


def _remove_superseded_versions(superseded: DataFrame, lake: Lake) -> None:
    loads = [
        (period, str(load))
        for period, load in superseded.select(PERIOD, "load").distinct().collect()
    ]
    if loads:
        remaining = lake.member_blocks.read_partitions(loads).join(
            superseded, ["archive_id", "load"], "left_anti"
        )
        lake.member_blocks.rewrite_partitions(remaining, loads)


def _ingested_months(lake: Lake, months: Months) -> list[str]:
    return validate_periods(
        (period for period, _ in lake.member_blocks.partitions())
        if months is None
        else months
    )


def _blocks(lake: Lake, months: Months = None) -> DataFrame:
    periods = _ingested_months(lake, months)
    loads = [
        partition
        for partition in lake.member_blocks.partitions()
        if partition[0] in periods
    ]
    return lake.member_blocks.read_partitions(loads).filter(F.isnotnull("member"))


def stored_members(lake: Lake) -> DataFrame:
    """Return one row per CSV member in bronze, with its archive, size and SHA-256 digest."""
    return (
        _blocks(lake)
        .filter(F.isnotnull("sha256"))
        .select(*_MEMBER_KEY, "archive_id", "n_bytes", "sha256")
    )


def audit_archives(archives: DataFrame, lake: Lake) -> DataFrame:
    """Classify each ingested archive as ``stored``, ``superseded`` or ``unreadable``, with member and byte counts."""
    stored = lake.member_blocks.read_partitions().groupBy("archive_id")
    stored = stored.agg(
        F.count("sha256").alias("n_members"), F.sum("n_bytes").alias("n_bytes")
    )
    errors = lake.unreadable_archives.read_partitions().select("archive_id", "fault")
    outcome = (
        F.when(F.isnotnull("n_members"), "stored")
        .when(F.isnull("fault"), "superseded")
        .otherwise("unreadable")
    )
    joined = (
        archives.select(*_VERSION_KEY)
        .join(stored, "archive_id", "left")
        .join(errors, "archive_id", "left")
    )
    return joined.select(
        "archive_id",
        *_VOLUME_KEY,
        outcome.alias("outcome"),
        "n_members",
        "n_bytes",
        "fault",
    ).fillna(0)


def _source_blocks(lake: Lake, names: Iterable[str], months: Months) -> DataFrame:
    """Return the blocks of members named ``<stem>YYYYMM.csv`` for one of these snapshots and their archive's month."""
    stem = F.left("member", F.length("member") - len("YYYYMM.csv"))
    has_period_suffix = F.lower(
        F.right("member", F.lit(len("YYYYMM.csv")))
    ) == F.concat(PERIOD, F.lit(".csv"))
    blocks = _blocks(lake, months).withColumn(_TABLE, stem)
    return blocks.filter(
        has_period_suffix
        & F.col(_TABLE).isin([SNAPSHOTS[name].file_stem for name in names])
    )


def _parse_records(blocks: DataFrame) -> DataFrame:
    """Parse source blocks into records, with ``values`` in the snapshot's declared column order."""
    headers = [
        F.when(F.col(_TABLE) == stem, F.lit([column.upper() for column in columns]))
        for stem, columns in SNAPSHOTS.values()
    ]
    # Parsing costs far more than a shuffle, so repartition first to spread a large file's blocks across all tasks.
    repartitioned = blocks.repartition(
        estimate_compute_partitions(blocks), *_MEMBER_KEY, "block_no"
    )
    return parse_records(repartitioned, (*_MEMBER_KEY, _TABLE), F.coalesce(*headers))


def _is_rejected() -> Column:
    return F.col("n_fields") > F.col("n_header_fields")


def _is_padded() -> Column:
    return F.col("n_fields") < F.col("n_header_fields")


def _to_snapshot_table(records: DataFrame, name: str) -> DataFrame:
    stem, columns = SNAPSHOTS[name]
    accepted = records.filter((F.col(_TABLE) == stem) & ~_is_rejected())
    return accepted.select(
        *_VOLUME_KEY,
        *(F.get("values", index).alias(column) for index, column in enumerate(columns)),
    )


def _to_unified_schema(records: DataFrame) -> DataFrame:
    """Project the records of all snapshots onto one schema, so that a single write can route each to its table."""

    def case_by_table(values_by_table: dict[str, str | int]) -> str:
        cases = " ".join(
            f"WHEN '{SNAPSHOTS[name].file_stem}' THEN {value!r}"
            for name, value in values_by_table.items()
        )
        return f"CASE {_TABLE} {cases} END"

    def extract_field(column: str) -> Column:
        indices = {
            name: spec.columns.index(column)
            for name, spec in SNAPSHOTS.items()
            if column in spec.columns
        }
        return F.expr(f"get(values, {case_by_table(indices)})")

    target_table = F.when(_is_rejected(), _REJECTED).otherwise(
        F.expr(case_by_table({name: name for name in SNAPSHOTS}))
    )
    fields = {column: extract_field(column) for column in RAW_COLUMNS}
    return records.withColumns(
        {
            "kept_in": target_table,
            "raw_text": F.when(_is_rejected(), F.col("raw_text")),
            **fields,
        }
    )


def _count_files(blocks: DataFrame) -> DataFrame:
    return (
        blocks.filter(F.col("block_no") == 0)
        .groupBy(PERIOD, _TABLE)
        .agg(F.count("*").alias("n_files"))
    )


def missing_files(
    lake: Lake, months: Months = None, names: Iterable[str] = SNAPSHOTS
) -> dict[str, list[str]]:
    """Map each incomplete month to the snapshots that have no file in any of its bronze volumes."""
    present = set(
        _count_files(_source_blocks(lake, names, months))
        .select(PERIOD, _TABLE)
        .collect()
    )
    missing = {
        period: [
            name for name in names if (period, SNAPSHOTS[name].file_stem) not in present
        ]
        for period in _ingested_months(lake, months)
    }
    return {
        period: missing_names
        for period, missing_names in missing.items()
        if missing_names
    }


def read_raw_table(lake: Lake, name: str, months: Months = None) -> DataFrame:
    """Parse one snapshot's accepted records directly from its CSV members, matching columns by header name.

    Raises ``FileNotFoundError`` if bronze has no file for the snapshot at all, or none for a requested month.
    """
    if name not in SNAPSHOTS:
        raise ValueError(f"Unknown raw table {name!r}: use {', '.join(SNAPSHOTS)}")
    missing_periods = list(missing_files(lake, months, [name]))
    if missing_periods == _ingested_months(lake, months) or (
        missing_periods and months is not None
    ):
        raise FileNotFoundError(
            f"Bronze has no file of {name} for {', '.join(missing_periods) or 'any month'}"
        )
    return _to_snapshot_table(
        _parse_records(_source_blocks(lake, [name], months)), name
    )


def load_tables(lake: Lake, months: Months = None) -> DataFrame:
    """Parse the CSV members into the seven bronze tables and the quarantine in one pass, overwriting those months.

    Returns file, record and null counts per month and source table.
    """
    periods = _ingested_months(lake, months)
    blocks = _source_blocks(lake, SNAPSHOTS, periods)
    partitions = list(product((*SNAPSHOTS, _REJECTED), periods))
    lake.parsed_records.replace_partitions(
        _to_unified_schema(_parse_records(blocks)), partitions, may_shuffle=False
    )
    records = lake.parsed_records.read_partitions(partitions)
    lake.rejected_records.replace_months(
        records.filter(F.col("kept_in") == _REJECTED), periods
    )

    counts = records.groupBy(PERIOD, _TABLE).agg(
        F.count_if(~_is_rejected()).alias("n_accepted"),
        F.count_if(_is_padded()).alias("n_padded"),
        F.count_if(_is_rejected()).alias("n_rejected"),
        F.sum(F.when(~_is_rejected(), F.col("n_null_fields"))).alias("n_null_fields"),
    )
    return _count_files(blocks).join(counts, [PERIOD, _TABLE], "left").fillna(0)


def loaded_snapshots(lake: Lake, months: Months) -> Snapshots:
    """Read the seven tables written by :func:`load_tables`, as input for the silver jobs."""
    return {name: lake.bronze_table(name).read_months(months) for name in SNAPSHOTS}


def quarantine_records(lake: Lake, months: Months = None) -> DataFrame:
    """Quarantine records with too many fields; return the source location of all with too many or too few."""
    periods = _ingested_months(lake, months)
    records = _parse_records(_source_blocks(lake, SNAPSHOTS, periods))
    malformed = materialize(
        records.filter(F.col("n_fields") != F.col("n_header_fields")).drop("values")
    )
    lake.rejected_records.replace_months(malformed.filter(_is_rejected()), periods)
    return malformed.select(
        *_RECORD_METADATA_COLUMNS,
        F.when(_is_rejected(), "rejected").otherwise("padded").alias("outcome"),
    )


def store_utf8_copies(lake: Lake, months: Months = None) -> DataFrame:
    """Write a UTF-8 copy of every member; return its source encoding and the copy's length and digest."""
    periods = _ingested_months(lake, months)
    decoded = {
        "is_last": F.isnotnull("sha256"),
        "encoding": block_encoding(),
        "text": block_text(),
    }
    lake.utf8_blocks.replace_months(
        _blocks(lake, periods).withColumns(decoded), periods
    )

    copies = lake.utf8_blocks.read_stored(periods)
    non_latin1_encoding = F.max(F.nullif("encoding", F.lit(LATIN_1)))
    member_stats = copies.groupBy(*_MEMBER_KEY).agg(
        F.coalesce(non_latin1_encoding, F.lit(LATIN_1)).alias("encoding"),
        F.sum(F.length("text")).alias("n_chars"),
        F.sum(F.length(F.regexp_replace("text", r"\p{ASCII}+", ""))).alias(
            "n_non_ascii"
        ),
    )
    return member_stats.join(_text_digests(copies), list(_MEMBER_KEY))


def _text_digests(copies: DataFrame) -> DataFrame:
    """Compute the SHA-256 digest of each member's UTF-8 text.

    Hashing is sequential, so each multi-block member streams through one task. Single-block members skip the shuffle.
    """

    def hash_sorted_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = hashlib.sha256()
        for batch in batches:
            digests = []
            for text, is_last in zip(batch["text"], batch["is_last"].to_pylist()):
                hasher.update(text.as_buffer())
                if is_last:
                    digests.append(hasher.hexdigest())
                    hasher = hashlib.sha256()
            members = batch.select(list(_MEMBER_KEY)).filter(batch["is_last"])
            yield members.append_column("utf8_sha256", pa.array(digests, pa.string()))

    is_single_block = F.col("is_last") & (F.col("block_no") == 0)
    single_block_digests = copies.filter(is_single_block).select(
        *_MEMBER_KEY, F.sha2("text", 256).alias("utf8_sha256")
    )
    sorted_blocks = (
        copies.filter(~is_single_block)
        .repartition(*_MEMBER_KEY)
        .sortWithinPartitions(*_MEMBER_KEY, "block_no")
    )
    return single_block_digests.union(
        sorted_blocks.mapInArrow(hash_sorted_blocks, single_block_digests.schema)
    )


def _ingested_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    ingest_archives(read_table(spark, data_dir, "landed_archives"), lake)
    return lake


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed archives and return the CSV members stored in bronze."""
    return stored_members(_ingested_lake(spark, data_dir))


def archive_issue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion outcome of every download, to identify volumes that must be fetched again."""
    return audit_archives(
        read_table(spark, data_dir, "landed_archives"), _ingested_lake(spark, data_dir)
    )


def bronze_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze tables and count accepted, padded and rejected records per source table and month."""
    return load_tables(_ingested_lake(spark, data_dir))


def bronze_facility_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw facility records of all landed months, handling schema drift between files."""
    return read_raw_table(_ingested_lake(spark, data_dir), "facilities")


def bronze_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every malformed record with its file and record number, for reporting to the publisher."""
    return quarantine_records(_ingested_lake(spark, data_dir))


def bronze_encoding_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode each raw CSV file to UTF-8 and return its source encoding and the copy's size and digest."""
    return store_utf8_copies(_ingested_lake(spark, data_dir))
