"""Tests for bronze ingestion. All archives built here, including the corrupt ones, are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from hashlib import sha256

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from carepanel.plans import bronze
from carepanel.session import create_local_dataframe
from carepanel.sources.archives import read_landing_folder
from carepanel.sources.stored import StoredTable
from carepanel.sources.tables import INPUT_SCHEMAS, SNAPSHOTS, read_table
from carepanel.streaming.registry import stream_archive_ingest
from tests.brute_force import (
    NULL_TOKENS,
    get_accepted_rows,
    get_effective_members,
    decode,
    parse_source_files,
)
from tests.odd_tables import make_zip
from tests.support import assert_rows, list_data_files, settings


def make_landed_archives_df(spark, *archives):
    rows = [
        (archive_id, name, "202401", datetime(2024, 2, day), content)
        for archive_id, name, day, content in archives
    ]
    return create_local_dataframe(spark, rows, INPUT_SCHEMAS["landed_archives"])


def make_corrupt_archive() -> bytes:
    """Build a ZIP that opens successfully and contains a valid CSV member followed by a corrupt member."""
    archive = bytearray(make_zip({"x.csv": b"new", "notes.txt": bytes(range(200))}))
    archive[archive.index(b"notes.txt") + 60] ^= 0xFF
    return bytes(archive)


def collect_stored_members(lake):
    return sorted(
        (row.file_name, row.member, row.archive_id)
        for row in bronze.stored_members(lake).collect()
    )


def expected_malformed_records(data_dir):
    return [
        (
            *member[:3],
            record_no,
            len(record),
            len(header),
            "rejected" if len(record) > len(header) else "padded",
        )
        for member, _, header, records in parse_source_files(data_dir)
        for record_no, record in enumerate(records, 1)
        if len(record) != len(header)
    ]


def expected_utf8_copies(data_dir):
    decoded = [
        (member, *decode(member.content)) for member in get_effective_members(data_dir)
    ]
    return [
        (
            *member[:3],
            encoding,
            len(text),
            sum(not c.isascii() for c in text),
            sha256(text.encode()).hexdigest(),
        )
        for member, encoding, text in decoded
    ]


@pytest.mark.parametrize("query", [bronze.archive_ingest, stream_archive_ingest])
def test_stores_latest_readable_version_of_each_archive(spark, data_dir, query):
    expected = [
        (*m[:4], len(m.content), sha256(m.content).hexdigest())
        for m in get_effective_members(data_dir)
    ]
    assert_rows(query(spark, data_dir), expected)


def test_load_counts(spark, data_dir):
    counts = defaultdict(Counter)
    for member, name, header, records in parse_source_files(data_dir):
        accepted = [record for record in records if len(record) <= len(header)]
        counts[member.yyyymm, SNAPSHOTS[name].file_stem].update(
            files=1,
            accepted=len(accepted),
            padded=sum(len(record) < len(header) for record in accepted),
            rejected=len(records) - len(accepted),
            nulls=sum(
                len(header) - sum(value not in NULL_TOKENS for value in record)
                for record in accepted
            ),
        )
    assert_rows(
        bronze.bronze_csv_load(spark, data_dir),
        [(*key, *count.values()) for key, count in counts.items()],
    )


def test_facility_scan(spark, data_dir):
    assert_rows(
        bronze.bronze_facility_scan(spark, data_dir),
        get_accepted_rows(data_dir, "facilities"),
    )


def test_malformed_records(spark, data_dir):
    assert_rows(
        bronze.bronze_rejected_records(spark, data_dir),
        expected_malformed_records(data_dir),
    )


def test_encodings(spark, data_dir):
    assert_rows(
        bronze.bronze_encoding_repair(spark, data_dir), expected_utf8_copies(data_dir)
    )


def test_ledger_records_outcome_of_every_archive(spark, odd_dir):
    ledger = bronze.archive_issue_ledger(spark, odd_dir).collect()
    member_counts = Counter(
        member.archive_id for member in get_effective_members(odd_dir)
    )
    expected = {
        5: "superseded",
        4: "superseded",
        8: "unreadable",
        9: "unreadable",
    } | dict.fromkeys(member_counts, "stored")
    assert {row.archive_id: row.outcome for row in ledger} == expected
    assert all(row.n_members == member_counts[row.archive_id] for row in ledger)


def test_multi_block_files_produce_same_bronze_tables(spark, odd_dir, lake):
    bronze.ingest_archives(
        read_table(spark, odd_dir, "landed_archives"), lake, block_bytes=150
    )
    content_by_member = defaultdict(bytes)
    blocks = lake.member_blocks.read().orderBy("block_no").collect()
    for block in blocks:
        content_by_member[block.yyyymm, block.file_name, block.member] += block.content
    assert len(blocks) > 3 * len(content_by_member)
    assert content_by_member == {
        member[:3]: member.content for member in get_effective_members(odd_dir)
    }

    assert_rows(bronze.store_utf8_copies(lake), expected_utf8_copies(odd_dir))
    assert_rows(bronze.quarantine_records(lake), expected_malformed_records(odd_dir))
    bronze.load_tables(lake)
    for name, snapshot in SNAPSHOTS.items():
        bronze_df = (
            lake.bronze_table(name)
            .read()
            .select("yyyymm", "file_name", *snapshot.columns)
        )
        assert_rows(bronze_df, get_accepted_rows(odd_dir, name))
    quarantined_df = lake.rejected_records.read()
    assert_rows(
        quarantined_df.drop("raw_text"),
        [
            row[:-1]
            for row in expected_malformed_records(odd_dir)
            if row[-1] == "rejected"
        ],
    )
    assert quarantined_df.filter("raw_text IS NULL").isEmpty()


def test_newer_version_replaces_only_matching_archive(spark, lake):
    initial_archives = [
        (1, "A", 1, make_zip({"x.csv": b"1", "gone.csv": b"1"})),
        (2, "B", 1, make_zip({"x.csv": b"2"})),
    ]
    bronze.ingest_archives(make_landed_archives_df(spark, *initial_archives), lake)
    bronze.ingest_archives(
        make_landed_archives_df(spark, (3, "A", 9, make_zip({"in/x.csv": b"3"}))), lake
    )
    assert collect_stored_members(lake) == [("A", "x.csv", 3), ("B", "x.csv", 2)]

    files_before = list_data_files(lake.member_blocks.location.uri)
    bronze.ingest_archives(
        make_landed_archives_df(
            spark, *initial_archives, (4, "A", 5, make_zip({"late.csv": b"4"}))
        ),
        lake,
    )
    assert list_data_files(lake.member_blocks.location.uri) == files_before

    bronze.ingest_archives(
        make_landed_archives_df(
            spark, (5, "B", 9, make_zip({"readme.txt": b"withdrawn"}))
        ),
        lake,
    )
    bronze.ingest_archives(make_landed_archives_df(spark, *initial_archives), lake)
    assert collect_stored_members(lake) == [("A", "x.csv", 3)]


def test_archive_with_any_corruption_is_quarantined_once(spark, lake):
    corrupt_archive = make_corrupt_archive()
    archives_df = make_landed_archives_df(
        spark,
        (1, "A", 1, make_zip({"x.csv": b"old"})),
        (2, "A", 2, corrupt_archive),
        (3, "B", 2, b""),
    )
    for _ in range(2):
        bronze.ingest_archives(archives_df, lake)
    assert collect_stored_members(lake) == [("A", "x.csv", 1)]
    assert_rows(
        lake.unreadable_archives.read().select("archive_id", "content"),
        [(2, corrupt_archive), (3, b"")],
    )


@pytest.mark.parametrize("step", ["rewrite_partitions", "replace_partitions"])
def test_rerun_completes_interrupted_overwrite(spark, lake, monkeypatch, step):
    initial_df = make_landed_archives_df(
        spark,
        (1, "A", 1, make_zip({"x.csv": b"1"})),
        (2, "B", 1, make_zip({"y.csv": b"2"})),
    )
    bronze.ingest_archives(initial_df, lake)
    correction_df = make_landed_archives_df(
        spark, (3, "A", 2, make_zip({"x.csv": b"3"}))
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match=step):
        patch.delattr(StoredTable, step)
        bronze.ingest_archives(correction_df, lake)
    bronze.ingest_archives(correction_df, lake)
    assert collect_stored_members(lake) == [("A", "x.csv", 3), ("B", "y.csv", 2)]


def test_ingests_single_month_and_reports_missing_files(spark, odd_dir, lake):
    bronze.ingest_archives(
        read_table(spark, odd_dir, "landed_archives"), lake, "202403"
    )
    assert bronze.missing_files(lake) == {"202403": ["occupations"]}
    assert not bronze.read_raw_table(lake, "facilities", "202403").isEmpty()
    with pytest.raises(FileNotFoundError, match="facilities for 202401"):
        bronze.read_raw_table(lake, "facilities", ["202401", "202403"])
    with pytest.raises(FileNotFoundError, match="occupations"):
        bronze.read_raw_table(lake, "occupations")
    with pytest.raises(ValueError, match="Unknown raw table"):
        bronze.read_raw_table(lake, "beds")


def test_skips_decompressing_already_ingested_and_superseded_archives(spark, lake):
    bronze.ingest_archives(
        make_landed_archives_df(spark, (1, "A", 5, make_zip({"x.csv": b"1"}))), lake
    )
    files_before = list_data_files(lake.root.uri)
    # Decompressing either archive would fail and send it to quarantine.
    bronze.ingest_archives(
        make_landed_archives_df(
            spark,
            (1, "A", 5, make_corrupt_archive()),
            (2, "A", 1, make_corrupt_archive()),
        ),
        lake,
    )
    assert list_data_files(lake.root.uri) == files_before


def test_parsed_records_are_written_once(spark, odd_dir, lake, tmp_path, monkeypatch):
    bronze.ingest_archives(read_table(spark, odd_dir, "landed_archives"), lake)
    monkeypatch.setattr(
        "carepanel.session.checkpoint_root", lambda _: str(tmp_path / "scratch")
    )
    counts = bronze.load_tables(lake).collect()
    assert not (tmp_path / "scratch").exists()
    assert lake.parsed_records.read().count() == sum(
        row.n_accepted + row.n_rejected for row in counts
    )


def test_every_archive_in_landing_folder_is_stored_or_quarantined(
    spark, lake, tmp_path
):
    large_archive = make_zip({"x.csv": random.Random(1).randbytes(5000)})
    downloads = {
        "BASE_202401_000002.ZIP": make_zip({"x.csv": b"1"}),
        "202402/a large volume.zip": large_archive,
        "202402/cut_off.zip": large_archive[:-100],
        "202402/empty.zip": b"",
        "undated.zip": make_zip({"x.csv": b"1"}),
        "BASE_202401.txt": b"",
    }
    landing_dir = tmp_path / "landing_199901"
    (landing_dir / "202402").mkdir(parents=True)
    for name, content in downloads.items():
        (landing_dir / name).write_bytes(content)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 1000}):
        bronze.ingest_archives(
            read_landing_folder(spark, str(landing_dir)), lake, ["202401", "202402"]
        )

    expected = [
        ("202401", "BASE_202401_000002.ZIP", 1),
        ("202402", "a large volume.zip", 5000),
    ]
    assert_rows(
        bronze.stored_members(lake).select("yyyymm", "file_name", "n_bytes"), expected
    )
    errors_by_file = dict(
        lake.unreadable_archives.read().select("file_name", "fault").collect()
    )
    assert errors_by_file.keys() == {"cut_off.zip", "empty.zip", "undated.zip"}
    assert (
        "month" in errors_by_file["undated.zip"]
        and "not a zip file" in errors_by_file["empty.zip"]
    )


def test_storage_error_fails_run_instead_of_quarantining_file(spark, lake, tmp_path):
    archives_df = make_landed_archives_df(spark, (1, "A", 1, None)).withColumn(
        "path", F.lit(f"file:{tmp_path}/unreachable.zip")
    )
    with pytest.raises(PythonException, match="StorageError"):
        bronze.ingest_archives(archives_df, lake)
