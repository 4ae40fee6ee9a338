import gzip
import uuid

import pytest
from hypothesis import given
from hypothesis import strategies as st

from carepanel.llm import queries
from carepanel.llm import warc_format as wire
from carepanel.llm.queries_sql import ARCHIVE_ROUND_TRIP_SQL
from carepanel.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_matches_sql, assert_rows, settings

DDL = "page_id long, url string, html string"

# All pages, URLs and corrupt records in this file are synthetic.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\r\n"


def make_record_segments(
    record_id: int, block: bytes, segment_bytes: int = 60, digest: str | None = None
) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Date": "2024-01-01T00:00:00Z",
        "WARC-Target-URI": f"http://example.org/{record_id}",
        "WARC-Payload-Digest": digest,
        "content-type": "application/http;\r\n msgtype=response",
    }
    return [
        record + wire.BLANK_LINE
        for record in wire.format_records(
            uuid.UUID(int=record_id), headers, block, segment_bytes
        )
    ]


@given(
    st.binary() | st.just(WARC_LIKE_PAYLOAD.encode()),
    st.integers(1, 30),
    st.integers(1, 80),
    st.integers(1, 50),
)
def test_payload_round_trips_for_any_chunk_segment_and_read_size(
    payload, chunk_bytes, segment_bytes, read_bytes
):
    archive = b"".join(
        make_record_segments(
            1, wire.build_http_response(payload, chunk_bytes), segment_bytes
        )
    )
    records = wire.parse_records(
        archive[offset : offset + read_bytes]
        for offset in range(0, len(archive), read_bytes)
    )
    reassembled = wire.reassemble_segments(
        [
            (segment_no, record.header, record.block)
            for segment_no, record in enumerate(records, 1)
        ]
    )
    assert wire.extract_http_payload(reassembled.block) == payload


def test_chunk_extensions_trailers_and_plain_bodies():
    http_header = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    assert (
        wire.extract_http_payload(
            http_header + b"A;key=1\r\n0123456789\r\n2\nab\n000\r\nExpires: 0\r\n\r\n"
        )
        == b"0123456789ab"
    )
    assert (
        wire.extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n" + http_header)
        == http_header
    )
    for body in (
        b"5\r\nabc\r\n0\r\n\r\n",
        b"3\r\nabc\r\n",
        b"xyz\r\n",
        b"f" * 40 + b"\r\n",
    ):
        with pytest.raises(wire.MalformedRecordError):
            wire.extract_http_payload(http_header + body)


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    payload = bytes(range(256))
    block = wire.build_http_response(payload, 50)
    valid, missing_middle, missing_last, wrong_length, conflicting = (
        make_record_segments(record_id, block) for record_id in range(5)
    )
    wrong_length[-1] = wrong_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    conflicting.append(make_record_segments(4, block.upper())[0])
    segments = [
        *valid,
        valid[2],
        *missing_middle[:2],
        *missing_middle[3:],
        *missing_last[:-1],
        *wrong_length,
        *conflicting,
    ][::-1]
    wrong_digest, bad_framing = *make_record_segments(
        5, block, 999, "sha1:" + "A" * 32
    ), *make_record_segments(6, block[:-9], 999)
    too_short, next_record, last_record = (
        make_record_segments(record_id, block, 999)[0] for record_id in (7, 8, 9)
    )
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*segments[::2], wrong_digest, bad_framing]))
    )
    (tmp_path / "b.warc").write_bytes(
        b"".join([*segments[1::2], too_short[:-30], next_record, last_record[:-2]])
    )

    actual_df = read_archives(spark, str(tmp_path)).selectExpr(
        "int(right(url, 1))", "error", "payload"
    )
    expected_errors = {
        1: "a segment is missing",
        2: "a segment is missing",
        3: "segments do not add up to their total length",
        4: "different segments have the same number",
        5: "payload does not match its digest",
        6: "broken chunked framing",
        7: "block is not as long as its Content-Length",
        9: "block is not as long as its Content-Length",
    }
    assert_rows(
        actual_df,
        [
            (0, None, payload),
            (8, None, payload),
            *((*error, None) for error in expected_errors.items()),
        ],
    )


def test_uncompressed_archive_is_streamed_across_splits(spark, tmp_path):
    payloads = [
        f"{generate_text(i, i)}{WARC_LIKE_PAYLOAD * (i % 3)}WWARC".encode()
        for i in range(60)
    ]
    blocks = (wire.build_http_response(payload, 70) for payload in payloads)
    records = (
        record
        for record_id, block in enumerate(blocks)
        for record in make_record_segments(record_id, block, 300)
    )
    (tmp_path / "large.warc").write_bytes(b"".join(records))
    with settings(
        spark,
        {
            "spark.sql.sources.binaryFile.maxLength": 499,
            "spark.sql.files.maxPartitionBytes": 499,
        },
    ):
        actual_df = read_archives(spark, str(tmp_path))
    assert_rows(
        actual_df.select("error", "payload"), [(None, payload) for payload in payloads]
    )


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts):
    long_html = generate_text(1, 40_000)
    min_revisit_html = "é" * 500
    small_html = "x" * 999
    responses = [
        *[(3, "http://example.org/long", long_html)] * 2,
        *(
            (page_id, "http://example.org/", html)
            for page_id, html in enumerate(
                [min_revisit_html, small_html, small_html, "", None], 10
            )
        ),
        (14, None, WARC_LIKE_PAYLOAD),
        (None, None, None),
    ]
    revisits = [
        (1, "http://example.org/a", long_html, 3),
        (None, None, long_html, 3),
        (-4, "http://example.org/b", min_revisit_html, 10),
    ]
    pages_df = make_documents_df(
        spark,
        [*responses, *(row[:3] for row in revisits), (20, "a b\r\nWARC-Type: é", "")],
        DDL,
    )
    write_archives(pages_df, str(tmp_path / "archives"), records_per_file=5)

    archives = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "archives").glob("*.gz")
    ]
    assert len(archives) > 5 and all(
        archive.startswith(b"WARC/1.1\r\n") and archive.endswith(b"\r\n\r\n")
        for archive in archives
    )
    records_df = resolve_revisits(read_archives(spark, str(tmp_path / "archives")))
    expected = [
        *(
            (page_id, url, (html or "").encode(), None, "response")
            for page_id, url, html in responses
        ),
        *(
            (page_id, url, html.encode(), original_id, "revisit")
            for page_id, url, html, original_id in revisits
        ),
        (20, "a%20b%0D%0AWARC-Type:%20%C3%A9", b"", None, "response"),
    ]
    assert_rows(
        records_df.select(
            "page_id", "url", "payload", "original_page_id", "record_type"
        ),
        expected,
    )


def test_empty_input(spark, tmp_path):
    write_archives(make_documents_df(spark, [], DDL), str(tmp_path / "archives"))
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path / "archives"))).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archive_round_trip(spark, sample_dir),
        ARCHIVE_ROUND_TRIP_SQL,
        sample_dir,
    )
