"""Write pages to WARC archives and read them back, on any file system that Spark supports.

Long records are split into segments, which may span files. The reader decodes unsegmented records map-side
and shuffles only segments: it groups them by origin id, sorts them by segment number and verifies their total
length before decoding the chunked transfer encoding.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby, repeat
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm import warc_format as wire
from carepanel.llm.batches import (
    Batches,
    to_record_batch,
    batch_by_weight,
    map_batches,
    iter_rows,
)
from carepanel.llm.documents import utf8_bytes
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.session import materialize

REVISIT_BYTES = 1000
SEGMENT_BYTES = 16 << 10
# With the default segment size, a file holds less than 1 GB before compression.
RECORDS_PER_FILE = 50_000

_CHUNK_BYTES = 4096
_BATCH_BYTES = 1 << 21
_ORIGINALS_BROADCAST_BYTES = 16 << 20
# The standard WARC profile for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Every record starts with this delimiter. It cannot overlap itself, so all input splits find the same boundaries.
_RECORD_DELIMITER = b"WARC/"
_PRINTABLE = bytes(range(0x21, 0x7F))

_LINE_SCHEMA = pa.schema([("value", pa.binary())])
_METADATA_FIELDS = dict.fromkeys(
    ("record_id", "record_type", "url", "date", "refers_to", "error"), pa.string()
)
_RECORD_SCHEMA = pa.schema(
    {**_METADATA_FIELDS, "page_id": pa.int64(), "payload": pa.binary()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "header": pa.binary(),
        "block": pa.binary(),
    }
)
_PARSED_SCHEMA = pa.schema([*_RECORD_SCHEMA, *_SEGMENT_SCHEMA])


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    revisit_bytes: int = REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write a record for each (``page_id``, ``url``, ``html``) row to gzipped archives in a new directory.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the largest id becomes a response and the rest
    become revisits. Null ids sort first, ties are broken by a hash of the URL, and duplicate rows produce duplicate
    records. Null ``html`` is treated as empty, and long payloads are segmented. Null ids and URLs are omitted from the
    header, and spaces, control and non-ASCII characters in URLs are percent-encoded. Other columns are ignored; empty
    input produces an empty archive. Spark's commit protocol keeps files from failed tasks out of the output.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        utf8_bytes("html").alias("payload"),
    )
    df = df.withColumn("digest", F.sha1("payload"))
    df = df.withColumn("name", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    originals = materialize(
        df.filter(F.length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "name"))["name"].alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    df = join_lookups(
        df,
        Lookup(
            originals, ["digest"], "left", broadcast_bytes=_ORIGINALS_BROADCAST_BYTES
        ),
    )

    def format_pages(batches: Batches) -> Batches:
        records = (
            record
            for page in iter_rows(batches)
            for record in _format_page(*page, date, segment_bytes)
        )
        for batch in batch_by_weight(records, len, _BATCH_BYTES):
            yield pa.record_batch([batch], schema=_LINE_SCHEMA)

    df = df.select(
        "page_id", F.col("url").cast("binary"), "payload", "digest", "name", "original"
    )
    # Spark's text format passes bytes through unchanged, and its line separator is the blank line that ends a record.
    lines = map_batches(df, format_pages, _LINE_SCHEMA).select(
        F.col("value").cast("string")
    )
    writer = lines.write.option("maxRecordsPerFile", records_per_file).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(output_dir, compression="gzip", lineSep=wire.BLANK_LINE.decode())


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per logical record from the ``*.gz`` and ``*.warc`` files under a directory, from any WARC writer.

    The columns are ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to`` (a record id), ``error``,
    ``page_id`` and the decoded ``payload``, which is null for a revisit. A record with missing or conflicting segments,
    invalid framing or a SHA-1 mismatch has an ``error`` and no payload; it never fails the job. Files are streamed and
    may be of any size. Spark splits uncompressed files, so those are shuffled once to restore fragment order.
    """
    compressed, uncompressed = (
        _read_fragments(spark, input_dir, pattern) for pattern in ("*.gz", "*.warc")
    )
    uncompressed = uncompressed.repartition("file").sortWithinPartitions(
        "file", "split", "place"
    )
    parsed = materialize(
        map_batches(
            compressed.union(uncompressed).select("file", "piece"),
            _parse_files,
            _PARSED_SCHEMA,
        )
    )

    segments = (
        parsed.filter(F.isnotnull("origin")).groupBy(*_SEGMENT_SCHEMA.names).count()
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("number", "header", "block", "count"))
    )
    reassembled = map_batches(
        segments.groupBy("origin").agg(sorted_segments).drop("origin"),
        _join_segments,
        _RECORD_SCHEMA,
    )
    return (
        parsed.filter(F.isnull("origin"))
        .select(*_RECORD_SCHEMA.names)
        .union(reassembled)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced record, and add that record's page id as ``original_page_id``.

    These columns are null if the referenced record is not in ``records``.
    """
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.filter(F.isnull("error")).join(
        referenced_ids, "record_id", "left_semi"
    )
    original = F.min(F.struct("page_id", *columns)).alias("original")
    originals = materialize(
        originals.groupBy(F.col("record_id").alias("refers_to")).agg(original)
    )

    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = join_lookups(
        records.filter(is_revisit), Lookup(originals, ["refers_to"], "left")
    )
    resolved_columns = {name: F.col("original")[name] for name in columns} | {
        "original_page_id": F.col("original.page_id")
    }
    return records.filter(~is_revisit).unionByName(
        revisits.withColumns(resolved_columns).drop("original"), True
    )


def _format_page(
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    digest: str,
    record_id: str,
    original_id: str | None,
    date: str,
    segment_bytes: int,
) -> Iterator[bytes]:
    is_revisit = original_id not in (None, record_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, _PRINTABLE),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            wire.record_uri(uuid.UUID(original_id, version=3)) if is_revisit else None
        ),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        wire.HTTP_HEAD
        if is_revisit
        else wire.build_http_response(payload, _CHUNK_BYTES)
    )
    return wire.format_records(
        uuid.UUID(record_id, version=3), fields, block, segment_bytes
    )


def _read_fragments(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    """Split files on ``_RECORD_DELIMITER``, tagging each fragment with its input ``split`` and position (``place``)."""
    fragments = spark.read.text(
        input_dir,
        lineSep=_RECORD_DELIMITER.decode(),
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    return fragments.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("piece"),
    )


def _parse_files(batches: Batches) -> Batches:
    """Parse (file, piece) rows, given in file order, into rows that hold either a decoded record or a segment."""

    def record_to_row(record: wire.Record) -> tuple:
        fields = wire.parse_header_fields(record.header)
        segment_number = wire.get_int_field(fields, "warc-segment-number")
        origin_id = fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
        if record.error or segment_number is None or origin_id is None:
            return *_decode_record(record, fields), *[None] * len(_SEGMENT_SCHEMA)
        return (
            *[None] * len(_RECORD_SCHEMA),
            origin_id,
            segment_number,
            record.header,
            record.block,
        )

    def restore_delimiters(rows: Iterator[tuple]) -> Iterator[bytes]:
        return (
            _RECORD_DELIMITER + fragment if index else fragment
            for index, (_, fragment) in enumerate(rows)
        )

    files = groupby(iter_rows(batches), lambda row: row[0])
    records = (
        record
        for _, rows in files
        for record in wire.parse_records(restore_delimiters(rows))
    )
    for batch in batch_by_weight(
        records, lambda record: len(record.header) + len(record.block), _BATCH_BYTES
    ):
        yield to_record_batch(
            [record_to_row(record) for record in batch], _PARSED_SCHEMA
        )


def _join_segments(batches: Batches) -> Batches:
    """Reassemble each origin's sorted segments into a record, emitted once per occurrence of its first segment."""

    def iter_records() -> Iterator[wire.Record]:
        for (segments,) in iter_rows(batches):
            record = wire.reassemble_segments(
                [
                    (segment["number"], segment["header"], segment["block"])
                    for segment in segments
                ]
            )
            yield from repeat(record, segments[0]["count"])

    for batch in batch_by_weight(
        iter_records(),
        lambda record: len(record.header) + len(record.block),
        _BATCH_BYTES,
    ):
        yield to_record_batch(
            [
                _decode_record(record, wire.parse_header_fields(record.header))
                for record in batch
            ],
            _RECORD_SCHEMA,
        )


def _decode_record(record: wire.Record, fields: dict[str, str]) -> tuple:
    payload, error = None, record.error
    if not error and fields.get("warc-type") != "revisit":
        try:
            is_http = (
                fields.get("content-type", "").lower().startswith("application/http")
            )
            payload = (
                wire.extract_http_payload(record.block) if is_http else record.block
            )
            _check_digest(payload, record.block, fields.get("warc-payload-digest", ""))
        except wire.MalformedRecordError as exc:
            payload, error = None, str(exc)
    metadata = map(
        fields.get,
        (
            "warc-record-id",
            "warc-type",
            "warc-target-uri",
            "warc-date",
            "warc-refers-to",
        ),
    )
    return *metadata, error, wire.get_int_field(fields, "page-id"), payload


def _check_digest(payload: bytes, block: bytes, declared_digest: str) -> None:
    """Verify the payload digest (SHA-1 only). Many crawlers hash the still-chunked body, so that is accepted too."""
    algorithm, _, value = declared_digest.upper().partition(":")
    if algorithm != "SHA1":
        return
    try:
        expected = (
            base64.b16decode(value) if len(value) == 40 else base64.b32decode(value)
        )
    except ValueError:
        raise wire.MalformedRecordError("unreadable payload digest") from None
    if all(
        hashlib.sha1(body).digest() != expected
        for body in (payload, block.partition(wire.BLANK_LINE)[2])
    ):
        raise wire.MalformedRecordError("payload does not match its digest")
