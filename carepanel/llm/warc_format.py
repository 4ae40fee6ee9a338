"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP/1.1 responses they contain."""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

# Terminates both the record header and the record itself.
BLANK_LINE = b"\r\n\r\n"

HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + BLANK_LINE
)

_VERSION_LINE_RE = re.compile(rb"WARC/\d\.\d+\r\n")
_CHUNKED_ENCODING_RE = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_RE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r\n[ \t]+")


class MalformedRecordError(ValueError):
    """Raised when a record violates the format; the message gives the reason."""


class Record(NamedTuple):
    """A record's raw header, content block and optional error message."""

    header: bytes
    block: bytes
    error: str | None = None


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name."""
    lines = _HEADER_FOLD_RE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Return a field as a signed 64-bit integer, or ``None`` if it is missing or invalid."""
    value = fields.get(name, "")
    return (
        int(value)
        if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )


def record_uri(record_id: uuid.UUID) -> str:
    return f"<urn:uuid:{record_id}>"


def format_records(
    record_id: uuid.UUID, fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or its segments if the block exceeds ``segment_bytes``, without the trailing blank line."""
    fields = {"WARC-Record-ID": record_uri(record_id), **fields}
    if len(block) <= segment_bytes:
        yield _format_record(fields, block)
        return
    yield _format_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation = {
            "WARC-Record-ID": record_uri(uuid.uuid5(record_id, str(number))),
            "WARC-Type": "continuation",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _format_record(continuation, block[start : start + segment_bytes])


def _format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode() + BLANK_LINE + block
    )


def parse_records(fragments: Iterable[bytes]) -> Iterator[Record]:
    """Parse one file's records from a stream of fragments of any size, buffering only one record at a time.

    Blocks are delimited by ``Content-Length``, so they may contain arbitrary bytes. Malformed input is reported as a
    record with an ``error``, and parsing resumes at the next version line.
    """
    fragments, buffer = iter(fragments), bytearray()

    def read_more() -> bool:
        fragment = next(fragments, None)
        buffer.extend(fragment or b"")
        return fragment is not None

    is_resyncing = False
    while True:
        while (header_end := buffer.find(BLANK_LINE)) < 0:
            if not read_more():
                if buffer.strip() and not is_resyncing:
                    yield Record(b"", b"", "truncated header")
                return
        header = bytes(buffer[:header_end])
        del buffer[: header_end + len(BLANK_LINE)]
        version = _VERSION_LINE_RE.search(header)
        if header[: version.start() if version else None].strip() and not is_resyncing:
            is_resyncing = True
            yield Record(b"", b"", "bytes outside any record")
        if not version:
            continue
        header = header[version.start() :]
        length = get_int_field(parse_header_fields(header), "content-length")
        if is_resyncing := length is None or length < 0:
            yield Record(header, b"", "no valid Content-Length")
            continue
        while len(buffer) < length + len(BLANK_LINE) and read_more():
            pass
        if is_resyncing := buffer[length : length + len(BLANK_LINE)] != BLANK_LINE:
            yield Record(header, b"", "block is not as long as its Content-Length")
        else:
            yield Record(header, bytes(buffer[:length]))
            del buffer[: length + len(BLANK_LINE)]


def reassemble_segments(segments: Sequence[tuple[int, bytes, bytes]]) -> Record:
    """Reassemble a record from one origin's distinct (number, header, block) segments, sorted by number."""
    numbers, headers, blocks = zip(*segments)
    total_length = get_int_field(
        parse_header_fields(headers[-1]), "warc-segment-total-length"
    )
    if len(set(numbers)) < len(numbers):
        return Record(headers[0], b"", "different segments have the same number")
    if numbers != tuple(range(1, len(numbers) + 1)) or total_length is None:
        return Record(headers[0], b"", "a segment is missing")
    if sum(map(len, blocks)) != total_length:
        return Record(headers[0], b"", "segments do not add up to their total length")
    return Record(headers[0], b"".join(blocks))


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            HTTP_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0",
            BLANK_LINE,
        ]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body without chunk framing, extensions or trailers, or raise :class:`MalformedRecordError`."""
    if not (header_end := _HEAD_END.search(message)):
        raise MalformedRecordError("HTTP header does not end")
    position = header_end.end()
    if not _CHUNKED_ENCODING_RE.search(message, 0, position):
        return message[position:]
    chunks = []
    while size_line := _CHUNK_SIZE_RE.match(message, position):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        end = min(size_line.end() + size, len(message))
        if not (line_end := _LINE_END.match(message, end)):
            break
        chunks.append(message[size_line.end() : end])
        position = line_end.end()
    raise MalformedRecordError("broken chunked framing")
