"""Parallel, record-level reader for the registry's CSV dialect that can split a single large file.

Spark's built-in CSV reader is unsuitable for these files. It cannot split a file with multiline quoted fields, it
does not distinguish too few fields from too many, and it maps columns by position, although their order varies by file.

Files are therefore stored as *blocks* of about 1 MB, aligned to record boundaries. Every block after the first also
includes the file's ``head`` (all bytes through the header record) and the number of preceding records, so each block
can be parsed independently with Column expressions.

Fields are delimited by ``;`` and records end in LF or CRLF. A double-quoted field may contain delimiters, line breaks
and doubled quotes; all other quotes and backslashes are literal characters. Empty lines are skipped.
"""

import codecs
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

UTF8_WITH_MARK = "utf-8-sig"
WINDOWS_1252 = "cp1252"
LATIN_1 = "latin-1"

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?>{_OPEN_QUOTE_PATTERN}"(?=;|\r?\n|\Z)|(?:[^;\r\n]++|\r(?!\n))*+)'
_JVM_FIELD_PATTERN = _FIELD_PATTERN.replace(r"\Z", r"\z")
_JVM_RECORD_PATTERN = rf"({_JVM_FIELD_PATTERN}(?:;{_JVM_FIELD_PATTERN})*+)(?:\r?\n|\z)"
# Matches a field and its delimiter. The capture group excludes enclosing quotes unless the field has embedded quotes.
_JVM_VALUE_PATTERN = rf'(?:"(?=[^"]*+";))?+((?<=")[^"]*+|{_JVM_FIELD_PATTERN})"?;'

# A quote that is still open at the end of the buffer may be closed in a later chunk.
_BUFFERED_FIELD_PATTERN = rf'(?>{_OPEN_QUOTE_PATTERN}(?:"\r)?\Z|{_FIELD_PATTERN})'
_RECORD_OR_REMAINDER_RE = re.compile(
    rf"({_BUFFERED_FIELD_PATTERN}(?:;{_BUFFERED_FIELD_PATTERN})*+\r?\n)|.+".encode(),
    re.DOTALL,
)
_UNCLOSED_QUOTE_RE = re.compile(
    rf'(?:{_BUFFERED_FIELD_PATTERN};)*+(?P<field>{_OPEN_QUOTE_PATTERN})(?P<tail>(?:"\r?)?)\Z'.encode()
)
_COMPLETE_RECORD_RE = re.compile(
    rf"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\r?\n".encode()
)

# The byte range where Windows-1252 differs from Latin-1. Undefined bytes fall back to Latin-1.
_CP1252_CHAR_MAP = {
    chr(b): bytes([b]).decode(WINDOWS_1252, "ignore") or chr(b)
    for b in range(0x80, 0xA0)
}
_CP1252_RANGE_PATTERN = r"[\x80-\x9F]"


class Block(NamedTuple):
    """A contiguous byte range of a file. Concatenating the blocks' ``content`` in order reconstructs the file."""

    records_before: int
    head: bytes
    content: bytes
    is_last: bool


def split_into_blocks(
    file: BinaryIO, lookahead: BinaryIO, block_bytes: int = BLOCK_BYTES
) -> Iterator[Block]:
    """Yield a file as one or more blocks. Memory use is bounded by a few blocks, or by the longest record if larger.

    ``lookahead`` is a second handle on the same file. When a quote stays open for a whole block, it scans ahead for
    the closing quote, so an unmatched quote does not load the rest of the file into memory.
    """
    head = b""
    record_count = 0
    buffer = file.read(max(block_bytes, len(codecs.BOM_UTF8)))
    offset, verified_quote_offset = 0, None
    while chunk := file.read(max(block_bytes, len(buffer) - 2 * block_bytes)):
        bom = (
            codecs.BOM_UTF8 if not head and buffer.startswith(codecs.BOM_UTF8) else b""
        )
        lines = _RECORD_OR_REMAINDER_RE.findall(buffer, len(bom))
        parsed_end = len(bom) + sum(map(len, lines))
        quote = _UNCLOSED_QUOTE_RE.match(buffer, parsed_end)
        if (
            quote
            and len(quote["field"]) > block_bytes
            and offset + quote.start("field") != verified_quote_offset
        ):
            lookahead.seek(offset + len(buffer))
            if _has_closing_quote_ahead(lookahead, quote["tail"], block_bytes):
                verified_quote_offset = offset + quote.start("field")
            else:
                lines += _COMPLETE_RECORD_RE.findall(
                    buffer,
                    parsed_end,
                    max(buffer.rfind(b"\n", quote.start("field")) + 1, parsed_end),
                )
        nonempty_indices = [
            i for i, line in enumerate(lines) if line not in (b"", b"\n", b"\r\n")
        ]
        if nonempty_indices:
            end = len(bom) + sum(map(len, lines))
            yield Block(record_count, head, buffer[:end], is_last=False)
            record_count += len(nonempty_indices) if head else len(nonempty_indices) - 1
            head = head or bom + b"".join(lines[: nonempty_indices[0] + 1])
            buffer, offset = buffer[end:], offset + end
        buffer += chunk
    yield Block(record_count, head, buffer, is_last=True)


def _has_closing_quote_ahead(
    lookahead: BinaryIO, tail: bytes, block_bytes: int
) -> bool:
    """Return whether an open quote is closed at the end of a field.

    ``tail`` holds any quote at the end of the buffer, which may be the first half of an escaped (doubled) quote.
    """
    while tail in (b"", b'"', b'"\r') and (chunk := lookahead.read(block_bytes)):
        text = b'"' + tail + chunk
        tail = text[re.match(_OPEN_QUOTE_PATTERN.encode(), text).end() :]
    return bool(re.match(rb'"(?:;|\r?\n|\Z)', tail))


def _has_utf8_bom() -> Column:
    file_start = F.when(F.length("head") > 0, F.col("head")).otherwise(F.col("content"))
    return F.startswith(file_start, F.lit(codecs.BOM_UTF8))


def _decode_content(content: Column, is_file_start: Column) -> Column:
    latin1_text = F.decode(content, "ISO-8859-1")
    cp1252_text = F.translate(
        latin1_text, "".join(_CP1252_CHAR_MAP), "".join(_CP1252_CHAR_MAP.values())
    )
    without_bom = F.when(
        is_file_start, F.substr(content, F.lit(len(codecs.BOM_UTF8) + 1))
    ).otherwise(content)
    return (
        F.when(_has_utf8_bom(), F.make_valid_utf8(without_bom.cast("string")))
        .when(latin1_text.rlike(_CP1252_RANGE_PATTERN), cp1252_text)
        .otherwise(latin1_text)
    )


def block_text() -> Column:
    """Decode a block as UTF-8 if its file starts with a BOM (which is stripped), otherwise as Windows-1252."""
    return _decode_content(F.col("content"), F.length("head") == 0)


def block_encoding() -> Column:
    """Detect a block's encoding. If any block is Windows-1252, the whole file is considered Windows-1252."""
    is_cp1252 = F.decode("content", "ISO-8859-1").rlike(_CP1252_RANGE_PATTERN)
    return (
        F.when(_has_utf8_bom(), UTF8_WITH_MARK)
        .when(is_cp1252, WINDOWS_1252)
        .otherwise(LATIN_1)
    )


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(_JVM_VALUE_PATTERN), 1
    )


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_records(
    blocks_df: DataFrame,
    passthrough_cols: Sequence[str],
    headers: Column,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse blocks into one row per record, containing ``passthrough_cols`` and:

    - ``record_no`` (1-based within the file) and ``raw_text``;
    - ``n_fields`` and ``n_header_fields``, which differ for a malformed record;
    - ``n_null_fields``, the number of header columns that are missing from the record or contain a null token;
    - ``values``, the fields for the columns named in the ``headers`` array, null where the file has no such column.
    """
    text = _decode_content(F.concat("head", "content"), F.lit(True))
    lines = F.array_remove(
        F.regexp_extract_all(text, F.lit(_JVM_RECORD_PATTERN), 1), ""
    )
    lines_df = blocks_df.select(
        *passthrough_cols,
        "records_before",
        headers.alias("wanted"),
        lines.alias("lines"),
    )
    with_header_df = lines_df.withColumn(
        "header", F.transform(_extract_raw_fields(F.get("lines", 0)), _unquote_field)
    )
    field_indices = F.transform(
        "wanted", lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    records_df = with_header_df.withColumns(
        {"places": field_indices, "n_header_fields": F.size("header")}
    ).select(
        *passthrough_cols,
        "records_before",
        "places",
        "n_header_fields",
        F.posexplode(F.slice("lines", 2, F.size("lines"))).alias("offset", "raw_text"),
    )

    def get_field_value(index: Column) -> Column:
        field = F.get("fields", index)
        return F.when(~field.isin(*null_tokens), _unquote_field(field))

    n_non_null = F.size(F.filter("fields", lambda field: ~field.isin(*null_tokens)))
    return records_df.withColumn(
        "fields", _extract_raw_fields(F.col("raw_text"))
    ).select(
        *passthrough_cols,
        (F.col("records_before") + F.col("offset") + 1).alias("record_no"),
        "raw_text",
        F.size("fields").alias("n_fields"),
        "n_header_fields",
        (F.col("n_header_fields") - n_non_null).alias("n_null_fields"),
        F.transform("places", get_field_value).alias("values"),
    )
