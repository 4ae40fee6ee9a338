"""Tests for raw CSV parsing. All input files, including the malformed ones, are synthetic."""

import codecs
import csv
import io
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carepanel.session import create_local_dataframe
from carepanel.sources.raw_csv import block_text, split_into_blocks, parse_records
from tests.brute_force import NULL_TOKENS, decode
from tests.support import assert_rows


def split_file(content: bytes, block_bytes: int):
    return list(
        split_into_blocks(io.BytesIO(content), io.BytesIO(content), block_bytes)
    )


def make_blocks_df(spark, files: list[bytes], block_bytes: int = 1 << 20):
    rows = [
        (file_no, *block)
        for file_no, content in enumerate(files)
        for block in split_file(content, block_bytes)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "file int, records_before bigint, head binary, content binary, is_last boolean",
    )


def parse_files(spark, files: list[bytes], block_bytes: int = 1 << 20):
    records = parse_records(
        make_blocks_df(spark, files, block_bytes), ["file"], F.lit(["A", "B", "C"])
    )
    return sorted(
        map(tuple, records.select("file", "record_no", "n_fields", "values").collect())
    )


def test_parses_ragged_rows_and_null_values(spark):
    content = 'A;B;C\n"01";"São";" x "\n2;short\n\n3;too;many;\n4;"";NA\n"N/A";c:\\;5" disk'.encode(
        "latin-1"
    )
    assert parse_files(spark, [content]) == [
        (0, 1, 3, ["01", "São", " x "]),
        (0, 2, 2, ["2", "short", None]),
        (0, 3, 4, ["3", "too", "many"]),
        (0, 4, 3, ["4", None, None]),
        (0, 5, 3, [None, "c:\\", '5" disk']),
    ]


def test_columns_are_resolved_by_header_name(spark):
    files = [
        codecs.BOM_UTF8 + '"C";X;A\r\né;x;a\r\n'.encode(),
        b"\n\nB\nb\n",
        b"A;B;C",
        b"",
    ]
    assert parse_files(spark, files) == [
        (0, 1, 3, ["a", None, "é"]),
        (1, 1, 1, [None, "b", None]),
    ]


def test_unclosed_quote_does_not_consume_next_record(spark):
    records = parse_files(spark, [b'A;B\n1;"open\n"2";"closed"\n'])
    assert records == [
        (0, 1, 2, ["1", '"open', None]),
        (0, 2, 2, ["2", "closed", None]),
    ]


def test_very_long_fields_and_records(spark):
    long_field = 'a"\n;' * 50_000
    text = 'A\n"' + long_field.replace('"', '""') + '"\n' + ";" * 50_000
    assert parse_files(spark, [text.encode()], 1000) == [
        (0, 1, 1, [long_field, None, None]),
        (0, 2, 50_001, [None] * 3),
    ]


@pytest.mark.parametrize("block_bytes", [1, 23, 1 << 20])
def test_csv_writer_output_round_trips(spark, block_bytes):
    rng, files, expected = random.Random(3), [], []
    for file_no in range(40):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer, delimiter=";", quoting=quoting, lineterminator=line_ending
        )
        writer.writerow("ABC")
        for record_no in range(1, 15):
            tokens = ['"', ";", "\n", "\r\n", "\\", " ", "é", "€", "NA", "a"]
            fields = [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 4))
            ]
            writer.writerow(fields)
            values = [
                None if field in NULL_TOKENS else field
                for field in [*fields, "", ""][:3]
            ]
            expected.append((file_no, record_no, len(fields), values))
        files.append(buffer.getvalue().encode(rng.choice(["cp1252", "utf-8-sig"])))
    assert parse_files(spark, files, block_bytes) == expected


def test_malformed_input_parses_identically_across_block_sizes(spark):
    rng = random.Random(4)
    files = [
        b"A;B;C\n" + bytes(rng.choices(b'""";;\n\n\rab', k=60)) for _ in range(400)
    ]
    expected = parse_files(spark, files)
    assert parse_files(spark, files, 1) == expected
    assert parse_files(spark, files, 16) == expected


def test_unclosed_quote_keeps_block_size_bounded_and_long_field_is_not_split(spark):
    lines = b'1;"";x\r\n' * 500
    malformed_files = [
        b'A;B;C\n"two\nlines";"stray;y\n' + lines + suffix
        for suffix in (b"", b'2;"quoted";z\n')
    ]
    assert all(
        len(block.content) <= 300
        for content in malformed_files
        for block in split_file(content, 100)
    )
    files = [*malformed_files, b'A;B;C\n1;"' + lines + b'";z\n2;y;z']
    records = parse_files(spark, files, 100)
    assert records == parse_files(spark, files)
    assert [
        sum(record[0] == file_no for record in records) for file_no in range(3)
    ] == [501, 502, 2]


@given(
    st.lists(st.sampled_from([b'"', b";", b"\n", b"\r", b"a", codecs.BOM_UTF8])).map(
        b"".join
    ),
    st.integers(1, 20),
)
def test_concatenated_blocks_equal_original_file(file, block_bytes):
    blocks = split_file(file, block_bytes)
    assert b"".join(block.content for block in blocks) == file
    assert [block.is_last for block in blocks] == [False] * (len(blocks) - 1) + [True]
    assert all(block.content.endswith(b"\n") for block in blocks[:-1])


def test_decoding_matches_python_on_arbitrary_bytes(spark):
    rng = random.Random(5)
    edge_case_bytes = b"a\x80\x81\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xef\xf0\xf4\xff"
    files = [
        rng.choice([b"", codecs.BOM_UTF8])
        + bytes(rng.choices(edge_case_bytes, k=rng.randrange(9)))
        for _ in range(2000)
    ]
    files += [bytes(range(256)), codecs.BOM_UTF8 * 2]
    expected = [(file_no, decode(content)[1]) for file_no, content in enumerate(files)]
    assert_rows(make_blocks_df(spark, files).select("file", block_text()), expected)
