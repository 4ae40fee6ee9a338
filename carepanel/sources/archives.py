"""Validate and extract ZIP archives on the executors. Members are streamed, never fully loaded into memory.

A landed archive is stored inline in ``content`` or, if it is too large, streamed from its ``path``.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carepanel.columns import PERIOD
from carepanel.functions.months import PERIOD_PATTERN
from carepanel.session import create_local_dataframe, parse_schema
from carepanel.sources.filesystem import StoragePath
from carepanel.sources.raw_csv import BLOCK_BYTES, split_into_blocks

# Files up to this size are read by Spark, several per task. Larger files are streamed through PyArrow's file systems.
MAX_INLINE_BYTES = 64 << 20

_BLOCK_SCHEMA = """
    member string, block_no int, records_before bigint, head binary, content binary, n_bytes bigint, sha256 string,
    fault string
"""
_BATCH_BYTES = 8 << 20

# Exceptions that ``zipfile`` raises for truncated, corrupt or encrypted archives and unsupported compression methods.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A file could not be read from storage. Unlike archive corruption, this fails the task so Spark retries it."""


def read_landing_folder(
    spark: SparkSession, path: str, max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Recursively read all ZIP files in a folder, including empty ones, as a table of landed archives.

    The month is parsed from the file name, falling back to the nearest folder name with a month, or null if none.
    ``landed_at`` is the file's modification time. ``archive_id`` is a hash of the path and modification time, so a
    download that overwrites an earlier one counts as a new archive.
    """
    folder = StoragePath(spark, path)
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    inline_limit = min(
        max_inline_bytes, int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    )
    small_files = files.where(F.col("length").between(1, inline_limit))
    large_files = files.where(F.col("length") > inline_limit).withColumn(
        "content", F.lit(None).cast("binary")
    )
    # Spark's readers skip zero-byte files.
    empty_files = [
        file for file in folder.empty_files() if file[0].lower().endswith(".zip")
    ]
    empty_files = create_local_dataframe(
        spark, empty_files, "path string, at long"
    ).selectExpr("path", "timestamp_millis(at)", "0L", "X''")

    def extract_periods(text: Column) -> Column:
        return F.regexp_extract_all(
            text, F.lit(f"(?<![0-9]){PERIOD_PATTERN}(?![0-9])"), 0
        )

    file_name = F.substring_index("path", "/", -1)
    relative_path = F.substr("path", F.lit(len(folder.qualified_uri()) + 1))
    return (
        small_files.union(large_files)
        .union(empty_files)
        .select(
            F.xxhash64("path", "modificationTime").alias("archive_id"),
            file_name.alias("file_name"),
            F.coalesce(
                F.get(extract_periods(file_name), 0),
                F.try_element_at(extract_periods(relative_path), F.lit(-1)),
            ).alias(PERIOD),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
            "content",
            "path",
        )
    )


@contextmanager
def _wrap_storage_errors(path: str) -> Iterator[None]:
    try:
        yield
    except (OSError, ValueError) as error:
        raise StorageError(path) from error


class _StoredFile(io.RawIOBase):
    """A shared storage reader that raises :class:`StorageError` so I/O failures are not mistaken for corruption."""

    def __init__(self, path: str):
        with _wrap_storage_errors(path):
            fs, fs_path = FileSystem.from_uri(
                quote(path.replace("s3a://", "s3://", 1), safe="/:@")
            )
            self._path = path
            self._file = fs.open_input_file(fs_path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        with _wrap_storage_errors(self._path):
            return self._file.readinto(buffer)


def _open_archive(content: bytes | None, path: str | None) -> zipfile.ZipFile:
    stream_from_path = content is None and path is not None
    return zipfile.ZipFile(
        io.BufferedReader(_StoredFile(path), BLOCK_BYTES)
        if stream_from_path
        else io.BytesIO(content)
    )


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _get_open_error(content: bytes | None, path: str | None) -> str | None:
    try:
        _open_archive(content, path).close()
    except _ARCHIVE_ERRORS as error:
        return _format_error(error)
    return None


def archive_open_error() -> Column:
    """Return the error from reading an archive's central directory, or null if it is readable.

    Detects problems such as empty or truncated archives without decompressing any members.
    """

    @F.arrow_udf("string")
    def get_open_errors(contents: pa.Array, paths: pa.Array) -> pa.Array:
        errors = (
            _get_open_error(content.as_py(), path.as_py())
            for content, path in zip(contents, paths)
        )
        return pa.array(errors, pa.string())

    return get_open_errors("content", "path")


def _iter_member_blocks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, block_bytes: int
) -> Iterator[dict]:
    digest, total_bytes = hashlib.sha256(), 0
    with archive.open(entry) as member, archive.open(entry) as lookahead:
        for block_no, block in enumerate(
            split_into_blocks(member, lookahead, block_bytes)
        ):
            digest.update(block.content)
            total_bytes += len(block.content)
            member_stats = (
                {"n_bytes": total_bytes, "sha256": digest.hexdigest()}
                if block.is_last
                else {}
            )
            yield {"block_no": block_no, **block._asdict(), **member_stats}


def _iter_csv_blocks(
    content: bytes | None, path: str | None, block_bytes: int
) -> Iterator[dict]:
    try:
        with _open_archive(content, path) as archive:
            entries_by_base_name = {
                entry.filename.rpartition("/")[2]: entry for entry in archive.infolist()
            }
            csv_names = {
                entry: name
                for name, entry in entries_by_base_name.items()
                if name.lower().endswith(".csv")
            }
            for entry in archive.infolist():
                if entry in csv_names:
                    yield from (
                        {"member": csv_names[entry], **block}
                        for block in _iter_member_blocks(archive, entry, block_bytes)
                    )
                else:
                    with archive.open(entry) as member:
                        while member.read(BLOCK_BYTES):
                            pass
            if not csv_names:
                yield {"content": b""}
    except _ARCHIVE_ERRORS as error:
        yield {"content": b"", "fault": _format_error(error)}


def unpack_csv_members(
    archives: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Extract each archive's CSV members as one row per block, replacing the archive's ``content`` and ``path``.

    Members are identified by base name, and ``n_bytes`` and ``sha256`` are set on a member's last block. An archive
    without CSV members produces one row with a null ``member`` to record that it was processed. All members are
    verified during extraction. On failure, the archive's last row holds the error in ``fault``, and its earlier
    blocks must be discarded.
    """
    metadata_schema = archives.drop("content", "path").schema
    metadata_columns = metadata_schema.names
    block_schema = parse_schema(_BLOCK_SCHEMA)
    arrow_block_schema = to_arrow_schema(block_schema)

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], blocks: list[dict]
    ) -> pa.RecordBatch:
        columns = (
            batch.select(metadata_columns).take(row_indices).columns
            + pa.RecordBatch.from_pylist(blocks, arrow_block_schema).columns
        )
        return pa.record_batch(columns, metadata_columns + arrow_block_schema.names)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, blocks, buffered_bytes = [], [], 0
            for row_index, (content, path) in enumerate(
                zip(batch["content"], batch["path"])
            ):
                for block in _iter_csv_blocks(
                    content.as_py(), path.as_py(), block_bytes
                ):
                    row_indices.append(row_index)
                    blocks.append(block)
                    buffered_bytes += len(block["content"])
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_output_batch(batch, row_indices, blocks)
                        row_indices, blocks, buffered_bytes = [], [], 0
            if blocks:
                yield build_output_batch(batch, row_indices, blocks)

    return archives.mapInArrow(
        unpack_batches, StructType([*metadata_schema, *block_schema])
    )
