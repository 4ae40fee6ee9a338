"""Input schema for the corpus operators: ``doc_id`` and ``text`` columns, both of which allow nulls and duplicates.

Operators that score documents read only those two columns. Operators that return documents pack all input columns into
one struct during processing, so they cannot collide with intermediate columns.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"
DOCUMENT = "document"

# Non-null surrogate key for a document in narrow tables. Rows share it only if both id and text are equal.
ROW_KEY = ["id_hash", "text_hash"]

_WHITESPACE_RE = re.compile(rb"\s")


def row_key_columns() -> list[Column]:
    return [
        F.xxhash64(column).alias(name) for column, name in zip((DOC_ID, TEXT), ROW_KEY)
    ]


def pack_documents(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack each row into a ``document`` struct, alongside its row key and any extra columns."""
    return docs_df.select(
        F.struct("*").alias(DOCUMENT), *row_key_columns(), *extra_columns
    )


def unpack_documents(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(f"{DOCUMENT}.*")


def utf8_bytes(text_column: str = TEXT) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. A null id is in no fold."""
    return (F.crc32(F.col(DOC_ID).cast("string")) % num_folds).eqNullSafe(fold)


def word_aligned_slices(text: bytes, chunk_size: int = 1 << 18) -> Iterator[bytes]:
    """Split text at whitespace into chunks of about ``chunk_size`` bytes, to bound memory use on long texts."""
    start = 0
    while start < len(text):
        match = _WHITESPACE_RE.search(text, start + chunk_size)
        end = match.end() if match else len(text)
        yield text[start:end]
        start = end
