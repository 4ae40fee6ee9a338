"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.session import create_local_dataframe

SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti", "vu", "ze", "dé", "ñu")

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "document",
        "id_hash",
        "text_hash",
        "bytes",
        "spans",
        "runs",
        "score",
        "label",
        "toxic",
        "size",
        "draw",
    ),
    *(
        "origin",
        "threshold",
        "copy",
        "rest",
        "fingerprint",
        "word",
        "term",
        "ids",
        "shard",
        "count",
        "_salt",
        "a.b",
    ),
)


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


# Null IDs and texts, blank and very long texts, one ID with two texts, and duplicate rows.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, None),
    (None, generate_text(9000, 90)),
    (9004, generate_text(9004, 60_000)),
    (9005, generate_text(9005, 90)),
    (9005, generate_text(9006, 90)),
    (9007, generate_text(9007, 90)),
    (9007, generate_text(9007, 90)),
    (-9008, "123 \U0001f600 \x00 ..."),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of at most three partitions, adding any missing ``CLASHING_COLUMNS`` as placeholders."""
    df = create_local_dataframe(spark, rows, ddl).coalesce(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def assert_columns_preserved(
    result_df: DataFrame, rows: Sequence[Sequence], source_df: DataFrame
) -> None:
    """Assert that column names and types match and that the collected ``rows`` keep their placeholder values."""
    assert result_df.dtypes == source_df.dtypes
    assert all(row[name] == "extra" for row in rows for name in CLASHING_COLUMNS)
