"""Pipeline that converts raw documents into token IDs for language model training.

Each stage consumes the previous stage's output. All stages except the last preserve the ``documents`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm import bpe, mixing, repeats, simhash, toxicity
from carepanel.llm.queries import VOCABULARY_FILE, training_labels
from carepanel.session import materialize
from carepanel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents that score 0.3 or higher."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking 3-word-shingle SimHashes within Hamming distance 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes.

    Documents left empty are dropped, and ``n_chars`` is updated if present.
    """
    cleaned_df = repeats.remove_repeats(docs, words=51)
    if "n_chars" not in docs.columns:
        return cleaned_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) so that per-source word counts follow repeating weights 1, 2, 3."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE and return its ``doc_id``, token ``ids`` and ``n_tokens``."""
    encoded_df = bpe.encode_documents(docs, bpe.read_vocabulary(VOCABULARY_FILE))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
