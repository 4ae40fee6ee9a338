"""Queries that run each corpus operator on its full table with production settings, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm import (
    bpe,
    language,
    mixing,
    neighbours,
    repeats,
    sharding,
    simhash,
    toxicity,
    warc,
)
from carepanel.llm.documents import DOC_ID, in_fold
from carepanel.session import materialize, create_scratch_folder
from carepanel.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 16
QUERY_ID_STEP = 20
PASSAGE_WORDS = 51

# Documents held out from training for model evaluation, as (fold, folds).
LANGUAGE_HOLD_OUT = (1, 3)
TOXICITY_HOLD_OUT = (2, 4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the remainder.

    A repeat of over 50 words can be shorter than 400 bytes. ``n_repeated_words`` counts the words in such repeats,
    whether or not they are long enough to be removed, and ``has_repeats`` flags documents with a repeat of either kind.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    return repeats.find_repeats(
        read_table(spark, data_dir, "documents"), words=PASSAGE_WORDS
    ).select(
        DOC_ID,
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths("word_spans").alias("n_repeated_words"),
        (F.size("spans") + F.size("word_spans") > 0).alias("has_repeats"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of the documents marked ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLD_OUT)
    predictions = language.identify_languages(
        docs, language.train_languages(docs.filter(~held_out))
    )
    return predictions.select(DOC_ID, held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth embedding, with recall measured against brute force."""
    vectors = read_table(spark, data_dir, "embeddings")
    result = neighbours.find_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors
    )
    return result.neighbours.withColumn("sampled_recall", F.lit(result.sampled_recall))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, keeping identical texts in the same shard."""
    manifest = sharding.shard_documents(
        read_table(spark, data_dir, "documents"), shards=SHARDS
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        DOC_ID, "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLD_OUT))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the quarter marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        DOC_ID, in_fold(*TOXICITY_HOLD_OUT).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 1, 2, 3 and at most three epochs."""
    mix = mixing.describe_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(DOC_ID, "size", "source_size", "target", sampled_words, "copies")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = bpe.read_vocabulary(VOCABULARY_FILE)
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        DOC_ID,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with revisit records for duplicate payloads, and read back each page's metadata."""
    archive_dir = (create_scratch_folder(spark, "warc") / "archives").uri
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialize(
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_stats)
        .drop("payload", "url", "date")
    )
    resolved = warc.resolve_revisits(records, list(payload_stats))
    return resolved.select(
        "page_id",
        *payload_stats,
        "record_type",
        F.col("original_page_id").alias("refers_to")
    )
