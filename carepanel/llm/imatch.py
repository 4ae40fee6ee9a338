"""I-Match document fingerprints (Chowdhury et al., 2002; Kolcz et al., 2004), using only Spark's built-in functions.

The lexicon holds the terms that are neither common nor rare in the corpus. A signature is the hash of a text's sorted,
distinct lexicon terms, so it ignores word order, boilerplate and typos. A fingerprint is one signature for each of
several random subsets of the lexicon; an edit affects only the signatures whose subset contains a changed term.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName, as_column
from carepanel.llm.documents import DOC_ID, TEXT
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.session import materialize

# ln(documents / documents with the term): from one document in 10 to one in 10,000.
IDF_RANGE = (math.log(10), math.log(10_000))
# Fraction of the lexicon in each subset. Small subsets tolerate large edits, so similarity degrades gradually.
SUBSET_FRACTIONS = tuple(0.6**power for power in range(12))

_LEXICON_BROADCAST_BYTES = 16 << 20
_SEPARATOR = "-"


def build_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = IDF_RANGE
) -> DataFrame:
    """Return the hashes, as ``term``, of terms that occur in at least two documents and have an IDF in ``idf_range``.

    Terms are lower-cased runs of letters and digits. Identical texts count as one document, so duplicates cannot push
    their terms out of the range. Null text is treated as empty.
    """
    texts = docs.select(TEXT, F.xxhash64(_text_or_empty()).alias("text_hash"))
    text_counts = materialize(
        texts.groupBy("text_hash").agg(F.count("*").alias("copies"))
    )
    duplicates = materialize(text_counts.filter(F.col("copies") > 1))
    # Weight duplicates by 1 / copies. Unlike deduplicating, this shuffles no text if their hashes can be broadcast.
    texts = join_lookups(
        texts,
        Lookup(
            duplicates, ["text_hash"], "left", broadcast_bytes=_LEXICON_BROADCAST_BYTES
        ),
    )
    weighted_terms = texts.select(
        (1 / F.coalesce("copies", F.lit(1))).alias("vote"),
        F.explode(_extract_terms()).alias("word"),
    )
    doc_frequencies = weighted_terms.groupBy(F.xxhash64("word").alias("term")).agg(
        F.rint(F.sum("vote")).alias("count")
    )
    idf = F.round(F.log(text_counts.count() / F.col("count")), 9)
    is_in_range = idf.between(*(round(bound, 9) for bound in idf_range))
    return materialize(
        doc_frequencies.filter((F.col("count") > 1) & is_in_range).select("term")
    )


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = (DOC_ID,),
    fractions: Sequence[float] = SUBSET_FRACTIONS,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each full text: one hex signature per subset, separated by hyphens.

    A subset containing none of the text's terms yields an empty signature. A text with no lexicon terms uses its
    content hash as its only signature, so it matches only exact duplicates. Null text is treated as empty. Keys may
    be null, and rows with the same keys and text are deduplicated. Other columns are ignored, and empty input yields
    empty output. Terms are aggregated in their source partition, so input already partitioned by a key is not shuffled.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(
        *(as_column(key).alias(name) for key, name in zip(keys, key_aliases)), TEXT
    )
    texts = texts.withColumn("text_hash", F.xxhash64(_text_or_empty()))
    words = texts.select(
        *key_aliases,
        "text_hash",
        F.posexplode_outer(_extract_terms()).alias("place", "word"),
    )
    terms = words.select(
        *key_aliases, "text_hash", "place", F.xxhash64("word").alias("term")
    )

    term_codes = lexicon.select("term", F.hash("term").alias("code"))
    encoded = join_lookups(
        terms,
        Lookup(term_codes, ["term"], "left", broadcast_bytes=_LEXICON_BROADCAST_BYTES),
    )
    # Always keep each text's first row so texts with no lexicon terms are not dropped.
    encoded = encoded.filter(F.isnotnull("code") | (F.coalesce("place", F.lit(0)) == 0))
    codes_by_text = encoded.groupBy("text_hash", *key_aliases).agg(
        F.sort_array(F.collect_set("code")).alias("codes")
    )

    signatures = F.transform(
        F.array(
            *(
                _sample_by_hash(F.col("codes"), seed, fraction)
                for seed, fraction in enumerate(fractions)
            )
        ),
        lambda subset: F.when(
            F.size(subset) > 0, _to_hex(F.xxhash64(subset))
        ).otherwise(""),
    )
    fallback = F.concat(
        _to_hex(F.col("text_hash")), F.lit(_SEPARATOR * (len(fractions) - 1))
    )
    fingerprint = F.when(
        F.size("codes") > 0, F.array_join(signatures, _SEPARATOR)
    ).otherwise(fallback)
    return codes_by_text.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching signatures, ignoring positions empty in both; null if either input is null."""
    comparisons = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    matches = F.filter(comparisons, lambda is_match: is_match)
    compared = F.array_compact(comparisons)
    return F.try_divide(F.array_size(matches), F.array_size(compared))


def _text_or_empty() -> Column:
    return F.coalesce(TEXT, F.lit(""))


def _extract_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(_text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _sample_by_hash(codes: Column, seed: int, fraction: float) -> Column:
    """Keep the codes whose seeded 32-bit hash falls in the lowest ``fraction`` of the hash range."""
    if fraction >= 1:
        return codes
    return F.filter(
        codes,
        lambda code: F.hash(code.bitwiseXOR(seed)) < int(fraction * 2**32) - 2**31,
    )


def _to_hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")
