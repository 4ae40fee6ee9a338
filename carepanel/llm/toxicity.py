"""Toxicity scores from class-conditional Kneser-Ney language models (:mod:`carepanel.llm.kneser_ney`).

Spark counts the words, stems and bigrams of the labelled texts after removing near-duplicates. A term keeps
per-class counts only if enough documents associate it with the toxic class. Rare and benign terms are smoothed
through the shared counts, so neither sampling noise nor added boilerplate outweighs the few informative words.
One text in five is held out to calibrate the length-normalised log-likelihood ratio into a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.llm.batches import values
from carepanel.llm.documents import (
    DOC_ID,
    DOCUMENT,
    ROW_KEY,
    TEXT,
    row_key_columns,
    unpack_documents,
    utf8_bytes,
    word_aligned_slices,
)
from carepanel.llm.kneser_ney import (
    MAX_IN_MEMORY_ENTRIES,
    ClassModels,
    fit_class_models,
)
from carepanel.llm.linear import fit_logistic_curve
from carepanel.llm.suffix_sort import PrefixHashes
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.session import materialize

THRESHOLD = 0.3

_SHINGLE_BYTES = 32
# A MinHash sketch holds a text's smallest shingle hashes. The first few are blocking keys for finding candidate pairs.
_SKETCH_HASHES, _SEARCHED_HASHES = 32, 8
_CALIBRATION_FOLDS = 5
# The prior log-odds are -4 at the typical non-toxic ratio and 6 at the typical toxic ratio.
_PRIOR_CURVE = (-4.0, 10.0)
_PRIOR_SPREAD = (2.0, 20.0)
_LABEL_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """The two class language models and the logistic calibration curve for their log-likelihood ratio."""

    models: ClassModels
    intercept: float
    slope: float

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each row as a ``document`` struct, with the probability that its text is toxic as ``score``."""
        score = 1 / (
            1 + F.exp(-(self.intercept + self.slope * _scaled_ratio(self.models)))
        )
        return self.models.log_ratios(docs).select(DOCUMENT, score.alias("score"))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, carried_entries: int = MAX_IN_MEMORY_ENTRIES
) -> ToxicityModel:
    """Train on every document that has a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null ids and labels are ignored, and an id with several labels is toxic if at least half are. Without toxic
    examples no term is associated with toxicity, and every text gets the same low score. The model may be of any size:
    ``carried_entries`` only chooses between in-memory and join-based scoring, and never changes a score.
    """
    labelled, class_counts = _label_texts(docs, labels)
    models = fit_class_models(
        labelled.filter(~F.col("is_set_aside")), class_counts, carried_entries
    )

    holdout = models.log_ratios(labelled.filter("is_set_aside").select("label", TEXT))
    ratio = F.round(
        F.least(F.greatest(_scaled_ratio(models), F.lit(-10.0)), F.lit(10.0)), 2
    ).alias("ratio")
    histogram = (
        holdout.select(ratio, f"{DOCUMENT}.label").groupBy("ratio", "label").count()
    )
    ratios, outcomes, weights = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    return ToxicityModel(
        models,
        *fit_logistic_curve(ratios, outcomes, weights, _PRIOR_CURVE, _PRIOR_SPREAD),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text. Null and empty texts score as low as a text with no toxicity-associated terms,
    and long texts are read in chunks. Null ids and duplicate ids or rows are scored like any other, other columns are
    ignored, and empty input produces empty output. No shuffle is needed if tasks can hold the model in memory.
    """
    scored = model.scores(docs.select(DOC_ID, TEXT)).select(
        f"{DOCUMENT}.{DOC_ID}", "score"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts to be toxic, preserving all columns."""
    return unpack_documents(model.scores(docs).filter(F.col("score") < threshold))


def _scaled_ratio(models: ClassModels) -> Column:
    """Rescale the per-word log-likelihood ratio so that typical non-toxic text is 0 and typical toxic text is 1."""
    non_toxic_ratio, toxic_ratio = models.typical_ratios
    return (F.col("ratio") - non_toxic_ratio) / max(toxic_ratio - non_toxic_ratio, 0.01)


def _minhash_sketch(text: bytes) -> np.ndarray:
    """Return the smallest distinct shingle hashes of the whole text, in ascending order."""
    min_hashes = np.empty(0, np.int64)
    for chunk in word_aligned_slices(text or b" "):
        hashes = (
            PrefixHashes(np.frombuffer(chunk, np.uint8))
            .sliding(min(_SHINGLE_BYTES, len(chunk)))
            .view(np.int64)
        )
        sorted_hashes = np.sort(np.concatenate([min_hashes, hashes]))
        min_hashes = sorted_hashes[
            np.flatnonzero(np.append(True, sorted_hashes[1:] != sorted_hashes[:-1]))[
                :_SKETCH_HASHES
            ]
        ]
    return min_hashes


def _are_sketches_similar(left: str, right: str) -> Column:
    """Return whether the Jaccard similarity estimated from two MinHash sketch columns exceeds 0.5."""
    union_sketch = F.slice(F.sort_array(F.array_union(left, right)), 1, _SKETCH_HASHES)
    return 2 * F.size(
        F.array_intersect(union_sketch, F.array_intersect(left, right))
    ) > F.size(union_sketch)


def _find_near_duplicates(labelled_sketches: DataFrame) -> DataFrame:
    """Return the row keys of texts that are near-duplicates of a text with the same label and a smaller row key.

    Each text is compared only with the first text for each of its blocking keys, so the cost is linear in cluster size.
    """
    hashes = F.explode(F.slice("sketch", 1, _SEARCHED_HASHES))
    postings = labelled_sketches.select(
        F.struct(*ROW_KEY).alias("key"), "label", hashes.alias("hash")
    )
    key_ranges = postings.groupBy("label", "hash").agg(
        F.min("key").alias("first"), F.max("key").alias("last")
    )
    shared_hashes = materialize(
        key_ranges.filter(F.col("first") != F.col("last")).drop("last")
    )
    pairs = join_lookups(postings, Lookup(shared_hashes, ["label", "hash"])).filter(
        F.col("key") != F.col("first")
    )
    first_key = {f"first_{name}": name for name in ROW_KEY}
    pairs = materialize(
        pairs.select("key.*", "first.*").toDF(*ROW_KEY, *first_key).distinct()
    )
    sketches = labelled_sketches.select(*ROW_KEY, "sketch")
    sketch_pairs = join_lookups(
        pairs,
        Lookup(sketches, ROW_KEY),
        Lookup(sketches, first_key, suffix="_of_first"),
    )
    return sketch_pairs.filter(
        _are_sketches_similar("sketch", "sketch_of_first")
    ).select(*ROW_KEY)


def _label_texts(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return texts without near-duplicates, with ``label`` and holdout flag ``is_set_aside``, and training class counts."""

    @F.arrow_udf("array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.array(map(_minhash_sketch, values(texts)), pa.list_(pa.int64()))

    is_toxic = F.avg(F.col("toxic").cast("boolean").cast("int")) >= 0.5
    doc_labels = (
        labels.groupBy(DOC_ID).agg(is_toxic.cast("int").alias("label")).dropna()
    )
    labelled_sketches = docs.select(
        DOC_ID, *row_key_columns(), compute_sketches(utf8_bytes()).alias("sketch")
    ).join(doc_labels, DOC_ID)
    labelled_sketches = materialize(
        labelled_sketches.drop(DOC_ID).dropDuplicates(ROW_KEY)
    )
    deduplicated = labelled_sketches.join(
        _find_near_duplicates(labelled_sketches), ROW_KEY, "left_anti"
    )
    is_holdout = F.pmod("text_hash", F.lit(_CALIBRATION_FOLDS)) == 0
    labelled_keys = materialize(
        deduplicated.select(*ROW_KEY, "label", is_holdout.alias("is_set_aside"))
    )
    class_counts = dict(
        labelled_keys.filter(~F.col("is_set_aside")).groupBy("label").count().collect()
    )
    lookup = Lookup(labelled_keys, ROW_KEY, broadcast_bytes=_LABEL_BROADCAST_BYTES)
    return join_lookups(docs.select(*row_key_columns(), TEXT), lookup), [
        class_counts.get(label, 0) for label in (0, 1)
    ]
