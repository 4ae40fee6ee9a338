"""Mix sources to target weights by hash-based sampling, using only Spark's built-in functions.

A source reaches its target through zero or more full passes plus one partial pass. Every document has a deterministic
sampling hash (``draw``), and the partial pass selects the documents whose hash is below the source's threshold. The
threshold comes from a histogram of word counts by hash prefix. Only the boundary bucket is refined, so documents are
never sorted. Hashes do not depend on the budget, so a mix with smaller targets is a subset of any mix with larger ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepanel.llm.documents import (
    DOC_ID,
    DOCUMENT,
    TEXT,
    pack_documents,
    unpack_documents,
)
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.operators.ranking import number_rows, running_totals
from carepanel.session import materialize

SOURCE = "source"

_DRAW_BITS, _BUCKET_BITS = 60, 12
_PLAN_BROADCAST_BYTES = 16 << 20
# Null-safe join key: the source wrapped in a struct.
_ORIGIN = "origin"


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The budget is ``share`` times the total word count, with at most ``max_passes`` passes per source.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned round-robin to
    sources in code point order, nulls last. Any shortfall from a capped source is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    share: float = 1.0
    max_passes: float = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_passes) < 0:
            raise ValueError(
                "A recipe needs at least one weight, and none of its numbers may be negative"
            )


def word_count(text_column: str = TEXT) -> Column:
    """Count tokens delimited by ASCII whitespace. Return 0 for null text."""
    return F.regexp_count(
        F.coalesce(text_column, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def describe_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, ``target`` and number of ``copies`` in the mix.

    Documents are never split, so a source misses its target by at most half the size of the document at its threshold.
    Rows with the same id and text share a sampling hash and count as one such document. Null is treated as a regular
    source, null and empty texts have size 0, and a source with no words gets no allocation. Other columns are ignored,
    empty input yields empty output, and results are deterministic.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    docs_with_plan = join_lookups(doc_sizes, _build_sampling_plan(doc_sizes, config))
    return docs_with_plan.select(
        DOC_ID, "size", "source_size", "target", _num_copies().alias("copies")
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row, with all its columns, by the number of copies that :func:`describe_mix` reports."""
    docs_with_plan = join_lookups(
        pack_documents(docs, *_sampling_columns(config)),
        _build_sampling_plan(_compute_document_sizes(docs, config), config),
    )
    return unpack_documents(
        docs_with_plan.select(
            DOCUMENT, F.explode(F.array_repeat(F.lit(0), _num_copies()))
        )
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(DOC_ID, TEXT, F.lit(config.seed)), 64 - _DRAW_BITS
    )
    return [
        F.struct(F.col(SOURCE).cast("string").alias(SOURCE)).alias(_ORIGIN),
        sample_hash.alias("draw"),
    ]


def _num_copies() -> Column:
    return (F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")).cast(
        "int"
    )


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    return materialize(
        docs.select(DOC_ID, *_sampling_columns(config), word_count().alias("size"))
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> Lookup:
    """Build a lookup of each source's size, target, number of full passes and partial-pass threshold."""
    sources = _with_source_weights(
        doc_sizes.groupBy(_ORIGIN).agg(F.sum("size").alias("source_size")),
        config.weights,
    )
    target_words = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    pass_columns = {
        "passes": F.call_function("div", target_words, size),
        "need": target_words % size,
    }
    targets = materialize(_allocate_budget(sources, config).withColumns(pass_columns))
    plan = targets.join(
        _find_sampling_thresholds(doc_sizes, targets), _ORIGIN, "left"
    ).fillna({"threshold": 0})
    return Lookup(materialize(plan), [_ORIGIN], broadcast_bytes=_PLAN_BROADCAST_BYTES)


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source_name = F.col(_ORIGIN)[SOURCE]
    if isinstance(weights, Mapping):
        weight = F.coalesce(
            *(
                F.when(source_name.eqNullSafe(source), float(w))
                for source, w in weights.items()
            ),
            F.lit(0.0)
        )
    else:
        sources = number_rows(
            sources.withColumn("is_unnamed", source_name.isNull()),
            [],
            ["is_unnamed", _ORIGIN],
        )
        weight = F.lit([float(w) for w in weights])[
            (F.col("row_no") - 1) % len(weights)
        ]
    return sources.select(_ORIGIN, "source_size", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget to sources in proportion to their weights, capping each at its limit (water-filling).

    Sources saturate in order of limit / weight. Each source gives a candidate water level by assuming that all earlier
    sources are saturated. No candidate exceeds the true level and one equals it, so the maximum is the solution.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    limit = F.when(weight > 0, size * float(config.max_passes)).otherwise(0.0)
    saturation_levels = sources.withColumn("full_at", F.try_divide(limit, weight))
    cumulative = running_totals(
        saturation_levels,
        [],
        ["full_at", _ORIGIN],
        {"sizes": size, "limits": limit, "weights": weight},
    )
    remaining_budget = config.share * F.col("sizes_total") - (F.col("limits") - limit)
    remaining_weight = F.col("weights_total") - (F.col("weights") - weight)
    level = (
        cumulative.agg(F.max(F.try_divide(remaining_budget, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    return sources.select(_ORIGIN, size, F.least(limit, level * weight).alias("target"))


def _find_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source with a partial pass, find the hash threshold whose sampled word count is closest to ``need``."""
    sample_hash, words_needed, bucket_words, preceding_words = map(
        F.col, ("draw", "need", "words", "before")
    )
    boundaries = targets.filter(words_needed > 0).select(
        _ORIGIN, F.lit(0).cast("long").alias("bucket"), words_needed
    )
    resolved_thresholds = []
    for shift_bits in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates = doc_sizes.filter(F.col("size") > 0).withColumn(
            "bucket", F.shiftright(sample_hash, shift_bits + _BUCKET_BITS)
        )
        histogram = (
            join_lookups(candidates, Lookup(boundaries, [_ORIGIN, "bucket"]))
            .groupBy(
                _ORIGIN,
                words_needed,
                F.shiftright(sample_hash, shift_bits).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min(sample_hash).alias("lowest"),
                F.max(sample_hash).alias("highest"),
            )
            .withColumn(
                "before",
                F.sum(bucket_words).over(Window.partitionBy(_ORIGIN).orderBy("bucket"))
                - bucket_words,
            )
        )
        include_bucket = (2 * (words_needed - preceding_words) >= bucket_words).cast(
            "long"
        )
        threshold = F.when(
            F.col("lowest") == F.col("highest"), F.col("lowest") + include_bucket
        )
        refined = histogram.filter(
            (preceding_words < words_needed)
            & (words_needed <= preceding_words + bucket_words)
        ).withColumn("threshold", threshold)
        refined = materialize(
            refined.select(
                _ORIGIN,
                "bucket",
                (words_needed - preceding_words).alias("need"),
                "threshold",
            )
        )
        resolved_thresholds.append(
            refined.filter(F.isnotnull("threshold")).select(_ORIGIN, "threshold")
        )
        boundaries = refined.filter(F.isnull("threshold")).drop("threshold")
        if not boundaries.count():
            break
    return reduce(DataFrame.union, resolved_thresholds)
