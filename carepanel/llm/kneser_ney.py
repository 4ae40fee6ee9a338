"""Two interpolated Kneser-Ney bigram models, one per class, that back off to counts shared by both.

    P(w | h, class) = max(count(h w) - D, 0) / count(h)                         + backoff(h) * P(w | class)
    P(w | class)    = max(contexts(pool) - D, 0) / total contexts * P(w | pool) + backoff    * P(w)
    P(w)            = max(shared contexts(w) - D, 0) / total shared contexts    + backoff    / vocabulary size

A word's ``contexts`` is its continuation count: the number of distinct words it follows. Each ``backoff`` weight is the
probability mass remaining at that level. Class-specific counts are kept only for n-grams associated with the toxic
class; all other mass backs off to the shared distribution. A toxic-associated word forms its own *pool*. Any other word
is pooled under its longest toxic-associated stem, so rare and unseen inflections of a toxic word are recognised.

Spark estimates the models as a table of *lifts*: probabilities divided by P(w), which cancels when the classes are
compared. All words outside the pools have the same lifts, so the table is exact without listing them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName, as_column
from carepanel.llm import expressions
from carepanel.llm.batches import map_batches, values
from carepanel.llm.documents import DOCUMENT, utf8_bytes
from carepanel.llm.expressions import (
    CLASSES,
    COUNT_COLUMNS,
    DOC_COUNT_COLUMNS,
    HISTORY_MULTIPLIER,
    STEM_COLUMNS,
    WORD_BITS,
    LiftTable,
)
from carepanel.operators.joins import Lookup, join_lookups
from carepanel.session import materialize, run_concurrently

DISCOUNT = 0.75
# Models up to this many entries (at most 40 bytes each) are sent to every task. Larger ones use an equivalent join.
MAX_IN_MEMORY_ENTRIES = 1_000_000

# An n-gram is toxic-associated if it is at least this many times as frequent in the toxic class and passes the G-test.
_MIN_TOXIC_ASSOCIATION = 8.0
# G-test critical values. Words and stems are tested on document counts at p < 1e-2 and on context counts at p < 1e-3.
# Bigrams are far more numerous, so they are tested on document counts at p < 1e-5.
_SIGNIFICANT_DOCUMENTS = 6.63
_SIGNIFICANT_CONTEXTS = 10.83
_SIGNIFICANT_BIGRAM = 19.51
_POOL_BROADCAST_BYTES = 4 << 20

_CONTEXT_COLUMNS = [f"{name}_contexts" for name in CLASSES]


@dataclass(frozen=True)
class ClassModels:
    """Fitted language models for the ordinary and toxic classes.

    ``entries`` holds the materialized lift table, and ``carried`` is its in-memory :class:`LiftTable`, or None if it is
    too large. ``neutral`` holds the default lifts for words with no entry. ``typical_ratios`` holds the expected
    log-likelihood ratio of a word drawn from each class.
    """

    entries: DataFrame
    neutral: tuple[float, ...]
    typical_ratios: tuple[float, ...]
    carried: LiftTable | None

    def log_ratios(self, docs: DataFrame) -> DataFrame:
        """Return each row as a ``document`` struct with its per-word toxic-to-ordinary log-likelihood ``ratio``."""
        texts = docs.select(F.struct("*").alias(DOCUMENT), utf8_bytes().alias("bytes"))
        if (table := self.carried) is None:
            return _compute_ratios_by_join(texts, self.entries, self.neutral)

        @F.arrow_udf("double")
        def log_ratio(text_batch: pa.Array) -> pa.Array:
            return pa.array(map(table.log_ratio, values(text_batch)), pa.float64())

        return texts.select(DOCUMENT, log_ratio("bytes").alias("ratio"))


def _compute_ratios_by_join(
    texts: DataFrame, entries: DataFrame, default_lifts: Sequence[float]
) -> DataFrame:
    """Score each text by joining it to the model entries it needs, at most six per word."""

    @F.arrow_udf("array<long>")
    def extract_lookup_keys(text_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(expressions.needed_keys, values(text_batch)), pa.list_(pa.int64())
        )

    @F.arrow_udf("double")
    def log_ratio(text_batch: pa.Array, entries_batch: pa.Array) -> pa.Array:
        tables = (
            LiftTable(text_entries.values, default_lifts)
            for text_entries in entries_batch
        )
        return pa.array(
            map(LiftTable.log_ratio, tables, values(text_batch)), pa.float64()
        )

    texts = texts.withColumn("text_hash", F.xxhash64("bytes"))
    matched = join_lookups(
        texts.select("text_hash", F.explode(extract_lookup_keys("bytes")).alias("key")),
        Lookup(entries, ["key"]),
    )
    entries_by_text = materialize(
        matched.groupBy("text_hash").agg(
            F.collect_set(F.struct("key", *CLASSES)).alias("own")
        )
    )
    joined = join_lookups(texts, Lookup(entries_by_text, ["text_hash"], "left"))
    return joined.select(
        DOCUMENT, log_ratio("bytes", F.coalesce("own", F.array())).alias("ratio")
    )


def fit_class_models(
    texts: DataFrame,
    class_sizes: Sequence[int],
    max_in_memory_entries: int = MAX_IN_MEMORY_ENTRIES,
) -> ClassModels:
    """Fit both models on all rows of ``label`` (0 or 1) and ``text``. ``class_sizes`` is the row count per label."""
    ngram_counts = map_batches(
        texts.select("label", utf8_bytes()),
        expressions.tally_expressions,
        expressions.NGRAM_COUNT_SCHEMA,
    )
    sums = [F.sum(name).alias(name) for name in (*COUNT_COLUMNS, *DOC_COUNT_COLUMNS)]
    ngram_counts = materialize(
        ngram_counts.groupBy("key").agg(
            *sums, *(F.max(name).alias(name) for name in STEM_COLUMNS)
        )
    )
    forms = materialize(_count_contexts(ngram_counts))

    words = forms.filter(F.col("contexts") > 0)
    totals = (
        F.greatest(F.sum(name), F.lit(1)) for name in ("contexts", *_CONTEXT_COLUMNS)
    )
    vocab_size, shared_contexts, *class_contexts = words.agg(
        F.count("*"), *totals
    ).first()
    shared_probability = (
        F.col("contexts") - DISCOUNT + DISCOUNT * vocab_size / (vocab_size + 1)
    ) / shared_contexts
    words = words.withColumn("shared", shared_probability)
    pools, bigrams = run_concurrently(
        texts.sparkSession,
        [
            lambda: materialize(_pool_words(words, forms, class_sizes, class_contexts)),
            lambda: materialize(_discount_bigrams(words, ngram_counts, class_sizes)),
        ],
    )

    unpooled_mass, *default_lifts = pools.agg(
        *(1 - _sum_probabilities(name) for name in ("shared", *CLASSES))
    ).first()
    lifts = [
        F.col(name) / F.col("shared") + backoff_weight
        for name, backoff_weight in zip(CLASSES, default_lifts)
    ]
    pooled_contributions = pools.agg(
        *(
            _sum_probabilities(F.col("shared") * lift * F.log(lifts[1] / lifts[0]))
            for lift in lifts
        )
    ).first()
    expected_ratios = np.array(pooled_contributions) + unpooled_mass * np.array(
        default_lifts
    ) * np.log(default_lifts[1] / default_lifts[0])

    histories = bigrams.groupBy(F.bitwise_not(F.col("history") + HISTORY_MULTIPLIER))
    entries = materialize(
        bigrams.select(
            "key", *((F.col(name) / F.col("shared")).alias(name) for name in CLASSES)
        )
        .union(histories.agg(*(1 - _sum_probabilities(name) for name in CLASSES)))
        .union(pools.select(F.bitwise_not("pool"), *lifts))
    )
    in_memory_table = None
    if entries.count() <= max_in_memory_entries:
        in_memory_table = LiftTable(
            entries.select(F.struct("*")).toArrow().column(0).combine_chunks(),
            default_lifts,
        )
    return ClassModels(
        entries, tuple(default_lifts), tuple(expected_ratios.tolist()), in_memory_table
    )


def _sum_probabilities(probabilities: ColumnOrName) -> Column:
    """Sum probabilities as decimals so the result is independent of task order. Return 0 for empty input."""
    return F.coalesce(
        F.sum(as_column(probabilities).cast("decimal(38, 30)")).cast("double"),
        F.lit(0.0),
    )


def _last_word() -> Column:
    return F.when(F.col("key") >= 0, F.col("key") % HISTORY_MULTIPLIER).otherwise(
        F.bitwise_not("key")
    )


def _count_contexts(ngram_counts: DataFrame) -> DataFrame:
    """Return each ``form`` with its counts and its per-class and overall context counts, which are zero for stems."""
    is_bigram = F.col("key") >= 0
    return ngram_counts.groupBy(_last_word().alias("form")).agg(
        *(
            F.max(F.when(~is_bigram, F.col(name))).alias(name)
            for name in (*COUNT_COLUMNS, *DOC_COUNT_COLUMNS, *STEM_COLUMNS)
        ),
        *(
            F.count_if(is_bigram & (F.col(count) > 0)).alias(name)
            for count, name in zip(COUNT_COLUMNS, _CONTEXT_COLUMNS)
        ),
        F.count_if(is_bigram).alias("contexts"),
    )


def _is_toxic_associated(
    ordinary_count: Column,
    toxic_count: Column,
    class_sizes: Sequence[int],
    critical_value: float,
) -> Column:
    """Test whether the counts, relative to ``class_sizes``, show a strong and significant toxic association."""
    class_priors = [(size + 1) / (sum(class_sizes) + 2) for size in class_sizes]
    counts = ordinary_count, toxic_count
    rates = [count / prior for count, prior in zip(counts, class_priors)]
    terms = (
        F.when(count > 0, count * F.log(rate / (ordinary_count + toxic_count)))
        for count, rate in zip(counts, rates)
    )
    return (rates[1] >= _MIN_TOXIC_ASSOCIATION * rates[0]) & (
        2 * sum(term.otherwise(0.0) for term in terms) >= critical_value
    )


def _discounted_probability(count: str, total: Column | int) -> Column:
    return F.when(F.col(count) > 0, (F.col(count) - DISCOUNT) / total).otherwise(0.0)


def _pool_words(
    words: DataFrame,
    forms: DataFrame,
    class_sizes: Sequence[int],
    class_contexts: Sequence[int],
) -> DataFrame:
    """Return each ``pool`` with the total ``shared`` probability of its words and its discounted probability per class.

    One long text can inflate a form's context count, and near-duplicates can inflate its document count, so both counts
    must pass the toxic association test.
    """

    def filter_by_pools(df: DataFrame, pools: DataFrame) -> DataFrame:
        pool_ids = materialize(pools.select("pool"))
        return join_lookups(
            df, Lookup(pool_ids, ["pool"], broadcast_bytes=_POOL_BROADCAST_BYTES)
        )

    context_sums = [F.sum(name).alias(name) for name in _CONTEXT_COLUMNS]
    candidates = words.select(
        "form",
        "shared",
        *_CONTEXT_COLUMNS,
        F.posexplode(F.array("form", *STEM_COLUMNS)).alias("place", "pool"),
    )
    associated_forms = forms.filter(
        _is_toxic_associated(
            *map(F.col, DOC_COUNT_COLUMNS), class_sizes, _SIGNIFICANT_DOCUMENTS
        )
    )
    candidates = materialize(
        filter_by_pools(candidates, associated_forms.withColumnRenamed("form", "pool"))
    )
    passes_context_test = _is_toxic_associated(
        *map(F.col, _CONTEXT_COLUMNS), class_contexts, _SIGNIFICANT_CONTEXTS
    )
    candidates = filter_by_pools(
        candidates,
        candidates.groupBy("pool").agg(*context_sums).filter(passes_context_test),
    )

    assignments = candidates.groupBy("form", "shared", *_CONTEXT_COLUMNS).agg(
        F.min_by("pool", "place").alias("pool")
    )
    pools = assignments.groupBy("pool").agg(
        _sum_probabilities("shared").alias("shared"), *context_sums
    )
    return pools.select(
        "pool",
        "shared",
        *map(_discounted_probability, _CONTEXT_COLUMNS, class_contexts),
    ).toDF("pool", "shared", *CLASSES)


def _discount_bigrams(
    words: DataFrame, ngram_counts: DataFrame, class_sizes: Sequence[int]
) -> DataFrame:
    """Compute the discounted probability per class of each toxic-associated bigram.

    Each row also includes the bigram's ``key``, its ``history`` and the ``shared`` probability of its last word.
    """
    toxic_bigrams = ngram_counts.filter(
        (F.col("key") >= 0)
        & _is_toxic_associated(
            *map(F.col, DOC_COUNT_COLUMNS), class_sizes, _SIGNIFICANT_BIGRAM
        )
    )
    word_id_columns = F.shiftright("key", WORD_BITS).alias(
        "history"
    ), _last_word().alias("form")
    joined = join_lookups(
        materialize(toxic_bigrams.select("key", *word_id_columns, *COUNT_COLUMNS)),
        Lookup(words.select("form", "shared"), ["form"]),
        Lookup(
            words.select("form", *COUNT_COLUMNS),
            {"history": "form"},
            suffix="_of_history",
        ),
    )
    probabilities = (
        _discounted_probability(count, F.col(f"{count}_of_history"))
        for count in COUNT_COLUMNS
    )
    return joined.select("key", "history", "shared", *probabilities).toDF(
        "key", "history", "shared", *CLASSES
    )
