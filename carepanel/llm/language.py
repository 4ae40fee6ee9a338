"""Two-stage language identification: predict the family, then choose a language within it by one-vs-one voting.

Both stages use linear support vector machines over hashed byte n-grams. Each pairwise classifier is trained on only its
two languages, so it learns what distinguishes closely related languages rather than what they have in common.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.llm.batches import (
    Batches,
    to_record_batch,
    batch_by_weight,
    map_batches,
    iter_rows,
    values,
)
from carepanel.llm.documents import DOC_ID, TEXT, utf8_bytes, word_aligned_slices
from carepanel.llm.linear import SparseVector, fit_svm, logistic
from carepanel.operators.ranking import top_k_per_group

UNDETERMINED = "und"
SAMPLE_ROWS = 3000

# ISO 639-1 codes of related languages. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 14
# The extra feature is a constant 1 for the intercept.
_NUM_FEATURES = (1 << _FEATURE_BITS) + 1
# One odd multiplier for each n-gram length from 1 to 4.
_HASH_MULTIPLIERS = tuple(
    map(np.uint32, (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F))
)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Scales margins to log-odds, so an SVM margin of 1 maps to about 95% confidence.
_ODDS_PER_MARGIN = 3.0

_EXAMPLE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "draw": pa.float64(),
        "positions": pa.list_(pa.int16()),
        "amounts": pa.list_(pa.float32()),
    }
)


def ngram_features(text: bytes) -> SparseVector:
    """Extract hashed 1- to 4-byte n-gram features from the text's lower-cased words.

    Values are the square roots of relative frequencies, so they form a unit vector, excluding the intercept feature.
    """
    counts = np.zeros(_NUM_FEATURES, np.int64)
    for part in word_aligned_slices(text):
        words = (
            part.decode(errors="replace")
            .lower()
            .encode()
            .translate(_LETTERS_ONLY)
            .split()
        )
        ngrams = data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(
            np.uint32
        )
        hashes = []
        for length, multiplier in enumerate(_HASH_MULTIPLIERS, 1):
            hashes.append(ngrams * multiplier >> 32 - _FEATURE_BITS)
            ngrams = ngrams[:-1] << 8 | data[length:]
        counts += np.bincount(np.concatenate(hashes), minlength=_NUM_FEATURES)
    counts[-1] = max(counts.sum(), 1)
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / counts[-1], dtype=np.float32)


@dataclass(frozen=True)
class LanguageFamily:
    """One-vs-one classifiers for related languages: one weight column per pair, positive for its first language."""

    languages: tuple[str, ...]
    duels: np.ndarray

    def choose(
        self, indices: np.ndarray, feature_values: np.ndarray
    ) -> tuple[str, float]:
        """Return the language with the most pairwise votes and its minimum margin, which also breaks ties."""
        margins = {language: [np.inf] for language in self.languages}
        pairwise_margins = feature_values @ self.duels.take(indices, axis=0)
        for (first, second), margin in zip(
            combinations(self.languages, 2), pairwise_margins.tolist()
        ):
            margins[first].append(margin)
            margins[second].append(-margin)
        winner = max(
            margins,
            key=lambda language: (
                sum(m > 0 for m in margins[language]),
                min(margins[language]),
            ),
        )
        return winner, min(margins[winner])


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage language classifier with a column of one-vs-rest weights for each family."""

    families: tuple[LanguageFamily, ...]
    family_weights: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language and the product of both stages' confidence scores."""
        if not self.families:
            return UNDETERMINED, 0.0
        indices, feature_values = ngram_features(text)
        margins = feature_values @ self.family_weights.take(indices, axis=0)
        runner_up, best = sorted([-np.inf, *margins.tolist()])[-2:]
        language, margin = self.families[margins.argmax()].choose(
            indices, feature_values
        )
        return language, float(
            logistic(
                _ODDS_PER_MARGIN * np.array([(best - runner_up) / 2, margin])
            ).prod()
        )


def train_languages(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_rows`` distinct texts, with an equal quota per language.

    Sampling is by text hash, so training is deterministic. Rows with a null ``lang`` or no letters are skipped. If no
    rows remain, the model predicts ``und`` for every text.
    """
    examples = _sample_examples(docs, sample_rows)
    family_by_language = {
        language: (True, name)
        for name, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for language in sorted(examples):
        languages_by_family[family_by_language.get(language, (False, language))].append(
            language
        )

    def fit_classifiers(
        class_pairs: Sequence[tuple[Sequence[str], Sequence[str]]],
    ) -> np.ndarray:
        datasets = (
            [
                [row for language in group for row in examples[language]]
                for group in pair
            ]
            for pair in class_pairs
        )
        return (
            np.array(
                [fit_svm(*dataset, _NUM_FEATURES) for dataset in datasets], np.float32
            )
            .reshape(-1, _NUM_FEATURES)
            .T.copy()
        )

    return LanguageModel(
        tuple(
            LanguageFamily(
                tuple(members),
                fit_classifiers([([a], [b]) for a, b in combinations(members, 2)]),
            )
            for members in languages_by_family.values()
        ),
        fit_classifiers(
            [
                (members, sorted(examples.keys() - members))
                for members in languages_by_family.values()
            ]
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, the language of its full text as ``lang_pred``, and a ``score`` from 0 to 1.

    Predictions depend only on the text. Text that is null, empty or has no letters yields ``und`` with score 0. Long
    texts are processed in chunks, and ties are broken alphabetically. Null ids and duplicate ids or rows get no special
    handling. Other columns are ignored, and empty input yields empty output. No shuffle is required.
    """

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model.predict(text) for text in values(texts)]
        return pa.array(
            predictions, pa.struct([("language", pa.string()), ("score", pa.float64())])
        )

    scored_docs = docs.select(
        DOC_ID, _has_letter().alias("has_letter"), predict(utf8_bytes()).alias("guess")
    )
    return scored_docs.select(
        DOC_ID,
        F.when(F.col("has_letter"), F.col("guess.language"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("guess.score")).otherwise(0.0).alias("score"),
    )


def _has_letter() -> Column:
    return F.col(TEXT).rlike(r"\p{L}")


def _featurize(batches: Batches) -> Batches:
    rows = (
        (language, sample_hash, *ngram_features(text))
        for language, sample_hash, text in iter_rows(batches)
    )
    for batch in batch_by_weight(rows, lambda row: len(row[-1]), 1 << 18):
        yield to_record_batch(
            [
                (*key, indices.astype(np.int16), feature_values)
                for *key, indices, feature_values in batch
            ],
            _EXAMPLE_SCHEMA,
        )


def _sample_examples(
    docs: DataFrame, sample_rows: int
) -> dict[str, list[SparseVector]]:
    """Sample and featurize the lowest-hash texts per language, filtering out most other rows before the shuffle."""
    sample_hash = F.shiftrightunsigned(F.xxhash64(TEXT), 11) / float(1 << 53)
    labelled = docs.filter(F.isnotnull("lang") & _has_letter())
    labelled = labelled.select(
        F.col("lang").cast("string"),
        sample_hash.alias("draw"),
        utf8_bytes().alias("bytes"),
    )
    language_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(sample_rows + 1)
        .collect()
    )
    if len(language_counts) > sample_rows:
        raise ValueError(
            f"A sample of {sample_rows} rows cannot hold one of every language"
        )
    if not language_counts:
        return {}
    quota = sample_rows // len(language_counts)
    thresholds = F.create_map(
        *(
            F.lit(item)
            for language, count in language_counts
            for item in (language, (1.3 * quota + 20) / count)
        )
    )
    sampled = labelled.filter(F.col("draw") < thresholds[F.col("lang")]).distinct()
    sampled = top_k_per_group(sampled, ["lang"], ["draw"], quota).select(
        labelled.columns
    )

    table = map_batches(sampled, _featurize, _EXAMPLE_SCHEMA).toArrow()
    examples = defaultdict(list)
    for language, _, *vector in sorted(
        zip(*table.columns), key=lambda row: row[1].as_py()
    ):
        examples[language.as_py()].append(
            tuple(part.values.to_numpy() for part in vector)
        )
    return examples
