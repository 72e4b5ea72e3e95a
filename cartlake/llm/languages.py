"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The classifier for two
closely related languages is trained on only those two, so it focuses on the features that distinguish them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)

from cartlake.llm.arrays import GOLDEN_GAMMA
from cartlake.llm.corpus import (
    rows_to_columns,
    deduplicate_by_id,
    create_literal_df,
    map_slices,
    anti_join_ids,
)

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes by family. Unlisted labels are grouped into one additional family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "austronesian": ("id", "ms", "tl"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
_OTHER_FAMILY = "other"

EXAMPLES_PER_CLASS = 2_000
MIN_SCORE = 0.5

# Each binary classifier has 256 KB of weights, so this caps the model at 128 MB.
MAX_CLASSIFIERS = 512
_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 4
_BLOCK_BYTES = 1 << 18
_SVM_COST = 10.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Gives a classifier a confidence of 0.98 on the margin and 0.5 on the decision boundary.
_SIGMOID_SLOPE = 4.0

SparseFeatures = tuple[np.ndarray, np.ndarray]


def _count_ngrams(data: np.ndarray) -> np.ndarray:
    """Count the n-grams that start in the first block of `data`, by hash bucket."""
    ngram_hashes = np.ones(len(data) + 1, np.uint64)
    buckets = []
    for offset in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes[:-1] + data[offset:]) * GOLDEN_GAMMA
        buckets.append(ngram_hashes[:_BLOCK_BYTES] >> (64 - _FEATURE_BITS))
    return np.bincount(
        np.concatenate(buckets).view(np.int64), minlength=1 << _FEATURE_BITS
    )


def features(text: str) -> SparseFeatures:
    """Return the L2-normalized square roots of the hashed byte n-gram counts, as sparse indices and values."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    blocks = (
        data[start : start + _BLOCK_BYTES + _MAX_NGRAM_LENGTH]
        for start in range(0, len(data), _BLOCK_BYTES)
    )
    counts = reduce(np.add, map(_count_ngrams, blocks))
    indices = np.flatnonzero(counts > 0)
    return indices.astype(np.int32), np.sqrt(
        counts[indices] / counts[indices].sum(), dtype=np.float32
    )


def fit_linear_svm(
    examples: Sequence[SparseFeatures], labels: Sequence[int]
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss, using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * _SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = (
                labels[i] * float(weights[indices] @ values) - 1 + ridge * duals[i]
            )
            step = max(-duals[i], -gradient / (1 + ridge))
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
                largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per pair of `classes`, in `combinations` order. A positive margin favours the first class."""

    classes: Sequence[str]
    machines: Sequence[np.ndarray]

    def decide(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the top-voted class and its confidence. Break ties by highest minimum margin, then class order."""
        margins = {name: [math.inf] for name in self.classes}
        for (first, second), weights in zip(
            combinations(self.classes, 2), self.machines
        ):
            margin = float(weights[indices] @ values)
            margins[first].append(margin)
            margins[second].append(-margin)
        best_class = max(
            self.classes,
            key=lambda name: (
                sum(margin > 0 for margin in margins[name]),
                min(margins[name]),
            ),
        )
        return (
            best_class,
            (1 + math.tanh(_SIGMOID_SLOPE * min(margins[best_class]) / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str, float, str | None]:
        """Return the predicted language, a confidence from 0 to 1, and the language family."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED_LANGUAGE, 0.0, None
        vector = features(text)
        family, family_confidence = self.families.decide(*vector)
        language, confidence = self.languages[family].decide(*vector)
        return language, family_confidence * confidence, family


def _sample_examples(
    labelled: DataFrame, counts: Mapping[str, int], max_examples: int
) -> DataFrame:
    """Hash-sample up to `max_examples` texts per language. Return `lang`, 1-based `draw`, `indices` and `values`."""
    fractions = create_map(
        *(
            lit(value)
            for lang, count in counts.items()
            for value in (lang, 1.1 * max_examples / count)
        )
    )
    sample_key = pmod(xxhash64("doc_id", "text"), lit(1 << 53)) / (1 << 53)
    # Downsample first, so the window below sees about `max_examples` rows even for the most common language.
    sampled = labelled.withColumn("ticket", sample_key).where(
        col("ticket") < fractions[col("lang")]
    )

    def extract_features(batch: pa.RecordBatch) -> list:
        return [
            batch["lang"],
            batch["ticket"],
            *rows_to_columns(map(features, batch["text"].to_pylist()), 2),
        ]

    featurized = map_slices(
        sampled,
        extract_features,
        "lang string, ticket double, indices array<int>, values array<float>",
    )
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    return (
        featurized.withColumn("draw", sample_rank)
        .where(col("draw") <= max_examples)
        .drop("ticket")
    )


def _fit_class_pair(examples: pa.Table) -> pa.Table:
    order = (
        examples.select(["lang", "draw"])
        .to_pandas()
        .sort_values(["lang", "draw"])
        .index
    )
    vectors = [
        (
            examples["indices"][i].values.to_numpy(),
            examples["values"][i].values.to_numpy(),
        )
        for i in order
    ]
    weights = fit_linear_svm(vectors, examples["sign"].to_numpy()[order].tolist())
    return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})


def fit_languages(
    labelled: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a language identification model on `text` and `lang`. `doc_id` is used only for sampling.

    Each binary classifier is fitted in its own task, on up to roughly `examples_per_class` full texts per class.
    Rows with no label or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled = labelled.select(
        "doc_id", col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = dict(labelled.groupBy("lang").count().limit(MAX_CLASSIFIERS + 2).collect())
    family_by_lang = {
        lang: family for family, codes in families.items() for lang in codes
    }
    langs_by_family = defaultdict(list)
    for lang in sorted(counts):
        langs_by_family[family_by_lang.get(lang, _OTHER_FAMILY)].append(lang)

    class_pairs = list(combinations(langs_by_family.values(), 2))
    class_pairs += [
        ([first], [second])
        for langs in langs_by_family.values()
        for first, second in combinations(langs, 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these labels need more than {MAX_CLASSIFIERS} machines; group them into smaller families"
        )

    weights_by_pair = {}
    if class_pairs:
        assignments = [
            (pair_id, lang, sign, math.ceil(examples_per_class / len(class_langs)))
            for pair_id, pair in enumerate(class_pairs)
            for class_langs, sign in zip(pair, (1, -1))
            for lang in class_langs
        ]
        assignments = create_literal_df(
            labelled.sparkSession,
            assignments,
            "duel int, lang string, sign int, quota int",
        )
        examples = _sample_examples(labelled, counts, examples_per_class).join(
            broadcast(assignments), "lang"
        )
        examples_by_pair = examples.where(col("draw") <= col("quota")).groupBy("duel")
        weights_by_pair = dict(
            examples_by_pair.applyInArrow(
                _fit_class_pair, "duel int, weights binary"
            ).collect()
        )

    zero_weights = bytes(4 << _FEATURE_BITS)
    svm_weights = (
        np.frombuffer(weights_by_pair.get(pair_id, zero_weights), np.float32)
        for pair_id in range(len(class_pairs))
    )

    def build_next_classifier(classes: Sequence[str]) -> OneVsOneClassifier:
        return OneVsOneClassifier(
            classes, [next(svm_weights) for _ in combinations(classes, 2)]
        )

    return LanguageModel(
        build_next_classifier(list(langs_by_family)),
        {
            family: build_next_classifier(langs)
            for family, langs in langs_by_family.items()
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `family` for each row, from its full `text` and without a shuffle.

    Texts that are null or contain no letters get `und` and score 0, as do all texts if the model has no languages.
    Duplicate rows and rows with a null id are scored like any other. Other columns are ignored.
    """

    def predict(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *rows_to_columns(map(model.predict, batch["text"].to_pylist()), 3),
        ]

    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    return map_slices(
        texts, predict, "doc_id bigint, lang_pred string, score double, family string"
    )


def filter_recognized_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least `min_score`, preserving all columns.

    A model with no languages rejects only texts without letters. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    rejected = identify_languages(docs, model).where(
        col("family").isNull() | (col("score") < min_score)
    )
    return anti_join_ids(docs, rejected.select("doc_id"))
