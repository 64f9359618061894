"""Hierarchical language identification: predict the family, then the language within it.

Features are the square roots of the relative frequencies of hashed 1- to 4-byte n-grams. Languages
with similar centroids form a family. One-vs-rest linear SVMs select the family, and one-vs-one SVMs
vote on the language within it. Each pairwise classifier is trained on just its two languages, so
its weights focus on the features that distinguish closely related languages.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import sliding_number_view, iter_text_blocks
from tripflow.llm.documents import text_hash, select_texts
from tripflow.llm.scratch import Scratch
from tripflow.llm.tasks import Batches, map_batches, iter_rows

UNDETERMINED = "und"

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
# Arbitrary odd multipliers, one per n-gram length.
_NGRAM_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA6B], [0xC2B2AE35], [0x27D4EB2F]], np.uint32
)
_SPACE = ord(" ")
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_BLOCK_BYTES = 1 << 20
# Augment the training data with excerpts of these word counts, because short texts are the hardest to classify.
_EXCERPT_WORDS = (1, 2, 4, 12)
_EPOCHS = 6
_SVM_PENALTY = 2.0
_KNOWN_FEATURE_FRACTION = 0.8


class _TrainingExample(NamedTuple):
    language: str
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageFamily:
    """A group of related languages with its one-vs-rest weights and the one-vs-one weights of each pair."""

    languages: tuple[str, ...]
    weights: np.ndarray
    pair_weights: np.ndarray

    def vote(self, features: np.ndarray) -> tuple[str, float]:
        """Return the language with the most pairwise votes and its minimum margin. Total margin breaks ties."""
        margins = np.zeros((len(self.languages),) * 2)
        for pair, margin in zip(
            combinations(range(len(self.languages)), 2), self.pair_weights @ features
        ):
            margins[pair], margins[pair[::-1]] = margin, -margin
        winner = np.lexsort((margins.sum(axis=1), (margins > 0).sum(axis=1)))[-1]
        return self.languages[winner], np.delete(margins[winner], winner).min(
            initial=math.inf
        )


@dataclass(frozen=True)
class LanguageModel:
    """A classifier whose size depends only on the language count: at most 64 KiB per family, pair and language."""

    families: tuple[LanguageFamily, ...]
    usual_grams: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language of the full text and a score from 0 to 1 that increases with the minimum margin."""
        if not self.families or not _has_letter(text):
            return UNDETERMINED, 0.0
        features = _extract_features(text)
        scores = np.array([family.weights @ features for family in self.families])
        best = scores.argmax()
        family_margin = (
            scores[best] - np.delete(scores, best).max(initial=-math.inf)
        ) / 2
        language, margin = self.families[best].vote(features)
        return language, math.tanh(max(0.0, min(family_margin, margin)))

    def is_familiar(self, text: str) -> bool:
        """Return whether most of a text's n-grams are common in the two languages with the highest coverage."""
        frequencies = _extract_features(text) ** 2
        top_two = (self.usual_grams @ frequencies).argsort()[-2:]
        return bool(
            self.usual_grams[top_two].any(axis=0) @ frequencies
            >= _KNOWN_FEATURE_FRACTION
        )


def train_language_model(
    docs: DataFrame, sample_size: int = 2000, family_of: Mapping[str, str] | None = None
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using a stratified sample of the labelled rows that contain a letter.

    The sample has at most ``sample_size`` distinct texts, with an equal quota per language; more
    languages than that raise ``ValueError``. Families are found by clustering unless ``family_of``
    is given, in which case each unmapped language forms its own family. If no rows qualify, the
    model is empty.
    """
    examples = _sample_examples(docs, sample_size)
    languages = sorted({example.language for example in examples})
    centroids = _compute_centroids(examples, languages)
    if family_of is None:
        groups = _cluster_languages(centroids, languages)
    else:
        by_family: dict[str, list[str]] = {}
        for language in languages:
            by_family.setdefault(family_of.get(language, language), []).append(language)
        groups = list(by_family.values())
    families = tuple(_fit_family(examples, group, languages) for group in groups)
    return LanguageModel(families, centroids > centroids.mean(axis=1, keepdims=True))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``accepted`` and ``text_hash`` for each document.

    Predictions depend only on the text, so identical texts get identical results. Text that is null
    or has no letters is labelled ``und`` with score 0 and rejected. Text scoring below ``min_score``
    is also rejected unless it passes ``is_familiar``: a mix of two known languages is hard to
    classify but still clean. An empty model always predicts ``und`` and accepts any text with letters.
    """
    predict = partial(
        _predict, docs.sparkSession.sparkContext.broadcast(model), min_score
    )
    schema = (
        "doc_id long, lang_pred string, score double, accepted boolean, text_hash long"
    )
    return map_batches(select_texts(docs, text_hash()), predict, schema)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _extract_features(text: str) -> np.ndarray:
    """Return an L2-normalized vector of hashed n-grams from the lowercased, space-padded words."""
    text_bytes = np.frombuffer(
        f" {text.lower()} ".encode().translate(_NON_LETTERS_TO_SPACE) + bytes(3),
        np.uint8,
    )
    is_letter = text_bytes != _SPACE
    ngrams = sliding_number_view(
        text_bytes[np.append(True, is_letter[1:] | is_letter[:-1])], "<u4"
    )
    counts = np.zeros(_NUM_FEATURES, np.float32)
    for start in range(0, len(ngrams), _BLOCK_BYTES):
        indices = (
            ngrams[start : start + _BLOCK_BYTES] & _NGRAM_MASKS
        ) * _NGRAM_HASH_MULTIPLIERS >> 32 - _FEATURE_BITS
        counts += np.bincount(indices.ravel(), minlength=_NUM_FEATURES).astype(
            np.float32
        )
    return np.sqrt(counts / np.float32(len(ngrams) * len(_NGRAM_MASKS)))


def _predict(model: Broadcast, min_score: float, batches: Batches) -> Batches:
    threshold = min_score if model.value.families else 0.0
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        texts = block["text"].to_pylist()
        languages, scores = zip(*map(model.value.predict, texts))
        pass_flags = (
            score >= threshold or model.value.is_familiar(text)
            for text, score in zip(texts, scores)
        )
        columns = {
            "doc_id": block["doc_id"],
            "lang_pred": languages,
            "score": scores,
            "accepted": [
                passed and _has_letter(text) for text, passed in zip(texts, pass_flags)
            ],
            "text_hash": block["text_hash"],
        }
        yield pa.record_batch(columns)


def _sample_examples(docs: DataFrame, sample_size: int) -> list[_TrainingExample]:
    """Sample the texts with the lowest hashes per language. A hash prefilter keeps most rows out of the shuffle."""
    sample_key = F.shiftrightunsigned(text_hash(), 1).alias("lot")
    labelled = select_texts(
        docs, F.col("lang").cast("string").alias("lang"), sample_key
    )
    labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    with Scratch(docs.sparkSession, "languages") as scratch:
        lang_counts = scratch.stage(
            labelled.groupBy("lang").agg(F.approx_count_distinct("lot").alias("texts"))
        )
        quota = sample_size // max(1, lang_counts.count())
        if not quota:
            raise ValueError(
                f"a sample of {sample_size} texts cannot cover all languages"
            )
        expected_rank = F.col("lot") / 2.0**63 * F.col("texts")
        candidates = labelled.join(F.broadcast(lang_counts), "lang").filter(
            expected_rank < 2 * quota + 20
        )
        rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        sample = (
            candidates.dropDuplicates(["lang", "lot"])
            .withColumn("place", rank)
            .filter(F.col("place") <= quota)
        )
        schema = "lang string, lot long, features binary, values binary"
        rows = map_batches(
            sample.select("lang", "lot", "text"), _extract_sparse_features, schema
        ).collect()
    return [
        _TrainingExample(
            row.lang,
            np.frombuffer(row.features, np.uint16),
            np.frombuffer(row["values"], np.float32),
        )
        for row in sorted(rows)
    ]


def _extract_sparse_features(batches: Batches) -> Batches:
    for row in iter_rows(batches):
        words = row["text"].split()
        starts = np.random.default_rng(row["lot"]).integers(
            len(words), size=len(_EXCERPT_WORDS)
        )
        excerpts = [
            " ".join(words[start : start + count])
            for start, count in zip(starts, _EXCERPT_WORDS)
        ]
        vectors = [
            _extract_features(text)
            for text in [row["text"], *filter(_has_letter, excerpts)]
        ]
        columns = {
            "lang": [row["lang"]] * len(vectors),
            "lot": [row["lot"]] * len(vectors),
            "features": [
                np.flatnonzero(vector).astype(np.uint16).tobytes() for vector in vectors
            ],
            "values": [vector[vector > 0].tobytes() for vector in vectors],
        }
        yield pa.record_batch(columns)


def _compute_centroids(
    examples: Sequence[_TrainingExample], languages: Sequence[str]
) -> np.ndarray:
    sums = np.zeros((len(languages), _NUM_FEATURES))
    for example in examples:
        sums[languages.index(example.language), example.features] += example.values
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _cluster_languages(
    centroids: np.ndarray, languages: Sequence[str]
) -> list[list[str]]:
    """Group ``n`` languages into ``ceil(sqrt(n))`` clusters by average-linkage agglomerative clustering."""
    similarity = centroids @ centroids.T
    membership = np.eye(len(languages))
    while len(membership) > math.ceil(math.sqrt(len(languages))):
        weights = membership / membership.sum(axis=1, keepdims=True)
        linkage = np.triu(weights @ similarity @ weights.T + 1, 1)
        target, source = np.unravel_index(linkage.argmax(), linkage.shape)
        membership[target] += membership[source]
        membership = np.delete(membership, source, axis=0)
    return [
        [languages[member] for member in np.flatnonzero(cluster)]
        for cluster in membership
    ]


def _fit_family(
    examples: Sequence[_TrainingExample],
    members: Sequence[str],
    languages: Sequence[str],
) -> LanguageFamily:
    one_vs_rest = _fit_svm(
        examples, {language: 1 if language in members else -1 for language in languages}
    )
    one_vs_one = [
        _fit_svm(examples, {first: 1, second: -1})
        for first, second in combinations(members, 2)
    ]
    return LanguageFamily(
        tuple(members),
        one_vs_rest,
        np.array(one_vs_one, np.float32).reshape(-1, _NUM_FEATURES),
    )


def _fit_svm(
    examples: Sequence[_TrainingExample], labels: Mapping[str, int]
) -> np.ndarray:
    """Fit a squared-hinge SVM on the languages in ``labels`` by dual coordinate descent (Hsieh et al., 2008)."""
    training_set = [example for example in examples if example.language in labels]
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(training_set)
    regularization = 1 / (2 * _SVM_PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for index in rng.permutation(len(training_set)):
            language, features, values = training_set[index]
            gradient = (
                labels[language] * float(weights.take(features) @ values)
                - 1
                + regularization * duals[index]
            )
            if step := max(-duals[index], -gradient / (1 + regularization)):
                duals[index] += step
                weights[features] += labels[language] * step * values
    return weights
