"""Language identification using error-correcting output codes (ECOC).

Each language has a +1/-1 codeword at a large Hamming distance from the others (Dietterich and Bakiri,
1995). Each bit is predicted by a logistic regression over hashed character n-grams. Loss-weighted
decoding (Escalera et al., 2010) then picks the codeword with the lowest loss, weighting each classifier
by its training accuracy on that language, so a few mispredicted bits are tolerated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm import arrays
from shoptrail.llm.text import (
    code_points,
    folded_letters,
    select_result_fields,
    make_struct_array,
    wrap_texts,
    make_text_udf,
)
from shoptrail.llm.training import Sample, SampleSize, collect_labelled_sample
from shoptrail.llm.workers import share

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_FEATURE_BITS = 14
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Number of texts per dense feature batch; also the training mini-batch size.
_BATCH = 32

# Number of characters per n-gram hashing chunk, which bounds memory use on long texts.
_STRETCH = 1 << 18

# Minimum number of training epochs and steps.
_EPOCHS = 3
_STEPS = 600
_LEARNING_RATE = 0.3

# Samples with at most this many texts need many epochs, so their features are cached.
_KEPT_FEATURE_ROWS = 2048

# Each training text is augmented with an excerpt of up to this many words, so the model learns short texts too.
_EXCERPT_WORDS = 12


@dataclass(frozen=True)
class LanguageIdentifier:
    """An ECOC model. ``codewords`` and ``trust`` have shape (languages, bits); ``weights`` has (features, bits)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's row of bit margins to language probabilities; the lowest loss scores highest."""
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half of their bits, so twice the mean loss is on the log-odds scale.
        scores = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return scores / scores.sum(axis=1, keepdims=True)


def train_language_id(
    documents: DataFrame, sample_size: SampleSize = SampleSize(text_bytes=16 << 20)
) -> LanguageIdentifier:
    """Train on the ``text`` and non-null ``lang`` of a document sample capped at ``sample_size``."""
    labels = documents.selectExpr("doc_id", "string(lang) AS lang")
    return fit_language_id(
        collect_labelled_sample(documents, labels, "lang", sample_size)
    )


def identify_languages(
    documents: DataFrame, model: LanguageIdentifier, min_score_gap: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` from 0 to 1, ``runner_up`` and ``ambiguous`` per document.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_score_gap``. Ties
    are broken by language name. Null texts and texts without letters are labelled ``und`` with score 0
    and marked ambiguous, as is every text if the model has no languages.
    """
    shared_model = share(model)

    def identify(texts: pa.Array) -> pa.Array:
        return _predict_languages(shared_model.value, texts, min_score_gap)

    fields = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return select_result_fields(documents, make_text_udf(identify, fields)("text"))


def fit_language_id(sample: Sample) -> LanguageIdentifier:
    """Like ``train_language_id``, but on a collected sample. All bit classifiers are fitted together with AdaGrad."""
    codewords = hadamard_code(len(sample.classes))
    texts = _augment_with_excerpts(sample.texts)
    labels = np.repeat(sample.labels, 2)
    bits = codewords[labels]
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-4)
    cached_batches = (
        list(_iter_feature_batches(texts)) if len(texts) <= _KEPT_FEATURE_ROWS else None
    )
    for _ in range(max(_EPOCHS, _STEPS * _BATCH // max(len(texts), _BATCH))):
        for batch, features in cached_batches or _iter_feature_batches(texts):
            gradient = features.T @ (
                bits[batch] * arrays.sigmoid(-bits[batch] * (features @ weights))
            )
            squared_grad_sum += np.square(gradient)
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    correct_counts = np.ones(codewords.shape)
    for batch, features in _iter_feature_batches(texts):
        np.add.at(correct_counts, labels[batch], bits[batch] * (features @ weights) > 0)
    return LanguageIdentifier(
        sample.classes,
        codewords,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def hadamard_code(num_classes: int) -> np.ndarray:
    """Build codewords from Hadamard matrix rows, so any two differ in more than half of their bits.

    Rows 0, 1, 2, 4, 8, ... are used first. For up to six languages they form the exhaustive code,
    whose bits cover every binary split of the languages.
    """
    order = max(1, min(num_classes - 1, 5), (num_classes - 1).bit_length())
    rows = np.array(
        sorted(range(1 << order), key=int.bit_count)[:num_classes], np.int64
    )
    return np.where(
        np.bitwise_count(rows[:, None] & np.arange(1, 1 << order)) % 2, -1, 1
    ).astype(np.float32)


def _predict_languages(
    model: LanguageIdentifier, texts: pa.Array, min_score_gap: float
) -> pa.StructArray:
    # Pad with two zero-probability columns in case the model has fewer than two languages.
    probabilities = np.zeros((len(texts), len(model.languages) + 2))
    if model.languages:
        for batch, features in _iter_feature_batches(texts):
            probabilities[batch, :-2] = model.decode(
                np.array([row @ model.weights for row in features], np.float64)
            )
    probabilities[[not any(map(str.isalpha, text)) for text in texts.to_pylist()]] = 0
    probabilities = probabilities.round(9)
    top_two = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
    best_score, second_score = np.take_along_axis(probabilities, top_two, axis=1).T
    names = pa.array([*model.languages, None, None], pa.string())
    predicted, runner_up = (
        names.take(pa.array(column, mask=best_score == 0)) for column in top_two.T
    )
    return make_struct_array(
        lang_pred=predicted.fill_null(UNDETERMINED),
        score=best_score,
        runner_up=runner_up,
        ambiguous=(best_score - second_score < min_score_gap) | (best_score == 0),
    )


def _iter_feature_batches(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(texts), _BATCH):
        batch = slice(start, start + _BATCH)
        yield batch, _extract_features(texts[batch])


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit-norm row of square-root n-gram frequencies per text. Non-letters are treated as spaces."""
    points, bounds = code_points(wrap_texts(texts, " ", " " * (_LONGEST_NGRAM - 1)))
    counts = np.zeros((len(texts), 1 << _FEATURE_BITS), np.float32)
    for start in range(0, len(points), _STRETCH):
        chunk = points[start : start + _STRETCH + _LONGEST_NGRAM - 1]
        letters = np.maximum(folded_letters().take(chunk), ord(" "))
        is_letter = letters != ord(" ")
        text_indices = arrays.owners(np.diff(np.clip(bounds - start, 0, len(letters))))
        # An n-gram starts at a letter or the space before one; other positions go to an extra row that is discarded.
        row_indices = np.where(
            is_letter | np.append(is_letter[1:], False), text_indices, len(texts)
        )
        buckets = np.empty((_LONGEST_NGRAM, len(letters)), np.int64)
        hashes = np.zeros_like(letters)
        for offset in range(_LONGEST_NGRAM):
            hashes = (
                (hashes ^ hashes >> 15) + np.roll(letters, -offset)
            ) * _HASH_MULTIPLIER
            buckets[offset] = hashes >> (32 - _FEATURE_BITS)
        buckets += row_indices << _FEATURE_BITS
        chunk_counts = np.bincount(buckets[:, :_STRETCH].ravel(), minlength=counts.size)
        counts += chunk_counts[: counts.size].reshape(counts.shape).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _augment_with_excerpts(texts: pa.Array) -> pa.Array:
    rng, augmented = np.random.default_rng(0), []
    for text in texts.to_pylist():
        words = text.split()
        start = rng.integers(max(len(words), 1))
        augmented += [
            text,
            " ".join(words[start : start + rng.integers(2, _EXCERPT_WORDS + 1)]),
        ]
    return pa.array(augmented, pa.string())
