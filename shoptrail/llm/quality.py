"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each document is represented by 12 features that need no word list, each with a variance-stabilising
transform. Good and poor documents are modelled as two Gaussians over these features. The log odds of
being good are the difference of the two log densities plus the prior log odds.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.text import (
    Kind,
    Words,
    iter_block_slices,
    character_kinds,
    code_points,
    make_text_udf,
)
from shoptrail.llm.training import Sample, SampleSize, collect_labelled_sample

THRESHOLD = 0.7

# Hyperparameter grid for cross-validation: how far each class covariance is blended toward the pooled
# covariance, and how far it is then shrunk toward the diagonal of overall feature variances.
_POOLINGS = (0.0, 0.1, 0.3, 0.6)
_SHRINKAGES = (0.3, 0.1, 0.03, 0.01)
_FOLDS = 4

# Pseudocounts of plain text that smooth the ratios, so very short texts don't get extreme values.
_PRIOR_CHARACTERS = 40
_PRIOR_WORDS = 8


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitening`` is the precomputed inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Gaussians for the ``poor`` and ``good`` classes, or only the prior if either class had no examples."""

    prior_log_odds: float
    poor: Gaussian | None = None
    good: Gaussian | None = None

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds that the document is good, for each row of ``document_statistics``."""
        if self.good is None:
            return np.full(len(features), self.prior_log_odds)
        return (
            self.prior_log_odds
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )


def train_quality(
    documents: DataFrame, labels: DataFrame, sample_size: SampleSize = SampleSize()
) -> QualityModel:
    """Train on at most ``sample_size`` documents whose ``quality`` in ``labels`` is 0 (poor) or 1 (good).

    If only one class has examples, every text gets the same score. With no poor examples, that
    score is at least 0.75, so the default threshold rejects nothing.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    return fit_quality(
        collect_labelled_sample(documents, valid_labels, "quality", sample_size)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of being good), and the ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``threshold``, else 0. Null or empty text is scored
    like any other, with all counts zero.
    """
    scored = documents.select("doc_id", _score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, without a shuffle."""
    return documents.filter(_score(model) >= threshold)


def fit_quality(sample: Sample) -> QualityModel:
    """Fit the model to a sample already collected to the driver. See ``train_quality``."""
    class_sizes = dict(zip(sample.classes, sample.class_sizes))
    prior = float(np.log((class_sizes.get(1, 0) + 3) / (class_sizes.get(0, 0) + 1)))
    labels = sample.labels
    if len(set(labels)) < 2:
        return QualityModel(prior)
    features = np.concatenate(
        [
            document_statistics(sample.texts[block])
            for block in iter_block_slices(sample.texts)
        ]
    )

    def cross_validate(regularisation: tuple[float, float]) -> float:
        error = 0.0
        for fold in range(_FOLDS):
            held_out = np.arange(len(features)) % _FOLDS == fold
            model = _fit_discriminant(
                features[~held_out], labels[~held_out], prior, *regularisation
            )
            error += np.square(
                arrays.sigmoid(model.log_odds(features[held_out])) - labels[held_out]
            ).sum()
        return error

    return _fit_discriminant(
        features,
        labels,
        prior,
        *min(product(_POOLINGS, _SHRINKAGES), key=cross_validate)
    )


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature row per text: arcsine square root transformed ratios and log-transformed sizes."""
    codepoints, bounds = code_points(texts)
    char_classes = character_kinds()[codepoints]
    class_counts = np.array(
        [
            np.bincount(x, minlength=len(Kind))
            for x in np.split(char_classes, bounds[1:-1])
        ]
    ).T
    char_count = np.diff(bounds) + _PRIOR_CHARACTERS

    words = Words.split(texts)
    hashes = words.hashes()
    word_count = words.counts + _PRIOR_WORDS
    text_idx, _, term_counts = words.frequencies(hashes)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_idx, term_counts - 1)
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False

    def count_words_where(condition: np.ndarray) -> np.ndarray:
        return arrays.reduce_lists(np.add, condition, words.bounds)

    ratios = [
        class_counts[Kind.CAPITAL] / char_count,
        class_counts[Kind.DIGIT] / char_count,
        class_counts[Kind.PUNCTUATION] / char_count,
        class_counts[Kind.SYMBOL] / char_count,
        class_counts[Kind.LINE_END] / char_count,
        _characters_in_repeated_lines(texts) / char_count,
        np.bincount(text_idx, term_counts - 1, len(texts)) / word_count,
        max_repeats / word_count,
        count_words_where(repeats_previous) / word_count,
        (count_words_where(words.lengths <= 3) + _PRIOR_WORDS / 2) / word_count,
    ]
    sizes = [word_count, char_count / word_count]
    return np.column_stack([*np.arcsin(np.sqrt(ratios)), *np.log(sizes)])


def _characters_in_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_idx = lines_by_text.value_parent_indices().to_numpy()
    _, first_idx = np.unique(
        text_idx * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    lengths = pc.utf8_length(lines).to_numpy().copy()
    lengths[first_idx] = 0
    return np.bincount(text_idx, lengths, len(texts))


def _fit_discriminant(
    features: np.ndarray,
    labels: np.ndarray,
    prior: float,
    pooling: float,
    shrinkage: float,
) -> QualityModel:
    class_features = [features[labels == label] for label in (0, 1)]
    if not all(map(len, class_features)):
        return QualityModel(prior)
    covariances = [np.cov(rows, rowvar=False, bias=True) for rows in class_features]
    pooled_cov = np.mean(covariances, axis=0)
    shrinkage_target = np.diag(features.var(axis=0) + 1e-3)
    blended_covs = ((1 - pooling) * cov + pooling * pooled_cov for cov in covariances)
    shrunk_covs = (
        (1 - shrinkage) * cov + shrinkage * shrinkage_target for cov in blended_covs
    )
    return QualityModel(
        prior,
        *map(Gaussian.of, (rows.mean(axis=0) for rows in class_features), shrunk_covs)
    )


def _score(model: QualityModel) -> Column:
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(
            arrays.sigmoid(model.log_odds(document_statistics(texts))).round(9)
        )

    return make_text_udf(predict_quality, "double")("text")
