"""Toxicity classification using an SVM with a subsequence string kernel, trained on labelled sentences.

A single insult makes a sentence toxic regardless of its length, so a sentence or document takes its
maximum word score. Training follows the multiple-instance SVM (Andrews et al., 2003): each iteration
represents every sentence by its highest-scoring word (the witness) and refits the SVM on those words.
The kernel uses a Nystrom approximation, with the words most relevant to the fit as landmarks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.string_kernel import (
    FIRST_LETTER,
    Landmarks,
    kernel_words,
    norms,
    project,
)
from shoptrail.llm.text import iter_block_slices, make_text_udf
from shoptrail.llm.training import Sample, SampleSize, collect_labelled_sample
from shoptrail.llm.workers import share

THRESHOLD = 0.5

# Penalty for a margin violation (the SVM's C), and the log odds assigned to a word on the margin.
_SVM_COST = 30.0
_LOG_ODDS_AT_MARGIN = 4.0

# Number of training rounds, negative examples added per round, and the cap on positive examples.
_ROUNDS = 5
_CLEAN_WORDS_PER_ROUND = 1_000
_MAX_TOXIC_WORDS = 1_500

# Data augmentation: misspellings generated per toxic word, and their combined weight relative to it.
_MISSPELLINGS = 4
_MISSPELLING_WEIGHT = 0.2

# Settings for locating toxic sentences in a toxic text: stem lengths compared alongside whole words,
# the probability that a text with an insult is labelled toxic, and the minimum log likelihood ratio.
_STEM_LENGTHS = (4, 5, 6, 7)
_INSULT_PRECISION = 0.98
_EVIDENCE_THRESHOLD = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. ``weights`` is None if the training data lacked either toxic or clean sentences."""

    weights: np.ndarray | None = None
    bias: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1. The decision boundary is 0.5, and texts without letters score 0."""
        if self.weights is None:
            return np.zeros(len(texts))
        words, bounds = kernel_words(texts)
        words = words.dictionary_encode()
        margins = (
            project(words.dictionary, self.weights) / norms(words.dictionary)
            + self.bias
        )
        max_margins = arrays.reduce_lists(
            np.maximum, margins[words.indices.to_numpy()], bounds, -np.inf
        )
        return arrays.sigmoid(_LOG_ODDS_AT_MARGIN * max_margins).round(9)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    landmarks: int = 768,
    sample_size: SampleSize = SampleSize(),
) -> ToxicityModel:
    """Train on a sample, capped by ``sample_size``, of texts whose ``toxic`` value in ``labels`` is 0 or 1.

    A text may be a sentence or a whole document. Every sentence in a clean document is treated as clean.
    In a toxic document, only sentences containing a word indicative of toxicity are treated as toxic;
    the rest are ignored. If either class has no examples, the model scores every text 0.
    """
    sample = collect_labelled_sample(
        documents, labels.filter(F.col("toxic").isin(0, 1)), "toxic", sample_size
    )
    return fit_toxicity(sample, landmarks)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Texts that are null, empty or contain no letters score 0.
    """
    scored = documents.select("doc_id", _score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, without a shuffle."""
    return documents.filter(_score(model) < threshold)


def fit_toxicity(sample: Sample, landmarks: int) -> ToxicityModel:
    """Fit the model on a sample already collected to the driver. See ``train_toxicity``."""
    if len(set(sample.labels)) < 2:
        return ToxicityModel()
    toxic_sentences, clean_counts, margins = _label_sentences(sample)
    pa.default_memory_pool().release_unused()
    if not len(toxic_sentences.text) or not clean_counts.any():
        return ToxicityModel()

    words = toxic_sentences.vocabulary
    word_norms = norms(toxic_sentences.vocabulary)
    rng = np.random.default_rng(0)
    negatives = _top_k_indices(
        rng.random(len(words)), clean_counts > 0, _CLEAN_WORDS_PER_ROUND
    )
    for _ in range(_ROUNDS):
        witness_counts = np.bincount(
            toxic_sentences.worst_words(margins), minlength=len(words)
        )
        positives = _top_k_indices(witness_counts, witness_counts > 0, _MAX_TOXIC_WORDS)
        hard_negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
        basis = Landmarks.at(
            words.take(
                np.concatenate([positives[: landmarks // 2], hard_negatives])[
                    :landmarks
                ]
            )
        )
        examples = [
            words.take(positives),
            _generate_misspellings(words.take(positives), rng),
            words.take(negatives),
        ]
        # Weight by the square root of the sentence count so frequent words don't dominate rare ones.
        positive_weights = np.sqrt(witness_counts[positives])
        costs = [
            positive_weights,
            np.repeat(
                positive_weights * _MISSPELLING_WEIGHT / _MISSPELLINGS, _MISSPELLINGS
            ),
        ]
        costs = _SVM_COST * np.concatenate([*costs, np.sqrt(clean_counts[negatives])])
        targets = np.repeat([1.0, 1.0, -1.0], [len(part) for part in examples])
        coefficients, bias = _fit_svm(
            basis.features(pa.concat_arrays(examples)), targets, costs
        )
        model = ToxicityModel(
            basis.subsequence_weights(coefficients).astype(np.float64), bias
        )

        margins = project(words, model.weights) / word_norms + bias
        violates_margin = (clean_counts > 0) & (margins > -1)
        violates_margin[negatives] = False
        negatives = np.concatenate(
            [
                negatives,
                _top_k_indices(margins, violates_margin, _CLEAN_WORDS_PER_ROUND),
            ]
        )
    return model


def _score(model: ToxicityModel) -> Column:
    broadcast_model = share(model)

    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return make_text_udf(toxicity, "double", block_bytes=2 << 20)("text")


@dataclass(frozen=True)
class _Sentences:
    """Sentences as non-empty lists of vocabulary indices. ``text`` holds each one's source text index."""

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    text: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "_Sentences":
        words, lengths, text_indices = [], [], []
        for block in iter_block_slices(texts):
            sentences = pc.split_pattern_regex(texts[block], r"[.!?]\s|\n")
            block_words, bounds = kernel_words(sentences.flatten())
            words.append(block_words.dictionary_encode())
            lengths.append(np.diff(bounds))
            text_indices.append(
                sentences.value_parent_indices().to_numpy() + block.start
            )
        words = pa.chunked_array(words).combine_chunks()
        lengths = np.concatenate(lengths)
        bounds = arrays.bounds_of(lengths[lengths > 0])
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            bounds,
            np.concatenate(text_indices)[lengths > 0],
        )

    def subset(self, mask: np.ndarray) -> "_Sentences":
        lengths = np.diff(self.bounds)
        words = self.words[np.repeat(mask, lengths)]
        return _Sentences(
            self.vocabulary, words, arrays.bounds_of(lengths[mask]), self.text[mask]
        )

    def are_first(self, labels: np.ndarray) -> np.ndarray:
        """Return a mask that deduplicates sentences by words and text label, keeping the first occurrence."""
        keys = arrays.reduce_lists(
            np.add,
            arrays.splitmix64(np.arange(len(self.vocabulary)))[self.words],
            self.bounds,
        )
        _, first_indices = np.unique(
            arrays.hash_columns([keys, labels[self.text]]), return_index=True
        )
        return np.bincount(first_indices, minlength=len(keys)) > 0

    def worst_words(self, scores: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of the highest-scoring word in each sentence."""
        sort_order = np.argsort(scores, kind="stable")
        ranks = np.argsort(sort_order).astype(np.int32)
        return sort_order[
            arrays.reduce_lists(np.maximum, ranks[self.words], self.bounds)
        ]


def _label_sentences(sample: Sample) -> tuple[_Sentences, np.ndarray, np.ndarray]:
    """Return the toxic sentences, plus each word's count in clean sentences and its log likelihood ratio.

    Sentences are deduplicated so that copies of a toxic text don't make its harmless words look toxic.
    """
    sentences = _Sentences.split(sample.texts)
    is_first = sentences.are_first(sample.labels)
    is_clean = sample.labels[sentences.text] == 0
    evidence = _log_likelihood_ratios(sentences.subset(is_first), sample.labels)
    clean_counts = np.bincount(
        sentences.subset(is_first & is_clean).words, minlength=len(evidence)
    )
    return (
        sentences.subset(
            is_first & ~is_clean & _is_salient_sentence(sentences, evidence)
        ),
        clean_counts,
        evidence,
    )


def _log_likelihood_ratios(sentences: _Sentences, labels: np.ndarray) -> np.ndarray:
    """Compute each word's log likelihood ratio of being an insult from the labels of texts containing it.

    A word with a positive ratio takes its stem's ratio if that is higher. Every distinct word form
    in a text contributes to the stem's ratio.
    """
    toxic_rate = min(labels.mean(), 0.5)
    llr_by_label = np.log(
        [(1 - _INSULT_PRECISION) / (1 - toxic_rate), _INSULT_PRECISION / toxic_rate]
    )
    text_bounds = arrays.run_bounds(sentences.text)
    words_by_text = [
        np.unique(words)
        for words in np.split(sentences.words, sentences.bounds[text_bounds[1:-1]])
    ]

    def sum_llr_by_group(group_ids: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(group_ids))
        for words, label in zip(
            words_by_text, labels[sentences.text[text_bounds[:-1]]]
        ):
            np.add.at(totals, group_ids[words], llr_by_label[label])
        return totals[group_ids]

    word_llr = max_llr = sum_llr_by_group(np.arange(len(sentences.vocabulary)))
    for length in _STEM_LENGTHS:
        stems = pc.binary_slice(sentences.vocabulary, 0, length).dictionary_encode()
        max_llr = np.maximum(max_llr, sum_llr_by_group(stems.indices.to_numpy()))
    return np.where(word_llr > 0, max_llr, word_llr)


def _is_salient_sentence(sentences: _Sentences, evidence: np.ndarray) -> np.ndarray:
    """Flag single-sentence texts, and sentences scoring at least the threshold and half their text's maximum."""
    sentence_scores = evidence[sentences.worst_words(evidence)]
    text_bounds = arrays.run_bounds(sentences.text)
    counts = np.diff(text_bounds)
    max_scores = np.repeat(
        arrays.reduce_lists(np.maximum, sentence_scores, text_bounds), counts
    )
    return np.repeat(counts == 1, counts) | (
        sentence_scores >= np.maximum(_EVIDENCE_THRESHOLD, max_scores / 2)
    )


def _top_k_indices(values: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    indices = np.flatnonzero(mask)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _generate_misspellings(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Generate variants of each word, alternately doubling a letter and inserting a random one (a-z)."""
    variants = []
    for word in words.to_pylist():
        for i, position in enumerate(rng.integers(len(word), size=_MISSPELLINGS)):
            letter = FIRST_LETTER + rng.integers(26) if i % 2 else word[position]
            variants.append(word[:position] + bytes([letter]) + word[position:])
    return pa.array(variants, words.type)


def _fit_svm(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with squared hinge loss, using Newton's method in the primal (Chapelle, 2007)."""
    rows = np.pad(features, [(0, 0), (0, 1)], constant_values=1)
    rows *= targets[:, None]

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(0, 1 - rows @ weights.astype(rows.dtype)) ** 2
        )

    weights = np.zeros(rows.shape[1])
    while True:
        is_support = rows @ weights.astype(rows.dtype) < 1
        sqrt_costs = np.sqrt(costs[is_support])
        scaled = rows[is_support] * sqrt_costs[:, None]
        step = (
            np.linalg.solve(
                scaled.T @ scaled + np.eye(len(weights)), sqrt_costs @ scaled
            )
            - weights
        )
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=objective
        )
        if objective(new_weights) > (1 - 1e-4) * objective(weights):
            return new_weights[:-1], float(new_weights[-1])
        weights = new_weights
