"""Licence scanning with a trained paragraph classifier, using only built-in Spark SQL functions.

A multinomial logistic regression over binary word n-gram features assigns each paragraph to a licence
family or to ``unknown``, with probabilities calibrated on held-out examples. A prediction is then
confirmed if the paragraph also contains most of the n-grams of one of that family's templates.

Only training uses NumPy, on a fixed number of synthetic examples. Executors run no Python.
"""

import json
import random
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import licence_notices
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize

UNKNOWN = "unknown"

# A paragraph ends at a blank line, or at any line break that isn't a mid-sentence line wrap.
_PARAGRAPH_END = r"""\n(?:[ \t\r]*\n|(?<![\p{L}\p{N},;")]\r?\n))"""
_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"

_LONGEST_NGRAM = 3

# N-grams of only these stop words and numbers aren't features, so paragraphs with nothing else can be skipped.
_FUNCTION_WORDS = set(
    "a an and are as at be by for from has in is it los of on or that the this to was with".split()
)

# Synthetic examples per family, 25% of which are held out for calibration; ``unknown`` gets 12 times as many.
_EXAMPLES_PER_FAMILY = 240
_STEPS = 300
_LEARNING_RATE = 1.0
_RIDGE = 1e-5

# Weights are summed as fixed-point integers so that the result doesn't depend on aggregation order.
_WEIGHT_UNITS = 1e6


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier.

    ``weights`` has one row per n-gram and one column per class. The empty n-gram's row is the intercept.
    The first class is ``unknown``. ``templates`` lists, per class, the row indices of each template's n-grams.
    """

    classes: list[str]
    ngrams: list[str]
    weights: np.ndarray
    templates: list[list[list[int]]]


@cache
def default_licence_model() -> LicenceModel:
    """Return the model trained on the common software and content licences in ``licence_notices``."""
    return train_licence_model(
        licence_notices.templates(), licence_notices.HARD_NEGATIVES
    )


def train_licence_model(
    templates: Sequence[tuple[str, str]], hard_negatives: Sequence[str]
) -> LicenceModel:
    """Train on augmented (family, text) templates and hard negatives, which belong to no known family.

    Augmentation drops or replaces some words, and may append unrelated prose. The number of examples
    per family is fixed, regardless of the size of the corpus being scanned.
    """
    classes = [UNKNOWN, *sorted({family for family, _ in templates})]
    class_texts = [
        list(hard_negatives),
        *([text for family, text in templates if family == c] for c in classes[1:]),
    ]
    ngrams = [
        "",
        *sorted(
            {
                ngram
                for texts in class_texts
                for text in texts
                for ngram in _extract_ngrams(text)
            }
        ),
    ]
    ngram_to_row = {ngram: row for row, ngram in enumerate(ngrams)}

    def featurize(text: str) -> list[int]:
        return sorted(
            ngram_to_row[ngram]
            for ngram in _extract_ngrams(text)
            if ngram in ngram_to_row
        )

    rng, examples = random.Random(0), []
    for label, texts in enumerate(class_texts):
        # Texts with the same first word, such as one grant with many names, split their sampling weight.
        first_word_counts = Counter(text.split()[0] for text in texts)
        sampling_weights = [1 / first_word_counts[text.split()[0]] for text in texts]
        sampled_texts = rng.choices(
            texts, sampling_weights, k=_EXAMPLES_PER_FAMILY * (1 if label else 4)
        )
        examples += [
            (label, [0, *featurize(_augment_text(text, hard_negatives, rng))])
            for text in sampled_texts
        ]
    # Simulate ordinary prose, which contains a few words from the notices, but not consecutively.
    unigrams = [
        row
        for texts in class_texts
        for text in texts
        for row in featurize(text)
        if " " not in ngrams[row]
    ]
    random_negatives = (
        rng.choices(unigrams, k=i % 5) for i in range(8 * _EXAMPLES_PER_FAMILY)
    )
    examples += [(0, sorted({0, *features})) for features in random_negatives]
    originals = [
        (label, [0, *featurize(text)])
        for label, texts in enumerate(class_texts)
        for text in texts
    ]
    train_examples = [example for i, example in enumerate(examples) if i % 4]
    weights = _calibrate_weights(
        _fit(originals + train_examples, len(ngrams), len(classes)), examples[::4]
    )
    return LicenceModel(
        classes,
        ngrams,
        weights,
        [[], *(list(map(featurize, texts)) for texts in class_texts[1:])],
    )


def scan_licences(
    documents: DataFrame,
    model: LicenceModel | None = None,
    min_probability: float = 0.5,
    min_template_match: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``licence``, its ``probability``, all ``licences``, and the supporting ``findings``.

    A finding is a paragraph, indexed from 0, that is assigned a family with at least ``min_probability``.
    It is ``confirmed`` if its ``template_match``, the fraction of a template's n-grams that it contains, is
    at least ``min_template_match``. ``licences`` lists the confirmed families in sorted order.

    ``licence`` is the most probable confirmed family, with ties going to the last alphabetically. Any other
    family takes precedence over ``proprietary``, which only reserves rights. If no finding is confirmed,
    as for null or empty text, ``licence`` is ``unknown`` and ``probability`` is null.
    """
    model = model or default_licence_model()
    texts = documents.select("doc_id", "text", F.unhex(F.md5("text")).alias("content"))
    paragraphs = _classify_paragraphs(texts, model).filter(
        F.col("probability") >= min_probability
    )
    confirmed = (F.col("template_match") >= min_template_match).alias("confirmed")
    finding = F.struct(
        "paragraph", "family", "probability", "template_match", confirmed
    )
    findings = paragraphs.groupBy("content").agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )
    return (
        lookup_join(texts.drop("text"), materialize(findings), ["content"], "left")
        .withColumn("findings", F.coalesce("findings", F.array()))
        .withColumn("sure", F.expr("filter(findings, it -> it.confirmed)"))
        .withColumn("best", F.array_max(F.transform("sure", _precedence)))
        .select(
            "doc_id",
            F.coalesce("best.family", F.lit(UNKNOWN)).alias("licence"),
            "best.probability",
            F.sort_array(F.array_distinct("sure.family")).alias("licences"),
            "findings",
        )
    )


def _precedence(finding: Column) -> Column:
    grants_rights = (finding.family != "proprietary").alias("grants")
    return F.struct(
        grants_rights,
        finding.probability.alias("probability"),
        finding.family.alias("family"),
    )


def _classify_paragraphs(texts: DataFrame, model: LicenceModel) -> DataFrame:
    """Classify the paragraphs of each distinct ``content`` hash, dropping those predicted as ``unknown``."""
    spark = texts.sparkSession
    labels = range(len(model.classes))
    row_indices = range(len(model.ngrams))
    int_weights = np.rint(model.weights * _WEIGHT_UNITS).astype(int).tolist()
    ngrams = _create_model_df(
        spark, {"ngram string": model.ngrams, "row int": row_indices}
    )
    weights = _create_model_df(
        spark, {"row int": row_indices, "weights array<long>": int_weights}
    )
    families = {
        "label int": labels,
        "family string": model.classes,
        "templates array<array<int>>": model.templates,
    }
    logits = F.array(
        *(F.sum(F.col("weights")[label]) / _WEIGHT_UNITS for label in labels)
    )
    return (
        _paragraph_ngrams(texts, model)
        .join(F.broadcast(ngrams), "ngram")
        .groupBy("content", "paragraph")
        .agg(F.collect_set("row").alias("rows"))
        .withColumn("row", F.explode("rows"))
        .join(F.broadcast(weights), "row")
        .groupBy("content", "paragraph", "rows")
        .agg(logits.alias("logits"))
        .withColumn("top", F.array_max("logits"))
        .withColumn("label", F.expr("array_position(logits, top) - 1"))
        .join(
            F.broadcast(
                _create_model_df(spark, families).filter(F.col("family") != UNKNOWN)
            ),
            "label",
        )
        .selectExpr(
            *("content", "paragraph", "family"),
            "1 / aggregate(logits, 0D, (total, logit) -> total + exp(logit - top)) AS probability",
            "array_max(transform(templates, it -> try_divide(size(array_intersect(it, rows)), size(it))))"
            " AS template_match",
        )
    )


def _paragraph_ngrams(texts: DataFrame, model: LicenceModel) -> DataFrame:
    """Explode each paragraph into its distinct n-grams that contain a vocabulary word, plus an intercept row.

    Other n-grams have no weight. Paragraphs with no vocabulary word are skipped, since the intercept
    alone classifies them as ``unknown``.
    """
    words = F.col("words")
    vocabulary = ", ".join(
        f"'{ngram}'" for ngram in model.ngrams if ngram and " " not in ngram
    )
    known_positions = F.expr(
        f"filter(sequence(1, size(words)), at -> try_element_at(words, at) IN ({vocabulary}))"
    )

    def build_ngrams_at(position: Column) -> Column:
        spans = (
            (offset, length)
            for length in range(1, _LONGEST_NGRAM + 1)
            for offset in range(length)
        )
        slices = (
            (F.greatest(position - offset, F.lit(1)), length)
            for offset, length in spans
        )
        return F.array(
            *(
                F.array_join(F.slice(words, start, length), " ")
                for start, length in slices
            )
        )

    normalized_text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    return (
        texts.select(
            "content",
            F.posexplode(F.split(normalized_text, _PARAGRAPH_END)).alias(
                "paragraph", "text"
            ),
        )
        # Exploding a one-element array stops the optimizer from inlining the split at every use of ``words``.
        .select(
            "content",
            "paragraph",
            F.explode(F.array(F.split("text", _BETWEEN_WORDS))).alias("words"),
        )
        .select(
            "content",
            "paragraph",
            "words",
            F.explode(F.array(known_positions)).alias("known"),
        )
        .filter("size(known) > 0")
        .select(
            "content",
            "paragraph",
            F.explode(
                F.array_union(
                    F.array(F.lit("")), F.flatten(F.transform("known", build_ngrams_at))
                )
            ).alias("ngram"),
        )
    )


def _create_model_df(spark: SparkSession, columns: Mapping[str, Sequence]) -> DataFrame:
    """Build a small DataFrame (a few thousand rows) from a mapping of ``"name type"`` to column values.

    The data is passed to the JVM as JSON because ``createDataFrame`` would need Python workers.
    """
    names = [column.split()[0] for column in columns]
    schema = ", ".join(columns)
    rows_json = json.dumps([dict(zip(names, row)) for row in zip(*columns.values())])
    json_df = spark.sql(
        "SELECT * FROM VALUES (:content) AS model(content)", args={"content": rows_json}
    )
    return json_df.select(F.inline(F.from_json("content", f"array<struct<{schema}>>")))


def _extract_ngrams(text: str) -> set[str]:
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    ngrams = (
        words[start : start + length]
        for length in range(1, _LONGEST_NGRAM + 1)
        for start in range(len(words))
    )
    return {
        " ".join(ngram)
        for ngram in ngrams
        if not all(word in _FUNCTION_WORDS or word.isdigit() for word in ngram)
    }


def _augment_text(text: str, distractors: Sequence[str], rng: random.Random) -> str:
    words = [
        word if rng.random() > 0.06 else rng.choice(["", "x"]) for word in text.split()
    ]
    return " ".join([*words, rng.choice(distractors) if rng.random() < 0.3 else ""])


class _SparseExamples:
    """Examples given as (label, weight row indices) pairs, stored as a sparse binary feature matrix."""

    def __init__(self, examples: list[tuple[int, list[int]]]):
        self.labels = np.array([label for label, _ in examples])
        self.rows = np.concatenate([rows for _, rows in examples])
        self.owners = np.repeat(
            np.arange(len(examples)), [len(rows) for _, rows in examples]
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(self.owners, column[self.rows]) for column in weights.T]
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit(
    train_examples: list[tuple[int, list[int]]], n_ngrams: int, n_classes: int
) -> np.ndarray:
    """Minimize the L2-regularized cross-entropy loss using gradient descent with momentum."""
    examples = _SparseExamples(train_examples)
    weights = np.zeros((n_ngrams, n_classes))
    velocity = 0.0
    for _ in range(_STEPS):
        errors = _softmax(examples.logits(weights)) - np.eye(n_classes)[examples.labels]
        gradient = np.column_stack(
            [
                np.bincount(examples.rows, error[examples.owners], n_ngrams)
                for error in errors.T
            ]
        )
        velocity = 0.95 * velocity - _LEARNING_RATE * (
            gradient / len(train_examples) + _RIDGE * weights
        )
        weights += velocity
    return weights


def _calibrate_weights(
    weights: np.ndarray, held_out: list[tuple[int, list[int]]]
) -> np.ndarray:
    """Apply the temperature scaling and ``unknown`` offset that maximize held-out likelihood in a grid search."""
    examples = _SparseExamples(held_out)
    logits = examples.logits(weights)
    is_unknown = np.arange(weights.shape[1]) == 0

    def log_likelihood(params: tuple[float, float]) -> float:
        probabilities = _softmax(params[0] * logits + params[1] * is_unknown)
        return np.log(probabilities[np.arange(len(logits)), examples.labels]).sum()

    param_grid = (
        (scale, offset)
        for scale in np.linspace(0.5, 2, 16)
        for offset in np.linspace(-2, 2, 17)
    )
    scale, offset = max(param_grid, key=log_likelihood)
    calibrated = scale * weights
    calibrated[0, 0] += offset
    return calibrated
