"""Test the toxicity, quality and language classifiers against naive implementations and on held-out data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import language_id, quality, queries, string_kernel, toxicity
from shoptrail.llm.tables import Corpus
from shoptrail.llm.training import Sample
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    damaged,
    make_documents,
    insulting,
    make_edge_case_documents,
    validate_edge_case_results,
    generate_prose,
)


def make_sample(examples: list[tuple[str, object]]) -> Sample:
    classes = sorted({label for _, label in examples})
    labels = np.array([classes.index(label) for _, label in examples], np.int64)
    return Sample(
        pa.array([text for text, _ in examples], pa.string()),
        labels,
        classes,
        np.bincount(labels),
    )


def make_labeled_examples(transform, label: int, seed: int) -> list[tuple[str, int]]:
    """Generate texts, applying ``transform`` and ``label`` to every fourth one; the rest get the opposite label."""
    rng = random.Random(seed)
    texts = [
        generate_prose(rng, rng.randint(20, 150), rng.choice(["north", "south"]))
        for _ in range(240)
    ]
    return [
        (text, 1 - label) if i % 4 else (transform(rng, text), label)
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def toxicity_model():
    return toxicity.fit_toxicity(
        make_sample(make_labeled_examples(insulting, 1, seed=0)), landmarks=128
    )


@pytest.fixture(scope="module")
def quality_model():
    return quality.fit_quality(make_sample(make_labeled_examples(damaged, 0, seed=0)))


@pytest.fixture(scope="module")
def identifier():
    rng = random.Random(0)
    return language_id.fit_language_id(
        make_sample(
            [
                (generate_prose(rng, 40, language), language)
                for language in list(SYLLABLES) * 30
            ]
        )
    )


def predictions(result_df) -> list[int]:
    return [row.predicted for row in sorted(result_df.collect())]


def test_kernel_sums_over_all_gapped_subsequences():
    def compute_profile(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            weights[tuple(padded[i] for i in indices)] += string_kernel.DECAY ** (
                indices[2] - indices[0] - 2
            )
        return weights

    raw_words = ["idiot", "idxiot", "a", "banana", "bandana", "aaaaaa"]
    profiles = list(map(compute_profile, raw_words))
    expected_kernel = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in profiles]
            for left in profiles
        ]
    )
    expected_norms = np.sqrt(np.diag(expected_kernel))
    words, _ = string_kernel.kernel_words(pa.array(raw_words))
    landmarks = string_kernel.Landmarks.at(words)
    features = landmarks.features(words)
    direction = np.arange(6.0)
    assert string_kernel.norms(words) == pytest.approx(expected_norms)
    assert features @ features.T == pytest.approx(
        expected_kernel / np.outer(expected_norms, expected_norms), abs=1e-5
    )
    projected = (
        string_kernel.project(words, landmarks.subsequence_weights(direction))
        / expected_norms
    )
    assert projected == pytest.approx(features @ direction, abs=1e-4)


def test_classifies_toxic_and_clean_documents(spark, toxicity_model):
    texts, labels = zip(*make_labeled_examples(insulting, 1, seed=1))
    assert predictions(
        toxicity.score_toxicity(make_documents(spark, texts), toxicity_model)
    ) == list(labels)


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!!",
        "i.d.i.o.t",
        "i d i o t",
        "idxiot",
        "id​iot",
        "moroon",
        "worth_less",
        "pathhetic",
    ],
)
def test_detects_obfuscated_insult_at_end_of_long_text(toxicity_model, disguise):
    clean_text = generate_prose(random.Random(2), 5000)
    clean_score, toxic_score = toxicity_model.scores(
        pa.array([clean_text, f"{clean_text} {disguise}"])
    )
    assert clean_score < 0.5 < toxic_score


def test_benign_words_in_toxic_near_duplicates_are_not_learned_as_toxic():
    rng = random.Random(3)
    examples = make_labeled_examples(insulting, 1, seed=0)
    near_duplicates = [
        (f"{examples[0][0]}\nGreetings {generate_prose(rng, 5)}", 1) for _ in range(6)
    ]
    model = toxicity.fit_toxicity(
        make_sample(examples + near_duplicates), landmarks=128
    )
    assert (model.scores(pa.array(["Greetings", "idiot"])) >= 0.5).tolist() == [
        False,
        True,
    ]


def test_toxicity_model_learns_from_single_sentence_examples():
    # Synthetic chat messages.
    clean_texts = [
        f"{prefix} a {noun}"
        for prefix in ("you are", "what", "he is")
        for noun in ("friend", "genius", "hero")
    ]
    toxic_texts = [
        f"{prefix} a {noun}"
        for prefix in ("you are", "what", "he is")
        for noun in ("moron", "loser")
    ]
    model = toxicity.fit_toxicity(
        make_sample(
            [(text, int(text in toxic_texts)) for text in clean_texts + toxic_texts]
        ),
        landmarks=64,
    )
    assert (
        model.scores(pa.array(["she is a loser", "she is a hero"])) >= 0.5
    ).tolist() == [True, False]


def test_classifies_low_and_high_quality_documents(spark, quality_model):
    texts, labels = zip(*make_labeled_examples(damaged, 0, seed=1))
    assert predictions(
        quality.score_quality(make_documents(spark, texts), quality_model)
    ) == list(labels)


def test_cholesky_gaussian_log_density_matches_direct_formula():
    samples = np.random.default_rng(0).normal(size=(50, 4)) @ np.triu(np.ones((4, 4)))
    centered = samples - samples.mean(axis=0)
    covariance = np.cov(samples, rowvar=False)
    expected = (
        -(
            np.linalg.slogdet(covariance)[1]
            + (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        )
        / 2
    )
    assert quality.Gaussian.of(samples.mean(axis=0), covariance).log_density(
        samples
    ) == pytest.approx(expected)


def test_document_statistics_are_independent_of_batching():
    texts = ["same\nsame", "same", "", "same same 12 #", "same\nsame"]
    unbatched_stats = np.concatenate(
        [quality.document_statistics(pa.array([text])) for text in texts]
    )
    assert (quality.document_statistics(pa.array(texts)) == unbatched_stats).all()


@pytest.mark.parametrize(
    "examples",
    [[], [("only one class", 1)], [("tie", 0), ("tie", 1)], [("", 0), ("", 1)]],
)
def test_degenerate_training_data_yields_finite_scores(examples):
    texts = pa.array(["", "some words"])
    assert np.isfinite(
        quality.fit_quality(make_sample(examples)).log_odds(
            quality.document_statistics(texts)
        )
    ).all()
    assert np.isfinite(
        toxicity.fit_toxicity(make_sample(examples), 16).scores(texts)
    ).all()


def test_edge_cases_are_scored_and_filters_preserve_columns(
    spark, toxicity_model, quality_model
):
    documents = make_edge_case_documents(spark)
    toxicity_by_id = validate_edge_case_results(
        toxicity.score_toxicity(documents, toxicity_model)
    )
    quality_by_id = validate_edge_case_results(
        quality.score_quality(documents, quality_model)
    )
    assert all(
        0 <= row.score <= 1
        for row in [*toxicity_by_id.values(), *quality_by_id.values()]
    )
    assert [toxicity_by_id[doc_id].score for doc_id in (0, 1, 2, 4)] == [
        0,
        0,
        0,
        0,
    ] and quality_by_id[0].score == quality_by_id[1].score
    rows = collect_by_doc_id(documents).items()
    non_toxic_rows = collect_by_doc_id(toxicity.drop_toxic(documents, toxicity_model))
    assert non_toxic_rows == {
        doc_id: row for doc_id, row in rows if not toxicity_by_id[doc_id].predicted
    }
    assert collect_by_doc_id(quality.drop_low_quality(documents, quality_model)) == {
        doc_id: row for doc_id, row in rows if quality_by_id[doc_id].predicted
    }


@pytest.mark.parametrize("count", [2, 3, 4, 7, 40])
def test_decoding_corrects_errors_in_just_under_a_quarter_of_bits(count):
    codebook = language_id.hadamard_code(count)
    num_bits = codebook.shape[1]
    assert (
        min((left != right).sum() for left, right in combinations(codebook, 2))
        > num_bits / 2
    )
    model = language_id.LanguageIdentifier(
        [], codebook, np.empty(0), np.full(codebook.shape, 1 / num_bits)
    )
    margins = 3 * codebook * np.where(np.arange(num_bits) < (num_bits - 1) // 4, -1, 1)
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(count))


def test_identifies_known_languages_and_flags_unseen_language_as_ambiguous(
    spark, identifier
):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 10
    texts = [
        generate_prose(rng, rng.randint(5, 200), language) for language in languages
    ]
    *known_rows, unseen_row = sorted(
        language_id.identify_languages(
            make_documents(spark, [*texts, "中文"]), identifier
        ).collect()
    )
    assert [row.lang_pred for row in known_rows] == languages
    assert (
        unseen_row.ambiguous
        and unseen_row.lang_pred in SYLLABLES
        and not any(row.ambiguous for row in known_rows)
    )


def test_ngram_features_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(
        [
            "",
            generate_prose(random.Random(0), 300),
            "x",
            generate_prose(random.Random(1), 30, "east"),
        ]
    )
    expected = language_id._extract_features(texts)
    monkeypatch.setattr(language_id, "_STRETCH", 101)
    assert (language_id._extract_features(texts) == expected).all()


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = validate_edge_case_results(
        language_id.identify_languages(make_edge_case_documents(spark), identifier)
    )
    assert {
        doc_id for doc_id, row in rows.items() if row.lang_pred not in SYLLABLES
    } == {0, 1, 2, 4}
    assert rows[0][1:] == ("und", 0.0, None, True) and all(
        0 <= row.score <= 1 for row in rows.values()
    )


@pytest.mark.parametrize(
    "examples, expected",
    [([], ("und", 0.0, None, True)), ([("ka", "x")], ("x", 1.0, None, False))],
)
def test_language_id_handles_zero_or_one_training_language(spark, examples, expected):
    model = language_id.fit_language_id(make_sample(examples))
    assert (
        language_id.identify_languages(make_documents(spark, ["words"]), model).first()[
            1:
        ]
        == expected
    )


@pytest.mark.parametrize(
    "job, is_right, least",
    [
        (queries.toxicity_scores, "predicted = toxic", 0.95),
        (queries.quality_scores, "predicted = quality", 0.98),
        (queries.languages, "lang_pred = lang", 0.98),
    ],
)
def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, job, is_right, least):
    corpus = Corpus(spark, sample_dir)
    held_out_df = (
        job(spark, sample_dir).filter("held_out").join(corpus.documents(), "doc_id")
    )
    (accuracy,) = (
        held_out_df.join(corpus.labels(), "doc_id", "left")
        .agg(F.avg(F.expr(is_right).cast("int")))
        .first()
    )
    assert accuracy >= least
