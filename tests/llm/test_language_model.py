"""Test the language model against a dict-based reference implementation of Kneser-Ney smoothing."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from shoptrail.llm import arrays, hash_arrays, queries, tallies
from shoptrail.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from shoptrail.llm.tables import Corpus
from shoptrail.sources.folders import Folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    validate_edge_case_results,
    generate_prose,
    tokenize,
)

BEGIN, END = "begin token", "end token"


class ReferenceKneserNey:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.tokens = Counter(
            token for text in texts for token in [*tokenize(text), END]
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            can_estimate = all(n[k] for k in (1, 2, 3, 4))
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if can_estimate
            ]
            self.discounts[length] = (
                [0, *estimates]
                if can_estimate and min(estimates) > 0
                else [0, 0.5, 1, 1.5]
            )
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(token_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in token_counts.values()
                ),
            )
            for context, token_counts in self.followers.items()
        }

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [BEGIN] * (self.order - 1) + tokenize(text) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        if ngram[:-1] not in self.totals:
            return lower_order_prob
        (total, discount_mass), count = self.totals[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def scores(self, text: str | None) -> tuple:
        counts = [self.tokens[token] for token in [*tokenize(text), END]]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return pytest.approx(
            (len(counts), sum(map(bool, counts)), unigram_score, score)
        )


def get_score_fields(row) -> tuple:
    return row.n_tokens, row.n_known, row.base_score, row.score


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(
        [generate_prose(random.Random(seed), 80) for seed in range(40)], 3
    )
    for context in [
        (BEGIN, BEGIN),
        ("ka", "ni"),
        ("unseen", "ka"),
        ("unseen", "unseen"),
    ]:
        assert sum(
            reference.probability((*context, token))
            for token in [*reference.tokens, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_model_scores_match_reference(spark, tmp_path, order):
    rng = random.Random(order)
    texts = [generate_prose(rng, rng.randint(1, 120)) for _ in range(150)] + [
        "the same pair " * 40
    ] * 30
    model_dir = str(tmp_path / "a model")
    train_language_model(
        make_documents(spark, texts[20:]), order, model_dir, shard_entries=700
    )
    scores = collect_by_doc_id(
        score_documents(
            make_documents(spark, texts), LanguageModel.load(spark, model_dir)
        )
    )
    reference = ReferenceKneserNey(texts[20:], order)
    for doc_id, text in enumerate(texts):
        assert get_score_fields(scores[doc_id]) == reference.scores(text)
    with pytest.raises(FileExistsError):
        train_language_model(make_documents(spark, texts), order, model_dir)


def test_scores_match_reference_with_multi_stage_shuffle_and_compaction(
    spark, monkeypatch
):
    monkeypatch.setattr(hash_arrays, "_FEW_FILES", 3)
    texts = [generate_prose(random.Random(seed), 60) for seed in range(80)] + [
        "the same pair " * 40
    ] * 40
    model = train_language_model(
        make_documents(spark, texts[10:]), shard_entries=300, fan_out=4
    )
    assert len(model.ngrams[-1].files) <= 4 < 4**2 < model.ngrams[-1].shards
    scores = collect_by_doc_id(score_documents(make_documents(spark, texts), model))
    reference = ReferenceKneserNey(texts[10:], 3)
    for doc_id, text in enumerate(texts):
        assert get_score_fields(scores[doc_id]) == reference.scores(text)


def test_training_and_scoring_handle_edge_cases(spark):
    documents = make_edge_case_documents(spark)
    scores = validate_edge_case_results(
        score_documents(documents, train_language_model(documents))
    )
    reference = ReferenceKneserNey([*EDGE_CASE_TEXTS, "x", "no id"], 3)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert get_score_fields(scores[doc_id]) == reference.scores(text)
    assert scores[0].n_tokens == 1 and scores[0].perplexity == pytest.approx(
        10 ** -scores[0].score
    )


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    model = train_language_model(make_documents(spark, []))
    assert get_score_fields(
        score_documents(make_documents(spark, ["two words"]), model).first()
    ) == (3, 0, 0.0, 0.0)


def test_scoring_job_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = {
        doc_id: row.text
        for doc_id, row in collect_by_doc_id(
            Corpus(spark, sample_dir).documents()
        ).items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    scores = collect_by_doc_id(queries.language_model_scores(spark, sample_dir))
    for doc_id, text in texts.items():
        assert get_score_fields(scores[doc_id]) == reference.scores(text)
        assert scores[doc_id].held_out == (doc_id in held_out_ids)
    assert {row.train_tokens for row in scores.values()} == {reference.tokens.total()}
    assert (
        sum(scores[doc_id].score - scores[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(
    spark, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(
            hash_arrays,
            "_store",
            lambda path: (fs.SubTreeFileSystem(path, fs.LocalFileSystem()), "t"),
        )
    hashes = arrays.splitmix64(np.arange(6000))
    values = np.stack([np.arange(6000) % 300 + 1, np.full(6000, 1 << 40)])
    values[:, 5000:] = 0
    indices_by_shard = (
        np.flatnonzero(hash_arrays.shard_of(hashes[:5000], 3) == shard_id)
        for shard_id in range(3)
    )
    files = tuple(
        hash_arrays.write_shard(
            str(tmp_path), 3, hashes[indices], values[:, indices], True
        )
        for indices in indices_by_shard
    )
    assert (
        hash_arrays.HashTable(str(tmp_path), files, width=2, shards=3).lookup(hashes)
        == values
    ).all()


@pytest.mark.parametrize("file_bytes, fewest, most", [(1 << 20, 4, 4), (12_000, 6, 25)])
def test_shards_are_compacted_into_files_of_bounded_size(
    spark, tmp_path, monkeypatch, file_bytes, fewest, most
):
    monkeypatch.setattr(hash_arrays, "_FEW_FILES", 3)
    monkeypatch.setattr(hash_arrays, "_FILE_BYTES", file_bytes)
    hashes = arrays.splitmix64(np.arange(9000))
    builder = hash_arrays.HashTableBuilder(Folder(spark, str(tmp_path)), "counts")
    shard_ids = hash_arrays.shard_of(hashes, 50)
    # Cover empty shards at the start, between non-empty shards and in their own file, plus varying value widths.
    non_empty_shards = [shard_id for shard_id in range(48) if shard_id % 5]
    values = np.stack([np.arange(9000) % 7 + 1, 1 << shard_ids]) * np.isin(
        shard_ids, non_empty_shards
    )
    files = [None] * 50
    for shard_id in non_empty_shards:
        mask = shard_ids == shard_id
        files[shard_id] = hash_arrays.write_shard(
            builder.folder, 50, hashes[mask], values[:, mask], True
        )
    table = builder.finish(files, 2)
    assert (table.lookup(hashes) == values).all()
    assert fewest <= len(table.files) <= most
    assert {file.name for file in tmp_path.rglob("*.arrow")} == set(table.files) - {
        None
    }


def test_serialization_preserves_arbitrary_keys_and_large_counts():
    key_counts = np.array([[-1, 0, -1, 1 << 62], [1 << 40, 0, 5, 0], [0, 0, 0, 0]])
    partitions = [
        tallies._deserialize_tally(payload)
        for payload in tallies.partition_tally(key_counts, 1, [2])["parcel"].to_pylist()
    ]
    assert sorted(np.hstack(partitions).T.tolist()) == [
        [-1, (1 << 40) + 5, 0],
        [0, 0, 0],
        [1 << 62, 0, 0],
    ]


def test_shuffle_fan_out_is_bounded_for_large_shard_counts():
    key_counts = np.stack([np.arange(100_000), np.ones(100_000, np.int64)])
    assert tallies.route(tallies.FAN_OUT) == [tallies.FAN_OUT]
    assert tallies.route(1_000_000) == [1000, 1_000_000]
    assert len(tallies.partition_tally(key_counts, 1, tallies.route(1_000_000))) == 1000
