"""Test the pipeline on a synthetic corpus with known bad documents, and the jobs on empty or null-heavy tables."""

import random
import struct
import zlib

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shoptrail.llm import queries, simhash
from shoptrail.llm.tables import Corpus, default_tokenizer
from shoptrail.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    damaged,
    make_documents,
    insulting,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)

PIPELINE_JOBS = [
    queries.near_duplicates,
    queries.licence_scan,
    queries.language_model_scores,
    queries.languages,
    queries.token_counts,
    queries.quality_scores,
    queries.piece_round_trip,
    queries.toxicity_scores,
    queries.benchmark_overlap,
]

# Document IDs that each filter stage must drop.
PLANTED_IDS_BY_STAGE = {
    "toxicity": set(range(0, 40)),
    "quality": set(range(40, 80)),
    "near_duplicates": {201, 202},
    "decontamination": {110},
}


def make_pipeline_tables() -> tuple[list[tuple], list[tuple], list[tuple]]:
    rng = random.Random(0)
    texts = [generate_prose(rng, rng.randint(100, 200)) for _ in range(200)]
    texts[:80] = [insulting(rng, text) for text in texts[:40]] + [
        damaged(rng, text) for text in texts[40:80]
    ]
    benchmark_text = generate_prose(rng, 27)
    texts[110] += " " + benchmark_text
    # Add a clean near-duplicate of a toxic text (kept, as the toxic one is dropped first), an exact duplicate and a near-duplicate.
    texts += [generate_prose(rng, 400), texts[100], texts[100] + " Kaki tanu."]
    texts[0] = insulting(rng, texts[200])
    labels = [
        (
            doc_id,
            int(doc_id not in PLANTED_IDS_BY_STAGE["quality"]),
            int(doc_id in PLANTED_IDS_BY_STAGE["toxicity"]),
        )
        for doc_id in range(200)
        if doc_id % 5
    ]
    return (
        [(doc_id, text, "north") for doc_id, text in enumerate(texts)],
        labels,
        [(1, benchmark_text)],
    )


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("planted"), *make_pipeline_tables())


def test_pipeline_drops_expected_documents_per_stage_and_encodes_the_rest(
    spark, planted_dir, monkeypatch
):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(materialize(df)) or stage_outputs[-1],
    )
    encoded, expected = collect_by_doc_id(
        corpus_pipeline.run(spark, planted_dir)
    ), collect_by_doc_id(Corpus(spark, planted_dir).documents())
    for (stage_name, _), output in zip(corpus_pipeline.STAGES[:-1], stage_outputs):
        expected = {
            doc_id: row
            for doc_id, row in expected.items()
            if doc_id not in PLANTED_IDS_BY_STAGE[stage_name]
        }
        assert collect_by_doc_id(output) == expected, stage_name
    tokenizer = SentencePieceProcessor(model_file=default_tokenizer())
    token_ids = {
        doc_id: list(struct.unpack(f"<{row.n_tokens}I", row.packed_ids))
        for doc_id, row in encoded.items()
    }
    assert token_ids == {
        doc_id: tokenizer.encode(row.text, add_bos=True, add_eos=True)
        for doc_id, row in expected.items()
    }


def test_all_stages_handle_edge_cases_and_column_name_collisions(spark, planted_dir):
    documents = filtered = make_edge_case_documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, filtered, planted_dir))
        assert filtered.dtypes == documents.dtypes
    assert (
        corpus_pipeline.encode_pieces(spark, documents, planted_dir).count()
        == documents.count()
    )


@pytest.mark.parametrize(
    "job, folds, fold",
    [(queries.toxicity_scores, 5, 0), (queries.quality_scores, 4, 2)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, planted_dir, tmp_path, job, folds, fold
):
    documents, labels, benchmark = make_pipeline_tables()
    held_out_ids = {
        doc_id
        for doc_id, _, _ in labels
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    flipped_labels = [
        (doc_id, good ^ (doc_id in held_out_ids), toxic ^ (doc_id in held_out_ids))
        for doc_id, good, toxic in labels
    ]
    assert collect_by_doc_id(
        job(spark, write_corpus(tmp_path, documents, flipped_labels, benchmark))
    ) == collect_by_doc_id(job(spark, planted_dir))


@pytest.mark.parametrize("job", [*PIPELINE_JOBS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [], [], [])).collect() == []


def test_neighbour_counts_handle_empty_input(spark):
    assert (
        simhash.with_neighbour_counts(
            simhash.fingerprint_documents(make_documents(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "job", [queries.languages, queries.quality_scores, queries.toxicity_scores]
)
def test_classifiers_handle_nulls_and_conflicting_labels(spark, tmp_path, job):
    documents = [
        (doc_id, text, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    labels = [(doc_id, doc_id % 2, doc_id % 2) for doc_id in range(20)] + [
        (None, 1, 1),
        (5, 0, None),
        (6, None, 7),
    ]
    rows = job(
        spark, write_corpus(tmp_path, [*documents, (None, "no id", "a")], labels, [])
    ).collect()
    assert len(rows) == len(documents) + 1 and all(
        0 <= row.score <= 1 and row.held_out is not None for row in rows
    )
