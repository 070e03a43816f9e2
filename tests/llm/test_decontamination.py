"""Test the Wu-Manber search against a brute-force sliding-window search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import queries, wu_manber
from shoptrail.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from shoptrail.llm.text import Words
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    validate_edge_case_results,
    generate_prose,
    tokenize,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_search(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, list[int], list[str]]:
    words = tokenize(text, WORD_PATTERN)
    hits = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text, WORD_PATTERN)
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in windows:
                hits.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hits), sorted(map(str, matched_ids - {None}))


def assert_search_matches_reference(texts: list[str], items: list[tuple], window: int):
    item_ids, item_texts = (pa.array(column, pa.string()) for column in zip(*items))
    actual = (
        BenchmarkIndex(item_ids, item_texts, window).search(pa.array(texts)).to_pylist()
    )
    expected = [reference_search(text, items, window) for text in texts]
    assert [
        (row["n_words"], row["hits"], sorted(row["items"])) for row in actual
    ] == expected


def random_short_text(rng: random.Random, max_words: int) -> str:
    return "".join(
        rng.choice("abAé") + rng.choice([" ", ", ", "_"])
        for _ in range(rng.randint(0, max_words))
    )


@pytest.mark.parametrize("window", [1, 2, 5, 10])
@pytest.mark.parametrize("seed", range(4))
def test_shifts_never_skip_a_match(window, seed):
    rng = random.Random(seed)
    items = [
        (rng.choice([None, *"0123456"]), random_short_text(rng, 25)) for _ in range(10)
    ]
    assert_search_matches_reference(
        [random_short_text(rng, 300) for _ in range(20)], items, window
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    assert_search_matches_reference(
        ["one two three four", "one two tree", "three"],
        [("1", "two three"), ("2", "x y z")],
        10,
    )


def test_search_skips_most_positions_in_clean_text(monkeypatch):
    rng = random.Random(0)
    probe_counts = []
    original_block_hashes = wu_manber._block_hashes
    index = BenchmarkIndex(pa.array(["1"]), pa.array([generate_prose(rng, 500)]), 10)
    monkeypatch.setattr(
        wu_manber,
        "_block_hashes",
        lambda *args: probe_counts.append(len(args[1])) or original_block_hashes(*args),
    )
    index.search(pa.array([generate_prose(rng, 20_000)]))
    assert sum(probe_counts) < 20_000 / 6


@pytest.mark.parametrize("part_bytes", [1 << 20, 40])
def test_edge_cases_match_reference_regardless_of_benchmark_partitioning(
    spark, part_bytes
):
    long_item = " ".join(f"W{i}" for i in range(9960, 9973))
    items = [
        (2, "X!"),
        (10, "x"),
        (10, "x"),
        (3, None),
        (4, "..."),
        (None, "12345"),
        (5, long_item),
        (6, "w1 w2"),
    ]
    documents = make_edge_case_documents(spark)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = validate_edge_case_results(
        find_contamination(documents, benchmark, part_bytes=part_bytes)
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        hits = [
            position
            for span in rows[doc_id].spans
            for position in range(span.start, span.end)
        ]
        assert (rows[doc_id].n_words, hits, rows[doc_id].item_ids) == reference_search(
            text, items, 10
        )
        assert rows[doc_id].n_hit == len(hits)
    assert rows[3].item_ids == ["10", "2"]
    clean_rows = {
        doc_id: row
        for doc_id, row in collect_by_doc_id(documents).items()
        if not rows[doc_id].n_hit
    }
    assert (
        collect_by_doc_id(
            drop_contaminated(documents, benchmark, part_bytes=part_bytes)
        )
        == clean_rows
    )


def test_empty_benchmark_produces_no_matches(spark):
    benchmark = make_documents(spark, []).toDF("item_id", "text")
    assert tuple(
        find_contamination(make_documents(spark, ["two words"]), benchmark).first()
    ) == (0, 2, 0, [], [])


def test_benchmark_overlap_matches_sql_on_sample_corpus(spark, sample_dir):
    result = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(result, queries.BENCHMARK_OVERLAP_SQL, sample_dir)
    assert not result.filter("contaminated").isEmpty()
