"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from shoptrail.llm import arrays, jaccard, queries, signature_tree
from shoptrail.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from shoptrail.llm.signature_tree import Sets, find_similar_sets
from shoptrail.llm.tables import Corpus
from shoptrail.operators.skew import BROADCAST_SETTING
from shoptrail.session import create_child_session
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    tokenize,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_similar_pairs(
    sets: list[set], percent: int
) -> dict[tuple[int, int], float]:
    similarities = {}
    for (low, left), (high, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            similarities[high, low] = overlap / (len(left) + len(right) - overlap)
    return similarities


def brute_force_clusters(
    texts: list[str | None], similarity: Similarity
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    component, degree = list(range(len(texts))), [0] * len(texts)
    for pair in brute_force_similar_pairs(shingle_sets, similarity.percent):
        low, high = sorted(component[doc_id] for doc_id in pair)
        component = [low if label == high else label for label in component]
        for doc_id in pair:
            degree[doc_id] += 1
    return list(zip(range(len(texts)), map(len, shingle_sets), component, degree))


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate near-threshold edits, a chain of overlapping texts, exact duplicates and texts sharing a passage."""
    rng = random.Random(seed)
    texts = [None, "", " ", "One two", "one  TWO", "one two three"]
    for length in (6, 30, 90, 200):
        words = generate_prose(rng, length).split()
        for _ in range(25):
            edited = [word if rng.random() > 0.015 else "edit" for word in words]
            texts.append(" ".join(edited[rng.randrange(1 + length // 12) :]))
    chain_words = generate_prose(rng, 200).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 4)]
    passage = generate_prose(rng, 60)
    texts += [
        f"{passage} {generate_prose(rng, rng.randrange(1, 30))}" for _ in range(50)
    ] + [passage] * 60
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "most_bits", [1 << 27, 1], ids=["a bit per token", "folded bitmaps"]
)
@pytest.mark.parametrize("percent", [30, 85, 100])
def test_signature_tree_matches_brute_force(monkeypatch, most_bits, percent):
    monkeypatch.setattr(signature_tree, "_MOST_BITS", most_bits)
    monkeypatch.setattr(signature_tree, "_STEP_WORDS", 2000)
    rng = random.Random(percent)
    bases = [rng.sample(range(600), rng.randint(1, 150)) for _ in range(12)]
    token_sets = [
        {token for token in base if rng.random() > 0.05} | {base[0]}
        for base in bases * 9
    ]
    sets = Sets.of(
        np.array([token for tokens in token_sets for token in tokens]),
        arrays.bounds_of(list(map(len, token_sets))),
    )
    expected = sorted(brute_force_similar_pairs(token_sets, percent))
    set_ids = np.arange(len(token_sets))

    def find_pairs(left, right):
        chunks = find_similar_sets(sets, left, right, percent)
        return sorted(
            (max(pair), min(pair))
            for left_ids, right_ids, _ in chunks
            for pair in zip(left_ids, right_ids)
        )

    assert find_pairs(set_ids, None) == expected
    assert find_pairs(set_ids[:30], set_ids[30:]) == [
        (high, low) for high, low in expected if low < 30 <= high
    ]


def test_signature_tree_prunes_most_dissimilar_pairs(monkeypatch):
    comparison_counts = []
    count_bits = signature_tree._set_bits
    monkeypatch.setattr(
        signature_tree,
        "_set_bits",
        lambda rows: comparison_counts.append(len(rows)) or count_bits(rows),
    )
    duplicated_tokens = np.concatenate(
        [np.arange(20) + 20 * (set_id // 2) for set_id in range(400)]
    )
    chunks = find_similar_sets(
        Sets.of(duplicated_tokens, np.arange(401) * 20), np.arange(400), None, 80
    )
    assert sum(len(left_ids) for left_ids, _, _ in chunks) == 200
    assert sum(comparison_counts) < 400 * 399 / 2 / 20


@pytest.mark.parametrize(
    "similarity, most_common",
    [
        (Similarity(4, 85), 10**6),
        (Similarity(5, 80, 20_000), 0),
        (Similarity(2, 60, 30_000), 150),
    ],
    ids=["one tile", "tiles and no common shingles", "tiles and some common shingles"],
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity, most_common):
    monkeypatch.setattr(jaccard, "_MOST_COMMON_SHINGLES", most_common)
    texts = make_near_duplicate_texts(similarity.percent)
    clusters = near_duplicate_groups(make_documents(spark, texts), similarity)
    assert sorted(map(tuple, clusters.collect())) == brute_force_clusters(
        texts, similarity
    )


def test_disabling_link_counts_does_not_change_clusters(spark):
    texts = make_near_duplicate_texts(2)
    similarity = Similarity(4, 85, tile_bytes=6_000)
    clusters = near_duplicate_groups(
        make_documents(spark, texts), similarity, count_links=False
    )
    assert sorted(map(tuple, clusters.collect())) == [
        row[:3] for row in brute_force_clusters(texts, similarity)
    ]


def test_large_cluster_has_bounded_replication_across_tasks(spark, monkeypatch):
    assignment_dfs = []
    original_forest = jaccard._Corpus.forest
    monkeypatch.setattr(
        jaccard._Corpus,
        "forest",
        lambda corpus, df: assignment_dfs.append(df) or original_forest(corpus, df),
    )
    base_text = generate_prose(random.Random(0), 60)
    near_duplicates = make_documents(spark, (f"{base_text} {i}" for i in range(3000)))
    deduplicated = drop_near_duplicates(near_duplicates, Similarity(tile_bytes=50_000))
    assert [row.doc_id for row in deduplicated.collect()] == [0]
    assert sum(row.reach for df in assignment_dfs for row in df.collect()) < 3 * 3000


def test_similar_pairs_covers_distinct_texts_and_links_duplicates_to_first_occurrence(
    spark,
):
    # The first appended text shares 4 of 5 shingles with the second (exactly the threshold) and 4 of 6 with the third.
    texts = [
        *make_near_duplicate_texts(1),
        "a b c d e f g h",
        "a b c d e f g h i",
        "z y a b c d e f g h",
    ]
    shingle_sets = [shingles(text, 5) for text in texts]
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    pairs = brute_force_similar_pairs(shingle_sets, 80).items()
    expected = [
        (high, low, score)
        for (high, low), score in pairs
        if canonical_ids[low] == low and canonical_ids[high] in (high, low)
    ]
    assert (len(texts) - 2, len(texts) - 3, 0.8) in expected
    assert sorted(
        map(tuple, similar_pairs(make_documents(spark, texts)).collect())
    ) == sorted(expected)


def test_edge_cases_form_singleton_clusters_and_ids_are_deduplicated(spark):
    rows = near_duplicate_groups(make_edge_case_documents(spark)).collect()
    assert sorted(
        tuple(row) for row in rows if row.doc_id is not None
    ) == brute_force_clusters(EDGE_CASE_TEXTS, Similarity())
    assert [tuple(row) for row in rows if row.doc_id is None] == [(None, 1, None, 0)]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    documents = make_edge_case_documents(spark)
    duplicate = documents.filter("doc_id = 5").withColumn(
        "doc_id", documents.doc_id + 100
    )
    deduplicated = drop_near_duplicates(documents.union(duplicate))
    assert deduplicated.dtypes == documents.dtypes
    assert sorted(deduplicated.collect(), key=str) == sorted(
        set(documents.collect()), key=str
    )


def test_deduplication_matches_brute_force_when_ids_exceed_broadcast_threshold(spark):
    texts = make_near_duplicate_texts(3)
    session = create_child_session(spark, {BROADCAST_SETTING: "10"})
    deduplicated = drop_near_duplicates(make_documents(session, texts))
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(
        {row[2] for row in brute_force_clusters(texts, Similarity())}
    )


def test_near_duplicates_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = [
        row.text
        for _, row in sorted(
            collect_by_doc_id(Corpus(spark, sample_dir).documents()).items()
        )
    ]
    clusters = queries.near_duplicates(spark, sample_dir)
    assert sorted(map(tuple, clusters.collect())) == brute_force_clusters(
        texts, Similarity(4, 85)
    )
