"""Test SimHash fingerprints against a reference implementation, and block tables against a brute-force search."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from shoptrail.llm import simhash
from shoptrail.llm.text import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    validate_edge_case_results,
    generate_prose,
    tokenize,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def voted(text: str | None) -> int:
    counts, votes = Counter(tokenize(text)), [0] * 64
    for (word, count), word_hash in zip(
        counts.items(), Words.split(pa.array([" ".join(counts)])).hashes().tolist()
    ):
        weight = min(len(word.encode()), 8) ** 2 * count.bit_length()
        votes = [
            vote + (weight if word_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def make_clustered_fingerprints() -> list[int]:
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(5)] * 60
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in centres
    )
    return [to_signed_int64(centre ^ mask) for centre, mask in zip(centres, flip_masks)]


def test_edge_case_fingerprints_match_reference(spark):
    rows = validate_edge_case_results(
        simhash.fingerprint_documents(make_edge_case_documents(spark))
    )
    assert [rows[doc_id].fingerprint for doc_id in range(len(EDGE_CASE_TEXTS))] == list(
        map(voted, EDGE_CASE_TEXTS)
    )
    assert rows[0].fingerprint == 0


def test_hamming_distance_grows_with_fraction_of_text_changed():
    rng, mean_distances = random.Random(0), [0, 0, 0]
    for _ in range(20):
        text, replacement = generate_prose(rng, 400), generate_prose(rng, 400)
        edited_texts = [
            text[: int(len(text) * keep_ratio)]
            + replacement[int(len(replacement) * keep_ratio) :]
            for keep_ratio in (0.99, 0.5, 0)
        ]
        original, *edited = simhash.fingerprint_block(
            pa.array([text, *edited_texts])
        ).to_pylist()
        mean_distances = [
            acc + distance(original, fingerprint) / 20
            for acc, fingerprint in zip(mean_distances, edited)
        ]
    assert mean_distances[0] < 4 < 15 < mean_distances[1] < 25 < mean_distances[2]


@pytest.mark.parametrize(
    "radius, tile_rows, rows",
    [(0, 4096, 1), (3, 4096, 10**9), (3, 7, 1), (6, 16, 10**4)],
)
def test_block_tables_find_every_pair_once(spark, monkeypatch, radius, tile_rows, rows):
    masks = simhash.table_masks(radius, rows)
    monkeypatch.setattr(simhash, "table_masks", lambda *_: masks)
    fingerprints = make_clustered_fingerprints()
    df = spark.createDataFrame(pa.table({"fingerprint": [*fingerprints, None]}))
    pairs = (
        (left, right, distance(left, right))
        for left, right in combinations(sorted(set(fingerprints)), 2)
    )
    actual = simhash.find_near_fingerprints(df, radius, tile_rows).collect()
    assert sorted(map(tuple, actual)) == [pair for pair in pairs if pair[2] <= radius]


def test_blocking_key_length_grows_with_corpus_size():
    min_key_bits = [
        min(distance(int(mask), 0) for mask in simhash.table_masks(3, n_rows))
        for n_rows in (10**3, 10**10)
    ]
    assert min_key_bits[0] == 16 and 10**10 / 2 ** min_key_bits[1] < 1000


def test_neighbour_counts_include_exact_duplicates(spark):
    fingerprints = make_clustered_fingerprints()
    df = spark.createDataFrame(
        pa.table(
            {
                "fingerprint": [*fingerprints, None],
                "n_near": ["old"] * (len(fingerprints) + 1),
            }
        )
    )
    expected = [
        (left, sum(distance(left, right) <= 3 for right in fingerprints) - 1)
        for left in fingerprints
    ]
    assert Counter(map(tuple, simhash.with_neighbour_counts(df).collect())) == Counter(
        [*expected, (None, 0)]
    )
