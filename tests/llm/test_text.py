"""Test word tokenization, hashing and training data sampling."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.llm.simhash import simhash
from shoptrail.llm.text import ALPHANUMERIC, NON_SPACE, Words, iter_block_slices
from shoptrail.llm.training import SampleSize, collect_labelled_sample
from tests.llm.corpora import make_documents, tokenize


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAb1_ \t\n\x00é中", max_size=40), min_size=1, max_size=6))
def test_tokenization_matches_regex_and_hashes_identify_words(texts):
    for char_table, pattern in (
        (NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = Words.split(pa.array(["skipped", *texts])[1:], char_table)
        expected = [tokenize(text, pattern) for text in texts]
        encoded_words = [word.encode() for tokens in expected for word in tokens]
        assert words.counts.tolist() == list(map(len, expected))
        assert words.spelled(slice(None)).to_pylist() == encoded_words
        hashes = words.hashes().tolist()
        assert (
            len(set(zip(encoded_words, hashes)))
            == len(set(encoded_words))
            == len(set(hashes))
        )


def test_block_slices_cover_all_texts_and_isolate_oversized_text():
    slices = list(iter_block_slices(pa.array(["a", "b", "c" * 5000, "d"]), 2000))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 4)]


def test_invalid_utf8_is_read_as_replacement_character(spark):
    invalid_hash, replacement_hash = (
        spark.range(1)
        .select(simhash(F.expr("string(X'61FF')")), simhash(F.lit("a�")))
        .first()
    )
    assert invalid_hash == replacement_hash


def test_sample_respects_size_limits_and_is_independent_of_partitioning(spark):
    documents = make_documents(
        spark, [f"text {doc_id:05d}" for doc_id in range(200)] + [None, "x" * 500]
    )
    labels = spark.range(300).selectExpr("id AS doc_id", "nullif(id % 3, 2) AS kind")
    row_limited = collect_labelled_sample(
        documents, labels, "kind", SampleSize(rows=10, text_bytes=900)
    )
    byte_limited = collect_labelled_sample(
        documents.union(documents), labels.union(labels), "kind", SampleSize(100, 100)
    )
    assert (
        row_limited.classes == [0, 1]
        and sorted(row_limited.labels) == [0] * 5 + [1] * 5
    )
    assert row_limited.texts == byte_limited.texts
    assert (
        row_limited.class_sizes.tolist()
        == byte_limited.class_sizes.tolist()
        == [68, 67]
    )
