"""Test subword encoding and cached token counts against the reference tokenizer libraries."""

import hashlib
import struct
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import arrays, pieces, queries, token_counts
from shoptrail.llm.tables import Corpus, default_tokenizer
from shoptrail.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    validate_edge_case_results,
)


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_tokenizer())


@cache
def codec() -> pieces.PieceCodec:
    return pieces.PieceCodec(Path(default_tokenizer()).read_bytes())


joined_pieces = st.lists(st.integers(3, 31_999), max_size=12).map(
    lambda ids: "".join(map(library().id_to_piece, ids))
)


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.text(" ▁\n\ra=-.*e", max_size=70) | joined_pieces,
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_sentencepiece(texts):
    flat_ids, offsets = codec().encode(pa.array(texts), begin_and_end=True)
    expected = library().encode(texts, add_bos=True, add_eos=True)
    assert [ids.tolist() for ids in np.split(flat_ids, offsets[1:-1])] == expected


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.integers(0, 280) | st.integers(0, 31_999) | st.just(28_705), max_size=8
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(sequences):
    flat_ids = np.array([token_id for ids in sequences for token_id in ids], np.int64)
    decoded = codec().decode(flat_ids, arrays.bounds_of(list(map(len, sequences))))
    assert decoded.to_pylist() == [library().decode(ids) for ids in sequences]


def test_encode_and_decode_handle_edge_cases(spark):
    encoded = pieces.encode(make_edge_case_documents(spark), default_tokenizer())
    encoded_rows = validate_edge_case_results(encoded)
    decoded_rows = validate_edge_case_results(
        pieces.decode(encoded, default_tokenizer())
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert encoded_rows[doc_id].ids == library().encode(
            text or "", add_bos=True, add_eos=True
        )
        assert decoded_rows[doc_id].text == (text or "").replace("▁", " ")


def test_decode_ignores_null_token_ids(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, array(NULL, 272)) AS rows(doc_id, ids)"
    )
    assert sorted(map(tuple, pieces.decode(df, default_tokenizer()).collect())) == [
        (1, ""),
        (2, "the"),
    ]


def test_tokenization_jobs_match_sentencepiece_on_sample_corpus(spark, sample_dir):
    digests, counts = (
        collect_by_doc_id(job(spark, sample_dir))
        for job in (queries.piece_round_trip, queries.token_counts)
    )
    for doc_id, row in collect_by_doc_id(Corpus(spark, sample_dir).documents()).items():
        ids = library().encode(row.text, add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library().decode(ids).encode()
        assert digests[doc_id][1:4] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
        assert counts[doc_id][1:4] == (
            len(row.text.encode()),
            len(ids) - 2,
            len(ids) - 2 > 4096,
        )


def test_tokenizers_sharing_a_cache_count_edge_cases_independently(spark, tmp_path):
    json_path = str(Path(default_tokenizer()).with_name("byte_bpe_50k.json"))
    bpe_tokenizer = tokenizers.Tokenizer.from_file(json_path)
    encoders = {
        default_tokenizer(): library().encode,
        json_path: partial(bpe_tokenizer.encode, add_special_tokens=False),
    }
    for path, encode in encoders.items():
        counts = validate_edge_case_results(
            count_tokens(make_edge_case_documents(spark), path, str(tmp_path))
        )
        for doc_id, text in enumerate(text or "" for text in EDGE_CASE_TEXTS):
            assert counts[doc_id][1:] == (len(text.encode()), len(encode(text)), False)


@pytest.mark.parametrize("broadcast_misses", [0, 100])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch, broadcast_misses
):
    monkeypatch.setattr(token_counts, "_BROADCAST_MISSES", broadcast_misses)

    def count_and_get_cache_hits(*texts: str | None) -> list[bool]:
        rows = sorted(
            count_tokens(
                make_documents(spark, texts), default_tokenizer(), str(tmp_path)
            ).collect()
        )
        assert [row.n_tokens for row in rows] == [
            len(library().encode(text or "")) for text in texts
        ]
        return [row.cached for row in rows]

    assert not any(
        count_and_get_cache_hits("one text", "one text", "one▁text", None, "")
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert count_and_get_cache_hits("one text", "One text", "one text ") == [
        True,
        False,
        False,
    ]
    cache_files = sorted(tmp_path.rglob("*.parquet"))
    assert all(count_and_get_cache_hits("One text", ""))
    assert (
        sorted(tmp_path.rglob("*.parquet")) == cache_files
        and spark.read.parquet(str(tmp_path)).count() == 4
    )
