"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is compatible:
encoding the pair's text on its own yields the same two pieces. Each prefix of a text therefore has
one possible last piece. An Aho-Corasick automaton finds the pieces that end at each position, the
one compatible with the preceding piece is stored, and the ids are recovered by backtracking.

Texts are first split wherever no piece could span two adjacent bytes. The resulting segments,
mostly words, can be encoded independently, so a task encodes each distinct segment once.
"""

import codecs
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import arrays
from shoptrail.llm.text import (
    from_raw_bytes,
    select_result_fields,
    to_raw_bytes,
    make_struct_array,
    wrap_texts,
    make_text_udf,
)
from shoptrail.llm.workers import share, ship_library

# The symbol that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "▁"

# Per-worker cache limits: pair compatibility results, encoded segments, and segment length in characters.
_PAIR_CACHE_SIZE = 600_000
_SEGMENT_CACHE_SIZE = 170_000
_MAX_CACHED_SEGMENT_LENGTH = 32

# Encodes differently under any model type or normalization that this module doesn't support.
_VALIDATION_TEXT = "  Unbelievably  internationalized\tﬁ ＡÅ é 12345 \U0001f9ff\n "

_REPLACE_EACH_BYTE = "shoptrail.replace_each_byte"
codecs.register_error(_REPLACE_EACH_BYTE, lambda error: ("�", error.start + 1))


def encode(
    documents: DataFrame, model_path: str, begin_and_end: bool = True
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and the same token ``ids`` as the sentencepiece library.

    Null or empty text yields only the BOS and EOS ids. The model is read on the driver and sent to the
    executors. Raises ``ValueError`` unless it is a BPE model with byte fallback and no normalization.
    """
    model = share(_load_validated_model(model_path))

    def encode_pieces(texts: pa.Array) -> pa.Array:
        ids, bounds = _get_codec(model.value).encode(texts, begin_and_end)
        return pa.ListArray.from_arrays(bounds, ids.astype(np.int32))

    return documents.select(
        "doc_id", make_text_udf(encode_pieces, "array<int>")("text").alias("ids")
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each ``ids`` array, returning ``doc_id`` and ``text``.

    Null arrays decode to an empty string and null ids are skipped. Each byte id that isn't part of a
    valid UTF-8 character decodes to U+FFFD. An id outside the vocabulary raises an error.
    """
    model = share(_load_validated_model(model_path))
    ship_library()

    @F.arrow_udf("string")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        bounds = arrays.bounds_of(ids.value_lengths().fill_null(0).to_numpy())
        return _get_codec(model.value).decode(ids.flatten().to_numpy(), bounds)

    return encoded.select("doc_id", decode_pieces(F.array_compact("ids")).alias("text"))


def round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in one pass, packing the ids in the format that training data loaders read.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers, including
    BOS and EOS), the ``decoded`` text, and ``lossless`` (whether the decoded text equals the original).
    """
    model = share(_load_validated_model(model_path))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(model.value)
        ids, bounds = codec.encode(texts, begin_and_end=True)
        decoded = codec.decode(ids, bounds)
        packed = from_raw_bytes(ids.astype("<u4").view(np.uint8), 4 * bounds).cast(
            pa.binary()
        )
        lossless = pc.equal(decoded, texts)
        return make_struct_array(
            n_tokens=np.diff(bounds),
            packed_ids=packed,
            decoded=decoded,
            lossless=lossless,
        )

    schema = "n_tokens long, packed_ids binary, decoded string, lossless boolean"
    return select_result_fields(
        documents, make_text_udf(encode_and_decode, schema)("text")
    )


class PieceCodec:
    """Encodes and decodes batches of texts. The sentencepiece library is used only to read the vocabulary."""

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        self._size = len(vocabulary)
        self._begin = vocabulary.bos_id()
        self._end = vocabulary.eos_id()
        self._pieces = [
            vocabulary.id_to_piece(id_).replace(SPACE_MARK, " ")
            for id_ in range(self._size)
        ]
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._automaton = ahocorasick.Automaton()
        self._opens_word = np.zeros(self._size, bool)
        # Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        surfaces = []
        for id_, piece in enumerate(self._pieces):
            if vocabulary.is_byte(id_):
                surface = bytes.fromhex(piece[3:-1])
                self._byte_ids[surface[0]] = id_
            elif vocabulary.is_control(id_) or vocabulary.is_unknown(id_):
                surface = vocabulary.decode([id_]).encode()
            else:
                surface = piece.encode()
                self._scores[piece] = vocabulary.get_score(id_)
                self._automaton.add_word(piece, (id_, len(piece)))
                self._opens_word[id_] = piece.startswith(" ")
                self._joinable[list(surface[:-1]), list(surface[1:])] = True
            surfaces.append(surface)
        if (
            len(self._byte_ids) < 256
            or not set("".join(self._scores)) <= self._scores.keys()
        ):
            raise ValueError(
                "the model needs byte fallback, and a piece for each character of its pieces"
            )
        self._automaton.make_automaton()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._pair_memo: dict[int, bool] = {}
        self._segment_memo: dict[str, bytes] = {}

    def encode(
        self, texts: pa.Array, begin_and_end: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        prefixed = wrap_texts(pc.replace_substring(texts, SPACE_MARK, " "), " ", "")
        data, text_bounds = to_raw_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_bounds] = True
        split_points = np.flatnonzero(is_boundary)

        segments = from_raw_bytes(data, split_points).dictionary_encode()
        distinct = segments.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        get_cached = self._segment_memo.get
        encoded = pa.array(
            [get_cached(seg) or self._encode_segment(seg) for seg in distinct],
            pa.large_binary(),
        )
        packed, segment_bounds = to_raw_bytes(encoded.take(segments.indices))
        ids = packed.view(np.uint32)
        bounds = segment_bounds[np.searchsorted(split_points, text_bounds)] // 4
        if not begin_and_end:
            return ids, bounds
        bos_eos_ids = np.tile([self._begin, self._end], len(texts))
        return np.insert(
            ids, np.repeat(bounds, 2)[1:-1], bos_eos_ids
        ), bounds + 2 * np.arange(len(bounds))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each list of ids to text, stripping the leading space that encoding adds."""
        data, id_bounds = to_raw_bytes(self._surfaces.take(ids))
        starts = id_bounds[bounds[:-1]]
        ends = id_bounds[bounds[1:]]
        non_empty = starts < ends
        first_visible = np.searchsorted(id_bounds, starts[non_empty], "right") - 1
        starts[non_empty] += self._opens_word[ids[first_visible]]
        texts = [
            str(data[start:end], "utf-8", _REPLACE_EACH_BYTE)
            for start, end in zip(starts, ends)
        ]
        return pa.array(texts, pa.string())

    def _encode_segment(self, segment: str) -> bytes:
        last_ids, ids, end = self._last_pieces(segment), array("I"), len(segment)
        while end:
            if last_ids[end] == self._size:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(segment[end].encode())
                )
            else:
                ids.append(last_ids[end])
                end -= len(self._pieces[last_ids[end]])
        packed = ids[::-1].tobytes()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            _cache_put(self._segment_memo, segment, packed, _SEGMENT_CACHE_SIZE)
        return packed

    def _last_pieces(self, segment: str) -> list[int]:
        """Return the id of the last piece of each prefix.

        The vocabulary size is the sentinel for a prefix that is empty or doesn't end in a piece.
        """
        sentinel = self._size
        get_cached = self._pair_memo.get
        last_ids = [sentinel] * (len(segment) + 1)
        resolved_position = -1
        for position, (id_, length) in self._automaton.iter(segment):
            if position == resolved_position:
                continue
            prev_id = last_ids[position + 1 - length]
            is_compatible = get_cached(prev_id * sentinel + id_)
            if is_compatible is None:
                is_compatible = self._are_compatible(prev_id, id_)
                _cache_put(
                    self._pair_memo,
                    prev_id * sentinel + id_,
                    is_compatible,
                    _PAIR_CACHE_SIZE,
                )
            if is_compatible:
                last_ids[position + 1], resolved_position = id_, position
        return last_ids

    def _are_compatible(self, left_id: int, right_id: int) -> bool:
        """Check whether BPE-merging the characters of two pieces, highest score first, reproduces those pieces."""
        pieces = [self._pieces[id_] for id_ in (left_id, right_id) if id_ < self._size]
        parts = list("".join(pieces))
        get_score = self._scores.get
        neg_inf = float("-inf")
        scores = [
            get_score(first + second, neg_inf)
            for first, second in zip(parts, parts[1:])
        ]
        while scores and (best_score := max(scores)) > neg_inf:
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], neg_inf)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], neg_inf)
        return parts == pieces


def _cache_put(cache: dict, key: object, value: object, max_size: int) -> None:
    if len(cache) >= max_size:
        cache.clear()
    cache[key] = value


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _load_validated_model(path: str) -> bytes:
    model = Path(path).read_bytes()
    ids, _ = _get_codec(model).encode(pa.array([_VALIDATION_TEXT]), begin_and_end=False)
    if ids.tolist() != SentencePieceProcessor(model_proto=model).encode(
        _VALIDATION_TEXT
    ):
        raise ValueError(
            f"{path} is not a BPE model that leaves its input unnormalized"
        )
    return model
