"""Texts inside a task: cut into blocks of bounded size, and read as words or as code points."""

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import arrays
from shoptrail.llm.workers import ship_library

# A task works on this much text at a time. A longer text is a block of its own.
BLOCK_BYTES = 1 << 20

# What a row weighs beside its text, which bounds the number of short rows in a block.
_ROW_BYTES = 512


def _bytes_matching(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# The two definitions of a word, as tables that map the bytes of words to 1 and all others to 0.
NON_SPACE = _bytes_matching(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _bytes_matching(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(column: Column | str = "text") -> Column:
    """A text as valid UTF-8, and empty if it is null."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function from ``compute``, which turns a block of texts into one value per text."""
    ship_library()

    def by_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_block_slices(texts, block_bytes):
                yield compute(texts[block])

    by_block.__name__ = compute.__name__
    function = F.arrow_udf(by_block, result_type)
    return lambda column: function(sanitize_text(column))


def flat_map_texts(
    documents: DataFrame,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows that ``compute`` makes of each block of ``doc_id`` and ``text``, such as partial counts."""
    ship_library()

    def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], block_bytes):
                yield compute(batch[block])

    by_block.__name__ = compute.__name__
    rows = documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return rows.mapInArrow(by_block, schema)


def select_result_fields(documents: DataFrame, result: Column) -> DataFrame:
    """``doc_id`` and the fields of the struct ``result``."""
    return documents.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Consecutive slices of about ``block_bytes`` each."""
    return arrays.batches(pc.binary_length(texts).to_numpy() + _ROW_BYTES, block_bytes)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow struct array with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries, end to end, and their bounds."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_raw_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def wrap_texts(texts: pa.Array, before: str, after: str) -> pa.Array:
    """Each text with a prefix and a suffix."""
    return pc.binary_join_element_wise(
        pa.scalar(before, texts.type), pa.scalar(after, texts.type), texts
    )


@dataclass(frozen=True)
class Words:
    """The words of a block, with A-Z in lower case. ``bounds`` tells which belong to each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        data, text_bounds = to_raw_bytes(wrap_texts(texts, " ", ""))
        # The padding ends the last word, and lets ``hashes`` read eight bytes from anywhere in it.
        padded = data.tobytes().lower() + b" " * 8
        inside = np.frombuffer(padded.translate(word_bytes), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts = edges[::2] + 1
        bounds = np.searchsorted(starts, text_bounds)
        return cls(
            np.frombuffer(padded, np.uint8), starts, edges[1::2] - edges[::2], bounds
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, computed from eight bytes at a time."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hashed(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            return arrays.hash_columns(
                [eights[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)], left]
            )

        hashes = hashed(self.starts, self.lengths)
        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * arrays.concat_ranges(1, further)
        np.add.at(
            hashes,
            word,
            hashed(self.starts[word] + skipped, self.lengths[word] - skipped),
        )
        return hashes

    def frequencies(
        self, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each distinct word of each text: the text, one of the word's positions, and its count."""
        texts = arrays.owners(self.counts)
        keys = hashes + texts.astype(np.uint64)
        order = np.argsort(keys)
        runs = arrays.run_bounds(keys[order])
        positions = order[runs[:-1]]
        return texts[positions], positions, np.diff(runs)

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """The bytes of the words at these positions."""
        lengths = self.lengths[positions]
        return from_raw_bytes(
            self.data[arrays.concat_ranges(self.starts[positions], lengths)],
            arrays.bounds_of(lengths),
        )


class Kind(IntEnum):
    """What a character is. ``LETTER`` covers lower-case and caseless letters and their marks."""

    LETTER = 0
    CAPITAL = 1
    DIGIT = 2
    SPACE = 3
    LINE_END = 4
    PUNCTUATION = 5
    SYMBOL = 6


# The marks of ordinary prose; all other punctuation counts as symbols.
_PROSE_PUNCTUATION = ".,;:'\"-()–—‘’“”«»、。，"


@cache
def character_kinds() -> np.ndarray:
    """The ``Kind`` of every code point."""
    by_class = {"L": Kind.LETTER, "M": Kind.LETTER, "N": Kind.DIGIT, "Z": Kind.SPACE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kind_of = cache(
        lambda name: (
            Kind.CAPITAL if name == "Lu" else by_class.get(name[0], Kind.SYMBOL)
        )
    )
    kinds = np.fromiter(map(kind_of, categories), np.uint8)
    for characters, kind in (
        ("\t\v\f\r", Kind.SPACE),
        ("\n", Kind.LINE_END),
        (_PROSE_PUNCTUATION, Kind.PUNCTUATION),
    ):
        kinds[list(map(ord, characters))] = kind
    return kinds


@cache
def folded_letters() -> np.ndarray:
    """For every code point: a letter's lower case, a space for any white space, and otherwise 0."""
    kinds = character_kinds()
    folded = np.where(kinds <= Kind.CAPITAL, np.arange(len(kinds), dtype=np.uint32), 0)
    capitals = np.flatnonzero(kinds == Kind.CAPITAL)
    folded[capitals] = [ord(chr(capital).lower()[0]) for capital in capitals]
    folded[(kinds == Kind.SPACE) | (kinds == Kind.LINE_END)] = ord(" ")
    return folded


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a block, end to end, and the bounds of its texts."""
    data, _ = to_raw_bytes(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return points, arrays.bounds_of(pc.utf8_length(texts).to_numpy())
