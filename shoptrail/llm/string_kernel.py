"""The gap-weighted subsequence kernel (Lodhi et al., 2002) on words, and its Nystrom features.

Two words are similar if they share subsequences of three symbols. Subsequences need not be
contiguous: each skipped symbol multiplies the occurrence's weight by ``DECAY``. Words are padded
with start and end markers, and the kernel is normalized so that self-similarity is 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from shoptrail.llm import arrays
from shoptrail.llm.text import (
    from_raw_bytes,
    code_points,
    folded_letters,
    to_raw_bytes,
    wrap_texts,
)

DECAY = 0.6

# The alphabet: two boundary markers, a-z, and shared buckets that all other letters map to by modulo.
_START = 0
_END = 1
FIRST_LETTER = 2
_FIRST_SHARED = 28
_SYMBOLS = 64
_SPACE, _SKIPPED = 254, 255

# Longer words are split into sliding windows of this length with 50% overlap.
_WINDOW = 20

# A run of at least this many single letters is merged into one word.
_MIN_SPELLED_OUT_LETTERS = 3

# Maximum number of subsequence occurrences expanded per chunk.
_CHUNK_SIZE = 1 << 17


def kernel_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize a block of texts, returning the words as symbol strings and each text's word offsets.

    Case and non-letters are ignored, so ``I.d.i.o.t`` and ``i d i o t`` both normalize to ``idiot``.
    """
    points, offsets = code_points(wrap_texts(texts, " ", ""))
    symbols = _symbol_table().take(points)
    keep_mask = symbols != _SKIPPED
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    symbols = np.append(symbols[keep_mask], np.uint8(_SPACE))
    in_word = symbols != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    lengths = edges[1::2] - edges[::2]
    text_idx = arrays.owners(np.diff(np.searchsorted(edges[::2], offsets)))

    run_offsets = arrays.run_bounds(np.where(lengths == 1, text_idx, -1))
    run_lengths = np.diff(run_offsets)
    is_spelled_out = (lengths[run_offsets[:-1]] == 1) & (
        run_lengths >= _MIN_SPELLED_OUT_LETTERS
    )
    is_word_start = np.ones(len(lengths) + 1, bool)
    is_word_start[
        arrays.concat_ranges(
            run_offsets[:-1][is_spelled_out] + 1, run_lengths[is_spelled_out] - 1
        )
    ] = False
    words, text_idx = _windows(
        symbols[in_word],
        arrays.bounds_of(lengths)[is_word_start],
        text_idx[is_word_start[:-1]],
    )
    return words, np.searchsorted(text_idx, np.arange(len(texts) + 1))


@dataclass(frozen=True)
class Landmarks:
    """Nystrom features: similarities to landmark words, whitened so that dot products approximate the kernel."""

    row_of: np.ndarray
    profiles: np.ndarray
    whitening: np.ndarray

    @classmethod
    def at(cls, words: pa.Array) -> "Landmarks":
        """Fit on landmark words. ``profiles`` has a column per landmark, a leading zero row, and a row per subsequence."""
        is_present = np.zeros(_SYMBOLS**3, bool)
        for _, subsequences, _ in _iter_subsequences(words):
            is_present[subsequences] = True
        row_of = np.cumsum(is_present) * is_present
        profiles = np.zeros((row_of.max() + 1, len(words)), np.float32)
        for word_indices, subsequences, weights in _iter_subsequences(words):
            np.add.at(profiles, (row_of[subsequences], word_indices), weights[:, None])
        profiles /= norms(words)
        eigenvalues, eigenvectors = np.linalg.eigh(
            (profiles.T @ profiles).astype(np.float64)
        )
        is_stable = eigenvalues > 1e-4
        return cls(
            row_of,
            profiles,
            (eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])).astype(
                np.float32
            ),
        )

    def likeness(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the words and the landmarks."""
        kernel = np.empty((len(words), self.profiles.shape[1]), np.float32)
        for word_indices, subsequences, weights in _iter_subsequences(words):
            for word_idx, rows in zip(word_indices, self.row_of[subsequences.T]):
                kernel[word_idx] = weights @ self.profiles[rows]
        return kernel / norms(words)[:, None]

    def features(self, words: pa.Array) -> np.ndarray:
        """Return the feature matrix, with one row per word."""
        return self.likeness(words) @ self.whitening

    def subsequence_weights(self, feature_weights: np.ndarray) -> np.ndarray:
        """Convert linear feature weights to one weight per subsequence, for use with ``project``."""
        return (self.profiles @ (self.whitening @ feature_weights).astype(np.float32))[
            self.row_of
        ]


def project(words: pa.Array, subsequence_weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum over each word's subsequences.

    Dividing by ``norms`` gives the linear function of the word's features, at a cost independent of
    the number of landmarks.
    """
    sums = np.empty(len(words))
    for word_indices, subsequences, weights in _iter_subsequences(words):
        sums[word_indices] = weights.astype(np.float64) @ subsequence_weights.take(
            subsequences
        )
    return sums


def norms(words: pa.Array) -> np.ndarray:
    """Return the square root of each word's unnormalized kernel with itself.

    Each pair of matching symbols can be the middle of a common subsequence. It contributes the product
    of the decay-weighted counts of matching pairs before and after it.
    """
    squared_norms = np.empty(len(words))
    for word_indices, symbols in _chunk_by_length(words):
        length = len(symbols)
        distance = np.subtract.outer(np.arange(length), np.arange(length))
        prefix_decay = np.tril(DECAY ** (distance - 1.0), -1)
        matches = (symbols[:, None] == symbols[None, :]).astype(np.float64)
        before, after = (
            decay @ (decay @ matches).reshape(length, -1)
            for decay in (prefix_decay, prefix_decay.T)
        )
        squared_norms[word_indices] = (
            (matches.reshape(length, -1) * before * after)
            .reshape(-1, len(word_indices))
            .sum(axis=0)
        )
    return np.sqrt(squared_norms)


@cache
def _symbol_table() -> np.ndarray:
    letters = folded_letters().astype(np.int32)
    is_ascii_letter = (letters >= ord("a")) & (letters <= ord("z"))
    shared_symbols = _FIRST_SHARED + letters % (_SYMBOLS - _FIRST_SHARED)
    conditions = [letters == 0, letters == ord(" "), is_ascii_letter]
    return np.select(
        conditions,
        [_SKIPPED, _SPACE, FIRST_LETTER + letters - ord("a")],
        shared_symbols,
    ).astype(np.uint8)


def _windows(
    symbols: np.ndarray, offsets: np.ndarray, text_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    lengths, stride = np.diff(offsets), _WINDOW // 2
    window_counts = np.maximum(1, (lengths - 1) // stride)
    word_idx = arrays.owners(window_counts)
    window_starts = stride * arrays.concat_ranges(0, window_counts)
    sizes = np.minimum(lengths[word_idx] - window_starts, _WINDOW)
    return (
        from_raw_bytes(
            symbols[arrays.concat_ranges(offsets[word_idx] + window_starts, sizes)],
            arrays.bounds_of(sizes),
        ),
        text_idx[word_idx],
    )


@cache
def _position_triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all ascending position triples for a word of this length, and their gap-decay weights."""
    positions = np.array(list(combinations(range(length), 3))).T
    return positions, (DECAY ** (positions[2] - positions[0] - 2)).astype(np.float32)


def _chunk_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of equal-length words: their indices, and their symbols with boundary markers (a column per word)."""
    data, offsets = to_raw_bytes(words)
    lengths = np.diff(offsets)
    for length in np.flatnonzero(np.bincount(lengths)):
        length_group = np.flatnonzero(lengths == length)
        words_per_chunk = _CHUNK_SIZE // len(_position_triples(length + 2)[1])
        for word_indices in np.split(
            length_group, range(words_per_chunk, len(length_group), words_per_chunk)
        ):
            symbols = np.empty((length + 2, len(word_indices)), np.int32)
            symbols[0], symbols[-1] = _START, _END
            symbols[1:-1] = data[np.arange(length)[:, None] + offsets[word_indices]]
            yield word_indices, symbols


def _iter_subsequences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's word indices, subsequence IDs (a column per word), and per-row weights."""
    for word_indices, symbols in _chunk_by_length(words):
        (first, second, third), weights = _position_triples(len(symbols))
        yield word_indices, (symbols * _SYMBOLS**2)[first] + (symbols * _SYMBOLS)[
            second
        ] + symbols[third], weights
