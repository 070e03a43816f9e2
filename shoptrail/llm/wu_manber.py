"""Wu-Manber (1994) multi-pattern matching over words instead of characters.

A window slides over the text, and only its last block of words is inspected. A shift table gives
how far the window can advance before that block could align with any pattern. When the shift is
zero, the block's hash bucket lists the patterns with that suffix, sorted by prefix hash.
Candidates that match on both prefix and suffix are verified directly against the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from shoptrail.llm import arrays
from shoptrail.llm.text import Words

_BLOCK_WORDS = 3

# Approximate number of shift table slots per pattern block, chosen to keep hash collisions rare.
_SLOTS_PER_BLOCK = 4

# Words per text segment. The windows of all segments advance together in vectorized steps.
_STRETCH_WORDS = 64

# Number of candidate matches verified per batch.
_CHUNK = 1 << 15


@dataclass(frozen=True)
class Patterns:
    """Compiled patterns of ``length`` words, located at offsets ``starts`` in ``source``.

    ``keys`` is sorted. The high 32 bits of a key hold the pattern's suffix hash (its bucket), and
    the low 32 bits hold its prefix hash. ``numbers`` gives the pattern index for each key.
    """

    source: Words
    starts: np.ndarray
    length: int
    shifts: np.ndarray
    keys: np.ndarray
    numbers: np.ndarray

    @classmethod
    def compile(cls, source: Words, starts: np.ndarray, length: int) -> "Patterns":
        hashes = source.hashes()
        block = _block_words(length)
        num_slots = 1 << (len(starts) * length * _SLOTS_PER_BLOCK).bit_length()
        shifts = np.full(num_slots, length - block + 1, np.min_scalar_type(length))
        for end in range(block, length + 1):
            shifts[_block_hashes(hashes, starts + end, block) % num_slots] = (
                length - end
            )
        keys = _window_keys(hashes, starts, length)
        pattern_ids = np.argsort(keys)
        return cls(source, starts, length, shifts, keys[pattern_ids], pattern_ids)

    def search(
        self, text: Words, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start positions, pattern indices) for all matches that don't span texts."""
        starts = self._stops(hashes) - self.length
        keys = _window_keys(hashes, starts, self.length)
        left, right = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        within_one_text = (
            starts + self.length
            <= text.bounds[np.searchsorted(text.bounds, starts, "right")]
        )
        candidate_counts = (right - left) * within_one_text
        for batch in arrays.batches(candidate_counts, _CHUNK):
            positions = np.repeat(starts[batch], candidate_counts[batch])
            pattern_ids = self.numbers[
                arrays.concat_ranges(left[batch], candidate_counts[batch])
            ]
            for offset in range(self.length):
                expected = self.source.spelled(self.starts[pattern_ids] + offset)
                is_match = pc.equal(
                    text.spelled(positions + offset), expected
                ).to_numpy(zero_copy_only=False)
                positions = positions[is_match]
                pattern_ids = pattern_ids[is_match]
            yield positions, pattern_ids

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the end offsets of windows with a shift of zero."""
        ends = np.arange(self.length, len(hashes) + 1, _STRETCH_WORDS)
        limits = np.minimum(ends + _STRETCH_WORDS, len(hashes) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.shifts[
                _block_hashes(hashes, ends, _block_words(self.length))
                % len(self.shifts)
            ]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends)


def _block_words(length: int) -> int:
    return min(_BLOCK_WORDS, (length + 1) // 2)


def _block_hashes(hashes: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
    return arrays.hash_columns(hashes[ends - offset] for offset in range(block, 0, -1))


def _window_keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    block = _block_words(length)
    return (
        _block_hashes(hashes, starts + length, block) << 32
        | _block_hashes(hashes, starts + block, block) >> 32
    )
