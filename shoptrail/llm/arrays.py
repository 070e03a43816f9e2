"""NumPy utilities shared by the operators: hashing, run detection and ragged arrays.

A ragged array is a flat array plus offsets (``bounds``), where list ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes using a single SplitMix64 step."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a row-wise hash of equal-length integer columns. Column order affects the result."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = splitmix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def ngram_hashes(tokens: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``max_n``, yield the ``hash_columns`` hashes of the n-grams at each position."""
    tokens = tokens.astype(np.uint64, copy=False)
    hashes = splitmix64(tokens)
    yield hashes
    for offset in range(1, max_n):
        hashes = splitmix64(hashes[:-1] + tokens[offset:])
        yield hashes


def bounds_of(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = bounds_of(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def reduce_lists(
    ufunc: np.ufunc, flat: np.ndarray, bounds: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each list with a ufunc such as ``np.add`` or ``np.maximum``; empty lists get ``fill_value``."""
    non_empty = np.flatnonzero(np.diff(bounds))
    reduced = ufunc.reduceat(flat, bounds[non_empty])
    result = np.full(len(bounds) - 1, fill_value, reduced.dtype)
    result[non_empty] = reduced
    return result


def batches(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``. An oversized element gets its own slice."""
    bounds, start = bounds_of(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
