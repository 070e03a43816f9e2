"""An exact Jaccard similarity join of the sets in one task, using dual traversal of signature trees.

Each leaf stores one set's size and a bitmap of its tokens. An internal node stores the OR of its
children's bitmaps and the range of their sizes. For two nodes, these give an upper bound on the overlap
of any two sets in their subtrees, so node pairs whose bound falls below the threshold are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shoptrail.llm import arrays

_FANOUT = 4

# Limits on the total bits across all leaf bitmaps, and on the 64-bit words compared per batch.
_MOST_BITS = 1 << 27
_STEP_WORDS = 1 << 19

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Sets:
    """Sets stored as their original sizes and only the tokens that occur in multiple sets, renumbered from 0."""

    sizes: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray
    universe: int

    @classmethod
    def of(cls, elements: np.ndarray, bounds: np.ndarray) -> "Sets":
        _, element_ids, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        shared_mask = is_shared[element_ids]
        tokens = (np.cumsum(is_shared) - 1)[element_ids[shared_mask]]
        return cls(
            np.diff(bounds),
            tokens,
            arrays.bounds_of(shared_mask)[bounds],
            int(is_shared.sum()),
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each pair."""
        overlaps = np.empty(len(left), np.int64)
        in_left_set = np.zeros(self.universe, bool)
        order = np.argsort(left)
        lengths = np.diff(self.bounds)
        group_bounds = arrays.run_bounds(left[order])
        for start, stop in zip(group_bounds, group_bounds[1:]):
            left_id = left[order[start]]
            right_ids = right[order[start:stop]]
            left_tokens = self.tokens[self.bounds[left_id] : self.bounds[left_id + 1]]
            in_left_set[left_tokens] = True
            matches = in_left_set[
                self.tokens[
                    arrays.concat_ranges(self.bounds[right_ids], lengths[right_ids])
                ]
            ]
            overlaps[order[start:stop]] = arrays.reduce_lists(
                np.add, matches, arrays.bounds_of(lengths[right_ids])
            )
            in_left_set[left_tokens] = False
        return overlaps


@dataclass(frozen=True)
class _Nodes:
    """One tree level. ``hidden`` is the maximum number of tokens any set under a node loses to bit collisions."""

    bitmaps: np.ndarray
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    @classmethod
    def leaves(cls, sets: Sets) -> "_Nodes":
        n_sets = len(sets.sizes)
        n_bits = min(
            sets.universe, max(4096, 16 * int(sets.sizes.max())), _MOST_BITS // n_sets
        )
        bitmaps = np.zeros((n_sets, n_bits // 64 + 1), np.uint64)
        word_idx = (
            arrays.owners(np.diff(sets.bounds)) * bitmaps.shape[1]
            + sets.tokens // 64 % bitmaps.shape[1]
        )
        np.bitwise_or.at(
            bitmaps.ravel(),
            word_idx,
            np.uint64(1) << (sets.tokens % 64).astype(np.uint64),
        )
        return cls(
            bitmaps, np.diff(sets.bounds) - _set_bits(bitmaps), sets.sizes, sets.sizes
        )

    def tree(self, indices: np.ndarray, height: int) -> list["_Nodes"]:
        """Build a tree over the nodes at ``indices`` and return its levels, leaves first."""
        levels = [
            _Nodes(
                self.bitmaps[indices],
                self.hidden[indices],
                self.smallest[indices],
                self.largest[indices],
            )
        ]
        for _ in range(height):
            children = levels[-1]
            group_starts = np.arange(0, len(children.hidden), _FANOUT)
            levels.append(
                _Nodes(
                    np.bitwise_or.reduceat(children.bitmaps, group_starts),
                    np.maximum.reduceat(children.hidden, group_starts),
                    np.minimum.reduceat(children.smallest, group_starts),
                    np.maximum.reduceat(children.largest, group_starts),
                )
            )
        return levels


def find_similar_sets(
    sets: Sets, left: np.ndarray, right: np.ndarray | None, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all pairs with Jaccard similarity of at least ``percent``, in bounded (left, right, overlap) batches.

    Joins the sets in ``left`` to those in ``right``, or self-joins ``left`` if ``right`` is None.
    """
    leaves = _Nodes.leaves(sets)
    self_join = right is None
    left, right = (
        _sort_for_locality(sets, side) for side in (left, left if self_join else right)
    )
    if not len(left) or not len(right):
        return
    height = next(
        height for height in range(64) if _FANOUT**height >= max(len(left), len(right))
    )
    left_tree = leaves.tree(left, height)
    right_tree = leaves.tree(right, height)
    batch_size = max(1, _STEP_WORDS // (leaves.bitmaps.shape[1] + _FANOUT**2))
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        nodes_a = left_tree[level]
        nodes_b = right_tree[level]
        overlap = _set_bits(nodes_a.bitmaps[a] & nodes_b.bitmaps[b]) + np.minimum(
            nodes_a.hidden[a], nodes_b.hidden[b]
        )
        overlap = np.minimum(
            overlap, np.minimum(nodes_a.largest[a], nodes_b.largest[b])
        )
        union = (
            np.maximum(nodes_a.smallest[a], overlap)
            + np.maximum(nodes_b.smallest[b], overlap)
            - overlap
        )
        is_candidate = 100 * overlap >= percent * union
        if self_join and level == 0:
            is_candidate &= a != b
        a, b, overlap = a[is_candidate], b[is_candidate], overlap[is_candidate]
        if level == 0:
            yield _verify_candidates(
                sets, leaves, (left[a], right[b]), overlap, percent
            )
            continue
        a, b = _expand_child_pairs(
            (a, b),
            len(left_tree[level - 1].hidden),
            len(right_tree[level - 1].hidden),
            self_join,
        )
        stack += [
            (level - 1, a[i : i + batch_size], b[i : i + batch_size])
            for i in range(0, len(a), batch_size)
        ]


def _set_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _sort_for_locality(sets: Sets, set_ids: np.ndarray) -> np.ndarray:
    """Sort sets so that those with similar sizes and the same minimum token are adjacent, keeping node bounds tight."""
    min_tokens = arrays.reduce_lists(np.minimum, sets.tokens, sets.bounds)[set_ids]
    sizes = sets.sizes[set_ids]
    return set_ids[np.lexsort([sizes, min_tokens, (8 * np.log1p(sizes)).astype(int)])]


def _expand_child_pairs(
    parents: Pairs, left_count: int, right_count: int, self_join: bool
) -> Pairs:
    offsets_a, offsets_b = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    a = (parents[0][:, None] * _FANOUT + offsets_a).ravel()
    b = (parents[1][:, None] * _FANOUT + offsets_b).ravel()
    is_valid = (a < left_count) & (b < right_count) & ((a <= b) | (not self_join))
    return a[is_valid], b[is_valid]


def _verify_candidates(
    sets: Sets, leaves: _Nodes, pairs: Pairs, overlap: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """With a bit per token the bound on two leaves is their overlap; otherwise the tokens are compared."""
    left, right = pairs
    if sets.universe > 64 * leaves.bitmaps.shape[1]:
        overlap = sets.overlaps(left, right)
    is_similar = 100 * overlap >= percent * (
        sets.sizes[left] + sets.sizes[right] - overlap
    )
    return left[is_similar], right[is_similar], overlap[is_similar]
