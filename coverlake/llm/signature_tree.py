"""Signature tree for a similarity self-join over a bounded number of sets.

Each leaf represents a set as a bitmap of its tokens. An internal node stores the bitwise OR of its
children's bitmaps and the range of their sizes. These give an upper bound on the overlap between
sets in two subtrees, so a node pair that cannot contain a match is pruned with all its descendants.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from coverlake.llm import arrays

FAN_OUT = 4
BITS_PER_TOKEN = 64
PAIRS_PER_STEP = 1_024

# Memory budgets for the leaf bitmaps and for the bitmap pairs compared in one step.
TREE_BITS = 2**28
STEP_BITS = 2**23


def meets_jaccard_threshold(percent: int, overlap, size_sum):
    """Return whether two sets with this overlap and total size reach ``percent`` Jaccard similarity.

    Accepts scalars, arrays and Spark columns.
    """
    return overlap * (100 + percent) >= size_sum * percent


class TreeLevel(NamedTuple):
    """One level of a signature tree.

    For each node, ``most_tokens`` is the maximum number of tokens that a set in its subtree can
    share with other sets. ``slack`` is the maximum number of bit collisions within one such set,
    that is, tokens mapped to a bit already set by another of its tokens.
    """

    bitmaps: np.ndarray
    slack: np.ndarray
    least_size: np.ndarray
    most_tokens: np.ndarray

    @classmethod
    def leaves(
        cls, offsets: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, n_bits: int
    ) -> TreeLevel:
        bitmaps = np.zeros((len(sizes), -(-n_bits // 64)), np.uint64)
        bit_idx = (tokens % n_bits).astype(np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (arrays.offsets_to_row_indices(offsets), bit_idx // 64),
            1 << bit_idx % 64,
        )
        counts = np.diff(offsets)
        return cls(bitmaps, counts - _popcount(bitmaps), sizes, counts)

    def parents(self, fan_out: int = FAN_OUT) -> TreeLevel:
        child_starts = np.arange(0, len(self.bitmaps), fan_out)
        reducers = (np.bitwise_or, np.maximum, np.minimum, np.maximum)
        return TreeLevel(
            *(
                reducer.reduceat(column, child_starts)
                for reducer, column in zip(reducers, self)
            )
        )

    def may_link(self, percent: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        max_overlap = _popcount(self.bitmaps[a] & self.bitmaps[b])
        max_overlap += np.minimum(self.slack[a], self.slack[b])
        max_overlap = np.minimum(
            max_overlap, np.minimum(self.most_tokens[a], self.most_tokens[b])
        )
        return meets_jaccard_threshold(
            percent, max_overlap, self.least_size[a] + self.least_size[b]
        )


class SignatureTree:
    """Index of sets, where set ``i`` has ``sizes[i]`` tokens, including ``tokens[offsets[i]:offsets[i + 1]]``.

    Tokens unique to one set may be omitted. Pruning works best when similar sets are adjacent.
    """

    def __init__(
        self, offsets: np.ndarray, tokens: np.ndarray, sizes: np.ndarray
    ) -> None:
        _, codes, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequencies > 1
        keep_mask = is_shared[codes]
        self._offsets = arrays.lengths_to_offsets(keep_mask)[offsets]
        self._codes = np.cumsum(is_shared)[codes[keep_mask]]
        self._marks = np.zeros(is_shared.sum() + 1, bool)
        self._sizes = sizes

        target_bits = BITS_PER_TOKEN * int(sizes.max())
        n_bits = min(len(self._marks), target_bits, TREE_BITS // len(sizes))
        self._levels = [TreeLevel.leaves(self._offsets, self._codes, sizes, n_bits)]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())
        self._pairs_per_step = min(STEP_BITS // n_bits + 1, PAIRS_PER_STEP)

    def links(
        self,
        percent: int,
        components: np.ndarray | None = None,
        split_idx: int | None = None,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each pair of sets that meets the similarity threshold, with its exact overlap.

        ``components`` labels the known connected component of each set. If given, only pairs that
        merge two components are yielded, and node pairs within one component are skipped. A cluster
        of near-duplicates then costs about one comparison per member.

        If ``split_idx`` is given, only sets before that index are paired with sets at or after it.
        """
        merge_components = components is not None
        components = (
            components.copy() if merge_components else np.arange(len(self._sizes))
        )
        for a, b in self._leaf_pairs(percent, components, split_idx):
            if components[a] != components[b]:
                overlap = self._overlap(a, b)
                if meets_jaccard_threshold(
                    percent, overlap, self._sizes[a] + self._sizes[b]
                ):
                    if merge_components:
                        components[components == components[b]] = components[a]
                    yield a, b, overlap

    def _leaf_pairs(
        self, percent: int, components: np.ndarray, split_idx: int | None
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate pairs by batched depth-first search, so merged components prune later pairs."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            level, a, b = stack.pop()
            leaves_per_node = FAN_OUT**level
            leaf_starts = np.arange(0, len(components), leaves_per_node)
            low = np.minimum.reduceat(components, leaf_starts)
            high = np.maximum.reduceat(components, leaf_starts)
            needs_comparison = (low[a] != high[b]) | (high[a] != low[b])
            if split_idx is not None:
                needs_comparison &= (leaf_starts[a] < split_idx) & (
                    leaf_starts[b] + leaves_per_node > split_idx
                )
            a, b = a[needs_comparison], b[needs_comparison]
            is_candidate = self._levels[level].may_link(percent, a, b)
            a, b = a[is_candidate], b[is_candidate]
            if level == 0:
                yield from zip(a.tolist(), b.tolist())
                continue
            a, b = _child_pairs(a, b, len(self._levels[level - 1].bitmaps))
            for start in reversed(range(0, len(a), self._pairs_per_step)):
                batch = slice(start, start + self._pairs_per_step)
                stack.append((level - 1, a[batch], b[batch]))

    def _overlap(self, a: int, b: int) -> int:
        codes_a, codes_b = (
            self._codes[self._offsets[i] : self._offsets[i + 1]] for i in (a, b)
        )
        self._marks[codes_a] = True
        overlap = np.count_nonzero(self._marks[codes_b])
        self._marks[codes_a] = False
        return overlap


def _child_pairs(
    a: np.ndarray, b: np.ndarray, n_children: int
) -> tuple[np.ndarray, np.ndarray]:
    left, right = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    a = (a[:, None] * FAN_OUT + left).ravel()
    b = (b[:, None] * FAN_OUT + right).ravel()
    is_valid = (a <= b) & (b < n_children)
    return a[is_valid], b[is_valid]


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
