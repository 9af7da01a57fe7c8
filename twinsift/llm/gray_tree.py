"""A hierarchical index over Gray-ordered 64-bit codes for Hamming distance search.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over MapReduce" (2015).
Adjacent codes in Gray order share most of their leading bits, even at boundaries where binary order flips them all.
Each node stores the bits common to all codes in its subtree, excluding those stored by an ancestor. A search therefore
counts each differing bit once as it descends, and prunes a subtree as soon as the distance threshold is exceeded.

The threshold depends on the bit positions. Split the bits into ``radius + 1`` segments arranged in a ring. For two
codes within the radius, there is a starting segment from which they differ in no bits in the first segment, at most one
bit in the first two, and so on (Qin and Xiao, "Pigeonring", 2018). A search applies these tight prefix thresholds and
finds every pair under at least one of the ``required_rotations``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 2**14
_MIXED_LABEL = -1

# Takes a tree level and (query, node) pairs at that level; returns a boolean mask of the pairs to keep searching.
PairFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def required_rotations(radius: int) -> list[int]:
    """Return the left rotations, in bits, that must each be searched to find every pair within ``radius``."""
    return [64 * segment // (radius + 1) for segment in range(radius + 1)]


def gray_ranks(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayTree:
    """A tree over Gray-ordered bit patterns, each defined by bitmasks of its known ``ones`` and ``zeros``.

    A leaf may be a single code, or the root of another tree.
    """

    def __init__(self, ones: np.ndarray, zeros: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        known_bits = np.stack([ones, zeros])
        while (size := known_bits.shape[1]) > 1:
            shared_bits = np.bitwise_and.reduceat(
                known_bits, np.arange(0, size, _FAN_OUT), axis=1
            )
            self.levels.append(
                known_bits & ~shared_bits.repeat(_FAN_OUT, axis=1)[:, :size]
            )
            known_bits = shared_bits
        self.levels.append(known_bits)

    def search(
        self,
        codes: np.ndarray,
        first_leaves: np.ndarray,
        radius: int,
        pair_filter: PairFilter | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, leaf) index pairs that satisfy the prefix thresholds.

        Each query skips the leaves before its index in ``first_leaves``.
        """
        prefix_shifts = [
            np.uint64(64 - bits) for bits in [*required_rotations(radius)[1:], 64]
        ]
        queries = np.arange(len(codes))
        stack = [
            (len(self.levels), queries, np.zeros_like(queries), np.zeros_like(codes))
        ]
        while stack:
            level, *pairs = stack.pop()
            if len(pairs[0]) > _PAIR_BATCH_SIZE:
                stack.append((level, *(column[_PAIR_BATCH_SIZE:] for column in pairs)))
            queries, parents, diff_bits = (
                column[:_PAIR_BATCH_SIZE].repeat(_FAN_OUT) for column in pairs
            )
            level = level - 1
            nodes = parents * _FAN_OUT + np.arange(len(parents)) % _FAN_OUT
            ones, zeros = self.levels[level]
            mask = (nodes < len(ones)) & (
                nodes >= first_leaves[queries] // _FAN_OUT**level
            )
            queries, nodes = queries[mask], nodes[mask]
            diff_bits = (
                diff_bits[mask]
                | ~codes[queries] & ones[nodes]
                | codes[queries] & zeros[nodes]
            )
            mask = (
                pair_filter(level, queries, nodes)
                if pair_filter
                else np.ones(len(nodes), bool)
            )
            for max_distance, shift in enumerate(prefix_shifts):
                mask &= np.bitwise_count(diff_bits >> shift) <= max_distance
            if level == 0:
                yield queries[mask], nodes[mask]
            elif mask.any():
                stack.append((level, queries[mask], nodes[mask], diff_bits[mask]))


def find_spanning_links(
    members: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index ``members`` and search for near neighbors of each query that follow it in Gray order.

    Returns a spanning forest: fewer edges than codes, with the same connected components as all matched pairs. Subtrees
    already fully connected to the query are pruned, which avoids enumerating every pair in a dense cluster.
    """
    members = members[np.argsort(gray_ranks(members))]
    codes, code_ids = np.unique(np.concatenate([members, queries]), return_inverse=True)
    union_find = _UnionFind(
        len(codes), code_ids[: len(members)], code_ids[len(members) :]
    )
    first_leaves = gray_ranks(members).searchsorted(gray_ranks(queries), side="right")
    for matches in GrayTree(members, ~members).search(
        queries, first_leaves, radius, union_find.are_apart
    ):
        union_find.link(*matches)
    roots = union_find.settle()
    is_non_root = roots != np.arange(len(codes))
    return codes[is_non_root], codes[roots[is_non_root]]


class _UnionFind:
    """Track connected components. Unions are batched to amortize the cost of relabeling the tree."""

    def __init__(self, size: int, leaves: np.ndarray, queries: np.ndarray) -> None:
        self._roots = np.arange(size)
        self._leaves = leaves
        self._queries = queries
        self._pending = [np.empty((2, 0), np.int64)]
        self._n_pending = 0
        self.settle()

    def are_apart(
        self, level: int, queries: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        return self._labels[level][nodes] != self._roots[self._queries[queries]]

    def link(self, queries: np.ndarray, leaves: np.ndarray) -> None:
        self._pending.append(np.stack([self._queries[queries], self._leaves[leaves]]))
        self._n_pending += len(queries)
        if self._n_pending > len(self._roots) // 2:
            self.settle()

    def settle(self) -> np.ndarray:
        """Apply pending unions, label each node with the root shared by all its leaves, and return the roots."""
        roots = self._roots
        edges = np.hstack(self._pending)
        while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
        self._roots, self._pending, self._n_pending = roots, [edges], 0
        self._labels = [roots[self._leaves]]
        while len(child_labels := self._labels[-1]) > 1:
            starts = np.arange(0, len(child_labels), _FAN_OUT)
            min_labels = np.minimum.reduceat(child_labels, starts)
            self._labels.append(
                np.where(
                    min_labels == np.maximum.reduceat(child_labels, starts),
                    min_labels,
                    _MIXED_LABEL,
                )
            )
        return roots
