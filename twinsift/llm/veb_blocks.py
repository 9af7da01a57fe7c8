"""A Merkle tree block: an aligned subtree stored in van Emde Boas layout.

The subtree is split at half its height. The top half is stored first, then each bottom subtree, recursively. A
leaf-to-root path therefore touches few pages regardless of page size, and a node's address can be computed directly
from its depth and index (Prokop, "Cache-oblivious algorithms", 1999).
"""

from __future__ import annotations

import hashlib
from binascii import hexlify
from dataclasses import dataclass

import numpy as np

DIGEST_DTYPE = np.dtype("V32")
NO_SIBLING = -1


def veb_addresses(levels: int, depth: int, indexes: np.ndarray) -> np.ndarray:
    """Return the addresses of nodes at ``depth`` in a complete binary tree of ``levels`` levels. The root is at 0."""
    addresses = np.zeros_like(indexes)
    while levels > 1:
        top_levels = levels // 2
        bottom_levels = levels - levels // 2
        if depth < top_levels:
            levels = top_levels
        else:
            levels, depth = bottom_levels, depth - top_levels
            addresses += 2**top_levels - 1 + (indexes >> depth) * (2**bottom_levels - 1)
            indexes = indexes % 2**depth
    return addresses


@dataclass(frozen=True)
class MerkleBlock:
    """The ``nodes`` of a subtree over ``n_leaves`` digests. Unused positions are zero-filled."""

    nodes: np.ndarray
    n_leaves: int

    @classmethod
    def build(cls, leaves: np.ndarray, height: int) -> MerkleBlock:
        """Build ``height`` levels by hashing the hex digests of each sibling pair, or of an unpaired last node."""
        block = cls(np.zeros(2 ** (height + 1) - 1, DIGEST_DTYPE), len(leaves))
        block.nodes[block._level(0)] = leaves
        for level in range(height):
            level_hex, stride = (
                hexlify(block.nodes[block._level(level)].tobytes()),
                4 * DIGEST_DTYPE.itemsize,
            )
            parents = b"".join(
                hashlib.sha256(level_hex[i : i + stride]).digest()
                for i in range(0, len(level_hex), stride)
            )
            block.nodes[block._level(level + 1)] = np.frombuffer(parents, DIGEST_DTYPE)
        return block

    @property
    def height(self) -> int:
        """The number of edges from a leaf to the root."""
        return len(self.nodes).bit_length() - 1

    def siblings(self, leaf_indexes: np.ndarray) -> np.ndarray:
        """Return the sibling addresses on each leaf's path to the root, with ``NO_SIBLING`` for unpaired nodes."""
        addresses = np.empty((len(leaf_indexes), self.height), np.int64)
        for level in range(self.height):
            sibling_indexes = leaf_indexes >> level ^ 1
            addresses[:, level] = np.where(
                sibling_indexes << level < self.n_leaves,
                self._places(level, sibling_indexes),
                NO_SIBLING,
            )
        return addresses

    def _level(self, level: int) -> np.ndarray:
        return self._places(level, np.arange((self.n_leaves - 1 >> level) + 1))

    def _places(self, level: int, indexes: np.ndarray) -> np.ndarray:
        return veb_addresses(self.height + 1, self.height - level, indexes)
