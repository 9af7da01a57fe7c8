"""Nearest neighbour search graph for one shard of unit vectors.

Based on Subramanya et al., "DiskANN" (2019): a greedy search finds candidate neighbours for each new node, and robust
pruning drops those already covered by a closer neighbour. Nodes are inserted in batches of increasing size, as in
Manohar et al., "ParlayANN" (2024), so that every step is vectorized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from twinsift.llm.batches import mark_run_starts

_NUM_ENTRY_POINTS = 8
_BATCH_SIZE = 256
# The first nodes on a search path are far from the target, which makes them candidates for long-range edges.
_MAX_PATH_CANDIDATES = 12
# Sentinel sort key. A sort key packs the float32 distance bits, node id and expanded flag into one integer.
_NO_NODE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Attributes:
        degree: the maximum out-degree after pruning. A node may accumulate 50% more edges before it is pruned again.
        build_beam: the beam width used to search for candidate neighbours.
        relaxation: DiskANN's alpha. An edge is pruned only if a selected neighbour is this many times closer to its
            target.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2


class PrunedGraph:
    """A graph of unit vectors with out-``edges`` and entry points (``entries``). Node id ``size`` marks padding."""

    def __init__(
        self, vectors: np.ndarray, edges: np.ndarray, entry_points: np.ndarray
    ) -> None:
        self.size = len(vectors)
        self.edges = edges
        self.entries = entry_points
        self._vectors = np.vstack([vectors, np.zeros_like(vectors[:1])]).astype(
            np.float32
        )

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> PrunedGraph:
        """Build a graph in which every vector is reachable from the entry points."""
        size = len(vectors)
        medoid = np.argmax(vectors @ vectors.mean(axis=0))
        order = np.append(
            medoid,
            np.random.default_rng(0).permutation(np.delete(np.arange(size), medoid)),
        )
        graph = cls(
            vectors,
            np.full((size, settings.degree + settings.degree // 2 + 1), size),
            order[:1],
        )
        num_inserted = 1
        while num_inserted < size:
            batch = order[num_inserted : num_inserted + min(num_inserted, _BATCH_SIZE)]
            graph._link(
                batch,
                np.hstack(graph._walk(graph._vectors[batch], settings.build_beam)),
                settings,
            )
            graph._link_back(batch, settings)
            num_inserted += len(batch)
            graph.entries = order[: min(num_inserted, _NUM_ENTRY_POINTS)]
        graph._enter_unreachable()
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` nearest nodes found by beam search for each unit query vector."""
        return self._walk(queries.astype(np.float32), beam_width)[0]

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each beam's nearest unexpanded node until none remain. Return the beams and search path prefixes."""
        visited = np.zeros((len(queries), self.size + 1), bool)
        visited[:, self.size] = True
        beams = np.full((len(queries), beam_width), _NO_NODE)
        paths = np.full((len(queries), _MAX_PATH_CANDIDATES), self.size)
        active = np.arange(len(queries))
        candidates = np.tile(self.entries, (len(queries), 1))
        step = 0
        while len(active):
            rows, columns = np.nonzero(~visited[active[:, None], candidates])
            query_indices = active[rows]
            nodes = candidates[rows, columns]
            visited[query_indices, nodes] = True
            sort_keys = np.full(candidates.shape, _NO_NODE)
            sort_keys[rows, columns] = self._rank(
                nodes, queries.take(query_indices, axis=0)
            )
            beams[active] = np.sort(np.hstack([beams[active], sort_keys]))[
                :, :beam_width
            ]

            is_unexpanded = beams[active] & 1 == 0
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            nearest = is_unexpanded[has_unexpanded].argmax(axis=1)
            beams[active, nearest] |= 1
            expanded = self._nodes(beams[active, nearest])
            if step < _MAX_PATH_CANDIDATES:
                paths[active, step] = expanded
            candidates, step = self.edges[expanded], step + 1
        return self._nodes(beams), paths

    def _link(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Replace each node's out-edges with the candidates selected by robust pruning, nearest first."""
        sort_keys = np.sort(
            np.where(
                candidates < self.size,
                self._rank(candidates, self._vectors[nodes, None]),
                _NO_NODE,
            )
        )
        candidates = self._nodes(sort_keys)
        distances = (sort_keys >> 32).astype(np.int32).view(np.float32)
        available = (sort_keys != _NO_NODE) & (np.diff(sort_keys, prepend=-1) != 0)
        candidate_vectors = self._vectors[candidates]
        pairwise_distances = 2 - 2 * candidate_vectors @ candidate_vectors.transpose(
            0, 2, 1
        )
        edges = np.full((len(nodes), self.edges.shape[1]), self.size)
        degrees = np.zeros(len(nodes), np.int64)
        # Run the strict pass first so that a dense cluster can't crowd out the edges that lead outside it.
        for factor in (1.0, settings.relaxation**2):
            distance_to_selected = np.full(candidates.shape, np.inf, np.float32)
            for column in range(candidates.shape[1]):
                should_keep = (
                    factor * distance_to_selected[:, column] > distances[:, column]
                ) & (degrees < settings.degree)
                rows = np.flatnonzero(should_keep)
                distance_to_selected[rows] = np.minimum(
                    distance_to_selected[rows], pairwise_distances[rows, column]
                )
                rows = rows[available[rows, column]]
                edges[rows, degrees[rows]], available[rows, column] = (
                    candidates[rows, column],
                    False,
                )
                degrees[rows] += 1
        self.edges[nodes] = edges

    def _link_back(self, nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges to newly inserted nodes, pruning any neighbour whose adjacency list overflows."""
        rows, columns = np.nonzero(self.edges[nodes] < self.size)
        order = np.argsort(self.edges[nodes[rows], columns], kind="stable")
        sources = nodes[rows][order]
        targets = self.edges[nodes[rows], columns][order]
        while len(targets):
            indices = np.arange(len(targets))
            run_offsets = indices - np.maximum.accumulate(
                indices * mark_run_starts(targets)
            )
            slots = (self.edges[targets] < self.size).sum(axis=1) + run_offsets
            fits = slots < self.edges.shape[1]
            self.edges[targets[fits], slots[fits]] = sources[fits]
            sources, targets = sources[~fits], targets[~fits]
            if len(full_nodes := np.unique(targets)):
                self._link(full_nodes, self.edges[full_nodes], settings)

    def _enter_unreachable(self) -> None:
        visited = np.zeros(self.size + 1, bool)
        visited[self.size], frontier = True, self.entries
        while not visited.all():
            if not len(frontier):
                frontier = np.array([visited.argmin()])
                self.entries = np.append(self.entries, frontier)
            visited[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[~visited[neighbours]]

    def _rank(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        cosines = np.einsum(
            "...d,...d->...", self._vectors.take(nodes, axis=0), queries
        )
        squared_distances = np.maximum(2 - 2 * cosines, 0)
        return squared_distances.view(np.int32).astype(np.int64) << 32 | nodes << 1

    def _nodes(self, sort_keys: np.ndarray) -> np.ndarray:
        return np.minimum((sort_keys & 0xFFFFFFFF) >> 1, self.size)
