"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for inner products.

Nodes arrive in random order, so each layer is a prefix of the layer below it, stored as a single
adjacency array padded with -1. Nodes are inserted in batches that are small relative to the
graph, and searches are vectorised across each batch of inserts or queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhall.llm.arrays import ragged_range, find_run_starts

_SEARCH_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
_UPPER_BEAM = 4
_GATHERED_BYTES = 120 << 10

# Each beam entry is packed into one integer that sorts nearest first: the score, the node id, and
# a low bit that is set once the node has been expanded.
_NO_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """An HNSW graph.

    ``layers[0]`` contains all nodes. Its last column links them in a ring so all are reachable.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Graph:
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        base_layer = np.full((len(vectors), 2 * degree + 1), -1, np.int32)
        upper_layers = [
            np.full((size, degree), -1, np.int32) for size in layer_sizes[1:]
        ]
        graph = cls(rescale_vectors(vectors), [base_layer[:, :-1], *upper_layers])
        start = 1
        while start < len(vectors):
            batch = np.arange(
                start,
                min(start + 1 + min(start // 8, _SEARCH_BATCH_SIZE), len(vectors)),
            )
            graph._insert(batch, degree, beam)
            start += len(batch)
        base_layer[:, -1] = np.roll(np.arange(len(vectors)), -1)
        return cls(graph.vectors, [base_layer, *upper_layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, nearest first."""
        max_abs = np.abs(queries).max(axis=1, keepdims=True)
        queries = (queries / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nearest = self._search_layer(
                level, queries, nearest, _UPPER_BEAM if level else beam
            )
        return nearest

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        nearest = np.zeros((len(batch), 1), np.int32)
        for level, adjacency in reversed(list(enumerate(self.layers))):
            nodes = batch[batch < len(adjacency)]
            beam_width = beam if len(nodes) else _UPPER_BEAM
            nearest = self._search_layer(
                level, self.vectors[batch], nearest, beam_width
            )
            if len(nodes):
                selected = self._diverse(
                    nodes, nearest[: len(nodes), : 3 * degree], degree
                )
                adjacency[nodes, : selected.shape[1]] = selected
                self._link_back(
                    adjacency, np.repeat(nodes, selected.shape[1]), selected.ravel()
                )

    def _link_back(
        self, adjacency: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges, pruning neighbour lists that exceed the maximum degree."""
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
        starts = find_run_starts(targets[order])
        nodes = targets[order[starts]]
        counts = np.diff(starts, append=len(order))
        max_degree = adjacency.shape[1]
        for count in np.unique(counts):
            mask = counts == count
            new_neighbours = sources[order[starts[mask][:, None] + np.arange(count)]]
            merged = -np.sort(
                -np.hstack([adjacency[nodes[mask]], new_neighbours]), axis=1
            )
            overflow = merged[:, max_degree] >= 0
            merged[overflow, :max_degree] = self._diverse(
                nodes[mask][overflow], merged[overflow], max_degree
            )
            adjacency[nodes[mask]] = merged[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to ``count`` neighbours per node using the HNSW diversity heuristic.

        Prefers candidates that are closer to the node than to any previously selected neighbour.
        """
        candidate_vectors = self.vectors[candidates]
        scores = np.einsum("ncd,nd->nc", candidate_vectors, self.vectors[nodes])
        scores[candidates < 0] = -np.inf
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        rows = np.arange(len(nodes))
        nearest_first = np.argsort(-scores, axis=1)
        is_dominated = candidates < 0
        is_skipped = np.empty(candidates.shape, bool)
        for rank, columns in enumerate(nearest_first.T):
            is_skipped[:, rank] = is_dominated[rows, columns]
            is_dominated |= dominates[rows, columns] & ~is_skipped[:, rank, None]
        selected_ranks = np.argsort(is_skipped, axis=1, kind="stable")[:, :count]
        return candidates[rows[:, None], nearest_first[rows[:, None], selected_ranks]]

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> np.ndarray:
        adjacency = self.layers[level]
        stride = len(adjacency) + 1
        visited = np.zeros(len(queries) * stride, bool)
        visited[::stride] = True
        beams = np.full((len(queries), beam_width), _NO_ENTRY)
        rows = np.arange(len(queries))
        frontier = entry_points
        while len(rows):
            flat_indices = (rows[:, None] * stride + 1 + frontier).ravel()
            flat_indices = np.sort(flat_indices[~visited[flat_indices]])
            flat_indices = flat_indices[find_run_starts(flat_indices)]
            visited[flat_indices] = True
            rows, nodes = np.divmod(flat_indices - 1, stride)
            candidates = (
                _to_sortable_ints(-self._products(nodes, queries, rows)) << 32
                | nodes << 1
            )
            improves_beam = candidates < beams[:, -1].take(rows)
            rows = rows[improves_beam]
            candidates = candidates[improves_beam]

            counts = np.bincount(rows, minlength=len(queries))
            new_entries = np.full((len(queries), counts.max()), _NO_ENTRY)
            new_entries[rows, ragged_range(0, counts)] = candidates
            beams = np.sort(np.hstack([beams, new_entries]), axis=1)[:, :beam_width]

            rows, columns = np.nonzero(beams & 1 == 0)
            should_expand = ragged_range(0, np.bincount(rows)) < _EXPANDED_PER_STEP
            rows = rows[should_expand]
            columns = columns[should_expand]
            beams[rows, columns] |= 1
            frontier = adjacency[beams[rows, columns].astype(np.int32) >> 1]
        return beams.astype(np.int32) >> 1

    def _products(
        self, nodes: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute node-query inner products in chunks that fit in the CPU cache."""
        scores = np.empty(len(nodes), np.float32)
        chunk_size = _GATHERED_BYTES // queries[0].nbytes + 1
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            operands = self.vectors.take(nodes[chunk], 0), queries.take(rows[chunk], 0)
            scores[chunk] = np.einsum("nd,nd->n", *operands)
        return scores


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return float32 vectors of typical magnitude near 1, clipped so products cannot overflow."""
    scale = np.median(np.abs(vectors).max(axis=1))
    return np.clip(vectors / scale, -1e15, 1e15).astype(np.float32)


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Map float32 values to integers with the same sort order."""
    bits = values.view(np.int32)
    return (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64)
