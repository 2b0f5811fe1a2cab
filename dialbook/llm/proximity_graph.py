"""A robust-pruned directed graph over one shard's vectors (Vamana; Subramanya et al., 2019).

Search maximizes the inner product, while pruning uses distances between unit vectors. The two agree
for vectors of equal norm; otherwise edges favour high-norm vectors, which rank highest for most
queries. Searches are vectorized with NumPy, one row per query.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_ROWS_PER_STEP = 64
_EXPANDED_PER_STEP = 4

# A beam entry packs the score, node id and an "expanded" flag into an int that sorts nearest first.
_NODE_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters: maximum out-degree, beam width and pruning factor.

    An edge is pruned if a kept neighbour is ``alpha`` times closer to its target than the node is.
    """

    degree: int = 32
    beam: int = 64
    alpha: float = 1.2


class ProximityGraph:
    """A graph where node ``i`` has ``vectors[i]`` and ``edges[i]``, padded with the node count.

    Searches start at node 0. Each node ``i`` also has an implicit edge to ``i + 1``, so every node
    stays reachable after pruning.
    """

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        self.size = len(vectors)
        self._points = np.pad(vectors / np.abs(vectors).max(), ((0, 1), (0, 0))).astype(
            np.float32
        )
        self._directions = np.pad(_directions(vectors), ((0, 1), (0, 0)))
        self._edges = np.pad(edges, ((0, 1), (0, 0)), constant_values=self.size).astype(
            np.intp
        )

    @classmethod
    def build(cls, vectors: np.ndarray, config: GraphConfig) -> Self:
        """Build a graph by inserting the vectors in order, in batches that grow with the graph."""
        size = len(vectors)
        graph = cls(vectors, np.full((size, config.degree), size))
        num_inserted = 1
        while num_inserted < size:
            nodes = np.arange(
                num_inserted, min(2 * num_inserted, num_inserted + size // 4 + 1, size)
            )
            graph._prune(
                nodes,
                graph._search(graph._directions[nodes], config.beam, num_inserted),
                config,
            )
            graph._link_back(nodes, config)
            num_inserted += len(nodes)
        return graph

    @property
    def edges(self) -> np.ndarray:
        """The pruned adjacency list of each node."""
        return self._edges[:-1]

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the best ``beam_width`` nodes found for each query, padded with the node count."""
        return self._search(_directions(queries), beam_width, self.size)

    def _search(
        self, queries: np.ndarray, beam_width: int, num_inserted: int
    ) -> np.ndarray:
        return np.vstack(
            [
                self._beam_search(queries[batch], beam_width, num_inserted)
                for batch in _batch_slices(queries)
            ]
        )

    def _beam_search(
        self, queries: np.ndarray, beam_width: int, num_inserted: int
    ) -> np.ndarray:
        """Search the first ``num_inserted`` nodes, nearest first, until every beam is fully expanded."""
        stride = self.size + 1
        visited = np.tile(np.arange(stride) >= num_inserted, len(queries))
        row_offsets = np.arange(len(queries))[:, None] * stride
        nodes = np.full((len(queries), beam_width), self.size)
        nodes[:, 0], visited[row_offsets] = 0, True
        entries = self._entries(queries, nodes)
        while len(active := np.flatnonzero(~(entries & 1).all(axis=1))):
            rows = active[:, None]
            cols = np.argsort(entries[active] & 1 > 0, kind="stable")[
                :, :_EXPANDED_PER_STEP
            ]
            entries[rows, cols] |= 1
            expanded = _unpack_node_ids(entries[rows, cols])
            candidates = []
            # Each neighbour list is free of duplicates, so no node enters a beam twice.
            for neighbours in (
                *self._edges[expanded.T],
                np.minimum(expanded + 1, self.size),
            ):
                flat_idx = row_offsets[active] + neighbours
                candidates.append(np.where(visited[flat_idx], self.size, neighbours))
                visited[flat_idx] = True
            new_entries = self._entries(queries[active], np.hstack(candidates))
            entries[active] = np.sort(np.hstack([entries[active], new_entries]))[
                :, :beam_width
            ]
        return _unpack_node_ids(entries)

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = (self._points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        is_padding = nodes == self.size
        bits = np.where(is_padding, np.inf, -scores).view(np.int32)
        # Flip the non-sign bits of negative floats so that integer order matches float order.
        bits ^= (bits >> 31) & _NODE_MASK
        return (bits.astype(np.int64) << 32) | (nodes << 1) | is_padding

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
    ) -> None:
        """Keep each node's candidates, nearest first, unless occluded by a kept neighbour."""
        for batch in _batch_slices(nodes):
            node_vectors = self._directions[nodes[batch]]
            neighbours = _unpack_node_ids(
                np.sort(self._entries(node_vectors, candidates[batch]))
            )
            neighbour_vectors = self._directions.take(neighbours, axis=0)
            transposed = neighbour_vectors.transpose(0, 2, 1).copy()
            # For unit vectors, 1 - cosine similarity is half the squared Euclidean distance.
            not_occluded = (
                neighbour_vectors @ transposed
                < 1 - (1 - node_vectors[:, None] @ transposed) / config.alpha**2
            )
            keep_mask = neighbours < self.size
            for i in range(neighbours.shape[1] - 1):
                keep_mask[:, i + 1 :] &= (
                    not_occluded[:, i, i + 1 :] | ~keep_mask[:, i, None]
                )
            order = np.argsort(~keep_mask, kind="stable")[:, : config.degree]
            selected = np.take_along_axis(
                np.where(keep_mask, neighbours, self.size), order, axis=1
            )
            self._edges[nodes[batch], : selected.shape[1]] = selected

    def _link_back(self, nodes: np.ndarray, config: GraphConfig) -> None:
        """Add the reverse of the nodes' edges as candidates, and re-prune the affected neighbours."""
        neighbours = self.edges[nodes]
        scores = (
            self._directions.take(neighbours, axis=0) @ self._points[nodes, :, None]
        )
        order = np.lexsort((-scores.ravel(), neighbours.ravel()))[
            : np.count_nonzero(neighbours < self.size)
        ]
        targets, group_starts, target_idx = np.unique(
            neighbours.ravel()[order], True, True
        )
        rank = np.arange(len(order)) - group_starts[target_idx]
        within_degree = rank < config.degree
        candidates = np.full((len(targets), config.degree), self.size)
        candidates[target_idx[within_degree], rank[within_degree]] = nodes[
            order[within_degree] // config.degree
        ]
        self._prune(targets, np.hstack([self.edges[targets], candidates]), config)


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries >> 1) & _NODE_MASK


def _batch_slices(rows: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_STEP)
        for start in range(0, len(rows), _ROWS_PER_STEP)
    ]
