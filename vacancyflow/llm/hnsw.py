"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over the vectors of one shard.

Nodes are numbered from the highest layer down, so every layer is a prefix of the nodes and node 0 is the
entry point. Searches and insertions are batched and vectorized.
"""

from dataclasses import dataclass

import numpy as np

from vacancyflow.llm.arrays import (
    flag_changes,
    lengths_to_offsets,
    concat_ranges,
    runs_from_flags,
)

_NO_NODE = -1
_VECTOR_BATCH_SIZE = 256


def _select_nearest(
    nodes: np.ndarray, distances: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(distances, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(distances, order, 1)


@dataclass(frozen=True)
class Graph:
    """An HNSW graph with flattened adjacency lists.

    `neighbours` stores the layers consecutively, with `degree` slots per node and twice that in layer 0.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from `vectors`, which must be in random order.

        Each layer contains the first 1 / `degree` of the nodes in the layer below.
        """
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        slots = np.full(degree * (sum(sizes) + sizes[0]), _NO_NODE, np.int32)
        graph = cls(vectors, np.array(sizes), slots, degree)
        inserted_count = 1
        for level in reversed(range(len(sizes))):
            while inserted_count < sizes[level]:
                # Vectors in the same batch cannot link to each other, so keep batches small relative to the graph.
                end = min(
                    sizes[level],
                    inserted_count + min(1 + inserted_count // 8, _VECTOR_BATCH_SIZE),
                )
                graph._insert(np.arange(inserted_count, end), level, beam)
                inserted_count = end
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of one layer's adjacency lists, with one row per node."""
        widths = np.where(
            np.arange(len(self.layer_sizes)) == 0, 2 * self.degree, self.degree
        )
        offsets = lengths_to_offsets(widths * self.layer_sizes)
        return self.neighbours[offsets[level] : offsets[level + 1]].reshape(
            -1, widths[level]
        )

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared Euclidean distances from each point to its row of nodes, with infinity for empty slots."""
        rows, columns = np.nonzero(nodes != _NO_NODE)
        differences = self.vectors[nodes[rows, columns]]
        differences -= points[rows]
        distances = np.full(nodes.shape, np.inf)
        distances[rows, columns] = np.minimum(
            np.einsum("ij,ij->i", differences, differences), np.finfo(float).max
        )
        return distances

    def _explore(
        self, queries: np.ndarray, entries: np.ndarray, level: int, beam: int
    ) -> np.ndarray:
        """Run a best-first search in one layer and return the `beam` nearest nodes found per query, nearest first."""
        adjacency = self.layer(level)
        all_rows = np.arange(len(queries))[:, None]
        nodes = np.pad(
            entries[:, :beam],
            ((0, 0), (0, max(0, beam - entries.shape[1]))),
            constant_values=_NO_NODE,
        )
        distances = self._distances(queries, nodes)
        # The extra last column is a sentinel for empty slots (`_NO_NODE`).
        visited, expanded = np.zeros((2, len(queries), len(adjacency) + 1), bool)
        visited[all_rows, nodes] = visited[:, _NO_NODE] = expanded[:, _NO_NODE] = True
        rows = all_rows
        while len(rows):
            frontier = ~expanded[rows, nodes[rows[:, 0]]]
            is_active = frontier.any(axis=1)
            rows, active = rows[is_active], rows[is_active, 0]
            current = nodes[active, frontier[is_active].argmax(axis=1)]
            expanded[active, current] = True
            unvisited = np.where(
                visited[rows, adjacency[current]], _NO_NODE, adjacency[current]
            )
            visited[rows, unvisited] = True
            nodes[active], distances[active] = _select_nearest(
                np.hstack([nodes[active], unvisited]),
                np.hstack(
                    [distances[active], self._distances(queries[active], unvisited)]
                ),
                beam,
            )
        return nodes

    def _diverse(
        self, base_nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to `count` neighbours per base node using the HNSW diversity heuristic.

        Candidates nearer to the base node than to any already selected neighbour come first. The nearest pruned
        candidates fill the remaining slots.
        """
        points = self.vectors[base_nodes]
        candidates, distances = _select_nearest(
            candidates, self._distances(points, candidates), candidates.shape[1]
        )
        offsets = self.vectors[candidates] - points[:, None]
        # Candidate j is nearer to candidate i than to the base node if 2 * dot(offset_i, offset_j) > |offset_i|^2.
        prunes = 2 * (offsets @ offsets.transpose(0, 2, 1)) > distances[:, :, None]
        selected = candidates != _NO_NODE
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= ~(prunes[:, i, i + 1 :] & selected[:, i, None])
        return _select_nearest(candidates, ~selected, count)[0]

    def _link_back(
        self, nodes: np.ndarray, neighbours: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Add reverse edges from each node's neighbours, and prune the adjacency lists that overflow."""
        rows, columns = np.nonzero(neighbours != _NO_NODE)
        order = np.argsort(neighbours[rows, columns], kind="stable")
        targets = neighbours[rows, columns][order]
        sources = nodes[rows][order]
        starts, counts = runs_from_flags(flag_changes(targets))
        targets = targets[starts]
        width = adjacency.shape[1]
        degrees = (adjacency[targets] != _NO_NODE).sum(axis=1)
        merged = np.pad(
            adjacency[targets], ((0, 0), (0, counts.max())), constant_values=_NO_NODE
        )
        merged[
            np.arange(len(targets)).repeat(counts), concat_ranges(degrees, counts)
        ] = sources
        adjacency[targets] = merged[:, :width]
        overflow_rows = np.flatnonzero(degrees + counts > width)
        overflow_rows = overflow_rows[np.argsort((degrees + counts)[overflow_rows])]
        for start in range(0, len(overflow_rows), _VECTOR_BATCH_SIZE):
            batch = overflow_rows[start : start + _VECTOR_BATCH_SIZE]
            adjacency[targets[batch]] = self._diverse(
                targets[batch], merged[batch, : (degrees + counts)[batch].max()], width
            )

    def _insert(self, nodes: np.ndarray, top_level: int, beam: int) -> None:
        candidates = np.zeros((len(nodes), 1), np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            candidates = self._explore(
                self.vectors[nodes],
                candidates,
                level,
                beam if level <= top_level else 1,
            )
            if level <= top_level:
                neighbours = self._diverse(nodes, candidates, self.degree)
                self.layer(level)[nodes, : neighbours.shape[1]] = neighbours
                self._link_back(nodes, neighbours, self.layer(level))

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return `beam` approximate nearest neighbours per query, nearest first, padded with -1 if fewer are found."""
        results = []
        for start in range(0, len(queries), _VECTOR_BATCH_SIZE):
            batch = queries[start : start + _VECTOR_BATCH_SIZE]
            candidates = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layer_sizes))):
                candidates = self._explore(
                    batch, candidates, level, self.degree if level else beam
                )
            results.append(candidates)
        return np.vstack(results)
