"""A hierarchical navigable small-world (HNSW) graph over one shard of vectors (Malkov and Yashunin, 2018).

Nodes are in random order, so each layer can be a prefix of the one below, and node 0 is the entry point. A layer is an
adjacency array with a fixed number of neighbours per node, padded with -1. Similarity is the inner product.
"""

from dataclasses import dataclass

import numpy as np

# Number of nodes inserted, or queries searched, per batch.
BATCH_SIZE = 256


@dataclass(frozen=True)
class HnswConfig:
    """HNSW construction parameters.

    A new node selects `links` neighbours from its `candidates` nearest nodes. Each layer has 1/`links` of the nodes
    in the layer below.
    """

    links: int = 24
    candidates: int = 96

    def __post_init__(self) -> None:
        if not 4 <= 2 * self.links <= self.candidates:
            raise ValueError(
                "A node needs at least 2 links, and twice as many candidates"
            )


def build_layers(vectors: np.ndarray, config: HnswConfig) -> list[np.ndarray]:
    """Build the adjacency array of each layer, starting with the base layer that contains all nodes."""
    vectors = _scale_to_float32(vectors)
    sizes = [len(vectors)]
    while sizes[-1] >= 2 * config.links:
        sizes.append(sizes[-1] // config.links)
    return [_build_layer(vectors[:size], config) for size in sizes]


def search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the top `beam` nodes found for each query, padded with -1.

    Descends the upper layers greedily, then runs a beam search on the base layer.
    """
    vectors = _scale_to_float32(vectors)
    queries = _scale_to_float32(queries, axis=1)
    results = []
    for start in range(0, len(queries), BATCH_SIZE):
        batch = queries[start : start + BATCH_SIZE]
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(layers[1:]):
            entry_points = _search_layer(vectors, layer, batch, entry_points, 1)[:, 0]
        results.append(
            _search_layer(
                vectors, layers[0], batch, entry_points, min(beam, len(vectors))
            )
        )
    return np.concatenate(results)


def _build_layer(vectors: np.ndarray, config: HnswConfig) -> np.ndarray:
    """Link each node to earlier nodes, add reverse edges, and prune neighbour lists that exceed the maximum degree."""
    size = len(vectors)
    nodes = np.arange(len(vectors))
    edges = np.full((size, config.links), -1)
    edge_scores = np.zeros(edges.shape, np.float32)
    for start in range(1, size, BATCH_SIZE):
        new_nodes = nodes[start : start + BATCH_SIZE]
        # Within a shard, one matrix product finds the candidates faster than traversing the partially built graph.
        scores = vectors[new_nodes] @ vectors[: new_nodes[-1]].T
        scores[:, start:][nodes[start : new_nodes[-1]] >= new_nodes[:, None]] = -np.inf
        top_k = np.argpartition(scores, -min(config.candidates, new_nodes[-1]), axis=1)[
            :, -config.candidates :
        ]
        edges[new_nodes] = _select_diverse_neighbours(
            vectors,
            new_nodes,
            np.where(top_k < new_nodes[:, None], top_k, -1),
            config.links,
        )
        edge_scores[new_nodes] = np.take_along_axis(scores, edges[new_nodes], axis=1)

    later_nodes, slot = np.nonzero(edges >= 0)
    earlier_nodes = edges[later_nodes, slot]
    source = np.concatenate((later_nodes, earlier_nodes))
    target = np.concatenate((earlier_nodes, later_nodes))
    order = np.lexsort((-np.tile(edge_scores[later_nodes, slot], 2), source))
    source, target = source[order], target[order]
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    candidates = np.full((size, config.candidates), -1)
    is_candidate = rank < config.candidates
    candidates[source[is_candidate], rank[is_candidate]] = target[is_candidate]

    max_degree = 2 * config.links
    neighbours = candidates[:, :max_degree].copy()
    to_prune = np.flatnonzero((candidates[:, max_degree:] >= 0).any(axis=1))
    for start in range(0, len(to_prune), BATCH_SIZE):
        batch = to_prune[start : start + BATCH_SIZE]
        neighbours[batch] = _select_diverse_neighbours(
            vectors, batch, candidates[batch], max_degree
        )
    # Ring edges keep every node reachable and let the search escape clusters of near-duplicates.
    successors = ((nodes + 1) % size)[:, None]
    return np.hstack(
        (np.where(neighbours == successors, -1, neighbours), successors)
    ).astype(np.int32)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select up to `count` neighbours per node using the HNSW diversity heuristic.

    Prefers candidates closer to the node than to any neighbour already selected. Pruned candidates fill any
    remaining slots.
    """
    scores = np.where(
        candidates >= 0,
        np.einsum("ncd,nd->nc", vectors[candidates], vectors[nodes]),
        -np.inf,
    )
    order = np.argsort(-scores, axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, 1)
    scores = np.take_along_axis(scores, order, 1)
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    is_pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        is_pruned[:, rank + 1 :] |= (
            dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
        )
    selected = np.take_along_axis(
        candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], 1
    )
    return np.pad(
        selected, ((0, 0), (0, count - selected.shape[1])), constant_values=-1
    )


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    width: int,
) -> np.ndarray:
    """Run a batched beam search on one layer. At each step, every query expands the best unexpanded node in its beam."""
    rows = np.arange(len(queries))
    # The extra column is indexed by the -1 padding, which is marked as visited and expanded.
    visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
    visited[:, -1] = expanded[:, -1] = visited[rows, entry_points] = True
    beam = np.full((len(queries), width), -1, np.int32)
    scores = np.full((len(queries), width), -np.inf, np.float32)
    beam[:, 0], scores[:, 0] = entry_points, np.einsum(
        "qd,qd->q", vectors[entry_points], queries
    )
    while True:
        unexpanded = ~expanded[rows[:, None], beam[rows]]
        is_active = unexpanded.any(axis=1)
        if not is_active.any():
            return beam
        rows = rows[is_active]
        unexpanded = unexpanded[is_active]
        current = beam[rows, np.where(unexpanded, scores[rows], -np.inf).argmax(axis=1)]
        expanded[rows, current] = True
        neighbours = layer[current]
        neighbours[visited[rows[:, None], neighbours]] = -1
        visited[rows[:, None], neighbours] = True
        neighbour_scores, (row, slot) = np.full(
            neighbours.shape, -np.inf, np.float32
        ), np.nonzero(neighbours >= 0)
        neighbour_scores[row, slot] = np.einsum(
            "qd,qd->q", vectors[neighbours[row, slot]], queries[rows[row]]
        )
        candidates = np.hstack((beam[rows], neighbours))
        candidate_scores = np.hstack((scores[rows], neighbour_scores))
        top_k = np.argpartition(candidate_scores, -width, axis=1)[:, -width:]
        beam[rows], scores[rows] = np.take_along_axis(
            candidates, top_k, 1
        ), np.take_along_axis(candidate_scores, top_k, 1)


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to [-1, 1] so products cannot overflow, then cast to float32, which is precise enough for graph search."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
