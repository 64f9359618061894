"""Detect communities in a weighted, undirected summary graph by optimizing modularity.

Uses the Louvain method (Blondel et al., "Fast unfolding of communities in large networks", 2008):
move individual nodes, then whole communities, until modularity stops improving. The algorithm is
sequential, so it suits graphs that Spark has aggregated to lookup-table size, such as the zone graph.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tripflow.operators.summaries import from_arrays, to_arrays

_MIN_GAIN = 1e-12


@dataclass(frozen=True)
class _Graph:
    """An edge list over nodes 0 to ``size - 1``, with each edge stored in both directions."""

    size: int
    sources: np.ndarray
    targets: np.ndarray
    weights: np.ndarray

    def contracted(self, labels: np.ndarray) -> "_Graph":
        return _Graph(
            self.size, labels[self.sources], labels[self.targets], self.weights
        )

    def degrees(self) -> np.ndarray:
        return np.bincount(self.sources, self.weights, self.size)

    def modularity(self, labels: np.ndarray) -> float:
        community_graph = self.contracted(labels)
        total_weight = self.weights.sum()
        internal_weight = self.weights[
            community_graph.sources == community_graph.targets
        ].sum()
        return (
            internal_weight / total_weight
            - np.square(community_graph.degrees() / total_weight).sum()
        )


def modularity_communities(edges: DataFrame, initial_labels: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with its ``community`` (the smallest member id) and ``degree``.

    ``edges`` has ``source``, ``target`` and an integer ``weight``; direction is ignored.
    ``initial_labels`` assigns every ``node`` an integer ``label``, and the result's modularity is at
    least that of this assignment. The result is a local optimum: neither moving one node nor
    merging two communities improves it.
    """
    sources, targets, weights = to_arrays(edges, "source", "target", "weight")
    node_ids, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    graph = _Graph(
        len(node_ids), endpoints, np.roll(endpoints, len(sources)), np.tile(weights, 2)
    )

    labels = np.arange(graph.size)
    if graph.size:
        label_by_node = dict(zip(*to_arrays(initial_labels, "node", "label")))
        seed_labels = np.unique(
            [label_by_node[node] for node in node_ids], return_inverse=True
        )[1]
        labels = max(
            (_optimize_modularity(graph, start) for start in (seed_labels, labels)),
            key=graph.modularity,
        )
    _, first_members, membership = np.unique(
        labels, return_index=True, return_inverse=True
    )
    degrees = graph.degrees().astype("int64")
    return from_arrays(
        edges.sparkSession,
        node=node_ids,
        community=node_ids[first_members][membership],
        degree=degrees,
    )


def _optimize_modularity(graph: _Graph, labels: np.ndarray) -> np.ndarray:
    singleton_labels = np.arange(graph.size)
    while True:
        labels = _move_nodes(graph, labels)
        merged_labels = _move_nodes(graph.contracted(labels), singleton_labels)
        if np.array_equal(merged_labels, singleton_labels):
            return labels
        labels = merged_labels[labels]


def _move_nodes(graph: _Graph, labels: np.ndarray) -> np.ndarray:
    """Greedily move each node to its best community, possibly an empty one, until modularity stops improving."""
    labels = labels.copy()
    degrees = graph.degrees()
    total_weight = graph.weights.sum()
    community_degrees = np.bincount(labels, degrees, graph.size)
    non_loop_edges = np.flatnonzero(graph.sources != graph.targets)
    non_loop_edges = non_loop_edges[np.argsort(graph.sources[non_loop_edges])]
    edges_by_node = np.split(
        non_loop_edges,
        graph.sources[non_loop_edges].searchsorted(np.arange(1, graph.size)),
    )
    moved = True
    while moved:
        moved = False
        for node, edges in enumerate(edges_by_node):
            community_degrees[labels[node]] -= degrees[node]
            weight_to_community = np.bincount(
                labels[graph.targets[edges]], graph.weights[edges], graph.size
            )
            gains = (
                weight_to_community - degrees[node] * community_degrees / total_weight
            ) / total_weight
            if gains.max() > gains[labels[node]] + _MIN_GAIN:
                labels[node], moved = gains.argmax(), True
            community_degrees[labels[node]] += degrees[node]
    return labels
