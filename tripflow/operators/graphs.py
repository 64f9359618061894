"""Graph algorithms on DataFrames of nodes (``node``) and edges (``source``, ``target``).

Node ids are 64-bit integers. ``shortest_path_costs`` scales to graphs of any size. Connected
components and PageRank run in driver memory, so they are intended for graphs whose size is bounded
regardless of trip count, such as the lookup zones or cells that each hold a fixed share of all pickups.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.summaries import from_arrays, to_arrays
from tripflow.sources.workspace import checkpoint, stage

_BATCHES_PER_CHUNK = 100
_UNREACHED = 2**62


def shortest_path_costs(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute the shortest-path ``cost`` to each ``node`` from any start node, with no hop limit.

    ``starts`` has a ``node`` and its initial ``cost``; edges have a non-negative integer ``length``.
    Edges are range-partitioned into blocks by source. Each iteration reads the blocks spanning the
    frontier (nodes whose cost just improved) and relaxes edges within each block until convergence.
    A path therefore takes one iteration and one checkpoint per block crossing rather than per edge.
    Unreachable nodes are omitted.
    """
    by_source = edges.select("source", "target", "length").repartitionByRange(
        "source", "target"
    )
    edges = stage(
        by_source.sortWithinPartitions("source").withColumn(
            "block", F.spark_partition_id()
        ),
        "edges",
    )
    block_bounds = (
        edges.groupBy("block").agg(F.min("source"), F.max("source")).collect()
    )
    costs = starts.select(
        "node", F.col("cost").cast("long"), F.lit(True).alias("improved")
    )
    frontier = F.when(F.col("improved"), F.col("node"))
    while True:
        costs = checkpoint(costs)
        num_reached, low, high = costs.agg(
            F.count("*"), F.min(frontier), F.max(frontier)
        ).first()
        active_blocks = [
            block
            for block, first, last in block_bounds
            if low is not None and first <= high and low <= last
        ]
        if not active_blocks:
            return costs.drop("improved")
        source_costs = broadcast_if_small(
            costs.select(F.col("node").alias("source"), "cost"), num_reached
        )
        candidates = _relax_edges(
            edges.filter(
                F.col("block").between(min(active_blocks), max(active_blocks))
            ),
            source_costs,
        )
        costs = (
            costs.select("node", "cost", F.col("cost").alias("before"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(F.min("before"))).alias("improved"),
            )
        )


def _relax_edges(edges: DataFrame, source_costs: DataFrame) -> DataFrame:
    """Compute candidate costs from ``source_costs`` by relaxing each partition's edges in bounded chunks."""

    # Closures are serialized by value, so executors do not need this package.
    def relax_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk_batches := list(islice(batches, _BATCHES_PER_CHUNK)):
            chunk = pa.Table.from_batches(chunk_batches)
            node_ids, endpoints = np.unique(
                np.concatenate([chunk["source"], chunk["target"]]), return_inverse=True
            )
            (sources, targets), lengths = (
                endpoints.reshape(2, -1),
                chunk["length"].to_numpy(),
            )
            prev_costs, costs = np.full((2, len(node_ids)), _UNREACHED)
            costs[sources] = chunk["cost"].fill_null(_UNREACHED)
            while len(active_edges := np.flatnonzero((costs < prev_costs)[sources])):
                prev_costs = costs.copy()
                np.minimum.at(
                    costs,
                    targets[active_edges],
                    prev_costs[sources[active_edges]] + lengths[active_edges],
                )
            yield pa.record_batch({"node": node_ids, "cost": costs}).filter(
                costs < _UNREACHED
            )

    return (
        edges.drop("block")
        .join(source_costs, "source", "left")
        .mapInArrow(relax_partition, "node long, cost long")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest member id. Edge direction is ignored."""
    node_ids = np.unique(*to_arrays(nodes, "node"))
    sources, targets = map(node_ids.searchsorted, to_arrays(edges, "source", "target"))
    return from_arrays(
        nodes.sparkSession,
        node=node_ids,
        component=node_ids[_find_component_roots(len(node_ids), sources, targets)],
    )


def _find_component_roots(
    size: int, sources: np.ndarray, targets: np.ndarray
) -> list[int]:
    """Run union-find over nodes 0 to ``size - 1``, keeping the smallest node of each component as its root."""
    parents = list(range(size))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for source, target in zip(sources.tolist(), targets.tolist()):
        smaller_root, larger_root = sorted((find_root(source), find_root(target)))
        parents[larger_root] = smaller_root
    return [find_root(node) for node in range(size)]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    Edges must have a positive ``weight`` and both endpoints in ``nodes``. Dangling nodes distribute
    their score uniformly. Scores sum to 1, and iteration stops once their total absolute change
    falls below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie strictly between 0 and 1, not {damping}")
    # The change shrinks by at least the damping factor per iteration, so this bound guarantees convergence.
    max_iterations = math.ceil(math.log(tolerance / 2, damping)) + 1
    node_ids = np.unique(*to_arrays(nodes, "node"))
    size = len(node_ids)
    *endpoints, weights = to_arrays(edges, "source", "target", "weight")
    sources, targets = map(node_ids.searchsorted, endpoints)
    transition_probs = damping * weights / np.bincount(sources, weights, size)[sources]
    scores = np.ones(size) / size
    for _ in range(max_iterations if size else 0):
        contributions = np.bincount(targets, scores[sources] * transition_probs, size)
        scores, prev_scores = contributions + (1 - contributions.sum()) / size, scores
        if np.abs(scores - prev_scores).sum() < tolerance:
            break
    return from_arrays(nodes.sparkSession, node=node_ids, score=scores)
