"""Tests for graph operators and the zone network against reference implementations."""

import heapq
import random
from itertools import combinations

import numpy as np
import pytest

from tests.support import ZONE_ROWS, make_df, query_duckdb, rows, trip
from tripflow.operators import graphs
from tripflow.operators.communities import modularity_communities
from tripflow.operators.graphs import (
    connected_components,
    shortest_path_costs,
    pagerank,
)
from tripflow.operators.joins import BROADCAST_LIMIT_SETTING
from tripflow.plans.network.zone_graph import (
    detect_zone_communities,
    rank_zones,
    zone_communities,
    zone_flow_rank,
)
from tripflow.schemas import TRIPS_SCHEMA, ZONES_SCHEMA
from tripflow.sources.workspace import checkpoint


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_shortest_path_costs_match_dijkstra(spark, set_conf, broadcast_limit):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(9)
    edges = [
        (rng.randrange(40), rng.randrange(40), rng.randrange(20)) for _ in range(120)
    ] + [(50, 0, 1), (0, 0, 0)]
    expected_costs, queue = {}, [(0, 0)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in expected_costs:
            expected_costs[node] = cost
            for source, target, length in edges:
                if source == node:
                    heapq.heappush(queue, (cost + length, target))
    edges_df = make_df(spark, "source long, target long, length long", edges)
    assert (
        dict(
            rows(
                shortest_path_costs(
                    edges_df, make_df(spark, "node long, cost int", [(0, 0)])
                )
            )
        )
        == expected_costs
    )


def test_long_chain_checkpoints_per_block_not_per_edge(spark, set_conf, monkeypatch):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    checkpoints = []
    monkeypatch.setattr(
        graphs, "checkpoint", lambda df: checkpoints.append(df) or checkpoint(df)
    )
    chain_df = make_df(
        spark,
        "source long, target long, length long",
        [(node + 1, node, 2) for node in range(200)],
    )
    costs_df = shortest_path_costs(
        chain_df, make_df(spark, "node long, cost int", [(200, 0)])
    )
    assert (
        dict(rows(costs_df)) == {node: 2 * (200 - node) for node in range(201)}
        and len(checkpoints) <= 6
    )


def test_connected_components_are_labelled_by_min_node_id(spark):
    expected = {-7: -7, 9: -7, 3: -7, 8: -7, 5: -7, 1: 1, 2: 1, 4: 4}
    nodes_df = make_df(spark, "node long", [(node,) for node in expected])
    edges_df = make_df(
        spark,
        "source long, target long",
        [(9, 3), (8, 3), (8, 5), (5, -7), (2, 1), (1, 2)],
    )
    assert dict(rows(connected_components(nodes_df, edges_df))) == expected


def reference_pagerank(weights, damping):
    node_count = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.divide(
        weights,
        out_weights,
        out=np.full(weights.shape, 1 / node_count),
        where=out_weights > 0,
    )
    return np.linalg.solve(
        np.eye(node_count) - damping * transitions.T,
        np.full(node_count, (1 - damping) / node_count),
    )


def test_pagerank_matches_reference_with_dangling_and_isolated_nodes(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 2), (1, 2, 5), (3, 2, 1)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    edges_df = make_df(spark, "source long, target long, weight long", edges)
    scores = dict(
        rows(
            pagerank(spark.range(5).toDF("node"), edges_df, damping=0.5, tolerance=1e-6)
        )
    )
    assert scores == pytest.approx(
        dict(enumerate(reference_pagerank(weights, 0.5))), abs=1e-6
    )


def load_zone_graph(data_dir):
    zones = query_duckdb(
        data_dir, "SELECT locationid, borough FROM zones ORDER BY 1"
    ).to_pydict()
    index_by_zone = {
        zone_id: index for index, zone_id in enumerate(zones["locationid"])
    }
    weights = np.zeros((len(index_by_zone), len(index_by_zone)))
    routes = query_duckdb(
        data_dir, "SELECT pulocationid, dolocationid FROM trips"
    ).to_pydict()
    for origin, destination in zip(*routes.values()):
        if (
            origin != destination
            and origin in index_by_zone
            and destination in index_by_zone
        ):
            weights[index_by_zone[origin], index_by_zone[destination]] += 1
    return (
        np.array(zones["locationid"]),
        np.array([repr(name) for name in zones["borough"]]),
        weights,
    )


def test_zone_ranks_match_reference_pagerank(spark, data_root):
    zone_ids, _, weights = load_zone_graph(data_root / "sf0.01")
    scores = dict(rows(zone_flow_rank(spark, str(data_root / "sf0.01"))))
    assert scores == pytest.approx(
        dict(zip(zone_ids.tolist(), reference_pagerank(weights, 0.85))), abs=1e-10
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_community_modularity_is_locally_optimal_and_meets_borough_baseline(
    spark, data_root, size
):
    zone_ids, boroughs, weights = load_zone_graph(data_root / size)
    has_edges = (weights + weights.T).any(axis=1)
    zone_ids, boroughs, weights = (
        zone_ids[has_edges],
        boroughs[has_edges],
        (weights + weights.T)[np.ix_(has_edges, has_edges)],
    )
    degrees = weights.sum(axis=1)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    actual_ids, labels, actual_degrees = np.array(
        sorted(rows(zone_communities(spark, str(data_root / size))))
    ).T
    assert (actual_ids == zone_ids).all() and (actual_degrees == degrees).all()
    assert all(label == zone_ids[labels == label].min() for label in labels)
    node_moves = [
        np.where(zone_ids == zone_id, label, labels)
        for zone_id in zone_ids
        for label in {*labels, -1}
    ]
    merges = [
        np.where(labels == label_a, label_b, labels)
        for label_a, label_b in combinations(set(labels), 2)
    ]
    assert (
        max(map(modularity, [boroughs, *node_moves, *merges]))
        <= modularity(labels) + 1e-9
    )


def test_only_trips_between_distinct_known_zones_create_edges(spark):
    zones_df = make_df(spark, ZONES_SCHEMA, ZONE_ROWS)
    ignored_routes = [(6, 6), (6, None), (6, 99)]
    routes = [(1, 3), (3, 1), (7, 2), (7, 2)] * 3 + [(1, 2), *ignored_routes]
    trips_df = make_df(spark, TRIPS_SCHEMA, [trip(route=route) for route in routes])
    assert sorted(rows(detect_zone_communities(trips_df, zones_df))) == [
        (1, 1, 7),
        (2, 2, 7),
        (3, 1, 6),
        (7, 2, 6),
    ]
    ignored_trips_df = make_df(
        spark, TRIPS_SCHEMA, [trip(route=route) for route in ignored_routes]
    )
    assert rows(detect_zone_communities(ignored_trips_df, zones_df)) == []
    dirty_zones_df = make_df(
        spark,
        ZONES_SCHEMA,
        [*ZONE_ROWS, ZONE_ROWS[0], (None, "North", "Keyless", None)],
    )
    ranks_df = rank_zones(ignored_trips_df, dirty_zones_df)
    assert ranks_df.dtypes == [("location_id", "bigint"), ("score", "double")]
    assert rows(ranks_df) == [
        (zone_id, pytest.approx(1 / 8)) for zone_id in range(1, 9)
    ]


def test_community_detection_scales_past_one_million_edges(spark):
    edges_df = spark.range(1100 * 1100).selectExpr(
        "id div 1100 AS source", "id % 1100 AS target"
    )
    edges_df = edges_df.filter("source != target").selectExpr(
        "*", "if(source % 2 = target % 2, 9, 1) AS weight"
    )
    communities_df = modularity_communities(
        edges_df, spark.range(1100).selectExpr("id AS node", "0 AS label")
    )
    assert dict(rows(communities_df.drop("degree"))) == {
        node: node % 2 for node in range(1100)
    }
