"""Test connected components, shortest paths and related queries against in-memory references."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from math import floor
from random import Random

import numpy as np
import pytest

from cablake.operators.graphs import shortest_paths, connected_components
from cablake.queries import places
from cablake.sources.tables import create_local_df
from tests.comparison import fetch_rows


def flood_fill(nodes, get_neighbours) -> list[set]:
    components, unvisited = [], set(nodes)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in get_neighbours(node)
            }
            & unvisited
        ):
            component = component | frontier
            unvisited = unvisited - frontier
        components.append(component)
    return components


def floyd_warshall(costs: dict[tuple[int, int], int]) -> set[tuple[int, int, int, int]]:
    """Return all-pairs shortest paths as (source, target, cost, hops).

    Each hop adds a thousandth of a cost unit, so ties go to the path with the fewest hops.
    """
    num_nodes = max(map(max, costs)) + 1
    distances = np.full((num_nodes, num_nodes), np.inf)
    for pair, cost in costs.items():
        distances[pair] = cost * 1000 + 1
    for via in range(num_nodes):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    reachable_pairs = np.argwhere(np.isfinite(distances)).tolist()
    return {
        (src, dst, *divmod(int(distances[src, dst]), 1000))
        for src, dst in reachable_pairs
        if src != dst
    }


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(60)] + [(-1, -n) for n in range(2, 40)] + [(99, 99)]
    )
    components_df = connected_components(
        create_local_df(spark, edges, "source long, target long")
    )
    members = defaultdict(list)
    for node, component in sorted(components_df.collect()):
        members[component].append(node)
    assert sorted(members.values()) == [list(range(-39, 0)), list(range(61)), [99]]
    assert all(component == nodes[0] for component, nodes in members.items())


@pytest.mark.parametrize("links", [0, 150, 400])
def test_random_graph_components_are_labelled_by_min_node_id(spark, links):
    rng = Random(links)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(links)]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    expected = [
        (node, min(component))
        for component in flood_fill(adjacency, adjacency.get)
        for node in component
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "source long, target long")
    )
    assert sorted(components_df.collect()) == sorted(expected)


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    rng = Random(3)
    pairs = rng.sample(list(product(range(14), repeat=2)), 36)
    costs = {pair: rng.randrange(1, 4) for pair in pairs}
    schema = "source long, target long, cost long"
    edges_df = create_local_df(
        spark, [(*pair, cost) for pair, cost in costs.items()], schema
    )
    assert sorted(shortest_paths(edges_df).collect()) == sorted(floyd_warshall(costs))


def test_hotspots_are_connected_components_of_dense_cells(spark, tables):
    pickup_points = [
        point
        for point in fetch_rows("start_lon, start_lat", "staged", tables)
        if any(point)
    ]
    pickup_counts = Counter(
        (floor(lon * 1000), floor(lat * 1000)) for lon, lat in pickup_points
    )
    dense_cells = [
        cell
        for cell, count in pickup_counts.items()
        if count >= max(2, len(pickup_points) / 20_000)
    ]

    def get_neighbours(cell):
        return product(*((index - 1, index, index + 1) for index in cell))

    expected = [
        (
            *cell,
            pickup_counts[cell],
            *min(region),
            len(region),
            sum(map(pickup_counts.get, region)),
        )
        for region in flood_fill(dense_cells, get_neighbours)
        for cell in region
    ]
    assert expected
    assert sorted(places.hotspot_regions(spark, tables).collect()) == sorted(expected)


def test_travel_times_are_shortest_paths_over_median_durations(spark, tables):
    zones_with_polygon = {
        zone_id
        for zone_id, ring in fetch_rows("zone_id, ring", "city_zones", tables)
        if ring
    }
    trips = fetch_rows(
        "pickup_zone_id, dropoff_zone_id, pickup_at, dropoff_at",
        "(SELECT DISTINCT * FROM zone_trips) WHERE dropoff_at > pickup_at",
        tables,
    )
    durations_by_route = defaultdict(list)
    for src, dst, pickup, dropoff in trips:
        duration_seconds = (dropoff - pickup) // timedelta(seconds=1)
        if (
            src != dst
            and {src, dst} <= zones_with_polygon
            and 60 <= duration_seconds <= 10_800
        ):
            durations_by_route[src, dst].append(duration_seconds)
    edge_costs = {
        route: statistics.median_low(durations)
        for route, durations in durations_by_route.items()
    }
    expected = [
        (*path, edge_costs.get(path[:2])) for path in sorted(floyd_warshall(edge_costs))
    ]
    assert sorted(places.zone_travel_times(spark, tables).collect()) == expected
