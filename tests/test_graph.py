"""Compare connected components and shortest distances with a reference breadth-first search."""

from collections import Counter, defaultdict, deque

import pytest

from factfold.operators.graph import compute_shortest_distances, find_connected_groups
from factfold.plans.actors.reports import costar_distance
from factfold.plans.web.users import user_device_groups
from tests.support import collect_sorted_rows, collect_sql_rows


def build_adjacency_map(edges: list[tuple]) -> dict:
    neighbours = defaultdict(set)
    for member, item in edges:
        if member is not None and item is not None:
            neighbours["member", member].add(("item", item))
            neighbours["item", item].add(("member", member))
    return neighbours


def bfs_distances(source, neighbours: dict) -> dict:
    distances = {("member", source): 0}
    queue = deque([("member", source)])
    while queue:
        node = queue.popleft()
        for neighbour in neighbours[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def expected_components(edges: list[tuple]) -> list[tuple]:
    neighbours, components = build_adjacency_map(edges), {}
    for root in sorted({member for member, _ in edges} - {None}):
        if root not in components:
            reachable = bfs_distances(root, neighbours)
            members = [
                node_id for node_type, node_id in reachable if node_type == "member"
            ]
            components |= dict.fromkeys(
                members, (root, len(members), len(reachable) - len(members))
            )
    return sorted((member, *component) for member, component in components.items())


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_user_device_groups_match_bfs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = collect_sql_rows(
        "SELECT DISTINCT user_id, device_id FROM web_events", data_dir
    )
    assert sorted(
        collect_sorted_rows(user_device_groups(spark, data_dir))
    ) == expected_components(edges)


def test_components_with_long_chain_hubs_and_isolated_nodes(spark):
    chain_edges = [(i * 7919 % 300, i + step) for i in range(300) for step in (0, 1)]
    device_hub_edges = [(user, -1) for user in range(1_000, 13_000)]
    user_hub_edges = [(-5, device) for device in range(1_000, 13_000)]
    edges = [
        *chain_edges,
        *device_hub_edges,
        *user_hub_edges,
        (-1, None),
        (None, 0),
        (None, -1),
        (None, None),
    ]
    components_df = find_connected_groups(
        spark.createDataFrame(edges, "user long, device long"), "user", "device"
    )
    assert sorted(collect_sorted_rows(components_df)) == expected_components(edges)


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_costar_distances_match_bfs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = collect_sql_rows("SELECT actorid, filmid FROM actor_films", data_dir)
    credit_counts = Counter(actor for actor, _ in edges)
    source = min(
        credit_counts, key=lambda actor: (-credit_counts[actor], actor), default=None
    )
    hop_counts = bfs_distances(source, build_adjacency_map(edges))
    distances = {
        node_id: hops // 2
        for (node_type, node_id), hops in hop_counts.items()
        if node_type == "member"
    }
    expected = sorted((actor, source, distances.get(actor)) for actor in credit_counts)
    assert sorted(collect_sorted_rows(costar_distance(spark, data_dir))) == expected


def test_shortest_distances_traverse_cycle_both_ways_and_omit_unreachable_nodes(spark):
    cycle_df = spark.range(15).selectExpr(
        "id", "explode(array(id, (id + 1) % 15)) AS item"
    )
    edges_df = cycle_df.union(spark.sql("VALUES (99, 99), (0, NULL), (99, NULL)"))
    distances_df = compute_shortest_distances(edges_df, "id", "item", spark.range(1))
    assert sorted(collect_sorted_rows(distances_df)) == [
        (i, min(i, 15 - i)) for i in range(15)
    ]
