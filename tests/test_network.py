"""Tests comparing the graph algorithms with brute-force reference implementations."""

import itertools
import random
from collections import Counter

import pytest

from cabstand.network import queries
from cabstand.network.centrality import zone_centrality
from cabstand.network.communities import zone_communities
from cabstand.network.paths import zone_fastest_paths
from cabstand.schemas import ROUTE
from cabstand.session import create_small_df
from cabstand.sources.dataset import Dataset
from tests.rows import ZONE_ROWS, values


def create_trips_df(spark, rows):
    return create_small_df(
        spark, rows, dict.fromkeys((*ROUTE, "trip_duration_minutes"), "bigint")
    )


def modularity(route_counts: Counter, labels: dict) -> float:
    degrees = Counter()
    for (a, b), weight in route_counts.items():
        degrees[labels[a]] += weight
        degrees[labels[b]] += weight
    internal_weight = sum(
        weight for (a, b), weight in route_counts.items() if labels[a] == labels[b]
    )
    return internal_weight / route_counts.total() - sum(
        (n / degrees.total()) ** 2 for n in degrees.values()
    )


def assert_near_optimal_communities(
    rows, route_counts: Counter, boroughs: dict
) -> None:
    labels = {row.location_id: row.community_id for row in rows}
    community_ids = set(labels.values())
    score = modularity(route_counts, labels)
    assert set(labels) == {zone for route in route_counts for zone in route}
    assert all(row.modularity == pytest.approx(score) for row in rows)
    assert all(
        label == min(z for z in labels if labels[z] == label) for label in community_ids
    )
    assert sum(row.trip_ends for row in rows) == 2 * route_counts.total()

    moves = (
        labels | {zone: label} for zone in labels for label in (*community_ids, "new")
    )
    merges = (
        {zone: target if label == source else label for zone, label in labels.items()}
        for target, source in itertools.combinations(community_ids, 2)
    )
    borough_labels = {zone: boroughs.get(zone) for zone in labels}
    best_alt_score = max(
        modularity(route_counts, alt) for alt in (*moves, *merges, borough_labels)
    )
    assert best_alt_score < score + 0.001


def test_centrality_matches_pagerank_power_iteration(spark):
    routes = [(1, 2)] * 3 + [(1, 1), (2, 3), (2, 1), (4, 3), (2, 99)]
    zones = sorted({zone for route in routes for zone in route})
    ranks = dict.fromkeys(zones, 1 / len(zones))
    for _ in range(300):
        next_ranks = Counter()
        for zone in zones:
            successors = [b for a, b in routes if a == zone] or zones
            for probability, targets in ((0.85, successors), (0.15, zones)):
                for target in targets:
                    next_ranks[target] += ranks[zone] * probability / len(targets)
        ranks = next_ranks

    trips_df = create_trips_df(spark, [(*route, 5) for route in (*routes, (None, 7))])
    result_df = zone_centrality(trips_df)
    assert dict(values(result_df, "location_id", "score")) == pytest.approx(
        ranks, abs=1e-9
    )
    degrees = values(result_df, "location_id", "trips_out", "trips_in")
    assert degrees[:3] == [(1, 4, 2), (2, 3, 3), (3, 0, 2)]


def test_fastest_paths_match_exhaustive_search(spark):
    edges = {(1, 2): 5, (2, 3): 5, (1, 3): 10, (3, 4): 0, (1, 4): 30}
    edges |= {(4, 5): 7, (5, 2): 1, (6, 1): 2}
    rows = [
        (*edge, minutes + offset)
        for edge, minutes in edges.items()
        for offset in (0, 0, 1, 9)
    ]
    rare_or_self_loop_rows = [(5, 6, 1)] * 2 + [(2, 2, 1)] * 3

    min_costs = {}
    for num_nodes in range(2, 7):
        for path in itertools.permutations(range(1, 7), num_nodes):
            if all(edge in edges for edge in itertools.pairwise(path)):
                cost = (
                    sum(edges[edge] for edge in itertools.pairwise(path)),
                    num_nodes - 1,
                )
                min_costs[path[0], path[-1]] = min(
                    cost, min_costs.get((path[0], path[-1]), cost)
                )

    result_df = zone_fastest_paths(
        create_trips_df(spark, rows + rare_or_self_loop_rows)
    )
    expected = sorted(
        (*pair, *cost, edges.get(pair)) for pair, cost in min_costs.items()
    )
    assert values(result_df, *result_df.columns) == expected


def test_detects_communities_that_span_boroughs(spark, zones):
    rng = random.Random(4)
    communities = [(2, 4, 8), (3, 5, 6), (9, 1, 999)]
    pairs = [
        tuple(rng.sample(community, 2)) for community in communities for _ in range(60)
    ]
    pairs += [tuple(rng.sample(sum(communities, ()), 2)) for _ in range(15)]
    trips_df = create_trips_df(
        spark, [(*pair, 5) for pair in (*pairs, (7, 7), (7, None))]
    )

    rows = zone_communities(trips_df, zones).collect()
    assert_near_optimal_communities(
        rows, Counter(pairs), {zone[0]: zone[1] for zone in ZONE_ROWS}
    )
    expected = {zone: min(community) for community in communities for zone in community}
    assert {row.location_id: row.community_id for row in rows} == expected


def test_communities_are_locally_optimal_on_medium_dataset(spark, medium_dir):
    dataset = Dataset(spark, medium_dir)
    routes_df = dataset.clean_trips(*ROUTE).filter(
        "pickup_location_id != dropoff_location_id"
    )
    boroughs = dict(values(dataset.zones(), "locationid", "borough"))
    rows = queries.zone_communities(spark, medium_dir).collect()
    assert_near_optimal_communities(rows, Counter(values(routes_df, *ROUTE)), boroughs)


def test_empty_input_returns_no_rows(spark, zones):
    trips_df = create_trips_df(spark, [])
    results = (
        zone_centrality(trips_df),
        zone_fastest_paths(trips_df),
        zone_communities(trips_df, zones),
    )
    assert all(df.isEmpty() for df in results)
