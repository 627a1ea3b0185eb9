"""Tests comparing generic operators and the jobs that use them with brute-force results."""

import itertools
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from cabstand.analytics.fleet import peak_concurrent_trips
from cabstand.history.resends import near_duplicate_groups
from cabstand.operators.components import connected_components
from cabstand.operators.joins import join_as_of
from cabstand.operators.quantiles import (
    few_values_at_ranks,
    nearest_rank,
    values_at_ranks,
)
from cabstand.schemas import DROPOFF, PICKUP
from cabstand.session import create_small_df
from tests.rows import MONDAY, make_raw_df, make_trip, values

TIMESTAMP_SCHEMA = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
}


def compute_component_labels(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("operator", [values_at_ranks, few_values_at_ranks])
def test_quantiles_match_nearest_rank_in_sorted_list(spark, operator):
    rng = random.Random(1)
    groups = {
        None: [rng.gauss(0, 50) for _ in range(501)],
        "crowded": [10 + rng.random() / 1e6 for _ in range(200)],
        "extreme": [-math.inf, -1e300, 0.0, 5e-324, 1e300, math.inf],
        "repeated": [7.0] * 300 + [8.0] * 3,
        "single": [1.5],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = create_small_df(spark, rows, {"key": "string", "value": "double"})
    percentiles = (1, 50, 99, 100)
    ranks = {f"p{percentile}": nearest_rank(percentile) for percentile in percentiles}

    result_df = operator(df.groupBy("key", "value").count(), ["key"], "value", ranks)
    assert values(result_df, "key", "count", *ranks) == [
        (
            key,
            len(group),
            *(sorted(group)[math.ceil(len(group) * p / 100) - 1] for p in percentiles),
        )
        for key, group in groups.items()
    ]


def test_connected_components_of_paths_stars_and_self_loops(spark):
    rng = random.Random(2)
    path = rng.sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((199, leaf) for leaf in range(100, 140)),
        *((rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)),
        (300, 300),
    ]
    result_df = connected_components(
        create_small_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    expected = sorted(
        pair for pair in compute_component_labels(edges).items() if pair[0] != pair[1]
    )
    assert values(result_df, "node", "component") == expected


def test_as_of_join_matches_latest_reading_within_max_age(spark):
    def make_ts(seconds: float) -> datetime:
        return MONDAY + timedelta(seconds=seconds)

    readings_df = create_small_df(
        spark,
        [
            ("a", make_ts(30), 1),
            ("a", make_ts(45), 2),
            ("a", make_ts(500), 3),
            (None, make_ts(30), 4),
        ],
        {"key": "string", "taken": "timestamp_ntz", "reading": "bigint"},
    )
    cases = [
        (29.9, None),
        (30, 1),
        (44.9, 1),
        (45, 2),
        (105, 2),
        (105.000001, None),
        (500, 3),
    ]
    events_df = create_small_df(
        spark,
        [("a", make_ts(seconds), expected) for seconds, expected in cases]
        + [(None, make_ts(31), None)],
        {"key": "string", "happened": "timestamp_ntz", "wanted": "bigint"},
    )
    joined = join_as_of(
        events_df, readings_df, "key", "happened", "taken", max_age=60
    ).collect()
    assert len(joined) == len(cases) + 1
    assert all(row.reading == row.wanted for row in joined)


@pytest.mark.parametrize("step", [1.0, 0.000001])
def test_near_duplicate_groups_match_pairwise_comparison(spark, step):
    rng = random.Random(3)
    before_midnight = datetime(2024, 1, 8, 23, 58, 30)

    def jitter() -> timedelta:
        return timedelta(seconds=rng.randrange(int(180 / step)) * step)

    trip_keys = {
        (
            vendor,
            before_midnight + jitter(),
            before_midnight + timedelta(minutes=20) + jitter(),
        )
        for vendor in (0, 1)
        for _ in range(220)
    }
    tolerance = timedelta(seconds=10)
    labels = compute_component_labels(
        (a, b)
        for a, b in itertools.combinations(trip_keys, 2)
        if a[0] == b[0]
        and abs(a[1] - b[1]) <= tolerance
        and abs(a[2] - b[2]) <= tolerance
    )
    group_sizes = Counter(labels.values())

    rows = [
        make_trip(vendorid=v or None) | {PICKUP: start, DROPOFF: end}
        for v, start, end in trip_keys
    ]
    result_df = near_duplicate_groups(make_raw_df(spark, *rows, *rows[:50])).fillna(
        0, "vendor_id"
    )
    columns = (
        "vendor_id",
        *TIMESTAMP_SCHEMA,
        "first_pickup",
        "first_dropoff",
        "group_size",
        "is_first",
    )
    assert values(result_df, *columns) == sorted(
        (*key, *first[1:], group_sizes[first], key == first)
        for key, first in labels.items()
    )


def test_long_chain_of_near_duplicates_forms_one_group(spark):
    chain = [make_trip(MONDAY + timedelta(seconds=10 * step)) for step in range(2_000)]
    unmatched_trip = make_trip(
        chain[-1][PICKUP] + timedelta(seconds=10, microseconds=1)
    )
    result_df = near_duplicate_groups(make_raw_df(spark, *chain, unmatched_trip))
    assert values(result_df, "first_pickup", "group_size") == [(MONDAY, 2_000)] * 2_000


def test_peak_concurrency_handles_overnight_and_back_to_back_trips(spark):
    def make_ts(day: int, hour: int, minute: int = 0) -> datetime:
        return datetime(2024, 1, day, hour, minute)

    intervals = [
        (make_ts(1, 8), make_ts(1, 9)),
        (make_ts(1, 9), make_ts(1, 10)),
        (make_ts(3, 23, 30), make_ts(4, 0, 10)),
        (make_ts(3, 23, 50), make_ts(4, 0, 20)),
        (make_ts(6, 23, 30), make_ts(7, 0)),
    ]
    peaks_df = peak_concurrent_trips(
        create_small_df(spark, intervals, TIMESTAMP_SCHEMA)
    )
    assert values(peaks_df, *peaks_df.columns) == [
        (date(2024, 1, 1), 1, make_ts(1, 8)),
        (date(2024, 1, 3), 2, make_ts(3, 23, 50)),
        (date(2024, 1, 4), 2, make_ts(4, 0)),
        (date(2024, 1, 6), 1, make_ts(6, 23, 30)),
    ]
