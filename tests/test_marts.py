"""Tests for the summary marts, using inputs small enough to verify by hand."""

import math
from datetime import timedelta

import pytest

from cabstand import schemas
from cabstand.marts.summaries import compute_marts
from tests.rows import MONDAY, make_raw_df, make_trip, values


@pytest.fixture(scope="module")
def marts(spark, zones):
    sunday = MONDAY - timedelta(days=1, hours=2)
    raw_df = make_raw_df(
        spark,
        make_trip(),
        make_trip(
            trip_distance=10.0, fare_amount=30.0, total_amount=30.01, payment_type=2
        ),
        make_trip(
            sunday, pulocationid=3, dolocationid=3, trip_distance=0.001, tip_amount=None
        ),
        make_trip(
            sunday,
            pulocationid=None,
            dolocationid=3,
            trip_distance=0.001,
            payment_type=2,
        ),
    )
    return compute_marts(raw_df, zones)


def test_marts_match_declared_schemas(marts):
    expected_schemas = (
        schemas.DAILY_SUMMARY,
        schemas.HOURLY_PATTERNS,
        schemas.ZONE_ANALYSIS,
    )
    assert [df.dtypes for df in marts.values()] == [
        list(s.items()) for s in expected_schemas
    ]


def test_fare_per_km_is_mean_of_ratios_in_daily_summary_and_ratio_of_sums_elsewhere(
    marts,
):
    assert values(
        marts["daily_summary"].filter("NOT is_weekend"), "avg_fare_per_km"
    ) == [4.04]
    assert values(marts["hourly_patterns"], "avg_fare_per_km") == [None, 2.59]
    assert values(marts["zone_analysis"], "avg_fare_per_km") == [None, 2.59]


def test_tip_averages_use_only_card_trips_and_amounts_round_half_up(marts):
    columns = (
        "pickup_borough",
        "avg_tip_amount_card",
        "avg_tip_pct_card",
        "avg_total_amount",
    )
    assert values(marts["daily_summary"], *columns) == [
        (None, None, None, 24.0),
        ("Manhattan", None, None, 24.0),
        ("Manhattan", 4.0, 20.0, 27.01),
    ]


def test_zone_analysis_excludes_zones_without_pickups_and_sorts_by_activity(marts):
    columns = (
        "location_id",
        "trips_as_origin",
        "trips_as_destination",
        "total_zone_activity",
    )
    assert marts["zone_analysis"].select(*columns).collect() == [
        (3, 1, 2, 3),
        (2, 2, 0, 2),
    ]


def test_hourly_patterns_sort_weekdays_before_weekends(marts):
    hours = marts["hourly_patterns"].select("is_weekend", "pickup_hour").collect()
    assert hours == [(False, 8), (True, 6)]


def test_extreme_amount_affects_only_its_own_group(spark, zones):
    outlier = make_trip(
        pulocationid=4, fare_amount=1e300, total_amount=math.inf, tip_amount=math.nan
    )
    daily_df = compute_marts(make_raw_df(spark, make_trip(), outlier), zones)[
        "daily_summary"
    ]
    revenue = {row.pickup_borough: row.total_revenue for row in daily_df.collect()}
    assert revenue == {"Manhattan": 24.0, "Quillmoor": math.inf}
