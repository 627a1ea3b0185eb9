"""Boundary tests for the clean layer, using hand-computed expected values."""

import math
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit, rand

from cabstand.cleaning.audit import cleaning_funnel, outlier_thresholds
from cabstand.cleaning.trips import clean_trips, publish_clean_view
from cabstand.cleaning.validity import rejected_trips, valid_trips
from cabstand.cleaning.versions import latest_trips
from cabstand.rules import CleaningRules
from cabstand.schemas import CLEAN_KEY, CLEAN_TRIPS, DROPOFF, FEES, PICKUP
from cabstand.sources.dataset import Dataset
from tests.comparing import assert_same_rows
from tests.rows import MONDAY, SECOND_LOAD, make_raw_df, make_trip, values


def between(start: str, end: str) -> dict:
    pickup, dropoff = (
        datetime.fromisoformat(f"2024-01-08 {time}") for time in (start, end)
    )
    return make_trip() | {PICKUP: pickup, DROPOFF: dropoff}


VALIDITY_CASES = {
    "first instant of the period": (make_trip(datetime(2024, 1, 1)), ""),
    "just before the period": (
        make_trip(datetime(2023, 12, 31, 23, 59, 59, 999_999)),
        "period",
    ),
    "last instant of the period": (make_trip(datetime(2025, 12, 31)), ""),
    "later on the last day": (make_trip(datetime(2025, 12, 31, 0, 0, 1)), "period"),
    "no time passes": (make_trip(minutes=0), "ordering"),
    "no distance": (make_trip(trip_distance=0.0), "distance"),
    "just under the distance cap": (make_trip(trip_distance=21.74), ""),
    "over the cap although it rounds to it": (
        make_trip(trip_distance=21.75),
        "distance_cap",
    ),
    "75 boundaries in almost 76 minutes": (between("08:00:00", "09:15:59"), ""),
    "76 boundaries in barely 75 minutes": (
        between("08:00:59", "09:16:00"),
        "duration_cap",
    ),
    "free trip": (make_trip(fare_amount=0.0, total_amount=0.0), ""),
    "negative amounts": (
        make_trip(fare_amount=-0.01, total_amount=-0.01),
        "fare,total",
    ),
    "NaN amounts": (
        make_trip(fare_amount=math.nan, total_amount=math.nan),
        "fare,total",
    ),
    "NaN distance": (make_trip(trip_distance=math.nan), "distance,distance_cap"),
    "no pickup time": (make_trip() | {PICKUP: None}, "period,ordering,duration_cap"),
    "payment code 0": (make_trip(payment_type=0), "payment"),
    "no payment code": (make_trip(payment_type=None), "payment"),
    "no zones and a negative tip": (make_trip(pulocationid=None, tip_amount=-1.0), ""),
}

DERIVATION_CASES = {
    "ordinary trip": (
        make_trip(),
        {
            "pickup_date": date(2024, 1, 8),
            "pickup_day_of_week": 1,
            "is_weekend": False,
            "is_rush_hour": True,
            "time_of_day": "Morning (8-12)",
            "trip_distance_km": 3.22,
            "trip_duration_minutes": 15,
            "speed_kmh": 12.87,
            "fare_per_km": 6.21,
            "tip_percentage": 20.0,
            "pickup_borough": "Manhattan",
            "dropoff_zone": "City Airport",
            "is_airport_trip": True,
            "distance_category": "1-5 km",
            "duration_category": "5-15 min",
            "fare_category": "$10-25",
            "tip_category": "Standard (10-20%)",
            "party_size": "Solo",
            "speed_category": "Slow (10-20)",
            **dict.fromkeys(FEES, 0.0),
        },
    ),
    "seconds across a minute": (
        between("08:00:50", "08:01:10"),
        {"trip_duration_minutes": 1},
    ),
    "seconds within a minute": (
        between("08:00:10", "08:00:50"),
        {
            "trip_duration_minutes": 0,
            "speed_kmh": 0.0,
            "speed_category": "Crawl (0-10)",
        },
    ),
    "into the skipped hour": (
        make_trip(datetime(2024, 3, 10, 1, 50), minutes=40),
        {"trip_duration_minutes": 40},
    ),
    "within the skipped hour": (
        make_trip(datetime(2024, 3, 10, 2, 30)),
        {"pickup_hour": 2},
    ),
    "zero fare": (
        make_trip(fare_amount=0.0),
        {"tip_percentage": 0.0, "tip_category": "No tip", "fare_per_km": 0.0},
    ),
    "unknown tip": (
        make_trip(tip_amount=None),
        {"tip_percentage": None, "tip_category": "No tip"},
    ),
    "unknown tip, zero fare": (
        make_trip(tip_amount=None, fare_amount=0.0),
        {"tip_percentage": None},
    ),
    "negative tip": (
        make_trip(tip_amount=-1.0),
        {"tip_percentage": -5.0, "tip_category": "Low (1-10%)"},
    ),
    "cash": (make_trip(payment_type=2), {"tip_percentage": None, "tip_category": None}),
    "no passengers": (
        make_trip(passenger_count=None),
        {"passenger_count": 0, "party_size": "Unknown"},
    ),
    "halves": (
        make_trip(passenger_count=2.5, ratecodeid=-0.5),
        {"passenger_count": 3, "rate_code_id": -1},
    ),
    "codes beyond an integer": (
        make_trip(passenger_count=3e9, ratecodeid=math.nan),
        {"passenger_count": 0, "rate_code_id": None},
    ),
    "distance that rounds down to a bound": (
        make_trip(trip_distance=0.624),
        {"trip_distance_km": 1.0, "distance_category": "0-1 km"},
    ),
    "endless fare": (
        make_trip(fare_amount=math.inf),
        {"fare_per_km": math.inf, "tip_percentage": 0.0},
    ),
    "midnight": (make_trip(MONDAY.replace(hour=0)), {"time_of_day": "Night (21-1)"}),
    "one at night": (
        make_trip(MONDAY.replace(hour=1)),
        {"time_of_day": "Late night (1-5)"},
    ),
    "end of the morning rush": (
        make_trip(MONDAY.replace(hour=9, minute=59)),
        {"is_rush_hour": True},
    ),
    "after the evening rush": (
        make_trip(MONDAY.replace(hour=20)),
        {"is_rush_hour": False},
    ),
    "Sunday": (
        make_trip(MONDAY - timedelta(days=1)),
        {"pickup_day_of_week": 0, "is_weekend": True, "is_rush_hour": True},
    ),
    "airport with its own service zone": (
        make_trip(dolocationid=1),
        {"is_airport_trip": False},
    ),
    "service zone spelled otherwise": (
        make_trip(dolocationid=6),
        {"is_airport_trip": False},
    ),
    "unlisted zone": (
        make_trip(dolocationid=999),
        {"dropoff_borough": None, "is_airport_trip": False},
    ),
}


def make_cases_df(spark, cases):
    """Build a DataFrame with one row per case, using the case index as the vendor ID."""
    rows = (row | {"vendorid": index} for index, (row, _) in enumerate(cases.values()))
    return make_raw_df(spark, *rows)


@pytest.fixture(scope="module")
def verdicts(spark):
    raw_df = make_cases_df(spark, VALIDITY_CASES)
    validation_df = (
        valid_trips(raw_df)
        .withColumn("failed_rules", lit(""))
        .union(rejected_trips(raw_df))
    )
    return dict(
        zip(
            VALIDITY_CASES,
            values(validation_df, "vendorid", "failed_rules"),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def derived(spark, zones):
    rows = (
        clean_trips(make_cases_df(spark, DERIVATION_CASES), zones)
        .orderBy("vendor_id")
        .collect()
    )
    return dict(zip(DERIVATION_CASES, rows, strict=True))


@pytest.mark.parametrize("case", VALIDITY_CASES)
def test_row_fails_exactly_the_expected_rules(verdicts, case):
    assert verdicts[case][1] == VALIDITY_CASES[case][1]


@pytest.mark.parametrize("case", DERIVATION_CASES)
def test_derived_columns(derived, case):
    expected = DERIVATION_CASES[case][1]
    assert {name: derived[case][name] for name in expected} == expected


@pytest.mark.parametrize(
    ("rival", "winning_tip"),
    [
        ({"_loaded_at": SECOND_LOAD, "_source_file": "a", "tip_amount": 1.0}, 1.0),
        ({"_loaded_at": SECOND_LOAD, "total_amount": -1.0, "tip_amount": 9.0}, 4.0),
        ({"_source_file": "z", "tip_amount": 1.0}, 1.0),
        ({"passenger_count": 2.0, "tip_amount": 1.0}, 1.0),
        ({"passenger_count": None, "tip_amount": 9.0}, 4.0),
    ],
)
def test_deduplication_follows_version_precedence(spark, rival, winning_tip):
    raw_df = make_raw_df(
        spark, make_trip(vendorid=None), make_trip(vendorid=None, **rival)
    )
    assert values(latest_trips(raw_df), "tip_amount") == [winning_tip]


def test_trip_id_depends_only_on_key_columns(spark):
    same_key_rows = [
        make_trip(fare_amount=0.0),
        make_trip(fare_amount=-0.0, _loaded_at=SECOND_LOAD),
    ]
    distinct_key_rows = [
        make_trip(pulocationid=None, dolocationid=2),
        make_trip(pulocationid=2, dolocationid=None),
    ]
    trip_ids = [
        clean_trips(make_raw_df(spark, row), None, ["trip_id", "tip_amount"])
        .first()
        .trip_id
        for row in same_key_rows + distinct_key_rows
    ]
    assert trip_ids[0] == trip_ids[1] and len(set(trip_ids)) == 3
    assert all(re.fullmatch("[0-9a-f]{32}", digest) for digest in trip_ids)


def test_cleaning_thresholds_are_configurable(spark):
    raw_df = make_raw_df(
        spark, make_trip(datetime(2026, 5, 1), 100, trip_distance=30.0), make_trip()
    )
    rules = CleaningRules(
        datetime(2026, 1, 1), datetime(2027, 1, 1), max_km=50, max_minutes=120
    )
    assert clean_trips(raw_df, None, ["pickup_date"], rules).collect() == [
        (date(2026, 5, 1),)
    ]


def test_zone_columns_require_zone_lookup(spark):
    with pytest.raises(ValueError, match="zone lookup"):
        clean_trips(make_raw_df(spark), None, ["is_airport_trip"])


def test_clean_dataframes_can_be_joined_despite_shared_expressions(spark, zones):
    old_df, new_df = (
        clean_trips(make_raw_df(spark, make_trip(tip_amount=tip)), zones)
        for tip in (2.0, 4.0)
    )
    joined_df = old_df.join(new_df, old_df.trip_id == new_df.trip_id)
    assert joined_df.select(old_df.tip_percentage, new_df.tip_percentage).collect() == [
        (10.0, 20.0)
    ]


def test_clean_view_is_queryable_and_matches_declared_schema(spark, zones):
    publish_clean_view(make_raw_df(spark, make_trip()), zones)
    assert spark.table("clean_trips").dtypes == list(CLEAN_TRIPS.items())
    assert spark.sql("SELECT count(*) FROM clean_trips").first()[0] == 1


@pytest.mark.parametrize(
    "column", ["time_of_day", "_loaded_at", "party_size", "tip_category"]
)
def test_column_pruning_preserves_values(spark, awkward_dir, column):
    dataset = Dataset(spark, awkward_dir)
    full_df = clean_trips(dataset.raw_trips(), dataset.zones())
    assert_same_rows(
        dataset.clean_trips(*CLEAN_KEY, column), full_df.select(*CLEAN_KEY, column)
    )


def test_deduplication_is_order_independent_and_idempotent(spark, awkward_dir):
    raw_df = Dataset(spark, awkward_dir).raw_trips()
    shuffled_df = raw_df.repartition(7).sortWithinPartitions(rand(1))
    assert_same_rows(latest_trips(latest_trips(shuffled_df)), latest_trips(raw_df))


def test_funnel_attributes_superseded_row_to_its_source_file(spark):
    newer_trip = make_trip(_loaded_at=SECOND_LOAD, _source_file="new")
    raw_df = make_raw_df(
        spark,
        make_trip(_source_file="old"),
        newer_trip,
        newer_trip,
        newer_trip | {"payment_type": 0},
    )
    assert values(cleaning_funnel(raw_df), "_source_file", "outcome", "row_count") == [
        ("new", "duplicate", 1),
        ("new", "kept", 1),
        ("new", "payment", 1),
        ("old", "duplicate", 1),
    ]


def test_percentile_is_interpolated_and_null_without_values(spark):
    raw_df = make_raw_df(
        spark, *(make_trip(minutes=minutes, trip_distance=None) for minutes in (0, 100))
    )
    assert values(
        outlier_thresholds(raw_df), "metric", "value_count", "p99", "above_cap"
    ) == [
        ("distance_km", 0, None, 0),
        ("duration_minutes", 2, 99.0, 1),
    ]
