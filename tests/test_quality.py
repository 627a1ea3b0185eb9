"""Tests that every data quality check passes on valid tables and fails on corrupted ones."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from cabstand.cleaning.trips import clean_trips
from cabstand.marts.summaries import compute_marts
from cabstand.quality import plausibility, volume
from cabstand.quality.clocks import detect_clock_shifts
from cabstand.quality.raw_audits import source_freshness
from cabstand.quality.suite import list_all_violations, quality_report, violations
from cabstand.rules import CleaningRules
from cabstand.schemas import DAILY_SUMMARY
from cabstand.session import materialize, create_small_df
from tests.rows import FIRST_LOAD, MONDAY, make_raw_df, make_trip, values


@pytest.fixture(scope="module")
def healthy(spark, zones):
    noon = MONDAY.replace(hour=12)
    saturday = MONDAY + timedelta(days=5)
    raw_df = make_raw_df(
        spark,
        make_trip(),
        make_trip(vendorid=2),
        make_trip(noon, pulocationid=4),
        make_trip(saturday),
    )
    tables = {"clean_trips": clean_trips(raw_df, zones), **compute_marts(raw_df, zones)}
    return {name: materialize(df, name) for name, df in tables.items()}


@pytest.fixture(scope="module")
def damaged(healthy):
    """Return each table corrupted with implausible values, duplicated rows and an all-null row."""
    overrides = {
        "clean_trips": {"payment_type_id": "9L", "total_amount": "-1D"},
        "daily_summary": {
            "total_trips": "if(is_weekend, 50L, 1L)",
            "pickup_borough": "if(is_weekend, 'Quillmoor', pickup_borough)",
            "avg_tip_pct_card": "14.99D",
        },
        "hourly_patterns": {"total_trips": "1L"},
        "zone_analysis": {"total_zone_activity": "0L"},
    }
    tables = {}
    for name, df in healthy.items():
        corrupted_df = df.withColumns(
            {column: expr(sql) for column, sql in overrides[name].items()}
        )
        tables[name] = corrupted_df.union(corrupted_df).unionByName(
            df.limit(1).select(), True
        )
    return tables


def test_all_checks_pass_on_valid_tables(healthy):
    assert values(quality_report(healthy), "status", "failures") == [("pass", 0)] * 35


def test_all_checks_fail_on_corrupted_tables(damaged):
    assert values(quality_report(damaged), "status") == ["fail"] * 35


def test_violation_counts_match_reported_failures(damaged):
    counts_df = list_all_violations(damaged).groupBy("model", "check_name").count()
    reported = values(quality_report(damaged), "model", "check_name", "failures")
    assert values(counts_df, *counts_df.columns) == reported


def test_unknown_check_raises(healthy):
    with pytest.raises(ValueError, match="has no check"):
        violations("clean_trips", "unique_vendor", healthy["clean_trips"])


def test_month_missing_a_comparison_group_is_not_a_violation(healthy):
    weekends_df = healthy["daily_summary"].filter("is_weekend")
    assert values(
        plausibility.weekday_exceeds_weekend(weekends_df), "is_violation"
    ) == [False]
    assert plausibility.busiest_borough(weekends_df).isEmpty()


def test_average_tip_equal_to_threshold_passes(spark):
    # Summed as doubles in this order, these total just under 45 due to floating-point error.
    rows = [(datetime(2024, 1, 1), "Manhattan", rate) for rate in (16.0, 16.13, 12.87)]
    columns = ("pickup_month", "pickup_borough", "avg_tip_pct_card")
    schema = {name: DAILY_SUMMARY[name] for name in columns}
    monthly_df = plausibility.card_tip_floor(create_small_df(spark, rows, schema))
    assert values(monthly_df, "monthly_avg_tip_pct", "is_violation") == [(15.0, False)]


def test_freshness_warns_only_when_source_is_stale_or_empty(spark):
    deadline = FIRST_LOAD + timedelta(days=65)
    check_times = [
        FIRST_LOAD - timedelta(hours=12),
        deadline,
        deadline + timedelta(seconds=1),
    ]
    report = source_freshness(make_raw_df(spark, make_trip()), check_times).collect()
    assert [row.status for row in report] == ["pass", "pass", "warn"]
    assert [row.age_days for row in report[:2]] == [-0.5, 65.0]
    assert source_freshness(make_raw_df(spark), [deadline]).collect() == [
        (deadline, None, None, "warn")
    ]


def test_volume_gaps_group_consecutive_low_volume_days(spark):
    daily_counts = [0, 8, 8, 1, 0, 1, 2, 8, 8, 8, 8]
    pickups = [
        (date(2024, 1, day),)
        for day, n in enumerate(daily_counts, start=1)
        for _ in range(n)
    ]
    rules = CleaningRules(datetime(2024, 1, 1), datetime(2024, 1, len(daily_counts)))
    counts_df = volume.count_trips_per_date(
        create_small_df(spark, pickups, {"pickup_date": "date"}), rules
    )
    gaps_df = volume.find_volume_gaps(counts_df)
    assert values(gaps_df, *gaps_df.columns) == [
        (date(2024, 1, 1), date(2024, 1, 1), 1, 0, 8),
        (date(2024, 1, 4), date(2024, 1, 6), 3, 2, 8),
    ]
    assert volume.daily_volume(counts_df, floor=8).filter("is_violation").count() == 5


def test_detects_clock_shift_and_offset_per_month(spark):
    baseline_hours = [7] * 10 + [8] * 40 + [12] * 5 + [18] * 25 + [22] * 10
    shifts = {1: 0, 2: 5, 3: 0, 4: 0, 5: -1, 6: 0}
    rows = [
        (date(2024, m, 1), (hour + shifts[m]) % 24)
        for m in shifts
        for hour in baseline_hours
    ]
    result_df = detect_clock_shifts(
        create_small_df(spark, rows, {"pickup_month": "date", "pickup_hour": "int"})
    )
    assert values(result_df, "pickup_month", "hours_ahead", "is_violation") == [
        (date(2024, month, 1), shift, shift != 0) for month, shift in shifts.items()
    ]
