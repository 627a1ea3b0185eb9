"""Test reports and audits on small synthetic trip datasets against hand-computed results."""

import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from cabstand import schemas
from cabstand.catalog import QUERIES
from tests.rows import (
    FIRST_LOAD,
    MONDAY,
    SECOND_LOAD,
    THIRD_LOAD,
    ZONE_ROWS,
    make_arrow_table,
    make_trip,
    values,
)

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))
CASH = {"payment_type": 2}
UNKNOWN_PICKUP_ZONE = {"pulocationid": 99}


def timestamp_after(days: int = 0, hours: float = 0) -> datetime:
    return MONDAY + timedelta(days=days, hours=hours)


def route(origin: int | None, destination: int | None) -> dict:
    return {"pulocationid": origin, "dolocationid": destination}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on raw trips and optional tables of tuples or dicts."""

    def run_query(query_name, *raw_rows, **extra_tables):
        table_schemas = {
            "raw_trips": schemas.RAW_TRIPS,
            "taxi_zones": schemas.ZONES,
            "weather_hours": schemas.WEATHER_HOURS,
            "published_files": schemas.PUBLISHED_FILES,
            "landed_2025_11": schemas.TRIP_RECORD,
        }
        for table, rows in {
            "raw_trips": raw_rows,
            "taxi_zones": ZONE_ROWS,
            **extra_tables,
        }.items():
            records = (
                row if isinstance(row, dict) else dict(zip(table_schemas[table], row))
                for row in rows
            )
            pq.write_table(
                make_arrow_table(records, table_schemas[table]),
                tmp_path / f"{table}.parquet",
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def check(result, columns: str, *expected: tuple) -> None:
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert values(result, *columns.split()) == [
        tuple(map(approx_if_float, row)) for row in expected
    ]


def test_financial_kpis_distinguish_null_borough_from_subtotals(run):
    result = run(
        "financial_kpis",
        make_trip(),
        make_trip(
            timestamp_after(40), total_amount=30.0, **CASH, **UNKNOWN_PICKUP_ZONE
        ),
    )
    assert result.count() == 15
    check(
        result.filter("rollup_level IN (5, 7)"),
        "rollup_level pickup_borough trips revenue card_tips revenue_per_trip",
        (5, None, 1, 30.0, 0.0, 30.0),
        (5, "Manhattan", 1, 24.0, 4.0, 24.0),
        (7, None, 2, 54.0, 4.0, 27.0),
    )


def test_tip_bias_skips_null_tips_and_treats_zero_fare_as_no_tip(run):
    rows = (
        make_trip(),
        make_trip(timestamp_after(1), tip_amount=1.0, **CASH),
        make_trip(timestamp_after(2), tip_amount=None),
    )
    result = run(
        "tip_bias",
        *rows,
        make_trip(fare_amount=0.0),
        make_trip(**CASH, **UNKNOWN_PICKUP_ZONE),
    )
    check(
        result,
        "pickup_borough trips card_trips card_tip_pct naive_tip_pct",
        (None, 1, 0, None, 20.0),
        ("Manhattan", 4, 3, 10.0, 25 / 3),
    )


def test_fare_per_km_uses_lower_median_and_null_ratio_of_sums_for_zero_distance(run):
    short_trip = make_trip(trip_distance=0.001, fare_amount=0.0)
    check(
        run(
            "fare_per_km_by_borough",
            make_trip(),
            make_trip(trip_distance=1.0, fare_amount=5.0),
            short_trip,
        ),
        "distance_category trips mean_of_ratios median_ratio ratio_of_sums",
        ("0-1 km", 1, 0.0, 0.0, None),
        ("1-5 km", 2, (6.21 + 3.11) / 2, 3.11, 25 / (3.22 + 1.61)),
    )


def test_congestion_fee_impact_divides_by_citywide_day_count(run):
    before_fee_start = datetime(2025, 1, 4, 23, 59)
    fee_start = datetime(2025, 1, 5)
    rows = (
        make_trip(),
        make_trip(before_fee_start, **UNKNOWN_PICKUP_ZONE),
        make_trip(fee_start, minutes=0.5, cbd_congestion_fee=0.75),
    )
    check(
        run("congestion_fee_impact", *rows),
        "period pickup_borough trips_per_day speed_kmh charged_trips fee_revenue",
        ("after", "Manhattan", 1.0, None, 1, 0.75),
        ("before", None, 0.5, 12.88, 0, 0.0),
        ("before", "Manhattan", 0.5, 12.88, 0, 0.0),
    )


def test_top_zones_break_ties_by_id_and_compute_share_over_non_null_ids(run):
    rows = [make_trip(**route(zone, None)) for zone in (*range(1, 12), 99, None)]
    check(
        run("top_zones", *rows, make_trip(timestamp_after(1), **route(99, None))),
        "zone_rank role location_id share",
        (1, "pickup", 99, 2 / 13),
        *((zone + 1, "pickup", zone, 1 / 13) for zone in range(1, 10)),
    )


def test_zone_flows_include_reverse_trip_counts(run):
    routes = (2, 4), (2, 4), (4, 2), (2, 2), (99, 2), (2, None)
    check(
        run(
            "zone_flows",
            *(
                make_trip(timestamp_after(day), **route(*zone_ids))
                for day, zone_ids in enumerate(routes)
            ),
        ),
        "pickup_location_id dropoff_location_id pickup_borough trips origin_share reverse_trips",
        (2, 2, "Manhattan", 1, 1 / 3, 1),
        (2, 4, "Manhattan", 2, 2 / 3, 1),
        (4, 2, "Quillmoor", 1, 1.0, 2),
        (99, 2, None, 1, 1.0, 0),
    )


def test_route_travel_times_do_not_interpolate_percentiles(run):
    rows = [make_trip(minutes=minutes) for minutes in (0.5, 1, 2, 3, 4, 5, 6, 7, 8, 64)]
    check(
        run(
            "route_travel_times",
            *rows,
            make_trip(timestamp_after(hours=4)),
            make_trip(dolocationid=None),
        ),
        "is_rush_hour trips p50_minutes p90_minutes p99_minutes avg_minutes",
        (False, 1, 15, 15, 15, 15.0),
        (True, 10, 4, 8, 64, 10.0),
    )


def test_airport_traffic_counts_transfer_at_both_airports(run):
    rows = (
        make_trip(airport_fee=1.75, **route(4, 5)),
        make_trip(**UNKNOWN_PICKUP_ZONE),
        make_trip(**route(6, 1)),
    )
    check(
        run("airport_traffic", *rows),
        "airport_id direction other_borough trips airport_fees",
        (4, "from", "Quillmoor", 1, 1.75),
        (4, "to", None, 1, 0.0),
        (5, "to", "Quillmoor", 1, 1.75),
    )


def test_monthly_rollup_ratios_are_null_when_comparison_month_is_missing(run):
    rows = [
        make_trip(timestamp_after(day), **UNKNOWN_PICKUP_ZONE)
        for day in (0, 1, 30, 90, 364)
    ]
    check(
        run("monthly_rollup", *rows, make_trip()).filter("pickup_borough IS NULL"),
        "pickup_month active_days trip_share month_ratio year_ratio",
        (JANUARY, 2, 2 / 3, None, None),
        (FEBRUARY, 1, 1.0, 0.5, None),
        (APRIL, 1, 1.0, None, None),
        (date(2025, 1, 1), 1, 1.0, None, 0.5),
    )


def test_daily_trend_windows_use_calendar_days(run):
    check(
        run(
            "daily_trend",
            *(
                make_trip(timestamp_after(day), **UNKNOWN_PICKUP_ZONE)
                for day in (0, 6, 7, 28, 364)
            ),
        ),
        "pickup_date avg_trips_7d avg_trips_28d trips_year_before revenue_month_to_date",
        (date(2024, 1, 8), 1 / 7, 1 / 28, None, 24.0),
        (date(2024, 1, 14), 2 / 7, 2 / 28, None, 48.0),
        (date(2024, 1, 15), 2 / 7, 3 / 28, None, 72.0),
        (date(2024, 2, 5), 1 / 7, 3 / 28, None, 24.0),
        (date(2025, 1, 6), 1 / 7, 1 / 28, 1, 24.0),
    )


def test_category_mix_excludes_cash_trips_from_tip_categories(run):
    rows = (
        make_trip(),
        make_trip(timestamp_after(1), tip_amount=0.0),
        make_trip(timestamp_after(2), **CASH),
        make_trip(timestamp_after(30)),
    )
    check(
        run("category_mix", *rows).filter("dimension = 'tip_category'"),
        "pickup_month label trips share overall_share",
        (JANUARY, "No tip", 1, 0.5, 1 / 3),
        (JANUARY, "Standard (10-20%)", 1, 0.5, 2 / 3),
        (FEBRUARY, "Standard (10-20%)", 1, 1.0, 2 / 3),
    )


def test_weekday_profile_uses_earliest_peak_hour_and_citywide_service_days(run):
    rows = (
        make_trip(timestamp_after(hours=9)),
        make_trip(timestamp_after(7), **route(2, 3)),
        make_trip(timestamp_after(14), **UNKNOWN_PICKUP_ZONE),
    )
    check(
        run("weekday_profile", *rows, make_trip(timestamp_after(6))),
        "pickup_borough pickup_day_of_week service_days trips_per_day airport_share peak_hour",
        (None, 1, 3, 1 / 3, 1.0, 8),
        ("Manhattan", 0, 1, 1.0, 1.0, 8),
        ("Manhattan", 1, 3, 2 / 3, 0.5, 8),
    )


def test_zone_hour_demand_uses_time_based_lags_and_resets_surplus_daily(run):
    rows = [make_trip(timestamp_after(day), **route(2, None)) for day in (0, 1, 7)]
    check(
        run(
            "zone_hour_demand",
            *rows,
            make_trip(timestamp_after(hours=15.9), **route(None, 2)),
        ),
        "hour_start pickups dropoffs pickups_day_before pickups_week_before surplus_today",
        (MONDAY, 1, 0, 0, 0, -1),
        (timestamp_after(hours=16), 0, 1, 0, 0, 1),
        (timestamp_after(1), 1, 0, 1, 0, 0),
        (timestamp_after(7), 1, 0, 0, 1, -1),
    )


def test_weather_impact_baseline_uses_comparable_dry_hours_in_loaded_months(run):
    precipitation_by_day = {
        0: (0.0, 0.0),
        1: (0.0, 0.0),
        2: (1.0, 0.0),
        3: (1.0, 2.0),
        4: (None, 0.0),
    }
    precipitation_by_day |= {5: (1.0, 0.0), 35: (0.0, 0.0)}
    readings = [
        (timestamp_after(day), "Manhattan", 5.0, *amounts, SECOND_LOAD)
        for day, amounts in precipitation_by_day.items()
    ]
    readings.append((timestamp_after(2), "Manhattan", 5.0, 0.0, 0.0, FIRST_LOAD))
    rows = (
        make_trip(),
        make_trip(timestamp_after(2)),
        make_trip(timestamp_after(2, 0.5)),
        make_trip(timestamp_after(5)),
    )
    check(
        run("weather_demand_impact", *rows, weather_hours=readings),
        "weather hours trips expected_trips lift",
        ("dry", 2, 1, 1.0, 1.0),
        ("rain", 1, 2, 0.5, 4.0),
        ("snow", 1, 0, 0.5, 0.0),
    )


def test_load_report_groups_by_exact_file_name(run):
    other_file_rows = (
        make_trip(_source_file=source_file)
        for source_file in ("X_TRIPDATA_2024-01", "tripdata_2024-13")
    )
    check(
        run(
            "load_report",
            make_trip(),
            make_trip(),
            make_trip(_loaded_at=THIRD_LOAD, payment_type=0),
            *other_file_rows,
        ),
        "file_month row_count loads first_loaded_at last_loaded_at",
        (None, 1, 1, FIRST_LOAD, FIRST_LOAD),
        (JANUARY, 1, 1, FIRST_LOAD, FIRST_LOAD),
        (JANUARY, 3, 2, FIRST_LOAD, THIRD_LOAD),
    )


def test_late_arrivals_measure_delay_in_calendar_months(run):
    null_pickup_trip = make_trip() | {schemas.PICKUP: None}
    check(
        run(
            "late_arrivals",
            make_trip(),
            make_trip(),
            make_trip(timestamp_after(-8)),
            make_trip(timestamp_after(24)),
            null_pickup_trip,
        ),
        "months_late row_count valid_rows valid_dates",
        (None, 1, 0, 0),
        (-1, 1, 1, 1),
        (0, 2, 2, 1),
        (1, 1, 0, 0),
    )


def test_trip_versions_have_one_row_per_load(run):
    reloaded_rows = (
        make_trip(tip_amount=None, _loaded_at=loaded_at)
        for loaded_at in (SECOND_LOAD, THIRD_LOAD)
    )
    check(
        run("trip_versions", make_trip(), make_trip(tip_amount=5.0), *reloaded_rows),
        "version valid_from valid_to is_changed tip_amount",
        (1, FIRST_LOAD, SECOND_LOAD, False, 5.0),
        (2, SECOND_LOAD, THIRD_LOAD, True, None),
        (3, THIRD_LOAD, None, False, None),
    )


def test_reissue_diff_counts_duplicate_rows(run):
    source_file = "old/YELLOW_tripdata_2025-11.parquet"
    old_rows = [
        make_trip(vendorid=vendor, _source_file=source_file)
        for vendor in (None, 1, 1, 2, 3)
    ]
    new_rows = [
        *(make_trip(vendorid=vendor) for vendor in (None, 1, 4)),
        make_trip(vendorid=2, tip_amount=None),
    ]
    check(
        run("reissue_diff", *old_rows, make_trip(vendorid=4), landed_2025_11=new_rows),
        "vendorid change old_rows new_rows",
        (1, "changed", 2, 1),
        (2, "changed", 1, 1),
        (3, "removed", 1, 0),
        (4, "added", 0, 1),
    )


def test_daily_restatements_include_only_previously_loaded_dates(run):
    later_load = {"_loaded_at": datetime(2025, 6, 1)}
    changes = (
        make_trip(total_amount=24.125, **later_load),
        make_trip(**UNKNOWN_PICKUP_ZONE, **later_load),
        make_trip(timestamp_after(2), **later_load),
    )
    check(
        run("daily_restatements", make_trip(), make_trip(timestamp_after(1)), *changes),
        "pickup_borough trips_then trips_now cents_then cents_now",
        (None, 0, 1, 0, 2400),
        ("Manhattan", 1, 1, 2400, 2413),
    )


def test_refunds_match_only_valid_charges(run):
    vendor_totals = (None, -24.0), (1, -24.0), (1, -30.0), (2, -24.0), (3, 0.0)
    refunds = (
        make_trip(vendorid=vendor, fare_amount=-20.0, total_amount=total)
        for vendor, total in vendor_totals
    )
    charges = (
        make_trip(vendorid=None),
        make_trip(),
        make_trip(vendorid=2, payment_type=0),
    )
    check(
        run("refund_matching", *charges, *refunds),
        "vendorid refund_rows refund_total charge_total status",
        (None, 1, -24.0, 24.0, "full"),
        (1, 2, -30.0, 24.0, "different"),
        (2, 1, -24.0, None, "unmatched"),
    )


def test_pending_files_compare_latest_upload_with_latest_load(run):
    uploads = [
        ("a/YELLOW_TRIPDATA_2024-01.parquet", FIRST_LOAD, None),
        ("yellow_tripdata_2024-02.parquet", FIRST_LOAD, 1),
        ("yellow_tripdata_2024-02.parquet", SECOND_LOAD, 1),
        ("yellow_tripdata_2024-03.parquet.md5", FIRST_LOAD, 1),
        ("yellow_tripdata_2024-04.parquet", THIRD_LOAD, 1),
    ]
    rows = make_trip(), make_trip(_source_file="x/yellow_tripdata_2024-02.PARQUET")
    check(
        run("pending_files", *rows, published_files=uploads),
        "file_month last_published_at last_loaded_at status",
        (JANUARY, FIRST_LOAD, FIRST_LOAD, "loaded"),
        (FEBRUARY, SECOND_LOAD, FIRST_LOAD, "reissued"),
        (APRIL, THIRD_LOAD, None, "pending"),
    )


def test_not_null_check_also_covers_lineage_columns_of_complete_trips(run):
    incomplete_trip = make_trip(vendorid=None, dolocationid=None)
    check(
        run(
            "check_not_null",
            incomplete_trip,
            incomplete_trip,
            make_trip(_source_file=None),
            make_trip(**UNKNOWN_PICKUP_ZONE),
        ),
        "column_name vendor_id",
        ("_source_file", 1),
        ("dropoff_location_id", None),
        ("vendor_id", None),
    )


def test_uniqueness_check_distinguishes_duplicates_from_versions(run):
    overrides = {}, {}, {"store_and_fwd_flag": "n"}, {"_loaded_at": SECOND_LOAD}
    result = run(
        "check_unique_trips",
        make_trip(),
        *(make_trip(vendorid=None, **override) for override in overrides),
    )
    check(result, "vendorid row_count versions loads", (None, 4, 2, 2))


def test_accepted_values_check_requires_integer_codes_and_exact_flags(run):
    invalid_trip = make_trip(payment_type=0, ratecodeid=1.5, store_and_fwd_flag="y")
    blank_fields_trip = make_trip(
        payment_type=None, ratecodeid=None, store_and_fwd_flag=""
    )
    check(
        run(
            "check_accepted_values",
            make_trip(),
            invalid_trip,
            invalid_trip,
            blank_fields_trip,
        ),
        "column_name bad_number bad_text row_count",
        ("payment_type", 0.0, None, 2),
        ("ratecodeid", 1.5, None, 2),
        ("store_and_fwd_flag", None, "", 1),
        ("store_and_fwd_flag", None, "y", 2),
    )


def test_negative_amounts_check_flags_negative_fare_or_total(run):
    amounts = (-1.0, None), (-1.0, None), (0.0, -2.0), (math.nan, 0.0)
    rows = (make_trip(fare_amount=fare, total_amount=total) for fare, total in amounts)
    result = run("check_negative_amounts", *rows, make_trip(tip_amount=-1.0))
    check(result, "fare_amount total_amount", *amounts[:3])


def test_zone_relationships_check_allows_null_ids_and_unnamed_zones(run):
    rows = (
        make_trip(**route(99, 99)),
        make_trip(timestamp_after(3), **route(99, 8)),
        make_trip(**route(None, 7)),
    )
    check(
        run("check_zone_relationships", *rows),
        "role location_id trips first_date last_date",
        ("dropoff", 99, 1, date(2024, 1, 8), date(2024, 1, 8)),
        ("pickup", 99, 2, date(2024, 1, 8), date(2024, 1, 11)),
    )


def test_column_profile_counts_nan_as_distinct_but_excludes_it_from_min_max(run):
    rows = (
        make_trip(),
        make_trip(tip_amount=math.nan, store_and_fwd_flag=""),
        make_trip(tip_amount=None),
    )
    result = run("column_profile", *rows)
    assert result.count() == 20
    check(
        result.filter("column_name IN ('extra', 'store_and_fwd_flag', 'tip_amount')"),
        "column_name null_count distinct_count is_absent min_value max_value",
        ("extra", 3, 0, True, None, None),
        ("store_and_fwd_flag", 0, 2, False, None, None),
        ("tip_amount", 1, 2, False, 4.0, 4.0),
    )


def test_fare_total_audit_computes_net_discrepancy(run):
    rows = (
        make_trip(),
        make_trip(timestamp_after(1), tip_amount=None),
        make_trip(timestamp_after(2), tolls_amount=6.125),
    )
    check(
        run("fare_total_audit", *rows, make_trip(vendorid=None)),
        "vendor_id trips over_trips under_trips net_gap_cents max_gap_cents",
        (None, 1, 0, 0, 0, 0),
        (1, 3, 1, 1, 400 - 613, 613),
    )


def test_route_fare_outliers_require_five_trips_and_fare_above_twice_median(run):
    eligible_route_trips = (
        make_trip(fare_amount=fare) for fare in (0.0, 9.0, 10.0, 12.0, 20.0, 21.0)
    )
    low_volume_route_trips = (
        make_trip(fare_amount=fare, **UNKNOWN_PICKUP_ZONE)
        for fare in (1.0, 2.0, 3.0, 99.0)
    )
    result = run("route_fare_outliers", *eligible_route_trips, *low_volume_route_trips)
    check(
        result, "fare_amount route_trips median_fare fare_ratio", (21.0, 6, 10.0, 2.1)
    )


def test_mart_reconciliation_reports_trips_missing_from_zone_mart(run):
    rows = (
        make_trip(passenger_count=3.0),
        make_trip(**route(None, 2)),
        make_trip(**route(2, None)),
    )
    check(
        run("mart_reconciliation", *rows),
        "source trips missing_trips missing_passengers is_balanced",
        ("daily_summary", 3, 0, 0, True),
        ("hourly_patterns", 3, 0, 0, True),
        ("zone_destinations", 1, 2, 4, False),
        ("zone_origins", 2, 1, 1, False),
    )
