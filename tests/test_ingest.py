"""Tests for exactly-once ingestion of monthly files with schema drift."""

import os
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import NumberFormatException

from cabstand.plans.ingest import ingest, ingest_months, load_zones
from cabstand.schemas import PICKUP, PUBLISHED_FILES, RAW_TRIPS, TRIP_RECORD
from cabstand.session import create_small_df
from cabstand.sources.drift import detect_schema_drift
from cabstand.sources.landing import Landing, conform_to_schema
from cabstand.sources.publications import (
    NoMonthAvailable,
    choose_month,
    build_upload_log,
)
from cabstand.sources.zone_csv import read_csv_lines
from tests.rows import (
    FIRST_LOAD,
    SECOND_LOAD,
    get_data_file_mtimes,
    write_monthly_file,
    make_raw_df,
    make_trip,
    values,
)

JANUARY_2024 = date(2024, 1, 1)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def folder(tmp_path):
    """Create three monthly files with different schemas, plus files the loader should ignore."""
    folder = tmp_path / "landing"
    row = make_trip(passenger_count=2, airport_fee=1.25, cbd_congestion_fee=0.75)
    uppercase_schema = {
        name.upper(): sql_type for name, sql_type in list(TRIP_RECORD.items())[:-1]
    }
    write_monthly_file(
        folder,
        "2024-01",
        row,
        row,
        layout=uppercase_schema | {"PASSENGER_COUNT": "bigint"},
    )
    write_monthly_file(
        folder, "2025-01", row, layout=dict(reversed(TRIP_RECORD.items()))
    )
    schema_without_fee = {
        name: sql_type
        for name, sql_type in TRIP_RECORD.items()
        if name != "airport_fee"
    }
    write_monthly_file(
        folder,
        "2025-02",
        row,
        layout=schema_without_fee | {"note": "string", "vendorid": "int"},
    )
    for ignored_file in (
        "yellow_tripdata_2025-13.parquet",
        "yellow_tripdata_2025-03.parquet.tmp",
    ):
        (folder / ignored_file).write_text("not a monthly file")
    return folder


@pytest.fixture
def landing(spark, folder):
    return Landing.in_folder(spark, str(folder))


@pytest.fixture
def uploads(spark, landing):
    upload_rows = [(path, datetime(2025, 3, 1), 1) for path in landing.paths.values()]
    return create_small_df(spark, upload_rows, PUBLISHED_FILES)


def test_ingest_conforms_files_to_raw_schema(warehouse, landing):
    results = ingest_months(warehouse.raw, landing, landing.months, FIRST_LOAD)
    assert [result.rows_added for result in results] == [2, 1, 1]
    raw_df = warehouse.raw.read()
    assert raw_df.dtypes == list(RAW_TRIPS.items())
    assert values(
        raw_df, "_source_file", "passenger_count", "airport_fee", "cbd_congestion_fee"
    ) == [
        ("yellow_tripdata_2024-01.parquet", 2.0, 1.25, None),
        ("yellow_tripdata_2024-01.parquet", 2.0, 1.25, None),
        ("yellow_tripdata_2025-01.parquet", 2.0, 1.25, 0.75),
        ("yellow_tripdata_2025-02.parquet", 2.0, None, 0.75),
    ]


def test_drift_report_lists_missing_unknown_and_retyped_columns(landing):
    assert values(
        detect_schema_drift(landing),
        "file_name",
        "column_name",
        "change",
        "value_count",
    ) == [
        ("yellow_tripdata_2024-01.parquet", "cbd_congestion_fee", "missing", 0),
        ("yellow_tripdata_2024-01.parquet", "passenger_count", "retyped", 2),
        ("yellow_tripdata_2025-02.parquet", "airport_fee", "missing", 0),
        ("yellow_tripdata_2025-02.parquet", "note", "unknown", 0),
        ("yellow_tripdata_2025-02.parquet", "vendorid", "retyped", 1),
    ]


def test_reingesting_month_writes_nothing(warehouse, landing):
    ingest(warehouse.raw, landing, FIRST_LOAD, year=2024, month=1)
    mtimes_before = get_data_file_mtimes(warehouse.raw.path)
    result = ingest(warehouse.raw, landing, SECOND_LOAD, year=2024, month=1)
    assert (result.status, result.rows_added) == ("skipped", 0)
    assert get_data_file_mtimes(warehouse.raw.path) == mtimes_before


def test_skips_month_already_loaded_with_different_path_and_case(
    spark, warehouse, landing
):
    replayed_trip = make_trip(_source_file="retry=2/é/YELLOW_TRIPDATA_2024-01.PARQUET")
    similar_filename_trip = make_trip(_source_file="yellow-tripdata-2025-01.parquet")
    warehouse.adopt(make_raw_df(spark, replayed_trip, similar_filename_trip))
    results = ingest_months(
        warehouse.raw, landing, [JANUARY_2024, JANUARY], SECOND_LOAD
    )
    assert [result.status for result in results] == ["skipped", "loaded"]
    assert warehouse.raw.read().count() == 3


def test_missing_file_raises_without_writing(warehouse, landing):
    with pytest.raises(FileNotFoundError, match="2025-03"):
        ingest(warehouse.raw, landing, FIRST_LOAD, year=2025, month=3)
    assert not os.path.exists(warehouse.location)


def test_missing_month_does_not_stop_a_backfill(warehouse, landing):
    results = ingest_months(
        warehouse.raw, landing, [JANUARY, date(2024, 12, 1)], FIRST_LOAD
    )
    assert [result.status for result in results] == ["missing", "loaded"]


@pytest.mark.parametrize(
    "given", [{}, {"year": 2024}, {"month": 1}, {"year": 2024, "month": 13}]
)
def test_ingest_requires_valid_year_and_month(warehouse, landing, given):
    with pytest.raises(ValueError):
        ingest(warehouse.raw, landing, FIRST_LOAD, **given)


def test_last_available_and_explicit_month_are_mutually_exclusive(
    warehouse, landing, uploads
):
    with pytest.raises(ValueError, match="not both"):
        ingest(warehouse.raw, landing, FIRST_LOAD, month=1, last_available_in=uploads)


def test_last_available_respects_publication_lag_and_lookback_limit(
    warehouse, landing, uploads
):
    with pytest.raises(NoMonthAvailable):
        ingest(
            warehouse.raw, landing, datetime(2025, 10, 15), last_available_in=uploads
        )
    assert not warehouse.raw.exists()
    assert choose_month(uploads, datetime(2025, 9, 15)) == FEBRUARY
    ingest(warehouse.raw, landing, datetime(2025, 3, 15), last_available_in=uploads)
    assert warehouse.raw.loaded_months(landing.months) == {JANUARY}


def test_builds_upload_log_from_file_modification_times(spark, folder):
    uploaded_at = datetime(2025, 3, 1).timestamp()
    os.utime(folder / "yellow_tripdata_2025-01.parquet", (uploaded_at, uploaded_at))
    assert (
        choose_month(build_upload_log(spark, str(folder)), datetime(2025, 5, 15))
        == JANUARY
    )


def test_retry_after_mid_file_failure_loads_only_uncommitted_months(
    warehouse, folder, landing
):
    string_fare_schema = TRIP_RECORD | {"fare_amount": "string"}
    valid_rows = [make_trip(fare_amount="20.0")] * 5_000
    # Deliberately corrupt the last fare so the load fails after writing the other rows.
    write_monthly_file(
        folder,
        "2025-02",
        *valid_rows,
        make_trip(fare_amount="twenty"),
        layout=string_fare_schema,
    )
    with pytest.raises(NumberFormatException):
        ingest_months(
            warehouse.raw, landing, landing.months, FIRST_LOAD, files_per_commit=2
        )
    assert warehouse.raw.loaded_months(landing.months) == {JANUARY_2024, JANUARY}
    assert warehouse.raw.read().count() == 3

    write_monthly_file(folder, "2025-02", *valid_rows, layout=string_fare_schema)
    results = ingest_months(warehouse.raw, landing, landing.months, SECOND_LOAD)
    assert [result.rows_added for result in results] == [0, 0, 5_000]
    assert warehouse.raw.read().count() == 5_003


def test_append_load_retry_adds_only_missing_rows(spark, warehouse):
    warehouse.adopt(make_raw_df(spark, make_trip()))
    rows = [
        make_trip(_loaded_at=SECOND_LOAD, vendorid=vendor_id)
        for vendor_id in (None, None, 2)
    ]
    for batch in (rows[:1], rows, rows):
        warehouse.raw.append_load(make_raw_df(spark, *batch), SECOND_LOAD)
    assert values(warehouse.raw.read(), "vendorid") == [None, None, 1, 2]


def test_conforming_utc_timestamps_preserves_wall_clock_time(spark, tmp_path):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    path = str(tmp_path / "instants.parquet")
    pq.write_table(
        pa.table({PICKUP: [dst_gap_time.replace(tzinfo=timezone.utc)]}), path
    )
    assert values(conform_to_schema(spark.read.parquet(path)), PICKUP) == [dst_gap_time]


def test_rejects_columns_that_differ_only_in_case(spark):
    with pytest.raises(ValueError, match="vendorid"):
        conform_to_schema(spark.sql("SELECT 1 AS VendorID, 2 AS vendorid"))


def test_load_zones_replaces_lookup_and_quarantines_malformed_lines(
    spark, warehouse, zones, tmp_path
):
    warehouse.zones.replace(zones)
    path = tmp_path / "zones.csv"
    lines = ['1,"N/A","Île, ""Old""",', '2,"unclosed,b,c', "3,first,b,c", "3,last,b,c"]
    path.write_bytes("\r\n".join([*lines, ""]).encode("utf-8-sig"))
    lookup_df = load_zones(warehouse, read_csv_lines(spark, str(path)))
    assert values(lookup_df, *lookup_df.columns) == [
        (1, "N/A", 'Île, "Old"', None),
        (3, "last", "b", "c"),
    ]
    assert warehouse.malformed_zone_lines.read().collect() == [(2, lines[1])]
