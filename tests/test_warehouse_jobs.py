"""Tests for the data that builds, incremental refreshes and corrections write or preserve."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, spark_partition_id

from cabstand.cleaning.trips import clean_trips
from cabstand.cleaning.versions import latest_trips
from cabstand.marts.summaries import compute_marts
from cabstand.plans import build, catch_up, corrections, incremental, queries
from cabstand.schedule import CURRENT_RUN
from cabstand.schemas import CSV_LINES, PUBLISHED_FILES, ROUTE
from cabstand.session import create_small_df
from cabstand.sources.dataset import Dataset
from cabstand.sources.landing import Landing
from tests.comparing import assert_same_rows
from tests.rows import (
    FIRST_LOAD,
    SECOND_LOAD,
    THIRD_LOAD,
    get_data_file_mtimes,
    write_monthly_file,
    make_raw_df,
    make_trip,
    values,
)

FEBRUARY_FILE = {
    "_source_file": "yellow_tripdata_2024-02.parquet",
    "_loaded_at": SECOND_LOAD,
}
MARCH_FILE = {
    "_source_file": "yellow_tripdata_2024-03.parquet",
    "_loaded_at": THIRD_LOAD,
}

HISTORY = [
    make_trip(),
    make_trip(datetime(2024, 1, 20, 9), pulocationid=3),
    make_trip(tip_amount=5.0, total_amount=25.0, **FEBRUARY_FILE),
    make_trip(datetime(2024, 1, 25, 9), **FEBRUARY_FILE),
    make_trip(datetime(2024, 2, 5, 9), pulocationid=5, **FEBRUARY_FILE),
]


class SimulatedCrash(Exception):
    """Raised to simulate the job process being killed."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def filled(spark, warehouse, zones):
    """Return a warehouse with all derived tables materialized."""
    warehouse.adopt(make_raw_df(spark, *HISTORY), zones)
    incremental.store_clean_trips(warehouse)
    incremental.store_latest_trips(warehouse)
    build.build(warehouse, warehouse.raw.read(), zones)
    return warehouse


def assert_matches_full_rebuild(warehouse):
    raw_df = warehouse.raw.read()
    zones = warehouse.zones.read()
    assert_same_rows(warehouse.latest.read(), latest_trips(raw_df))
    assert_same_rows(warehouse.clean.read(), clean_trips(raw_df, zones))
    for name, expected_df in compute_marts(raw_df, zones).items():
        assert_same_rows(build.read_model(warehouse, name), expected_df, tolerance=0)


def test_model_rebuild_removes_stale_rows_and_preserves_other_models(
    spark, filled, zones, configure
):
    hourly_mtimes = get_data_file_mtimes(filled.hourly.path)
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    built_models = build.build(
        filled, make_raw_df(spark, make_trip()), zones, ["daily_summary"]
    )
    assert values(built_models["daily_summary"], "pickup_date") == [date(2024, 1, 8)]
    assert get_data_file_mtimes(filled.hourly.path) == hourly_mtimes


@pytest.mark.parametrize("model", ["daily_summary", "zone_analysis"])
def test_build_does_not_overwrite_directory_with_unrelated_files(
    spark, warehouse, zones, model
):
    notes_path = Path(warehouse.location, "final", model, "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("no part of the table")
    with pytest.raises(ValueError, match="notes.txt"):
        build.build(warehouse, make_raw_df(spark, make_trip()), zones, [model])
    assert notes_path.exists()


def test_build_rejects_unknown_model(spark, warehouse, zones):
    with pytest.raises(ValueError, match="weekly"):
        build.build(warehouse, make_raw_df(spark), zones, ["weekly"])


def test_clean_layer_check_failure_preserves_published_tables(spark, warehouse, zones):
    def build_and_get_statuses(*rows):
        outcomes = build.build_with_checks(warehouse, make_raw_df(spark, *rows), zones)
        assert warehouse.report("quality_report").read().count() == len(outcomes)
        return [
            tuple(row)[1:]
            for row in build.describe_checked_build(spark, outcomes).collect()
        ]

    passed = ("passed", 1, 0, 0)
    assert build_and_get_statuses(make_trip(tip_amount=0.0)) == [
        passed,
        ("failed", 1, 1, 1),
        passed,
        passed,
    ]
    published_mtimes = get_data_file_mtimes(warehouse.daily.path)
    skipped = ("skipped", None, None, None)
    assert build_and_get_statuses(make_trip(), make_trip(vendorid=None)) == [
        ("failed", 2, 1, 1),
        *[skipped] * 3,
    ]
    assert get_data_file_mtimes(warehouse.daily.path) == published_mtimes


def test_incremental_load_rewrites_only_affected_partitions(spark, filled):
    tables = (filled.clean, filled.daily, filled.hourly)
    mtimes_before = [get_data_file_mtimes(table.path) for table in tables]
    load_df = make_raw_df(
        spark,
        make_trip(datetime(2024, 3, 1, 9), **MARCH_FILE),
        make_trip(tip_amount=6.0, total_amount=26.0, **MARCH_FILE),
        HISTORY[-1] | MARCH_FILE | {"total_amount": -1.0},
    )
    assert incremental.apply_load(filled, load_df, THIRD_LOAD) == {
        date(2024, 1, 8),
        date(2024, 3, 1),
    }

    assert_matches_full_rebuild(filled)
    assert all(table.is_built() for table in tables)
    unchanged_partitions = [
        sorted(
            name.split("/")[0]
            for name, _ in mtimes.items() & get_data_file_mtimes(table.path).items()
        )
        for table, mtimes in zip(tables, mtimes_before)
    ]
    assert unchanged_partitions == [
        [f"pickup_date=2024-{day}" for day in ("01-20", "01-25", "02-05")],
        ["month=2024-02-01"],
        ["month=2024-02-01"],
    ]


def test_rerun_restores_month_lost_during_partition_swap(spark, filled):
    for table in (filled.daily, filled.hourly, filled.zone_totals, filled.latest):
        table.empty_partitions([date(2024, 1, 1)])
    incremental.apply_load(
        filled, make_raw_df(spark, make_trip(**MARCH_FILE)), THIRD_LOAD
    )
    assert_matches_full_rebuild(filled)


def test_rollback_restores_previous_versions_when_retried_after_crash(
    filled, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filled.raw, "delete_load", stop)
        corrections.rollback_load(filled, SECOND_LOAD)

    changes_df = corrections.rollback_load(filled, SECOND_LOAD)
    assert values(changes_df, "action", "removed_total", "restored_total") == [
        ("deleted", 24.0, None),
        ("deleted", 24.0, None),
        ("restored", 25.0, 24.0),
    ]
    assert values(filled.raw.read(), "_loaded_at") == [FIRST_LOAD] * 2
    assert not filled.raw.loaded_months([date(2024, 2, 1)])
    assert_matches_full_rebuild(filled)

    mtimes_before = get_data_file_mtimes(filled.location)
    assert corrections.rollback_load(filled, SECOND_LOAD).isEmpty()
    assert get_data_file_mtimes(filled.location) == mtimes_before


def test_rollback_of_duplicate_file_load_preserves_first_load(spark, warehouse):
    warehouse.adopt(make_raw_df(spark, make_trip(), make_trip(_loaded_at=SECOND_LOAD)))
    corrections.rollback_load(warehouse, SECOND_LOAD)
    assert values(warehouse.raw.read(), "_loaded_at") == [FIRST_LOAD]

    for loaded_at in (FIRST_LOAD, SECOND_LOAD):
        corrections.rollback_load(warehouse, loaded_at)
    assert warehouse.raw.read().isEmpty()


def test_rollback_recovers_rows_after_crash_during_shared_partition_swap(
    spark, warehouse, monkeypatch
):
    raw_table = warehouse.adopt(
        make_raw_df(spark, make_trip(), make_trip(_loaded_at=SECOND_LOAD))
    ).raw
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            raw_table,
            "replace_partitions",
            lambda _: stop(raw_table.empty_partitions(["2024-01"])),
        )
        corrections.rollback_load(warehouse, SECOND_LOAD)
    assert raw_table.read().isEmpty()

    corrections.rollback_load(warehouse, SECOND_LOAD)
    assert values(raw_table.read(), "_loaded_at") == [FIRST_LOAD]


def test_reload_month_replaces_reissued_file_rows_in_all_tables(
    spark, filled, tmp_path
):
    write_monthly_file(
        tmp_path / "landing", "2024-02", make_trip(datetime(2024, 2, 6, 9))
    )
    landing = Landing.in_folder(spark, str(tmp_path / "landing"))
    january_mtimes = get_data_file_mtimes(f"{filled.raw.path}/file_months=2024-01")

    corrections.reload_month(filled, landing, date(2024, 2, 1), THIRD_LOAD)

    assert values(filled.raw.read(), "_loaded_at") == [
        FIRST_LOAD,
        FIRST_LOAD,
        THIRD_LOAD,
    ]
    assert (
        get_data_file_mtimes(f"{filled.raw.path}/file_months=2024-01") == january_mtimes
    )
    assert_matches_full_rebuild(filled)


@pytest.fixture
def backlog(spark, tmp_path):
    """Create a backlog: January current, February reissued, March new, April missing, May not due."""
    landing_dir = tmp_path / "landing"
    write_monthly_file(landing_dir, "2024-01", make_trip(datetime(2024, 1, 2, 9)))
    write_monthly_file(landing_dir, "2024-02", make_trip(datetime(2024, 1, 26, 9)))
    write_monthly_file(
        landing_dir,
        "2024-03",
        make_trip(datetime(2024, 3, 4, 9)),
        make_trip(datetime(2024, 3, 5, 9)),
    )
    write_monthly_file(landing_dir, "2024-05", make_trip(datetime(2024, 5, 6, 9)))
    publish_months = {1: 3, 2: 5, 3: 5, 4: 5, 5: 6}
    published_files = [
        (f"yellow_tripdata_2024-0{month}.parquet", datetime(2024, publish_month, 1), 1)
        for month, publish_month in publish_months.items()
    ]
    return Landing.in_folder(spark, str(landing_dir)), create_small_df(
        spark, published_files, PUBLISHED_FILES
    )


def test_catch_up_loads_pending_files_and_is_idempotent(filled, backlog):
    unaffected_mtimes = get_data_file_mtimes(
        f"{filled.clean.path}/pickup_date=2024-01-20"
    )
    outcomes = catch_up.catch_up(filled, *backlog, THIRD_LOAD)
    assert [outcome[2:] for outcome in outcomes] == [
        ("skipped", 0),
        ("replaced", 1),
        ("loaded", 2),
        ("missing", 0),
    ]
    assert_matches_full_rebuild(filled)
    expected_days = [(1, 8), (1, 20), (1, 26), (3, 4), (3, 5)]
    daily_revenue = values(filled.daily.read(), "pickup_date", "total_revenue")
    assert daily_revenue == [(date(2024, *day), 24.0) for day in expected_days]
    assert (
        get_data_file_mtimes(f"{filled.clean.path}/pickup_date=2024-01-20")
        == unaffected_mtimes
    )

    mtimes_before = get_data_file_mtimes(filled.location)
    catch_up.catch_up(filled, *backlog, THIRD_LOAD)
    assert get_data_file_mtimes(filled.location) == mtimes_before


def test_catch_up_completes_interrupted_refresh(spark, filled, backlog, monkeypatch):
    landing, published_files_df = backlog
    february_landing = Landing(
        spark, {date(2024, 2, 1): landing.paths[date(2024, 2, 1)]}
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(catch_up, "clear_vacated", stop)
        catch_up.catch_up(filled, february_landing, published_files_df, THIRD_LOAD)

    outcomes = catch_up.catch_up(filled, landing, published_files_df, THIRD_LOAD)
    assert [outcome.status for outcome in outcomes] == [
        "skipped",
        "skipped",
        "loaded",
        "missing",
    ]
    assert_matches_full_rebuild(filled)


def test_update_zones_is_idempotent(spark, warehouse, zones):
    warehouse.zones.replace(zones.filter("locationid IN (2, 4)"))
    zone_csv_df = create_small_df(
        spark, [(1, "2,Manhattan,New Market,Core Zone"), (2, "7,,,")], CSV_LINES
    )
    trips_df = clean_trips(make_raw_df(spark, make_trip()), None, ROUTE)

    changes_df = corrections.update_zones(warehouse, zone_csv_df, trips_df)
    assert values(changes_df, "locationid", "change", "pickups", "dropoffs") == [
        (2, "changed", 1, 0),
        (4, "removed", 0, 1),
        (7, "added", 0, 0),
    ]
    assert values(warehouse.zones.read(), "locationid", "zone") == [
        (2, "New Market"),
        (7, None),
    ]
    assert corrections.update_zones(warehouse, zone_csv_df, trips_df).isEmpty()


def test_adopt_adds_new_file_to_existing_partition_without_duplicates(spark, warehouse):
    trip_a, trip_b = (
        make_trip(_source_file=name) for name in ("a.parquet", "b.parquet")
    )
    for rows in ([trip_a], [trip_a, trip_b], [trip_b]):
        warehouse.adopt(make_raw_df(spark, *rows))
    assert values(warehouse.raw.read(), "_source_file") == ["a.parquet", "b.parquet"]


def test_seed_completes_after_interruption(spark, warehouse):
    warehouse.raw.replace_partitions(make_raw_df(spark, *HISTORY[:2]))
    history_df = make_raw_df(spark, *HISTORY)
    assert_same_rows(warehouse.seed(history_df).raw.read(), history_df)


def test_rolled_back_load_is_not_reingested_in_persistent_warehouse(
    spark, small_dir, warehouse
):
    rolled_back_load_time = corrections.get_latest_load_time(
        Dataset(spark, small_dir).raw_trips()
    )
    assert not queries.rollback_load(spark, small_dir, warehouse.location).isEmpty()
    mtimes_before = get_data_file_mtimes(warehouse.location)
    assert len(get_data_file_mtimes(warehouse.latest.path)) == len(
        warehouse.latest.partitions()
    )
    assert queries.rollback_load(spark, small_dir, warehouse.location).isEmpty()
    assert get_data_file_mtimes(warehouse.location) == mtimes_before
    queries.ingest_month(spark, small_dir, warehouse.location)
    assert rolled_back_load_time not in values(
        warehouse.raw.read().select("_loaded_at").distinct(), "_loaded_at"
    )


def test_incremental_marts_accumulate_across_loads(spark, medium_dir, warehouse):
    dataset = Dataset(spark, medium_dir)
    months = [date(2025, 12, 1), date(2025, 11, 1)]
    for month in months:
        queries.incremental_marts(spark, medium_dir, warehouse.location, month)
    raw_df = dataset.raw_trips().unionByName(
        dataset.landing().read_as_raw(months, CURRENT_RUN)
    )
    for name, expected_df in compute_marts(raw_df, dataset.zones()).items():
        assert_same_rows(build.read_model(warehouse, name), expected_df, tolerance=0)


def test_monthly_refresh_updates_stored_trips_and_catalog_entries(
    spark, filled, tmp_path
):
    other_session = spark.newSession()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS taxi LOCATION '{tmp_path}/catalog'")
    build.register_marts(filled, "taxi")
    table_names = (
        "global_temp.clean_trips",
        "global_temp.daily_summary",
        "taxi.daily_summary",
    )
    assert [other_session.table(name).count() for name in table_names] == [4, 4, 4]

    write_monthly_file(
        tmp_path / "landing",
        "2024-03",
        make_trip(datetime(2024, 3, 4, 9)),
        make_trip(tip_amount=9.0),
    )
    published_files = [(MARCH_FILE["_source_file"], datetime(2024, 5, 1), 1)]
    landing = Landing.in_folder(spark, str(tmp_path / "landing"))
    build.monthly_refresh(
        filled,
        landing,
        create_small_df(spark, published_files, PUBLISHED_FILES),
        THIRD_LOAD,
    )
    assert_matches_full_rebuild(filled)
    assert [other_session.table(name).count() for name in table_names] == [5, 5, 5]


def test_failed_overwrite_preserves_published_table(filled):
    for table in (filled.daily, filled.zone_analysis):
        snapshot = table.read().toArrow()
        df = table.read().repartition(2)
        with pytest.raises(SparkRuntimeException, match="planned failure"):
            failing_assertion = assert_true(
                spark_partition_id() == 0, "planned failure"
            )
            table.replace(df.union(df).filter(failing_assertion.isNull()))
        assert_same_rows(table.read(), snapshot)
