"""Tests for streaming jobs across micro-batches, restarts, replays and late-arriving data."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabstand.marts.summaries import compute_marts
from cabstand.plans.corrections import reload_month
from cabstand.schemas import RAW_TRIPS, TRIP_RECORD
from cabstand.sources.landing import Landing
from cabstand.streaming import upserts
from cabstand.streaming.intake import LandingWatcher, QuarantineJob
from cabstand.streaming.job import read_raw_stream
from tests.comparing import assert_same_rows
from tests.rows import (
    MONDAY,
    SECOND_LOAD,
    make_arrow_table,
    get_data_file_mtimes,
    write_monthly_file,
    make_raw_df,
    make_trip,
    values,
)


def timestamp_after(minutes: float) -> datetime:
    return MONDAY + timedelta(minutes=minutes)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def send(spark, tmp_path):
    """Write rows to a new source file, then run a job from its checkpoint on all available data."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def write_and_run(job, *rows):
        if rows:
            pq.write_table(
                make_arrow_table(rows, RAW_TRIPS),
                source_dir / f"{len(os.listdir(source_dir))}.parquet",
            )
        job.catch_up(read_raw_stream(spark, str(source_dir), max_files_per_batch=1))
        return job.result()

    return write_and_run


@pytest.fixture
def send_twice(send, monkeypatch):
    """Like `send`, but fail the job before Spark commits the batch, then restart to replay it."""

    def send_with_replay(job, *rows):
        original_process = job.process

        def process_then_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise RuntimeError("planned stop")

        with monkeypatch.context() as patch:
            patch.setattr(job, "process", process_then_fail)
            with pytest.raises(StreamingQueryException, match="planned stop"):
                send(job, *rows)
        return send(job)

    return send_with_replay


def test_watcher_loads_each_month_exactly_once(warehouse, tmp_path):
    landing_dir = tmp_path / "landing zone"
    write_monthly_file(landing_dir, "2025-01", make_trip(), make_trip())
    watcher = LandingWatcher(warehouse, str(landing_dir))
    watcher.catch_up(watcher.arrivals())

    legacy_schema = TRIP_RECORD | {"passenger_count": "int"}
    write_monthly_file(
        landing_dir, "2024-01", make_trip(passenger_count=3), layout=legacy_schema
    )
    os.utime(landing_dir / "yellow_tripdata_2024-01.parquet", (1e9, 1e9))
    (landing_dir / "notes.txt").write_text("not a monthly file")
    for _ in range(2):
        restarted_watcher = LandingWatcher(warehouse, str(landing_dir))
        restarted_watcher.catch_up(restarted_watcher.arrivals())
    replayed_path = landing_dir / "yellow_tripdata_2025-01.parquet"
    watcher.process(warehouse.spark.sql(f"SELECT '{replayed_path}' AS delivery"), 0)

    assert values(watcher.result(), "passenger_count") == [1.0, 1.0, 3.0]
    assert None not in values(watcher.result(), "_loaded_at")


def test_watcher_loads_nested_files_and_rejects_late_part_file_until_reload(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    month_dir = landing_dir / "yellow_tripdata_2025-02.parquet"
    month_dir.mkdir(parents=True)
    write_monthly_file(landing_dir / "archive", "2025-01", make_trip())
    pq.write_table(
        make_arrow_table([make_trip(vendorid=2)], TRIP_RECORD),
        month_dir / "first.parquet",
    )
    watcher = LandingWatcher(warehouse, str(landing_dir))
    watcher.catch_up(watcher.arrivals())
    assert values(watcher.result(), "vendorid") == [1, 2]

    pq.write_table(
        make_arrow_table([make_trip(vendorid=3)], TRIP_RECORD),
        month_dir / "late.parquet",
    )
    with pytest.raises(StreamingQueryException, match="reload that month"):
        watcher.catch_up(watcher.arrivals())
    reload_month(
        warehouse,
        Landing.in_folder(spark, str(landing_dir)),
        date(2025, 2, 1),
        SECOND_LOAD,
    )
    watcher.catch_up(watcher.arrivals())
    assert values(watcher.result(), "vendorid") == [1, 2, 3]


def test_rows_read_and_file_count_stay_bounded_across_batches(
    spark, location, monkeypatch
):
    job = upserts.ZoneSessionsJob(spark, location)
    rows_read = []
    original_read_buckets = job.trips.read_buckets

    def read_buckets_spy(buckets):
        buckets_df = original_read_buckets(buckets)
        rows_read.append(
            sum(pq.read_metadata(file).num_rows for file in buckets_df.inputFiles())
        )
        return buckets_df

    monkeypatch.setattr(job.trips, "read_buckets", read_buckets_spy)
    for batch_id in range(9):
        job.process(
            make_raw_df(spark, *[make_trip(timestamp_after(20 * batch_id))] * 2),
            batch_id,
        )
    assert rows_read == [0, 1, 2] * 3
    assert (
        len(get_data_file_mtimes(job.trips.path))
        == len(get_data_file_mtimes(job.table.path))
        == 3
    )
    assert values(job.result(), "trips") == [9]
    with pytest.raises(ValueError, match="buckets"):
        upserts.ZoneSessionsJob(spark, location, bucket_seconds=7_200)


def test_replay_restores_bucket_lost_during_partition_swap(spark, location):
    job = upserts.ZoneSessionsJob(spark, location)
    second_batch_df = make_raw_df(spark, make_trip(timestamp_after(5)))
    job.process(make_raw_df(spark, make_trip()), 0)
    job.process(second_batch_df, 1)
    job.trips.empty_partitions(job.trips.partitions())
    job.process(second_batch_df, 1)
    assert job.trips.read().count() == 2 and values(job.result(), "trips") == [2]


def test_quarantine_routes_each_row_to_exactly_one_table(
    spark, location, send, send_twice
):
    job = QuarantineJob(spark, location)
    send(job, make_trip(payment_type=0))
    counts_df = send_twice(
        job,
        make_trip(),
        make_trip(),
        make_trip(vendorid=None),
        make_trip(trip_distance=None),
    )
    assert values(counts_df, *counts_df.columns[1:]) == [(3, 2, 1, 0.4)]
    assert job.valid.read().count() == 3
    assert values(job.rejected.read(), "failed_rules") == [
        "distance,distance_cap",
        "payment",
    ]


def test_upsert_keeps_latest_valid_version_regardless_of_arrival_order(
    spark, zones, location, send, send_twice
):
    job = upserts.CleanTripsJob(spark, location, zones)
    assert send(job, make_trip(payment_type=0)).isEmpty()
    send(job, make_trip(_loaded_at=SECOND_LOAD, tip_amount=5.0))
    invalid_correction = make_trip(_loaded_at=datetime(2025, 1, 1), total_amount=-1.0)
    result_df = send_twice(
        job, make_trip(tip_amount=9.0), invalid_correction, make_trip(vendorid=None)
    )
    assert values(result_df, "vendor_id", "tip_amount") == [(None, 4.0), (1, 5.0)]


def test_daily_summary_matches_full_rebuild_after_each_batch(
    spark, zones, location, send, send_twice
):
    job = upserts.DailySummaryJob(spark, location, zones)
    first_batch = [
        make_trip(),
        make_trip(MONDAY + timedelta(days=1)),
        make_trip(MONDAY + timedelta(days=300)),
    ]
    second_batch = [
        make_trip(_loaded_at=SECOND_LOAD, total_amount=30.0),
        make_trip(timestamp_after(5)),
    ]
    for send_batch, rows, cumulative_rows in (
        (send, first_batch, first_batch),
        (send_twice, second_batch, first_batch + second_batch),
    ):
        expected_marts = compute_marts(
            make_raw_df(spark, *cumulative_rows), zones, ["daily_summary"]
        )
        assert_same_rows(
            send_batch(job, *rows), expected_marts["daily_summary"], tolerance=0
        )


def test_trip_is_counted_once_in_each_of_four_sliding_windows(
    spark, zones, location, send, send_twice
):
    job = upserts.DemandWindowsJob(spark, location, zones)
    send(job, make_trip())
    windows_df = send_twice(
        job,
        make_trip(_loaded_at=SECOND_LOAD),
        make_trip(timestamp_after(-0.01), fare_amount=0.1),
    )
    assert values(windows_df, "window_start", "window_end", "trips", "fares") == [
        (timestamp_after(-60), timestamp_after(0), 1, 0.1),
        (timestamp_after(-45), timestamp_after(15), 2, 20.1),
        (timestamp_after(-30), timestamp_after(30), 2, 20.1),
        (timestamp_after(-15), timestamp_after(45), 2, 20.1),
        (timestamp_after(0), timestamp_after(60), 1, 20.0),
    ]


def test_late_pickup_merges_sessions_across_month_boundary(
    spark, location, send, send_twice
):
    start_ts = datetime(2024, 1, 31, 23, 20)
    middle_ts = start_ts + timedelta(minutes=30)
    end_ts = start_ts + timedelta(minutes=60)
    after_gap_ts = end_ts + timedelta(minutes=30, microseconds=1)
    job = upserts.ZoneSessionsJob(spark, location)
    assert (
        send(
            job,
            make_trip(start_ts),
            make_trip(end_ts),
            make_trip(after_gap_ts),
            make_trip(pulocationid=None),
        ).count()
        == 3
    )
    sessions_df = send_twice(job, make_trip(middle_ts), make_trip(start_ts))
    assert values(sessions_df, *sessions_df.columns) == [
        (2, start_ts, end_ts, 3),
        (2, after_gap_ts, after_gap_ts, 1),
    ]
