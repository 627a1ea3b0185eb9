"""Tests that bulk jobs shuffle only duplicate or late-arriving trips without changing results."""

from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from cabstand.cleaning import versions
from cabstand.cleaning.trips import clean_trips
from cabstand.cleaning.view import clean_trips_sql
from cabstand.marts.summaries import compute_marts
from cabstand.operators import dedup
from cabstand.plans import corrections, deploy, incremental
from cabstand.schemas import RAW_TRIPS
from cabstand.streaming import upserts
from tests.comparing import assert_same_rows
from tests.rows import (
    MONDAY,
    SECOND_LOAD,
    THIRD_LOAD,
    make_arrow_table,
    get_data_file_mtimes,
    make_trip,
)

UNIQUE_TRIPS = [make_trip(MONDAY + timedelta(seconds=n)) for n in range(1, 9_001)]
DUPLICATE_TRIPS = [
    make_trip(vendorid=None),
    make_trip(vendorid=None, tip_amount=5.0, _loaded_at=SECOND_LOAD),
    make_trip(fare_amount=-0.0),
    make_trip(fare_amount=0.0, _loaded_at=SECOND_LOAD),
]
MARCH_FILE = {
    "_source_file": "yellow_tripdata_2024-03.parquet",
    "_loaded_at": THIRD_LOAD,
}
LATE_TRIPS = [
    make_trip(vendorid=2, **MARCH_FILE),
    UNIQUE_TRIPS[0] | MARCH_FILE | {"total_amount": 30.0},
]


@pytest.fixture
def stored(spark, tmp_path):
    """Return a helper that writes rows to one Parquet file and reads it back as a DataFrame."""
    paths = (f"{tmp_path}/{index}.parquet" for index in count())

    def write_and_read(*rows):
        pq.write_table(make_arrow_table(rows, RAW_TRIPS), path := next(paths))
        return spark.read.parquet(path)

    return write_and_read


@pytest.fixture
def ranked(monkeypatch):
    """Record the number of input rows to each deduplication shuffle."""
    row_counts = []

    def spy_keep_greatest(df, *args):
        row_counts.append(df.count())
        return dedup.keep_greatest(df, *args)

    monkeypatch.setattr(versions, "keep_greatest", spy_keep_greatest)
    return row_counts


def test_hash_collisions_do_not_affect_deduplication(stored, monkeypatch):
    raw_df = stored(*UNIQUE_TRIPS[:50], *DUPLICATE_TRIPS, *LATE_TRIPS)
    short_hash = dedup.short_hash
    monkeypatch.setattr(dedup, "short_hash", lambda keys: short_hash(keys) % 64)
    assert_same_rows(
        versions.deduplicate_low_shuffle(raw_df, RAW_TRIPS),
        versions.latest_trips(raw_df),
    )


def test_micro_batch_shuffles_only_duplicate_trips(
    spark, zones, tmp_path, stored, ranked
):
    job = upserts.CleanTripsJob(spark, f"{tmp_path}/job", zones, bucket_seconds=86_400)
    job.process(stored(*UNIQUE_TRIPS, *DUPLICATE_TRIPS), 0)
    assert ranked == [len(DUPLICATE_TRIPS)]
    assert len(get_data_file_mtimes(job.trips.path)) == 2

    next_batch = [row | {"vendorid": 2} for row in UNIQUE_TRIPS] + LATE_TRIPS
    job.process(stored(*next_batch), 1)
    job.trips.empty_partitions(job.trips.partitions())
    job.process(stored(*next_batch), 1)
    assert ranked[1:] == [2, 2]
    assert_same_rows(
        job.result(),
        clean_trips(stored(*UNIQUE_TRIPS, *DUPLICATE_TRIPS, *next_batch), zones),
    )


def test_marts_shuffle_only_duplicate_trips(warehouse, zones, stored, ranked):
    raw_df = stored(*UNIQUE_TRIPS, *DUPLICATE_TRIPS)
    marts = deploy.fresh_marts(warehouse.adopt(raw_df, zones))
    assert ranked == [len(DUPLICATE_TRIPS)]
    for name, mart_df in marts.items():
        assert_same_rows(
            mart_df, compute_marts(raw_df, zones, [name])[name], tolerance=0
        )


def test_clean_view_keeps_unique_trips_in_same_partition(
    spark, warehouse, zones, stored, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_df = stored(*UNIQUE_TRIPS, *DUPLICATE_TRIPS)
    warehouse.adopt(raw_df, zones)
    view_df = spark.sql(
        clean_trips_sql(spark, warehouse.raw.as_query(), warehouse.zones.as_query())
    )
    assert_same_rows(view_df, clean_trips(raw_df, zones), tolerance=0)
    partition_counts_df = (
        view_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) == len(
        UNIQUE_TRIPS
    )


def test_clean_table_compacts_only_low_volume_dates(warehouse, zones, stored, ranked):
    low_volume_trips = [
        make_trip(MONDAY + timedelta(days=1), vendorid=vendor) for vendor in (1, 1, 2)
    ]
    raw_df = stored(*UNIQUE_TRIPS, *DUPLICATE_TRIPS, *low_volume_trips)
    incremental.store_clean_trips(warehouse.adopt(raw_df, zones))
    assert ranked == [len(DUPLICATE_TRIPS) + len(low_volume_trips)]
    assert (
        len(get_data_file_mtimes(f"{warehouse.clean.path}/pickup_date=2024-01-09")) == 1
    )
    assert_same_rows(warehouse.clean.read(), clean_trips(raw_df, zones))


def test_load_shuffles_only_late_and_duplicate_trips(warehouse, zones, stored, ranked):
    incremental.store_clean_trips(warehouse.adopt(stored(*UNIQUE_TRIPS), zones))
    incremental.apply_load(warehouse, stored(*LATE_TRIPS), THIRD_LOAD)
    assert ranked == [0, len(LATE_TRIPS) + 1]
    assert_same_rows(
        warehouse.clean.read(), clean_trips(stored(*UNIQUE_TRIPS, *LATE_TRIPS), zones)
    )


def test_republishing_shuffles_only_corrected_trips(
    spark, warehouse, zones, stored, ranked
):
    environment = deploy.Environment(user="bulk")
    for rows in (UNIQUE_TRIPS, LATE_TRIPS):
        warehouse.adopt(stored(*rows), zones)
        deploy.publish_tables(warehouse, environment, deploy.fresh_marts(warehouse))
    assert ranked == [0, 2]
    assert (
        spark.table(environment.name("daily_summary")).first().total_trips
        == len(UNIQUE_TRIPS) + 1
    )


def test_rollback_shuffles_only_late_and_duplicate_trips(warehouse, stored, ranked):
    incremental.store_latest_trips(
        warehouse.adopt(stored(*UNIQUE_TRIPS, *DUPLICATE_TRIPS, *LATE_TRIPS))
    )
    assert corrections.rollback_load(warehouse, THIRD_LOAD).count() == len(LATE_TRIPS)
    assert ranked == [len(DUPLICATE_TRIPS) + len(LATE_TRIPS) + 1, len(DUPLICATE_TRIPS)]
    assert_same_rows(
        warehouse.latest.read(),
        versions.latest_trips(stored(*UNIQUE_TRIPS, *DUPLICATE_TRIPS)),
    )


def test_daily_stream_shuffles_only_duplicate_trips(
    spark, zones, tmp_path, stored, ranked
):
    job = upserts.DailySummaryJob(
        spark, f"{tmp_path}/job", zones, bucket_seconds=86_400
    )
    raw_df = stored(*UNIQUE_TRIPS, *DUPLICATE_TRIPS)
    job.process(raw_df, 0)
    assert ranked == [len(DUPLICATE_TRIPS)]
    expected = compute_marts(raw_df, zones, ["daily_summary"])
    assert_same_rows(job.result(), expected["daily_summary"], tolerance=0)
