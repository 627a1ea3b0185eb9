"""Tests that no task reads, and therefore sorts, more trips than fit in a small input split."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cabstand.catalog import QUERIES
from cabstand.cleaning import versions
from cabstand.cleaning.versions import latest_trips
from cabstand.history import changes
from cabstand.schemas import RAW_TRIPS, TRIP_RECORD
from cabstand.session import SPLIT_SIZE_CONF, cap_split_size
from cabstand.sources import sizing
from cabstand.sources.dataset import Dataset
from tests.comparing import assert_same_rows
from tests.rows import (
    MONDAY,
    SECOND_LOAD,
    make_arrow_table,
    get_data_file_mtimes,
    make_trip,
)

# Spark adds a 4 MiB open cost to each file's size, so four tiny files fill a split.
FILES, FILES_PER_SPLIT = 12, 4


@pytest.fixture
def folder(spark, awkward_dir, tmp_path, configure):
    """Create a dataset with one raw trip per file, and configure Spark to read them in one task."""
    configure(SPLIT_SIZE_CONF, "128m")
    for table_path in Path(awkward_dir).iterdir():
        if table_path.name != "raw_trips.parquet":
            (tmp_path / table_path.name).symlink_to(table_path)
    (raw_dir := tmp_path / "raw_trips.parquet").mkdir()
    for i in range(FILES):
        pq.write_table(
            make_arrow_table([make_trip(vendorid=i)], RAW_TRIPS),
            raw_dir / f"{i}.parquet",
        )
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield str(tmp_path)
    spark.conf.unset("spark.sql.files.minPartitionNum")


def most_in_a_task(rows) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_raw_trips_are_read_in_small_splits(spark, folder):
    assert most_in_a_task(Dataset(spark, folder).raw_trips()) == FILES_PER_SPLIT


@pytest.mark.parametrize("size", ["1m", "512KB", "4096", "100b"])
def test_cap_split_size_preserves_smaller_session_setting(spark, configure, size):
    configure(SPLIT_SIZE_CONF, size)
    cap_split_size(spark)
    assert spark.conf.get(SPLIT_SIZE_CONF) == size


@pytest.mark.parametrize(
    "name",
    [
        "refund_matching",
        "build_with_checks",
        "check_card_tip_floor",
        "check_not_null",
        "check_zone_activity",
        "compare_builds",
    ],
)
def test_query_sorts_one_split_of_trips_per_task(spark, folder, monkeypatch, name):
    captured_dfs = []
    original_raw_trips = Dataset.raw_trips

    def raw_trips_spy(dataset):
        captured_dfs.append(original_raw_trips(dataset))
        return captured_dfs[-1]

    monkeypatch.setattr(Dataset, "raw_trips", raw_trips_spy)
    QUERIES[name](spark, folder).collect()
    assert set(map(most_in_a_task, captured_dfs)) == {FILES_PER_SPLIT}


def get_january_file_row_counts(warehouse) -> list[int]:
    partition_path = f"{warehouse.raw.path}/file_months=2024-01"
    return [
        pq.read_metadata(f"{partition_path}/{name}").num_rows
        for name in get_data_file_mtimes(partition_path)
    ]


def test_adopt_writes_one_split_per_task_from_any_reader(spark, folder, warehouse):
    warehouse.adopt(spark.read.parquet(f"{folder}/raw_trips.parquet"))
    assert get_january_file_row_counts(warehouse) == [FILES_PER_SPLIT] * 3


@pytest.mark.parametrize(
    "name",
    [
        "incremental_marts",
        "ingest_backfill",
        "ingest_last_available",
        "ingest_month",
        "monthly_refresh",
        "reload_month",
    ],
)
def test_job_writes_one_split_of_raw_trips_per_task(spark, folder, warehouse, name):
    QUERIES[name](spark, folder, warehouse.location)
    assert get_january_file_row_counts(warehouse) == [FILES_PER_SPLIT] * 3


TRIPS = [make_trip(MONDAY + timedelta(seconds=n)) for n in range(2_000)]


def link_tables_with_trips(
    source_dir: str, target_dir: Path, name: str, schema=RAW_TRIPS
) -> Path:
    """Write `TRIPS` to table `name` as one row group and symlink the rest from `source_dir`."""
    trips_path = target_dir / f"{name}.parquet"
    for table_path in Path(source_dir).iterdir():
        if table_path.name != trips_path.name:
            (target_dir / table_path.name).symlink_to(table_path)
    pq.write_table(make_arrow_table(TRIPS, schema), trips_path)
    return trips_path


NUM_SPLITS = 20


@pytest.fixture
def many_splits(spark, awkward_dir, tmp_path, configure, monkeypatch):
    """Create a dataset with raw trips sized as `NUM_SPLITS` splits, and set two shuffle partitions."""
    raw_path = link_tables_with_trips(awkward_dir, tmp_path, "raw_trips")
    monkeypatch.setattr(
        sizing, "TRIP_SPLIT_BYTES", raw_path.stat().st_size // NUM_SPLITS + 1
    )
    configure(sizing.SHUFFLE_PARTITIONS_CONF, "2")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return str(tmp_path)


def measure_max_tasks_per_stage(spark, name: str, data_dir: str, *args) -> int:
    """Run a query and return the maximum task count across its stages."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", data_dir)
    try:
        QUERIES[name](spark, data_dir, *args).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(data_dir))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize(
    "name",
    [
        "refund_matching",
        "build_with_checks",
        "check_card_tip_floor",
        "check_not_null",
        "check_zone_activity",
    ],
)
def test_query_sorts_shuffled_trips_in_one_task_per_split(spark, many_splits, name):
    assert measure_max_tasks_per_stage(spark, name, many_splits) >= NUM_SPLITS


def test_higher_session_shuffle_partition_count_is_preserved(
    spark, many_splits, configure
):
    configure(sizing.SHUFFLE_PARTITIONS_CONF, "500")
    Dataset(spark, many_splits).raw_trips()
    assert spark.conf.get(sizing.SHUFFLE_PARTITIONS_CONF) == "500"


ROWS_PER_TASK = 800


def get_partition_file_row_counts(warehouse, month: str) -> list[int]:
    partition_path = f"{warehouse.raw.path}/file_months={month}"
    return [
        pq.read_metadata(f"{partition_path}/{name}").num_rows
        for name in get_data_file_mtimes(partition_path)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "ingest_backfill",
        "ingest_last_available",
    ],
)
def test_job_splits_large_historical_row_group(
    spark, awkward_dir, tmp_path, warehouse, monkeypatch, name
):
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", ROWS_PER_TASK)
    history_path = link_tables_with_trips(awkward_dir, tmp_path, "raw_trips")
    QUERIES[name](spark, str(tmp_path), warehouse.location)
    assert max(get_partition_file_row_counts(warehouse, "2024-01")) <= ROWS_PER_TASK
    stored_df = warehouse.raw.read_months([date(2024, 1, 1)])
    assert_same_rows(stored_df, spark.read.parquet(str(history_path)), tolerance=0)


@pytest.mark.parametrize(
    ("name", "month"),
    [
        ("ingest_month", date(2024, 8, 1)),
        ("reload_month", date(2025, 11, 1)),
    ],
)
def test_job_splits_monthly_file_with_single_row_group(
    spark, awkward_dir, tmp_path, warehouse, monkeypatch, name, month
):
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", ROWS_PER_TASK)
    landed_path = link_tables_with_trips(
        awkward_dir, tmp_path, f"landed_{month:%Y_%m}", TRIP_RECORD
    )
    QUERIES[name](spark, str(tmp_path), warehouse.location)
    assert (
        max(get_partition_file_row_counts(warehouse, f"{month:%Y-%m}")) <= ROWS_PER_TASK
    )
    stored_df = warehouse.raw.read_months([month]).select(*TRIP_RECORD)
    assert_same_rows(stored_df, spark.read.parquet(str(landed_path)), tolerance=0)


def test_stored_raw_table_is_shuffled_in_one_task_per_split(
    spark, many_splits, warehouse
):
    warehouse.adopt(spark.read.parquet(f"{many_splits}/raw_trips.parquet"))
    total_bytes = sum(
        file.stat().st_size for file in Path(warehouse.raw.path).rglob("*.parquet")
    )
    latest_df = latest_trips(warehouse.raw.read())
    assert latest_df.rdd.getNumPartitions() >= total_bytes / sizing.TRIP_SPLIT_BYTES > 2


def test_compare_builds_counts_trip_keys_in_split_sized_partitions(
    spark, many_splits, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    configure("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    key_bytes = 5 * len(TRIPS)
    assert (
        measure_max_tasks_per_stage(spark, "compare_builds", many_splits)
        > key_bytes / sizing.TRIP_SPLIT_BYTES
    )


CORRECTIONS = [
    row | {"tip_amount": 5.0, "_loaded_at": SECOND_LOAD} for row in TRIPS[::50]
]


@pytest.fixture
def most_held(spark, many_splits, monkeypatch):
    """Run a query on one large row group and return the maximum input rows per task for a step.

    The query result must match a baseline run where the row group is under the task row limit.
    """

    def measure_max_task_rows(
        name: str, module=versions, step: str = "keep_greatest", extra=()
    ) -> int:
        raw_table = make_arrow_table([*TRIPS, *CORRECTIONS, *extra], RAW_TRIPS)
        pq.write_table(raw_table, f"{many_splits}/raw_trips.parquet")
        baseline = QUERIES[name](spark, many_splits).toArrow()
        assert baseline.num_rows
        max_row_counts = []
        original_step = getattr(module, step)

        def step_spy(rows, *args):
            max_row_counts.append(most_in_a_task(rows))
            return original_step(rows, *args)

        monkeypatch.setattr(module, step, step_spy)
        monkeypatch.setattr(sizing, "MAX_TASK_ROWS", ROWS_PER_TASK)
        assert_same_rows(QUERIES[name](spark, many_splits), baseline, tolerance=0)
        return max(max_row_counts)

    return measure_max_task_rows


@pytest.mark.parametrize("name", ["build_with_checks", "quality_report"])
def test_checked_build_sorts_large_row_group_across_tasks(most_held, name):
    assert most_held(name) <= ROWS_PER_TASK


@pytest.mark.parametrize(
    "name", ["check_card_tip_floor", "check_zone_activity", "daily_summary"]
)
def test_summary_table_sorts_large_row_group_across_tasks(most_held, name):
    assert most_held(name) <= ROWS_PER_TASK


@pytest.mark.parametrize("name", ["check_not_null", "clean_trips", "latest_trips"])
def test_cleaning_sorts_large_row_group_across_tasks(most_held, name):
    null_vendor_trips = [
        make_trip(vendorid=None),
        make_trip(vendorid=None, _loaded_at=SECOND_LOAD),
    ]
    assert most_held(name, extra=null_vendor_trips) <= ROWS_PER_TASK


def test_refund_matching_splits_large_row_group_across_tasks(most_held):
    refund = make_trip(fare_amount=-20.0, total_amount=-24.0)
    assert (
        most_held("refund_matching", changes, "match_refunds", [refund])
        <= ROWS_PER_TASK
    )


def test_shuffle_partitions_scale_with_row_count_for_highly_compressed_input(
    spark, many_splits, monkeypatch
):
    num_partitions = 2 * NUM_SPLITS
    monkeypatch.setattr(sizing, "PARTITION_ROWS", len(TRIPS) // num_partitions)
    assert (
        measure_max_tasks_per_stage(spark, "check_zone_activity", many_splits)
        >= num_partitions
    )


@pytest.mark.parametrize("name", ["compare_builds", "build_marts"])
def test_trip_keys_in_large_row_group_are_counted_across_tasks(most_held, name):
    assert most_held(name, step="flag_repeats") <= ROWS_PER_TASK
