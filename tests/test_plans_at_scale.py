"""Tests for the physical plan and scratch storage properties that large-scale runs depend on."""

import contextlib
import io
import re
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from cabstand import session
from cabstand.catalog import QUERIES
from cabstand.cleaning.trips import clean_trips, clean_trips_by_date
from cabstand.operators.joins import join_aggregate
from cabstand.quality.suite import list_all_violations, totals_with_checks
from cabstand.schemas import RAW_KEY
from cabstand.session import CHECKPOINT_DIR_CONF, materialize, get_shared_folder
from cabstand.sources.dataset import Dataset
from tests.comparing import assert_same_rows
from tests.rows import get_data_file_mtimes


def get_query_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_clean_layer_partially_deduplicates_before_its_only_shuffle(spark, small_dir):
    plan = get_query_plan(QUERIES["clean_trips"](spark, small_dir))
    operators = get_plan_operators(plan)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert operators.count("BroadcastHashJoin") == 2
    assert "GreaterThanOrEqual(fare_amount,0.0)" in plan


@pytest.mark.parametrize("layer", [clean_trips, clean_trips_by_date])
def test_clean_layer_codegen_stays_within_jit_method_limit(
    spark, small_dir, configure, layer
):
    # The JVM does not JIT-compile methods over 8,000 bytes; exceeding that triples the layer's cost.
    configure("spark.sql.adaptive.enabled", "false")
    dataset = Dataset(spark, small_dir)
    code = get_query_plan(layer(dataset.raw_trips(), dataset.zones()), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8_000


def test_totals_and_checks_share_one_trips_scan(
    spark, small_dir, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    materialized_dfs = []
    monkeypatch.setattr(
        session, "materialize", lambda df, _: materialized_dfs.append(df) or df
    )
    dataset = Dataset(spark, small_dir)
    totals_with_checks(dataset.raw_trips(), dataset.zones())
    assert [
        get_query_plan(df).count("raw_trips.parquet") for df in materialized_dfs
    ] == [1]


def test_listing_violations_adds_no_scans_when_more_checks_fail(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    trips_df = clean_trips(dataset.raw_trips(), dataset.zones())
    # Deliberately corrupt the data by nulling every column for one pickup hour.
    corrupted_df = trips_df.selectExpr(
        *(f"if(pickup_hour = 8, NULL, {c}) AS {c}" for c in trips_df.columns)
    )
    plans = (
        get_query_plan(list_all_violations({"clean_trips": df}))
        for df in (trips_df, corrupted_df)
    )
    assert [plan.count("raw_trips.parquet") for plan in plans] == [3, 3]


def test_trip_times_report_shuffles_only_key_columns(spark, small_dir):
    plan = get_query_plan(QUERIES["trip_times"](spark, small_dir))
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == [str(len(RAW_KEY))]
    assert "_source_file" not in plan and "tip_amount" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "airport_traffic",
        "category_mix",
        "daily_restatements",
        "daily_trend",
        "peak_concurrent_trips",
        "refund_matching",
        "route_travel_times",
        "trip_weather",
        "weekday_profile",
        "zone_flows",
        "zone_hour_demand",
    ],
)
def test_report_scans_once_without_udfs_cross_joins_or_single_partition(
    spark, small_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, small_dir))
    assert plan.count("raw_trips.parquet") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", ["trip_zones", "trip_weather"])
def test_lookups_too_large_to_broadcast_are_shuffled(
    spark, awkward_dir, configure, name
):
    broadcast_result = QUERIES[name](spark, awkward_dir).toArrow()
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    shuffled_df = QUERIES[name](spark, awkward_dir)
    assert "Broadcast" not in get_query_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_result)


def test_join_aggregate_splits_skewed_key_across_tasks(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key"
    )
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    joined_pdf = (
        joined_df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
    )
    assert len(joined_pdf) == 40_000
    assert joined_pdf["task"][joined_pdf["count"] == 36_000].nunique() > 1


def test_raw_files_are_sorted_by_date_and_date_filters_are_pushed_down(
    spark, small_dir, warehouse
):
    raw_table = warehouse.adopt(
        Dataset(spark, small_dir).raw_trips().repartition(2)
    ).raw
    QUERIES["ingest_month"](spark, small_dir, warehouse.location)
    for name in get_data_file_mtimes(raw_table.path):
        dates = (
            pq.read_table(f"{raw_table.path}/{name}")["pickup_date"]
            .drop_null()
            .to_pylist()
        )
        assert dates == sorted(dates)
    plan = get_query_plan(raw_table.read_dates([date(2024, 1, 8), date(2024, 5, 8)]))
    assert "PushedFilters: [In(pickup_date" in plan


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR_CONF) in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
