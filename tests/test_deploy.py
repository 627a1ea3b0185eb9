"""Tests that catalog deployments isolate environments and never expose partial tables."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from cabstand.cleaning.trips import clean_trips
from cabstand.plans import deploy
from cabstand.rules import CleaningRules
from cabstand.sources.dataset import Dataset
from cabstand.sources.versioned import VersionedTable
from cabstand.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.rows import SECOND_LOAD, get_data_file_mtimes, make_raw_df, make_trip, values


def append_late_trip(warehouse):
    late_trip = make_trip(datetime(2024, 2, 5, 9), _loaded_at=SECOND_LOAD)
    warehouse.raw.append_load(make_raw_df(warehouse.spark, late_trip), SECOND_LOAD)


def get_published_trip_counts(spark, environment):
    published_df = deploy.describe_published(spark.newSession(), environment)
    return set(values(published_df, "namespace", "kind", "trips"))


def test_deployed_view_matches_clean_layer_with_warehouse_rules(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    rules = CleaningRules(max_km=20.5, max_minutes=60)
    warehouse = Warehouse(spark, f"{tmp_path}/it's here", rules)
    deploy.deploy(warehouse.seed(dataset.raw_trips(), dataset.zones()), user="Ann")
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    expected_df = clean_trips(dataset.raw_trips(), dataset.zones(), rules=rules)
    assert_same_rows(
        reader_session.table("dbt_ann.clean_trips"), expected_df, tolerance=0
    )
    assert not reader_session.table("dbt_ann.zone_analysis").isEmpty()


def test_views_reflect_new_loads_but_tables_refresh_only_on_own_deploy(
    spark, warehouse, zones
):
    warehouse.adopt(make_raw_df(spark), zones)
    production = deploy.deploy(warehouse, "prod")
    _ = deploy.deploy(warehouse)
    reader_session = spark.newSession()
    assert reader_session.table("staging.clean_trips").isEmpty()
    mtimes_before = get_data_file_mtimes(f"{warehouse.location}/published/final")

    append_late_trip(warehouse)
    development = deploy.deploy(warehouse)
    assert reader_session.table("staging.clean_trips").count() == 1
    assert get_published_trip_counts(spark, production) == {
        ("staging", "view", 1),
        ("final", "table", 0),
    }
    assert get_published_trip_counts(spark, development) == {
        ("dbt_dev", "view", 1),
        ("dbt_dev", "table", 1),
    }
    assert (
        get_data_file_mtimes(f"{warehouse.location}/published/final") == mtimes_before
    )


@pytest.mark.parametrize(
    "choice", [("live", "dev"), ("dev", "PreProd"), ("dev", "a`.b")]
)
def test_rejects_unknown_targets_and_unsafe_usernames(warehouse, choice):
    with pytest.raises(ValueError):
        deploy.deploy(warehouse, *choice)


def test_readers_see_complete_tables_during_failed_publish_and_version_swap(
    spark, warehouse, zones, monkeypatch
):
    environment = deploy.deploy(
        warehouse.adopt(make_raw_df(spark, make_trip()), zones), "preprod"
    )
    table_name = environment.name("daily_summary")
    snapshot_df = spark.newSession().table(table_name)
    append_late_trip(warehouse)

    marts = deploy.fresh_marts(warehouse)
    failing_df = marts["zone_analysis"].withColumn(
        "zone", raise_error("planned").cast("string")
    )
    with pytest.raises(SparkRuntimeException, match="planned"):
        deploy.publish_tables(
            warehouse, environment, marts | {"zone_analysis": failing_df}
        )
    assert spark.newSession().table(table_name).count() == 1

    original_commit = VersionedTable.commit
    observed_counts = []

    def commit_and_record_count(table, staged):
        version_dir = original_commit(table, staged)
        observed_counts.append(spark.newSession().table(table_name).count())
        return version_dir

    monkeypatch.setattr(VersionedTable, "commit", commit_and_record_count)
    deploy.publish_tables(warehouse, environment, marts)
    assert observed_counts == [1, 2, 2]
    assert snapshot_df.count() == 1
