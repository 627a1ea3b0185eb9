"""End-to-end tests for the command-line interface."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cabstand.cli import main
from cabstand.plans.build import publish_model_views
from cabstand.schemas import PUBLISHED_FILES
from tests.rows import make_arrow_table, write_monthly_file, make_trip, values


@pytest.fixture
def run(spark, warehouse):
    return lambda command: main(
        [*command.split(), "--warehouse", warehouse.location], spark
    )


def test_warehouse_lifecycle(spark, run, warehouse, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    zones_csv = tmp_path / "zones.csv"
    upload_log = tmp_path / "uploads.parquet"
    zones_csv.write_text("id,borough,zone,service\n2,Manhattan,Old Market,Core Zone\n")
    upload = {
        "file_path": "yellow_tripdata_2024-02.parquet",
        "published_at": datetime(2024, 4, 1),
    }
    pq.write_table(make_arrow_table([upload], PUBLISHED_FILES), upload_log)

    write_monthly_file(landing_dir, "2024-01", make_trip())
    assert (
        run(
            f"setup --landing {landing_dir} --csv {zones_csv} --run-at 2024-03-15T06:00"
        )
        == 0
    )
    assert run("freshness --run-at 2030-01-01") == 0

    write_monthly_file(
        landing_dir, "2024-02", make_trip(datetime(2024, 2, 5, 8), vendorid=None)
    )
    assert (
        run(
            f"refresh --landing {landing_dir} --uploads {upload_log} --run-at 2024-04-15T06:00"
        )
        == 1
    )
    assert warehouse.daily.read().count() == 2
    assert run("violations clean_trips not_null_vendor_id") == 0
    assert "2024-02-05 08:00:00" in capsys.readouterr().out

    assert run("rollback 2024-04-15T06:00") == 0
    assert run("check --models clean_trips") == 0

    write_monthly_file(
        landing_dir,
        "2024-02",
        make_trip(datetime(2024, 2, 5, 8)),
        make_trip(datetime(2024, 2, 6, 8)),
    )
    assert run("store-clean") == 0
    assert run(f"backfill 2024-01 2024-03 --landing {landing_dir}") == 0
    assert warehouse.clean.read().count() == 3
    assert run("update 2024-02") == 0
    assert warehouse.clean.read().count() == 3
    publish_model_views(warehouse)
    assert values(spark.sql("SELECT * FROM zone_analysis"), "trips_as_origin") == [3]

    assert run(f"catch-up --landing {landing_dir} --uploads {upload_log}") == 0
    assert run("compact raw") == 0
    assert run("compare --max-minutes 10 --rows zone_analysis") == 0
    assert "removed" in capsys.readouterr().out
    assert run("deploy --user kim") == 0
    assert spark.newSession().table("dbt_kim.clean_trips").count() == 3


@pytest.mark.parametrize(
    "arguments",
    ["", "--year 2024", "--last-available --month 1", "--year 2030 --month 1"],
)
def test_invalid_ingest_arguments_fail_without_writing(
    run, warehouse, tmp_path, arguments
):
    write_monthly_file(tmp_path / "landing", "2024-01", make_trip())
    assert run(f"ingest --landing {tmp_path / 'landing'} {arguments}") == 1
    assert not warehouse.raw.exists()


def test_query_writes_result_to_new_directory(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(
            ["query", "source_freshness", "--data", small_dir, "--output", output_dir],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 3
