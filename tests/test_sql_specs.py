"""Compare each query that has a SQL spec with the result of running that spec in DuckDB."""

import duckdb
import pytest

from cabstand.catalog import QUERIES
from cabstand.sql_specs import load_specs
from tests.comparing import assert_same_rows, connect

SPECS = load_specs()

# These models have an explicit rounding rule for every double, so results must match exactly.
ROUNDED_MODELS = {
    "clean_trips",
    "trip_metrics",
    "daily_summary",
    "hourly_patterns",
    "zone_analysis",
}


def run_sql_spec(connection: duckdb.DuckDBPyConnection, name: str):
    return connection.sql(SPECS[name]).to_arrow_table()


def replace_table(connection: duckdb.DuckDBPyConnection, name: str, query: str) -> None:
    connection.execute(f"CREATE TABLE new_{name} AS {query}")
    connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM new_{name}")


@pytest.mark.parametrize("name", sorted(set(QUERIES) & set(SPECS)))
@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_query_matches_sql_spec(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    tolerance = 0 if name in ROUNDED_MODELS else 1e-9
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql_spec(connect(data_dir), name), tolerance
    )


@pytest.mark.parametrize(
    ("job", "model", "new_files"),
    [
        ("monthly_refresh", "daily_summary", "%2025-12%"),
        ("incremental_marts", "hourly_patterns", "%2025-12%"),
        ("incremental_clean_trips", "clean_trips", "%"),
    ],
)
def test_job_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, model, new_files
):
    connection = connect(awkward_dir)
    landed_sql = (
        f"FROM ({SPECS['conform_landed_files']}) WHERE _source_file LIKE '{new_files}'"
    )
    replace_table(connection, "raw_trips", f"FROM raw_trips UNION ALL {landed_sql}")
    for _ in range(2):
        result_df = QUERIES[job](spark, awkward_dir, str(tmp_path))
        assert_same_rows(result_df, run_sql_spec(connection, model), tolerance=0)


def test_catch_up_matches_full_rebuild_from_current_files(spark, small_dir):
    connection = connect(small_dir)
    published_by_cutoff_sql = (
        "FROM published_files WHERE published_at <= '2026-02-15 06:00'"
    )
    replace_table(connection, "published_files", published_by_cutoff_sql)
    pending_sql = (
        f"SELECT file_name FROM ({SPECS['pending_files']}) WHERE status != 'loaded'"
    )
    landed_sql = (
        f"FROM ({SPECS['conform_landed_files']}) WHERE _source_file IN ({pending_sql})"
    )
    connection.execute(f"CREATE TABLE arrivals AS {landed_sql}")
    replaced_sql = "FROM arrivals WHERE contains(lower(raw_trips._source_file), arrivals._source_file)"
    retained_sql = f"FROM raw_trips WHERE NOT EXISTS ({replaced_sql})"
    replace_table(connection, "raw_trips", f"{retained_sql} UNION ALL FROM arrivals")
    result_df = QUERIES["catch_up_refresh"](spark, small_dir)
    assert_same_rows(result_df, run_sql_spec(connection, "daily_summary"), tolerance=0)


def test_each_environment_reflects_raw_table_at_deploy_time(spark, small_dir):
    connection, expected = connect(small_dir), {}
    for target, month in (("prod", "none"), ("preprod", "2025-12"), ("dev", "2024-08")):
        landed_sql = f"FROM ({SPECS['conform_landed_files']}) WHERE _source_file LIKE '%{month}%'"
        connection.execute(
            f"CREATE TABLE raw_{target} AS FROM raw_trips UNION ALL {landed_sql}"
        )
        connection.execute(f"CREATE OR REPLACE VIEW raw_trips AS FROM raw_{target}")
        expected[target] = {
            row[0]: row[1:] for row in connection.sql(SPECS["build_marts"]).fetchall()
        }
    actual_rows = QUERIES["deploy_environments"](spark, small_dir).collect()
    assert len({row[:2] for row in actual_rows}) == len(actual_rows) == 12
    for row in actual_rows:
        source_env = "dev" if row.model == "clean_trips" else row.target
        kind, *metrics = expected[source_env][row.model]
        assert row.kind == kind
        assert row[4:] == pytest.approx(tuple(metrics), rel=1e-9)


def test_setup_builds_zone_analysis_from_source_files_only(spark, small_dir, tmp_path):
    connection = connect(small_dir)
    replace_table(connection, "raw_trips", SPECS["conform_landed_files"])
    replace_table(connection, "taxi_zones", SPECS["load_zone_lookup"])
    for _ in range(2):
        result_df = QUERIES["setup_from_scratch"](spark, small_dir, str(tmp_path))
        assert_same_rows(
            result_df, run_sql_spec(connection, "zone_analysis"), tolerance=0
        )
    assert {layer_dir.name for layer_dir in tmp_path.iterdir()} == {
        "raw",
        "clean",
        "final",
    }


def test_setup_returns_empty_result_when_clean_layer_checks_fail(
    spark, awkward_dir, warehouse
):
    assert QUERIES["setup_from_scratch"](
        spark, awkward_dir, warehouse.location
    ).isEmpty()
    assert not warehouse.zone_analysis.exists()
