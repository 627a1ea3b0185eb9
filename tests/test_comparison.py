"""Tests for diffing candidate and production builds, using hand-computed values and reference SQL."""

from datetime import date, datetime

import pytest

from cabstand.marts.comparison import compare_candidate
from cabstand.marts.summaries import MART_KEYS, compute_marts
from cabstand.plans.queries import compare_builds
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.sql_specs import load_specs
from tests.comparing import connect
from tests.rows import SECOND_LOAD, make_raw_df, make_trip, values


def test_diff_includes_production_and_candidate_values(spark, zones):
    tuesday = datetime(2024, 1, 9, 8)
    correction = make_trip(
        trip_distance=21.0, total_amount=30.0, _loaded_at=SECOND_LOAD
    )
    raw_df = make_raw_df(
        spark,
        make_trip(),
        correction,
        make_trip(tuesday, pulocationid=5),
        make_trip(pulocationid=8),
    )
    production = compute_marts(raw_df, zones, ["daily_summary"])
    baseline_comparison = compare_candidate(production, raw_df, zones, DEFAULT_RULES)
    assert baseline_comparison.differences("daily_summary").isEmpty()

    filtered_zones_df = zones.filter("locationid != 5")
    comparison = compare_candidate(
        production, raw_df, filtered_zones_df, CleaningRules(max_km=32)
    )
    revenue_columns = ("production.total_revenue", "candidate.total_revenue")
    diff_df = comparison.differences("daily_summary").orderBy("change")
    actual_df = diff_df.select(
        "change", "pickup_date", "pickup_borough", *revenue_columns
    )
    assert list(map(tuple, actual_df.collect())) == [
        ("added", date(2024, 1, 9), None, None, 24.0),
        ("changed", date(2024, 1, 8), "Manhattan", 30.0, 24.0),
        ("removed", date(2024, 1, 9), "Quillmoor", 24.0, None),
    ]
    revenue_df = comparison.summary().filter("column_name = 'total_revenue'")
    assert values(revenue_df, *revenue_df.columns[2:]) == [(1, 1, 2, 1, 6.0)]


def test_diff_summary_matches_reference_sql(spark, small_dir):
    specs = load_specs()
    production_conn = connect(small_dir)
    candidate_conn = connect(small_dir)
    candidate_conn.execute(
        f"CREATE OR REPLACE VIEW taxi_zones AS {specs['load_zone_lookup']}"
    )

    def fetch_rows_by_key(connection, sql, keys):
        rows = connection.sql(sql).to_arrow_table().to_pylist()
        return {tuple(row.pop(key) for key in keys): row for row in rows}

    expected = {}
    for mart, keys in MART_KEYS.items():
        stricter_sql = (
            specs[mart].replace("<= 35,", "<= 32,").replace("75 MINUTE", "71 MINUTE")
        )
        old_rows, new_rows = fetch_rows_by_key(
            production_conn, specs[mart], keys
        ), fetch_rows_by_key(candidate_conn, stricter_sql, keys)
        matched_keys = old_rows.keys() & new_rows.keys()
        row_counts = (
            len(new_rows) - len(matched_keys),
            len(old_rows) - len(matched_keys),
            len(matched_keys),
        )
        for column in next(iter(old_rows.values())):
            pairs = [
                (old_rows[key][column], new_rows[key][column]) for key in matched_keys
            ]
            abs_diffs = [
                abs(a - b) for a, b in pairs if {type(a), type(b)} <= {int, float}
            ]
            change_stats = sum(a != b for a, b in pairs), (
                pytest.approx(max(abs_diffs)) if abs_diffs else None
            )
            expected[mart, column] = (*row_counts, *change_stats)
    assert {
        row[:2]: row[2:] for row in compare_builds(spark, small_dir).collect()
    } == expected
