"""Tests comparing approximate aggregates and samples with exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from cabstand.cleaning.audit import unpivot_outlier_metrics
from cabstand.functions.keys import key_hash
from cabstand.schemas import CLEAN_KEY, RAW_KEY
from cabstand.sketches import estimates, queries
from cabstand.sketches.sampling import stratified_sample
from cabstand.sources.dataset import Dataset
from cabstand.sql_specs import load_specs
from tests.comparing import connect
from tests.rows import make_raw_df, make_trip, values


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_rank_error_bound(spark, folder):
    metrics_pdf = (
        unpivot_outlier_metrics(Dataset(spark, folder).raw_trips(), "_source_file")
        .toArrow()
        .to_pandas()
    )
    rows = queries.approx_outlier_thresholds(spark, folder).collect()
    assert len(rows) == 2 * (metrics_pdf["_source_file"].nunique() + 1)
    for file, metric, count, *percentiles in rows:
        file_mask = file is None or metrics_pdf["_source_file"] == file
        metric_values = metrics_pdf["value"][
            file_mask & (metrics_pdf["metric"] == metric)
        ]
        assert count == len(metric_values) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert (metric_values < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (metric_values <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = connect(folder).sql(
        f"""SELECT _source_file, count(*), count(DISTINCT row({", ".join(RAW_KEY)})),
            count(DISTINCT row(pulocationid, dolocationid))
        FROM raw_trips GROUP BY ROLLUP (_source_file) ORDER BY 1 NULLS FIRST"""
    )
    result_df = queries.approx_distinct_trips(spark, folder)
    for row, expected in zip(
        values(result_df, *result_df.columns), exact.fetchall(), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_heavy_hitter_routes_match_exact_query(spark, folder):
    exact = connect(folder).sql(
        f"""SELECT pulocationid, dolocationid, hour(tpep_pickup_datetime), count(*) AS n,
            sum(count(*)) OVER () AS total
        FROM ({load_specs()["valid_trips"]})
        WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY n * 2000 >= total ORDER BY ALL"""
    )
    result_df = queries.approx_heavy_routes(spark, folder)
    assert values(result_df, *result_df.columns) == exact.fetchall() != []


def test_route_exactly_at_threshold_is_a_heavy_hitter(spark):
    rows = [make_trip()] * 7 + [
        make_trip(pulocationid=zone) for zone in range(100, 193)
    ]
    result_df = estimates.find_heavy_hitter_routes(
        make_raw_df(spark, *rows), min_share=0.07
    )
    assert result_df.collect() == [(2, 4, 8, 7, 100)]
    assert estimates.find_heavy_hitter_routes(make_raw_df(spark)).isEmpty()


def test_sample_selects_lowest_key_hashes_per_stratum_regardless_of_row_order(
    spark, folder
):
    dataset = Dataset(spark, folder)
    strata_cols = ("pickup_month", "pickup_borough")
    hash_col = key_hash(*CLEAN_KEY).alias("ticket")
    trips_df = dataset.clean_trips(*CLEAN_KEY, *strata_cols).select(
        *strata_cols, hash_col
    )
    population = values(trips_df, *strata_cols, "ticket")
    stratum_sizes = Counter(row[:2] for row in population)
    sampled_counts = Counter()
    expected = []
    for row in population:
        sample_size = math.ceil(stratum_sizes[row[:2]] / 100)
        if sampled_counts[row[:2]] < sample_size:
            sampled_counts[row[:2]] += 1
            expected.append((*row, stratum_sizes[row[:2]] / sample_size))

    shuffled_df = dataset.raw_trips().repartition(5)
    sample_df = stratified_sample(shuffled_df, dataset.zones()).select("*", hash_col)
    assert values(sample_df, *strata_cols, "ticket", "weight") == expected


def test_weighted_sample_estimates_the_mean_distance(spark, medium_dir, warehouse):
    km = col("trip_distance_km")
    trips_df = Dataset(spark, medium_dir).clean_trips("trip_distance_km")
    mean, stddev = trips_df.agg(avg(km), F.stddev(km)).first()
    queries.exploration_sample(spark, medium_dir, warehouse.location)
    sample_df = warehouse.report("exploration_sample").read()
    estimate, sample_size = sample_df.agg(
        F.sum(km * col("weight")) / F.sum("weight"), F.count(km)
    ).first()
    assert abs(estimate - mean) <= 6 * stddev / math.sqrt(sample_size)
