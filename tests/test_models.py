"""Model tests covering holdout accuracy, reference numerical solutions and degenerate input."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lit, when

from cabstand.cleaning.trips import clean_trips
from cabstand.cleaning.validity import is_valid
from cabstand.models import anomalies, duration, queries, rhythms, tipping
from cabstand.models.demand import forecast_demand
from cabstand.models.evaluation import compute_error_metrics
from cabstand.models.tariff import fit_tariff
from cabstand.rules import DEFAULT_RULES
from cabstand.schemas import CLEAN_TRIPS, PICKUP
from cabstand.session import materialize, create_small_df
from cabstand.sources.dataset import Dataset
from tests.comparing import assert_same_rows
from tests.rows import MONDAY, make_raw_df, make_trip, values

CUTOFF = datetime(2025, 9, 1)
ALL_COLUMNS = (*CLEAN_TRIPS, "pickup_month")


@pytest.fixture(scope="module")
def city_trips(spark, small_dir):
    return materialize(Dataset(spark, small_dir).clean_trips(*ALL_COLUMNS), "trips")


@pytest.mark.parametrize(
    ("name", "tables", "error", "most"),
    [
        ("duration_model", "medium_dir", "mean_absolute_error", 0.6),
        ("tip_model", "medium_dir", "mean_squared_error", 0.97),
        ("demand_forecast", "large_dir", "mean_squared_error", 0.9),
        ("demand_forecast", "small_dir", "mean_squared_error", 1.05),
    ],
)
def test_holdout_error_relative_to_baseline(
    spark, request, warehouse, name, tables, error, most
):
    scored_df = getattr(queries, name)(
        spark, request.getfixturevalue(tables), warehouse.location
    )
    actual, baseline, predicted = (
        column.to_numpy() for column in scored_df.toArrow().columns[-3:]
    )
    power = 1 if error == "mean_absolute_error" else 2
    errors = [
        np.mean(np.abs(estimate - actual) ** power)
        for estimate in (predicted, baseline)
    ]

    assert np.all(np.isfinite(predicted) & (predicted >= 0))
    assert errors[0] <= most * errors[1]
    assert values(warehouse.report(f"{name}_errors").read(), error) == pytest.approx(
        sorted(errors)
    )


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [
        (duration, ["trip_duration_minutes", "speed_kmh", "total_amount"]),
        (tipping, ["tip_amount", "tip_percentage", "total_amount"]),
    ],
)
def test_predictions_have_no_target_leakage_and_ignore_row_order(
    city_trips, model, outcomes
):
    is_train = (col("pickup_date") < CUTOFF.date()).cast("int")
    masked_df = city_trips.withColumns(
        {name: col(name) * is_train for name in outcomes}
    )
    results = [
        model.backtest(df, CUTOFF) for df in (city_trips, masked_df.repartition(5))
    ]
    assert_same_rows(*(df.drop(df.columns[-3]) for df in results), tolerance=0)


@pytest.mark.parametrize("model", [duration, tipping])
@pytest.mark.parametrize("history", [0, 1, 2])
def test_backtest_handles_sparse_training_data_and_unseen_zones(
    spark, zones, model, history
):
    train_rows = [make_trip(), make_trip(minutes=0.5, pulocationid=6, tip_amount=0.0)][
        :history
    ]
    holdout_row = make_trip(
        CUTOFF, pulocationid=None, dolocationid=999, ratecodeid=None, trip_distance=21.0
    )
    trips_df = clean_trips(
        make_raw_df(spark, *train_rows, holdout_row), zones, ALL_COLUMNS
    )
    predictions = [row[-1] for row in model.backtest(trips_df, CUTOFF).collect()]
    assert len(predictions) == min(history, 1)
    assert all(0 <= value < math.inf for value in predictions)


def test_forecast_covers_every_zone_and_hour_without_leakage(
    spark, small_dir, city_trips
):
    cutoff = date(2025, 11, 1)
    zones_df = Dataset(spark, small_dir).zones()
    train_df = city_trips.where(col("pickup_date") < cutoff)
    full, train_only = (
        forecast_demand(df, zones_df, cutoff).toArrow() for df in (city_trips, train_df)
    )
    assert full.num_rows == zones_df.count() * 336
    assert_same_rows(
        full.drop("actual_trips"), train_only.drop("actual_trips"), tolerance=0
    )


def test_forecast_is_zero_without_history(spark, zones):
    trips_df = clean_trips(make_raw_df(spark, make_trip()), zones)
    forecast_df = forecast_demand(trips_df, zones, MONDAY.date(), horizon_days=1)
    assert forecast_df.agg(F.sum("actual_trips"), F.max("forecast_trips")).first() == (
        1,
        0.0,
    )


def test_tariff_matches_least_squares(city_trips):
    standard_pdf = (
        city_trips.where("rate_code_id = 1 AND fare_amount > 0").toArrow().to_pandas()
    )
    months = {
        month: pdf
        for month, pdf in standard_pdf.groupby("pickup_month")
        if len(pdf) >= 30
    }
    fits = fit_tariff(city_trips).collect()
    assert {fit.pickup_month for fit in fits} == set(months)
    for month, count, *actual in fits:
        pdf = months[month]
        design_matrix = np.c_[
            np.ones(count), pdf["trip_distance_km"], pdf["trip_duration_minutes"]
        ]
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, pdf["fare_amount"])
        assert actual == pytest.approx(
            [*coefficients, math.sqrt(rss / count)], rel=1e-8
        )


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_tariff_is_null_for_collinear_or_constant_features(
    spark, configure, partitions
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    feature_fns = (
        lambda n: (0.37 * n + 0.1, n),
        lambda n: (3.22, n),
        lambda n: (0.11 * n, 7),
    )
    rows = [
        (date(2024 + year_offset, month, 1), 1, 3.0 + n % 7, *feature_fn(n))
        for year_offset, feature_fn in enumerate(feature_fns)
        for month in range(1, 13)
        for n in range(40 + month)
    ]
    columns = (
        "rate_code_id",
        "fare_amount",
        "trip_distance_km",
        "trip_duration_minutes",
    )
    schema = {"pickup_month": "date", **{name: CLEAN_TRIPS[name] for name in columns}}
    fits_df = fit_tariff(create_small_df(spark, rows, schema).repartition(partitions))
    assert (
        values(fits_df, "base_fare", "per_km", "per_minute", "rmse")
        == [(None,) * 4] * 36
    )


def test_every_zone_is_assigned_to_nearest_centroid(city_trips):
    counts: dict[int, np.ndarray] = {}
    pickups = values(city_trips, "pickup_location_id", "is_weekend", "pickup_hour")
    for zone, is_weekend, hour in pickups:
        counts.setdefault(zone, np.zeros(48))[24 * is_weekend + hour] += 1
    profiles = {
        z: n / n.sum() for z, n in counts.items() if z is not None and n.sum() >= 20
    }

    rows = rhythms.cluster_zones(rhythms.build_zone_profiles(city_trips)).collect()
    members: dict[int, list[int]] = {}
    for row in rows:
        members.setdefault(row.cluster_id, []).append(row.location_id)
    centroids = {
        label: np.mean([profiles[z] for z in ids], axis=0)
        for label, ids in members.items()
    }

    assert sorted(row.location_id for row in rows) == sorted(profiles)
    assert len(members) == 4 and all(
        label == min(ids) for label, ids in members.items()
    )
    for zone, trip_count, cluster_id, distance in rows:
        distances = {
            label: np.linalg.norm(profiles[zone] - c) for label, c in centroids.items()
        }
        assert trip_count == counts[zone].sum()
        assert distance == pytest.approx(distances[cluster_id], abs=1e-9)
        assert distance == pytest.approx(min(distances.values()), abs=1e-9)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hours = {1: [8, 9, 9] * 10, 2: [8, 9, 9] * 20, 3: [23] * 20, 4: [5] * 19}
    rows = [(zone, hour, False) for zone in hours for hour in hours[zone]]
    schema = {
        "pickup_location_id": "bigint",
        "pickup_hour": "int",
        "is_weekend": "boolean",
    }
    clusters_df = rhythms.cluster_zones(
        rhythms.build_zone_profiles(create_small_df(spark, rows, schema))
    )
    assert values(clusters_df, "location_id", "cluster_id") == [(1, 1), (2, 1), (3, 3)]


def test_flags_injected_anomalies_with_cause_but_not_normal_long_trips(spark, zones):
    rng = random.Random(5)

    def make_normal_trip(destination: int, median_miles: float) -> dict:
        miles = median_miles * rng.lognormvariate(0, 0.15)
        fare = round(3 + 3.5 * miles, 2)
        return make_trip(
            MONDAY + timedelta(minutes=rng.randrange(100_000)),
            minutes=4 * miles * rng.lognormvariate(0, 0.2),
            dolocationid=destination,
            trip_distance=miles,
            fare_amount=fare,
            tip_amount=round(fare / 5, 2),
            total_amount=round(fare * 1.2, 2),
        )

    def make_normal_trips(count: int) -> list[dict]:
        return [
            make_normal_trip(*route)
            for route in ((3, 2.0), (4, 8.0), (1, 30.0))
            for _ in range(count)
        ]

    short_trip = {
        "dolocationid": 3,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
    }
    anomaly_by_cause = {
        "distance": make_normal_trip(3, 30.0),
        "duration": make_trip(minutes=70, **short_trip),
        "fare": make_trip(minutes=8, **short_trip)
        | {"fare_amount": 200.0, "total_amount": 202.0},
        "tip": make_trip(minutes=8, **short_trip)
        | {"tip_amount": 150.0, "total_amount": 160.0},
        "total": make_trip(minutes=8, **short_trip) | {"total_amount": 120.0},
    }
    blank_row = dict.fromkeys(make_trip()) | {
        "_source_file": "blank",
        "fare_amount": math.nan,
    }
    injected_rows = [
        row | {"_source_file": cause} for cause, row in anomaly_by_cause.items()
    ]

    baselines_df = materialize(
        anomalies.fit_baselines(make_raw_df(spark, *make_normal_trips(600)), zones),
        "norms",
    )
    holdout_df = make_raw_df(spark, *make_normal_trips(100), blank_row, *injected_rows)
    scored = anomalies.score_rows(holdout_df, zones, baselines_df).collect()

    assert len(scored) == 306 and all(
        math.isfinite(row.anomaly_score) for row in scored
    )
    flagged = sorted(
        (row["_source_file"], row.main_cause) for row in scored if row.is_anomaly
    )
    assert flagged == [
        ("blank", "distance"),
        *((cause, cause) for cause in anomaly_by_cause),
    ]


def test_anomaly_detection_has_full_recall_and_few_false_positives(spark, medium_dir):
    anomaly_filters = {
        "huge distance": "trip_distance > 1000",
        "no distance": "trip_distance <= 0",
        "negative fare": "fare_amount < 0",
        "negative tip": "tip_amount < 0 AND fare_amount > 0",
        "missing value": f"isnull(trip_distance) OR isnull(fare_amount) OR isnull({PICKUP})",
        "wrong year": f"year({PICKUP}) NOT BETWEEN 2023 AND 2026",
    }
    segments = {"all": lit(True), "valid": is_valid(DEFAULT_RULES)}
    segments |= {name: expr(sql) for name, sql in anomaly_filters.items()}
    is_flagged = col("is_anomaly").cast("int")
    rate_exprs = (
        avg(when(cond, is_flagged)).alias(name) for name, cond in segments.items()
    )
    scored_df = queries.trip_anomaly_scores(spark, medium_dir)
    stats = scored_df.agg(F.count("anomaly_score").alias("rows"), *rate_exprs).first()
    assert stats.rows == Dataset(spark, medium_dir).raw_trips().count()
    assert stats["all"] < 0.1 and stats["valid"] < 0.03
    assert {name: stats[name] for name in anomaly_filters} == dict.fromkeys(
        anomaly_filters, 1.0
    )


def test_models_are_robust_to_many_near_duplicates_in_training_data(
    spark, small_dir, city_trips
):
    zones_df = Dataset(spark, small_dir).zones()
    busiest_zone = (
        city_trips.groupBy("pickup_location_id")
        .count()
        .orderBy(desc("count"))
        .first()[0]
    )
    trip = make_trip(
        datetime(2025, 4, 1, 8),
        minutes=70,
        pulocationid=busiest_zone,
        dolocationid=busiest_zone,
    )
    near_duplicates = [
        trip | {PICKUP: trip[PICKUP] + timedelta(microseconds=n)} for n in range(2_000)
    ]
    near_duplicates_df = clean_trips(
        make_raw_df(spark, *near_duplicates), zones_df, ALL_COLUMNS
    )
    trips_df = materialize(city_trips.unionByName(near_duplicates_df), "trips")

    def compute_relative_error(scored_df, metric: str) -> float:
        metrics_df = compute_error_metrics(scored_df, *scored_df.columns[-3:])
        (_, baseline_error), (_, model_error) = values(metrics_df, "predictor", metric)
        return model_error / baseline_error

    forecast_df = forecast_demand(trips_df, zones_df, date(2025, 11, 1))
    assert (
        compute_relative_error(
            duration.backtest(trips_df, CUTOFF), "mean_absolute_error"
        )
        <= 0.6
    )
    assert compute_relative_error(forecast_df, "mean_squared_error") <= 1.05
