"""Reports on zones, routes and airports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from cabstand.cleaning.zones import TRIP_ENDPOINTS, join_zone, is_airport, trip_ends
from cabstand.functions.keys import all_not_null
from cabstand.functions.sums import decimal_mean, decimal_sum
from cabstand.operators.quantiles import few_values_at_ranks, nearest_rank
from cabstand.schemas import ROUTE


def top_zones(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's busiest pickup and dropoff zones, breaking ties by lowest location ID."""
    month_role_window = Window.partitionBy("pickup_month", "role")
    return (
        trip_ends(trips, "pickup_month")
        .groupBy("pickup_month", "role", "location_id")
        .agg(count("*").alias("trips"))
        .withColumn("share", col("trips") / F.sum("trips").over(month_role_window))
        .withColumn(
            "zone_rank",
            row_number().over(month_role_window.orderBy(desc("trips"), "location_id")),
        )
        .filter(col("zone_rank") <= top_n)
        .join(
            zones.withColumnRenamed("locationid", "location_id"), "location_id", "left"
        )
        .select(
            "pickup_month",
            "role",
            "zone_rank",
            "location_id",
            "borough",
            "zone",
            "trips",
            "share",
        )
    )


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the origin-destination matrix, with each pair's origin share and reverse trip count."""
    origin, destination = map(col, ROUTE)
    trip_count = col("trips")
    origin_total = F.sum(trip_count).over(Window.partitionBy(origin))
    bidirectional_total = F.sum(trip_count).over(
        Window.partitionBy(least(*ROUTE), greatest(*ROUTE))
    )
    reverse_count = when(origin == destination, trip_count).otherwise(
        bidirectional_total - trip_count
    )
    flows = (
        trips.filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            decimal_sum(col("total_amount")).alias("revenue"),
            decimal_mean(col("trip_distance_km")).alias("avg_distance_km"),
        )
        .withColumns(
            {"origin_share": trip_count / origin_total, "reverse_trips": reverse_count}
        )
    )
    metric_cols = flows.columns[len(ROUTE) :]
    for endpoint in TRIP_ENDPOINTS:
        flows = join_zone(flows, zones, endpoint)
    return flows.select(*ROUTE, "pickup_borough", "dropoff_borough", *metric_cols)


def route_travel_times(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles and the mean of trip duration by route and rush-hour flag."""
    group_cols = (*ROUTE, "is_rush_hour")
    duration_col = "trip_duration_minutes"
    # Valid durations are whole minutes up to the cap, so even the busiest route has few rows here.
    counts = (
        trips.filter(all_not_null(*ROUTE)).groupBy(*group_cols, duration_col).count()
    )
    ranks = {
        f"p{percentile}_minutes": nearest_rank(percentile) for percentile in percentiles
    }
    avg_duration = (F.sum(col(duration_col) * col("count")) / F.sum("count")).alias(
        "avg_minutes"
    )
    duration_stats = few_values_at_ranks(
        counts, group_cols, duration_col, ranks, avg_duration
    )
    return duration_stats.withColumnRenamed("count", "trips")


def airport_traffic(trips: DataFrame) -> DataFrame:
    """Aggregate trips by airport, direction, borough of the other endpoint and time of day."""
    airport_structs = [
        when(
            is_airport(col(f"{airport_endpoint}_service_zone")),
            struct(
                col(f"{airport_endpoint}_location_id").alias("airport_id"),
                lit(direction).alias("direction"),
                col(f"{other_endpoint}_borough").alias("other_borough"),
            ),
        )
        for direction, (airport_endpoint, other_endpoint) in {
            "from": TRIP_ENDPOINTS,
            "to": reversed(TRIP_ENDPOINTS),
        }.items()
    ]
    return (
        trips.select("*", inline(array(*airport_structs)))
        .filter(isnotnull("airport_id"))
        .groupBy("airport_id", "direction", "other_borough", "time_of_day")
        .agg(
            count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            decimal_sum(col("total_amount")).alias("revenue"),
            decimal_sum(col("airport_fee")).alias("airport_fees"),
            avg("trip_duration_minutes").alias("avg_duration_min"),
        )
    )


def filter_airport_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the raw rows that start or end at an airport.

    Zone IDs are part of the trip key, so this filter is safe to apply before deduplication.
    """
    airport_ids = zones.filter(is_airport(col("service_zone"))).select("locationid")
    return raw.filter(
        col("pulocationid").isin(airport_ids) | col("dolocationid").isin(airport_ids)
    )
