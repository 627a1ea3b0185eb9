"""Volume checks that detect days with missing trips, such as feed outages or unloaded months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from cabstand.rules import DEFAULT_RULES, CleaningRules

DAILY_TRIP_FLOOR = 50_000


def count_trips_per_date(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return `total_trips` for every `pickup_date` in the valid period, zero-filling empty days."""
    start = rules.first_pickup.date()
    end = rules.last_pickup.date()
    date_spine = trips.sparkSession.range(
        (end - start).days + 1, numPartitions=1
    ).select(
        date_add(lit(start), col("id").cast("int")).alias("pickup_date"),
        lit(0).alias("trips"),
    )
    return (
        trips.select("pickup_date", lit(1).alias("trips"))
        .unionByName(date_spine)
        .groupBy("pickup_date")
        .agg(F.sum("trips").alias("total_trips"))
    )


def daily_volume(daily_counts: DataFrame, floor: int = DAILY_TRIP_FLOOR) -> DataFrame:
    """Add `is_violation` to the output of `count_trips_per_date`, flagging days below `floor`."""
    return daily_counts.withColumn("is_violation", col("total_trips") < floor)


def find_volume_gaps(daily_counts: DataFrame, min_ratio: float = 0.25) -> DataFrame:
    """Find date ranges in `count_trips_per_date` output below `min_ratio` times the median."""
    # The input has one row per day regardless of trip volume, so it fits in a single array.
    period_stats = daily_counts.agg(
        sort_array(collect_list(struct("pickup_date", "total_trips"))).alias("days"),
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY total_trips)").alias(
            "median"
        ),
    )
    low_volume_days = F.filter(
        "days", lambda day: day["total_trips"] < min_ratio * col("median")
    )
    pickup_date = col("day.pickup_date")
    # Gaps and islands: date minus array position is constant across consecutive low-volume days.
    island_key = date_sub(pickup_date, col("position")).alias("run")
    return (
        period_stats.select(
            "median", posexplode(low_volume_days).alias("position", "day")
        )
        .groupBy(island_key)
        .agg(
            F.min(pickup_date).alias("first_date"),
            F.max(pickup_date).alias("last_date"),
            count("*").cast("int").alias("days"),
            F.sum("day.total_trips").alias("trips"),
            F.max("median").cast("bigint").alias("median_trips"),
        )
        .drop("run")
    )
