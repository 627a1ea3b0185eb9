"""Fleet sizing reports: hourly demand by zone and peak trip concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from cabstand.cleaning.zones import TRIP_ENDPOINTS
from cabstand.functions.clock import HOUR, MINUTE, time_bucket, time_bucket_start


def zone_hour_demand(trips: DataFrame) -> DataFrame:
    """Count hourly pickups and dropoffs per zone, with lagged demand and running daily surplus."""
    endpoint_structs = [
        struct(
            col(f"{endpoint}_location_id").alias("location_id"),
            time_bucket(col(f"{endpoint}_datetime"), HOUR).alias("hour"),
            lit(endpoint == "pickup").alias("is_pickup"),
        )
        for endpoint in TRIP_ENDPOINTS
    ]
    hourly_counts = (
        trips.select(inline(array(*endpoint_structs)))
        .filter(isnotnull("location_id"))
        .groupBy("location_id", "hour")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
    )
    zone_window = Window.partitionBy("location_id").orderBy("hour")
    zone_day_window = Window.partitionBy(
        "location_id", floor(col("hour") / 24)
    ).orderBy("hour")

    def lag_pickups(hours: int) -> Column:
        return coalesce(
            F.sum("pickups").over(zone_window.rangeBetween(-hours, -hours)), lit(0)
        )

    return hourly_counts.select(
        "location_id",
        time_bucket_start(col("hour"), HOUR).alias("hour_start"),
        "pickups",
        "dropoffs",
        lag_pickups(24).alias("pickups_day_before"),
        lag_pickups(7 * 24).alias("pickups_week_before"),
        F.sum(col("dropoffs") - col("pickups"))
        .over(zone_day_window)
        .alias("surplus_today"),
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached.

    Concurrency is a running sum of +1 per pickup and -1 per dropoff. It is computed in two stages,
    within each minute and then across a day's minutes, so no task sorts a whole day's trips.
    """
    # Split trips at midnight so that each date can be computed independently.
    pickup_date = to_date("pickup_datetime")
    dropoff_date = to_date("dropoff_datetime")
    segment_date = date_add(pickup_date, col("nights"))
    segment_start = greatest("pickup_datetime", segment_date.cast("timestamp_ntz"))
    segment_end = when(segment_date == dropoff_date, col("dropoff_datetime"))
    deltas = (
        trips.withColumn(
            "nights", explode(sequence(lit(0), datediff(dropoff_date, pickup_date)))
        )
        .select(segment_start.alias("start"), segment_end.alias("end"))
        .unpivot([], ["start", "end"], "edge", "at")
        .filter(isnotnull("at"))
        .groupBy("at")
        .agg(F.sum(when(col("edge") == "start", 1).otherwise(-1)).alias("step"))
        .withColumn("minute", time_bucket(col("at"), MINUTE))
    )

    def build_peak_aggs(running_count: Column) -> list[Column]:
        earliest_peak = F.min(struct((-running_count).alias("depth"), "at"))
        return [
            (-earliest_peak["depth"]).alias("peak"),
            earliest_peak["at"].alias("at"),
        ]

    minute_running_sum = F.sum("step").over(Window.partitionBy("minute").orderBy("at"))
    minute_peaks = (
        deltas.withColumn("rise", minute_running_sum)
        .groupBy("minute")
        .agg(F.sum("step").alias("step"), *build_peak_aggs(col("rise")))
        .withColumn("service_date", to_date("at"))
    )
    day_running_sum = F.sum("step").over(
        Window.partitionBy("service_date").orderBy("minute")
    )
    return (
        minute_peaks.withColumn("level", day_running_sum - col("step") + col("peak"))
        .groupBy("service_date")
        .agg(*build_peak_aggs(col("level")))
        .filter("peak > 0")
        .toDF("service_date", "peak_trips", "peak_at")
    )
