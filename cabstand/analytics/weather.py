"""Reports that join trips to hourly weather readings, which have gaps and late revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hour,
    isnotnull,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cabstand.functions.clock import (
    HOUR,
    is_weekend,
    month_of,
    time_bucket,
    time_bucket_start,
)
from cabstand.functions.numbers import nan_to_null
from cabstand.operators.dedup import keep_greatest
from cabstand.operators.joins import join_as_of

MAX_READING_AGE = 3 * HOUR


def current_readings(weather: DataFrame) -> DataFrame:
    """Deduplicate readings by hour and borough, keeping the most recently fetched."""
    return keep_greatest(weather, ["observed_at", "borough"], ["fetched_at"]).drop(
        "fetched_at"
    )


def trip_weather(
    trips: DataFrame, weather: DataFrame, max_age: int = MAX_READING_AGE
) -> DataFrame:
    """As-of join trips to their pickup borough's latest reading, at most `max_age` seconds old."""
    readings = current_readings(weather).withColumnRenamed("borough", "pickup_borough")
    return join_as_of(
        trips, readings, "pickup_borough", "pickup_datetime", "observed_at", max_age
    )


def weather_demand_impact(
    trips: DataFrame, weather: DataFrame, loaded_months: DataFrame
) -> DataFrame:
    """Compare each borough's demand in dry, rainy and snowy hours with a dry-weather baseline.

    The baseline is matched on hour of day and weekend flag. Readings are limited to the
    `file_month` values in `loaded_months`, so a missing month is not treated as zero demand.
    """
    hourly_demand = (
        trips.groupBy(
            col("pickup_borough").alias("borough"),
            time_bucket(col("pickup_datetime"), HOUR).alias("hour"),
        )
        .count()
        .withColumn("observed_at", time_bucket_start(col("hour"), HOUR))
    )
    observed_at = col("observed_at")
    weather_type = (
        when(nan_to_null(col("snow_cm")) > 0, "snow")
        .when(nan_to_null(col("rain_mm")) > 0, "rain")
        .otherwise("dry")
    )
    baseline_window = Window.partitionBy("borough", "hour_of_day", "is_weekend")
    dry_baseline = F.max(when(col("weather") == "dry", struct("trips", "hours"))).over(
        baseline_window
    )
    expected_trips = F.sum("expected")
    return (
        current_readings(weather)
        .filter(isnotnull("rain_mm") & isnotnull("snow_cm"))
        .join(loaded_months, month_of(observed_at) == col("file_month"), "semi")
        .join(hourly_demand, ["borough", "observed_at"], "left")
        .groupBy(
            "borough",
            hour(observed_at).alias("hour_of_day"),
            is_weekend(observed_at).alias("is_weekend"),
            weather_type.alias("weather"),
        )
        .agg(count("*").alias("hours"), F.sum(zeroifnull("count")).alias("trips"))
        .withColumn(
            "expected", col("hours") * dry_baseline["trips"] / dry_baseline["hours"]
        )
        .filter(isnotnull("expected"))
        .groupBy("borough", "weather")
        .agg(
            F.sum("hours").alias("hours"),
            F.sum("trips").alias("trips"),
            expected_trips.alias("expected_trips"),
            try_divide(F.sum("trips"), expected_trips).alias("lift"),
        )
    )
