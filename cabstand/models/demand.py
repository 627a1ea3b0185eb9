"""Forecast hourly pickups per zone.

The forecast is the product of four factors, each a ratio of counts:

- level: citywide trips on a recent normal day;
- citywide seasonality: the fraction of daily trips for the hour and day of the week;
- zone share: the zone's recent share of citywide trips, shrunk towards its long-run share;
- zone seasonality: the zone's deviation from the citywide pattern for the hour and day type.

Each ratio is smoothed towards a simpler estimate with pseudo-counts, which reduces noise for
low-volume zones and short histories. All days are used for training, with a robust loss that limits
the influence of outages and spikes of resent records.
"""

from datetime import date, datetime, timedelta
from math import fsum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hour,
    lit,
    sequence,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from cabstand.functions.clock import (
    HOUR,
    is_weekend,
    date_in,
    time_bucket,
    time_bucket_start,
    wall_clock,
)
from cabstand.models.incidents import (
    compute_day_weights,
    count_trips_per_day,
    with_day_values,
)
from cabstand.session import materialize

_RECENT_DAYS = 28
_PRIOR_TRIPS = 10.0
_PRIOR_ZONE_TRIPS = 500.0


def forecast_demand(
    trips: DataFrame, zones: DataFrame, cut_off: date, horizon_days: int = 14
) -> DataFrame:
    """Return actual, baseline and forecast pickups per zone and hour, starting at `cut_off`.

    The baseline is the zone's hourly mean over the previous four weeks. Trips on or after `cut_off`
    are used only for the actuals.
    """
    start = wall_clock(datetime.combine(cut_off, datetime.min.time()))
    day = col("pickup_date")
    hourly_counts = (
        trips.filter(day < cut_off + timedelta(horizon_days))
        .groupBy(
            col("pickup_location_id").alias("location_id"), "pickup_date", "pickup_hour"
        )
        .agg(count("*").alias("trips"))
    )
    hourly_counts = materialize(hourly_counts, "zone-hours")
    history = hourly_counts.filter(day < cut_off)
    baselines = (
        history.filter(day >= cut_off - timedelta(_RECENT_DAYS))
        .groupBy("location_id")
        .agg((F.sum("trips") / (_RECENT_DAYS * 24)).alias("baseline"))
    )
    city_demand, zone_shares, zone_seasonality = _compute_demand_factors(history)

    hours = sequence(
        time_bucket(start, HOUR), time_bucket(start, HOUR) + horizon_days * 24 - 1
    )
    forecast = col("city_trips") * col("zone_share") * coalesce("rhythm", lit(1.0))
    return (
        zones.select(
            col("locationid").alias("location_id"), explode(hours).alias("slot")
        )
        .withColumn("hour_start", time_bucket_start(col("slot"), HOUR))
        .withColumns(
            {"pickup_date": to_date("hour_start"), "pickup_hour": hour("hour_start")}
        )
        .transform(_with_day_type)
        .join(
            hourly_counts.filter(day >= cut_off),
            ["location_id", "pickup_date", "pickup_hour"],
            "left",
        )
        .join(baselines, "location_id", "left")
        .join(city_demand, ["weekday", "pickup_hour"], "left")
        .join(zone_shares, "location_id", "left")
        .join(zone_seasonality, ["location_id", "is_weekend", "pickup_hour"], "left")
        .select(
            "location_id",
            "hour_start",
            zeroifnull("trips").alias("actual_trips"),
            zeroifnull("baseline").alias("baseline_trips"),
            zeroifnull(forecast).alias("forecast_trips"),
        )
    )


def _compute_demand_factors(
    hourly_counts: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the `city_trips`, `zone_share` and `rhythm` (zone seasonality) factor tables."""
    daily_counts = count_trips_per_day(hourly_counts)
    weights = compute_day_weights(daily_counts)
    recent_days = list(daily_counts)[-_RECENT_DAYS:]
    total_trips = sum(daily_counts[day] * weights[day] for day in daily_counts) or 1
    recent_trips = sum(daily_counts[day] * weights[day] for day in recent_days) or 1
    # Decimal sums are exact, so the forecast does not depend on row order.
    weighted_trips = (col("trips") * col("weight")).cast("decimal(18,6)")
    history = with_day_values(hourly_counts, "weight", weights).withColumn(
        "trips", weighted_trips
    )
    history = _with_day_type(history)

    daily_mean = total_trips / (sum(weights.values()) or 1)
    recent_level = recent_trips / (sum(map(weights.get, recent_days)) or 1) / daily_mean
    weekday_weights = lit(
        [
            fsum(weights[day] for day in daily_counts if day.weekday() == n)
            for n in range(7)
        ]
    )
    prior_days = _PRIOR_TRIPS / (daily_mean / 24)
    smoothed_mean = (F.sum("trips") + _PRIOR_TRIPS) / (
        weekday_weights[col("weekday")] + prior_days
    )
    city_trips = (smoothed_mean * recent_level).alias("city_trips")
    city_demand = history.groupBy("weekday", "pickup_hour").agg(city_trips)

    long_run_share = F.sum("trips").cast("double") / total_trips
    recent_zone_trips = F.sum(
        when(date_in("pickup_date", recent_days), col("trips")).otherwise(0)
    )
    drift = (recent_zone_trips + _PRIOR_ZONE_TRIPS) / (
        long_run_share * recent_trips + _PRIOR_ZONE_TRIPS
    )
    zone_shares = history.groupBy("location_id").agg(
        (long_run_share * drift).alias("zone_share")
    )

    zone_trips = F.sum("trips").over(Window.partitionBy("location_id")).cast("double")
    hour_trips = F.sum("trips").over(Window.partitionBy("is_weekend", "pickup_hour"))
    seasonality = (col("trips") + _PRIOR_TRIPS) / (
        zone_trips / total_trips * hour_trips + _PRIOR_TRIPS
    )
    slot_keys = ("location_id", "is_weekend", "pickup_hour")
    slot_totals = history.groupBy(*slot_keys).agg(F.sum("trips").alias("trips"))
    return (
        city_demand,
        zone_shares,
        slot_totals.select(*slot_keys, seasonality.alias("rhythm")),
    )


def _with_day_type(rows: DataFrame) -> DataFrame:
    day = col("pickup_date")
    return rows.withColumns({"weekday": weekday(day), "is_weekend": is_weekend(day)})
