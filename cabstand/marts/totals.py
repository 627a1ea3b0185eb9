"""Additive totals of clean trips, from which all three summary tables are derived.

All grains are aggregated in a single pass over the trips. Totals are unrounded and keyed by month,
so one month can be recomputed independently and merged with the stored totals of other months.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    when,
)

from cabstand.functions.reuse import built_once
from cabstand.functions.sums import EXACT_SUM_TYPE, exact_sum, merge_sums
from cabstand.rules import CARD_PAYMENT_TYPE
from cabstand.schemas import Schema

# Grouping keys per grain, in addition to the month. Each grain's first key must be unique to it.
GRAINS = {
    "day": ("pickup_date", "pickup_borough"),
    "hour": ("pickup_hour", "is_weekend"),
    "origin": ("pickup_location_id",),
    "destination": ("dropoff_location_id",),
}

# The columns of the clean layer that `aggregate_trip_totals` reads.
TRIP_COLUMNS = (
    "pickup_month",
    *(column for columns in GRAINS.values() for column in columns),
    "passenger_count",
    "trip_duration_minutes",
    "is_airport_trip",
    "trip_distance_km",
    "speed_kmh",
    "fare_amount",
    "fare_per_km",
    "payment_type_id",
    "tip_amount",
    "tip_percentage",
    "total_amount",
)

_COUNT_COLUMNS = ("trips", "passengers", "minutes", "airport_trips")
_ZONE_SUM_COLUMNS = ("km", "fare", "tip_pct", "revenue")
ZONE_TOTALS_SCHEMA: Schema = {
    "grain": "string",
    "pickup_month": "date",
    "location_id": "bigint",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    **dict.fromkeys(_ZONE_SUM_COLUMNS, EXACT_SUM_TYPE),
}

_DAY_SUM_COLUMNS = (*_ZONE_SUM_COLUMNS, "speed", "fare_per_km", "card_tip")
_DAY_KEY_SCHEMA = {
    "grain": "string",
    "pickup_month": "date",
    "pickup_date": "date",
    "pickup_borough": "string",
}
DAY_TOTALS_SCHEMA: Schema = {
    **_DAY_KEY_SCHEMA,
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    **dict.fromkeys(_DAY_SUM_COLUMNS, EXACT_SUM_TYPE),
}


def aggregate_trip_totals(
    trips: DataFrame,
    grains: Collection[str] = tuple(GRAINS),
    within: Collection[str] = (),
) -> DataFrame:
    """Compute monthly counts and exact sums at each grain, identified by the `grain` column.

    `within` lists extra grouping columns to add to every grain.
    """
    grouping_sets = [["pickup_month", *within, *GRAINS[grain]] for grain in grains]
    keys = dict.fromkeys(column for columns in grouping_sets for column in columns)
    grain = coalesce(*(when(grouping(GRAINS[name][0]) == 0, name) for name in grains))
    return trips.groupingSets(grouping_sets, *keys).agg(
        grain.alias("grain"), *_build_measure_aggs()
    )


def zone_totals(totals: DataFrame) -> DataFrame:
    """Select the origin and destination totals used to build the zone table."""
    location_id = coalesce("pickup_location_id", "dropoff_location_id")
    zone_rows = totals.withColumn("location_id", location_id).filter(
        isnotnull("location_id")
    )
    return zone_rows.select(*ZONE_TOTALS_SCHEMA)


def merge_monthly_totals(monthly_totals: DataFrame, grain: str) -> DataFrame:
    """Roll up the `zone_totals` of one grain across all months."""
    grain_totals = monthly_totals.filter(col("grain") == grain)
    return grain_totals.groupBy("location_id").agg(
        *_build_merge_aggs(_ZONE_SUM_COLUMNS)
    )


def merge_day_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial day-grain results of `aggregate_trip_totals` into full-day totals."""
    return partial_totals.groupBy(*_DAY_KEY_SCHEMA).agg(
        *_build_merge_aggs(_DAY_SUM_COLUMNS)
    )


@built_once
def _build_merge_aggs(sums: tuple[str, ...], /) -> tuple[Column, ...]:
    return (
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        *(merge_sums(col(name)).alias(name) for name in sums),
    )


@built_once
def _build_measure_aggs() -> tuple[Column, ...]:
    measures = {
        "km": col("trip_distance_km"),
        "speed": col("speed_kmh"),
        "fare": col("fare_amount"),
        "fare_per_km": col("fare_per_km"),
        "card_tip": when(
            col("payment_type_id") == CARD_PAYMENT_TYPE, col("tip_amount")
        ),
        "tip_pct": col("tip_percentage"),
        "revenue": col("total_amount"),
    }
    return (
        count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_duration_minutes").alias("minutes"),
        count_if("is_airport_trip").alias("airport_trips"),
        *(exact_sum(measure).alias(name) for name, measure in measures.items()),
    )
