"""Build the summary tables as projections of the totals. Metrics are rounded only once, here.

`avg_fare_per_km` has two definitions. The daily table averages per-trip ratios, which gives short
trips a large influence; the hourly and zone tables divide total fares by total kilometres.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, zeroifnull

from cabstand.cleaning.trips import clean_trips, clean_trips_low_shuffle
from cabstand.functions import clock, labels
from cabstand.functions.reuse import built_once
from cabstand.functions.sums import (
    rounded_mean,
    rounded_quotient,
    rounded_ratio,
    rounded_total,
)
from cabstand.marts.totals import (
    TRIP_COLUMNS,
    aggregate_trip_totals,
    merge_monthly_totals,
    zone_totals,
)
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import ZONE_ANALYSIS
from cabstand.session import materialize

_MART_GRAINS = {
    "daily_summary": ("day",),
    "hourly_patterns": ("hour",),
    "zone_analysis": ("origin", "destination"),
}
MARTS = tuple(_MART_GRAINS)
HOURLY_ORDER = ("pickup_month", "is_weekend", "pickup_hour")
MART_KEYS = {
    "daily_summary": ("pickup_date", "pickup_borough"),
    "hourly_patterns": HOURLY_ORDER,
    "zone_analysis": ("location_id",),
}


def compute_mart_totals(
    raw: DataFrame,
    zones: DataFrame,
    marts: Collection[str],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the totals needed by `marts`, cleaning the trips only once for all of them."""
    grains = [grain for mart in marts for grain in _MART_GRAINS[mart]]
    if len(marts) <= 1:
        return aggregate_trip_totals(
            clean_trips(raw, zones, TRIP_COLUMNS, rules), grains
        )
    totals = aggregate_trip_totals(
        clean_trips_low_shuffle(raw, zones, TRIP_COLUMNS, rules), grains
    )
    return materialize(totals, "mart-totals")


def compute_marts(
    raw: DataFrame,
    zones: DataFrame,
    marts: Collection[str] = MARTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Compute the requested summary tables from raw trips without publishing them."""
    totals = compute_mart_totals(raw, zones, marts, rules)
    if list(marts) == ["zone_analysis"]:
        # Even when built alone, this table reads the totals twice: for origins and destinations.
        totals = materialize(totals, "mart-totals")
    return marts_from_totals(totals, zones, marts)


def marts_from_totals(
    totals: DataFrame, zones: DataFrame, marts: Collection[str] = MARTS
) -> dict[str, DataFrame]:
    """Build the requested summary tables from `totals`, each in its output order."""
    builders = {
        "daily_summary": lambda: daily_summary(totals),
        "hourly_patterns": lambda: hourly_patterns(totals).orderBy(*HOURLY_ORDER),
        "zone_analysis": lambda: zone_analysis(zone_totals(totals), zones),
    }
    return {mart: builders[mart]() for mart in marts}


def daily_summary(totals: DataFrame) -> DataFrame:
    """Return volume, distance, tips, revenue and airport share per pickup date and borough."""
    day = col("pickup_date")
    return totals.filter("grain = 'day'").select(
        col("pickup_month").cast("timestamp_ntz"),
        day,
        clock.day_of_week(day).alias("pickup_day_of_week"),
        clock.is_weekend(day).alias("is_weekend"),
        "pickup_borough",
        *_alias_metrics(
            total_trips="trips",
            total_passengers="passengers",
            avg_nb_passengers="mean_passengers",
            avg_distance_km="mean_km",
            avg_duration_min="mean_minutes",
            avg_fare_per_km="mean_of_fares_per_km",
            avg_tip_amount_card="mean_card_tip",
            avg_tip_pct_card="mean_tip_pct",
            avg_total_amount="mean_total",
            total_revenue="revenue",
            airport_trips="airport_trips",
            airport_trip_pct="airport_pct",
        ),
    )


def hourly_patterns(totals: DataFrame) -> DataFrame:
    """Return demand, speed, fares and tips per month, hour of day, and weekday or weekend."""
    hour = col("pickup_hour")
    return totals.filter("grain = 'hour'").select(
        "pickup_month",
        hour,
        labels.time_of_day(hour).alias("time_of_day"),
        labels.is_rush_hour(hour).alias("is_rush_hour"),
        "is_weekend",
        *_alias_metrics(
            total_trips="trips",
            total_passengers="passengers",
            avg_distance_km="mean_km",
            avg_duration_min="mean_minutes",
            avg_speed_kmh="mean_speed",
            avg_fare="mean_fare",
            avg_fare_per_km="fares_over_km",
            avg_total_amount="mean_total",
            total_revenue="revenue",
            avg_tip_pct_card="mean_tip_pct",
            airport_trips="airport_trips",
            airport_trip_pct="airport_pct",
        ),
    )


def zone_origins(monthly_totals: DataFrame) -> DataFrame:
    """Compute trip metrics per pickup zone from the monthly `zone_totals`."""
    metrics = _alias_metrics(
        trips_as_origin="trips",
        passengers_as_origin="passengers",
        avg_trip_distance_km="mean_km",
        avg_trip_duration_min="mean_minutes",
        avg_fare="mean_fare",
        avg_fare_per_km="fares_over_km",
        total_revenue_as_origin="revenue",
        airport_trips="airport_trips",
        avg_tip_pct_card="mean_tip_pct",
    )
    return merge_monthly_totals(monthly_totals, "origin").select(
        "location_id", *metrics
    )


def zone_destinations(monthly_totals: DataFrame) -> DataFrame:
    """Compute trip metrics per dropoff zone from the monthly `zone_totals`."""
    metrics = _alias_metrics(
        trips_as_destination="trips",
        passengers_as_destination="passengers",
        total_revenue_as_destination="revenue",
    )
    return merge_monthly_totals(monthly_totals, "destination").select(
        "location_id", *metrics
    )


def zone_analysis(monthly_totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's origin and destination metrics across all months, busiest first.

    Zones with no pickups are omitted, and a trip within a single zone counts twice.
    """
    destinations = zone_destinations(monthly_totals)
    return sort_zones_by_volume(
        zone_origins(monthly_totals)
        .join(destinations, "location_id", "left")
        .withColumns({name: zeroifnull(name) for name in destinations.columns[1:]})
        .withColumn(
            "total_zone_activity", col("trips_as_origin") + col("trips_as_destination")
        )
        .join(
            zones.withColumnRenamed("locationid", "location_id"), "location_id", "left"
        )
        .select(*ZONE_ANALYSIS)
    )


def sort_zones_by_volume(zone_table: DataFrame) -> DataFrame:
    """Sort zones by total activity, descending, breaking ties by `location_id`."""
    return zone_table.orderBy(desc("total_zone_activity"), "location_id")


def _alias_metrics(**metric_by_column: str) -> list[Column]:
    return [
        _build_metric_exprs()[metric].alias(column)
        for column, metric in metric_by_column.items()
    ]


@built_once
def _build_metric_exprs() -> Mapping[str, Column]:
    """Build the expression for each metric derived from a row of totals, keyed by metric name."""
    trips, fare, km, revenue = map(col, ("trips", "fare", "km", "revenue"))
    return {
        "trips": trips,
        "passengers": col("passengers"),
        "airport_trips": col("airport_trips"),
        "revenue": rounded_total(revenue),
        "airport_pct": rounded_quotient(col("airport_trips") * 100, trips),
        "mean_passengers": rounded_quotient(col("passengers"), trips),
        "mean_minutes": rounded_quotient(col("minutes"), trips, places=1),
        "mean_km": rounded_mean(km),
        "mean_speed": rounded_mean(col("speed"), places=1),
        "mean_fare": rounded_mean(fare),
        "mean_total": rounded_mean(revenue),
        "mean_card_tip": rounded_mean(col("card_tip")),
        "mean_tip_pct": rounded_mean(col("tip_pct")),
        "mean_of_fares_per_km": rounded_mean(col("fare_per_km")),
        "fares_over_km": rounded_ratio(fare, km),
    }
