"""Audits of clean trips: missing values, unmatched zones, mismatched totals and fare outliers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from cabstand.cleaning.trips import clean_trips
from cabstand.cleaning.validity import valid_trips
from cabstand.cleaning.zones import trip_ends
from cabstand.functions.keys import all_not_null
from cabstand.functions.numbers import to_cents
from cabstand.operators.quantiles import lower_median, values_at_ranks
from cabstand.operators.unions import union_all
from cabstand.quality.checks import find_orphans
from cabstand.quality.suite import REQUIRED_TRIP_COLUMNS
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import CLEAN_KEY, FEES, RAW_KEY, ROUTE
from cabstand.session import materialize

TOTAL_AMOUNT_COMPONENTS = ("fare_amount", "tip_amount", *FEES)


def find_missing_values(trips: DataFrame) -> DataFrame:
    """Return one row for each null in a required column of a clean trip."""
    missing = [when(isnull(column), column) for column in REQUIRED_TRIP_COLUMNS]
    column_name = explode(array_compact(array(*missing))).alias("column_name")
    incomplete_trips = trips.filter(coalesce(*missing).isNotNull())
    return incomplete_trips.select(*CLEAN_KEY, column_name, "_source_file")


def find_unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zone IDs missing from the lookup, with trip count and date range per role."""
    zone_usage = (
        trip_ends(trips, "pickup_date")
        .groupBy("role", "location_id")
        .agg(
            count("*").alias("trips"),
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
        )
    )
    return find_orphans(zone_usage, "location_id", zones, "locationid")


def fare_total_audit(trips: DataFrame) -> DataFrame:
    """Summarize differences in cents between totals and component sums, per month and vendor."""
    billed, *components = (
        zeroifnull(to_cents(col(name)))
        for name in ("total_amount", *TOTAL_AMOUNT_COMPONENTS)
    )
    diff_cents = col("gap")
    return (
        trips.withColumn("gap", billed - sum(components))
        .groupBy("pickup_month", "vendor_id")
        .agg(
            count("*").alias("trips"),
            count_if(diff_cents > 0).alias("over_trips"),
            count_if(diff_cents < 0).alias("under_trips"),
            F.sum(diff_cents).alias("net_gap_cents"),
            F.max(F.abs(diff_cents)).alias("max_gap_cents"),
        )
    )


def route_fare_outliers(
    raw: DataFrame,
    min_trips: int = 5,
    factor: float = 2.0,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the clean trips whose fare exceeds `factor` times their route's exact median."""
    fares = clean_trips(raw, None, CLEAN_KEY, rules).filter(all_not_null(*ROUTE))
    fare_counts = fares.groupBy(*ROUTE, "fare_amount").count()
    medians = (
        values_at_ranks(
            fare_counts, ROUTE, "fare_amount", {"median_fare": lower_median}
        )
        .withColumnRenamed("count", "route_trips")
        .filter((col("route_trips") >= min_trips) & (col("median_fare") > 0))
    )
    # The fare is part of the trip key, so it is safe to deduplicate only the few outlier rows.
    return (
        valid_trips(raw, rules)
        .select(*RAW_KEY)
        .toDF(*CLEAN_KEY)
        .join(materialize(medians, "route-medians"), list(ROUTE))
        .filter(col("fare_amount") > factor * col("median_fare"))
        .select(*CLEAN_KEY, "route_trips", "median_fare")
        .distinct()
        .withColumn("fare_ratio", col("fare_amount") / col("median_fare"))
    )


# Maps each source of totals to its (mart, trip count column, passenger count column).
_RECONCILIATION_SPECS = {
    "daily_summary": ("daily_summary", "total_trips", "total_passengers"),
    "hourly_patterns": ("hourly_patterns", "total_trips", "total_passengers"),
    "zone_origins": ("zone_analysis", "trips_as_origin", "passengers_as_origin"),
    "zone_destinations": (
        "zone_analysis",
        "trips_as_destination",
        "passengers_as_destination",
    ),
}


def mart_reconciliation(trips: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's trip and passenger totals and its shortfall against the clean layer.

    A shortfall is expected in `zone_analysis`, which omits null zones and zones without pickups.
    """
    expected = trips.agg(
        count("*").alias("clean_trips"),
        F.sum("passenger_count").alias("clean_passengers"),
    ).withColumn("source", explode(lit(list(_RECONCILIATION_SPECS))))
    actual = (
        marts[mart].select(lit(source), *columns).toDF("source", "trips", "passengers")
        for source, (mart, *columns) in _RECONCILIATION_SPECS.items()
    )
    combined = union_all([expected, *actual], fill_missing=True)
    totals = {
        name: zeroifnull(F.sum(name)) for name in combined.columns if name != "source"
    }
    return (
        combined.groupBy("source")
        .agg(
            totals["trips"].alias("trips"),
            totals["passengers"].alias("passengers"),
            (totals["clean_trips"] - totals["trips"]).alias("missing_trips"),
            (totals["clean_passengers"] - totals["passengers"]).alias(
                "missing_passengers"
            ),
        )
        .withColumn("is_balanced", expr("missing_trips = 0 AND missing_passengers = 0"))
    )
