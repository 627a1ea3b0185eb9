"""Change detection between two snapshots: versions, reissues, rollbacks and restatements.

Both states of a trip are computed in one aggregation by trip key instead of a join. This needs a
single shuffle, treats null keys as equal, and reduces heavily duplicated trips map-side.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
    zeroifnull,
)

from cabstand.cleaning.validity import (
    is_valid,
    collect_pickup_dates,
    filter_by_pickup_dates,
    valid_trips,
)
from cabstand.cleaning.versions import (
    GROUPING_KEY,
    DEDUP_ORDER_COLUMNS,
    latest_version_agg,
)
from cabstand.cleaning.zones import ZONE_ATTRIBUTES, join_zone, trip_ends
from cabstand.functions.clock import wall_clock
from cabstand.functions.numbers import to_cents
from cabstand.operators.dedup import keep_greatest
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import PICKUP, RAW_KEY, TRIP_DETAILS, TRIP_RECORD


def trip_versions(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Build an SCD Type 2 history: one row per trip and load, with its validity interval."""
    # Deduplicate first so that the window below sees at most one row per trip and load.
    per_load_df = keep_greatest(
        valid_trips(raw_df, rules), [*GROUPING_KEY, "_loaded_at"], DEDUP_ORDER_COLUMNS
    )
    load_window = Window.partitionBy(*GROUPING_KEY).orderBy("_loaded_at")
    details = struct(*TRIP_DETAILS)
    return per_load_df.select(
        *RAW_KEY,
        col("_loaded_at").alias("valid_from"),
        lead("_loaded_at").over(load_window).alias("valid_to"),
        row_number().over(load_window).alias("version"),
        (details != lag(details).over(load_window))
        .eqNullSafe(True)
        .alias("is_changed"),
        "tip_amount",
        "total_amount",
        "payment_type",
        "_source_file",
    )


def reissue_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the trip keys whose rows or duplicate counts differ between two versions of a file."""
    combined_df = old.select(*TRIP_RECORD, lit(False).alias("is_new")).unionByName(
        new.select(*TRIP_RECORD, lit(True).alias("is_new"))
    )
    record_counts_df = combined_df.groupBy(*TRIP_RECORD).agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    change_type = when(F.sum("old") == 0, "added").when(F.sum("new") == 0, "removed")
    return (
        record_counts_df.groupBy(*RAW_KEY)
        .agg(
            change_type.when(bool_or(col("old") != col("new")), "changed").alias(
                "change"
            ),
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
        )
        .filter(isnotnull("change"))
    )


def rollback_changes(
    raw_df: DataFrame, is_rolled_back: Column, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return trips whose current version matches `is_rolled_back`, with any restored version."""
    removed = col("removed")
    restored = col("restored")
    return (
        valid_trips(raw_df, rules)
        .groupBy(*GROUPING_KEY)
        .agg(
            latest_version_agg(is_rolled_back, ["total_amount"]).alias("removed"),
            latest_version_agg(~is_rolled_back, ["total_amount"]).alias("restored"),
        )
        .filter(removed.isNotNull() & (restored.isNull() | (removed > restored)))
        .select(
            *RAW_KEY,
            when(restored.isNull(), "deleted").otherwise("restored").alias("action"),
            removed["total_amount"].alias("removed_total"),
            restored["total_amount"].alias("restored_total"),
            restored["_loaded_at"].alias("restored_loaded_at"),
            restored["_source_file"].alias("restored_source_file"),
        )
    )


def daily_restatements(
    raw_df: DataFrame,
    zones: DataFrame,
    cutoff: datetime,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the daily trip counts and revenue per borough that were restated since `cutoff`."""
    before_cutoff = col("_loaded_at") < wall_clock(cutoff)
    # Only dates with rows loaded on both sides of the cutoff can have been restated.
    candidate_dates = collect_pickup_dates(
        raw_df.filter(before_cutoff), rules
    ) & collect_pickup_dates(raw_df.filter(~before_cutoff), rules)
    trips = (
        valid_trips(filter_by_pickup_dates(raw_df, candidate_dates), rules)
        .groupBy(*GROUPING_KEY)
        .agg(
            latest_version_agg(before_cutoff, ["total_amount"])["total_amount"].alias(
                "then"
            ),
            latest_version_agg(~before_cutoff, ["total_amount"])["total_amount"].alias(
                "since"
            ),
        )
    )
    date_was_known = F.max("trips_then").over(Window.partitionBy("pickup_date")) > 0
    return (
        join_zone(trips, zones, "pickup")
        .groupBy(to_date(PICKUP).alias("pickup_date"), "pickup_borough")
        .agg(
            count("then").alias("trips_then"),
            count("*").alias("trips_now"),
            zeroifnull(F.sum(to_cents(col("then")))).alias("cents_then"),
            zeroifnull(F.sum(to_cents(coalesce("since", "then")))).alias("cents_now"),
        )
        .withColumn("date_was_known", date_was_known)
        .filter(
            "date_was_known AND (trips_then != trips_now OR cents_then != cents_now)"
        )
        .drop("date_was_known")
    )


def match_refunds(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Match each refund to the clean trip it reverses, whose revenue the summaries still include.

    A refund duplicates its trip with negated amounts, so the two are grouped by absolute fare.
    """
    is_refund = (col("fare_amount") < 0) & (col("total_amount") < 0)
    key_without_fare = [name for name in GROUPING_KEY if name != "fare_amount"]
    status = (
        when(isnull("charge_total"), "unmatched")
        .when(col("charge_total") == -col("refund_total"), "full")
        .otherwise("different")
    )
    return (
        raw_df.filter(is_refund | is_valid(rules))
        .groupBy(*key_without_fare, (-F.abs("fare_amount")).alias("refunded_fare"))
        .agg(
            count_if(is_refund).alias("refund_rows"),
            F.min(when(is_refund, col("total_amount"))).alias("refund_total"),
            latest_version_agg(~is_refund, ["total_amount"])["total_amount"].alias(
                "charge_total"
            ),
        )
        .filter("refund_rows > 0")
        .withColumnRenamed("refunded_fare", "fare_amount")
        .select(
            *RAW_KEY,
            "refund_rows",
            "refund_total",
            "charge_total",
            status.alias("status"),
        )
    )


def zone_changes(old: DataFrame, new: DataFrame, trips: DataFrame) -> DataFrame:
    """Return zones added, removed or changed in a new lookup, with pickup and dropoff counts."""
    snapshots = {"old": old, "new": new}
    before_df, after_df = (
        zones.select("locationid", struct(*ZONE_ATTRIBUTES).alias(side))
        for side, zones in snapshots.items()
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    trip_counts_df = (
        trip_ends(trips)
        .groupBy(col("location_id").alias("locationid"))
        .agg(
            count_if(col("role") == "pickup").alias("pickups"),
            count_if(col("role") == "dropoff").alias("dropoffs"),
        )
    )
    attribute_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for side in snapshots
        for name in ZONE_ATTRIBUTES
    ]
    return (
        before_df.join(after_df, "locationid", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .join(trip_counts_df, "locationid", "left")
        .select(
            "locationid",
            change_type.alias("change"),
            *attribute_columns,
            "pickups",
            "dropoffs",
        )
        .fillna(0, ["pickups", "dropoffs"])
    )
