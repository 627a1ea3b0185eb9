"""Data quality checks and audits that run on a directory of input tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cabstand.cleaning.trips import CLEAN_VIEW, clean_trips
from cabstand.marts.summaries import MARTS, compute_marts
from cabstand.plans.build import build
from cabstand.quality import (
    clocks,
    plausibility,
    raw_audits,
    suite,
    trip_audits,
    volume,
)
from cabstand.schedule import scheduled_run
from cabstand.schemas import DAILY_SUMMARY, HOURLY_PATTERNS, ROUTE, Schema
from cabstand.sources.dataset import Dataset
from cabstand.sources.warehouse import Warehouse

_FRESHNESS_CHECKS = tuple(scheduled_run(date(2026, month, 1)) for month in (2, 3, 4))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures for all 35 checks. See `quality_violations` for the failing rows."""
    dataset = Dataset(spark, data_dir)
    return suite.full_quality_report(dataset.divided_trips(), dataset.zones())


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row, group or month that fails any of the 35 checks, for manual review."""
    dataset = Dataset(spark, data_dir)
    raw_df = dataset.divided_trips()
    zones_df = dataset.zones()
    return suite.list_all_violations(
        {CLEAN_VIEW: clean_trips(raw_df, zones_df), **compute_marts(raw_df, zones_df)}
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = _FRESHNESS_CHECKS,
) -> DataFrame:
    """Return a warning for each check time at which the latest load is more than 65 days old."""
    return raw_audits.source_freshness(
        Dataset(spark, data_dir).raw_trips(), check_times
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips with a null in a required column, along with the column name."""
    trips_df = Dataset(spark, data_dir).clean_trips(*suite.REQUIRED_TRIP_COLUMNS)
    return trip_audits.find_missing_values(trips_df)


def check_unique_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip keys in the raw table."""
    return raw_audits.find_duplicate_trips(Dataset(spark, data_dir).divided_trips())


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw payment types, rate codes and flags that are not among the accepted values."""
    return raw_audits.find_invalid_codes(Dataset(spark, data_dir).raw_trips())


def check_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows with a negative fare or total."""
    return raw_audits.find_negative_amounts(Dataset(spark, data_dir).raw_trips())


def check_rush_hour_busier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that weekday rush hours are busier than other weekday hours in each month."""
    group_cols = ("pickup_hour", "is_rush_hour", "is_weekend")
    return plausibility.rush_hour_busier(
        _trip_counts(spark, data_dir, HOURLY_PATTERNS, *group_cols)
    )


def check_busiest_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the expected top borough has more pickups than any other in each month."""
    borough_counts_df = _trip_counts(spark, data_dir, DAILY_SUMMARY, "pickup_borough")
    return plausibility.busiest_borough(borough_counts_df)


def check_weekday_exceeds_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that weekdays have more trips than weekends in each month."""
    day_type_counts_df = _trip_counts(spark, data_dir, DAILY_SUMMARY, "is_weekend")
    return plausibility.weekday_exceeds_weekend(day_type_counts_df)


def check_card_tip_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that card tips in the expected top borough average at least 15% in each month."""
    return plausibility.card_tip_floor(Dataset(spark, data_dir).mart("daily_summary"))


def check_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each zone's total activity is at least its pickup count."""
    count_cols = ("trips_as_origin", "trips_as_destination", "total_zone_activity")
    zone_analysis_df = Dataset(spark, data_dir).mart("zone_analysis")
    is_violation = suite.has_incoherent_activity().alias("is_violation")
    return zone_analysis_df.select("location_id", *count_cols, is_violation)


def check_zone_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone IDs referenced by clean trips but missing from the zone lookup table."""
    dataset = Dataset(spark, data_dir)
    return trip_audits.find_unmatched_zones(
        dataset.clean_trips("pickup_date", *ROUTE), dataset.zones()
    )


def check_daily_volume(
    spark: SparkSession, data_dir: str, floor: int = volume.DAILY_TRIP_FLOOR
) -> DataFrame:
    """Return the trip count for every day in the period, flagging counts below `floor`."""
    trips_df = Dataset(spark, data_dir).clean_trips("pickup_date")
    return volume.daily_volume(volume.count_trips_per_date(trips_df), floor)


def volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date ranges in which daily trip volume is below 25% of the baseline."""
    trips_df = Dataset(spark, data_dir).clean_trips("pickup_date")
    return volume.find_volume_gaps(volume.count_trips_per_date(trips_df))


def clock_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the meter clock offset in hours for each month."""
    return clocks.detect_clock_shifts(
        Dataset(spark, data_dir).clean_trips("pickup_month", "pickup_hour")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of every raw column, per source file."""
    return raw_audits.column_profile(Dataset(spark, data_dir).raw_trips())


def fare_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the billed total differs from fare + tip + fees, per month and vendor."""
    columns = (
        "pickup_month",
        "vendor_id",
        "total_amount",
        *trip_audits.TOTAL_AMOUNT_COMPONENTS,
    )
    return trip_audits.fare_total_audit(Dataset(spark, data_dir).clean_trips(*columns))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is more than twice the median for their route."""
    return trip_audits.route_fare_outliers(Dataset(spark, data_dir).divided_trips())


def mart_reconciliation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the marts and reconcile their trip and passenger totals against the clean layer."""
    dataset = Dataset(spark, data_dir)
    raw_df = dataset.divided_trips()
    marts = build(Warehouse(spark, location), raw_df, dataset.zones(), MARTS)
    return trip_audits.mart_reconciliation(
        clean_trips(raw_df, None, ["passenger_count"]), marts
    )


def _trip_counts(
    spark: SparkSession, data_dir: str, mart: Schema, *columns: str
) -> DataFrame:
    """Compute a mart's `total_trips` by month and `columns`, which requires only the trip keys."""
    month_col = col("pickup_month").cast(mart["pickup_month"]).alias("pickup_month")
    trips_df = Dataset(spark, data_dir).clean_trips("pickup_month", *columns)
    return trips_df.groupBy(month_col, *columns).agg(count("*").alias("total_trips"))
