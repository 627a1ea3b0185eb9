"""Queries for the clean layer and its intermediate steps, run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.cleaning import audit, validity, versions
from cabstand.cleaning.trips import publish_clean_view
from cabstand.cleaning.zones import TRIP_ENDPOINTS, ZONE_ATTRIBUTES
from cabstand.schemas import CATEGORIES, CLEAN_KEY, FEES, LINEAGE
from cabstand.sources.dataset import Dataset
from cabstand.sources.warehouse import Warehouse


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass all eight validation rules."""
    return validity.valid_trips(Dataset(spark, data_dir).raw_trips())


def rejected_trips(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with invalid rows and their failed rules, and return it."""
    rejected = validity.rejected_trips(Dataset(spark, data_dir).raw_trips())
    return Warehouse(spark, location).quarantine.replace(rejected).read()


def latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded valid raw row for each trip."""
    return versions.latest_trips(Dataset(spark, data_dir).divided_trips())


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with clean column names, integer codes and null fees filled with 0."""
    integer_cols = ("payment_type_id", "rate_code_id", "passenger_count")
    amount_cols = (*FEES[:2], "tip_amount", *FEES[2:], "total_amount")
    return _load_clean_trips_with_key(
        spark, data_dir, *integer_cols, *amount_cols, "store_and_fwd_flag", *LINEAGE
    )


def trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's calendar and time-of-day attributes."""
    calendar_cols = ("pickup_date", "pickup_month", "pickup_hour", "pickup_day_of_week")
    return _load_clean_trips_with_key(
        spark, data_dir, *calendar_cols, "is_weekend", "is_rush_hour", "time_of_day"
    )


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's distance, duration, speed, fare per km and card tip percentage."""
    travel_cols = ("trip_distance_km", "trip_duration_minutes", "speed_kmh")
    return _load_clean_trips_with_key(
        spark, data_dir, *travel_cols, "fare_per_km", "tip_percentage"
    )


def trip_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's distance, duration, fare, tip, party size and speed categories."""
    return _load_clean_trips_with_key(spark, data_dir, *CATEGORIES)


def trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and dropoff zone attributes and its airport flag."""
    zone_cols = (
        f"{endpoint}_{attribute}"
        for endpoint in TRIP_ENDPOINTS
        for attribute in ZONE_ATTRIBUTES
    )
    return _load_clean_trips_with_key(spark, data_dir, *zone_cols, "is_airport_trip")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full clean layer and register it as the `clean_trips` view."""
    dataset = Dataset(spark, data_dir)
    return publish_clean_view(dataset.divided_trips(), dataset.zones())


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's rows by outcome: kept, duplicate or rejected by a given rule."""
    return audit.cleaning_funnel(Dataset(spark, data_dir).divided_trips())


def outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p99 of raw distance and duration, and count the values above each cap."""
    return audit.outlier_thresholds(Dataset(spark, data_dir).raw_trips())


def _load_clean_trips_with_key(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return Dataset(spark, data_dir).clean_trips(*CLEAN_KEY, *columns)
