"""Build each summary table from a directory of input tables, write it, and read it back."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.build import build
from cabstand.sources.dataset import Dataset
from cabstand.sources.warehouse import Warehouse


def daily_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return volume, distance, tips, revenue and airport share per day and pickup borough."""
    return _build_mart(spark, data_dir, location, "daily_summary")


def hourly_patterns(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return demand, speed, fares and tips per month, hour of day, and weekday or weekend."""
    return _build_mart(spark, data_dir, location, "hourly_patterns")


def zone_analysis(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each zone's activity, revenue and tips as origin and destination, busiest first."""
    return _build_mart(spark, data_dir, location, "zone_analysis")


def _build_mart(
    spark: SparkSession, data_dir: str, location: str | None, mart: str
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return build(
        Warehouse(spark, location), dataset.divided_trips(), dataset.zones(), [mart]
    )[mart]
