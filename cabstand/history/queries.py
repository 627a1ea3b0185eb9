"""Load and version history queries over a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cabstand.history import changes, loads, resends
from cabstand.sources.dataset import Dataset
from cabstand.sources.warehouse import Warehouse


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and load count for each source file."""
    return loads.load_report(Dataset(spark, data_dir).raw_trips())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's rows by pickup month to show how late records arrive."""
    return loads.late_arrivals(Dataset(spark, data_dir).raw_trips())


def trip_versions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the version history of every trip across loads."""
    history_df = changes.trip_versions(Dataset(spark, data_dir).divided_trips())
    return Warehouse(spark, location).versions.replace(history_df).read()


def reissue_diff(
    spark: SparkSession, data_dir: str, month: date = date(2025, 11, 1)
) -> DataFrame:
    """Return the trips added, removed or changed by a month's reissued file."""
    dataset = Dataset(spark, data_dir)
    loaded_df = loads.filter_by_source_month(dataset.raw_trips(), month)
    return changes.reissue_diff(loaded_df, dataset.landing().read_month(month))


def daily_restatements(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Return daily metrics known before `cut_off` and since restated by late or corrected trips."""
    dataset = Dataset(spark, data_dir)
    return changes.daily_restatements(dataset.divided_trips(), dataset.zones(), cut_off)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund (dropped during cleaning) to the clean trip it reverses."""
    return changes.match_refunds(Dataset(spark, data_dir).divided_trips())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clean trips that are resends of each other, with timestamps up to ten seconds apart."""
    return resends.near_duplicate_groups(Dataset(spark, data_dir).divided_trips())
