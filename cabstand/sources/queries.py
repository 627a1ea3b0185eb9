"""Queries on landed and published files, run against a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cabstand.months import month_range
from cabstand.schedule import CURRENT_RUN, scheduled_run
from cabstand.session import create_small_df
from cabstand.sources import drift, publications
from cabstand.sources.dataset import Dataset


def conform_landed_files(
    spark: SparkSession, data_dir: str, loaded_at: datetime = CURRENT_RUN
) -> DataFrame:
    """Conform all landed files to the raw schema and union them."""
    landing = Dataset(spark, data_dir).landing()
    return landing.read_as_raw(landing.months, loaded_at)


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's drift from the raw schema and the number of values affected."""
    return drift.detect_schema_drift(Dataset(spark, data_dir).landing())


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each published month is pending, loaded, or reissued since its last load."""
    dataset = Dataset(spark, data_dir)
    return publications.pending_files(dataset.uploads(), dataset.raw_trips())


def latest_available_month(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2026, 12, 1),
) -> DataFrame:
    """Return the month that each scheduled run from `first` to `last` would load."""
    run_times = [(scheduled_run(month),) for month in month_range(first, last)]
    runs_df = create_small_df(spark, run_times, {"run_at": "timestamp_ntz"})
    return publications.latest_available_months(
        Dataset(spark, data_dir).uploads(), runs_df
    )
