"""Track which monthly files are published and reconcile them with the files already loaded."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sequence,
    to_date,
    trunc,
    when,
)

from cabstand.functions.file_names import (
    file_name_column,
    extract_file_months,
    parse_file_month,
)
from cabstand.session import create_small_df

PUBLICATION_LAG_MONTHS = 2
LOOKBACK_MONTHS = 6


class NoMonthAvailable(LookupError):
    """Raised when no monthly file was published in time for a run."""


def build_upload_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build an upload log from file metadata alone, for publishers that do not provide one."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        # When a month is delivered as a directory, map its part files to the directory path.
        regexp_replace("path", r"(?i)(?<=\.parquet)/[^/]*\z", "").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("published_at"),
        col("length").alias("size_bytes"),
    )


def published_months(uploads_df: DataFrame) -> DataFrame:
    """Return the first and last publication time of each `file_month` in the upload log."""
    return (
        uploads_df.groupBy(parse_file_month(col("file_path")).alias("file_month"))
        .agg(
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
        )
        .filter(isnotnull("file_month"))
    )


def latest_available_months(
    uploads_df: DataFrame,
    runs_df: DataFrame,
    lag: int = PUBLICATION_LAG_MONTHS,
    lookback: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Return the latest published month as of each `run_at` in `runs_df`.

    Each run considers a window of `lookback` months ending `lag` months before the run's month. If
    none of them is available, `file_month` and `months_back` are null.
    """
    months_back = explode(sequence(lit(lag), lit(lag + lookback - 1)))
    candidate_month = add_months(trunc(to_date("run_at"), "month"), -col("months_back"))
    is_available = col("first_published_at") <= col("run_at")
    return (
        runs_df.withColumn("months_back", months_back)
        .withColumn("file_month", candidate_month)
        .join(published_months(uploads_df), "file_month", "left")
        .groupBy("run_at")
        .agg(
            F.max(when(is_available, col("file_month"))).alias("file_month"),
            F.min(when(is_available, col("months_back"))).alias("months_back"),
        )
    )


def choose_month(uploads_df: DataFrame, run_at: datetime) -> date:
    """Return the month that a run at `run_at` should load."""
    run_df = create_small_df(
        uploads_df.sparkSession, [(run_at,)], {"run_at": "timestamp_ntz"}
    )
    month = latest_available_months(uploads_df, run_df).first().file_month
    if month is None:
        raise NoMonthAvailable(
            f"none of the {LOOKBACK_MONTHS} months due at {run_at} is published"
        )
    return month


def pending_files(uploads_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Classify each published month as `pending`, `loaded`, or `reissued` since its last load."""
    loads_df = (
        raw_df.groupBy("_source_file")
        .agg(F.max("_loaded_at").alias("loaded_at"))
        .select(
            explode(extract_file_months(col("_source_file"))).alias("month"),
            "loaded_at",
        )
        .groupBy(col("month").cast("date").alias("file_month"))
        .agg(F.max("loaded_at").alias("last_loaded_at"))
    )
    status = (
        when(isnull("last_loaded_at"), "pending")
        .when(col("last_published_at") > col("last_loaded_at"), "reissued")
        .otherwise("loaded")
    )
    months_df = published_months(uploads_df).join(loads_df, "file_month", "left")
    return months_df.select(
        "file_month",
        file_name_column(col("file_month")).alias("file_name"),
        "last_published_at",
        "last_loaded_at",
        status.alias("status"),
    )
