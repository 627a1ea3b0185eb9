"""Load audit reports for each source file in the raw table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    months_between,
    to_date,
    when,
    zeroifnull,
)

from cabstand.cleaning.validity import is_valid
from cabstand.functions.clock import month_of
from cabstand.functions.file_names import file_month, matches_file_month
from cabstand.functions.numbers import to_cents
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import PICKUP


def filter_by_source_month(raw_df: DataFrame, month: date) -> DataFrame:
    """Return the raw rows loaded from a month's file, regardless of its path or letter case.

    Substring predicates cannot be pushed down to Parquet. Scanning the file name column for the
    min and max matching names first gives a range predicate that lets the full read skip data.
    """
    source_file = col("_source_file")
    matching_df = raw_df.filter(matches_file_month(source_file, month))
    min_file, max_file = matching_df.agg(F.min(source_file), F.max(source_file)).first()
    return matching_df.filter(source_file.between(min_file, max_file))


def load_report(raw_df: DataFrame) -> DataFrame:
    """Return the month, row count, load count and first and last load time per source file."""
    return raw_df.groupBy("_source_file").agg(
        file_month(col("_source_file")).alias("file_month"),
        count("*").alias("row_count"),
        count_distinct("_loaded_at").alias("loads"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )


def billing_totals_by_file(raw_df: DataFrame) -> DataFrame:
    """Return the row count and billed cents per source file, used to detect replaced rows."""
    return raw_df.groupBy("_source_file").agg(
        count("*").alias("row_count"),
        zeroifnull(F.sum(to_cents(col("total_amount")))).alias("total_cents"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )


def late_arrivals(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count rows, valid rows and distinct valid pickup dates by file month and pickup month."""
    # Pre-aggregate so that each file name is parsed once per date rather than once per row.
    daily_counts_df = raw_df.groupBy(
        "_source_file", to_date(PICKUP).alias("pickup_date")
    ).agg(count("*").alias("rows"), count_if(is_valid(rules)).alias("valid"))
    valid_date = when(col("valid") > 0, col("pickup_date"))
    return (
        daily_counts_df.withColumn("file_month", file_month(col("_source_file")))
        .withColumn("pickup_month", month_of(col("pickup_date")))
        .groupBy("file_month", "pickup_month")
        .agg(
            months_between("file_month", "pickup_month")
            .cast("int")
            .alias("months_late"),
            F.sum("rows").alias("row_count"),
            F.sum("valid").alias("valid_rows"),
            count_distinct(valid_date).alias("valid_dates"),
        )
    )
