"""Formatting and parsing of monthly file names. All matching is case-insensitive."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    contains,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    year,
)

_MONTH_PATTERN = r"([0-9]{4}-(?:0[1-9]|1[0-2]))"
_NAME_FORMAT = "yellow_tripdata_%04d-%02d.parquet"
MONTHLY_FILE_PATTERN = rf"yellow_tripdata_{_MONTH_PATTERN}\.parquet"


def file_name(month: date) -> str:
    """Return the published file name for a month."""
    return _NAME_FORMAT % (month.year, month.month)


def file_name_column(month: Column) -> Column:
    """Return the published monthly file name for each date in a column."""
    return format_string(_NAME_FORMAT, year(month), F.month(month))


def parse_file_month(path: Column) -> Column:
    """Parse the month from a path whose basename is exactly a monthly file name; otherwise null."""
    return _extract_first_month(path, rf"(?:^|/){MONTHLY_FILE_PATTERN}\z")


def file_month(source_file: Column) -> Column:
    """Extract the month from the first `tripdata_YYYY-MM` match in `source_file`; null if none."""
    return _extract_first_month(source_file, f"tripdata_{_MONTH_PATTERN}")


def extract_file_months(source_file: Column) -> Column:
    """Extract sorted, distinct `YYYY-MM` strings from full monthly file names in `source_file`."""
    months = regexp_extract_all(source_file, lit(f"(?i){MONTHLY_FILE_PATTERN}"))
    return sort_array(array_distinct(months))


def matches_file_month(source_file: Column, month: date) -> Column:
    """Return whether `source_file` contains the file name for `month`."""
    return contains(lower(source_file), lit(file_name(month)))


def _extract_first_month(text: Column, pattern: str) -> Column:
    return regexp_extract(text, f"(?i){pattern}", 1).try_cast("date")
