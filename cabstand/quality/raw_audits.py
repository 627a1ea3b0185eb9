"""Audits of the raw table, before any cleaning rules are enforced."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cabstand.functions.clock import DAY, MICROS_PER_SECOND, epoch_micros, wall_clock
from cabstand.functions.numbers import nan_to_null
from cabstand.operators.dedup import find_duplicate_candidates
from cabstand.operators.unions import union_all
from cabstand.quality.suite import has_negative_amount
from cabstand.rules import PAYMENT_TYPES, RATE_CODES, STORE_AND_FORWARD_FLAGS
from cabstand.schemas import RAW_KEY, TRIP_DETAILS, TRIP_RECORD

STALE_AFTER_DAYS = 65

_CODE_LISTS = {
    "payment_type": PAYMENT_TYPES,
    "ratecodeid": RATE_CODES,
    "store_and_fwd_flag": STORE_AND_FORWARD_FLAGS,
}
_NUMERIC_TYPES = ("bigint", "double")


def source_freshness(
    raw: DataFrame,
    check_times: Sequence[datetime],
    stale_after_days: float = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return the latest load's age at each check time, with status `warn` if stale or missing."""
    age_micros = epoch_micros(col("as_of")) - epoch_micros(col("last_loaded_at"))
    status = when(col("age_days") <= stale_after_days, "pass").otherwise("warn")
    return (
        raw.agg(F.max("_loaded_at").alias("last_loaded_at"))
        .select(
            explode(array(*map(wall_clock, check_times))).alias("as_of"),
            "last_loaded_at",
        )
        .withColumn("age_days", age_micros / (DAY * MICROS_PER_SECOND))
        .withColumn("status", status)
    )


def find_duplicate_trips(raw: DataFrame) -> DataFrame:
    """Return duplicated trip keys with their counts of rows, distinct versions and loads."""
    return (
        find_duplicate_candidates(raw, RAW_KEY)
        .groupBy(*RAW_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*TRIP_DETAILS)).alias("versions"),
            count_distinct("_loaded_at").alias("loads"),
        )
        .filter("row_count > 1")
    )


def find_invalid_codes(raw: DataFrame) -> DataFrame:
    """Return each code that is not in its documented code list, with its row count."""
    violations = []
    for name, accepted in _CODE_LISTS.items():
        value = col(name)
        is_numeric = TRIP_RECORD[name] in _NUMERIC_TYPES
        violation = struct(
            lit(name).alias("column_name"),
            (value if is_numeric else lit(None)).cast("double").alias("bad_number"),
            (lit(None) if is_numeric else value).cast("string").alias("bad_text"),
        )
        violations.append(when(~value.isin(*accepted), violation))
    return (
        raw.select(inline(array(*violations)))
        .filter(isnotnull("column_name"))
        .groupBy("column_name", "bad_number", "bad_text")
        .agg(count("*").alias("row_count"))
    )


def find_negative_amounts(raw: DataFrame) -> DataFrame:
    """The raw rows with a negative fare or total. Most of them are refunds."""
    output_cols = (*RAW_KEY, "total_amount", "payment_type", "_source_file")
    return raw.filter(has_negative_amount()).select(*output_cols)


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count and numeric range per file and data column."""
    profiles = (
        _profile_columns_of_type(raw, sql_type)
        for sql_type in dict.fromkeys(TRIP_RECORD.values())
    )
    return union_all(profiles)


def _profile_columns_of_type(raw: DataFrame, sql_type: str) -> DataFrame:
    """Profile all columns of one SQL type, which can be unpivoted together without a cast.

    Pre-aggregating by value avoids skew by spreading even the largest file across all tasks.
    """
    columns = [name for name in TRIP_RECORD if TRIP_RECORD[name] == sql_type]
    numeric_value = (col("value") if sql_type in _NUMERIC_TYPES else lit(None)).cast(
        "double"
    )
    return (
        raw.unpivot("_source_file", columns, "column_name", "value")
        .groupBy("_source_file", "column_name", "value")
        .count()
        .groupBy("_source_file", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count")).otherwise(0)).alias("null_count"),
            count("value").alias("distinct_count"),
            (count("value") == 0).alias("is_absent"),
            F.min(nan_to_null(numeric_value)).alias("min_value"),
            F.max(nan_to_null(numeric_value)).alias("max_value"),
        )
    )
