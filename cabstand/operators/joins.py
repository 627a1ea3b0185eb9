"""Join helpers for patterns that the DataFrame API does not provide directly.

None of them forces a broadcast. Spark broadcasts a side while its size is under
`spark.sql.autoBroadcastJoinThreshold`; otherwise it shuffles and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, isnull, lead, least, sequence

from cabstand.functions.clock import interval_seconds, time_bucket


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or semi join on same-named keys using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the join key.

    Spark splits a skewed join only if both sides come directly from a shuffle. The aggregate is
    rebalanced because reusing its partitioning would send all rows of a hot key to one task.
    """
    return df.join(aggregate_df.hint("rebalance"), key, how)


def join_as_of(
    events: DataFrame,
    readings: DataFrame,
    key: str,
    event_time_col: str,
    reading_time_col: str,
    max_age: int,
) -> DataFrame:
    """Join each event to the latest reading for its key that is at most `max_age` seconds old.

    Readings must be unique per key and timestamp. Unmatched events are kept, with nulls.

    Each reading is exploded into the one or two time buckets in which it is valid. This allows an
    equi-join on key and bucket: events are never sorted, and hot keys are spread across buckets.
    """
    reading_ts = col(reading_time_col)
    event_ts = col(event_time_col)
    expires_at = reading_ts + interval_seconds(max_age)
    next_reading_ts = lead(reading_ts).over(Window.partitionBy(key).orderBy(reading_ts))
    buckets = sequence(
        time_bucket(reading_ts, max_age),
        time_bucket(least("_superseded", expires_at), max_age),
    )
    bucketed_readings = (
        readings.withColumn("_superseded", next_reading_ts)
        .withColumn("_slot", explode(buckets))
        .withColumnRenamed(key, "_key")
    )
    conditions = [
        col(key) == col("_key"),
        time_bucket(event_ts, max_age) == col("_slot"),
        event_ts.between(reading_ts, expires_at),
        isnull("_superseded") | (event_ts < col("_superseded")),
    ]
    return events.join(bucketed_readings, conditions, "left").drop(
        "_key", "_slot", "_superseded"
    )
