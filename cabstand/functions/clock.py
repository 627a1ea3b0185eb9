"""Date and time arithmetic that is independent of the session time zone.

`date_trunc`, `date_format` and `timestampdiff` convert a `timestamp_ntz` through the session time
zone, which shifts timestamps that fall in the daylight saving gap. Use these functions instead.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofweek,
    expr,
    floor,
    lit,
    trunc,
    unix_timestamp,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)


def wall_clock(moment: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    if moment.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {moment}")
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `time`, for times from 1970 onward."""
    return floor(unix_timestamp(time) / bucket_seconds)


def time_bucket_start(bucket: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return wall_clock(_EPOCH) + (bucket * bucket_seconds).cast("interval second")


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch, without time zone conversion."""
    return call_function(
        "div", time - wall_clock(_EPOCH), expr("INTERVAL 1 MICROSECOND")
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Count minute boundaries crossed: 08:00:50 to 08:01:10 is 1; 08:00:10 to 08:00:50 is 0."""
    # Measuring from year 1 keeps the intervals positive, so integer division rounds down.
    origin = wall_clock(datetime.min)
    minute = interval_seconds(MINUTE)
    start_minute, end_minute = (
        call_function("div", time - origin, minute) for time in (start, end)
    )
    return end_minute - start_minute


def month_of(time: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(time.cast("date"), "month")


def day_of_week(time: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(time.cast("date")) - 1


def is_weekend(time: Column) -> Column:
    """Return whether a date or timestamp falls on Saturday or Sunday."""
    return day_of_week(time).isin(0, 6)


def date_in(column: str, dates: Iterable[date]) -> Column:
    """Build a predicate for `column` being in `dates` that can be pushed down to a Parquet scan."""
    # Parse a single expression; `isin` would make a JVM call for each of hundreds of dates.
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)
