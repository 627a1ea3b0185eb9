"""Tests for column functions, using exact Python arithmetic as a reference."""

import math
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cabstand.functions import clock, sums
from cabstand.session import create_small_df

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)

amounts = st.decimals(-10_000, 10_000, places=2) | st.decimals(-100, 100, places=5)


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    scaled_magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return math.copysign(scaled_magnitude, value) / 10**places


@hypothesis_settings
@given(st.lists(st.lists(amounts, min_size=1, max_size=8), min_size=20, max_size=40))
@example([["1.005"], ["2.675"], ["0.01", "0.02"], ["-0.01", "-0.02"], ["0.1", "0.2"]])
def test_sums_and_means_match_decimal_rounding(spark, groups):
    rows = [
        (index, float(value)) for index, group in enumerate(groups) for value in group
    ]
    total = col("total")
    actual = (
        create_small_df(spark, rows, {"group": "bigint", "value": "double"})
        .groupBy("group", col("value") > 1)
        .agg(sums.exact_sum(col("value")).alias("part"))
        .groupBy("group")
        .agg(sums.merge_sums(col("part")).alias("total"))
        .orderBy("group")
        .select(
            sums.rounded_total(total),
            sums.rounded_mean(total),
            sums.rounded_mean(total, 1),
        )
        .collect()
    )
    sums_and_counts = [(sum(map(Fraction, group)), len(group)) for group in groups]
    assert actual == [
        (
            round_half_away_from_zero(s, 2),
            round_half_away_from_zero(s / n, 2),
            round_half_away_from_zero(s / n, 1),
        )
        for s, n in sums_and_counts
    ]


@pytest.mark.parametrize(
    ("group", "mean"),
    [
        ([None, None], None),
        ([1e12, 0.02], 5e11 + 0.01),
        ([1e300, 0.0], 5e299),
        ([math.inf, 1.0], math.inf),
    ],
)
def test_mean_handles_null_and_extreme_values(spark, group, mean):
    df = create_small_df(spark, [(value,) for value in group], {"value": "double"})
    assert df.agg(sums.rounded_mean(sums.exact_sum(col("value")))).first()[0] == mean


@hypothesis_settings
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=20, max_size=40))
@example([(datetime(1969, 12, 31, 23, 59, 59, 1), datetime(2024, 3, 10, 2, 30, 0, 1))])
def test_timestamp_ntz_arithmetic_is_exact(spark, pairs):
    start, end = col("start"), col("end")
    timestamps_df = create_small_df(
        spark, pairs, {"start": "timestamp_ntz", "end": "timestamp_ntz"}
    )
    actual = timestamps_df.select(
        clock.minutes_between(start, end), clock.epoch_micros(end)
    ).collect()

    def to_epoch_units(timestamp: datetime, unit: timedelta) -> int:
        return (timestamp - datetime(1970, 1, 1)) // unit

    minute = timedelta(minutes=1)
    microsecond = timedelta(microseconds=1)
    assert actual == [
        (
            to_epoch_units(b, minute) - to_epoch_units(a, minute),
            to_epoch_units(b, microsecond),
        )
        for a, b in pairs
    ]


def test_time_bucket_preserves_hour_in_dst_gap(spark):
    bucket = clock.time_bucket(
        clock.wall_clock(datetime(2024, 3, 10, 2, 44, 59, 999_999)), 900
    )
    (start,) = spark.range(1).select(clock.time_bucket_start(bucket, 900)).first()
    assert start == datetime(2024, 3, 10, 2, 30)


def test_wall_clock_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        clock.wall_clock(datetime(2024, 1, 1, tzinfo=timezone.utc))
