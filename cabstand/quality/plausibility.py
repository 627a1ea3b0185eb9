"""Monthly plausibility checks that compare the marts with expected taxi traffic patterns.

Each function returns one row per testable month with the compared metrics and `is_violation`. A
month that is missing one side of a comparison is not a violation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, when

from cabstand.functions.sums import decimal_mean
from cabstand.rules import BUSIEST_BOROUGH


def rush_hour_busier(hourly: DataFrame) -> DataFrame:
    """Check that weekday rush hours average more trips than other weekday hours with trips."""
    is_rush_hour = col("is_rush_hour")
    trip_count = col("total_trips")
    return (
        hourly.filter(~col("is_weekend"))
        .groupBy("pickup_month")
        .agg(
            avg(when(is_rush_hour, trip_count)).alias("avg_rush_trips"),
            avg(when(~is_rush_hour, trip_count)).alias("avg_nonrush_trips"),
        )
        .withColumn(
            "is_violation", _does_not_exceed("avg_rush_trips", "avg_nonrush_trips")
        )
    )


def busiest_borough(daily: DataFrame, leader: str = BUSIEST_BOROUGH) -> DataFrame:
    """Check that the `leader` borough has more pickups than any other single borough."""
    is_leader = col("pickup_borough") == leader
    trip_count = col("trips")
    leader_col = f"{leader.lower().replace(' ', '_')}_trips"
    return (
        daily.groupBy("pickup_month", "pickup_borough")
        .agg(F.sum("total_trips").alias("trips"))
        .groupBy("pickup_month")
        .agg(
            F.max(when(is_leader, trip_count)).alias(leader_col),
            F.max(when(~is_leader, trip_count)).alias("max_other_borough_trips"),
        )
        .dropna(subset=[leader_col, "max_other_borough_trips"])
        .withColumn(
            "is_violation", _does_not_exceed(leader_col, "max_other_borough_trips")
        )
    )


def weekday_exceeds_weekend(daily: DataFrame) -> DataFrame:
    """Check that each month has more weekday trips than weekend trips in total."""
    is_weekend = col("is_weekend")
    trip_count = col("total_trips")
    return (
        daily.groupBy("pickup_month")
        .agg(
            F.sum(when(~is_weekend, trip_count)).alias("weekday_trips"),
            F.sum(when(is_weekend, trip_count)).alias("weekend_trips"),
        )
        .withColumn("is_violation", _does_not_exceed("weekday_trips", "weekend_trips"))
    )


def card_tip_floor(
    daily: DataFrame, borough: str = BUSIEST_BOROUGH, floor_pct: float = 15
) -> DataFrame:
    """Check that the borough's unweighted mean daily card tip rate is at least `floor_pct`."""
    return (
        daily.filter((col("pickup_borough") == borough) & isnotnull("avg_tip_pct_card"))
        .groupBy("pickup_month")
        .agg(decimal_mean(col("avg_tip_pct_card")).alias("monthly_avg_tip_pct"))
        .withColumn("is_violation", col("monthly_avg_tip_pct") < floor_pct)
    )


def _does_not_exceed(left_col: str, right_col: str) -> Column:
    return (col(left_col) <= col(right_col)).eqNullSafe(True)
