"""Detect months whose timestamps were recorded in the wrong time zone.

These trips pass every validation rule but shift the rush hours in all hourly aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    log,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

_SHIFT_RANGE_HOURS = (-11, 12)


def detect_clock_shifts(trips: DataFrame, min_evidence: float = 10.0) -> DataFrame:
    """Estimate the whole-hour offset (`hours_ahead`) that best aligns each month with the others.

    `evidence` is the log-likelihood ratio of the month's pickup hours with that shift versus no
    shift, so it is 0 for a month that fits best unshifted.
    """
    hours = explode(sequence(lit(0), lit(23))).alias("hour")
    hourly_counts = (
        trips.groupBy("pickup_month", "pickup_hour")
        .count()
        .groupBy("pickup_month")
        .agg(
            map_from_entries(collect_list(struct("pickup_hour", "count"))).alias(
                "by_hour"
            )
        )
        .select("*", hours)
    )

    # Add-one smoothing avoids a zero probability for hours with no trips in any other month.
    observed = zeroifnull(col("by_hour")[col("hour")])
    baseline = F.sum(observed).over(Window.partitionBy("hour")) - observed + 1
    shifted = zeroifnull(col("by_hour")[pmod(col("hour") + col("shift"), 24)])
    shift_scores = (
        hourly_counts.withColumn("usual", baseline)
        .withColumn("shift", explode(sequence(*map(lit, _SHIFT_RANGE_HOURS))))
        .groupBy("pickup_month", "shift")
        .agg(
            F.sum(observed).alias("trips"),
            F.round(F.sum((shifted - observed) * log("usual")), 6).alias("evidence"),
        )
    )
    ranking_key = struct("evidence", -F.abs("shift"), "shift")
    return shift_scores.groupBy("pickup_month", "trips").agg(
        max_by("shift", ranking_key).alias("hours_ahead"),
        F.max("evidence").alias("evidence"),
        (F.max("evidence") >= min_evidence).alias("is_violation"),
    )
