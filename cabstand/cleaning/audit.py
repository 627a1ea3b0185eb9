"""Audit reports for cleaning: row counts by outcome and the impact of the outlier caps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from cabstand.cleaning.validity import broken_rules
from cabstand.cleaning.versions import latest_trips
from cabstand.functions.clock import minutes_between
from cabstand.functions.metrics import miles_to_km
from cabstand.functions.numbers import nan_to_null
from cabstand.operators.quantiles import values_at_ranks
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import DROPOFF, PICKUP
from cabstand.session import materialize, create_small_df


def cleaning_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count each source file's rows by outcome: `kept`, `duplicate` or the name of a failed rule.

    An invalid row counts under the first rule it fails. Duplicates are computed as valid rows minus
    kept rows rather than by ranking, so heavily duplicated trips add no extra cost.
    """
    outcome = coalesce(*broken_rules(rules), lit("duplicate")).alias("outcome")
    outcome_counts = raw.groupBy("_source_file", outcome).count()
    deduplicated_counts = (
        latest_trips(raw, ["_source_file"], rules).groupBy("_source_file").count()
    )
    count_adjustments = deduplicated_counts.selectExpr(
        "_source_file",
        "stack(2, 'kept', count, 'duplicate', -count) AS (outcome, count)",
    )
    file_row_count = F.sum("row_count").over(Window.partitionBy("_source_file"))
    return (
        outcome_counts.unionByName(count_adjustments)
        .groupBy("_source_file", "outcome")
        .agg(F.sum("count").alias("row_count"))
        .filter("row_count > 0")
        .withColumn("share", col("row_count") / file_row_count)
    )


def unpivot_outlier_metrics(raw: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot raw distance and duration into `metric` and `value`, dropping nulls and NaNs."""
    metrics = [
        nan_to_null(miles_to_km(col("trip_distance"))).alias("distance_km"),
        minutes_between(col(PICKUP), col(DROPOFF))
        .cast("double")
        .alias("duration_minutes"),
    ]
    wide_df = raw.select(*id_cols, *metrics)
    return wide_df.unpivot(list(id_cols), None, "metric", "value").filter(
        isnotnull("value")
    )


def outlier_thresholds(
    raw: DataFrame, percentile: int = 99, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact, linearly interpolated percentile of raw distance and duration.

    Also reports each metric's cap and the number of values that exceed it.
    """

    def compute_scaled_index(row_count: Column) -> Column:
        """Return the percentile's zero-based index in the sorted values, multiplied by 100."""
        return (row_count - 1) * percentile

    counts = materialize(
        unpivot_outlier_metrics(raw).groupBy("metric", "value").count(), "metric-counts"
    )
    bounding_ranks = {
        "below": lambda row_count: floor(compute_scaled_index(row_count) / 100) + 1,
        "above": lambda row_count: ceil(compute_scaled_index(row_count) / 100) + 1,
    }
    lower, upper = col("below"), col("above")
    interpolated = lower + (upper - lower) * (
        compute_scaled_index(col("count")) % 100 / 100
    )
    percentile_values = values_at_ranks(
        counts, ["metric"], "value", bounding_ranks
    ).select(
        "metric",
        when(lower == upper, lower).otherwise(interpolated).alias(f"p{percentile}"),
    )

    caps = [
        ("distance_km", float(rules.max_km)),
        ("duration_minutes", float(rules.max_minutes)),
    ]
    above_cap_count = when(col("value") > col("cap"), col("count"))
    return (
        create_small_df(raw.sparkSession, caps, {"metric": "string", "cap": "double"})
        .join(counts, "metric", "left")
        .groupBy("metric", "cap")
        .agg(
            zeroifnull(F.sum("count")).alias("value_count"),
            zeroifnull(F.sum(above_cap_count)).alias("above_cap"),
        )
        .join(percentile_values, "metric", "left")
        .select("metric", "cap", "value_count", f"p{percentile}", "above_cap")
    )
