"""Score days for outages and spikes of resent records, on a continuous scale with no threshold."""

from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabstand.session import create_small_df

_NEIGHBOURING_DAYS = 28


def count_trips_per_day(df: DataFrame) -> dict[date, int]:
    """Sum `trips` by `pickup_date`, in date order. Collects at most one row per day."""
    return dict(sorted(df.groupBy("pickup_date").sum("trips").collect()))


def compute_day_weights(
    daily_counts: Mapping[date, int], tolerance: float = 2.0
) -> dict[date, float]:
    """Return each day's Cauchy weight, based on its trip count's deviation from the rolling median.

    A typical day has a weight near 1. A day `1 + tolerance` times busier or quieter has 0.5.
    """
    counts, weights = list(daily_counts.values()), {}
    for index, (day, count) in enumerate(daily_counts.items()):
        rolling_median = median(
            counts[max(0, index - _NEIGHBOURING_DAYS) : index + _NEIGHBOURING_DAYS + 1]
        )
        deviation = max(count / rolling_median, rolling_median / count) - 1
        weights[day] = 1 / (1 + (deviation / tolerance) ** 2)
    return weights


def with_day_values(
    df: DataFrame, column: str, values: Mapping[date, float]
) -> DataFrame:
    """Add per-day `values` as `column`, using an inner join on `pickup_date`."""
    schema = {"pickup_date": "date", column: "double"}
    return df.join(
        create_small_df(df.sparkSession, list(values.items()), schema), "pickup_date"
    )


def with_incident_feature(df: DataFrame) -> DataFrame:
    """Add an `incident` feature ranging from 0 (a normal day) to 1. Set it to 0 when scoring.

    The feature absorbs the effect of anomalous days so they do not bias the other coefficients.
    """
    df = with_day_values(df, "incident", compute_day_weights(count_trips_per_day(df)))
    return df.withColumn("incident", F.round(F.pow(1 - col("incident"), 4), 1))
