"""Estimate the standard tariff from observed fares."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, expr, lit, rint, sqrt, when

from cabstand.rules import STANDARD_RATE

# The determinant's products are exact apart from a final rounding error below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-14
# Kilometres have two decimal places and minutes have none, so these factors scale both to integers.
_SCALES = {"km": 100, "min": 1}
_COLUMNS = {
    "km": "trip_distance_km",
    "min": "trip_duration_minutes",
    "fare": "fare_amount",
}


def fit_tariff(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit each month's base fare and per-kilometre and per-minute rates by least squares.

    With two predictors there is a closed-form solution in means and covariances, so one aggregation
    fits all months. Estimates are null where distance and duration are collinear.
    """
    pairs = combinations_with_replacement(_COLUMNS, 2)
    moments = (
        trips.filter((col("rate_code_id") == STANDARD_RATE) & (col("fare_amount") > 0))
        .groupBy("pickup_month")
        .agg(
            F.count("*").alias("trips"),
            *(avg(column).alias(f"mean_{name}") for name, column in _COLUMNS.items()),
            *(_covariance(a, b).alias(f"{a}_{b}") for a, b in pairs),
        )
        .filter(col("trips") >= min_trips)
    )
    determinant = expr("km_km * min_min - km_min * km_min")
    divisor = when(
        determinant > _COLLINEARITY_TOLERANCE * expr("km_km * min_min"), determinant
    )
    # Rounding error can make the residual variance of a perfect fit slightly negative.
    residual_variance = expr(
        "abs(fare_fare - per_km * km_fare - per_minute * min_fare)"
    )
    return (
        moments.withColumn(
            "per_km", expr("km_fare * min_min - min_fare * km_min") / divisor
        )
        .withColumn("per_minute", expr("min_fare * km_km - km_fare * km_min") / divisor)
        .withColumn(
            "base_fare", expr("mean_fare - per_km * mean_km - per_minute * mean_min")
        )
        .withColumn("rmse", sqrt(residual_variance))
        .select("pickup_month", "trips", "base_fare", "per_km", "per_minute", "rmse")
    )


def _covariance(x_name: str, y_name: str) -> Column:
    """Return the population covariance of two variables in `_COLUMNS`.

    Pairs of predictors use exact sums, so a constant predictor gives 0 regardless of row order.
    """
    if y_name not in _SCALES:
        return covar_pop(_COLUMNS[x_name], _COLUMNS[y_name])
    x, y = (
        rint(col(_COLUMNS[name]) * _SCALES[name]).cast("long")
        for name in (x_name, y_name)
    )
    count, sum_x, sum_y, sum_xy = (
        F.sum(v.cast("decimal(28,0)")) for v in (lit(1), x, y, x * y)
    )
    scale = F.pow(count, 2) * _SCALES[x_name] * _SCALES[y_name]
    return (count * sum_xy - sum_x * sum_y).cast("double") / scale
