"""Predict trip duration from features known at pickup time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, log1p, rint

from cabstand.functions.clock import wall_clock
from cabstand.models import glm
from cabstand.models.incidents import with_incident_feature
from cabstand.schemas import CLEAN_KEY
from cabstand.session import materialize

# Columns read from the clean layer.
TRIP_COLUMNS = (
    *CLEAN_KEY,
    *glm.AREA_COLUMNS,
    "pickup_date",
    "pickup_hour",
    "is_weekend",
    "trip_distance_km",
    "trip_duration_minutes",
)

_CATEGORICAL_FEATURES = ("origin", "destination", "hour_of_week")
_NUMERIC_FEATURES = ("log_km", "log_km_squared")


def train(trips: DataFrame) -> glm.FittedModel:
    """Fit a Poisson GLM of duration in minutes on distance, hour, and pickup and dropoff areas.

    All trips have equal weight. A separate feature controls for days with an outage or a spike of
    resent records.
    """
    daily_totals = (
        _with_features(trips)
        .groupBy("pickup_date", *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES)
        .agg(count("*").alias("trips"), F.sum("trip_duration_minutes").alias("outcome"))
    )
    training_data = with_incident_feature(materialize(daily_totals, "duration-cells"))
    return glm.fit(
        training_data,
        "poisson",
        _CATEGORICAL_FEATURES,
        (*_NUMERIC_FEATURES, "incident"),
    )


def score(model: glm.FittedModel, trips: DataFrame) -> DataFrame:
    """Return each trip's actual, baseline (training mean) and predicted duration in minutes."""
    output_columns = ("baseline_minutes", "predicted_minutes")
    scored = model.score(
        _with_features(trips).withColumn("incident", lit(0.0)), *output_columns
    )
    return scored.select(*CLEAN_KEY, "trip_duration_minutes", *output_columns)


def backtest(trips: DataFrame, cut_off: datetime) -> DataFrame:
    """Train on trips picked up before `cut_off` and score the rest."""
    is_training = col("pickup_datetime") < wall_clock(cut_off)
    return score(train(trips.filter(is_training)), trips.filter(~is_training))


def _with_features(trips: DataFrame) -> DataFrame:
    # Bin log distance in steps of 0.1 to limit the number of distinct feature combinations.
    log_km = rint(log1p("trip_distance_km") * 10) / 10
    return trips.withColumns(
        {
            "origin": glm.area_feature("pickup"),
            "destination": glm.area_feature("dropoff"),
            "hour_of_week": concat_ws("/", "is_weekend", "pickup_hour"),
            "log_km": log_km,
            "log_km_squared": log_km * log_km,
        }
    )
