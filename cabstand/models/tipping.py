"""Predict whether a passenger who pays by card leaves a tip."""

from datetime import date, datetime
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from cabstand.functions.clock import date_in, wall_clock
from cabstand.functions.numbers import nan_to_null
from cabstand.models import glm
from cabstand.models.incidents import with_incident_feature
from cabstand.rules import CARD_PAYMENT_TYPE, RATE_CODES
from cabstand.schemas import CLEAN_KEY
from cabstand.session import materialize

_CATEGORY_COLUMNS = ("time_of_day", "distance_category", "fare_category")
_CATEGORICAL_FEATURES = ("origin", "destination", "rate", *_CATEGORY_COLUMNS)
_DATA_QUALITY_FEATURES = ("tips_lost", "incident")

# Columns read from the clean layer.
TRIP_COLUMNS = (
    *CLEAN_KEY,
    *glm.AREA_COLUMNS,
    *_CATEGORY_COLUMNS,
    "pickup_date",
    "pickup_month",
    "rate_code_id",
    "payment_type_id",
    "tip_amount",
)

# A month is flagged as missing tip data if its tip rate is below this fraction of the median rate.
_LOST_TIPS_RATIO = 0.5


def train(trips: DataFrame) -> glm.FittedModel:
    """Fit a logistic regression of tipping on areas, rate code, time of day, distance and fare.

    All card trips have equal weight. Separate features control for months in which the feed lost
    most tips and days with an outage or a spike of resent records. They are set to 0 when scoring.
    """
    daily_totals = (
        _prepare_card_trips(trips)
        .groupBy("pickup_month", "pickup_date", *_CATEGORICAL_FEATURES)
        .agg(count("*").alias("trips"), count_if("tipped").alias("outcome"))
    )
    daily_totals = materialize(daily_totals, "tip-cells")
    tips_lost = date_in("pickup_month", _find_months_with_lost_tips(daily_totals)).cast(
        "double"
    )
    training_data = with_incident_feature(daily_totals).withColumn(
        "tips_lost", tips_lost
    )
    return glm.fit(
        training_data, "binomial", _CATEGORICAL_FEATURES, _DATA_QUALITY_FEATURES
    )


def score(model: glm.FittedModel, trips: DataFrame) -> DataFrame:
    """Return each card trip's `tipped` label, training base rate and predicted tip probability."""
    output_columns = ("base_rate", "tip_probability")
    features = _prepare_card_trips(trips).withColumns(
        dict.fromkeys(_DATA_QUALITY_FEATURES, lit(0.0))
    )
    return model.score(features, *output_columns).select(
        *CLEAN_KEY, "tipped", *output_columns
    )


def backtest(trips: DataFrame, cut_off: datetime) -> DataFrame:
    """Train on trips picked up before `cut_off` and score the rest."""
    is_training = col("pickup_datetime") < wall_clock(cut_off)
    return score(train(trips.filter(is_training)), trips.filter(~is_training))


def _prepare_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card trips with a non-null tip amount, and add features and the `tipped` label."""
    rate_code = col("rate_code_id")
    card_trips = trips.filter(
        (col("payment_type_id") == CARD_PAYMENT_TYPE) & isnotnull("tip_amount")
    )
    return card_trips.withColumns(
        {
            "origin": glm.area_feature("pickup"),
            "destination": glm.area_feature("dropoff"),
            "rate": when(
                rate_code.isin(*RATE_CODES), rate_code.cast("string")
            ).otherwise("other"),
            "tipped": (nan_to_null(col("tip_amount")) > 0).eqNullSafe(True),
        }
    )


def _find_months_with_lost_tips(daily_totals: DataFrame) -> list[date]:
    tip_rates = dict(
        daily_totals.groupBy("pickup_month")
        .agg(F.sum("outcome") / F.sum("trips"))
        .collect()
    )
    return [
        month
        for month in tip_rates
        if tip_rates[month] < _LOST_TIPS_RATIO * median(tip_rates.values())
    ]
