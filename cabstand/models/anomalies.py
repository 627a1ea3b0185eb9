"""Contextual anomaly scoring of raw trips, as an alternative to fixed outlier caps.

A cap misses errors such as 3 km in 70 minutes or 200 dollars for 2 km, and drops a valid 40 km
airport trip. Here each feature is scored against comparable trips: distance given the route,
duration and fare given the distance, tip given the fare, total given its components, and date given
the month of the source file.

Baselines are fitted on deduplicated, uncapped trips as a median and a spread, both of which are
robust to outliers. Amounts are compared on a log scale.
"""

import math
import sys
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    datediff,
    expr,
    floor,
    greatest,
    hour,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    rint,
    signum,
    sqrt,
    struct,
    to_date,
    unix_timestamp,
    when,
    zeroifnull,
)

from cabstand.cleaning.versions import latest_trips
from cabstand.cleaning.zones import TRIP_ENDPOINTS, join_zone
from cabstand.functions.clock import is_weekend
from cabstand.functions.file_names import file_month
from cabstand.functions.keys import key_hash
from cabstand.functions.labels import time_of_day
from cabstand.functions.metrics import miles_to_km
from cabstand.functions.numbers import nan_to_null
from cabstand.operators.quantiles import few_values_at_ranks, nearest_rank
from cabstand.rules import CARD_PAYMENT_TYPE, DEFAULT_RULES, CleaningRules
from cabstand.schemas import DROPOFF, FEES, PICKUP
from cabstand.session import materialize

ANOMALY_THRESHOLD = 6.0


class _FeatureSpec(NamedTuple):
    # Sets of grouping columns that define comparable trips, most specific first.
    contexts: tuple[tuple[str, ...], ...]
    # Lower bound on the spread, so small deviations from a flat fare or exact total aren't extreme.
    least_spread: float
    # SQL predicate for values that are invalid no matter how close they are to the baseline.
    impossible: str = "false"


_ROUTE_CONTEXTS = (
    ("pulocationid", "dolocationid"),
    ("pickup_borough", "dropoff_borough"),
)
_TRAFFIC_CONTEXTS = (("distance_band", "time_of_day", "is_weekend"), ("distance_band",))
_FEATURE_SPECS = {
    "distance": _FeatureSpec(_ROUTE_CONTEXTS, 0.15, "distance <= 0"),
    "duration": _FeatureSpec(_TRAFFIC_CONTEXTS, 0.15, "duration <= 0"),
    "fare": _FeatureSpec(
        (("distance_band", "ratecodeid"), ("ratecodeid",)), 0.15, "fare < 0"
    ),
    "tip": _FeatureSpec((("fare_band", "by_card"),), 0.3, "tip < 0"),
    "total": _FeatureSpec((), 0.1),
    # In years. Records arriving up to half a year late are considered normal.
    "date": _FeatureSpec((), 0.12),
}

# Minimum absolute deviation assigned to a missing or invalid feature value.
_FAULT_DEVIATION = 10.0

# Log values are binned at this width to keep the cardinality per context low.
_BIN_WIDTH = 0.02
_MIN_CONTEXT_TRIPS = 20
# Number of standard deviations between the 5th and 95th percentiles of a normal distribution.
_DEVIATIONS_IN_RANGE = 3.29


def fit_baselines(
    raw: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the median (`usual`) and `spread` per feature (`aspect`) and `context`.

    A null context marks the global baseline over all trips.
    """
    uncapped_rules = replace(rules, max_km=math.inf, max_minutes=2**62)
    observations = [
        struct(
            lit(name).alias("aspect"),
            _context_id(context).alias("context"),
            rint(col(name) / _BIN_WIDTH).alias("steps"),
        )
        for name, spec in _FEATURE_SPECS.items()
        for context in (*spec.contexts, ())
    ]
    counts = (
        _add_features(latest_trips(raw, rules=uncapped_rules), zones)
        .select(inline(array(*observations)))
        .filter(isnotnull("steps"))
        .groupBy("aspect", "context", "steps")
        .count()
    )
    ranks = {
        "low": nearest_rank(5),
        "middle": nearest_rank(50),
        "high": nearest_rank(95),
    }
    return (
        few_values_at_ranks(counts, ["aspect", "context"], "steps", ranks)
        .filter(isnull("context") | (col("count") >= _MIN_CONTEXT_TRIPS))
        .select(
            "aspect",
            "context",
            (col("middle") * _BIN_WIDTH).alias("usual"),
            ((col("high") - col("low")) * _BIN_WIDTH / _DEVIATIONS_IN_RANGE).alias(
                "spread"
            ),
        )
    )


def score_rows(
    raw: DataFrame,
    zones: DataFrame,
    baselines: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Add signed per-feature deviations, `anomaly_score`, `is_anomaly` and `main_cause` to `raw`.

    A missing or invalid value gets a deviation of -10 or lower. Otherwise, a feature with no
    baseline gets a null deviation and does not contribute to `anomaly_score`.
    """
    global_baselines = {
        row.aspect: row for row in baselines.filter(isnull("context")).collect()
    }
    df, deviations = _add_features(raw, zones), {}
    for name, spec in _FEATURE_SPECS.items():
        lookup = baselines.filter(col("aspect") == name).select(
            "context", struct("usual", "spread")
        )
        baseline_cols = [f"{name}_norm_{level}" for level in range(len(spec.contexts))]
        for column, context in zip(baseline_cols, spec.contexts):
            join_condition = _context_id(context) == col("context")
            df = df.join(lookup.toDF("context", column), join_condition, "left").drop(
                "context"
            )
        fallback = (
            lit(getattr(global_baselines.get(name), field, None))
            .cast("double")
            .alias(field)
            for field in ("usual", "spread")
        )
        baseline = coalesce(*baseline_cols, struct(*fallback))
        spread = greatest(baseline["spread"], lit(spec.least_spread))
        deviation = (col(name) - baseline["usual"]) / spread
        is_invalid = isnull(name) | expr(spec.impossible)
        deviations[f"{name}_deviation"] = least(
            deviation, when(is_invalid, -_FAULT_DEVIATION)
        )

    magnitudes = array(*(zeroifnull(F.abs(deviation)) for deviation in deviations))
    score = sqrt(aggregate(magnitudes, lit(0.0), lambda acc, x: acc + x * x))
    top_feature = lit(list(_FEATURE_SPECS))[
        array_position(magnitudes, array_max(magnitudes)) - 1
    ]
    return (
        df.withColumns(deviations)
        .select(*raw.columns, *deviations, score.alias("anomaly_score"))
        .withColumn("is_anomaly", col("anomaly_score") > threshold)
        .withColumn("main_cause", when(col("is_anomaly"), top_feature))
    )


def anomaly_scores(
    raw: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Fit baselines on the raw table and score each of its rows against them."""
    return score_rows(
        raw, zones, materialize(fit_baselines(raw, zones, rules), "trip-norms")
    )


def _add_features(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the feature columns and the grouping columns that define their contexts."""
    df = raw
    for endpoint in TRIP_ENDPOINTS:
        df = join_zone(df, zones, endpoint)
    expected_total = col("fare_amount") + sum(
        zeroifnull(name) for name in ("tip_amount", *FEES)
    )
    delivery_date = coalesce(file_month(col("_source_file")), to_date("_loaded_at"))
    features = {
        # In units of 100 m, so zero distance is well separated from a short trip.
        "distance": _signed_log(miles_to_km(col("trip_distance")) * 10),
        "duration": _signed_log(
            (unix_timestamp(DROPOFF) - unix_timestamp(PICKUP)) / 60
        ),
        "fare": _signed_log(col("fare_amount")),
        "tip": _signed_log(col("tip_amount")),
        "total": _signed_log(col("total_amount")) - _signed_log(expected_total),
        "date": datediff(to_date(PICKUP), delivery_date) / 365,
    }
    context_cols = {
        "distance_band": floor(col("distance") * 6),
        "fare_band": floor(col("fare") * 4),
        "time_of_day": time_of_day(hour(PICKUP)),
        "is_weekend": is_weekend(col(PICKUP)),
        "by_card": col("payment_type") == CARD_PAYMENT_TYPE,
    }
    return df.withColumns(features).withColumns(context_cols)


def _signed_log(value: Column) -> Column:
    """Apply a signed log1p transform that handles zero, negative and infinite values."""
    return signum(nan_to_null(value)) * log1p(
        least(F.abs(value), lit(sys.float_info.max))
    )


def _context_id(columns: tuple[str, ...]) -> Column:
    return (
        key_hash(*columns, seed=len(columns)) if columns else lit(None).cast("bigint")
    )
