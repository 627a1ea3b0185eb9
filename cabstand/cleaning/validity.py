"""The eight validation rules that a raw trip record must pass."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnan, to_date, when

from cabstand.functions.clock import minutes_between, date_in, wall_clock
from cabstand.functions.metrics import miles_to_km
from cabstand.functions.reuse import built_once
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import DROPOFF, PICKUP


def validity_rules(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return each rule's predicate by name, in reporting order. Null and NaN values never pass."""
    pickup = col(PICKUP)
    dropoff = col(DROPOFF)
    miles = col("trip_distance")
    fare = col("fare_amount")
    total = col("total_amount")
    return {
        "period": pickup.between(
            wall_clock(rules.first_pickup), wall_clock(rules.last_pickup)
        ),
        "ordering": dropoff > pickup,
        "distance": (miles > 0) & ~isnan(miles),
        "distance_cap": miles_to_km(miles) <= rules.max_km,
        "duration_cap": minutes_between(pickup, dropoff) <= rules.max_minutes,
        "fare": (fare >= 0) & ~isnan(fare),
        "total": (total >= 0) & ~isnan(total),
        "payment": col("payment_type").isin(*rules.payment_types),
    }


@built_once
def is_valid(rules: CleaningRules, /) -> Column:
    """Return a predicate that is true if a raw row passes every rule, otherwise false or null."""
    return reduce(and_, validity_rules(rules).values())


@built_once
def broken_rules(rules: CleaningRules, /) -> tuple[Column, ...]:
    """Return one column per rule, holding the rule name if the row fails it and null otherwise."""
    predicates = validity_rules(rules)
    return tuple(
        when(predicate, None).otherwise(name) for name, predicate in predicates.items()
    )


def valid_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw rows that pass every rule, including duplicates."""
    return raw.filter(is_valid(rules))


def collect_pickup_dates(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> set[date]:
    """Collect the distinct pickup dates of valid rows to the driver.

    The result size is bounded by the number of days in the valid pickup period.
    """
    dates = valid_trips(raw, rules).select(to_date(PICKUP)).distinct()
    return {pickup_date for (pickup_date,) in dates.collect()}


def filter_by_pickup_dates(raw: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the raw rows whose pickup date is in `dates`."""
    return (
        raw.withColumn("_date", to_date(PICKUP))
        .filter(date_in("_date", dates))
        .drop("_date")
    )


def rejected_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the invalid raw rows, with comma-separated rule names in `failed_rules`."""
    invalid_rows = raw.filter(~is_valid(rules).eqNullSafe(True))
    return invalid_rows.withColumn("failed_rules", concat_ws(",", *broken_rules(rules)))
