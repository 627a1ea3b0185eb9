"""Trip categories for reporting. The label strings are part of the published tables."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when

from cabstand.rules import CARD_PAYMENT_TYPE


def bucketize(value: Column, labels: Mapping[float, str], default_label: str) -> Column:
    """Return the label of the lowest inclusive upper bound on `value`, or `default_label`."""
    (lowest_bound, lowest_label), *remaining_buckets = sorted(labels.items())
    result = when(value <= lowest_bound, lowest_label)
    for bound, label in remaining_buckets:
        result = result.when(value <= bound, label)
    return result.otherwise(default_label)


def is_rush_hour(hour: Column) -> Column:
    """Return whether the hour is within 07:00-09:59 or 16:00-19:59, on any day of the week."""
    return hour.between(7, 9) | hour.between(16, 19)


def time_of_day(hour: Column) -> Column:
    """Return the time-of-day label for an hour."""
    labels = {
        0: "Night (21-1)",
        4: "Late night (1-5)",
        7: "Early morning (5-8)",
        11: "Morning (8-12)",
        16: "Afternoon (12-17)",
        20: "Evening (17-21)",
    }
    return bucketize(hour, labels, "Night (21-1)")


def distance_category(km: Column) -> Column:
    """Categorize a distance in kilometres."""
    return bucketize(
        km, {1: "0-1 km", 5: "1-5 km", 10: "5-10 km", 20: "10-20 km"}, "20+ km"
    )


def duration_category(minutes: Column) -> Column:
    """Categorize a duration in minutes."""
    labels = {5: "0-5 min", 15: "5-15 min", 30: "15-30 min", 60: "30-60 min"}
    return bucketize(minutes, labels, "60+ min")


def fare_category(fare: Column) -> Column:
    """Categorize a fare in dollars."""
    return bucketize(
        fare, {10: "$0-10", 25: "$10-25", 50: "$25-50", 100: "$50-100"}, "$100+"
    )


def tip_category(percentage: Column, payment_type: Column) -> Column:
    """Categorize a card tip; null for other payment types. Negative tips count as low."""
    tip_label = bucketize(
        percentage, {10: "Low (1-10%)", 20: "Standard (10-20%)"}, "Generous (20%+)"
    )
    return when(
        payment_type == CARD_PAYMENT_TYPE,
        when(percentage != 0, tip_label).otherwise("No tip"),
    )


def party_size(passengers: Column) -> Column:
    """Categorize a passenger count."""
    labels = {0: "Unknown", 1: "Solo", 2: "Pair", 4: "Small group (3-4)"}
    return bucketize(passengers, labels, "Large group (5+)")


def speed_category(kmh: Column) -> Column:
    """Categorize a speed in kilometres per hour."""
    return bucketize(
        kmh,
        {10: "Crawl (0-10)", 20: "Slow (10-20)", 40: "Normal (20-40)"},
        "Fast (40+)",
    )
