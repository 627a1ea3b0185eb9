"""Per-trip measures, in metric units and rounded to two decimal places."""

from pyspark.sql import Column
from pyspark.sql.functions import when, zeroifnull

from cabstand.functions.clock import minutes_between
from cabstand.functions.numbers import ratio_or_zero, to_int, round_two_decimals
from cabstand.rules import CARD_PAYMENT_TYPE, KM_PER_MILE


def miles_to_km(miles: Column) -> Column:
    """Convert miles to kilometres without rounding."""
    return miles * KM_PER_MILE


def distance_km(miles: Column) -> Column:
    """Convert miles to kilometres, rounded to two decimal places."""
    return round_two_decimals(miles_to_km(miles))


def speed_kmh(miles: Column, pickup: Column, dropoff: Column) -> Column:
    """Return the average speed in km/h; 0 if the trip starts and ends in the same minute."""
    return ratio_or_zero(miles_to_km(miles), minutes_between(pickup, dropoff) / 60)


def fare_per_km(fare: Column, miles: Column) -> Column:
    """Return the metered fare per kilometre."""
    return ratio_or_zero(fare, miles_to_km(miles))


def tip_percentage(tip: Column, fare: Column) -> Column:
    """Return the tip as a percentage of the fare; 0 for a zero fare, and null for a null tip."""
    return ratio_or_zero(tip, fare, scale=100)


def card_tip_percentage(tip: Column, fare: Column, payment_type: Column) -> Column:
    """Return `tip_percentage` for card payments; null for others, whose tips are not recorded."""
    return tip_percentage(when(payment_type == CARD_PAYMENT_TYPE, tip), fare)


def passengers(entered: Column) -> Column:
    """Return the passenger count as an integer, defaulting to 0 if missing."""
    return zeroifnull(to_int(entered))
