"""Business constants: code lists, unit conversions and trip validation thresholds."""

from dataclasses import dataclass
from datetime import datetime

KM_PER_MILE = 1.60934

# Payment types: card, cash, no charge, dispute, unknown, voided.
PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)
CARD_PAYMENT_TYPE = 1

# Rate codes: standard, flat airport fare, out-of-town airport, suburbs, negotiated, group.
RATE_CODES = (1, 2, 3, 4, 5, 6)
STANDARD_RATE = 1

STORE_AND_FORWARD_FLAGS = ("Y", "N")

AIRPORT_SERVICE_ZONE = "Airports"
BUSIEST_BOROUGH = "Manhattan"


@dataclass(frozen=True)
class CleaningRules:
    """Trip validation thresholds. All bounds are inclusive.

    The default period ends at 00:00 on 31 December 2025, so the rest of that day is excluded.
    The distance and duration caps are slightly above the 99th percentiles of the raw data.
    """

    first_pickup: datetime = datetime(2024, 1, 1)
    last_pickup: datetime = datetime(2025, 12, 31)
    max_km: float = 35.0
    max_minutes: int = 75
    payment_types: tuple[int, ...] = PAYMENT_TYPES

    def __post_init__(self) -> None:
        if self.last_pickup < self.first_pickup:
            raise ValueError("the period ends before it starts")


DEFAULT_RULES = CleaningRules()
