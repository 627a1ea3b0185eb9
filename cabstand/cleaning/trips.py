"""The clean layer: one row per valid trip, with its key, times, measures, zones and labels."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, to_date, zeroifnull

from cabstand.cleaning.validity import valid_trips
from cabstand.cleaning.versions import (
    deduplicate_low_shuffle,
    latest_trips,
    deduplicate_for_partitioned_write,
)
from cabstand.cleaning.zones import (
    TRIP_ENDPOINTS,
    ZONE_ATTRIBUTES,
    join_zone,
    is_airport_trip,
)
from cabstand.functions import clock, labels, metrics
from cabstand.functions.keys import trip_id
from cabstand.functions.numbers import to_int
from cabstand.functions.reuse import built_once
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import (
    CLEAN_KEY,
    CLEAN_TRIPS,
    DROPOFF,
    FEES,
    LINEAGE,
    PICKUP,
    RAW_KEY,
)

CLEAN_VIEW = "clean_trips"

# Maps each output column to its expression builder and input column names.
_ColumnDefinitions = Mapping[str, tuple[Callable[..., Column], Collection[str]]]


def _identity(value: Column) -> Column:
    return value


_BASE_COLUMN_DEFINITIONS: _ColumnDefinitions = {
    "trip_id": (trip_id, RAW_KEY),
    **{
        clean_col: (_identity, [raw_col])
        for clean_col, raw_col in zip(CLEAN_KEY, RAW_KEY)
    },
    "payment_type_id": (_identity, ["payment_type"]),
    "rate_code_id": (to_int, ["ratecodeid"]),
    "passenger_count": (metrics.passengers, ["passenger_count"]),
    "store_and_fwd_flag": (_identity, ["store_and_fwd_flag"]),
    "tip_amount": (_identity, ["tip_amount"]),
    "total_amount": (_identity, ["total_amount"]),
    **{fee: (zeroifnull, [fee]) for fee in FEES},
    **{name: (_identity, [name]) for name in LINEAGE},
    "pickup_date": (to_date, [PICKUP]),
    "pickup_month": (clock.month_of, [PICKUP]),
    "pickup_hour": (hour, [PICKUP]),
    "pickup_day_of_week": (clock.day_of_week, [PICKUP]),
    "is_weekend": (clock.is_weekend, [PICKUP]),
    "trip_distance_km": (metrics.distance_km, ["trip_distance"]),
    "trip_duration_minutes": (clock.minutes_between, [PICKUP, DROPOFF]),
    "speed_kmh": (metrics.speed_kmh, ["trip_distance", PICKUP, DROPOFF]),
    "fare_per_km": (metrics.fare_per_km, ["fare_amount", "trip_distance"]),
    "tip_percentage": (
        metrics.card_tip_percentage,
        ["tip_amount", "fare_amount", "payment_type"],
    ),
}

# Labels and flags are derived from the rounded measures and zone attributes, not from raw values.
_LABEL_COLUMN_DEFINITIONS: _ColumnDefinitions = {
    "is_rush_hour": (labels.is_rush_hour, ["pickup_hour"]),
    "time_of_day": (labels.time_of_day, ["pickup_hour"]),
    "is_airport_trip": (
        is_airport_trip,
        ["pickup_service_zone", "dropoff_service_zone"],
    ),
    "distance_category": (labels.distance_category, ["trip_distance_km"]),
    "duration_category": (labels.duration_category, ["trip_duration_minutes"]),
    "fare_category": (labels.fare_category, ["fare_amount"]),
    "tip_category": (labels.tip_category, ["tip_percentage", "payment_type_id"]),
    "party_size": (labels.party_size, ["passenger_count"]),
    "speed_category": (labels.speed_category, ["speed_kmh"]),
}


def clean_trips(
    raw: DataFrame,
    zones: DataFrame | None,
    columns: Collection[str] = tuple(CLEAN_TRIPS),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Drop invalid rows, keep each trip's latest version and enrich it, using one shuffle.

    `columns` may include any clean-layer column and `pickup_month`. The result matches a later
    `select`, but pruning here is cheaper: only the raw columns that can affect the output are
    shuffled, and `zones` is joined only when needed.
    """
    raw_columns = sorted(
        _get_input_columns(_BASE_COLUMN_DEFINITIONS, _resolve_required_columns(columns))
    )
    return enrich_trips(latest_trips(raw, raw_columns, rules), zones, columns)


def clean_trips_low_shuffle(
    raw: DataFrame,
    zones: DataFrame,
    columns: Collection[str],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the same rows as `clean_trips`, shuffling only trips that have duplicates.

    Requires three scans of `raw`.
    """
    raw_columns = sorted(
        _get_input_columns(_BASE_COLUMN_DEFINITIONS, _resolve_required_columns(columns))
    )
    return enrich_trips(
        deduplicate_low_shuffle(valid_trips(raw, rules), raw_columns), zones, columns
    )


def clean_trips_by_date(
    raw: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the full clean layer for a date-partitioned write, with each date in few tasks.

    The shuffle runs before the derived columns are added, as they would double its size.
    """
    return enrich_trips(
        deduplicate_for_partitioned_write(raw, to_date(PICKUP), rules),
        zones,
        CLEAN_TRIPS,
    )


def get_required_zone_joins(columns: Collection[str]) -> list[str]:
    """Return the trip endpoints that need a zone lookup join to produce `columns`."""
    required_cols = set(columns) | _get_input_columns(
        _LABEL_COLUMN_DEFINITIONS, columns
    )
    return [
        endpoint
        for endpoint in TRIP_ENDPOINTS
        if any(f"{endpoint}_{name}" in required_cols for name in ZONE_ATTRIBUTES)
    ]


def publish_clean_view(
    raw: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Register the clean layer as the `clean_trips` temp view and return it. Nothing is persisted.

    Other sessions in the application can read it as `global_temp.clean_trips`.
    """
    trips = clean_trips(raw, zones, rules=rules)
    trips.createOrReplaceTempView(CLEAN_VIEW)
    trips.createOrReplaceGlobalTempView(CLEAN_VIEW)
    return trips


def enrich_trips(
    deduplicated: DataFrame, zones: DataFrame | None, columns: Collection[str]
) -> DataFrame:
    """Derive the clean `columns` from raw rows that are already validated and deduplicated."""
    required_cols = _resolve_required_columns(columns)
    trips = deduplicated.select(
        *_build_column_exprs(_BASE_COLUMN_DEFINITIONS, required_cols)
    )
    for endpoint in get_required_zone_joins(columns):
        if zones is None:
            raise ValueError(
                f"these columns need the zone lookup for the {endpoint} end"
            )
        trips = join_zone(trips, zones, endpoint)
    return trips.select(
        "*", *_build_column_exprs(_LABEL_COLUMN_DEFINITIONS, required_cols)
    ).select(*columns)


def build_derived_columns() -> tuple[list[Column], list[Column]]:
    """Return the clean layer's base column expressions and label expressions.

    Base columns depend on the raw row; labels depend on base columns and zone attributes.
    """
    return _build_column_exprs(
        _BASE_COLUMN_DEFINITIONS, CLEAN_TRIPS
    ), _build_column_exprs(_LABEL_COLUMN_DEFINITIONS, CLEAN_TRIPS)


def _resolve_required_columns(columns: Collection[str]) -> set[str]:
    """Return `columns` plus the label inputs and zone join keys they depend on."""
    zone_join_keys = {
        f"{endpoint}_location_id" for endpoint in get_required_zone_joins(columns)
    }
    return (
        set(columns)
        | _get_input_columns(_LABEL_COLUMN_DEFINITIONS, columns)
        | zone_join_keys
    )


def _get_input_columns(
    definitions: _ColumnDefinitions, names: Collection[str]
) -> set[str]:
    return {
        input_col
        for name in names
        if name in definitions
        for input_col in definitions[name][1]
    }


def _build_column_exprs(
    definitions: _ColumnDefinitions, names: Collection[str]
) -> list[Column]:
    return [_build_column_expr(name) for name in definitions if name in names]


@built_once
def _build_column_expr(name: str, /) -> Column:
    build_expr, input_cols = (
        _BASE_COLUMN_DEFINITIONS.get(name) or _LABEL_COLUMN_DEFINITIONS[name]
    )
    return build_expr(*map(col, input_cols)).alias(name)
