"""Column names and types of the tables that the library reads and writes.

A schema is an ordered mapping from column name to Spark SQL type. All timestamps are
`timestamp_ntz`: wall-clock values as recorded by the meter, unaffected by the session time zone.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Trip columns in a monthly file. The types are wide enough for every source schema version.
TRIP_RECORD: Schema = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}
LINEAGE: Schema = {"_loaded_at": "timestamp_ntz", "_source_file": "string"}
RAW_TRIPS: Schema = {**TRIP_RECORD, **LINEAGE}

# Deduplication key: rows that match on these columns (null-safe) describe the same trip.
RAW_KEY = ("vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid", "fare_amount")
TRIP_DETAILS = tuple(name for name in TRIP_RECORD if name not in RAW_KEY)
CLEAN_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
)
RAW_ROUTE = ("pulocationid", "dolocationid")
ROUTE = ("pickup_location_id", "dropoff_location_id")

FEES = (
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

CATEGORIES = (
    "distance_category",
    "duration_category",
    "fare_category",
    "tip_category",
    "party_size",
    "speed_category",
)

ZONES: Schema = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}
CSV_LINES: Schema = {"line_no": "bigint", "line_text": "string"}
PUBLISHED_FILES: Schema = {
    "file_path": "string",
    "published_at": "timestamp_ntz",
    "size_bytes": "bigint",
}
WEATHER_HOURS: Schema = {
    "observed_at": "timestamp_ntz",
    "borough": "string",
    "temperature_c": "double",
    "rain_mm": "double",
    "snow_cm": "double",
    "fetched_at": "timestamp_ntz",
}

CLEAN_TRIPS: Schema = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "rate_code_id": "int",
    "payment_type_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_date": "date",
    "pickup_hour": "int",
    "pickup_day_of_week": "int",
    "is_weekend": "boolean",
    "is_rush_hour": "boolean",
    "time_of_day": "string",
    "passenger_count": "int",
    "trip_distance_km": "double",
    "trip_duration_minutes": "bigint",
    "speed_kmh": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
    "total_amount": "double",
    "fare_per_km": "double",
    "tip_percentage": "double",
    "store_and_fwd_flag": "string",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "pickup_service_zone": "string",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "dropoff_service_zone": "string",
    "is_airport_trip": "boolean",
    **LINEAGE,
    **dict.fromkeys(CATEGORIES, "string"),
}

DAILY_SUMMARY: Schema = {
    "pickup_month": "timestamp_ntz",
    "pickup_date": "date",
    "pickup_day_of_week": "int",
    "is_weekend": "boolean",
    "pickup_borough": "string",
    "total_trips": "bigint",
    "total_passengers": "bigint",
    "avg_nb_passengers": "double",
    "avg_distance_km": "double",
    "avg_duration_min": "double",
    "avg_fare_per_km": "double",
    "avg_tip_amount_card": "double",
    "avg_tip_pct_card": "double",
    "avg_total_amount": "double",
    "total_revenue": "double",
    "airport_trips": "bigint",
    "airport_trip_pct": "double",
}

HOURLY_PATTERNS: Schema = {
    "pickup_month": "date",
    "pickup_hour": "int",
    "time_of_day": "string",
    "is_rush_hour": "boolean",
    "is_weekend": "boolean",
    "total_trips": "bigint",
    "total_passengers": "bigint",
    "avg_distance_km": "double",
    "avg_duration_min": "double",
    "avg_speed_kmh": "double",
    "avg_fare": "double",
    "avg_fare_per_km": "double",
    "avg_total_amount": "double",
    "total_revenue": "double",
    "avg_tip_pct_card": "double",
    "airport_trips": "bigint",
    "airport_trip_pct": "double",
}

ZONE_ANALYSIS: Schema = {
    "location_id": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
    "trips_as_origin": "bigint",
    "passengers_as_origin": "bigint",
    "avg_trip_distance_km": "double",
    "avg_trip_duration_min": "double",
    "avg_fare": "double",
    "avg_fare_per_km": "double",
    "total_revenue_as_origin": "double",
    "airport_trips": "bigint",
    "avg_tip_pct_card": "double",
    "trips_as_destination": "bigint",
    "passengers_as_destination": "bigint",
    "total_revenue_as_destination": "double",
    "total_zone_activity": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
