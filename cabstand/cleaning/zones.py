"""Zone lookups for pickup and dropoff locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from cabstand.rules import AIRPORT_SERVICE_ZONE
from cabstand.schemas import RAW_ROUTE, ROUTE

TRIP_ENDPOINTS = ("pickup", "dropoff")
ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")


def join_zone(trips: DataFrame, zones: DataFrame, endpoint: str) -> DataFrame:
    """Add the borough, zone and service zone for `pickup` or `dropoff`; null if unmatched.

    Accepts trips with raw or clean column names. The join has no hint: Spark broadcasts the
    lookup if it fits within `spark.sql.autoBroadcastJoinThreshold`, and otherwise shuffles and
    splits the skewed partitions.
    """
    renames = {attribute: f"{endpoint}_{attribute}" for attribute in ZONE_ATTRIBUTES}
    join_key = (ROUTE if f"{endpoint}_location_id" in trips.columns else RAW_ROUTE)[
        TRIP_ENDPOINTS.index(endpoint)
    ]
    lookup_df = zones.withColumnsRenamed({"locationid": join_key, **renames})
    return trips.join(lookup_df, join_key, "left")


def is_airport(service_zone: Column) -> Column:
    """Return whether `service_zone` is the city's airport service zone; never null."""
    return service_zone.eqNullSafe(AIRPORT_SERVICE_ZONE)


def is_airport_trip(
    pickup_service_zone: Column, dropoff_service_zone: Column
) -> Column:
    """Return whether a trip starts or ends at an airport; never null."""
    return is_airport(pickup_service_zone) | is_airport(dropoff_service_zone)


def trip_ends(trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot non-null zone IDs into rows of `passthrough_columns`, `role` and `location_id`."""
    location_columns = [
        col(f"{endpoint}_location_id").alias(endpoint) for endpoint in TRIP_ENDPOINTS
    ]
    endpoints_df = trips.unpivot(
        list(passthrough_columns), location_columns, "role", "location_id"
    )
    return endpoints_df.filter(isnotnull("location_id"))
