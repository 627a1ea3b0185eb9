"""Data corrections: reload a reissued month, roll back a bad load, or update the zone lookup.

Derived tables are corrected before the raw table. The old raw rows remain until the last step, so
an interrupted job can be rerun and still identify the affected dates.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabstand.cleaning.validity import collect_pickup_dates, filter_by_pickup_dates
from cabstand.functions.clock import wall_clock
from cabstand.functions.file_names import matches_file_month
from cabstand.history.changes import rollback_changes, zone_changes
from cabstand.plans.incremental import (
    clear_vacated,
    has_derived_tables,
    refresh_derived,
)
from cabstand.plans.ingest import load_zones
from cabstand.session import materialize
from cabstand.sources.landing import Landing
from cabstand.sources.warehouse import Warehouse
from cabstand.sources.zone_csv import parse_zones


def reload_month(
    warehouse: Warehouse, landing: Landing, month: date, loaded_at: datetime
) -> None:
    """Replace all rows loaded from a month's file with the file's current contents."""
    reissued_df = landing.read_as_raw([month], loaded_at)
    if has_derived_tables(warehouse):
        affected_df = warehouse.raw.read_months([month]).unionByName(reissued_df)
        is_replaced = matches_file_month(col("_source_file"), month)
        _refresh_derived_with_changes(
            warehouse,
            collect_pickup_dates(affected_df, warehouse.rules),
            is_replaced,
            reissued_df,
        )
    warehouse.raw.replace_month(month, reissued_df)


def get_latest_load_time(raw_df: DataFrame) -> datetime | None:
    """Return the latest load timestamp, or None if nothing is loaded."""
    return raw_df.agg(F.max("_loaded_at")).first()[0]


def rollback_load(warehouse: Warehouse, loaded_at: datetime) -> DataFrame:
    """Roll back one load and return the trips that were deleted or restored to an older version."""
    warehouse.raw.recover()
    in_load = col("_loaded_at") == wall_clock(loaded_at)
    dates = collect_pickup_dates(warehouse.raw.read().filter(in_load), warehouse.rules)
    changes = rollback_changes(
        warehouse.raw.read_dates(dates), in_load, warehouse.rules
    )
    changes = materialize(changes, "rolled-back-trips")
    if has_derived_tables(warehouse):
        _refresh_derived_with_changes(warehouse, dates, in_load)
    warehouse.raw.delete_load(loaded_at)
    return changes


def update_zones(
    warehouse: Warehouse, csv_lines: DataFrame, trips: DataFrame
) -> DataFrame:
    """Overwrite the zone lookup with a new version; return each change and the trips it affects.

    Stored marts keep the old zone names and boroughs until they are rebuilt.
    """
    changes = zone_changes(warehouse.zones.read(), parse_zones(csv_lines), trips)
    changes = materialize(changes, "zone-changes")
    load_zones(warehouse, csv_lines)
    return changes


def _refresh_derived_with_changes(
    warehouse: Warehouse,
    dates: Collection[date],
    is_removed: Column,
    added_df: DataFrame | None = None,
) -> None:
    """Refresh `dates` as if the raw rows matching `is_removed` had been replaced by `added_df`."""

    def read_corrected_raw(days: Collection[date]) -> DataFrame:
        retained_df = warehouse.raw.read_dates(days).filter(~is_removed)
        return (
            retained_df
            if added_df is None
            else retained_df.unionByName(filter_by_pickup_dates(added_df, days))
        )

    clear_vacated(warehouse, read_corrected_raw, dates)
    refresh_derived(warehouse, read_corrected_raw, dates)
