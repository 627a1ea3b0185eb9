"""Refresh derived tables incrementally, without recomputing the full history.

The pickup time is part of the trip key, so all versions of a trip share a pickup date. Recomputing
the dates on which raw rows changed therefore gives the same result as a full rebuild. The refresh
depends only on the raw table, so it is safe to rerun after an interruption.
"""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabstand.cleaning.trips import clean_trips_by_date
from cabstand.cleaning.validity import collect_pickup_dates
from cabstand.cleaning.versions import deduplicate_for_partitioned_write
from cabstand.functions.clock import month_of, date_in
from cabstand.marts import summaries
from cabstand.marts.totals import zone_totals
from cabstand.months import dates_in_months, distinct_months
from cabstand.rules import CleaningRules
from cabstand.schemas import PICKUP
from cabstand.session import run_concurrently
from cabstand.sources.tables import RowsForDates
from cabstand.sources.warehouse import Warehouse


def store_clean_trips(warehouse: Warehouse) -> None:
    """Write the full clean layer, partitioned by pickup date. Later loads keep it up to date."""
    raw_df = warehouse.raw.read()
    zones = warehouse.zones.read()
    warehouse.clean.replace(clean_trips_by_date(raw_df, zones, warehouse.rules))


def store_latest_trips(warehouse: Warehouse) -> None:
    """Write the deduplicated raw rows, one per trip. Later loads keep the table up to date."""
    warehouse.latest.replace(_latest_by_month(warehouse.raw.read(), warehouse.rules))


def apply_load(
    warehouse: Warehouse, batch_df: DataFrame, loaded_at: datetime
) -> set[date]:
    """Append a load to the raw table, then refresh and return the affected dates.

    Dates come from the rows rather than file names, since files can contain late-arriving trips.
    """
    warehouse.raw.append_load(batch_df, loaded_at)
    dates = collect_pickup_dates(batch_df, warehouse.rules)
    refresh_derived(warehouse, warehouse.raw.read_dates, dates)
    return dates


def refresh_for_months(warehouse: Warehouse, months: Collection[date]) -> None:
    """Refresh all derived tables for the pickup dates found in the files loaded for `months`."""
    if has_derived_tables(warehouse):
        dates = collect_pickup_dates(warehouse.raw.read_months(months), warehouse.rules)
        refresh_derived(warehouse, warehouse.raw.read_dates, dates)


def has_stored_trips(warehouse: Warehouse) -> bool:
    """Return whether the clean layer or the latest trips are materialized as a table."""
    return warehouse.latest.exists() or warehouse.clean.exists()


def has_derived_tables(warehouse: Warehouse) -> bool:
    """Return whether any stored table must be refreshed when the raw table changes."""
    return has_stored_trips(warehouse) or bool(list_stored_marts(warehouse))


def list_stored_marts(warehouse: Warehouse) -> list[str]:
    """Return the names of the marts that have been built."""
    return [mart for mart, table in warehouse.by_month.items() if table.exists()]


def refresh_derived(
    warehouse: Warehouse, read_raw: RowsForDates, dates: Collection[date]
) -> None:
    """Refresh `dates` in every existing derived table, using the rows returned by `read_raw`."""
    refresh_trips(warehouse, read_raw, dates)
    if list_stored_marts(warehouse):
        refresh_marts(warehouse, read_raw, warehouse.zones.read(), dates)


def refresh_trips(
    warehouse: Warehouse, read_raw: RowsForDates, dates: Collection[date]
) -> None:
    """Refresh `dates` in the latest-trips and clean-trips tables, if they exist."""
    if not dates:
        return
    rules = warehouse.rules
    if warehouse.latest.exists():
        warehouse.latest.refresh_dates(
            dates, lambda days: _latest_by_month(read_raw(days), rules)
        )
    if warehouse.clean.exists():
        clean = partial(clean_trips_by_date, zones=warehouse.zones.read(), rules=rules)
        warehouse.clean.refresh_dates(dates, lambda days: clean(read_raw(days)))


def refresh_marts(
    warehouse: Warehouse,
    read_raw: RowsForDates,
    zones: DataFrame,
    dates: Collection[date],
) -> None:
    """Merge `dates` into the daily table and overwrite their months in the hourly table.

    Only trips in those months are read. The zone table covers the full history, so it is rebuilt
    from the stored monthly totals.
    """
    marts = list_stored_marts(warehouse)
    if not dates or not marts:
        return
    raw_df = read_raw(dates_in_months(distinct_months(dates)))
    totals = summaries.compute_mart_totals(raw_df, zones, marts, warehouse.rules)

    def refresh_mart(mart: str) -> None:
        if mart == "daily_summary":
            daily_df = summaries.daily_summary(totals)
            warehouse.daily.refresh_dates(
                dates, lambda days: daily_df.filter(date_in("pickup_date", days))
            )
        elif mart == "hourly_patterns":
            warehouse.hourly.replace_partitions(summaries.hourly_patterns(totals))
        else:
            warehouse.zone_totals.replace_partitions(zone_totals(totals))
            rebuild_zone_table(warehouse, zones)

    run_concurrently(warehouse.spark, [partial(refresh_mart, mart) for mart in marts])


def rebuild_zone_table(warehouse: Warehouse, zones: DataFrame) -> None:
    """Rebuild the zone table from the stored monthly totals, without scanning trip data."""
    warehouse.zone_analysis.replace(
        summaries.zone_analysis(warehouse.zone_totals.read(), zones)
    )


def clear_vacated(
    warehouse: Warehouse, read_raw: RowsForDates, dates: Collection[date]
) -> None:
    """Truncate the date and month partitions for `dates` where `read_raw` finds no valid trips."""
    months = distinct_months(dates)
    remaining_dates = collect_pickup_dates(
        read_raw(dates_in_months(months)), warehouse.rules
    )
    warehouse.clean.empty_partitions(set(dates) - remaining_dates)
    for table in (
        warehouse.latest,
        warehouse.daily,
        warehouse.hourly,
        warehouse.zone_totals,
    ):
        table.empty_partitions(months - distinct_months(remaining_dates))


def _latest_by_month(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    return deduplicate_for_partitioned_write(raw_df, month_of(col(PICKUP)), rules)
