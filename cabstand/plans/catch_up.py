"""Sync an entire warehouse with the publisher in a single run.

Affected dates are recorded as stale before anything is loaded, and cleared once every derived
table is refreshed. This lets the next run complete one that was interrupted in between.
"""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabstand.cleaning.validity import collect_pickup_dates
from cabstand.functions.clock import wall_clock
from cabstand.functions.file_names import file_name
from cabstand.plans.incremental import clear_vacated, refresh_derived
from cabstand.plans.ingest import LoadOutcome, ingest_months
from cabstand.session import create_small_df
from cabstand.sources.landing import Landing
from cabstand.sources.publications import pending_files
from cabstand.sources.raw_table import RawTable
from cabstand.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def catch_up(
    warehouse: Warehouse, landing: Landing, uploads: DataFrame, run_at: datetime
) -> list[LoadOutcome]:
    """Load every month that is pending or reissued as of `run_at`, and refresh the affected dates.

    Each published month is reported as `loaded`, `replaced`, `skipped` if it was up to date, or
    `missing` if its file is due but not delivered. Nothing is written if no work is outstanding.
    """
    raw_table = warehouse.raw
    published_df = uploads.filter(col("published_at") <= wall_clock(run_at))
    statuses = dict(
        pending_files(published_df, raw_table.read())
        .select("file_month", "status")
        .collect()
    )
    reissued = {month for month, status in statuses.items() if status == "reissued"}

    stale_dates = _read_stale_dates(warehouse)
    if due_months := [
        month for month in landing.months if statuses.get(month, "loaded") != "loaded"
    ]:
        affected_df = raw_table.read_months(due_months).unionByName(
            landing.read_as_raw(due_months, run_at)
        )
        if (
            new_stale_dates := collect_pickup_dates(affected_df, warehouse.rules)
            - stale_dates
        ):
            stale_dates |= new_stale_dates
            _write_stale_dates(warehouse, stale_dates)

    outcomes = ingest_months(raw_table, landing, statuses.keys() - reissued, run_at)
    outcomes += [
        _replace_month(raw_table, landing, month, run_at) for month in sorted(reissued)
    ]

    if stale_dates:
        clear_vacated(warehouse, raw_table.read_dates, stale_dates)
        refresh_derived(warehouse, raw_table.read_dates, stale_dates)
        _write_stale_dates(warehouse, ())
    return sorted(outcomes)


def _replace_month(
    raw_table: RawTable, landing: Landing, month: date, loaded_at: datetime
) -> LoadOutcome:
    status, rows_added = "missing", 0
    if month in landing.paths:
        raw_table.replace_month(month, landing.read_as_raw([month], loaded_at))
        status = "replaced"
        rows_added = raw_table.read_months([month]).count()
    log.info("%s: %s, %d rows added", file_name(month), status, rows_added)
    return LoadOutcome(month, file_name(month), status, rows_added)


def _read_stale_dates(warehouse: Warehouse) -> set[date]:
    table = warehouse.stale_dates
    return {day for (day,) in table.read().collect()} if table.version() else set()


def _write_stale_dates(warehouse: Warehouse, dates: Collection[date]) -> None:
    table = warehouse.stale_dates
    table.replace(
        create_small_df(
            warehouse.spark, [(day,) for day in dates], table.schema
        ).coalesce(1)
    )
