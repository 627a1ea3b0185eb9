"""Ingest monthly files and the zone lookup into the raw layer."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, zeroifnull

from cabstand.functions.file_names import file_name, extract_file_months
from cabstand.functions.sums import decimal_sum
from cabstand.schemas import PICKUP
from cabstand.session import create_small_df
from cabstand.sources.landing import Landing
from cabstand.sources.publications import choose_month
from cabstand.sources.raw_table import RawTable
from cabstand.sources.warehouse import Warehouse
from cabstand.sources.zone_csv import find_malformed_lines, parse_zones

log = logging.getLogger(__name__)

# Files in one commit load in parallel; an interruption loses at most one commit's work.
FILES_PER_COMMIT = 12


class LoadOutcome(NamedTuple):
    """Load result for one month: `loaded`, `skipped` (already loaded), or `missing`."""

    file_month: date
    file_name: str
    status: str
    rows_added: int


def ingest_months(
    raw_table: RawTable,
    landing: Landing,
    months: Iterable[date],
    loaded_at: datetime,
    files_per_commit: int = FILES_PER_COMMIT,
) -> list[LoadOutcome]:
    """Load each of `months` that has been delivered and is not loaded yet.

    Each month is committed atomically, so a restart loads only the unfinished months.
    """
    months = sorted(set(months))
    statuses = dict.fromkeys(raw_table.loaded_months(months), "skipped")
    pending = [
        month for month in months if month not in statuses and month in landing.paths
    ]

    for start in range(0, len(pending), files_per_commit):
        batch_df = landing.read_as_raw(
            pending[start : start + files_per_commit], loaded_at
        )
        raw_table.create_if_absent()
        raw_table.replace_partitions(batch_df)

    statuses |= dict.fromkeys(pending, "loaded")
    row_counts = _count_rows_per_file(raw_table, pending)
    outcomes = [
        LoadOutcome(
            month, name, statuses.get(month, "missing"), row_counts.get(name, 0)
        )
        for month, name in zip(months, map(file_name, months))
    ]
    for outcome in outcomes:
        log.info(
            "%s: %s, %d rows added",
            outcome.file_name,
            outcome.status,
            outcome.rows_added,
        )
    return outcomes


def ingest(
    raw_table: RawTable,
    landing: Landing,
    run_at: datetime,
    *,
    year: int | None = None,
    month: int | None = None,
    last_available_in: DataFrame | None = None,
) -> LoadOutcome:
    """Load the specified month, or the latest available month according to an upload log.

    Raises FileNotFoundError without writing anything if the month is neither loaded nor delivered.
    """
    if last_available_in is not None:
        if year is not None or month is not None:
            raise ValueError("ask for the last available month or name one, not both")
        target_month = choose_month(last_available_in, run_at)
    elif year is None or month is None:
        raise ValueError(
            "name both a year and a month, or ask for the last available month"
        )
    else:
        target_month = date(year, month, 1)

    (outcome,) = ingest_months(raw_table, landing, [target_month], run_at)
    if outcome.status == "missing":
        raise FileNotFoundError(f"{outcome.file_name} has not been delivered")
    return outcome


def load_zones(warehouse: Warehouse, csv_lines: DataFrame) -> DataFrame:
    """Overwrite the zone lookup from a CSV and quarantine its malformed lines."""
    warehouse.malformed_zone_lines.replace(find_malformed_lines(csv_lines))
    return warehouse.zones.replace(parse_zones(csv_lines)).read()


def outcomes_to_df(spark: SparkSession, outcomes: Sequence[LoadOutcome]) -> DataFrame:
    """Convert load outcomes to a DataFrame."""
    column_types = ("date", "string", "string", "bigint")
    return create_small_df(
        spark, outcomes, dict(zip(LoadOutcome._fields, column_types))
    )


def control_totals(raw_df: DataFrame) -> DataFrame:
    """Compute control totals per source file, used to verify its rows and columns were loaded."""
    return raw_df.groupBy("_source_file").agg(
        count("*").alias("row_count"),
        zeroifnull(decimal_sum(col("passenger_count"))).alias("passengers"),
        count("airport_fee").alias("airport_fee_rows"),
        count("cbd_congestion_fee").alias("cbd_fee_rows"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


def backfill_report(raw_df: DataFrame, outcomes: Sequence[LoadOutcome]) -> DataFrame:
    """Join each month's load outcome to the raw table's current control totals for its file."""
    row_count = F.sum("row_count")
    monthly_totals = (
        control_totals(raw_df)
        .withColumn("month", explode(extract_file_months(col("_source_file"))))
        .groupBy(col("month").cast("date").alias("file_month"))
        .agg(
            row_count.alias("rows_stored"),
            F.sum("passengers").alias("passengers"),
            (row_count - F.sum("airport_fee_rows")).alias("null_airport_fee"),
            (row_count - F.sum("cbd_fee_rows")).alias("null_cbd_fee"),
        )
    )
    report = outcomes_to_df(raw_df.sparkSession, outcomes).join(
        monthly_totals, "file_month", "left"
    )
    return report.withColumns(
        {name: zeroifnull(name) for name in monthly_totals.columns[1:]}
    )


def _count_rows_per_file(raw_table: RawTable, months: Sequence[date]) -> dict[str, int]:
    if not months:
        return {}
    return dict(raw_table.read_months(months).groupBy("_source_file").count().collect())
