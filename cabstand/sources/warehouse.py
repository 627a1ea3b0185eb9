"""Warehouse tables under one root location, organised into `raw`, `clean` and `final` layers."""

from pyspark.sql import DataFrame, SparkSession

from cabstand import schemas
from cabstand.marts.totals import ZONE_TOTALS_SCHEMA
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.session import scratch_path
from cabstand.sources.folders import find_existing_paths, make_folder
from cabstand.sources.raw_table import RawTable
from cabstand.sources.tables import (
    PrepartitionedTripTable,
    Table,
    DatePartitionedTable,
    MonthPartitionedTable,
)
from cabstand.sources.versioned import VersionedTable

_SEEDED_MARKER = "_seeded"


class Warehouse:
    """The tables stored at `location` and the cleaning rules applied to their trips.

    The location defaults to a new folder in the session's shared scratch space.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.rules = rules
        self.location = (location or scratch_path(spark, "warehouse")).rstrip("/")
        self.areas = [f"{self.location}/{layer}" for layer in ("raw", "clean", "final")]
        raw_dir, clean_dir, final_dir = self.areas

        self.raw = RawTable(spark, f"{raw_dir}/trips")
        self.zones = Table(spark, f"{raw_dir}/zones", schemas.ZONES)
        self.malformed_zone_lines = Table(
            spark, f"{raw_dir}/malformed_zone_lines", schemas.CSV_LINES
        )

        self.clean = DatePartitionedTable(
            spark, f"{clean_dir}/trips", schemas.CLEAN_TRIPS
        )
        self.latest = PrepartitionedTripTable(
            spark, f"{clean_dir}/latest", schemas.RAW_TRIPS, schemas.PICKUP
        )
        self.quarantine = Table(spark, f"{clean_dir}/quarantine")
        self.versions = Table(spark, f"{clean_dir}/versions")
        # Pickup dates for which the derived tables may lag behind the raw table.
        self.stale_dates = VersionedTable(
            spark, f"{clean_dir}/stale_dates", {"pickup_date": "date"}
        )

        self.daily = MonthPartitionedTable(
            spark, f"{final_dir}/daily_summary", schemas.DAILY_SUMMARY, "pickup_date"
        )
        self.hourly = MonthPartitionedTable(
            spark,
            f"{final_dir}/hourly_patterns",
            schemas.HOURLY_PATTERNS,
            "pickup_month",
            sorted_by=("is_weekend", "pickup_hour"),
        )
        self.zone_totals = MonthPartitionedTable(
            spark, f"{final_dir}/zone_totals", ZONE_TOTALS_SCHEMA, "pickup_month"
        )
        self.zone_analysis = Table(
            spark, f"{final_dir}/zone_analysis", schemas.ZONE_ANALYSIS
        )
        # Maps each summary to the month-partitioned table that stores it or its underlying totals.
        self.by_month = {
            "daily_summary": self.daily,
            "hourly_patterns": self.hourly,
            "zone_analysis": self.zone_totals,
        }

    def create(self) -> None:
        """Create the three layer folders and an empty raw table if they do not exist."""
        for layer_dir in self.areas:
            make_folder(self.spark, layer_dir)
        self.raw.create_if_absent()

    def report(self, name: str) -> Table:
        """Return the output table for the report `name`."""
        return Table(self.spark, f"{self.location}/final/reports/{name}")

    def adopt(
        self, raw_trips: DataFrame, zones: DataFrame | None = None
    ) -> "Warehouse":
        """Import externally loaded raw trips and a zone lookup, preserving existing data."""
        self.raw.adopt(raw_trips)
        return self._with_zones(zones)

    def seed(self, raw_trips: DataFrame, zones: DataFrame | None = None) -> "Warehouse":
        """Import raw trips as `adopt` does, but only once, preserving later rollbacks and reloads.

        A marker records that the copy completed. If it was interrupted, the next call finishes it.
        """
        if not find_existing_paths(self.spark, self.raw.path, [_SEEDED_MARKER]):
            self.raw.adopt(raw_trips)
            make_folder(self.spark, f"{self.raw.path}/{_SEEDED_MARKER}")
        return self._with_zones(zones)

    def _with_zones(self, zones: DataFrame | None) -> "Warehouse":
        if zones is not None and not self.zones.exists():
            self.zones.replace(zones)
        return self
