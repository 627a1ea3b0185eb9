"""Streaming upserts of raw trips that include duplicates, corrections and late-arriving rows.

All versions of a trip share a pickup time. Each job stores the latest version of every trip,
partitioned into pickup time buckets, and merges a batch into only the affected buckets. The cost of
a batch therefore does not grow with total history. Results depend only on which rows have arrived,
not on arrival order or batch boundaries.
"""

from abc import abstractmethod
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    to_date,
)

from cabstand.cleaning.trips import enrich_trips
from cabstand.cleaning.validity import valid_trips
from cabstand.cleaning.versions import deduplicate_by_period
from cabstand.cleaning.zones import join_zone
from cabstand.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    date_in,
    interval_seconds,
    time_bucket,
    time_bucket_start,
)
from cabstand.functions.sums import (
    EXACT_SUM_TYPE,
    exact_sum,
    merge_sums,
    exact_sum_to_double,
)
from cabstand.marts.summaries import daily_summary
from cabstand.marts.totals import (
    DAY_TOTALS_SCHEMA,
    TRIP_COLUMNS,
    merge_day_totals,
    aggregate_trip_totals,
)
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import (
    CLEAN_TRIPS,
    DAILY_SUMMARY,
    PICKUP,
    RAW_KEY,
    RAW_TRIPS,
    Schema,
)
from cabstand.sources.tables import FILE_OPTIONS, Table, MonthPartitionedTable
from cabstand.streaming.job import BucketTable, StreamJob

_BUCKET_UNIT = 30 * MINUTE


class UpsertJob(StreamJob):
    """Maintains `table` as the result of `compute` over the latest version of every trip.

    `bucket_seconds` must be a multiple of 30 minutes and cannot change after a location's first
    batch. Smaller buckets make batches cheaper, while larger ones produce fewer files.
    """

    # The raw input columns and the output schema of `compute`.
    columns: Collection[str] = tuple(RAW_TRIPS)
    schema: Schema

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: CleaningRules = DEFAULT_RULES,
        bucket_seconds: int = HOUR,
    ):
        if bucket_seconds <= 0 or bucket_seconds % _BUCKET_UNIT:
            raise ValueError("a bucket must last a whole number of half hours")
        super().__init__(spark, location)
        self.rules = rules
        self.bucket_seconds = bucket_seconds
        trip_schema = {name: RAW_TRIPS[name] for name in self.columns}
        self.trips = BucketTable(
            spark, f"{self.location}/trips", trip_schema, bucket_seconds
        )
        self.table = BucketTable(
            spark, f"{self.location}/table", self.schema, bucket_seconds
        )
        snapshot_schema = {**trip_schema, "batch_id": "bigint"}
        self._merged = Table(spark, f"{self.location}/merged", snapshot_schema)

    @abstractmethod
    def compute(self, trips: DataFrame) -> DataFrame:
        """Compute the output rows, including `bucket`, from the latest trips in a set of buckets."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = valid_trips(batch_df, self.rules).select(*self.columns)
        bucket = time_bucket(col(PICKUP), self.bucket_seconds)
        # The collected result is bounded by the number of buckets in the valid pickup period.
        affected_buckets = {
            bucket_id for (bucket_id,) in valid_df.select(bucket).distinct().collect()
        }
        if not affected_buckets:
            return
        # Snapshot the affected buckets before overwriting any, so a replay can redo the merge.
        if not self._merged.is_built() or self._saved(batch_id).isEmpty():
            existing_df = self.trips.read_buckets(affected_buckets)
            writer = existing_df.withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            ).write
            writer.options(**FILE_OPTIONS).parquet(self._merged.path, mode="overwrite")
        versions_df = valid_df.unionByName(self._saved(batch_id))
        latest_df = deduplicate_by_period(versions_df, self.columns, bucket)
        self.trips.replace_partitions(latest_df.withColumn("bucket", bucket))
        self.publish(self.trips.scan_buckets(affected_buckets))

    def publish(self, trips: DataFrame) -> None:
        """Update the output tables from the latest trips in the affected buckets."""
        self.table.replace_partitions(self.compute(trips))

    def result(self) -> DataFrame:
        return self.table.read()

    def _saved(self, batch_id: int) -> DataFrame:
        return self._merged.read().filter(col("batch_id") == batch_id).drop("batch_id")


class ZoneLookupUpsertJob(UpsertJob):
    """An upsert job that joins the zone lookup. Buckets keep the zone names from their last merge."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        zones: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
        bucket_seconds: int = HOUR,
    ):
        super().__init__(spark, location, rules, bucket_seconds)
        self.zones = zones

    def _described(self, trips: DataFrame, columns: Collection[str]) -> DataFrame:
        enriched_df = enrich_trips(trips, self.zones, columns)
        return enriched_df.withColumn(
            "bucket", time_bucket(col("pickup_datetime"), self.bucket_seconds)
        )


class CleanTripsJob(ZoneLookupUpsertJob):
    """Maintains the clean layer, keeping each trip's latest load regardless of arrival order."""

    schema = CLEAN_TRIPS

    def compute(self, trips: DataFrame) -> DataFrame:
        return self._described(trips, CLEAN_TRIPS)


class DailySummaryJob(ZoneLookupUpsertJob):
    """Maintains the daily summary, where a correction replaces the older version's contribution.

    Exact totals are stored per bucket, so refreshing a day reads those instead of rescanning trips.
    """

    schema = DAY_TOTALS_SCHEMA

    @property
    def daily(self) -> MonthPartitionedTable:
        """The daily summary table."""
        return MonthPartitionedTable(
            self.spark, f"{self.location}/daily", DAILY_SUMMARY, "pickup_date"
        )

    def compute(self, trips: DataFrame) -> DataFrame:
        enriched_df = self._described(trips, ("pickup_datetime", *TRIP_COLUMNS))
        return aggregate_trip_totals(enriched_df, ["day"], within=["bucket"]).hint(
            "rebalance", "bucket"
        )

    def publish(self, trips: DataFrame) -> None:
        super().publish(trips)
        dates = {day for (day,) in trips.select(to_date(PICKUP)).distinct().collect()}
        self.daily.refresh_dates(dates, self._days)

    def result(self) -> DataFrame:
        return self.daily.read()

    def _days(self, dates: Collection[date]) -> DataFrame:
        day_starts = ((day - date(1970, 1, 1)).days * DAY for day in dates)
        timestamps = (
            start + offset
            for start in day_starts
            for offset in range(0, DAY, _BUCKET_UNIT)
        )
        totals = self.table.read_buckets(
            {timestamp // self.bucket_seconds for timestamp in timestamps}
        )
        return daily_summary(
            merge_day_totals(totals.filter(date_in("pickup_date", dates)))
        )


class DemandWindowsJob(ZoneLookupUpsertJob):
    """Aggregates trips and fares per borough over sliding windows of pickup time.

    The table stores totals per slide interval, which are combined into windows at read time. Each
    trip is thus stored once, and buckets stay independent even when a window spans two of them.
    """

    columns = RAW_KEY
    schema = {
        "slide_start": "timestamp_ntz",
        "pickup_borough": "string",
        "trips": "bigint",
        "fares": EXACT_SUM_TYPE,
    }
    length = HOUR
    slide = 15 * MINUTE

    def compute(self, trips: DataFrame) -> DataFrame:
        slide_start = time_bucket_start(
            time_bucket(col(PICKUP), self.slide), self.slide
        )
        return (
            join_zone(trips, self.zones, "pickup")
            .groupBy("bucket", slide_start.alias("slide_start"), "pickup_borough")
            .agg(
                count("*").alias("trips"), exact_sum(col("fare_amount")).alias("fares")
            )
            .hint("rebalance", "bucket")
        )

    def result(self) -> DataFrame:
        offsets = range(0, self.length, self.slide)
        window_starts = (
            col("slide_start") - interval_seconds(offset) for offset in offsets
        )
        window_end = col("window_start") + interval_seconds(self.length)
        return (
            self.table.read()
            .withColumn("window_start", explode(array(*window_starts)))
            .groupBy("window_start", window_end.alias("window_end"), "pickup_borough")
            .agg(
                F.sum("trips").alias("trips"),
                exact_sum_to_double(merge_sums(col("fares"))).alias("fares"),
            )
        )


class ZoneSessionsJob(UpsertJob):
    """Sessionizes pickups per zone, starting a new session after a gap longer than `max_gap`.

    The table stores each zone's first and last pickup per tumbling window of length `max_gap`. A
    session cannot split within a window, so sessions are derived from these rows alone, at most a few
    dozen per zone per day. A late pickup that bridges two sessions merges them on the next read.
    """

    columns = RAW_KEY
    schema = {
        "location_id": "bigint",
        "first_pickup": "timestamp_ntz",
        "last_pickup": "timestamp_ntz",
        "trips": "bigint",
    }
    max_gap = 30 * MINUTE

    def compute(self, trips: DataFrame) -> DataFrame:
        window_id = time_bucket(col(PICKUP), self.max_gap)
        return (
            trips.filter(isnotnull("pulocationid"))
            .groupBy("bucket", col("pulocationid").alias("location_id"), window_id)
            .agg(
                F.min(PICKUP).alias("first_pickup"),
                F.max(PICKUP).alias("last_pickup"),
                count("*").alias("trips"),
            )
            .select("bucket", *self.schema)
            .hint("rebalance", "bucket")
        )

    def result(self) -> DataFrame:
        zone_window = Window.partitionBy("location_id").orderBy("first_pickup")
        gap = col("first_pickup") - lag("last_pickup").over(zone_window)
        return (
            self.table.read()
            .withColumn("starts_spell", gap > interval_seconds(self.max_gap))
            .withColumn("spell", count_if("starts_spell").over(zone_window))
            .groupBy("location_id", "spell")
            .agg(
                F.min("first_pickup").alias("spell_start"),
                F.max("last_pickup").alias("spell_end"),
                F.sum("trips").alias("trips"),
            )
            .drop("spell")
        )
