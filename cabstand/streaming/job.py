"""Shared infrastructure for streaming jobs: checkpointing, triggers and table types."""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from cabstand.schemas import RAW_TRIPS, Schema, to_ddl
from cabstand.session import cap_split_size, create_small_df
from cabstand.sources.folders import find_existing_paths, make_folder
from cabstand.sources.tables import PartitionedTable

# By default, a file source ignores files over a week older than the newest one it has seen. That
# would silently drop a backfill copied in with its original modification times.
UNLIMITED_FILE_AGE = "36500d"


def read_raw_stream(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders using the raw trip schema."""
    reader = spark.readStream.schema(to_ddl(RAW_TRIPS))
    reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables at `location` on shared storage."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, even after a partially completed attempt."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all rows processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint.

        With a `trigger_interval` such as `"5 minutes"`, the query runs until stopped. Without one, it
        processes all available data and then terminates.
        """
        cap_split_size(stream_df.sparkSession)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.location}/progress"
        )
        return writer.foreachBatch(self.process).trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(stream_df).awaitTermination()


class BatchTable(PartitionedTable):
    """A table partitioned by `batch_id`, so a replayed batch overwrites its own rows."""

    partition_column = "batch_id"
    layout_columns = {"batch_id": "bigint"}

    def write_batch(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch to its partition and return the rows read back from storage."""
        self.replace_partitions(df.withColumn("batch_id", lit(batch_id)))
        return self.scan().filter(col("batch_id") == batch_id).select(*self.schema)


class BucketTable(PartitionedTable):
    """A table partitioned by `bucket`, the index of a pickup time interval of length `seconds`."""

    partition_column = "bucket"
    layout_columns = {"bucket": "bigint"}

    def __init__(self, spark: SparkSession, path: str, schema: Schema, seconds: int):
        super().__init__(spark, path, schema)
        self._length_marker = f"_buckets_of_{seconds}_seconds"
        if (
            not find_existing_paths(spark, path, [self._length_marker])
            and self.exists()
        ):
            raise ValueError(f"{path} was not written in buckets of {seconds} seconds")

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets without listing or scanning any others."""
        return self.scan_buckets(buckets).select(*self.schema)

    def scan_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets like `read_buckets`, but include the `bucket` column."""
        storage_schema = {**self.schema, **self.layout_columns}
        paths = find_existing_paths(
            self.spark,
            self.path,
            (f"bucket={bucket_id}" for bucket_id in sorted(buckets)),
        )
        if not paths:
            return create_small_df(self.spark, [], storage_schema)
        return (
            self.spark.read.schema(to_ddl(storage_schema))
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def replace_partitions(self, df: DataFrame) -> None:
        make_folder(self.spark, f"{self.path}/{self._length_marker}")
        super().replace_partitions(df)
