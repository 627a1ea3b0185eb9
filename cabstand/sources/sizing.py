"""Partition sizing that bounds the data each task sorts or aggregates, regardless of table size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from cabstand.session import (
    TRIP_SPLIT_BYTES,
    cap_split_size,
    cap_size_conf,
    scratch_path,
)
from cabstand.sources.folders import get_size_bytes

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Sorting this many raw trips takes about half a gigabyte.
MAX_TASK_ROWS = 2_000_000

# Roughly the rows in one input split. After a shuffle, a task both sorts and aggregates its trips.
PARTITION_ROWS = 500_000


def tune_shuffle_partitions(spark: SparkSession, path: str) -> None:
    """Configure at least one shuffle partition per input split of the trips stored at `path`.

    With a fixed partition count, the data each task sorts after a shuffle would grow with the
    table. AQE still coalesces small partitions, but only up to the split size. Neither setting is
    restored, because Spark plans shuffles lazily, when an action runs.
    """
    num_splits = math.ceil(get_size_bytes(spark, path) / TRIP_SPLIT_BYTES)
    _ensure_min_shuffle_partitions(spark, num_splits)
    if num_splits > 1:
        cap_size_conf(spark, ADVISORY_PARTITION_SIZE_CONF, TRIP_SPLIT_BYTES)


def tune_task_sizes(rows: DataFrame, path: str) -> DataFrame:
    """Ensure a shuffle partition per `PARTITION_ROWS` rows, then apply `split_oversized_tasks`.

    Sizing uses the row count, because on-disk size is a poor proxy for the memory use of highly
    compressed data. If the table at `path` fits in one split, `rows` is returned unchanged so that
    small jobs skip the count.
    """
    spark = rows.sparkSession
    if get_size_bytes(spark, path) <= TRIP_SPLIT_BYTES:
        return rows
    _ensure_min_shuffle_partitions(spark, math.ceil(rows.count() / PARTITION_ROWS))
    return split_oversized_tasks(rows)


def split_oversized_tasks(rows: DataFrame) -> DataFrame:
    """Return `rows`, rewritten to small scratch files if any task would exceed `MAX_TASK_ROWS`.

    A Parquet row group is not splittable, and external files can have row groups of any size.
    The rewrite streams the rows, so it needs no sort, and it uses less disk than a shuffle.
    """
    spark = rows.sparkSession
    cap_split_size(spark)
    rows_per_task_df = (
        rows.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    if rows_per_task_df.filter(col("count") > MAX_TASK_ROWS).isEmpty():
        return rows
    path = scratch_path(spark, "divided")
    # Spark packs up to four small files into one split.
    rows.write.option("maxRecordsPerFile", MAX_TASK_ROWS // 8).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(rows.schema).parquet(path)


def _ensure_min_shuffle_partitions(spark: SparkSession, at_least: int) -> None:
    if at_least > int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)):
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, at_least)
