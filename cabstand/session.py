"""Spark session utilities: shared scratch storage, small DataFrames and concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.unions import union_all
from cabstand.schemas import Schema, to_ddl

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 8

SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
TRIP_SPLIT_BYTES = 16 << 20

T = TypeVar("T")


def session_builder(app_name: str = "cabstand") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. Any other session works too."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        # Recording the Python call site of every expression doubles the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A build with data quality checks overflows the default codegen cache of 100 classes.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
    )


def cap_split_size(spark: SparkSession) -> None:
    """Cap the session's input split size at `TRIP_SPLIT_BYTES`.

    Each task sorts its input for deduplication or sorted writes, and trips are twelve times larger
    in memory than in Parquet. The setting is not restored, because Spark computes file splits
    lazily, when an action runs.
    """
    cap_size_conf(spark, SPLIT_SIZE_CONF, TRIP_SPLIT_BYTES)


def cap_size_conf(spark: SparkSession, setting: str, most_bytes: int) -> None:
    """Cap a byte-size session setting at `most_bytes`."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    if int(number) * 1024 ** "bkmgtp".index(unit or "b") > most_bytes:
        spark.conf.set(setting, most_bytes)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by `spark.checkpoint.dir`.

    A local session falls back to a temporary directory. A cluster must configure one, because
    files on a node's local disk are inaccessible to other nodes and are lost if that node fails.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that the whole cluster shares"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cabstand-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read the result back.

    Unlike caching, this survives executor loss and truncates the lineage. Spark also gets accurate
    size statistics, so later joins broadcast the result only if it really is small.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_together(dfs: Sequence[DataFrame], label: str) -> list[DataFrame]:
    """Materialize several DataFrames in one query, so that a shared shuffle runs only once.

    Columns of the same name must have the same type.
    """
    tagged_dfs = (df.selectExpr("*", f"{i} AS _part") for i, df in enumerate(dfs))
    materialized_df = materialize(union_all(tagged_dfs, fill_missing=True), label)
    return [
        materialized_df.filter(f"_part = {i}").select(df.columns)
        for i, df in enumerate(dfs)
    ]


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
