"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from cabstand.session import scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text` column."""
    doc_id = col("doc_id").cast("long")
    return documents_df.select(doc_id.alias("doc_id"), text_or_empty().alias("text"))


def row_key(*extra_cols: Column | str) -> Column:
    """Build a join key from `doc_id` and a content hash, so it handles null and duplicate ids."""
    digest = xxhash64(text_or_empty(), *extra_cols)
    return struct(col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def to_keyed_rows(documents_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert each document to a `key` and a `row` struct, which avoids column name collisions."""
    return documents_df.select(
        row_key(*extra_cols).alias("key"), struct("*").alias("row")
    )


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per `key`. Duplicates are pruned map-side before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return df.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def replace_text(keyed_df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack `to_keyed_rows` output, updating `text` and any `n_chars` if `new_text` is not null."""
    row_schema = keyed_df.schema["row"].dataType
    row = col("row").withField("text", coalesce("new_text", "row.text"))
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return (
        keyed_df.withColumn("new_text", new_text)
        .select(row.alias("row"))
        .select("row.*")
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func`, evaluating `value` once. Spark otherwise re-evaluates it on each lambda call."""
    return transform(array(value), lambda x: func(x))[0]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 4 MB unless a limit is already set, and return `df`.

    Spark's default suits small rows. Batches of whole documents would use several hundred MB of
    off-heap executor memory.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return df


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so the result survives executor loss.

    Upstream shuffle files, which can be as large as the corpus, are cleaned up immediately.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in `amounts`, grouped by `within`.

    Rows are range-partitioned and each partition is summed independently, so no task has to process
    a whole group. Only one subtotal per partition and group is combined across partitions.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by)
    partition_key = struct(*within, spark_partition_id().alias("_range"))
    partitioned_df = materialize(
        partitioned_df.withColumn("_part", partition_key), "ranges"
    )

    def sum_preceding(amount: Column | str, window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(preceding_window), lit(0))

    group_window = Window.partitionBy(*(f"_part.{name}" for name in within)).orderBy(
        "_part._range"
    )
    offsets_df = (
        partitioned_df.groupBy("_part")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_part",
            *(sum_preceding(name, group_window).alias(f"_{name}") for name in amounts),
        )
    )
    partition_window = Window.partitionBy("_part").orderBy(*order_by)
    prefix_sums = (
        (col(f"_{name}") + sum_preceding(amount, partition_window)).alias(name)
        for name, amount in amounts.items()
    )
    return partitioned_df.join(offsets_df, "_part").select(*df.columns, *prefix_sums)
