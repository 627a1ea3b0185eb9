"""Percentiles, distinct counts and heavy hitters, computed without shuffling the raw table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from cabstand.cleaning.audit import unpivot_outlier_metrics
from cabstand.functions.keys import key_hash, all_not_null
from cabstand.schemas import PICKUP, RAW_KEY, RAW_ROUTE

# A KLL sketch of this size takes about 200 kB and has a rank error below 0.04 percent.
_KLL_SIZE = 8_192

# 2**14 HyperLogLog registers take at most 16 kB, for a standard error of 0.8 percent.
_LOG_REGISTERS = 14

# Each scan task builds a sketch. Sketches are merged by salt first, so that no single task
# receives all the sketches of a very large file.
_NUM_SALTS = 256

_NUM_COUNTERS = 2**16


def approx_percentiles(
    raw_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate distance and duration percentiles per file and overall (null `_source_file`)."""
    fractions = lit([pct / 100 for pct in percentiles])
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch"), fractions
    )
    return (
        unpivot_outlier_metrics(_with_salt(raw_df), "_source_file", "lane")
        .groupBy("_source_file", "metric", "lane")
        .agg(
            count("*").alias("count"),
            kll_sketch_agg_double("value", _KLL_SIZE).alias("sketch"),
        )
        .groupingSets(
            [["_source_file", "metric"], ["metric"]], "_source_file", "metric"
        )
        .agg(
            F.sum("count").alias("value_count"),
            *(
                estimates[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def build_file_sketches(raw_df: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HLL sketches of trips and routes per source file."""
    keys = {"trips": key_hash(*RAW_KEY), "routes": key_hash(*RAW_ROUTE)}
    return (
        _with_salt(raw_df)
        .select(
            "_source_file", "lane", *(key.alias(name) for name, key in keys.items())
        )
        .groupBy("_source_file", "lane")
        .agg(
            count("*").alias("count"),
            *(hll_sketch_agg(name, _LOG_REGISTERS).alias(name) for name in keys),
        )
        .groupBy("_source_file")
        .agg(
            F.sum("count").alias("row_count"),
            *(hll_union_agg(name).alias(name) for name in keys),
        )
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per source file from `build_file_sketches` output.

    An additional row with a null `_source_file` covers all files.
    """
    agg_exprs = [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("trips")).alias("distinct_trips"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
    ]
    per_file_df = sketches_df.groupBy("_source_file").agg(*agg_exprs)
    return per_file_df.unionByName(
        sketches_df.agg(*agg_exprs), allowMissingColumns=True
    )


def find_heavy_hitter_routes(
    valid_df: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Find the (route, pickup hour) pairs that account for at least `min_share` of the rows.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter can only be in a
    bucket that reaches the threshold, and there are at most `1 / min_share` of those. The second
    pass counts only the pairs in those buckets. There are no false negatives, and counts are exact.
    """
    route_hours_df = valid_df.filter(all_not_null(*RAW_ROUTE)).select(
        *RAW_ROUTE, hour(PICKUP).alias("pickup_hour")
    )
    hashed_df = route_hours_df.withColumn(
        "counter", pmod(xxhash64(*route_hours_df.columns), _NUM_COUNTERS)
    )

    bucket_ids, counts = (
        column.to_numpy() for column in hashed_df.groupBy("counter").count().toArrow()
    )
    total_rows = int(counts.sum())
    # Lower the threshold slightly so floating-point error cannot exclude a count on the boundary.
    threshold = min_share * total_rows * (1 - 1e-12)
    candidate_buckets_sql = (
        ", ".join(map(str, bucket_ids[counts >= threshold])) or "NULL"
    )

    return (
        hashed_df.filter(f"counter IN ({candidate_buckets_sql})")
        .groupBy(*route_hours_df.columns)
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") >= threshold)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )


def _with_salt(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("lane", spark_partition_id() % _NUM_SALTS)
