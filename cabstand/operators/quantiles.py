"""Exact quantiles computed without collecting a group's values in a single task.

Spark's `percentile` keeps every distinct value of a group in one aggregation buffer. This module
starts from value counts instead. Counts per bucket of adjacent values identify the buckets that
contain the target ranks, and only those buckets are sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from cabstand.operators.joins import join_null_safe

# A bucket spans about 1/64 of its values' magnitude, so all doubles fit in under 100,000 buckets.
_BUCKETS_PER_LOG_UNIT = 64

# Maps a group's size to the 1-based target rank.
Rank = Callable[[Column], Column]


def nearest_rank(percentile: int) -> Rank:
    """Return a function that computes the nearest rank of `percentile` from a group's size."""
    return lambda group_size: ceil(group_size * percentile / 100)


# The middle value, or the lower of the two middle values for an even count.
lower_median = nearest_rank(50)


def values_at_ranks(
    counts: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return each group's size as `count` and its value at each rank, named as in `ranks`.

    `counts` must be `df.groupBy(*keys, value).count()` for a non-null numeric `value` column.
    """
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed_df = counts.withColumn("_band", bucket)
    window = Window.partitionBy(*keys)
    bucket_counts = (
        bucketed_df.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_band_count"))
        .withColumn("_band_end", F.sum("_band_count").over(window.orderBy("_band")))
        .withColumn("_size", F.sum("_band_count").over(window))
    )
    offset = col("_band_end") - col("_band_count")
    contains_rank = [
        rank(col("_size")).between(offset + 1, col("_band_end"))
        for rank in ranks.values()
    ]
    candidates = join_null_safe(
        bucketed_df, bucket_counts.filter(reduce(or_, contains_rank)), [*keys, "_band"]
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value)
    )
    return _select_rank_values(
        candidates.withColumn("_end", offset + running_count), keys, value, ranks
    )


def few_values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, Rank],
    *aggregates: Column,
) -> DataFrame:
    """Compute `values_at_ranks` in one shuffle, for low-cardinality values such as whole minutes.

    Any additional `aggregates` over the rows of `counts` are computed in the same aggregation.
    """
    window = Window.partitionBy(*keys)
    cumulative_df = counts.withColumns(
        {
            "_end": F.sum("count").over(window.orderBy(value)),
            "_size": F.sum("count").over(window),
        }
    )
    return _select_rank_values(cumulative_df, keys, value, ranks, *aggregates)


def _select_rank_values(
    cumulative_df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, Rank],
    *aggregates: Column,
) -> DataFrame:
    """Select the smallest value whose cumulative count `_end` reaches each rank."""
    rank_exprs = [
        F.min(when(col("_end") >= rank(col("_size")), col(value))).alias(name)
        for name, rank in ranks.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.max("_size").alias("count"), *rank_exprs, *aggregates
    )
