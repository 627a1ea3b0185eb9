"""Deterministic sampling of clean trips, stratified by month and borough."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, row_number, shiftright

from cabstand.cleaning.trips import clean_trips
from cabstand.cleaning.zones import join_zone
from cabstand.functions.clock import month_of
from cabstand.functions.keys import key_hash
from cabstand.operators.joins import join_null_safe
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import CLEAN_KEY, PICKUP, RAW_KEY
from cabstand.session import materialize

_STRATUM_KEY = ("pickup_month", "pickup_borough")
_BATCH_KEY = (*_STRATUM_KEY, "batch")

# The leading bits of a trip's key hash assign it to one of 1,024 hash buckets (`batch`).
_BATCH_BITS = 10


def stratified_sample(
    raw_df: DataFrame,
    zones: DataFrame,
    columns: Sequence[str] = ("trip_distance_km", "total_amount"),
    downsample_factor: int = 100,
    seed: int = 0,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a weighted sample of clean trips, stratified by pickup month and borough.

    Each stratum contributes exactly `ceil(size / downsample_factor)` trips: those with the lowest
    key hashes. Row counts per hash bucket identify the buckets that contain them. Only those
    buckets are fully cleaned, and each is ranked separately to avoid sorting a stratum in one task.
    """

    def hash_bucket(key_columns: Sequence[str]) -> Column:
        return shiftright(key_hash(*key_columns, seed=seed), 64 - _BATCH_BITS).alias(
            "batch"
        )

    stratum_window = Window.partitionBy(*_STRATUM_KEY)
    stratum_size = col("size")
    bucket_size = col("count")
    sample_size = ceil(stratum_size / downsample_factor)
    buckets_df = (
        clean_trips(raw_df, zones, (*CLEAN_KEY, *_STRATUM_KEY), rules)
        .groupBy(*_STRATUM_KEY, hash_bucket(CLEAN_KEY))
        .count()
        .withColumn("size", F.sum(bucket_size).over(stratum_window))
        .withColumn(
            "places_left",
            sample_size
            - (F.sum(bucket_size).over(stratum_window.orderBy("batch")) - bucket_size),
        )
        .filter("places_left > 0")
        .select(
            *_BATCH_KEY, "places_left", (stratum_size / sample_size).alias("weight")
        )
    )
    buckets_df = materialize(buckets_df, "drawn-batches")

    bucketed_df = raw_df.select(
        "*", month_of(col(PICKUP)).alias("pickup_month"), hash_bucket(RAW_KEY)
    )
    raw_candidates_df = join_null_safe(
        join_zone(bucketed_df, zones, "pickup"), buckets_df, _BATCH_KEY, "semi"
    )
    output_columns = (*CLEAN_KEY, *_STRATUM_KEY, *columns)
    candidates_df = clean_trips(raw_candidates_df, zones, output_columns, rules).select(
        "*", hash_bucket(CLEAN_KEY)
    )
    rank_window = Window.partitionBy(*_BATCH_KEY).orderBy(
        key_hash(*CLEAN_KEY, seed=seed), *CLEAN_KEY
    )
    return (
        join_null_safe(candidates_df, buckets_df, _BATCH_KEY)
        .withColumn("place", row_number().over(rank_window))
        .filter("place <= places_left")
        .select(*output_columns, "weight")
    )
