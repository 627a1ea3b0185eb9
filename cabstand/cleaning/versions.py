"""Deduplication of raw trips to the latest record per trip key.

Records are ranked by load time, then by file name and the remaining columns, all descending, so
the result is deterministic regardless of read order.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from cabstand.cleaning.validity import valid_trips
from cabstand.functions.clock import month_of
from cabstand.functions.file_names import file_month
from cabstand.operators.dedup import flag_repeats, keep_greatest
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import LINEAGE, PICKUP, RAW_KEY, RAW_TRIPS, TRIP_DETAILS

DEDUP_ORDER_COLUMNS = (*LINEAGE, *TRIP_DETAILS)

# Put the most selective column first: Spark compares the sort prefix without reading the row.
GROUPING_KEY = (PICKUP, *(name for name in RAW_KEY if name != PICKUP))

# Below this many rows per file, a shuffle is cheaper than the small files it avoids.
MIN_FILE_ROWS = 5_000


def get_dedup_order_columns(wanted: Collection[str]) -> Sequence[str]:
    """Return the prefix of `DEDUP_ORDER_COLUMNS` that determines the latest values of `wanted`.

    Rows that tie on this prefix match in every requested column, so later columns do not need to
    be read or shuffled. Spark cannot prune them itself because they appear in the ordering.
    """
    positions = [
        position
        for position, name in enumerate(DEDUP_ORDER_COLUMNS, start=1)
        if name in wanted
    ]
    return DEDUP_ORDER_COLUMNS[: max(positions, default=0)]


def latest_trips(
    raw_df: DataFrame,
    columns: Collection[str] = tuple(RAW_TRIPS),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return `columns` from the latest valid record of each trip, dropping invalid rows first."""
    return deduplicate_trips(valid_trips(raw_df, rules), columns)


def deduplicate_trips(valid: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return `columns` from the latest record of each trip. The input must already be validated."""
    order_columns = get_dedup_order_columns(columns)
    valid = valid.select(*GROUPING_KEY, *order_columns)
    latest_df = (
        keep_greatest(valid, GROUPING_KEY, order_columns)
        if order_columns
        else valid.distinct()
    )
    return latest_df.select(*columns)


def deduplicate_low_shuffle(valid: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the same rows as `deduplicate_trips` without shuffling single-version trips.

    The trade-off is three scans of `valid` instead of one.
    """
    unshuffled_df, shuffled_df = _split_and_deduplicate(
        valid, columns, may_stay=lit(True)
    )
    return unshuffled_df.unionByName(shuffled_df)


def deduplicate_by_period(
    valid: DataFrame,
    columns: Collection[str],
    period: Column,
    force_shuffle: Column | None = None,
) -> DataFrame:
    """Deduplicate trips and distribute them for a write partitioned by a numeric pickup `period`.

    If a period averages at least `MIN_FILE_ROWS` rows per input partition, its single-version
    trips skip the shuffle unless they match `force_shuffle`. All other trips are rebalanced by
    period, which coalesces small periods into one task and splits a large one across several.
    """

    def rebalance_by_period(trips_df: DataFrame) -> DataFrame:
        return (
            trips_df.withColumn("_period", period)
            .hint("rebalance", "_period")
            .drop("_period")
        )

    is_eligible = lit(True) if force_shuffle is None else ~force_shuffle
    eligible_df = valid.filter(is_eligible).withColumn("_task", spark_partition_id())
    rows_per_task_df = eligible_df.groupBy(period).agg(
        count("*") / count_distinct("_task")
    )
    dense_periods = [
        str(period_id)
        for period_id, avg_rows in rows_per_task_df.collect()
        if avg_rows >= MIN_FILE_ROWS
    ]
    if not dense_periods:
        return rebalance_by_period(deduplicate_trips(valid, columns))
    can_skip_shuffle = expr(f"_period IN ({', '.join(dense_periods)})") & is_eligible
    unshuffled_df, shuffled_df = _split_and_deduplicate(
        valid.withColumn("_period", period), columns, can_skip_shuffle
    )
    return unshuffled_df.unionByName(rebalance_by_period(shuffled_df))


def deduplicate_for_partitioned_write(
    raw_df: DataFrame, day: Column, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest valid trips for a write partitioned by `day` (pickup date or month).

    Source files are already clustered by month, so bulk loads shuffle only duplicate and
    late-arriving trips.
    """
    is_late = ~file_month(col("_source_file")).eqNullSafe(month_of(col(PICKUP)))
    return deduplicate_by_period(
        valid_trips(raw_df, rules), tuple(RAW_TRIPS), unix_date(day), is_late
    )


def latest_version_agg(condition: Column, wanted: Collection[str]) -> Column:
    """Aggregate a trip's rows matching `condition` into a struct of the latest `wanted` values."""
    return F.max(when(condition, struct(*get_dedup_order_columns(wanted))))


def _split_and_deduplicate(
    valid: DataFrame, columns: Collection[str], may_stay: Column
) -> tuple[DataFrame, DataFrame]:
    """Return single-version trips matching `may_stay` unshuffled, and the rest deduplicated."""
    flagged_df = flag_repeats(valid, GROUPING_KEY, "_repeats")
    skip_shuffle = (~col("_repeats") & may_stay).eqNullSafe(True)
    return flagged_df.filter(skip_shuffle).select(*columns), deduplicate_trips(
        flagged_df.filter(~skip_shuffle), columns
    )
