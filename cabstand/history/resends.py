"""Detect resent trips that exact deduplication misses because their timestamps differ by seconds.

Two trips match if they share a ride key (vendor, zones and fare) and both their pickup and dropoff
times are within the tolerance. A group is a connected component of the match graph.

The algorithm avoids pairwise comparison. A cheap count first filters out the many trips with no
nearby candidate. The rest are bucketed into a grid of pickup time by dropoff time, with a cell size
equal to the tolerance:

1. All trips in a cell match, so each cell is treated as one node regardless of its row count.
2. Consecutive cells that clearly match are merged into runs. Most groups are a single run. Cells
   that cannot contain a match are pruned at this stage.
3. A sweep line over each pair of adjacent cells finds the exact edges between different runs.
4. Connected components of the runs give the groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    last,
    lead,
    pmod,
    sequence,
    struct,
    when,
)

from cabstand.cleaning.validity import valid_trips
from cabstand.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    interval_seconds,
    time_bucket,
)
from cabstand.operators.components import connected_components
from cabstand.operators.dedup import find_duplicate_candidates
from cabstand.operators.joins import join_aggregate
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.schemas import CLEAN_KEY, RAW_KEY, ROUTE
from cabstand.session import materialize

_RIDE_KEY = ("vendor_id", *ROUTE, "fare_amount")
_TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
_CELL_KEY = ["x", "y", "ride"]

# Runs are detected within blocks of this many pickup cells to bound the size of each task's sort.
_CELLS_PER_BLOCK = 360

# Offsets to four of a cell's eight neighbours. The other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def near_duplicate_groups(
    raw_df: DataFrame, tolerance: int = 10, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each clean trip that has a near-duplicate, with its group's size and first trip."""
    valid_df = valid_trips(raw_df, rules).select(*RAW_KEY).toDF(*CLEAN_KEY)
    points_df = _find_duplicate_candidates(valid_df, tolerance).select(
        time_bucket(col("pickup_datetime"), tolerance).alias("x"),
        time_bucket(col("dropoff_datetime"), tolerance).alias("y"),
        struct(*_RIDE_KEY).alias("ride"),
        struct(*_TIMESTAMP_COLUMNS).alias("times"),
    )
    points_df = materialize(points_df, "resend-candidates")
    trips_df = materialize(
        points_df.join(_group_cells_into_runs(points_df, tolerance), _CELL_KEY),
        "resend-runs",
    )

    components_df = connected_components(
        _find_edges_between_runs(trips_df, tolerance)
    ).toDF("run", "component")
    grouped_df = trips_df.join(components_df, "run", "left").withColumn(
        "group", coalesce("component", "run")
    )
    group_stats_df = (
        grouped_df.groupBy("group")
        .agg(count("*").alias("group_size"), F.min("times").alias("first"))
        .filter("group_size > 1")
    )
    first_times = col("first")
    return (
        join_aggregate(grouped_df, group_stats_df, "group")
        .select("*", "ride.*", "times.*")
        .select(
            *CLEAN_KEY,
            first_times["pickup_datetime"].alias("first_pickup"),
            first_times["dropoff_datetime"].alias("first_dropoff"),
            "group_size",
            (col("times") == first_times).alias("is_first"),
        )
    )


def _find_duplicate_candidates(valid_df: DataFrame, tolerance: int) -> DataFrame:
    """Return the distinct trips that share a ride key and pickup time bucket with another row.

    Each row is assigned to its own bucket, and also to the next if it is within tolerance of it.
    """
    pickup = col("pickup_datetime")
    bucket_size = 5 * tolerance
    buckets = sequence(
        time_bucket(pickup, bucket_size),
        time_bucket(pickup + interval_seconds(tolerance), bucket_size),
    )
    bucketed_df = valid_df.withColumn("slot", explode(buckets))
    return (
        find_duplicate_candidates(bucketed_df, [*_RIDE_KEY, "slot"])
        .drop("slot")
        .distinct()
    )


def _group_cells_into_runs(points_df: DataFrame, tolerance: int) -> DataFrame:
    """Assign each cell that may contain a match to a `run`, keyed by one of the run's trips."""
    x, first_times = col("x"), col("first")
    block_window = Window.partitionBy(floor(x / _CELLS_PER_BLOCK), "ride").orderBy(
        "x", "y"
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    pickups_close, dropoffs_close = (
        F.abs(first_times[name] - col("previous")[name]) <= interval_seconds(tolerance)
        for name in _TIMESTAMP_COLUMNS
    )
    run_start = when(pickups_close & dropoffs_close, None).otherwise(first_times)
    may_link = (
        (first_times != col("last"))
        | (x - lag(x).over(block_window) <= 1)
        | (lead(x).over(block_window) - x <= 1)
        | pmod(x, _CELLS_PER_BLOCK).isin(0, _CELLS_PER_BLOCK - 1)
    )
    return (
        points_df.groupBy(*_CELL_KEY)
        .agg(F.min("times").alias("first"), F.max("times").alias("last"))
        .withColumns({"previous": lag("last").over(block_window), "may_link": may_link})
        .filter("may_link")
        .withColumn("times", last(run_start, ignorenulls=True).over(running_window))
        .select(*_CELL_KEY, struct("times", "ride").alias("run"))
    )


def _find_edges_between_runs(trips_df: DataFrame, tolerance: int) -> DataFrame:
    """Return the pairs of runs that have matching trips in adjacent cells.

    For each cell (near) and its neighbour (far), the sweep orders every near trip after exactly
    those far trips whose pickup is within tolerance, and tracks the closest far dropoff.
    """
    tolerance_micros = tolerance * MICROS_PER_SECOND
    pickup, dropoff = (epoch_micros(col("times")[name]) for name in _TIMESTAMP_COLUMNS)
    is_near = col("is_near")

    def to_near_cell(coord_col: str, offset_col: str) -> Column:
        return (col(coord_col) - when(is_near, 0).otherwise(col(offset_col))).alias(
            coord_col
        )

    stack_args = ", ".join(
        f"{dx}, {dy}, {near}" for dx, dy in _NEIGHBOUR_OFFSETS for near in (True, False)
    )
    cell_pair_key = [*_CELL_KEY, "dx", "dy"]
    sweep_window = Window.partitionBy(*cell_pair_key).orderBy("position", "is_near")
    return (
        trips_df.selectExpr(
            "*",
            f"stack({2 * len(_NEIGHBOUR_OFFSETS)}, {stack_args}) AS (dx, dy, is_near)",
        )
        .groupBy(
            to_near_cell("x", "dx"),
            to_near_cell("y", "dy"),
            *("ride", "dx", "dy", "is_near", "run"),
            (pickup + when(is_near, tolerance_micros).otherwise(0)).alias("position"),
        )
        # `depth` is the dropoff time signed by dy, so it increases from the near to the far cell.
        .agg(
            F.min(dropoff * col("dy")).alias("depth"),
            F.max(dropoff * col("dy")).alias("deepest"),
        )
        .withColumn(
            "far", F.min(when(~is_near, struct("depth", "run"))).over(sweep_window)
        )
        .filter(is_near & (col("far.depth") - col("deepest") <= tolerance_micros))
        .select("run", col("far.run").alias("far_run"))
    )
