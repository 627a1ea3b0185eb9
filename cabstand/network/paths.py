"""All-pairs shortest travel times between zones, over observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cabstand.operators.quantiles import few_values_at_ranks, lower_median
from cabstand.schemas import ROUTE
from cabstand.session import materialize

# A path's weight is its minutes times this constant, plus its number of legs. Minimising the weight
# therefore minimises travel time and breaks ties by fewest legs.
_COST_PER_MINUTE = 2**28
_LEGS_PER_CHECK = 4
_PAIR_KEY = ["origin", "destination"]


def zone_fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the travel time and leg count of the fastest path for each connected pair of zones.

    A leg is a route with at least `min_trips` trips, weighted by their exact median duration.
    """
    legs = materialize(_build_legs(trips, min_trips), "legs")
    paths = legs.withColumn("improved", lit(True))
    # Only paths that just improved are extended. Zero-cost self-loops carry every path forward.
    self_loops = legs.select("destination").distinct()
    self_loops = self_loops.selectExpr(
        "destination", "destination", "0L", "explode(array(true, false))"
    )
    edges = paths.union(self_loops).toDF("destination", "next", "cost", "improved")
    edges = materialize(edges, "moves")
    while not paths.filter("improved").isEmpty():
        for _ in range(_LEGS_PER_CHECK):
            paths = _extend_paths(paths, edges)
        paths = materialize(paths, "chains")
    return paths.join(
        legs.withColumnRenamed("weight", "direct"), _PAIR_KEY, "left"
    ).selectExpr(
        "origin AS origin_id",
        "destination AS destination_id",
        f"weight DIV {_COST_PER_MINUTE} AS minutes",
        f"CAST(weight % {_COST_PER_MINUTE} AS int) AS legs",
        f"direct DIV {_COST_PER_MINUTE} AS direct_minutes",
    )


def _build_legs(trips: DataFrame, min_trips: int) -> DataFrame:
    durations = trips.select(*ROUTE, "trip_duration_minutes").toDF(
        *_PAIR_KEY, "minutes"
    )
    counts = (
        durations.filter("origin != destination").groupBy(*_PAIR_KEY, "minutes").count()
    )
    return (
        few_values_at_ranks(counts, _PAIR_KEY, "minutes", {"median": lower_median})
        .filter(col("count") >= min_trips)
        .select(*_PAIR_KEY, (col("median") * _COST_PER_MINUTE + 1).alias("weight"))
    )


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one round of edge relaxation, keeping the minimum weight for each pair of zones."""
    min_weight = F.min(col("weight") + col("cost"))
    previous_weight = F.min(when(col("cost") == 0, col("weight")))
    return (
        paths.join(edges, ["destination", "improved"])
        .filter("origin != next")
        .groupBy("origin", col("next").alias("destination"))
        .agg(
            min_weight.alias("weight"),
            (~min_weight.eqNullSafe(previous_weight)).alias("improved"),
        )
    )
