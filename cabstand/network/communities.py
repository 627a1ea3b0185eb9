"""Detect communities (service areas): groups of zones with more internal trips than expected.

The objective is modularity. Starting from the boroughs, zones are moved and communities merged
while modularity increases, so the result is never worse than grouping by borough.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from cabstand.network.graph import build_route_edges
from cabstand.session import materialize

# A move or merge must increase modularity by more than this to be applied.
_MIN_MODULARITY_GAIN = 0.0009
# Safety factor: a zone joins a batch move only if its gain exceeds this multiple of the loss the
# other zones could cause. Lower values save few iterations and merge distinct communities more often.
_CAUTION = 4


def zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's community id (the community's minimum zone id) and the overall modularity.

    In the result, no single-zone move or merge of two communities would raise modularity by 0.001.
    """
    routes = build_route_edges(trips).filter("origin != destination")
    # Emit each route in both directions, plus zero-weight self-loops that link each zone to its
    # own community.
    edges_expr = (
        "stack(4, origin, destination, weight, destination, origin, weight, "
        "origin, origin, 0L, destination, destination, 0L) AS (origin, destination, weight)"
    )
    edges = routes.selectExpr(edges_expr).groupBy("origin", "destination")
    edges = materialize(edges.agg(F.sum("weight").alias("weight")), "links")
    assignments = (
        edges.groupBy(col("origin").alias("locationid"))
        .agg(F.sum("weight").alias("ends"))
        .join(zones, "locationid", "left")
        .select(
            col("locationid").alias("zone"), "ends", struct("borough").alias("label")
        )
    )
    total_degree = float(edges.agg(F.sum("weight")).first()[0] or 1)
    while True:
        candidates = materialize(
            _score_candidate_moves(assignments, edges, total_degree), "offers"
        )
        num_moves, num_merges, modularity = candidates.agg(
            count("move_gain"), count("merge_gain"), F.sum("term")
        ).first()
        if not num_moves and not num_merges:
            break
        # Merges are hard to undo, so apply them only when no zone moves remain.
        assignments = _apply_best_moves(candidates, merging=not num_moves)
    return candidates.filter("target = area").select(
        col("zone").alias("location_id"),
        col("ends").alias("trip_ends"),
        col("area").alias("community_id"),
        lit(round(modularity or 0.0, 12)).alias("modularity"),
    )


def _score_candidate_moves(
    assignments: DataFrame, edges: DataFrame, total_degree: float
) -> DataFrame:
    """Compute the modularity gains for each zone and adjacent `target` community.

    A step either merges the two communities or moves every zone flagged by `goes`. Its gain is null
    if it does not meet the threshold. Targeting a zone's own community represents a move to a new,
    empty one, and that row also holds the zone's modularity contribution in `term`.
    """
    community_window = Window.partitionBy("label")
    zone_window = Window.partitionBy("zone")
    targets = assignments.select(
        col("zone").alias("destination"),
        F.min("zone").over(community_window).alias("target"),
        (F.sum("ends").over(community_window) / total_degree).alias("target_share"),
    )
    candidates = (
        edges.join(targets, "destination")
        .groupBy(col("origin").alias("zone"), "target", "target_share")
        .agg(
            F.sum("weight").alias("tie"), expr("bool_or(origin = destination) AS home")
        )
    )
    source_columns = {
        alias: F.max(when(col("home"), col(name))).over(zone_window)
        for alias, name in (
            ("area", "target"),
            ("area_share", "target_share"),
            ("held", "tie"),
        )
    }
    candidates = candidates.withColumns(
        {**source_columns, "ends": F.sum("tie").over(zone_window)}
    )

    zone_share, target_weight, source_weight = (
        col(name) / total_degree for name in ("ends", "tie", "held")
    )
    source_share = col("area_share")
    target_share = col("target_share")
    insertion_gain = when(col("home"), 0).otherwise(
        target_weight - zone_share * target_share
    )
    single_move_gain = 2 * (
        insertion_gain - source_weight + zone_share * (source_share - zone_share)
    )

    pair_window = Window.partitionBy("area", "target").orderBy(
        desc(col("alone") / zone_share), "zone"
    )
    full_pair_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Upper bound on how much the zones earlier in the batch can reduce this zone's gain.
    max_gain_reduction = (
        4 * zone_share * (F.sum("ends").over(pair_window) / total_degree - zone_share)
    )
    batch_gain = F.sum(greatest("assured", lit(0))).over(full_pair_window)
    merge_gain = 2 * (
        F.sum("tie").over(full_pair_window) / total_degree - source_share * target_share
    )
    step_columns = {
        "goes": col("assured") > 0,
        "move_gain": when(
            greatest(batch_gain, F.max("alone").over(full_pair_window))
            > _MIN_MODULARITY_GAIN,
            batch_gain,
        ),
        "merge_gain": when(
            ~col("home") & (merge_gain > _MIN_MODULARITY_GAIN), merge_gain
        ),
        "term": when(col("home"), target_weight - zone_share * source_share),
    }
    candidates = candidates.withColumn("alone", single_move_gain)
    candidates = candidates.withColumn(
        "assured", col("alone") - _CAUTION * max_gain_reduction
    )
    return candidates.withColumns(step_columns).select(
        "zone", "ends", "area", "target", *step_columns
    )


def _apply_best_moves(candidates: DataFrame, merging: bool) -> DataFrame:
    """Update each zone's `label` by applying the steps that rank best in every community involved.

    These steps affect disjoint communities, so their gains are additive and modularity increases
    with every iteration.
    """
    affected_communities = array_distinct(array("area", "target"))
    gain_column = "merge_gain" if merging else "move_gain"
    step = struct(gain_column, "area", "target").alias("step")
    best_steps = (
        candidates.filter(isnotnull(gain_column))
        .select(step, explode(affected_communities).alias("voter"))
        .groupBy("voter")
        .agg(F.max("step").alias("step"))
        .groupBy("step")
        .count()
        .filter("count = 2 OR step.area = step.target")
        .select("step.area", "step")
    )
    should_move = lit(merging) | expr("goes AND target = step.target")
    by_zone = candidates.join(best_steps, "area", "left").groupBy(
        "zone", "ends", "area"
    )
    label_expr = (
        "struct(coalesce(moved_to, area) AS area, moved_to <=> area AS is_new) AS label"
    )
    assignments = by_zone.agg(
        F.max(when(should_move, col("step.target"))).alias("moved_to")
    )
    return assignments.selectExpr("zone", "ends", label_expr)
