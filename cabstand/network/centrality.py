"""Zone centrality using PageRank weighted by trip counts.

Teleportation is uniform over zones and routed through one auxiliary node, so each iteration is a
single join on materialized edges and conserves probability mass. Convergence then follows the
graph's mixing time, which takes far fewer iterations than the damping factor alone would imply.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from cabstand.network.graph import build_route_edges, compute_zone_degrees
from cabstand.session import materialize

_TOLERANCE = 1e-10
_ITERATIONS_PER_CHECK = 10
# A self-loop on the teleport node prevents oscillation without changing any zone's score.
_SELF_LOOP_PROBABILITY = 0.25


def zone_centrality(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each zone's PageRank score and its outgoing and incoming trip counts."""
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(build_route_edges(trips), "routes")
    zones = materialize(compute_zone_degrees(edges), "zones")
    num_zones = max(zones.count(), 1)
    transitions = materialize(
        _build_transition_matrix(edges, zones, num_zones, damping), "chances"
    )

    ranks = zones.select(
        struct("zone").alias("node"), lit(1 / num_zones).alias("share")
    )
    delta = 1.0
    while delta > _TOLERANCE:
        next_ranks = ranks
        for _ in range(_ITERATIONS_PER_CHECK - 1):
            next_ranks = (
                _propagate_ranks(next_ranks, transitions)
                .groupBy("node")
                .agg(F.sum("share").alias("share"))
            )
        previous_ranks = ranks.select("node", col("share").alias("before"))
        by_node = (
            _propagate_ranks(next_ranks, transitions)
            .unionByName(previous_ranks, allowMissingColumns=True)
            .groupBy("node")
        )
        totals = (F.sum(name).alias(name) for name in ("share", "before"))
        ranks = materialize(by_node.agg(*totals), "shares")
        delta, total_zone_rank = ranks.selectExpr(
            "coalesce(sum(abs(share - before)), 0)",
            "sum(share) FILTER (WHERE node.zone IS NOT NULL)",
        ).first()
    return ranks.join(zones, col("node.zone") == col("zone")).select(
        col("zone").alias("location_id"),
        (col("share") / total_zone_rank).alias("score"),
        col("outgoing").alias("trips_out"),
        col("incoming").alias("trips_in"),
    )


def _build_transition_matrix(
    edges: DataFrame, zones: DataFrame, num_zones: int, damping: float
) -> DataFrame:
    """Return the probability (`chance`) of each transition from `node` to `next`.

    The teleport node has a null zone.
    """
    route_transitions = edges.join(zones, col("origin") == col("zone")).select(
        "origin", "destination", damping * col("weight") / col("outgoing")
    )
    teleports = zones.selectExpr(
        f"stack(3, zone, NULL, if(outgoing = 0, 1D, {1 - damping}D), "
        f"NULL, zone, {(1 - _SELF_LOOP_PROBABILITY) / num_zones}D, NULL, NULL, {_SELF_LOOP_PROBABILITY / num_zones}D)"
    )
    nodes = (
        struct(col(endpoint).alias("zone")) for endpoint in ("origin", "destination")
    )
    transitions = route_transitions.union(teleports).toDF(
        "origin", "destination", "chance"
    )
    return transitions.select(*nodes, "chance").toDF("node", "next", "chance")


def _propagate_ranks(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    return ranks.join(transitions, "node").selectExpr(
        "next AS node", "share * chance AS share"
    )
