"""Build the weighted, directed graph of routes between zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.keys import all_not_null
from cabstand.schemas import ROUTE


def build_route_edges(trips: DataFrame) -> DataFrame:
    """Return edges as `origin`, `destination` and `weight` (trip count), excluding null zones."""
    routes = trips.filter(all_not_null(*ROUTE)).groupBy(*ROUTE).count()
    return routes.toDF("origin", "destination", "weight")


def compute_zone_degrees(edges: DataFrame) -> DataFrame:
    """Return the weighted out-degree (`outgoing`) and in-degree (`incoming`) of each `zone`."""
    endpoints_expr = "stack(2, origin, weight, 0L, destination, 0L, weight) AS (zone, outgoing, incoming)"
    totals = (F.sum(name).alias(name) for name in ("outgoing", "incoming"))
    return edges.selectExpr(endpoints_expr).groupBy("zone").agg(*totals)
