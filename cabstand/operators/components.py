"""Connected components by alternating large-star and small-star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in component size, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from cabstand.operators.joins import join_aggregate
from cabstand.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the minimum node of its `component`.

    The output omits each component's minimum node, and nodes with no edge to another node.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("lesser")
    )
    edges = materialize(edges.filter("node != lesser").distinct(), "component-edges")
    while not _is_star_forest(edges):
        # Run large-star twice: each pass halves path lengths and is cheaper than materializing
        # the edges and checking convergence again.
        edges = materialize(
            _small_star(_large_star(_large_star(edges))), "component-edges"
        )
    return edges.withColumnRenamed("lesser", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lesser").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lesser")
    joined = join_aggregate(edges, min_neighbours, "lesser", "left")
    return joined.select("node", coalesce("least", "lesser").alias("lesser"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("lesser") == col("least"), col("node")).otherwise(
        col("lesser")
    )
    joined = join_aggregate(edges, _min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("lesser")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    return (
        edges.unpivot([], ["node", "lesser"], "role", "end")
        .groupBy("end")
        .agg(count("*").alias("edges"), bool_or(col("role") == "node").alias("points"))
        .filter("points AND edges > 1")
        .isEmpty()
    )
