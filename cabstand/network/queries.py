"""Entry points that run each zone graph analysis on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.network import centrality, communities, paths
from cabstand.schemas import ROUTE
from cabstand.sources.dataset import Dataset


def zone_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank, weighting routes by trip count."""
    return centrality.zone_centrality(Dataset(spark, data_dir).clean_trips(*ROUTE))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time between connected zones, even with few or no direct trips."""
    trips = Dataset(spark, data_dir).clean_trips(*ROUTE, "trip_duration_minutes")
    return paths.zone_fastest_paths(trips)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas using modularity-based community detection."""
    dataset = Dataset(spark, data_dir)
    return communities.zone_communities(dataset.clean_trips(*ROUTE), dataset.zones())
