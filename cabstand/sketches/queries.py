"""Approximate and sampling queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.cleaning.validity import valid_trips
from cabstand.sketches import estimates, sampling
from cabstand.sources.dataset import Dataset
from cabstand.sources.warehouse import Warehouse


def approx_outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance and duration percentiles per file. Cheap enough to run after every load."""
    return estimates.approx_percentiles(Dataset(spark, data_dir).raw_trips())


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write HLL sketches, then estimate distinct trips and routes per file and overall."""
    sketches_df = estimates.build_file_sketches(Dataset(spark, data_dir).raw_trips())
    stored_df = (
        Warehouse(spark, location).report("file_sketches").replace(sketches_df).read()
    )
    return estimates.estimate_distinct_counts(stored_df)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest (route, pickup hour) pairs using bounded memory."""
    return estimates.find_heavy_hitter_routes(
        valid_trips(Dataset(spark, data_dir).raw_trips())
    )


def exploration_sample(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return a weighted one-percent sample, stratified by month and borough."""
    dataset = Dataset(spark, data_dir)
    sample_df = sampling.stratified_sample(dataset.divided_trips(), dataset.zones())
    return (
        Warehouse(spark, location)
        .report("exploration_sample")
        .replace(sample_df)
        .read()
    )
