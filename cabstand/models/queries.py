"""Entry points that train and apply each model on a directory of input tables.

Predictive models are trained on trips before a cut-off and evaluated on later trips. Predictions
are written as a report, and model and baseline error metrics are written to `<name>_errors`.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cabstand.models import anomalies, demand, duration, rhythms, tariff, tipping
from cabstand.models.evaluation import compute_error_metrics
from cabstand.sources.dataset import Dataset
from cabstand.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: date = date(2025, 11, 1),
) -> DataFrame:
    """Forecast two weeks of hourly pickups per zone and return them with the actuals."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.clean_trips("pickup_location_id", "pickup_date", "pickup_hour")
    scored = demand.forecast_demand(trips, dataset.zones(), cut_off)
    return _publish_predictions(scored, location, "demand_forecast")


def duration_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: datetime = datetime(2025, 9, 1),
) -> DataFrame:
    """Predict each holdout trip's duration from its zones, distance and pickup time."""
    trips = Dataset(spark, data_dir).clean_trips(*duration.TRIP_COLUMNS)
    return _publish_predictions(
        duration.backtest(trips, cut_off), location, "duration_model"
    )


def tip_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: datetime = datetime(2025, 9, 1),
) -> DataFrame:
    """Predict the tip probability for each holdout trip paid by card."""
    trips = Dataset(spark, data_dir).clean_trips(*tipping.TRIP_COLUMNS)
    return _publish_predictions(tipping.backtest(trips, cut_off), location, "tip_model")


def tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare and per-kilometre and per-minute rates from its trips."""
    measures = ("fare_amount", "trip_distance_km", "trip_duration_minutes")
    trips = Dataset(spark, data_dir).clean_trips(
        "pickup_month", "rate_code_id", *measures
    )
    return tariff.fit_tariff(trips)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by hourly pickup profile, such as office, residential, nightlife or airport."""
    trips = Dataset(spark, data_dir).clean_trips(
        "pickup_location_id", "pickup_hour", "is_weekend"
    )
    return rhythms.cluster_zones(rhythms.build_zone_profiles(trips))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's anomaly score relative to comparable trips, with the main cause."""
    dataset = Dataset(spark, data_dir)
    return anomalies.anomaly_scores(dataset.divided_trips(), dataset.zones())


def _publish_predictions(
    scored: DataFrame, location: str | None, name: str
) -> DataFrame:
    """Write the predictions, then write and log their error metrics.

    The last three columns of `scored` must be the actual, baseline and prediction, in that order.
    """
    warehouse = Warehouse(scored.sparkSession, location)
    report = warehouse.report(name).replace(scored).read()
    metrics = compute_error_metrics(report, *report.columns[-3:])
    for row in warehouse.report(f"{name}_errors").replace(metrics).read().collect():
        log.info("%s: %s", name, row.asDict())
    return report
