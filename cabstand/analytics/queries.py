"""Report queries. Each reads only the columns it needs from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.analytics import finance, fleet, places, trends, weather
from cabstand.cleaning.trips import clean_trips
from cabstand.history.loads import load_report
from cabstand.schemas import CATEGORIES, CLEAN_KEY, ROUTE
from cabstand.sources.dataset import Dataset


def financial_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue, fares, tips and tolls by month, borough and payment type, with all subtotals."""
    dimensions = ("pickup_month", "pickup_borough", "payment_type_id")
    measures = ("total_amount", "fare_amount", "tolls_amount", "tip_amount")
    return finance.financial_kpis(
        Dataset(spark, data_dir).clean_trips(*dimensions, *measures)
    )


def tip_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much including cash trips, whose tips are unrecorded, lowers the tip rate."""
    tip_cols = ("payment_type_id", "fare_amount", "tip_amount", "tip_percentage")
    trips = Dataset(spark, data_dir).clean_trips(
        "pickup_month", "pickup_borough", *tip_cols
    )
    return finance.tip_bias(trips)


def fare_per_km_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare per km as a mean, median and ratio of sums by borough and distance category."""
    measures = ("fare_per_km", "fare_amount", "trip_distance_km")
    trips = Dataset(spark, data_dir).clean_trips(
        "pickup_borough", "distance_category", *measures
    )
    return finance.fare_per_km_by_borough(trips)


def congestion_fee_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand, speed and fee revenue before and after the congestion fee started."""
    dimensions = ("pickup_date", "pickup_borough", "dropoff_borough", "is_rush_hour")
    measures = (
        "trip_distance_km",
        "trip_duration_minutes",
        "total_amount",
        "cbd_congestion_fee",
    )
    return finance.congestion_fee_impact(
        Dataset(spark, data_dir).clean_trips(*dimensions, *measures)
    )


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten busiest pickup zones and ten busiest dropoff zones."""
    dataset = Dataset(spark, data_dir)
    return places.top_zones(
        dataset.clean_trips("pickup_month", *ROUTE), dataset.zones()
    )


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passengers and revenue for each observed origin-destination pair."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.clean_trips(
        *ROUTE, "passenger_count", "total_amount", "trip_distance_km"
    )
    return places.zone_flows(trips, dataset.zones())


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, p50, p90 and p99 travel times by route and rush-hour flag."""
    trips = Dataset(spark, data_dir).clean_trips(
        *ROUTE, "is_rush_hour", "trip_duration_minutes"
    )
    return places.route_travel_times(trips)


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by airport, direction, borough of the other endpoint and time of day."""
    dataset = Dataset(spark, data_dir)
    zones = dataset.zones()
    raw = places.filter_airport_trips(dataset.divided_trips(), zones)
    return places.airport_traffic(clean_trips(raw, zones))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly borough totals, trip share, month-over-month and year-over-year growth."""
    return trends.monthly_rollup(Dataset(spark, data_dir).mart("daily_summary"))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily borough trips, moving averages, prior-year trips and month-to-date revenue."""
    return trends.daily_trend(Dataset(spark, data_dir).mart("daily_summary"))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's distribution of trip categories with the overall distribution."""
    return trends.category_mix(
        Dataset(spark, data_dir).clean_trips("pickup_month", *CATEGORIES)
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by borough and day of the week."""
    time_cols = ("pickup_date", "pickup_day_of_week", "pickup_hour")
    columns = ("pickup_borough", *time_cols, "trip_distance_km", "is_airport_trip")
    return trends.weekday_profile(Dataset(spark, data_dir).clean_trips(*columns))


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly pickups and dropoffs per zone, with lagged demand and running cab surplus."""
    return fleet.zone_hour_demand(Dataset(spark, data_dir).clean_trips(*CLEAN_KEY))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, a lower bound on required fleet size."""
    trips = Dataset(spark, data_dir).clean_trips("pickup_datetime", "dropoff_datetime")
    return fleet.peak_concurrent_trips(trips)


def trip_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its pickup borough's latest weather reading as of pickup time."""
    dataset = Dataset(spark, data_dir)
    return weather.trip_weather(
        dataset.clean_trips(*CLEAN_KEY, "pickup_borough"), dataset.weather()
    )


def weather_demand_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of rain and snow on each borough's demand."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.clean_trips("pickup_borough", "pickup_datetime")
    return weather.weather_demand_impact(
        trips, dataset.weather(), load_report(dataset.raw_trips())
    )
