"""Daily and monthly trends in trip volume and category mix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    struct,
    unix_date,
    year,
)

from cabstand.functions.sums import (
    decimal_mean,
    decimal_sum,
    exact_sum,
    exact_sum_to_mean,
    merge_sums,
)
from cabstand.functions.windows import count_distinct_over
from cabstand.schemas import CATEGORIES

# Year-over-year offset that preserves the day of the week.
_DAYS_IN_52_WEEKS = 364


def monthly_rollup(daily_summary: DataFrame) -> DataFrame:
    """Roll up the daily summary by month and borough, with trip share and growth ratios."""
    month = col("pickup_month")
    trip_count = col("total_trips")
    borough_window = Window.partitionBy("pickup_borough").orderBy(
        year(month) * 12 + F.month(month)
    )

    def compute_growth_ratio(lag_months: int) -> Column:
        """Divide trips by those exactly `lag_months` earlier; null if that month is missing."""
        return trip_count / F.sum(trip_count).over(
            borough_window.rangeBetween(-lag_months, -lag_months)
        )

    return (
        daily_summary.groupBy(
            month.cast("date").alias("pickup_month"), "pickup_borough"
        )
        .agg(
            count("*").alias("active_days"),
            F.sum(trip_count).alias("total_trips"),
            decimal_sum(col("total_revenue")).alias("total_revenue"),
            decimal_mean(col("avg_tip_pct_card")).alias("mean_daily_tip_pct"),
        )
        .withColumn(
            "trip_share", trip_count / F.sum(trip_count).over(Window.partitionBy(month))
        )
        .withColumns(
            {
                "month_ratio": compute_growth_ratio(1),
                "year_ratio": compute_growth_ratio(12),
            }
        )
    )


def daily_trend(daily_summary: DataFrame) -> DataFrame:
    """Return daily borough trips, moving averages, prior-year trips and month-to-date revenue.

    Window frames span calendar days, so a day without trips counts as 0 instead of being skipped.
    """
    epoch_day = unix_date("pickup_date")
    borough_window = Window.partitionBy("pickup_borough").orderBy(epoch_day)
    month_to_date_window = Window.partitionBy("pickup_borough", "pickup_month").orderBy(
        epoch_day
    )

    def sum_trips_between(start_offset: int, end_offset: int) -> Column:
        return F.sum("total_trips").over(
            borough_window.rangeBetween(start_offset, end_offset)
        )

    return daily_summary.select(
        "pickup_date",
        "pickup_borough",
        "total_trips",
        (sum_trips_between(-6, 0) / 7).alias("avg_trips_7d"),
        (sum_trips_between(-27, 0) / 28).alias("avg_trips_28d"),
        sum_trips_between(-_DAYS_IN_52_WEEKS, -_DAYS_IN_52_WEEKS).alias(
            "trips_year_before"
        ),
        # Daily revenue is in whole cents, so rounding only removes floating-point error.
        F.round(F.sum("total_revenue").over(month_to_date_window), 2).alias(
            "revenue_month_to_date"
        ),
    )


def category_mix(trips: DataFrame) -> DataFrame:
    """Compute each label's monthly and overall share of trips within its dimension."""

    def sum_trips_by(*partition_cols: str) -> Column:
        return F.sum("trips").over(Window.partitionBy("dimension", *partition_cols))

    return (
        trips.unpivot("pickup_month", list(CATEGORIES), "dimension", "label")
        .filter(isnotnull("label"))
        .groupBy("pickup_month", "dimension", "label")
        .agg(count("*").alias("trips"))
        .withColumn("all_trips", sum_trips_by())
        .withColumn("share", col("trips") / sum_trips_by("pickup_month"))
        .withColumn("overall_share", sum_trips_by("label") / col("all_trips"))
        .drop("all_trips")
    )


def weekday_profile(trips: DataFrame) -> DataFrame:
    """Aggregate trips by borough and day of the week.

    Includes trips per service day, average distance, airport share and peak hour.
    """
    group_cols = ("pickup_borough", "pickup_day_of_week")
    hourly_totals = trips.groupBy(*group_cols, "pickup_date", "pickup_hour").agg(
        count("*").alias("trips"),
        count_if("is_airport_trip").alias("airport_trips"),
        exact_sum(col("trip_distance_km")).alias("km"),
    )
    service_days = count_distinct_over("pickup_date", "pickup_day_of_week")
    hour_window = Window.partitionBy(*group_cols, "pickup_hour")
    trip_count = F.sum("trips")
    day_count = F.max("service_days").cast("bigint")
    peak_hour_sort_key = struct("hour_trips", -col("pickup_hour"))
    return (
        hourly_totals.withColumn("service_days", service_days)
        .withColumn("hour_trips", trip_count.over(hour_window))
        .groupBy(*group_cols)
        .agg(
            trip_count.alias("trips"),
            day_count.alias("service_days"),
            (trip_count / day_count).alias("trips_per_day"),
            exact_sum_to_mean(merge_sums(col("km"))).alias("avg_distance_km"),
            (F.sum("airport_trips") / trip_count).alias("airport_share"),
            max_by("pickup_hour", peak_hour_sort_key).alias("peak_hour"),
        )
    )
