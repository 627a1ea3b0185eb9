"""Financial reports on fares, tips and fees."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    try_divide,
    when,
    zeroifnull,
)

from cabstand.functions.metrics import tip_percentage
from cabstand.functions.numbers import nan_to_null
from cabstand.functions.sums import (
    decimal_mean,
    exact_sum,
    exact_sum_to_mean,
    merge_sums,
    exact_sum_to_double,
)
from cabstand.functions.windows import count_distinct_over
from cabstand.operators.joins import join_null_safe
from cabstand.operators.quantiles import lower_median, values_at_ranks
from cabstand.rules import CARD_PAYMENT_TYPE
from cabstand.session import materialize

CONGESTION_FEE_START = date(2025, 1, 5)


def financial_kpis(trips: DataFrame) -> DataFrame:
    """Aggregate revenue, fares, tolls and card tips over a cube of month, borough and payment type.

    `rollup_level` is the grouping ID bitmask of the rolled-up dimensions (month = 4, borough = 2,
    payment type = 1). It distinguishes subtotal rows from trips with a null borough.
    """
    dimensions = ("pickup_month", "pickup_borough", "payment_type_id")
    measures = {
        "revenue": col("total_amount"),
        "fares": col("fare_amount"),
        "tolls": col("tolls_amount"),
        "card_tips": when(
            col("payment_type_id") == CARD_PAYMENT_TYPE, col("tip_amount")
        ),
    }
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    pre_aggregated = trips.groupBy(*dimensions).agg(
        count("*").alias("trips"),
        *(exact_sum(amount).alias(name) for name, amount in measures.items()),
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            F.sum("trips").alias("trips"),
            *(
                zeroifnull(exact_sum_to_double(merge_sums(col(name)))).alias(name)
                for name in measures
            ),
        )
        .select("rollup_level", *dimensions, "trips", *measures)
        .withColumn("revenue_per_trip", col("revenue") / col("trips"))
    )


def tip_bias(trips: DataFrame) -> DataFrame:
    """Compare the card tip rate with the all-trip rate, which unrecorded cash tips bias low."""
    naive_tip_pct = tip_percentage(col("tip_amount"), col("fare_amount"))
    return (
        trips.withColumn("as_if_by_card", naive_tip_pct)
        .groupBy("pickup_month", "pickup_borough")
        .agg(
            count("*").alias("trips"),
            count_if(col("payment_type_id") == CARD_PAYMENT_TYPE).alias("card_trips"),
            decimal_mean(col("tip_percentage")).alias("card_tip_pct"),
            decimal_mean(col("as_if_by_card")).alias("naive_tip_pct"),
        )
    )


def fare_per_km_by_borough(trips: DataFrame) -> DataFrame:
    """Compute fare per km as a mean, median and ratio of sums by borough and distance category.

    The three statistics differ most on very short trips.
    """
    group_cols = ("pickup_borough", "distance_category")
    measures = {
        "ratios": "fare_per_km",
        "fares": "fare_amount",
        "km": "trip_distance_km",
    }
    price_totals = trips.groupBy(*group_cols, "fare_per_km").agg(
        count("*").alias("count"),
        *(exact_sum(col(column)).alias(name) for name, column in measures.items()),
    )
    price_totals = materialize(price_totals, "prices-per-km")

    ratio_sum, fare_sum, km_sum = (merge_sums(col(name)) for name in measures)
    means = price_totals.groupBy(*group_cols).agg(
        F.sum("count").alias("trips"),
        exact_sum_to_mean(ratio_sum).alias("mean_of_ratios"),
        try_divide(exact_sum_to_double(fare_sum), exact_sum_to_double(km_sum)).alias(
            "ratio_of_sums"
        ),
    )
    medians = values_at_ranks(
        price_totals, group_cols, "fare_per_km", {"median_ratio": lower_median}
    )
    joined = join_null_safe(means, medians, group_cols)
    return joined.select(
        *group_cols, "trips", "mean_of_ratios", "median_ratio", "ratio_of_sums"
    )


def congestion_fee_impact(
    trips: DataFrame, start_date: date = CONGESTION_FEE_START
) -> DataFrame:
    """Compare demand, speed and fee revenue by borough pair before and after the fee started."""
    period = (
        when(col("pickup_date") < start_date, "before")
        .otherwise("after")
        .alias("period")
    )
    group_cols = ("pickup_borough", "dropoff_borough", "is_rush_hour")
    fee = col("cbd_congestion_fee")
    is_charged = nan_to_null(fee) > 0
    daily_totals = trips.groupBy(period, *group_cols, "pickup_date").agg(
        count("*").alias("trips"),
        F.sum("trip_duration_minutes").alias("minutes"),
        exact_sum(col("trip_distance_km")).alias("km"),
        exact_sum(col("total_amount")).alias("billed"),
        exact_sum(when(is_charged, fee)).alias("fees"),
    )
    km_sum, billed_sum, fee_sum = (
        merge_sums(col(name)) for name in ("km", "billed", "fees")
    )
    return (
        daily_totals.withColumn(
            "period_days", count_distinct_over("pickup_date", "period")
        )
        .groupBy("period", *group_cols)
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("trips") / F.max("period_days")).alias("trips_per_day"),
            try_divide(60 * exact_sum_to_double(km_sum), F.sum("minutes")).alias(
                "speed_kmh"
            ),
            exact_sum_to_mean(billed_sum).alias("avg_total_amount"),
            fee_sum["count"].alias("charged_trips"),
            zeroifnull(exact_sum_to_double(fee_sum)).alias("fee_revenue"),
        )
    )
