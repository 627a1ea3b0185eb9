"""The suite of 35 data quality checks for the clean layer and the three marts."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cabstand.cleaning.trips import CLEAN_VIEW, clean_trips
from cabstand.marts.summaries import marts_from_totals
from cabstand.marts.totals import TRIP_COLUMNS, aggregate_trip_totals
from cabstand.operators.unions import union_all
from cabstand.quality import plausibility
from cabstand.quality.checks import (
    Check,
    accepted_values,
    evaluate,
    list_violations,
    not_null,
    unique,
    unique_together,
)
from cabstand.rules import DEFAULT_RULES, PAYMENT_TYPES, CleaningRules
from cabstand.session import materialize_together

REPORT_COLUMNS = ("model", "check_name", "failures", "status")

REQUIRED_TRIP_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date",
    "trip_distance_km",
    "trip_duration_minutes",
    "fare_amount",
    "total_amount",
    "_loaded_at",
    "_source_file",
)


def has_negative_amount() -> Column:
    """Match raw or clean trips with a negative fare or total. Tips and fees may be negative."""
    return (col("fare_amount") < 0) | (col("total_amount") < 0)


def has_incoherent_activity() -> Column:
    """Match zones whose total activity is less than their pickup count."""
    return col("total_zone_activity") < col("trips_as_origin")


def _monthly_check(name: str, check_fn: Callable[[DataFrame], DataFrame]) -> Check:
    return Check(name, col("is_violation"), subject=check_fn)


def _clean_trips_checks() -> list[Check]:
    return [
        *map(not_null, REQUIRED_TRIP_COLUMNS),
        unique("trip_id"),
        accepted_values("accepted_payment_type", "payment_type_id", PAYMENT_TYPES),
        Check("no_negative_amounts", has_negative_amount()),
    ]


def _daily_summary_checks() -> list[Check]:
    required = (
        "pickup_month",
        "pickup_date",
        "pickup_day_of_week",
        "is_weekend",
        "total_trips",
    )
    return [
        *map(not_null, required),
        unique_together("unique_date_borough", "pickup_date", "pickup_borough"),
        _monthly_check("check_busiest_borough", plausibility.busiest_borough),
        _monthly_check(
            "check_weekday_exceeds_weekend", plausibility.weekday_exceeds_weekend
        ),
        _monthly_check("check_card_tip_floor", plausibility.card_tip_floor),
    ]


def _hourly_patterns_checks() -> list[Check]:
    return [
        *map(not_null, ("pickup_month", "pickup_hour", "is_weekend", "total_trips")),
        _monthly_check("check_rush_hour_busier", plausibility.rush_hour_busier),
    ]


def _zone_analysis_checks() -> list[Check]:
    return [
        *map(not_null, ("location_id", "trips_as_origin")),
        unique("location_id"),
        Check("zone_activity_coherent", has_incoherent_activity()),
    ]


_SUITES = {
    CLEAN_VIEW: _clean_trips_checks,
    "daily_summary": _daily_summary_checks,
    "hourly_patterns": _hourly_patterns_checks,
    "zone_analysis": _zone_analysis_checks,
}


def get_model_checks(model: str) -> list[Check]:
    """Return the checks for one model (the clean layer or a mart)."""
    return _SUITES[model]()


def evaluate_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run `evaluate` on each model and union the results, adding a `model` column."""
    return union_all(
        evaluate(df, get_model_checks(model)).withColumn("model", lit(model))
        for model, df in models.items()
    )


def totals_with_checks(
    raw: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return the base aggregates for all marts and the clean layer's check results.

    The raw table is read and deduplicated once for both.
    """
    trips = clean_trips(
        raw, zones, sorted({*TRIP_COLUMNS, *REQUIRED_TRIP_COLUMNS}), rules
    )
    outputs = [aggregate_trip_totals(trips), evaluate_models({CLEAN_VIEW: trips})]
    totals, check_results = materialize_together(outputs, "checked-totals")
    return totals, check_results


def full_quality_report(
    raw: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the `quality_report` for all four models from raw trips without publishing them."""
    totals, trip_results = totals_with_checks(raw, zones, rules)
    mart_results = evaluate_models(marts_from_totals(totals, zones))
    return trip_results.unionByName(mart_results).select(*REPORT_COLUMNS)


def quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the failure count for each model and check. Failures are non-blocking."""
    return evaluate_models(models).select(*REPORT_COLUMNS)


def list_all_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per violation of any check, with the offending row or group as JSON."""
    return union_all(
        list_violations(df, get_model_checks(model)).select(
            lit(model).alias("model"), "*"
        )
        for model, df in models.items()
    )


def violations(model: str, check_name: str, df: DataFrame) -> DataFrame:
    """Return the violating rows or groups for a single check on a model."""
    checks = {check.name: check for check in get_model_checks(model)}
    if check_name not in checks:
        raise ValueError(
            f"{model} has no check {check_name}; it has {', '.join(checks)}"
        )
    return checks[check_name].violations(df)
