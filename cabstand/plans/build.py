"""Build the clean view and the marts, with or without data quality checks."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from cabstand.cleaning.trips import CLEAN_VIEW, publish_clean_view
from cabstand.cleaning.validity import collect_pickup_dates
from cabstand.functions.sums import decimal_sum
from cabstand.marts import summaries
from cabstand.marts.summaries import MARTS, compute_mart_totals
from cabstand.marts.totals import zone_totals
from cabstand.operators.unions import union_all
from cabstand.plans.incremental import (
    has_stored_trips,
    rebuild_zone_table,
    refresh_trips,
)
from cabstand.plans.ingest import ingest, ingest_months, load_zones
from cabstand.quality.suite import REPORT_COLUMNS, evaluate_models, totals_with_checks
from cabstand.session import run_concurrently, create_small_df
from cabstand.sources.landing import Landing
from cabstand.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODELS = (CLEAN_VIEW, *MARTS)


class CheckOutcome(NamedTuple):
    """Result of one quality check. `row_count` is the model's size, if the check computed it."""

    model: str
    check_name: str
    failures: int
    status: str
    row_count: int | None


def build(
    warehouse: Warehouse,
    raw_df: DataFrame,
    zones: DataFrame,
    models: Collection[str] = MODELS,
) -> dict[str, DataFrame]:
    """Publish the clean view and overwrite the marts selected by `models`, then read them back."""
    if unknown := set(models) - set(MODELS):
        raise ValueError(
            f"unknown models {sorted(unknown)}; choose from {', '.join(MODELS)}"
        )
    if CLEAN_VIEW in models:
        publish_clean_view(raw_df, zones, warehouse.rules)
    if marts := [mart for mart in MARTS if mart in models]:
        _replace_marts(
            warehouse,
            marts,
            compute_mart_totals(raw_df, zones, marts, warehouse.rules),
            zones,
        )
    return {model: read_model(warehouse, model) for model in MODELS if model in models}


def build_missing_marts(warehouse: Warehouse) -> None:
    """Build any marts that have never been fully built, using the stored raw table."""
    missing_marts = [
        mart for mart, table in warehouse.by_month.items() if not table.is_built()
    ]
    build(warehouse, warehouse.raw.read(), warehouse.zones.read(), missing_marts)


def read_model(warehouse: Warehouse, model: str) -> DataFrame:
    """Read a built model in its display order."""
    if model == "daily_summary":
        return warehouse.daily.read()
    if model == "hourly_patterns":
        return warehouse.hourly.read().orderBy(*summaries.HOURLY_ORDER)
    if model == "zone_analysis":
        return summaries.sort_zones_by_volume(warehouse.zone_analysis.read())
    return warehouse.spark.table(model)


def publish_model_views(
    warehouse: Warehouse, models: Collection[str] = MODELS
) -> dict[str, DataFrame]:
    """Register already built models as temporary views, as a build does, and return them.

    This session uses the unqualified names; other sessions in the application use
    `global_temp.<name>`. Mart views always return the rows stored at query time.
    """
    for model in models:
        if model == CLEAN_VIEW:
            publish_clean_view(
                warehouse.raw.read(), warehouse.zones.read(), warehouse.rules
            )
        else:
            _publish_mart(warehouse, model)
    return {model: read_model(warehouse, model) for model in models}


def register_marts(warehouse: Warehouse, database: str) -> None:
    """Register the marts as views in `database` that persist for the lifetime of the catalog."""
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for mart in MARTS:
        query = _build_mart_sql(warehouse, mart)
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {database}.{mart} AS {query}")


def run_checks(models: Mapping[str, DataFrame]) -> list[CheckOutcome]:
    """Evaluate every check on `models`, and log each outcome."""
    return _collect_outcomes(evaluate_models(models))


def store_quality_report(
    warehouse: Warehouse, outcomes: Sequence[CheckOutcome]
) -> None:
    """Overwrite the warehouse's quality report with the outcomes of a run."""
    schema = dict(
        zip(CheckOutcome._fields, ("string", "string", "bigint", "string", "bigint"))
    )
    report = create_small_df(warehouse.spark, outcomes, schema).select(*REPORT_COLUMNS)
    warehouse.report("quality_report").replace(report)


def build_with_checks(
    warehouse: Warehouse, raw_df: DataFrame, zones: DataFrame
) -> list[CheckOutcome]:
    """Build and validate each layer, leaving the marts unchanged if the clean layer fails.

    Failed checks on a mart are reported but do not block the build.
    """
    publish_clean_view(raw_df, zones, warehouse.rules)
    totals, trip_checks_df = totals_with_checks(raw_df, zones, warehouse.rules)
    outcomes = _collect_outcomes(trip_checks_df)
    if any(outcome.failures for outcome in outcomes):
        log.warning("the clean layer failed its checks, so no summary table was built")
    else:
        _replace_marts(warehouse, MARTS, totals, zones)
        outcomes += run_checks({mart: read_model(warehouse, mart) for mart in MARTS})
    store_quality_report(warehouse, outcomes)
    return outcomes


def monthly_refresh(
    warehouse: Warehouse, landing: Landing, uploads: DataFrame, run_at: datetime
) -> list[CheckOutcome]:
    """Run the scheduled job: load the latest available month, rebuild, and report check results."""
    zones = warehouse.zones.read()
    month = ingest(warehouse.raw, landing, run_at, last_available_in=uploads).file_month
    if has_stored_trips(warehouse):
        dates = collect_pickup_dates(
            warehouse.raw.read_months([month]), warehouse.rules
        )
        refresh_trips(warehouse, warehouse.raw.read_dates, dates)
    raw_df = warehouse.raw.read()
    publish_clean_view(raw_df, zones, warehouse.rules)
    totals, trip_checks_df = totals_with_checks(raw_df, zones, warehouse.rules)
    _replace_marts(warehouse, MARTS, totals, zones)
    marts = {mart: read_model(warehouse, mart) for mart in MARTS}
    outcomes = _collect_outcomes(trip_checks_df.unionByName(evaluate_models(marts)))
    store_quality_report(warehouse, outcomes)
    return outcomes


def bootstrap_warehouse(
    warehouse: Warehouse, landing: Landing, zone_csv: DataFrame, run_at: datetime
) -> list[CheckOutcome]:
    """Create a warehouse from files: load the zone lookup and all months, then build and check."""
    warehouse.create()
    zones = load_zones(warehouse, zone_csv)
    ingest_months(warehouse.raw, landing, landing.months, run_at)
    return build_with_checks(warehouse, warehouse.raw.read(), zones)


# SQL expressions to sum for each model's (trip count, revenue).
_MODEL_TOTALS = {
    CLEAN_VIEW: ("1", "total_amount"),
    "daily_summary": ("total_trips", "total_revenue"),
    "hourly_patterns": ("total_trips", "total_revenue"),
    "zone_analysis": ("trips_as_origin", "total_revenue_as_origin"),
}


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's kind (view or table), row count, trip count and revenue."""
    stats_dfs = []
    for model, df in models.items():
        trips, revenue = map(expr, _MODEL_TOTALS[model])
        stats_dfs.append(
            df.select(
                lit(model).alias("model"),
                lit("view" if model == CLEAN_VIEW else "table").alias("kind"),
                count("*").alias("row_count"),
                zeroifnull(F.sum(trips)).alias("trips"),
                zeroifnull(decimal_sum(revenue)).alias("revenue"),
            )
        )
    return union_all(stats_dfs)


def describe_checked_build(
    spark: SparkSession, outcomes: Sequence[CheckOutcome]
) -> DataFrame:
    """Report each model as `passed`, `failed`, or `skipped` if it was neither built nor checked."""
    rows = []
    for model in MODELS:
        model_outcomes = [outcome for outcome in outcomes if outcome.model == model]
        failures = [outcome.failures for outcome in model_outcomes if outcome.failures]
        if model_outcomes:
            row_count = max(outcome.row_count or 0 for outcome in model_outcomes)
            status = "failed" if failures else "passed"
            rows.append((model, status, row_count, len(failures), sum(failures)))
        else:
            rows.append((model, "skipped", None, None, None))
    count_fields = dict.fromkeys(("row_count", "failed_checks", "failures"), "bigint")
    return create_small_df(
        spark, rows, {"model": "string", "status": "string", **count_fields}
    )


def _collect_outcomes(checks_df: DataFrame) -> list[CheckOutcome]:
    rows = checks_df.select(*CheckOutcome._fields).collect()
    outcomes = sorted(CheckOutcome(*row) for row in rows)
    for model, check_name, failures, status, _ in outcomes:
        level = logging.WARNING if failures else logging.INFO
        log.log(level, "%s %s: %s, %d failures", model, check_name, status, failures)
    return outcomes


def _replace_marts(
    warehouse: Warehouse, marts: Collection[str], totals: DataFrame, zones: DataFrame
) -> None:
    def replace_mart(mart: str) -> None:
        if mart == "daily_summary":
            warehouse.daily.replace(summaries.daily_summary(totals))
        elif mart == "hourly_patterns":
            warehouse.hourly.replace(summaries.hourly_patterns(totals))
        else:
            warehouse.zone_totals.replace(zone_totals(totals))
            rebuild_zone_table(warehouse, zones)
        _publish_mart(warehouse, mart)

    run_concurrently(warehouse.spark, [partial(replace_mart, mart) for mart in marts])


def _publish_mart(warehouse: Warehouse, mart: str) -> None:
    spark = warehouse.spark
    spark.sql(
        f"CREATE OR REPLACE GLOBAL TEMP VIEW {mart} AS {_build_mart_sql(warehouse, mart)}"
    )
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {mart} AS TABLE {global_temp_db}.{mart}")


def _build_mart_sql(warehouse: Warehouse, mart: str) -> str:
    """Build SQL that re-lists a mart's files on every read.

    If the mart has no files, the query returns an empty result with the mart's schema.
    """
    table = (
        warehouse.zone_analysis if mart == "zone_analysis" else warehouse.by_month[mart]
    )
    if table.read().inputFiles():
        return table.as_query()
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in table.schema.items()
    )
    return f"SELECT {', '.join(null_exprs)} WHERE false"
