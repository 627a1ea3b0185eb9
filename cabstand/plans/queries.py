"""End-to-end warehouse jobs that run on a directory of input tables.

The input directory is read-only. Tables are written to `location`, or to a new temporary directory
if it is omitted. Jobs that need a persisted raw table seed it from the input `raw_trips`.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cabstand.history.loads import billing_totals_by_file
from cabstand.marts.comparison import compare_candidate
from cabstand.marts.summaries import compute_marts
from cabstand.months import month_range
from cabstand.operators.unions import union_all
from cabstand.plans import build, catch_up, corrections, deploy, incremental, ingest
from cabstand.rules import CleaningRules
from cabstand.schedule import CURRENT_RUN
from cabstand.schemas import ROUTE, ZONE_ANALYSIS
from cabstand.session import create_small_df
from cabstand.sources.dataset import Dataset
from cabstand.sources.warehouse import Warehouse
from cabstand.sources.zone_csv import parse_zones


def ingest_month(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    month: date = date(2024, 8, 1),
    loaded_at: datetime = CURRENT_RUN,
) -> DataFrame:
    """Ingest one month idempotently and return the raw rows stored for its source file."""
    dataset = Dataset(spark, data_dir)
    raw_table = Warehouse(spark, location).seed(dataset.raw_trips()).raw
    ingest.ingest(
        raw_table, dataset.landing(), loaded_at, year=month.year, month=month.month
    )
    return raw_table.read_months([month])


def ingest_last_available(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_at: datetime = CURRENT_RUN,
) -> DataFrame:
    """Ingest the latest month available at `run_at`; return the result and the table row count."""
    dataset = Dataset(spark, data_dir)
    raw_table = Warehouse(spark, location).seed(dataset.raw_trips()).raw
    result = ingest.ingest(
        raw_table, dataset.landing(), run_at, last_available_in=dataset.uploads()
    )
    result_cols = (lit(value).alias(name) for name, value in result._asdict().items())
    report = raw_table.read().select(*result_cols, count("*").alias("table_rows"))
    return report.withColumn("rows_added", col("rows_added").cast("bigint"))


def ingest_backfill(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first: date = date(2024, 1, 1),
    last: date = date(2026, 1, 1),
    loaded_at: datetime = CURRENT_RUN,
) -> DataFrame:
    """Backfill the pending months in a range and report on every month in that range."""
    dataset = Dataset(spark, data_dir)
    raw_table = Warehouse(spark, location).seed(dataset.raw_trips()).raw
    months = month_range(first, last)
    results = ingest.ingest_months(raw_table, dataset.landing(), months, loaded_at)
    return ingest.backfill_report(raw_table.read_months(months), results)


def load_zone_lookup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the zone lookup table from the CSV file, quarantining malformed lines."""
    return ingest.load_zones(
        Warehouse(spark, location), Dataset(spark, data_dir).zone_csv()
    )


def build_marts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    models: Collection[str] = build.MODELS,
) -> DataFrame:
    """Rebuild the clean view and marts without running checks, and return totals per model."""
    dataset = Dataset(spark, data_dir)
    built = build.build(
        Warehouse(spark, location), dataset.divided_trips(), dataset.zones(), models
    )
    return build.describe_models(built)


def build_with_checks(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and validate each layer in order, skipping the marts if the clean layer fails."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    results = build.build_with_checks(
        warehouse, dataset.divided_trips(), dataset.zones()
    )
    return build.describe_checked_build(spark, results)


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_at: datetime = CURRENT_RUN,
) -> DataFrame:
    """Run the scheduled ingest, rebuild and checks, and return the stored `daily_summary`."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location).seed(dataset.raw_trips(), dataset.zones())
    build.monthly_refresh(warehouse, dataset.landing(), dataset.uploads(), run_at)
    return build.read_model(warehouse, "daily_summary")


def setup_from_scratch(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_at: datetime = CURRENT_RUN,
) -> DataFrame:
    """Bootstrap an empty warehouse from files and return `zone_analysis` (empty if not built)."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    results = build.bootstrap_warehouse(
        warehouse, dataset.landing(), dataset.zone_csv(), run_at
    )
    if all(result.model != "zone_analysis" for result in results):
        return create_small_df(spark, [], ZONE_ANALYSIS)
    return build.read_model(warehouse, "zone_analysis")


def incremental_clean_trips(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    loaded_at: datetime = CURRENT_RUN,
) -> DataFrame:
    """Upsert all landing files into the stored clean table by date, and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location).seed(dataset.raw_trips(), dataset.zones())
    if not warehouse.clean.is_built():
        incremental.store_clean_trips(warehouse)
    landing = dataset.landing()
    incremental.apply_load(
        warehouse, landing.read_as_raw(landing.months, loaded_at), loaded_at
    )
    return warehouse.clean.read()


def incremental_marts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    month: date = date(2025, 12, 1),
    loaded_at: datetime = CURRENT_RUN,
) -> DataFrame:
    """Merge a new month's file into the stored marts and return `hourly_patterns`."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location).seed(dataset.raw_trips(), dataset.zones())
    build.build_missing_marts(warehouse)
    incremental.apply_load(
        warehouse, dataset.landing().read_as_raw([month], loaded_at), loaded_at
    )
    return build.read_model(warehouse, "hourly_patterns")


def catch_up_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_at: datetime = CURRENT_RUN,
) -> DataFrame:
    """Load all pending and reissued months, refresh affected data, and return `daily_summary`."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location).seed(dataset.raw_trips(), dataset.zones())
    if not warehouse.clean.is_built():
        incremental.store_clean_trips(warehouse)
    build.build_missing_marts(warehouse)
    catch_up.catch_up(warehouse, dataset.landing(), dataset.uploads(), run_at)
    return build.read_model(warehouse, "daily_summary")


def deploy_environments(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    user: str = "dev",
    loaded_at: datetime = CURRENT_RUN,
) -> DataFrame:
    """Deploy prod, preprod and dev with loads in between; return totals read by a new session."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location).seed(dataset.raw_trips(), dataset.zones())
    environments = [deploy.deploy(warehouse, "prod")]
    for target, month in (("preprod", date(2025, 12, 1)), ("dev", date(2024, 8, 1))):
        ingest.ingest(
            warehouse.raw,
            dataset.landing(),
            loaded_at,
            year=month.year,
            month=month.month,
        )
        environments.append(deploy.deploy(warehouse, target, user))
    reader_session = spark.newSession()
    totals = union_all(
        deploy.describe_published(reader_session, env) for env in environments
    )
    return create_small_df(spark, totals.collect(), dict(totals.dtypes))


def compare_builds(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = CleaningRules(max_km=32.0, max_minutes=71),
) -> DataFrame:
    """Diff the baseline against a build using `rules` and the CSV lookup, per mart and column."""
    dataset = Dataset(spark, data_dir)
    raw = dataset.divided_trips()
    new_zones = parse_zones(dataset.zone_csv())
    return compare_candidate(
        compute_marts(raw, dataset.zones()), raw, new_zones, rules
    ).summary()


def reload_month(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    month: date = date(2025, 11, 1),
    loaded_at: datetime = CURRENT_RUN,
) -> DataFrame:
    """Replace a loaded month with its reissued file and return raw totals per source file."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location).seed(dataset.raw_trips())
    corrections.reload_month(warehouse, dataset.landing(), month, loaded_at)
    return billing_totals_by_file(warehouse.raw.read())


def rollback_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Roll back the input's latest load in the warehouse; return the deleted or restored trips."""
    raw = Dataset(spark, data_dir).raw_trips()
    warehouse = Warehouse(spark, location).seed(raw)
    if not warehouse.latest.is_built():
        incremental.store_latest_trips(warehouse)
    return corrections.rollback_load(
        warehouse, corrections.get_latest_load_time(raw) or datetime.min
    )


def zone_lookup_update(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the CSV file into the zone lookup table and return the changes with trip counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    if not warehouse.zones.exists():
        warehouse.zones.replace(dataset.zones())
    return corrections.update_zones(
        warehouse, dataset.zone_csv(), dataset.clean_trips(*ROUTE)
    )
