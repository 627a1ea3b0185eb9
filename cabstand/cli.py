"""The command line: one subcommand per job. The exit status is 1 if a job or a check fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cabstand.catalog import QUERIES
from cabstand.marts.comparison import compare_candidate
from cabstand.marts.summaries import MARTS
from cabstand.months import month_range
from cabstand.plans import build, catch_up, corrections, deploy, incremental, ingest
from cabstand.quality.raw_audits import source_freshness
from cabstand.quality.suite import violations
from cabstand.rules import DEFAULT_RULES, CleaningRules
from cabstand.session import session_builder
from cabstand.sources.compaction import TARGET_BYTES, compact
from cabstand.sources.landing import Landing
from cabstand.sources.publications import NoMonthAvailable, build_upload_log
from cabstand.sources.warehouse import Warehouse
from cabstand.sources.zone_csv import parse_zones, read_csv_lines
from cabstand.streaming.intake import LandingWatcher

log = logging.getLogger("cabstand")

Args = argparse.Namespace
# Commands that run data quality checks return their outcomes.
Command = Callable[[SparkSession, Args], Sequence[build.CheckOutcome] | None]

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        outcomes = args.command(spark or session_builder().getOrCreate(), args)
    except (ValueError, FileNotFoundError, NoMonthAvailable) as error:
        log.error("%s", error)
        return 1
    return int(any(outcome.failures for outcome in outcomes or ()))


def _setup(spark: SparkSession, args: Args) -> Sequence[build.CheckOutcome]:
    """Fill a new warehouse from the zone CSV and all landed files, then build and check it."""
    landing = Landing.in_folder(spark, args.landing)
    zone_csv = read_csv_lines(spark, args.csv)
    return build.bootstrap_warehouse(
        _create_warehouse(spark, args), landing, zone_csv, args.run_at
    )


def _zones(spark: SparkSession, args: Args) -> None:
    """Replace the zone lookup with a CSV file."""
    ingest.load_zones(_create_warehouse(spark, args), read_csv_lines(spark, args.csv))


def _ingest(spark: SparkSession, args: Args) -> None:
    """Load the month of --year and --month, or the --last-available, and update stored tables."""
    warehouse = _create_warehouse(spark, args)
    outcome = ingest.ingest(
        warehouse.raw,
        Landing.in_folder(spark, args.landing),
        args.run_at,
        year=args.year,
        month=args.month,
        last_available_in=_list_uploads(spark, args) if args.last_available else None,
    )
    incremental.refresh_for_months(warehouse, [outcome.file_month])


def _backfill(spark: SparkSession, args: Args) -> None:
    """Load the delivered months of a range that are not loaded yet, and update stored tables."""
    landing = Landing.in_folder(spark, args.landing)
    months = month_range(args.first, args.last)
    warehouse = _create_warehouse(spark, args)
    ingest.ingest_months(warehouse.raw, landing, months, args.run_at)
    incremental.refresh_for_months(warehouse, months)


def _build(spark: SparkSession, args: Args) -> Sequence[build.CheckOutcome] | None:
    """Rebuild the summary tables; with --checks, only if the clean layer passes its checks."""
    warehouse = _create_warehouse(spark, args)
    raw_df = warehouse.raw.read()
    zones_df = warehouse.zones.read()
    if args.checks:
        return build.build_with_checks(warehouse, raw_df, zones_df)
    build.build(warehouse, raw_df, zones_df, args.models)
    return None


def _store_clean(spark: SparkSession, args: Args) -> None:
    """Store the clean layer as a table by pickup date, which later loads keep current."""
    incremental.store_clean_trips(_create_warehouse(spark, args))


def _update(spark: SparkSession, args: Args) -> None:
    """Refresh only those dates of the stored tables on which the named loaded months have trips."""
    incremental.refresh_for_months(_create_warehouse(spark, args), args.months)


def _refresh(spark: SparkSession, args: Args) -> Sequence[build.CheckOutcome]:
    """The monthly run: load the last available month, rebuild every layer, report the checks."""
    warehouse = _create_warehouse(spark, args)
    landing = Landing.in_folder(spark, args.landing)
    return build.monthly_refresh(
        warehouse, landing, _list_uploads(spark, args), args.run_at
    )


def _catch_up(spark: SparkSession, args: Args) -> None:
    """Load every pending or reissued month, and refresh only what those loads touch."""
    warehouse = _create_warehouse(spark, args)
    landing = Landing.in_folder(spark, args.landing)
    catch_up.catch_up(warehouse, landing, _list_uploads(spark, args), args.run_at)


def _deploy(spark: SparkSession, args: Args) -> None:
    """Publish the clean view and the summary tables in the catalog, for one environment."""
    deploy.deploy(_create_warehouse(spark, args), args.target, args.user)


def _compare(spark: SparkSession, args: Args) -> None:
    """Show what other limits or another zone CSV would change in the stored summary tables."""
    warehouse = _create_warehouse(spark, args)
    rules = replace(warehouse.rules, max_km=args.max_km, max_minutes=args.max_minutes)
    zones_df = (
        parse_zones(read_csv_lines(spark, args.csv))
        if args.csv
        else warehouse.zones.read()
    )
    marts = [args.rows] if args.rows else MARTS
    stored_marts = {mart: build.read_model(warehouse, mart) for mart in marts}
    comparison = compare_candidate(stored_marts, warehouse.raw.read(), zones_df, rules)
    _write_or_show(
        comparison.differences(args.rows) if args.rows else comparison.summary(),
        args.output,
    )


def _compact(spark: SparkSession, args: Args) -> None:
    """Merge the small files of a stored trip table, and leave compact partitions as they are."""
    compact(getattr(_create_warehouse(spark, args), args.table), args.target_mib << 20)


def _check(spark: SparkSession, args: Args) -> Sequence[build.CheckOutcome]:
    """Run the checks on what has been built, and store their report."""
    warehouse = _create_warehouse(spark, args)
    outcomes = build.run_checks(build.publish_model_views(warehouse, args.models))
    build.store_quality_report(warehouse, outcomes)
    return outcomes


def _violations(spark: SparkSession, args: Args) -> None:
    """Show the rows that violate one check."""
    model_df = build.publish_model_views(_create_warehouse(spark, args), [args.model])[
        args.model
    ]
    _write_or_show(violations(args.model, args.check, model_df), args.output)


def _freshness(spark: SparkSession, args: Args) -> None:
    """Warn, without failing, if the newest load is too old."""
    report = source_freshness(
        _create_warehouse(spark, args).raw.read(), [args.run_at]
    ).first()
    level = logging.WARNING if report.status == "warn" else logging.INFO
    log.log(
        level, "freshness %s: last loaded at %s", report.status, report.last_loaded_at
    )


def _reload(spark: SparkSession, args: Args) -> None:
    """Replace a loaded month with its reissued file."""
    landing = Landing.in_folder(spark, args.landing)
    corrections.reload_month(
        _create_warehouse(spark, args), landing, args.month, args.run_at
    )


def _rollback(spark: SparkSession, args: Args) -> None:
    """Undo the load of a given time, and show the trips deleted or restored."""
    _write_or_show(
        corrections.rollback_load(_create_warehouse(spark, args), args.loaded_at),
        args.output,
    )


def _watch(spark: SparkSession, args: Args) -> None:
    """Load monthly files as they appear in the landing folder."""
    watcher = LandingWatcher(_create_warehouse(spark, args), args.landing)
    watcher.start(watcher.arrivals(), args.every).awaitTermination()


def _query(spark: SparkSession, args: Args) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def _create_warehouse(spark: SparkSession, args: Args) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, CleaningRules(args.first_pickup, args.last_pickup)
    )


def _list_uploads(spark: SparkSession, args: Args) -> DataFrame:
    if args.uploads:
        return spark.read.parquet(args.uploads)
    return build_upload_log(spark, args.landing)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _build_parser() -> argparse.ArgumentParser:
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    month_kwargs = {"type": _parse_month, "metavar": "YYYY-MM"}
    options = {
        "--warehouse": {"required": True, "help": "where the tables are kept"},
        "--first-pickup": {
            **time_kwargs,
            "default": DEFAULT_RULES.first_pickup,
            "help": "period start",
        },
        "--last-pickup": {
            **time_kwargs,
            "default": DEFAULT_RULES.last_pickup,
            "help": "period end",
        },
        "--landing": {"required": True, "help": "the folder of monthly files"},
        "--run-at": {
            **time_kwargs,
            "default": datetime.now(),
            "help": "run and load time; default: now",
        },
        "--uploads": {
            "help": "the publisher's upload log; default: list the landing folder"
        },
        "--csv": {"required": True, "help": "the zone lookup as a CSV file"},
        "--models": {"nargs": "+", "choices": build.MODELS, "default": build.MODELS},
        "--output": {
            "help": "a new folder for all rows as Parquet; default: show the first rows"
        },
    }
    warehouse_flags = ("--warehouse", "--first-pickup", "--last-pickup")
    ingest_flags = (*warehouse_flags, "--landing", "--run-at")

    parser = argparse.ArgumentParser(prog="cabstand", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *flags: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
        return subparser

    add_command("setup", _setup, *ingest_flags, "--csv")
    add_command("zones", _zones, *warehouse_flags, "--csv")
    command_parser = add_command("ingest", _ingest, *ingest_flags, "--uploads")
    command_parser.add_argument("--year", type=int)
    command_parser.add_argument("--month", type=int)
    command_parser.add_argument("--last-available", action="store_true")
    command_parser = add_command("backfill", _backfill, *ingest_flags)
    command_parser.add_argument("first", **month_kwargs)
    command_parser.add_argument("last", **month_kwargs)
    exclusive_group = add_command(
        "build", _build, *warehouse_flags
    ).add_mutually_exclusive_group()
    exclusive_group.add_argument("--models", **options["--models"])
    exclusive_group.add_argument("--checks", action="store_true")
    add_command("store-clean", _store_clean, *warehouse_flags)
    add_command("update", _update, *warehouse_flags).add_argument(
        "months", nargs="+", **month_kwargs
    )
    add_command("refresh", _refresh, *ingest_flags, "--uploads")
    add_command("catch-up", _catch_up, *ingest_flags, "--uploads")
    command_parser = add_command("deploy", _deploy, *warehouse_flags)
    command_parser.add_argument("--target", choices=deploy.NAMESPACES, default="dev")
    command_parser.add_argument(
        "--user", default="dev", help="whose development environment it is"
    )
    command_parser = add_command("compare", _compare, *warehouse_flags, "--output")
    command_parser.add_argument("--max-km", type=float, default=DEFAULT_RULES.max_km)
    command_parser.add_argument(
        "--max-minutes", type=int, default=DEFAULT_RULES.max_minutes
    )
    command_parser.add_argument(
        "--csv", help="the candidate's zone lookup; default: the stored one"
    )
    command_parser.add_argument(
        "--rows", choices=MARTS, help="show this table's differing rows"
    )
    command_parser = add_command("compact", _compact, *warehouse_flags)
    command_parser.add_argument("table", choices=("raw", "clean", "latest"))
    command_parser.add_argument(
        "--target-mib", type=int, default=TARGET_BYTES >> 20, help="file size"
    )
    add_command("check", _check, *warehouse_flags, "--models")
    command_parser = add_command(
        "violations", _violations, *warehouse_flags, "--output"
    )
    command_parser.add_argument("model", choices=build.MODELS)
    command_parser.add_argument("check")
    add_command("freshness", _freshness, *warehouse_flags, "--run-at")
    add_command("reload", _reload, *ingest_flags).add_argument("month", **month_kwargs)
    add_command("rollback", _rollback, *warehouse_flags, "--output").add_argument(
        "loaded_at", **time_kwargs
    )
    command_parser = add_command("watch", _watch, *warehouse_flags, "--landing")
    command_parser.add_argument(
        "--every", help='such as "10 minutes"; default: catch up and stop'
    )
    command_parser = add_command("query", _query, "--output")
    command_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    return parser
