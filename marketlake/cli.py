"""Command-line interface. Each command is a job that a scheduler can run; `--help` lists them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from marketlake.catalogue import Query, discover_queries
from marketlake.functions.times import utc
from marketlake.ingest.bronze import NO_LOOKBACK, Bronze, OutOfOrderLoadError
from marketlake.metrics.dashboard import compute_tile_data
from marketlake.metrics.view import UnknownNameError
from marketlake.plans.build import build_warehouse
from marketlake.plans.gate import GateReport, run_gate
from marketlake.plans.history import APPLIED
from marketlake.plans.refresh import refresh
from marketlake.plans.register import FAILED, attach, register_bronze, sync_bronze
from marketlake.plans.release import release
from marketlake.plans.warehouse import Warehouse
from marketlake.quality.freshness import freshness_at
from marketlake.session import build_session
from marketlake.sources.feeds import EVENTS, LISTINGS, TRANSACTIONS, Feed
from marketlake.sources.landing import Landing
from marketlake.storage.lock import AlreadyRunningError
from marketlake.streaming.ingest import PageIngestion
from marketlake.streaming.job import read_file_stream
from marketlake.streaming.listings import CurrentListings, PriceHistory
from marketlake.streaming.totals import DailySalesByCategory, HourlyEngagement

SUCCEEDED, CHECK_FAILED, REFUSED = 0, 1, 2

log = logging.getLogger("marketlake")

_MAINTAINED_TABLES = {
    "current-listings": (CurrentListings, [LISTINGS]),
    "price-history": (PriceHistory, [LISTINGS]),
    "hourly-engagement": (HourlyEngagement, [EVENTS]),
    "daily-sales": (DailySalesByCategory, [TRANSACTIONS, LISTINGS]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a check failed, 2 if the request was rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(build_session(), args) or SUCCEEDED
    except (
        AlreadyRunningError,
        FileNotFoundError,
        OutOfOrderLoadError,
        UnknownNameError,
    ) as error:
        log.error("%s", error)
        return REFUSED


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load newly landed pages into bronze."""
    bronze = Bronze(spark, args.bronze)
    load_ids = bronze.ingest(_open_landing(spark, args), args.lookback)
    load_log = bronze.load_log()
    _write_or_show(
        load_log.filter(load_log.load_id.isin(load_ids)).orderBy("load_id", "feed"),
        args,
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> int:
    """Register the bronze directories as catalog tables."""
    registrations = register_bronze(_open_warehouse(spark, args))
    for table, status, detail in registrations:
        print(f"{table}: {status} ({detail})")
    return (
        CHECK_FAILED
        if any(registration.status == FAILED for registration in registrations)
        else SUCCEEDED
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in each bronze date partition."""
    bronze = Bronze(spark, args.bronze)
    if not bronze.folder.exists():
        raise FileNotFoundError(f"Nothing has been loaded at {args.bronze}")
    for feed, dates in bronze.compact().items():
        print(f"{feed}: {len(dates)} dates rewritten")


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build silver, the snapshot, gold and the metric views from bronze, and show the assertion results."""
    warehouse = _open_warehouse(spark, args)
    with warehouse.exclusively():
        prior_versions = warehouse.extract_outcomes.versions()
        assertion_results = build_warehouse(warehouse, args.at, _read_runs(spark, args))
    _write_or_show(
        assertion_results.orderBy("status", "model", "column_name", "rule"), args
    )
    return _report_extract_failures(warehouse, prior_versions)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest every load that has landed since the last refresh and rebuild the warehouse."""
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    prior_versions = warehouse.extract_outcomes.versions()
    load_ids = refresh(
        warehouse,
        _open_landing(spark, args),
        _read_runs(spark, args),
        args.lookback,
        args.build_once,
    )
    print(f"Refreshed loads: {', '.join(map(str, load_ids)) or 'none'}")
    return _report_extract_failures(warehouse, prior_versions)


def _run_quality_gate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and test all models in a temporary namespace; fail if they are not releasable."""
    warehouse = _open_warehouse(spark, args)
    sync_bronze(warehouse)
    return _report_check_results(run_gate(warehouse), "May be released")


def _release(spark: SparkSession, args: argparse.Namespace) -> int:
    """Quarantine records that fail an assertion, then publish silver and gold from the rest if checks pass."""
    warehouse = _open_warehouse(spark, args)
    with warehouse.exclusively():
        sync_bronze(warehouse)
        return _report_check_results(release(warehouse), "Released")


def _check_freshness(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check feed freshness; fail if any feed exceeds its error threshold."""
    results = freshness_at(
        _open_warehouse(spark, args).bronze.read, [args.at]
    ).collect()
    for result in results:
        age = (
            "no data"
            if result.age_seconds is None
            else f"{result.age_seconds / 3600:.1f} hours old"
        )
        print(f"{result.feed}: {result.status} ({age})")
    return (
        CHECK_FAILED
        if any(result.status == "error" for result in results)
        else SUCCEEDED
    )


def _query_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query a published metric view for measures grouped by dimensions."""
    filters: dict[str, list[str]] = {}
    for dimension, value in args.where:
        filters.setdefault(dimension, []).append(value)
    result = attach(_open_warehouse(spark, args)).metrics.query(
        args.view, args.by, args.measures, filters
    )
    _write_or_show(result.orderBy(*args.by) if args.by else result, args)


def _compute_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the data for all dashboard tiles from gold."""
    _write_or_show(
        compute_tile_data(attach(_open_warehouse(spark, args))).orderBy(
            "tile", "label"
        ),
        args,
    )


def _list_obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories that a retention job can delete."""
    warehouse = _open_warehouse(spark, args)
    with warehouse.exclusively():
        for folder in warehouse.obsolete():
            print(folder)


def _stream_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that appends landed pages to per-feed tables."""
    PageIngestion(spark, args.target).start(
        _open_landing(spark, args).stream(), interval=args.every
    ).awaitTermination()


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that keeps a table up to date from bronze."""
    job_class, feeds = _MAINTAINED_TABLES[args.table]
    job = job_class(spark, args.target)
    bronze = Bronze(spark, args.bronze)

    def read_bronze_stream(feed: Feed) -> DataFrame:
        if not bronze.table(feed).location().exists():
            raise FileNotFoundError(f"No {feed.name} have been loaded at {args.bronze}")
        return read_file_stream(
            spark, bronze.table(feed).location(), feed.bronze_schema
        )

    job.start(*map(read_bronze_stream, feeds), interval=args.every).awaitTermination()
    _write_or_show(job.read(), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of raw tables."""
    query = discover_queries()[args.name]
    _write_or_show(
        query(
            spark,
            args.data,
            **{name: getattr(args, name) for name in _get_query_options(query)},
        ),
        args,
    )


def _report_extract_failures(
    warehouse: Warehouse, prior_versions: Sequence[int]
) -> int:
    """Print the full extracts this run rejected or found incomplete; return `CHECK_FAILED` if there are any."""
    outcomes = warehouse.extract_outcomes
    entries = [
        outcomes.note(version) for version in outcomes.versions()[len(prior_versions) :]
    ]
    failures = [entry for entry in entries if entry["outcome"] != APPLIED]
    for entry in failures:
        print(
            "The full extract of load {load_id} is {outcome}: {reason}".format(**entry)
        )
    return CHECK_FAILED if failures else SUCCEEDED


def _report_check_results(report: GateReport, success_message: str) -> int:
    for model, status, failed_assertions, _ in report.verdicts:
        print(
            f"{model}: {status}"
            + (f" {failed_assertions} of its assertions" if failed_assertions else "")
        )
    print(success_message if report.releasable else "May not be released")
    return SUCCEEDED if report.releasable else CHECK_FAILED


def _read_runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.runs) if args.runs else None


def _get_query_options(query: Query) -> dict[str, str | int | None]:
    """Return the query parameters that can be exposed as CLI options, with their defaults."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if isinstance(default, str | int | None)
    }


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse.existing(spark, args.warehouse, args.prefix)


def _open_landing(spark: SparkSession, args: argparse.Namespace) -> Landing:
    landing = Landing(spark, args.landing, args.landing_format)
    if not landing.folder.exists():
        raise FileNotFoundError(f"There is no landing folder at {args.landing}")
    return landing


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def _hours(text: str) -> timedelta:
    if float(text) < 0:
        raise argparse.ArgumentTypeError("must not be negative")
    return timedelta(hours=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected DIMENSION=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    warehouse, bronze, landing, lookback, runs, run_time, streaming, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="location of the warehouse"
    )
    warehouse.add_argument(
        "--prefix",
        default="",
        help="put before the namespace names bronze, silver and gold",
    )
    bronze.add_argument(
        "--bronze",
        required=True,
        help="location of the bronze tables, such as WAREHOUSE/bronze",
    )
    landing.add_argument(
        "--landing", required=True, help="location of the landed pages"
    )
    landing.add_argument(
        "--landing-format", choices=["parquet", "json"], default="parquet"
    )
    lookback.add_argument(
        "--lookback",
        type=_hours,
        default=NO_LOOKBACK,
        metavar="HOURS",
        help="also take records this far behind",
    )
    runs.add_argument(
        "--runs",
        help="Parquet table of load_id and started_at; default: a load's first arrival",
    )
    run_time.add_argument(
        "--at",
        type=utc,
        default=datetime.now(timezone.utc),
        help="ISO time of the run; default now",
    )
    streaming.add_argument(
        "--target", required=True, help="location of the job's tables and checkpoint"
    )
    streaming.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; default: catch up',
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="rows to print without --output",
    )

    parser = argparse.ArgumentParser(
        prog="marketlake", description="A marketplace data warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _ingest, landing, bronze, lookback, output)
    add_command("register", _register, warehouse)
    add_command("compact", _compact, bronze)
    add_command("build", _build, warehouse, runs, run_time, output)

    refresh_cmd = add_command("refresh", _refresh, warehouse, landing, lookback, runs)
    refresh_cmd.add_argument(
        "--build-once",
        action="store_true",
        help="rebuild gold only after the last new load",
    )

    add_command("gate", _run_quality_gate, warehouse)
    add_command("release", _release, warehouse)
    add_command("freshness", _check_freshness, warehouse, run_time)

    metric_cmd = add_command("metric", _query_metrics, warehouse, output)
    metric_cmd.add_argument("view")
    metric_cmd.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metric_cmd.add_argument("--measures", nargs="+", default=[], metavar="MEASURE")
    metric_cmd.add_argument(
        "--where",
        nargs="+",
        default=[],
        type=_parse_key_value,
        metavar="DIMENSION=VALUE",
    )

    add_command("dashboard", _compute_dashboard, warehouse, output)
    add_command("obsolete", _list_obsolete, warehouse)
    add_command("stream-pages", _stream_pages, landing, streaming)
    add_command("maintain", _maintain, bronze, streaming, output).add_argument(
        "table", choices=_MAINTAINED_TABLES
    )

    queries = add_command("query", _run_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in discover_queries().items():
        summary = inspect.getdoc(query).splitlines()[0]
        cmd = queries.add_parser(
            name, parents=[output], help=summary.replace("%", "%%"), description=summary
        )
        cmd.add_argument("--data", required=True, help="folder of raw tables")
        for arg, default in _get_query_options(query).items():
            arg_type = int if isinstance(default, int) else str
            cmd.add_argument(
                f"--{arg.replace('_', '-')}",
                type=arg_type,
                default=default,
                help=f"default: {default}",
            )
    return parser
