"""Load, build, check and report on a warehouse from the command line."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame

from defectlens.ingest.backfill import Backfill
from defectlens.ingest.compaction import compact
from defectlens.ingest.failures import IngestError
from defectlens.ingest.lines import load_lines
from defectlens.ingest.live import FieldNames, ingest_live
from defectlens.ingest.load import load_feed, load_feed_to_database
from defectlens.ingest.settings import DEFAULTS
from defectlens.ingest.setup import initialize
from defectlens.ingest.uploads import get_file_reports_table, load_folder
from defectlens.jobs import JOBS
from defectlens.plans import build
from defectlens.plans.kpis import MART
from defectlens.plans.nightly import run_nightly
from defectlens.plans.refresh import refresh_mart
from defectlens.quality.suite import DataQualityError, SuiteResult, run_suite
from defectlens.schemas import FEEDS
from defectlens.session import get_session
from defectlens.sinks.database import raw_database_table
from defectlens.sinks.raw_table import ConstraintError
from defectlens.sinks.scratch import temporary_scratch
from defectlens.sources.http import HttpPolicy
from defectlens.sources.services import ServiceConfig
from defectlens.sources.tables import read_landed, read_table
from defectlens.streaming.replay import run_available_now
from defectlens.streaming.watch import STREAMING_JOBS, FileStreamJobs
from defectlens.warehouse import Warehouse

# Read secrets from the environment to keep them out of process listings.
TOKEN_ENV_VAR = "SOCRATA_APP_TOKEN"

_MAX_DISPLAY_ROWS = 50
_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Jobs whose output reports failures, mapped to (exception type, filter for failed rows).
_JOB_FAILURE_CHECKS = {
    "check_suite": (DataQualityError, "NOT passed"),
    "run_ingest": (IngestError, "failed_step IS NOT NULL"),
    "explain_failed_runs": (IngestError, "failed_step IS NOT NULL"),
}

Options = argparse.Namespace
Command = Callable[[Options], None]


def _with_warehouse(action: Callable[[Warehouse, Options], None]) -> Command:
    """Wrap an action that persists its output to --warehouse, so scratch data can be discarded."""

    @wraps(action)
    def command(options: Options) -> None:
        spark = get_session()
        with temporary_scratch(spark):
            action(Warehouse(spark, options.warehouse), options)

    return command


@_with_warehouse
def _init(warehouse: Warehouse, options: Options) -> None:
    """Create any missing raw tables and import existing raw rows from --data or --database."""
    existing = {}
    for feed in FEEDS:
        if options.database:
            existing[feed] = raw_database_table(
                warehouse.spark, options.database, feed
            ).read()
        elif options.data:
            existing[feed] = read_table(warehouse.spark, options.data, feed.raw_table)
    initialize(warehouse, existing)


@_with_warehouse
def _ingest(warehouse: Warehouse, options: Options) -> None:
    """Fetch and load a make's recalls and, given a model and year, that vehicle's complaints."""
    policy = HttpPolicy(requests_per_second=options.rate, user_agent=options.user_agent)
    result = ingest_live(
        warehouse,
        options.make,
        options.start_date,
        options.end_date,
        options.model,
        options.model_year,
        services=ServiceConfig(app_token=os.environ.get(TOKEN_ENV_VAR), policy=policy),
        max_pages=options.max_pages,
        open_ended=options.open_ended,
        fields=FieldNames(options.make_field, options.date_field),
    )
    result.report.show(vertical=True, truncate=False)
    result.raise_for_failures()


@_with_warehouse
def _load(warehouse: Warehouse, options: Options) -> None:
    """Upsert both landed feeds; with --commits, run a resumable backfill in that many commits."""
    for feed, records in read_landed(warehouse.spark, options.data).items():
        if options.commits:
            Backfill(warehouse, feed).run(records, options.commits)
        else:
            load_feed(warehouse, feed, records)


@_with_warehouse
def _load_files(warehouse: Warehouse, options: Options) -> None:
    """Upsert a folder of JSON array files and report each file's outcome."""
    report = load_folder(
        warehouse, options.folder, kind=_FEEDS_BY_NAME.get(options.kind)
    )
    _show(report.groupBy("outcome").count())
    print(f"each file's report is in {get_file_reports_table(warehouse).path}")


@_with_warehouse
def _load_lines(warehouse: Warehouse, options: Options) -> None:
    """Upsert a folder of JSON Lines files as --kind and record each line's outcome."""
    _show(
        load_lines(warehouse, options.folder, _FEEDS_BY_NAME[options.kind])
        .groupBy("outcome")
        .count()
    )


@_with_warehouse
def _load_sales(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the sales table used to compute complaint rates per vehicle sold."""
    sales = read_table(warehouse.spark, options.data, "vehicle_sales")
    warehouse.landing("vehicle_sales").replace(sales)


@_with_warehouse
def _load_makers(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the lookup table of manufacturer legal names used by the brand reports."""
    makers = read_table(warehouse.spark, options.data, "maker_names")
    warehouse.landing("maker_names").replace(makers)


def _load_database(options: Options) -> None:
    """Upsert both landed feeds into a database's raw tables, using one transaction per feed."""
    for feed, records in read_landed(get_session(), options.data).items():
        load_feed_to_database(
            raw_database_table(get_session(), options.database, feed), records
        )


@_with_warehouse
def _build(warehouse: Warehouse, options: Options) -> None:
    """Rebuild and publish all models from the raw tables in the warehouse or in --data."""
    if options.data:
        models = build.rebuild_from_dir(warehouse, options.data)
    else:
        models = build.rebuild(warehouse)
    _show(build.describe_models(models))


@_with_warehouse
def _refresh(warehouse: Warehouse, _: Options) -> None:
    """Incrementally refresh the mart, recomputing only rows affected by the latest loads."""
    _show(refresh_mart(warehouse).groupBy("change_type").count())
    build.publish(warehouse, [MART])


@_with_warehouse
def _check(warehouse: Warehouse, options: Options) -> None:
    """Run all data quality checks on the built models; pass --data if they were built from it."""
    _report_checks(
        run_suite(warehouse, build.publish(warehouse, data_dir=options.data))
    )


@_with_warehouse
def _nightly(warehouse: Warehouse, options: Options) -> None:
    """Load both landed feeds, rebuild the models and run the data quality checks."""
    _report_checks(
        run_nightly(warehouse, read_landed(warehouse.spark, options.data)).checks
    )


@_with_warehouse
def _compact(warehouse: Warehouse, _: Options) -> None:
    """Compact the raw tables and the mart so that reads need no join to merge past upserts."""
    for feed in FEEDS:
        compact(warehouse.raw(feed))
    for table in (
        build.get_model_table(warehouse, name) for name in (build.DAILY_COUNTS, MART)
    ):
        if table.version() and len(table.live_commits()) > 1:
            table.compact()


def _stream(options: Options) -> None:
    """Run a streaming job on the files available in --inbox; with --every, keep it running."""
    warehouse = Warehouse(get_session(), options.warehouse)
    writer = STREAMING_JOBS[options.stream](FileStreamJobs(warehouse, options.inbox))
    if options.every is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{options.every} seconds"
        ).start().awaitTermination()


def _run(options: Options) -> None:
    """Run a named job on the tables in --data; preview the result or write it to --output."""
    result = JOBS[options.job](get_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)
    if options.job in _JOB_FAILURE_CHECKS:
        error_type, condition = _JOB_FAILURE_CHECKS[options.job]
        if failure_count := result.where(condition).count():
            raise error_type(f"{options.job} reports {failure_count} failures")


def _jobs(_: Options) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _report_checks(checks: SuiteResult) -> None:
    _show(checks.report)
    checks.raise_for_failures()


_ARGUMENTS = {
    "job": dict(
        choices=JOBS, metavar="job", help="one of the names that the jobs command lists"
    ),
    "stream": dict(choices=STREAMING_JOBS),
    "--warehouse": dict(metavar="FOLDER", help="the warehouse, on shared storage"),
    "--data": dict(metavar="FOLDER", help="a folder of input tables, or a warehouse"),
    "--database": dict(
        metavar="JDBC_URL", help="a database with raw.recalls and raw.complaints"
    ),
    "--folder": dict(help="the files to load; load-files takes *.json at any depth"),
    "--kind": dict(choices=_FEEDS_BY_NAME, help="load every record as this kind"),
    "--inbox": dict(
        metavar="FOLDER", help="has a subfolder of Parquet files per input table"
    ),
    "--output": dict(metavar="FOLDER", help="a new folder for the result as Parquet"),
    "--make": dict(default=DEFAULTS["make"], help="a prefix; by default %(default)s"),
    "--start-date": dict(help=f"by default {DEFAULTS['start_date']}"),
    "--end-date": dict(help=f"by default {DEFAULTS['end_date']}"),
    "--open-ended": dict(
        action="store_true", help="let a date that isn't given set no bound"
    ),
    "--make-field": dict(
        help="the recall field that holds the make; by default probed"
    ),
    "--date-field": dict(
        help="the recall field that holds the date; by default probed"
    ),
    "--model": dict(help="needed for complaints"),
    "--model-year": dict(help="needed for complaints"),
    "--max-pages": dict(type=int, help="stop after this many pages of recalls"),
    "--rate": dict(
        type=float, default=HttpPolicy.requests_per_second, help="requests per second"
    ),
    "--user-agent": dict(default=HttpPolicy.user_agent),
    "--commits": dict(type=int),
    "--every": dict(type=int, metavar="SECONDS"),
}

# Command name -> (handler, required arguments, optional arguments).
_COMMANDS = {
    "init": (_init, "--warehouse", "--data --database"),
    "ingest": (
        _ingest,
        "--warehouse",
        "--make --start-date --end-date --open-ended --model --model-year "
        "--make-field --date-field --max-pages --rate --user-agent",
    ),
    "load": (_load, "--warehouse --data", "--commits"),
    "load-files": (_load_files, "--warehouse --folder", "--kind"),
    "load-lines": (_load_lines, "--warehouse --folder --kind", ""),
    "load-sales": (_load_sales, "--warehouse --data", ""),
    "load-makers": (_load_makers, "--warehouse --data", ""),
    "load-database": (_load_database, "--database --data", ""),
    "build": (_build, "--warehouse", "--data"),
    "refresh": (_refresh, "--warehouse", ""),
    "check": (_check, "--warehouse", "--data"),
    "nightly": (_nightly, "--warehouse --data", ""),
    "compact": (_compact, "--warehouse", ""),
    "stream": (_stream, "stream --warehouse --inbox", "--every"),
    "run": (_run, "job --data", "--output"),
    "jobs": (_jobs, "", ""),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="defectlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in required.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = True
        for argument in optional.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if a run, a write or a data quality check failed."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(options)
    except (IngestError, ConstraintError, DataQualityError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
