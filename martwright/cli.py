"""Command-line interface: load staging and the warehouse, or run a job by name."""

import argparse
import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import JOB_GROUPS, JOBS, WAREHOUSE_REPORTS
from martwright.model.staging import FEEDS
from martwright.operators.history import StaleSnapshotError
from martwright.plans.audit import LOAD_AUDIT
from martwright.plans.end_to_end import run_cycle
from martwright.plans.feed_load import load_feed
from martwright.plans.late_extracts import load_delivery
from martwright.plans.rejects import retry_rejects
from martwright.plans.staging_refresh import (
    LOAD_ORDER,
    Sources,
    create_staging_tables,
    refresh_staging,
)
from martwright.plans.warehouse_load import InvalidWarehouseError, load_warehouse
from martwright.session import build_session
from martwright.sources.csv_files import CsvFiles, MalformedFileError, read_typed_csv
from martwright.sources.landing import Landing
from martwright.sources.staged import StagedTables
from martwright.storage.inspection import reset_and_report
from martwright.storage.namespace import Namespace

log = logging.getLogger(__name__)

_MAX_SHOW_ROWS = 50
_EXIT_REJECTED = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 if the data was rejected."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command in (_refresh_staging, _run_cycle):
        provided_sources = [name for name in LOAD_ORDER if getattr(options, name)]
        if len(provided_sources) != (0 if options.landing else len(LOAD_ORDER)):
            parser.error("give either --landing or the locations of all six sources")
    if (
        options.command is _run_job
        and options.warehouse
        and options.job not in WAREHOUSE_REPORTS
    ):
        parser.error(f"{options.job} needs --landing")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (InvalidWarehouseError, MalformedFileError, StaleSnapshotError) as error:
        log.error("nothing was published: %s", error)
        return _EXIT_REJECTED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    parser.add_argument(
        "--staging-name",
        default="staging",
        help="catalog database of the staging tables",
    )
    parser.add_argument(
        "--warehouse-name",
        default="warehouse",
        help="catalog database of the warehouse",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in folder_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return subparser

    add_command("create-staging", _create_staging, "staging")
    add_command("reset-staging", _reset_staging, "staging")

    refresh_parser = add_command("refresh-staging", _refresh_staging, "staging")
    refresh_parser.add_argument(
        "--resume",
        action="store_true",
        help="go on with the last refresh if it never finished",
    )
    cycle_parser = add_command("run-cycle", _run_cycle, "staging", "warehouse")
    for command_parser in (refresh_parser, cycle_parser):
        command_parser.add_argument(
            "--landing",
            metavar="FOLDER",
            help="read all six sources from a landing folder",
        )
        for name in LOAD_ORDER:
            kind = (
                "CSV file, folder or glob"
                if name in FEEDS
                else "SQLite file or JDBC URL"
            )
            command_parser.add_argument(
                f"--{name.replace('_', '-')}", metavar="LOCATION", help=kind
            )
        command_parser.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("STAGING", "SOURCE"),
            help="map a table's name",
        )

    feed_parsers = add_command("append-feed", _append_feed, "staging"), add_command(
        "check-feed", _check_feed
    )
    for command_parser in feed_parsers:
        command_parser.add_argument("feed", choices=FEEDS)
        command_parser.add_argument("files", help="CSV file, folder or glob")
    for command_parser in (refresh_parser, cycle_parser, *feed_parsers):
        command_parser.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks in quoted CSV fields",
        )

    warehouse_parser = add_command("load-warehouse", _load_warehouse, "warehouse")
    source_group = warehouse_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--staging", metavar="FOLDER", help="take in the current contents of staging"
    )
    source_group.add_argument(
        "--landing",
        metavar="FOLDER",
        help="take in the dated extracts of a landing folder",
    )
    kind = warehouse_parser.add_mutually_exclusive_group()
    for flag, load_fn, help_text in (
        (
            "--delivery",
            load_delivery,
            "keep the newest extracts, so that a later delivery can complete their day",
        ),
        (
            "--retry-rejects",
            retry_rejects,
            "only take in new members and admit the stored rejects that now fit",
        ),
    ):
        kind.add_argument(
            flag,
            dest="load",
            action="store_const",
            const=load_fn,
            default=load_warehouse,
            help=help_text,
        )
    default_date_help = {
        cycle_parser: "today",
        warehouse_parser: "today for staging, and the newest extract for a landing folder",
    }
    for command_parser, date_help in default_date_help.items():
        command_parser.add_argument(
            "--load-date",
            type=datetime.date.fromisoformat,
            metavar="YYYY-MM-DD",
            help=f"by default {date_help}",
        )

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", metavar="FOLDER")
    source_group.add_argument(
        "--warehouse", metavar="FOLDER", help=f"only for {', '.join(WAREHOUSE_REPORTS)}"
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    return parser


def _get_staging_namespace(
    spark: SparkSession, options: argparse.Namespace
) -> Namespace:
    return Namespace(spark, options.staging_name, options.staging)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Namespace:
    return Namespace(spark, options.warehouse_name, options.warehouse)


def _get_sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    if options.landing:
        return Sources.landed(spark, options.landing)
    return Sources.at(spark, vars(options), dict(options.table), options.multi_line)


def _show(df: DataFrame) -> None:
    df.show(_MAX_SHOW_ROWS, truncate=60)


def _create_staging(options: argparse.Namespace) -> None:
    """Create any missing staging tables."""
    create_staging_tables(_get_staging_namespace(build_session(), options))


def _reset_staging(options: argparse.Namespace) -> None:
    """Truncate all staging tables."""
    _show(reset_and_report(_get_staging_namespace(build_session(), options)))


def _refresh_staging(options: argparse.Namespace) -> int:
    """Fully refresh all staging tables from the three databases and the three feeds."""
    spark = build_session()
    result = refresh_staging(
        _get_sources(spark, options),
        _get_staging_namespace(spark, options),
        resume=options.resume,
    )
    _show(
        result.run.recorded(LOAD_AUDIT)
        .filter("table_name IS NOT NULL")
        .orderBy("source", "table_name")
    )
    return _EXIT_REJECTED if result.failed_source else 0


def _append_feed(options: argparse.Namespace) -> None:
    """Append a feed's new files to its staging table."""
    spark = build_session()
    load_feed(
        _get_staging_namespace(spark, options),
        FEEDS[options.feed],
        CsvFiles(spark, options.files, options.multi_line),
    )


def _check_feed(options: argparse.Namespace) -> None:
    """Preview a feed's files as typed rows without loading them, or report the first error."""
    _show(
        read_typed_csv(
            build_session(), options.files, FEEDS[options.feed], options.multi_line
        )
    )


def _load_warehouse(options: argparse.Namespace) -> None:
    """Build or refresh the warehouse."""
    spark = build_session()
    if options.landing:
        source = Landing(spark, options.landing)
    else:
        source = StagedTables(
            _get_staging_namespace(spark, options),
            options.load_date or datetime.date.today(),
        )
    _show(
        options.load(source, _warehouse(spark, options), options.load_date).orderBy(
            "table_name"
        )
    )


def _run_cycle(options: argparse.Namespace) -> int:
    """Refresh staging, then load the warehouse if no source was rejected."""
    spark = build_session()
    load_date = options.load_date or datetime.date.today()
    result = run_cycle(
        _get_sources(spark, options),
        _get_staging_namespace(spark, options),
        _warehouse(spark, options),
        load_date,
    )
    _show(result.tables.orderBy("layer", "table_name"))
    return _EXIT_REJECTED if result.failed_source else 0


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that can be run by name."""
    lines = []
    for group, jobs in JOB_GROUPS.items():
        lines += [
            group,
            *(f"  {job.__name__:32}{job.__doc__.splitlines()[0]}" for job in jobs),
        ]
    print("\n".join([*lines, ""]), end="")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on a landing folder or the warehouse, and write its result or show the first rows."""
    spark = build_session()
    result_df = JOBS[options.job](spark, options.landing or _warehouse(spark, options))
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)
