"""Run the warehouse and its jobs from the command line."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse import registry
from ledgerhouse.functions.dates import CENTURY_SETTING, DATE_MODES, DATES_SETTING
from ledgerhouse.ingest.loader import MAX_MALFORMED_RATIO
from ledgerhouse.ingest.replacing import compact_raw_tables
from ledgerhouse.models.catalog import MODELS
from ledgerhouse.models.staging import register_warehouse_views
from ledgerhouse.plans.daily import (
    RunStatus,
    bootstrap_from_exports,
    rebuild_models,
    run_daily,
    skip_run,
)
from ledgerhouse.plans.lease import STALE_AFTER
from ledgerhouse.session import build_session
from ledgerhouse.sources.warehouse import Warehouse
from ledgerhouse.streaming.catalog import STREAMS, start_stream

EXIT_CODES = {RunStatus.PUBLISHED: 0, RunStatus.FAILED: 3, RunStatus.BLOCKED: 4}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerhouse").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _cmd_run(arguments: Namespace) -> int:
    """Load one date's files and update all models. Exits with 3 if the run failed and 4 if it is blocked."""
    run_result = run_daily(
        _create_session(arguments),
        arguments.landing,
        arguments.warehouse,
        arguments.date,
        budget=arguments.budget,
        stale_after=timedelta(0) if arguments.take_over else STALE_AFTER,
    )
    for result in run_result.files:
        status = "accepted" if result.accepted else "refused"
        print(
            f"{result.file.source.name}: {result.records} records, {result.malformed} malformed, {status}"
        )
    print(f"{arguments.date}: {run_result.status}. {run_result.reason}".rstrip())
    return EXIT_CODES[run_result.status]


def _cmd_adopt(arguments: Namespace) -> None:
    """Bootstrap a warehouse from Parquet exports of earlier loads."""
    bootstrap_from_exports(_open_warehouse(arguments), arguments.exports)


def _cmd_rebuild(arguments: Namespace) -> None:
    """Rebuild the selected models from the current raw data, using the stored versions of all other models."""
    rebuilt = rebuild_models(
        _open_warehouse(arguments),
        arguments.models,
        arguments.dependants,
        arguments.date,
    )
    print("Rebuilt", ", ".join(name for name in MODELS if name in rebuilt))


def _cmd_skip(arguments: Namespace) -> None:
    """Skip an unfinished run to unblock later runs."""
    skip_run(_open_warehouse(arguments), arguments.date)


def _cmd_reduce(arguments: Namespace) -> None:
    """Compact the raw tables to the latest row per id, so that runs and jobs no longer scan earlier loads."""
    warehouse = _open_warehouse(arguments)
    compact_raw_tables(warehouse.raw(), warehouse)


def _cmd_stream(arguments: Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in a folder."""
    start_stream(
        arguments.name, arguments.folder, _open_warehouse(arguments), arguments.every
    ).awaitTermination()


def _cmd_sql(arguments: Namespace) -> None:
    """Query the tables and staging views of a warehouse in Spark SQL."""
    warehouse = _open_warehouse(arguments)
    register_warehouse_views(warehouse)
    _write_or_show(warehouse.spark.sql(arguments.query), arguments.out)


def _cmd_superseded(arguments: Namespace) -> None:
    """List the folders that no recent table version references, for a retention job to remove."""
    warehouse = _open_warehouse(arguments)
    for name in warehouse.table_names():
        for folder in warehouse.table(name).superseded_folders(arguments.keep):
            print(folder)


def _cmd_job(arguments: Namespace) -> None:
    """Run one job on a data folder or a warehouse."""
    job = registry.get_all_jobs()[arguments.name]
    options = {}
    if arguments.warehouse:
        if "warehouse_dir" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{arguments.name} keeps no table in a warehouse; use --out for its result"
            )
        options["warehouse_dir"] = arguments.warehouse
    _write_or_show(
        job(_create_session(arguments), arguments.data, **options), arguments.out
    )


def _cmd_jobs(arguments: Namespace) -> None:
    """List the available jobs and their descriptions."""
    for package in registry.PACKAGES:
        print(package)
        for name, job in registry.get_package_jobs(package).items():
            print(f"  {name}: {inspect.getdoc(job)}")


def _create_session(arguments: Namespace) -> SparkSession:
    overrides = {DATES_SETTING: arguments.dates, CENTURY_SETTING: arguments.century}
    return build_session(
        settings={
            name: str(value) for name, value in overrides.items() if value is not None
        }
    )


def _open_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(_create_session(arguments), arguments.warehouse)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerhouse", description=__doc__)
    parser.add_argument(
        "--dates",
        choices=DATE_MODES,
        help="how staging reads dates: loose takes more, strict fails",
    )
    parser.add_argument(
        "--century",
        type=int,
        help="the digits before a two-digit year in staging, 19 by default",
    )
    subparsers = parser.add_subparsers(required=True)
    warehouse_parser, date_parser, output_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    date_parser.add_argument(
        "--date", required=True, type=date.fromisoformat, help="run date, YYYY-MM-DD"
    )
    output_parser.add_argument(
        "--out", help="new folder for the result as Parquet; without it, show some rows"
    )

    def add_command(
        name: str, command: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    run = add_command("run", _cmd_run, warehouse_parser, date_parser)
    run.add_argument("--landing", required=True, help="folder of the landed files")
    run.add_argument(
        "--budget",
        type=Fraction,
        default=MAX_MALFORMED_RATIO,
        help="malformed share allowed per file",
    )
    run.add_argument(
        "--take-over",
        action="store_true",
        help="replace a run that died holding the warehouse",
    )

    adopt = add_command("adopt", _cmd_adopt, warehouse_parser)
    adopt.add_argument(
        "--exports", required=True, help="folder with one <table>.parquet per raw table"
    )

    rebuild = add_command("rebuild", _cmd_rebuild, warehouse_parser)
    rebuild.add_argument("models", nargs="+", choices=MODELS, metavar="model")
    rebuild.add_argument(
        "--dependants",
        action="store_true",
        help="also rebuild all models that read them",
    )
    rebuild.add_argument(
        "--date",
        type=date.fromisoformat,
        help="run date for histories; the newest load's by default",
    )

    add_command("skip", _cmd_skip, warehouse_parser, date_parser)
    add_command("reduce", _cmd_reduce, warehouse_parser)

    stream = add_command("stream", _cmd_stream, warehouse_parser)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--folder",
        required=True,
        help="landing folder for live_transactions, else a Parquet feed",
    )
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes'; without it, catch up and end",
    )

    add_command("sql", _cmd_sql, warehouse_parser, output_parser).add_argument("query")

    superseded = add_command("superseded", _cmd_superseded, warehouse_parser)
    superseded.add_argument(
        "--keep",
        type=int,
        default=2,
        help="versions of each table that must stay readable",
    )

    job = add_command("job", _cmd_job, output_parser)
    job.add_argument("name", choices=registry.get_all_jobs(), metavar="name")
    job.add_argument(
        "--data", required=True, help="folder of Parquet exports, or a warehouse"
    )
    job.add_argument(
        "--warehouse",
        help="folder in which the job keeps its tables; without it, scratch space",
    )

    add_command("jobs", _cmd_jobs)
    return parser
