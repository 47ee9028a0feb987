"""Build, validate and report on the marketplace data mart."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from martsmith.jobs import JOBS, JOBS_BY_TOPIC, get_job_summary
from martsmith.plans.intake.folders import ingest_feeds, read_manifest
from martsmith.plans.mart.refresh import (
    REPORT_TABLES,
    STAR_TABLES,
    refresh,
    table_sizes,
    whole_mart,
)
from martsmith.session import build_session
from martsmith.sinks.tables import Store
from martsmith.sinks.warehouse import Warehouse

FEEDS_HELP = "folder of the <feed>.parquet tables"
OUTPUT_HELP = "folder of the stored tables"
WAREHOUSE_HELP = "JSON file with the database's url and properties"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martsmith").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list(options: argparse.Namespace) -> None:
    """List all jobs, or show one job's description and parameters."""
    if options.job:
        job = JOBS[options.job]
        _, _, *parameters = inspect.signature(job).parameters.values()
        print(inspect.getdoc(job))
        for parameter in parameters:
            print(f"  {parameter.name} = {parameter.default!r}")
        return
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:32}{get_job_summary(job)}")


def _land(options: argparse.Namespace) -> None:
    """Ingest department source files into feed tables."""
    spark = build_session()
    ingest_feeds(
        spark, read_manifest(spark, options.manifest), options.feeds, options.mode
    )


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild the full mart, or only the specified tables in the order given."""
    store = Store(build_session(), options.output)
    tables = options.tables or whole_mart(store)
    refresh(
        store,
        options.feeds,
        [*tables, *REPORT_TABLES] if options.reports else tables,
        warehouse=options.warehouse,
        in_order=bool(options.tables),
        strict=options.strict,
        resume=options.resume,
        take_over=options.take_over,
    )
    table_sizes(store, options.tables or STAR_TABLES).show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    """Run a job and show or save its result."""
    job = JOBS[options.job]
    cli_args = {
        "output_dir": options.output,
        "mart_dir": options.mart,
        "warehouse": options.warehouse,
    }
    job_kwargs = {name: value for name, value in cli_args.items() if value} | dict(
        options.set
    )
    if unknown := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unknown))}")
    result_df = job(build_session(), options.feeds, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


def _compact(options: argparse.Namespace) -> None:
    """Compact small files in appended tables. Not safe to run with concurrent writers."""
    store = Store(build_session(), options.output)
    for table in options.tables:
        store[table].compact()


def _warehouse(path: str) -> Warehouse:
    return Warehouse(**json.loads(Path(path).read_text()))


def _parameter(text: str) -> tuple[str, Any]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martsmith", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_arg = add_command("list", _list)
    add_arg("job", nargs="?", choices=JOBS, metavar="job")

    add_arg = add_command("land", _land)
    add_arg("manifest", help="JSON file that lists the shards of each feed")
    add_arg("--feeds", required=True, help=FEEDS_HELP)
    mode_kwargs = {"action": "store_const", "dest": "mode", "default": "create"}
    add_arg(
        "--append",
        const="append",
        help="add the rows to the end of existing feeds",
        **mode_kwargs,
    )
    add_arg(
        "--replace",
        const="replace",
        help="put the rows in place of existing feeds",
        **mode_kwargs,
    )

    add_arg = add_command("refresh", _refresh)
    add_arg("tables", nargs="*", choices=STAR_TABLES, metavar="table")
    add_arg("--feeds", required=True, help=FEEDS_HELP)
    add_arg("--output", required=True, help=OUTPUT_HELP)
    add_arg("--warehouse", type=_warehouse, help=WAREHOUSE_HELP)
    add_arg(
        "--reports",
        action="store_true",
        help="also store the tables that reports start from",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="build nothing if a feed or file has a bad date",
    )
    add_arg("--resume", action="store_true", help="finish the latest refresh")
    add_arg(
        "--take-over", action="store_true", help="the active run is known to be dead"
    )

    add_arg = add_command("run", _run)
    add_arg("job", choices=JOBS, metavar="job", help="a name that 'list' shows")
    add_arg("--feeds", required=True, help=FEEDS_HELP)
    add_arg(
        "--mart",
        help="output folder of a refresh, whose tables are then read, not derived",
    )
    add_arg("--output", help="folder for the tables that the job stores")
    add_arg("--warehouse", type=_warehouse, help=WAREHOUSE_HELP)
    add_arg("--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE")
    add_arg("--save", help="new folder to write the result to, as Parquet")

    add_arg = add_command("compact", _compact)
    add_arg("tables", nargs="+", metavar="table")
    add_arg("--output", required=True, help=OUTPUT_HELP)
    return parser
