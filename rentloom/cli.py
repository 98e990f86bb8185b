"""Command-line interface. Commands exit with status 0 on success and non-zero on failure."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rentloom.catalog import all_queries
from rentloom.errors import JobError
from rentloom.harvest.crawls import read_saved_crawls
from rentloom.harvest.saved import read_html_crawls
from rentloom.plans.daily import CleanStoreLoad, DailyLoad
from rentloom.quality import expectations, suites
from rentloom.session import build_session
from rentloom.settings import Settings
from rentloom.sources import bronze
from rentloom.sources.scratch import checkpoint
from rentloom.sources.tables import read_as_stored, read_table
from rentloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

LOADS = {"warehouse": DailyLoad, "clean": CleanStoreLoad}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rentloom").setLevel(logging.INFO)
    settings = Settings(clock=args.clock, **dict(args.settings))
    try:
        args.run(build_session(args.cores), args, settings)
    except JobError as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def _load(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    load = LOADS[args.through](Workspace(spark, args.data, args.out), settings)
    if args.source == "crawls":
        load.stage_crawls(*read_saved_crawls(spark, args.data))
    elif args.source == "html":
        load.stage_crawls(*read_html_crawls(spark, args.data, settings))
    elif not load.stage_new_files(args.data, args.landed_before):
        return
    _finish(load)


def _resume(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    _finish(LOADS[args.through](Workspace(spark, root=args.out), settings))


def _finish(load: DailyLoad) -> None:
    if orphan_error := load.finish().orphans:
        raise orphan_error


def _migrate(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    DailyLoad(Workspace(spark, args.data, args.out), settings).migrate()


def _expect(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    if args.layer == "bronze":
        records = bronze.explode_records(
            bronze.parse_files(bronze.read_landed_files(spark, args.data))
        )
        batch_key = "file_path"
        results = suites.check_bronze(records, ["file_path"], settings)
    else:
        cleaned = read_as_stored(spark, args.data, "silver_annonces")
        cities = read_table(spark, args.data, "cities")
        batch_key = "run_id"
        results = suites.check_silver(cleaned, cities, settings)
    summary = checkpoint(expectations.summarise(results, [batch_key]))
    summary.orderBy("success", batch_key).show(truncate=False)
    batch_count, failed_count = summary.selectExpr(
        "count(*)", "count_if(NOT success)"
    ).first()
    if failed_count or not batch_count:
        raise JobError(
            f"{batch_count - failed_count} of {batch_count} {args.layer} batches met all expectations"
        )


def _query(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    query, failures = all_queries()[args.name], []
    options = {
        "out_dir": args.out,
        "settings": settings,
        "run_id": args.run_id,
        "on_failure": failures.append,
    }
    kwargs = {
        name: options[name]
        for name in inspect.signature(query).parameters
        if name in options
    }
    if args.run_id and "run_id" not in kwargs:
        raise JobError(f"{args.name} cannot be limited to one run")
    result = query(spark, args.data, **kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows)
    if failures:
        raise failures[0]


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    types = {
        field.name: field.type for field in fields(Settings) if field.name != "clock"
    }
    if name not in types:
        raise argparse.ArgumentTypeError(f"choose among {', '.join(types)}")
    try:
        return name, types[name](value)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{name} must be {types[name].__name__}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--cores", type=int, help="run on this many local cores")
    common_parser.add_argument(
        "--clock",
        type=_utc_time,
        default=datetime.now(UTC).isoformat(),
        help="default: now",
    )
    common_parser.add_argument(
        "--set",
        dest="settings",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="the data folder or workspace to read"
    )
    out_parser = argparse.ArgumentParser(add_help=False)
    out_parser.add_argument("--out", required=True, help="the workspace to write to")
    run_parser = argparse.ArgumentParser(
        add_help=False, parents=[common_parser, out_parser]
    )
    run_parser.add_argument(
        "--through", choices=LOADS, default="warehouse", help="where a load ends"
    )

    parser = argparse.ArgumentParser(
        prog="rentloom", description="Rental listings on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the ready-made queries")

    load = subparsers.add_parser(
        "load", parents=[run_parser, data_parser], help="run the daily load"
    )
    load.add_argument(
        "--source", choices=("crawls", "html", "bronze"), default="crawls"
    )
    load.add_argument(
        "--landed-before", type=_utc_time, help="leave younger files for later"
    )
    load.set_defaults(run=_load)

    resume = subparsers.add_parser(
        "resume", parents=[run_parser], help="finish a stopped load"
    )
    resume.set_defaults(run=_resume)

    migrate = subparsers.add_parser(
        "migrate",
        parents=[common_parser, data_parser, out_parser],
        help="update layouts",
    )
    migrate.set_defaults(run=_migrate)

    expect = subparsers.add_parser(
        "expect", parents=[common_parser, data_parser], help="check expectations"
    )
    expect.add_argument("layer", choices=("bronze", "silver"))
    expect.set_defaults(run=_expect)

    query = subparsers.add_parser(
        "query", parents=[common_parser, data_parser], help="run a ready-made query"
    )
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--out", help="the workspace for stores, exports and reports")
    query.add_argument("--run-id", help="clean only this staged run")
    query.add_argument("--save", help="write the result to this new Parquet folder")
    query.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    query.set_defaults(run=_query)
    return parser
