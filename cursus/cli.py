"""Command-line interface to create a warehouse, load it, and run any query or job."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import get_args

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cursus.catalogue import all_queries
from cursus.jobs.files import explore_folder
from cursus.jobs.loads import load_all
from cursus.jobs.maintenance import publish_warehouse, warehouse_init
from cursus.jobs.readback import table_sizes
from cursus.loading.stages import STAGES
from cursus.model.feeds import FEEDS, Feed
from cursus.plans.ad_hoc import warehouse_query
from cursus.runtime.session import build_session
from cursus.sources.landing import Landing
from cursus.sources.store import MissingTableError, Store
from cursus.sources.tables import create_literal_table
from cursus.sources.warehouse import Warehouse, campaign_years

log = logging.getLogger("cursus")

_HANDLED_ERRORS = (
    MissingTableError,
    OSError,
    Py4JJavaError,
    PySparkException,
    RuntimeError,
    ValueError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in all_queries().items():
            print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    try:
        result = arguments.run(spark, arguments)
        if arguments.save:
            result.write.parquet(arguments.save)
        else:
            result.show(arguments.show, truncate=200)
    except _HANDLED_ERRORS as error:
        log.error("%s failed: %s", arguments.command, error)
        return 1
    return 0


def _handle_init(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return warehouse_init(spark, arguments.seeds, warehouse=arguments.warehouse)


def _handle_load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    snapshot = Warehouse.open(
        spark, arguments.warehouse, arguments.warehouse
    ).snapshot()
    landing = arguments.files and Landing.standard(
        spark, arguments.files, campaign_years(snapshot)
    )
    years, degrees = arguments.year, arguments.degree
    default_stage = (
        "all" if bool(years) == bool(degrees) else "admissions" if years else "surveys"
    )
    return load_all(
        spark,
        arguments.tables or snapshot,
        stage=arguments.stage or default_stage,
        warehouse=arguments.warehouse,
        landing=landing,
        years=years,
        degrees=degrees,
        layouts=_override_layouts(arguments.positions),
    )


def _override_layouts(overrides: Sequence[tuple[str, object]]) -> list[Feed]:
    """Return the standard feed layouts with ``<feed>.<column>`` position overrides applied."""
    positions_by_feed = {feed.name: dict(feed.positions) for feed in FEEDS}
    for name, position in overrides:
        feed, _, column = name.partition(".")
        if (
            column not in positions_by_feed.get(feed, ())
            or not isinstance(position, int)
            or position < 0
        ):
            raise ValueError(
                f"expected a position such as admissions.label=16, not {name}"
            )
        positions_by_feed[feed][column] = position
    return [replace(feed, positions=positions_by_feed[feed.name]) for feed in FEEDS]


def _handle_explore(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return explore_folder(spark, arguments.folder, output=arguments.output).orderBy(
        "file_name"
    )


def _handle_compact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    root = arguments.warehouse
    return table_sizes(publish_warehouse(spark, root, root).snapshot())


def _handle_history(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    store = Store(spark, arguments.store)
    if arguments.unused_beyond:
        folders = store.unused_folders(arguments.unused_beyond)
        return create_literal_table(
            spark, ([folder] for folder in folders), "unused_folder string"
        )
    recent_versions = range(store.latest_version(), 0, -1)[: arguments.show]
    notes = (
        (version, json.dumps(store.snapshot(version).note))
        for version in recent_versions
    )
    return create_literal_table(spark, notes, "version int, note string")


def _handle_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    parameters = dict(arguments.settings)
    return warehouse_query(
        spark, arguments.source, query=arguments.query, parameters=parameters
    )


def _handle_run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    query = all_queries()[arguments.name]
    settings = dict(arguments.settings)
    allowed_keys = inspect.getfullargspec(query).kwonlyargs
    if unknown_keys := settings.keys() - allowed_keys:
        raise ValueError(
            f"{arguments.name} takes {allowed_keys}, not {sorted(unknown_keys)}"
        )
    if not arguments.files:
        return query(spark, arguments.source, **settings)
    if Landing not in get_args(query.__annotations__["source"]):
        raise ValueError(f"{arguments.name} reads tables, not files")
    return query(spark, Landing.discover(spark, arguments.source), **settings)


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to plain text."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    shared.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print"
    )
    shared.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parser = argparse.ArgumentParser(prog="cursus", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries and jobs")

    init = commands.add_parser(
        "init", parents=[shared], help="create or reset a warehouse"
    )
    init.add_argument("warehouse")
    init.add_argument(
        "--seeds", metavar="FOLDER", help="study_field and campaign tables to use"
    )
    init.set_defaults(run=_handle_init)

    load = commands.add_parser(
        "load", parents=[shared], help="load feeds into a warehouse"
    )
    load.add_argument("warehouse")
    load.add_argument(
        "--stage", choices=STAGES, help="by default all, or what is named below"
    )
    load.add_argument(
        "--year", type=int, action="append", help="load only this admission year"
    )
    load.add_argument(
        "--degree",
        choices=("master", "licence"),
        action="append",
        help="load only this survey",
    )
    load.add_argument(
        "--position",
        type=_parse_setting,
        action="append",
        default=[],
        dest="positions",
        metavar="FEED.COLUMN=N",
        help="read a column of the files from another position",
    )
    feeds = load.add_mutually_exclusive_group()
    feeds.add_argument(
        "--tables", metavar="FOLDER", help="admission_feed and survey_feed tables"
    )
    feeds.add_argument(
        "--files",
        metavar="FOLDER",
        help="admissions_<year>.csv and survey_<degree>.csv files",
    )
    load.set_defaults(run=_handle_load)

    explore = commands.add_parser(
        "explore", parents=[shared], help="profile a folder of files"
    )
    explore.add_argument("folder")
    explore.add_argument(
        "--output", metavar="STORE", help="where to publish the detailed tables"
    )
    explore.set_defaults(run=_handle_explore)

    compact = commands.add_parser(
        "compact", parents=[shared], help="rewrite a warehouse's tables"
    )
    compact.add_argument("warehouse")
    compact.set_defaults(run=_handle_compact)

    history = commands.add_parser(
        "history", parents=[shared], help="show what each commit did"
    )
    history.add_argument("store")
    history.add_argument(
        "--unused-beyond",
        type=int,
        metavar="N",
        help="list folders that the last N do not need",
    )
    history.set_defaults(run=_handle_history)

    sql = commands.add_parser(
        "sql", parents=[shared], help="run a SELECT over a warehouse"
    )
    sql.add_argument("source")
    sql.add_argument("query")
    sql.add_argument("settings", nargs="*", type=_parse_setting, metavar="name=value")
    sql.set_defaults(run=_handle_sql)

    run = commands.add_parser(
        "run", parents=[shared], help="run a query or job by name"
    )
    run.add_argument("name", choices=all_queries(), metavar="name")
    run.add_argument("source")
    run.add_argument("settings", nargs="*", type=_parse_setting, metavar="name=value")
    run.add_argument(
        "--files", action="store_true", help="the source is a plain folder of files"
    )
    run.set_defaults(run=_handle_run)
    return parser
