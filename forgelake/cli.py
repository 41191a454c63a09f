"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from forgelake.audits import queries as audit_queries
from forgelake.learning import queries as learning_queries
from forgelake.model import queries as model_queries
from forgelake.model.tables import DIMENSIONS, EVENTS, FACTS, QUARANTINE, RAW_EVENTS
from forgelake.networks import queries as network_queries
from forgelake.plans import daily, gold
from forgelake.plans import queries as plan_queries
from forgelake.plans.incremental import update_gold
from forgelake.plans.rollback import roll_back_load
from forgelake.reports import queries as report_queries
from forgelake.session import build_session
from forgelake.sketches import queries as sketch_queries
from forgelake.sources import archive
from forgelake.sources.raw_schema import get_raw_table
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming import queries as streaming_queries
from forgelake.streaming.bronze import load_bronze
from forgelake.streaming.live import LIVE_TABLES, update_live_table
from forgelake.streaming.silver import load_silver, reprocess_quarantine

_QUERY_MODULES = (
    report_queries,
    audit_queries,
    network_queries,
    sketch_queries,
    learning_queries,
    model_queries,
    plan_queries,
    streaming_queries,
)

_PARAM_PARSERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the packages' ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the subcommand in ``argv``, creating a Spark session if none is given."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            param_hints = "".join(f" [{param}]" for param in _get_param_parsers(query))
            print(f"{name:34} {inspect.getdoc(query).splitlines()[0]}{param_hints}")
        return
    if options.command == "query":
        try:
            options.set = _parse_query_arguments(
                discover_queries()[options.name], options.set
            )
        except ValueError as error:
            parser.error(f"argument --set: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forgelake").setLevel(logging.INFO)
    options.run(spark or build_session(options.master), options)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the hourly files that have not landed yet."""
    fetch, bounds = (
        (archive.backfill_days, options.days)
        if options.days
        else (archive.backfill_hours, options.hours)
    )
    for status, hour_count in fetch(
        spark, *bounds, options.source, options.landing
    ).counts.items():
        print(status, hour_count)


def _bronze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load newly landed files into the raw table."""
    load_bronze(Warehouse.at(spark, options.warehouse), options.landing)


def _silver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cleanse new raw rows into the silver event table, quarantining invalid rows."""
    load_silver(Warehouse.at(spark, options.warehouse), options.run_time)


def _readmit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess quarantined events and insert those that are now valid."""
    reprocess_quarantine(Warehouse.at(spark, options.warehouse), options.run_time)


def _gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the dimensions, and the fact tables for a date range."""
    gold.build_gold(
        Warehouse.at(spark, options.warehouse), *options.dates, options.calendar
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update the star schema from new silver events, regardless of event date."""
    update_gold(Warehouse.at(spark, options.warehouse))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run bronze, silver and gold in order, retrying failed stages."""
    warehouse = Warehouse.at(spark, options.warehouse)
    daily.refresh(
        warehouse, options.landing, options.run_time, options.dates, options.calendar
    )


def _rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back the events from one day's load and repair the star schema."""
    print(
        len(roll_back_load(Warehouse.at(spark, options.warehouse), options.load_date)),
        "dates repaired",
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the event and daily fact tables and cluster them by repository."""
    for table, dates in gold.compact_facts(
        Warehouse.at(spark, options.warehouse), *options.dates
    ).items():
        print(table, len(dates), "dates rewritten")


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a live table with newly loaded data."""
    update_live_table(
        Warehouse.at(spark, options.warehouse),
        options.table,
        options.run_time,
        options.fold,
    )


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a warehouse's tables, including the stored schema of each event model table."""
    warehouse = Warehouse.at(spark, options.warehouse)
    specs = {
        f"{spec.layer}.{spec.name}": spec
        for spec in (RAW_EVENTS, EVENTS, QUARANTINE, *DIMENSIONS, *FACTS)
    }
    for name in warehouse.table_names():
        print(name)
        if spec := specs.get(name):
            df = (
                get_raw_table(warehouse).read()
                if spec is RAW_EVENTS
                else warehouse.read(spec)
            )
            print(
                *(f"    {column} {data_type}" for column, data_type in df.dtypes),
                sep="\n",
            )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query and show its first rows or write the full result."""
    result = discover_queries()[options.name](spark, options.lake, **options.set)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _get_param_parsers(query: Callable) -> dict[str, Callable[[str], object]]:
    """Map each query parameter that can be set from the command line to its parser."""
    params = inspect.signature(query).parameters.values()
    return {
        param.name: _PARAM_PARSERS[param.annotation]
        for param in params
        if param.annotation in _PARAM_PARSERS
    }


def _parse_query_arguments(
    query: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    parsers = _get_param_parsers(query)
    raw_values = {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }
    if unknown := sorted(raw_values.keys() - parsers.keys()):
        raise ValueError(
            f"{query.__name__} takes {', '.join(parsers) or 'no parameters'}, not {', '.join(unknown)}"
        )
    return {name: parsers[name](value) for name, value in raw_values.items()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgelake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    date_range = {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")}
    warehouse = _build_shared_option(
        "warehouse", help="the warehouse's folder, whose last segment is its namespace"
    )
    landing = _build_shared_option(
        "--landing", required=True, help="the folder of the hourly files"
    )
    calendar = _build_shared_option(
        "--calendar",
        help="the span of the calendar; by default the years of the events",
        **date_range,
    )
    run_time = _build_shared_option(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="events up to a day after this time are valid; by default now",
    )

    backfill_parser = add_command("backfill", _backfill, landing)
    backfill_parser.add_argument(
        "--source", required=True, help="the archive's base URL, or a shared folder"
    )
    range_group = backfill_parser.add_mutually_exclusive_group(required=True)
    range_group.add_argument("--days", help="whole days", **date_range)
    range_group.add_argument(
        "--hours",
        help="hours, such as 2026-07-08-9",
        **date_range | {"type": archive.parse_hour},
    )

    add_command("bronze", _bronze, warehouse, landing)
    add_command("silver", _silver, warehouse, run_time)
    add_command("readmit", _readmit, warehouse, run_time)
    gold_parser = add_command("gold", _gold, warehouse, calendar)
    gold_parser.add_argument(
        "--dates", required=True, help="the fact dates to rebuild", **date_range
    )
    add_command("update", _update, warehouse)
    refresh_parser = add_command(
        "refresh", _refresh, warehouse, landing, run_time, calendar
    )
    refresh_parser.add_argument(
        "--dates",
        help="the fact dates to rebuild; without them, update replaces gold",
        **date_range,
    )
    add_command("compact", _compact, warehouse).add_argument(
        "--dates", default=(), help="by default all", **date_range
    )
    add_command("rollback", _rollback, warehouse).add_argument(
        "load_date", type=date.fromisoformat, help="in UTC"
    )
    follow_parser = add_command("follow", _follow, warehouse, run_time)
    follow_parser.add_argument("table", choices=LIVE_TABLES)
    follow_parser.add_argument(
        "--fold",
        action="store_true",
        help="then merge the recent changes into the older rows",
    )
    add_command("tables", _tables, warehouse)

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="a name that `list` shows",
    )
    query_parser.add_argument(
        "lake", help="a warehouse's folder, or a folder of exported tables"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter that `list` shows",
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _build_shared_option(*names: str, **kwargs) -> argparse.ArgumentParser:
    """Build a parent parser for an argument shared by several subcommands."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*names, **kwargs)
    return parser
