"""Command-line interface for running pipeline stages on directories and queries by name."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courtledger.catalog import QUERIES
from courtledger.errors import FeedError
from courtledger.jobs.landing import flatten_folder, publish_results_from_files
from courtledger.jobs.publishing import Outputs, build_dashboard
from courtledger.jobs.season import run_season
from courtledger.jobs.upkeep import ResultStore
from courtledger.plans.targets import create_target_list
from courtledger.schemas import FEED_SCHEMAS
from courtledger.session import build_session
from courtledger.sinks.database import DatabaseConfig
from courtledger.sinks.keyed_table import KeyedTable
from courtledger.sources.feed import Feed
from courtledger.sources.folder import read_folder, stream_folder
from courtledger.streaming.results import merge_file_stream

Command = Callable[[SparkSession, Namespace], DataFrame]

_QUERY_OPTIONS = ("output", "season", "strict", "every", "single_file")


def _read_targets(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.team:
        return create_target_list(spark, args.team)
    return spark.read.schema(FEED_SCHEMAS["target_teams"]).parquet(args.targets)


def _build_outputs(spark: SparkSession, args: Namespace) -> Outputs:
    return Outputs.under(
        args.output, DatabaseConfig.from_settings(spark), args.single_file
    )


def _run_season_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Select each target team's season from the feed, land it, and publish the match results."""
    feed = Feed(spark, args.feed)
    landing_dir = f"{args.output}/landing"
    targets = _read_targets(spark, args)
    outputs = _build_outputs(spark, args)
    return run_season(feed, args.season, targets, landing_dir, outputs, args.strict)


def _run_flatten_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flatten every paged JSON file in a directory."""
    return flatten_folder(spark, args.folder, args.output, args.strict)


def _run_load_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish match results from a directory of paged JSON files."""
    files = read_folder(spark, args.folder)
    quarantine_dir = f"{args.output}/quarantine"
    targets = _read_targets(spark, args)
    outputs = _build_outputs(spark, args)
    return publish_results_from_files(
        files, targets, outputs, quarantine_dir, args.strict
    )


def _run_watch_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update stored match results from new files in a directory."""
    files = stream_folder(spark, args.folder)
    store = ResultStore(spark, args.output)
    return merge_file_stream(
        files, _read_targets(spark, args), store, args.every
    ).drain()


def _run_compact_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table maintained by a stream or upsert job. No writers may be active."""
    table = KeyedTable.at(spark, args.table)
    table.compact()
    return table.read()


def _run_dashboard_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the four dashboard tables from a published CSV and print the top players."""
    build_dashboard(spark, args.csv, args.output)
    print("Players who most often led their team, over all four metrics:")
    return spark.read.parquet(f"{args.output}/top_impact").orderBy("place")


def _get_query_options(args: Namespace) -> dict[str, object]:
    return {name: getattr(args, name) for name in _QUERY_OPTIONS if getattr(args, name)}


def _run_query_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the listed queries against a feed directory."""
    result_df = QUERIES[args.name](spark, args.feed, **_get_query_options(args))
    if not args.save:
        return result_df
    result_df.write.parquet(args.save, mode="errorifexists")
    return spark.read.parquet(args.save)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a name from the `list` command",
    },
    "feed": {"help": "the folder with the feed's Parquet tables"},
    "folder": {"help": "the folder with the JSON files, at any depth"},
    "table": {"help": "the table's folder, such as store/results"},
    "csv": {"help": "the published CSV file or folder"},
    "season": {"type": int, "help": "the year in which the season starts"},
    "output": {"help": "the folder that the job writes to"},
    "save": {
        "help": "also store the returned rows as a Parquet table in this new folder"
    },
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "strict": {
        "action": "store_true",
        "help": "stop on an invalid file or an unknown team",
    },
    "single-file": {"action": "store_true", "help": "write the CSV as one file"},
}
_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "season": (
        _run_season_command,
        ["feed", "season", "output", "--strict", "--single-file"],
    ),
    "flatten": (_run_flatten_command, ["folder", "output", "--strict"]),
    "load": (_run_load_command, ["folder", "output", "--strict", "--single-file"]),
    "watch": (_run_watch_command, ["folder", "output", "--every"]),
    "compact": (_run_compact_command, ["table"]),
    "dashboard": (_run_dashboard_command, ["csv", "output"]),
    "query": (
        _run_query_command,
        [
            "name",
            "feed",
            "--output",
            "--save",
            "--season",
            "--strict",
            "--every",
            "--single-file",
        ],
    ),
}
_COMMANDS_REQUIRING_TARGETS = ("season", "load", "watch")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="courtledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and what each is for.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument.removeprefix("--")])
        if name in _COMMANDS_REQUIRING_TARGETS:
            target_group = subparser.add_mutually_exclusive_group(required=True)
            target_group.add_argument(
                "--team", action="append", help="a target team's full name"
            )
            target_group.add_argument(
                "--targets", help="a Parquet table of target teams"
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            type=_parse_setting,
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "query":
        query_params = inspect.signature(QUERIES[args.name]).parameters
        if unsupported_options := sorted(
            _get_query_options(args).keys() - query_params
        ):
            parser.error(f"{args.name} does not take: {', '.join(unsupported_options)}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(build_session(settings=dict(args.conf)), args).show(
            args.show, truncate=False
        )
    except FeedError as error:
        parser.exit(1, f"{error}\n")
