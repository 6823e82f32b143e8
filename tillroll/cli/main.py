"""CLI entry point: parse arguments, run a command, and show or save its results."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

import tillroll
from tillroll import files
from tillroll.cli import commands
from tillroll.named_queries import get_named_queries
from tillroll.session import build_session
from tillroll.sources.csv_values import MISSING_TOKENS
from tillroll.sources.parquet import write_flat
from tillroll.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

CHECK_FAILED, BAD_INPUT = 1, 2

# These columns mark a result as a check. Any false value sets the exit code to CHECK_FAILED.
_CHECK_COLUMNS = ("Passed", "InSync")

_CSV_FLAGS = ("--date-format", "--missing", "--multi-line")

_COMMANDS = {
    commands.sample: ("output_dir", "--rows", "--seed", "--price-list"),
    commands.check_files: ("csv_path", *_CSV_FLAGS),
    commands.load: ("csv_path", "output_dir", "--strict", *_CSV_FLAGS),
    commands.publish: ("csv_path", "output_dir", "--strict", *_CSV_FLAGS),
    commands.report: ("csv_path", "output_dir", "--places", "--strict", *_CSV_FLAGS),
    commands.check_table: ("output_dir",),
    commands.catalog: ("output_dir", "--database", "--table", "--sql"),
    commands.sync_catalog: ("--database", "--table"),
    commands.scan_cost: ("csv_path", "output_dir"),
    commands.analyse: ("table_path", "analysis"),
    commands.export: ("table_path", "output_dir"),
    commands.dashboard: ("table_path", "output_dir"),
    commands.quarantine: ("input_path", "output_dir"),
    commands.merge: ("kind", "input_path", "output_dir", "--batch"),
    commands.rollup: ("table_path", "input_path", "output_dir", "--batch"),
    commands.star: ("input_path", "output_dir", "--batch"),
    commands.erase: ("output_dir", "--retention-days"),
    commands.backfill: ("input_path", "table_path", "region"),
    commands.compact: ("table_path",),
    commands.stream: (
        "job",
        "landing_dir",
        "output_dir",
        "--every",
        "--strict",
        *_CSV_FLAGS,
    ),
    commands.query: ("data_dir", "name"),
}

_ARGUMENTS = {
    "csv_path": {"help": "a CSV file, a folder of them or a glob"},
    "input_path": {"help": "the Parquet input"},
    "table_path": {"help": "a stored clean table"},
    "output_dir": {"help": "the folder that holds the output"},
    "data_dir": {
        "help": "the folder with raw_orders.parquet and the other input tables"
    },
    "landing_dir": {"nargs": "+", "help": "the folder to watch; deliveries takes two"},
    "analysis": {"nargs": "+", "choices": commands.ANALYSES, "metavar": "analysis"},
    "name": {"nargs": "+", "choices": get_named_queries(), "metavar": "name"},
    "region": {"nargs": "+", "help": "a region, spelt exactly"},
    "kind": {"choices": commands.MERGES},
    "job": {"choices": commands.STREAMS},
    "--rows": {
        "type": int,
        "default": 1000,
        "help": "how many orders (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": 42,
        "help": "decides the draws (default: %(default)s)",
    },
    "--price-list": {
        "help": "Parquet products to draw from, instead of the built-in ones"
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at any faulty file, value or line",
    },
    "--date-format": {"help": "a Spark datetime pattern, for dates that are not ISO"},
    "--missing": {
        "nargs": "*",
        "default": MISSING_TOKENS,
        "help": "spellings of a missing value",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields",
    },
    "--places": {
        "type": int,
        "default": 2,
        "help": "decimals of the amounts, if finer than cents",
    },
    "--retention-days": {"type": int, "default": 365, "help": "default: %(default)s"},
    "--database": {"default": "sales", "help": "default: %(default)s"},
    "--table": {"default": "orders", "help": "default: %(default)s"},
    "--sql": {
        "nargs": "+",
        "type": Path,
        "help": "SQL files to run instead of the standard ones",
    },
    "--batch": {
        "required": True,
        "help": "a name for this batch; a name is applied only once",
    },
    "--every": {"help": "keep running at an interval such as '5 minutes'"},
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "N",
        "help": "rows of each result to print",
    },
    "--save": {
        "metavar": "DIR",
        "help": "write each result in full as Parquet under DIR",
    },
}


def _format_choices(choices: Mapping[str, Callable]) -> str:
    lines = (
        f"  {name:30}{func.__doc__.splitlines()[0]}" for name, func in choices.items()
    )
    return "\n".join(["choose from:", *lines])


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per handler in :mod:`tillroll.cli.commands`."""
    parser = ArgumentParser(prog="tillroll", description=tillroll.__doc__)
    parser.add_argument("--version", action="version", version=tillroll.__version__)
    epilogs = {
        commands.analyse: _format_choices(commands.ANALYSES),
        commands.query: _format_choices(get_named_queries()),
    }
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilogs.get(command),
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in (*arguments, "--show", "--save"):
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _output_result(name: str, result: DataFrame, args: Namespace) -> bool:
    """Show and save a result as requested, returning True if it has no failed checks."""
    check_columns = [column for column in _CHECK_COLUMNS if column in result.columns]
    if args.save:
        result = write_flat(result, files.child(args.save, name))
    elif check_columns:
        result = materialize(result)
    if args.show:
        print(name)
        result.show(args.show, truncate=60)
    return all(result.filter(f"not {column}").isEmpty() for column in check_columns)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(tillroll.__name__).setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        try:
            results = args.command(spark, args)
        except (AnalysisException, FileNotFoundError, ValueError) as error:
            log.error("%s", error)
            return BAD_INPUT
        passed = [
            _output_result(name, result, args) for name, result in results.items()
        ]
    return 0 if all(passed) else CHECK_FAILED
