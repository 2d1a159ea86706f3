"""Argument parsing and output helpers shared by all CLI commands."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.months import Months
from panelrisk.sources.database import Database
from panelrisk.sources.locations import open_table
from panelrisk.sources.table import Table

_MAX_DISPLAY_ROWS = 1_000


class Commands:
    """Subcommand registry for an argument parser."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, name: str, run: Callable[[SparkSession, Namespace], None], **tables: str
    ) -> ArgumentParser:
        """Register a subcommand with one required option per table, using ``run``'s docstring as its help text."""
        parser = self._subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        parser.set_defaults(run=run)
        parser.add_argument(
            "--spark-master",
            metavar="URL",
            help="default: the one given to spark-submit",
        )
        parser.add_argument(
            "--database",
            type=_load_database_config,
            metavar="FILE",
            help="JSON with url, name and options, for db: tables",
        )
        parser.add_argument(
            "--columns",
            type=json_file,
            metavar="FILE",
            help="JSON from the tables' column names to the library's",
        )
        for option, help_text in tables.items():
            parser.add_argument(
                f"--{option}", required=True, metavar="TABLE", help=help_text
            )
        return parser


def json_file(path: str) -> Any:
    """Load a JSON file passed as a command-line argument."""
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(f"cannot read {path}: {error}") from error


def _load_database_config(path: str) -> Database:
    # Reading from a file keeps the password out of the process list and shell history.
    return Database(**json_file(path))


def month(text: str) -> int:
    """Parse and validate a YYYYMM argument."""
    return Months.single(int(text)).first


def table(
    spark: SparkSession, args: Namespace, option: str, partition_by: str = "ym"
) -> Table:
    """Open the table specified by a command-line option."""
    return open_table(
        spark, getattr(args, option), args.database, partition_by, args.columns
    )


def print_record(record: Any, **extra_fields: Any) -> None:
    """Print a named tuple, such as a write receipt, as one line of JSON."""
    print(json.dumps({**extra_fields, **record._asdict()}))


def print_table(df: DataFrame) -> None:
    """Print a small result table."""
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
