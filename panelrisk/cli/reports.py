"""CLI command to run a predefined query against a data directory."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelrisk.cli.options import Commands
from panelrisk.queries import (
    checks,
    classifiers,
    mart,
    monitoring,
    panel,
    preparation,
    scorecard,
    selection,
    standing,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in :mod:`panelrisk.queries`, keyed by name."""
    return {
        name: function
        for module in (
            panel,
            checks,
            scorecard,
            standing,
            mart,
            preparation,
            classifiers,
            selection,
            monitoring,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and print its first rows or write the full result to Parquet."""
    result = discover_queries()[args.query](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def add_commands(commands: Commands) -> None:
    """Register the report subcommand."""
    query_names = list(discover_queries())
    report = commands.add("report", _report)
    report.add_argument(
        "query",
        choices=query_names,
        metavar="QUERY",
        help=f"one of {', '.join(query_names)}",
    )
    report.add_argument(
        "data_dir", help="the folder that holds each table as <name>.parquet"
    )
    report.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole result, as Parquet"
    )
    report.add_argument("--rows", type=int, default=50, help="how many rows to print")
