"""Command-line interface with one subcommand per job. The caller supplies all paths and connection settings."""

import argparse
import logging
import sys
from collections.abc import Sequence

from panelrisk.cli import modelling, reports, scoring, streams
from panelrisk.cli.options import Commands
from panelrisk.errors import PanelRiskError
from panelrisk.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="panelrisk",
        description="Stability scores and closure predictions for monthly company panels.",
        epilog="A TABLE is a Parquet path, plain:PATH, catalog:NAME, or db:NAME together with --database.",
    )
    commands = Commands(parser)
    for module in (scoring, modelling, streams, reports):
        module.add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelrisk").setLevel(logging.INFO)
    try:
        args.run(build_session(args.spark_master), args)
    except PanelRiskError as error:
        print(f"panelrisk: {error}", file=sys.stderr)
        return 1
    return 0
