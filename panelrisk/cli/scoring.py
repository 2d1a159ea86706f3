"""CLI commands to build or ingest the panel, calibrate the scorecard and publish the score mart."""

from argparse import ArgumentParser, Namespace
from dataclasses import astuple, replace

from pyspark.sql import SparkSession

from panelrisk.cli.options import Commands, month, print_record, print_table, table
from panelrisk.operators.scorecard import ScorecardSpec
from panelrisk.operators.trend import DescriptorTexts
from panelrisk.plans import publishing
from panelrisk.plans.calibration import calibrate
from panelrisk.plans.ingest import ingest_delivery, regenerate_panel
from panelrisk.schema import MODEL_FEATURES, mart_schema
from panelrisk.sources.parquet import ParquetFolder
from panelrisk.sources.scorecards import ScorecardStore
from panelrisk.sources.table import validate_write_mode, write_table
from panelrisk.sources.versioned import VersionedParquet


def _build_scorecard_spec(args: Namespace) -> ScorecardSpec:
    return ScorecardSpec(
        tuple(args.features), args.base_year, tuple(args.raw_graded), args.strict
    )


def _build_scoring_job(spark: SparkSession, args: Namespace) -> publishing.ScoringJob:
    store = ScorecardStore(spark, args.scorecard) if args.scorecard else None
    return publishing.ScoringJob(
        *(table(spark, args, option) for option in ("panel", "registry", "workplaces")),
        spec=(
            replace(store.spec(), strict=args.strict or store.spec().strict)
            if store
            else _build_scorecard_spec(args)
        ),
        texts=DescriptorTexts(*args.descriptors),
        saved=store.scorecard() if store else None,
    )


def _build_panel(spark: SparkSession, args: Namespace) -> None:
    """Build company-month features from the registry and workplace master, and write them partitioned by year."""
    inputs = (table(spark, args, option) for option in ("registry", "workplaces"))
    print_table(
        regenerate_panel(*inputs, table(spark, args, "output", "yr")).orderBy("yr")
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a panel delivery, overwriting its year partitions and quarantining malformed rows."""
    store, quarantine = (
        VersionedParquet(spark, path, "yr") for path in (args.store, args.quarantine)
    )
    delivery_df = table(spark, args, "delivery").read()
    print_record(
        ingest_delivery(delivery_df, store, quarantine, args.features, args.strict)
    )


def _calibrate(spark: SparkSession, args: Namespace) -> None:
    """Freeze the grade bin edges if not already frozen, and save scorecard points for the given years."""
    store = ScorecardStore(spark, args.scorecard)
    calibrate(
        table(spark, args, "panel"), store, args.years, _build_scorecard_spec(args)
    )
    print_table(store.points().orderBy("yr", "feature", "grade"))


def _create_mart(spark: SparkSession, args: Namespace) -> None:
    """Create an empty score mart."""
    mart = table(spark, args, "mart")
    validate_write_mode(mart, "fail")
    mart.create(mart_schema(args.features))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a year and append it to the mart, or overwrite the entire mart with it."""
    publish = publishing.replace_with_year if args.replace else publishing.publish_year
    print_record(
        publish(_build_scoring_job(spark, args), table(spark, args, "mart"), args.year)
    )


def _append_month(spark: SparkSession, args: Namespace) -> None:
    """Append one month to the mart; reruns do not create duplicates."""
    print_record(
        publishing.publish_month(
            _build_scoring_job(spark, args), table(spark, args, "mart"), args.month
        )
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a range of years, skipping those completed by a previous run."""
    mart = table(spark, args, "mart")
    receipts = table(spark, args, "receipts", "yr")
    years = range(args.first_year, args.last_year + 1)
    for year, receipt in publishing.backfill(
        _build_scoring_job(spark, args), mart, receipts, years
    ).items():
        print_record(receipt, year=year)


def _republish(spark: SparkSession, args: Namespace) -> None:
    """Rescore a year, merge it into the mart and print row counts by merge outcome."""
    changes = publishing.republish(
        _build_scoring_job(spark, args), table(spark, args, "mart"), args.year
    )
    if args.changes:
        write_table(changes, table(spark, args, "changes"), "replace")
    print_table(changes.groupBy("outcome").count().orderBy("outcome"))


def _unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the directories of a Parquet table that no longer contain current data."""
    versioned_table = VersionedParquet(spark, args.path)
    for path in (
        versioned_table if versioned_table.exists() else ParquetFolder(spark, args.path)
    ).unused_folders():
        print(path)


def _add_scorecard_options(parser: ArgumentParser) -> None:
    defaults = ScorecardSpec()
    parser.add_argument(
        "--features", nargs="+", default=defaults.features, metavar="NAME"
    )
    parser.add_argument(
        "--base-year",
        type=int,
        default=defaults.base_year,
        help="the year that fixes the edges",
    )
    parser.add_argument(
        "--raw-graded",
        nargs="*",
        default=defaults.raw_graded,
        metavar="NAME",
        help="counts calibrated by value",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on equal end rates or a grade without points",
    )


def add_commands(commands: Commands) -> None:
    """Register the ingestion, calibration and publishing subcommands."""
    ingest = commands.add("ingest", _ingest, delivery="the delivered panel rows")
    ingest.add_argument(
        "--store", required=True, metavar="PATH", help="the panel kept by year"
    )
    ingest.add_argument(
        "--quarantine", required=True, metavar="PATH", help="where unreadable rows go"
    )
    ingest.add_argument("--features", nargs="+", default=MODEL_FEATURES, metavar="NAME")
    ingest.add_argument(
        "--strict", action="store_true", help="stop on unreadable status text"
    )

    sources = {"registry": "the company registry", "workplaces": "the workplace master"}
    commands.add(
        "build-panel",
        _build_panel,
        **sources,
        output="where the features are kept by year",
    )

    calibration = commands.add("calibrate", _calibrate, panel="the feature panel")
    calibration.add_argument("years", type=int, nargs="+")
    calibration.add_argument(
        "--scorecard", required=True, metavar="PATH", help="where the scorecard is kept"
    )
    _add_scorecard_options(calibration)

    create_mart = commands.add("create-mart", _create_mart, mart="the score mart")
    create_mart.add_argument(
        "--features", nargs="+", default=ScorecardSpec().features, metavar="NAME"
    )

    tables = {
        "panel": "the feature panel",
        **sources,
        "mart": "the existing score mart",
    }
    score = commands.add("score", _score, **tables)
    score.add_argument("year", type=int)
    score.add_argument(
        "--replace", action="store_true", help="leave only this year in the mart"
    )
    append_month = commands.add("append-month", _append_month, **tables)
    append_month.add_argument("month", type=month, metavar="YYYYMM")
    backfill = commands.add(
        "backfill", _backfill, **tables, receipts="the record of finished years"
    )
    backfill.add_argument("first_year", type=int)
    backfill.add_argument("last_year", type=int)
    republish = commands.add("republish", _republish, **tables)
    republish.add_argument("year", type=int)
    republish.add_argument(
        "--changes", metavar="TABLE", help="where to list each company-month's outcome"
    )

    commands.add("unused-folders", _unused_folders).add_argument("path")

    for parser in (score, append_month, backfill, republish):
        _add_scorecard_options(parser)
        parser.add_argument(
            "--scorecard",
            metavar="PATH",
            help="use the spec, edges and points saved here",
        )
        parser.add_argument(
            "--descriptors",
            nargs=4,
            default=astuple(DescriptorTexts()),
            metavar=("UP_HIGH", "UP_LOW", "DOWN_HIGH", "DOWN_LOW"),
            help="the text for each trend and volatility",
        )
