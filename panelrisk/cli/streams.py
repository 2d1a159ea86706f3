"""CLI commands for streaming jobs that update results as new files arrive."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from panelrisk.cli.options import Commands, month, table
from panelrisk.functions.months import Months
from panelrisk.ml.model import ClosureModel
from panelrisk.operators.registry import clean_registry, build_company_index
from panelrisk.operators.scorecard import Scorecard, ScorecardSpec
from panelrisk.sources.inputs import read_master, read_registry
from panelrisk.sources.scorecards import ScorecardStore
from panelrisk.sources.versioned import VersionedParquet
from panelrisk.streaming import scoring, standing
from panelrisk.streaming.feeds import Feed, StreamRun
from panelrisk.streaming.upserts import BATCH_NO_COLUMN


def _build_feed(spark: SparkSession, args: Namespace) -> Feed:
    return Feed(spark, args.arrivals, args.files_per_batch, args.statuses)


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval)


def _load_scoring_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Scorecard, ScorecardSpec]:
    """Return the panel stream with the saved scorecard's features, along with the scorecard and its spec."""
    store = ScorecardStore(spark, args.scorecard)
    return (
        _build_feed(spark, args).panel(store.spec().features),
        store.scorecard(),
        store.spec(),
    )


def _build_score_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    panel, scorecard, spec = _load_scoring_inputs(spark, args)
    return scoring.score_panel(panel, scorecard, spec.strict)


def _open_batch_partitioned_table(spark: SparkSession, path: str) -> VersionedParquet:
    return VersionedParquet(spark, path, BATCH_NO_COLUMN)


def _load_static_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    months = Months.with_history(args.year)
    return clean_registry(read_registry(table(spark, args, "registry"), months), months)


def _scores(spark: SparkSession, args: Namespace) -> None:
    """Score incoming panel rows with a saved scorecard."""
    panel, scorecard, spec = _load_scoring_inputs(spark, args)
    scoring.append_scores(
        panel, scorecard, args.output, _build_stream_run(args), spec.strict
    ).awaitTermination()


def _intake(spark: SparkSession, args: Namespace) -> None:
    """Quarantine incoming panel rows with malformed statuses, score the rest and record each row's outcome."""
    store = ScorecardStore(spark, args.scorecard)
    panel = _build_feed(spark, args).panel(store.spec().features, whole_rows=True)
    sinks = (
        _open_batch_partitioned_table(spark, path)
        for path in (args.output, args.quarantine, args.ledger)
    )
    scoring.ingest_panel(
        panel, store.scorecard(), *sinks, _build_stream_run(args), store.spec().strict
    ).awaitTermination()


def _predictions(spark: SparkSession, args: Namespace) -> None:
    """Predict closure for incoming panel rows with a saved model."""
    model = ClosureModel.load(spark, args.model)
    panel = _build_feed(spark, args).panel(list(model.fill.means))
    scoring.append_predictions(
        panel, model, args.first_month, args.output, _build_stream_run(args)
    ).awaitTermination()


def _event_rates(spark: SparkSession, args: Namespace) -> None:
    """Update the closure rate for each grade as labelled panel rows arrive."""
    (panel, scorecard, spec), output = _load_scoring_inputs(
        spark, args
    ), VersionedParquet(spark, args.output, "yr")
    scoring.maintain_event_rates(
        panel, scorecard.edges, output, _build_stream_run(args), spec
    ).awaitTermination()


def _index(spark: SparkSession, args: Namespace) -> None:
    """Update the company index as workplace rows arrive."""
    master = _build_feed(spark, args).master()
    output = _open_batch_partitioned_table(spark, args.output)
    months = Months.with_history(args.year)
    standing.maintain_company_index(
        master, months, output, _build_stream_run(args)
    ).awaitTermination()


def _matches(spark: SparkSession, args: Namespace) -> None:
    """Join the score stream to the registry stream."""
    months = Months.with_history(args.year)
    company_index = build_company_index(
        read_master(table(spark, args, "workplaces"), months), months
    )
    registry = Feed(spark, args.registry_arrivals, args.files_per_batch).registry()
    state, output = (
        _open_batch_partitioned_table(spark, path) for path in (args.seen, args.output)
    )
    scores = _build_score_stream(spark, args)
    standing.append_matches(
        scores, registry, company_index, months, state, output, _build_stream_run(args)
    ).awaitTermination()


def _ranks(spark: SparkSession, args: Namespace) -> None:
    """Update the lookup table from score to industry rank as panel rows arrive."""
    scores = _build_score_stream(spark, args)
    output = VersionedParquet(spark, args.output)
    standing.maintain_peer_ranks(
        scores, _load_static_registry(spark, args), output, _build_stream_run(args)
    ).awaitTermination()


def _trend(spark: SparkSession, args: Namespace) -> None:
    """Update each company's score trend as panel rows arrive."""
    scores = _build_score_stream(spark, args)
    output = _open_batch_partitioned_table(spark, args.output)
    standing.maintain_score_trend(
        scores, _load_static_registry(spark, args), output, _build_stream_run(args)
    ).awaitTermination()


def add_commands(commands: Commands) -> None:
    """Register the streaming subcommands."""
    scores = commands.add("stream-scores", _scores)
    rates = commands.add("stream-event-rates", _event_rates)
    ranks = commands.add("stream-ranks", _ranks, registry="the company registry")
    trend = commands.add("stream-trend", _trend, registry="the company registry")
    index = commands.add("stream-index", _index)
    intake = commands.add("stream-intake", _intake)
    intake.add_argument(
        "--quarantine", required=True, metavar="PATH", help="where unreadable rows go"
    )
    intake.add_argument(
        "--ledger",
        required=True,
        metavar="PATH",
        help="where every row's outcome is listed",
    )
    matches = commands.add(
        "stream-matches", _matches, workplaces="the workplace master"
    )
    matches.add_argument(
        "--registry-arrivals",
        required=True,
        metavar="PATH",
        help="where registry files appear",
    )
    matches.add_argument(
        "--seen", required=True, metavar="PATH", help="where rows wait for partners"
    )
    predictions = commands.add("stream-predictions", _predictions)
    predictions.add_argument(
        "first_month", type=month, metavar="YYYYMM", help="the first month to score"
    )
    predictions.add_argument(
        "--model", required=True, metavar="PATH", help="the saved model"
    )

    for parser in (scores, intake, rates, ranks, trend, matches):
        parser.add_argument(
            "--scorecard", required=True, metavar="PATH", help="the saved scorecard"
        )
    for parser in (ranks, trend, index, matches):
        parser.add_argument(
            "year", type=int, help="the target year; it and the year before count"
        )
    for parser in (scores, intake, rates, ranks, trend, index, matches, predictions):
        parser.add_argument(
            "--arrivals",
            required=True,
            metavar="PATH",
            help="where Parquet files appear",
        )
        parser.add_argument(
            "--output", required=True, metavar="PATH", help="where the result is kept"
        )
        parser.add_argument(
            "--checkpoint",
            required=True,
            metavar="PATH",
            help="where progress is recorded",
        )
        parser.add_argument(
            "--interval",
            help="such as '5 minutes'; default: take what is there and end",
        )
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--statuses",
            help="such as 'y_1 string, y_2 string'; default: as in the arrived files",
        )
