"""CLI commands to select, tune, finalize and apply a closure model."""

from argparse import Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelrisk.cli.options import (
    Commands,
    json_file,
    month,
    print_record,
    print_table,
    table,
)
from panelrisk.errors import ConfigurationError
from panelrisk.ml.classifiers import (
    CLASSIFIERS,
    LIVE_CLASSIFIERS,
    Classifier,
    with_tree_limits,
)
from panelrisk.ml.model import MINIMAL_PREPROCESSING, ClosureModel, PreprocessingConfig
from panelrisk.ml.tuning import STANDARD_GRIDS, TUNING_PREPARATION, Grid
from panelrisk.operators.datasets import TrainWindow
from panelrisk.plans import modelling
from panelrisk.schema import LABEL
from panelrisk.sources.inputs import read_panel
from panelrisk.sources.table import WRITE_MODES, write_table


def _load_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    extra_cols = [] if args.target == LABEL else [args.target]
    return read_panel(
        table(spark, args, "panel"),
        args.years or [args.train_start.year],
        args.features,
        extra_cols,
    )


def _build_train_window(args: Namespace) -> TrainWindow:
    return TrainWindow(args.train_start, args.train_end)


def _load_train_test_split(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return modelling.train_and_test(
        _load_panel(spark, args), _build_train_window(args), args.features, args.target
    )


def _build_preprocessing_config(
    base: PreprocessingConfig, args: Namespace
) -> PreprocessingConfig:
    return replace(
        base,
        features=tuple(args.features),
        target=args.target,
        seed=args.seed,
        slack=args.slack,
    )


def _build_classifier(name: str, args: Namespace) -> Classifier:
    return with_tree_limits(
        CLASSIFIERS[name],
        trees=args.trees,
        depth=args.depth,
        cut_points=args.cut_points,
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train classifiers sequentially, saving each under its name and logging its training time."""
    candidates = {name: _build_classifier(name, args) for name in args.candidates}
    preprocessing = _build_preprocessing_config(PreprocessingConfig(), args)
    print_table(
        modelling.train_and_save(
            *_load_train_test_split(spark, args), args.save, candidates, preprocessing
        )
    )


def _select(spark: SparkSession, args: Namespace) -> None:
    """Compare classifiers by test recall and rank the best model's features by permutation importance."""
    candidates = {name: _build_classifier(name, args) for name in args.candidates}
    preprocessing = _build_preprocessing_config(PreprocessingConfig(), args)
    selection = modelling.select_and_explain(
        _load_panel(spark, args), _build_train_window(args), preprocessing, candidates
    )
    print_table(selection.comparison.fold_means().orderBy("model"))
    print_table(selection.comparison.leaderboard())
    print_table(selection.report())
    if args.save and selection.comparison.winner:
        selection.comparison.winner.model.save(spark, args.save)


def _tune(spark: SparkSession, args: Namespace) -> None:
    """Grid-search classifiers and refit the one with the best test recall on all labelled rows."""
    grids = STANDARD_GRIDS
    if args.grids:
        if unknown := sorted(set(args.grids) - set(CLASSIFIERS)):
            raise ConfigurationError(f"there is no classifier {', '.join(unknown)}")
        grids = {
            name: Grid(CLASSIFIERS[name], param_grid)
            for name, param_grid in args.grids.items()
        }
    preprocessing = _build_preprocessing_config(TUNING_PREPARATION, args)
    tuning = modelling.tune_and_finalize(
        *_load_train_test_split(spark, args), grids, preprocessing
    )
    for candidate in tuning.tuned.values():
        print_table(candidate.search.fold_table())
    print_table(tuning.report())
    if args.save:
        tuning.final_model.save(spark, args.save)


def _finalize(spark: SparkSession, args: Namespace) -> None:
    """Fit one classifier on the combined train and test sets and save it."""
    preprocessing = _build_preprocessing_config(
        MINIMAL_PREPROCESSING if args.as_is else PreprocessingConfig(), args
    )
    model = modelling.refit_final_model(
        *_load_train_test_split(spark, args),
        _build_classifier(args.classifier, args),
        preprocessing,
    )
    model.save(spark, args.save)


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score company-months for closure risk with a saved model."""
    model = ClosureModel.load(spark, args.model)
    predictions = modelling.predict_closures(
        model, table(spark, args, "panel").read(), args.first_month
    )
    print_record(write_table(predictions, table(spark, args, "output"), args.mode))


def add_commands(commands: Commands) -> None:
    """Register the modelling subcommands."""
    select = commands.add("select", _select, panel="the feature panel")
    train = commands.add("train", _train, panel="the feature panel")
    for parser in (select, train):
        parser.add_argument(
            "--candidates",
            nargs="+",
            choices=list(CLASSIFIERS),
            default=list(LIVE_CLASSIFIERS),
        )
    tune = commands.add("tune", _tune, panel="the feature panel")
    tune.add_argument(
        "--grids",
        type=json_file,
        metavar="FILE",
        help='JSON such as {"logistic": {"C": [1, 3]}}',
    )
    finalize = commands.add("finalize", _finalize, panel="the feature panel")
    finalize.add_argument("classifier", choices=list(CLASSIFIERS))
    finalize.add_argument(
        "--as-is",
        action="store_true",
        help="neither filter features nor balance classes",
    )
    for parser in (select, train, finalize):
        parser.add_argument(
            "--trees", type=int, help="the number of trees in an ensemble"
        )
        parser.add_argument(
            "--depth",
            type=int,
            help="the greatest depth of a tree; forests have none by default",
        )
        parser.add_argument(
            "--cut-points",
            type=int,
            help="the most cuts of one input that a tree's node tries",
        )

    window = TrainWindow()
    preprocessing = PreprocessingConfig()
    for parser in (select, train, tune, finalize):
        parser.add_argument(
            "--save",
            required=parser in (train, finalize),
            metavar="PATH",
            help="where models go",
        )
        parser.add_argument(
            "--years",
            type=int,
            nargs="+",
            help="the years to read; default: that of the start",
        )
        parser.add_argument(
            "--train-start",
            type=date.fromisoformat,
            default=window.start,
            metavar="DATE",
        )
        parser.add_argument(
            "--train-end", type=date.fromisoformat, default=window.end, metavar="DATE"
        )
        parser.add_argument(
            "--features", nargs="+", default=preprocessing.features, metavar="NAME"
        )
        parser.add_argument(
            "--target", default=preprocessing.target, help="the 0/1 column to predict"
        )
        parser.add_argument("--seed", type=int, default=preprocessing.seed)
        parser.add_argument(
            "--slack",
            type=float,
            default=preprocessing.slack,
            help="above 1: approximate neighbours",
        )

    predict = commands.add(
        "predict", _predict, panel="the feature panel", output="where predictions go"
    )
    predict.add_argument(
        "first_month", type=month, metavar="YYYYMM", help="the first month to score"
    )
    predict.add_argument(
        "--model", required=True, metavar="PATH", help="the saved model"
    )
    predict.add_argument(
        "--mode",
        choices=WRITE_MODES,
        default="fail",
        help="what to do if the output exists",
    )
