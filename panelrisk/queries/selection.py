"""Queries that validate, compare, tune, finalise and explain closure models on the base year."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelrisk.errors import TooFewRowsError
from panelrisk.ml import importance
from panelrisk.ml.classifiers import CLASSIFIERS, LIVE_CLASSIFIERS, Classifier
from panelrisk.ml.comparison import compare
from panelrisk.ml.metrics import METRICS
from panelrisk.ml.model import MINIMAL_PREPROCESSING, ClosureModel, PreprocessingConfig
from panelrisk.ml.tuning import (
    BOOSTED_GRID,
    LOGISTIC_GRID,
    STANDARD_GRIDS,
    TUNING_PREPARATION,
    Grid,
    grid_search,
    search_schema,
)
from panelrisk.ml.validation import FOLD_TABLE_SCHEMA, Experiment, fold_table
from panelrisk.operators.scorecard import ScorecardSpec, fit_scorecard
from panelrisk.plans import modelling
from panelrisk.queries.folder import (
    SCORED_MONTHS,
    DataFolder,
    make_scratch_table,
    build_or_empty,
)
from panelrisk.runtime import create_local_df, make_scratch_path
from panelrisk.schema import LABEL, REGISTRY_JOIN_KEY
from panelrisk.sources.table import write_table

Candidates = Mapping[str, Classifier]


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate logistic regression on four stratified folds, fitting the filter and class balancing per fold."""
    train_df, _ = DataFolder(spark, data_dir).train_and_test()

    def run_cross_validation() -> DataFrame:
        _, results = Experiment.set_up(train_df, PreprocessingConfig()).cross_validate(
            CLASSIFIERS["logistic"]
        )
        return fold_table(spark, results)

    return build_or_empty(spark, FOLD_TABLE_SCHEMA, run_cross_validation)


def mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean fold metrics and training time of the closed-form classifiers as a quick baseline for a panel."""
    names = ("ridge", "naive_bayes", "linear_discriminant", "quadratic_discriminant")
    train_df, _ = DataFolder(spark, data_dir).train_and_test()
    return compare(
        train_df, None, {name: CLASSIFIERS[name] for name in names}
    ).fold_means()


def compare_candidates(
    spark: SparkSession, data_dir: str, candidates: Candidates = LIVE_CLASSIFIERS
) -> DataFrame:
    """Return the leaderboard of the candidates, by default the three live classifiers."""
    return compare(
        *DataFolder(spark, data_dir).train_and_test(), candidates
    ).leaderboard()


def compare_all_candidates(
    spark: SparkSession, data_dir: str, candidates: Candidates = CLASSIFIERS
) -> DataFrame:
    """Return the leaderboard of all thirteen classifiers, with metrics rounded to four decimals."""
    leaderboard_df = compare_candidates(spark, data_dir, candidates)
    return leaderboard_df.withColumns(
        {metric: F.round(metric, 4) for metric in METRICS}
    )


def train_and_save_candidates(
    spark: SparkSession,
    data_dir: str,
    candidates: Candidates = LIVE_CLASSIFIERS,
    path: str | None = None,
) -> DataFrame:
    """Train and save the candidates sequentially, and report each one's training time and test AUC after reloading."""
    train_df, test_df = DataFolder(spark, data_dir).train_and_test()
    return modelling.train_and_save(
        train_df, test_df, path or make_scratch_path(spark, "models"), candidates
    )


def select_and_explain(
    spark: SparkSession, data_dir: str, candidates: Candidates = LIVE_CLASSIFIERS
) -> DataFrame:
    """Select the candidate with the best test recall and rank its features by permutation importance."""
    return modelling.select_and_explain(
        DataFolder(spark, data_dir).base_year(), classifiers=candidates
    ).report()


def score_with_selected_features(
    spark: SparkSession, data_dir: str, candidates: Candidates = LIVE_CLASSIFIERS
) -> DataFrame:
    """Score every company-month with a scorecard fitted on the best classifier's important features.

    ``model`` names that classifier, and ``features`` lists the features by descending importance. If no
    feature is important to any classifier, the standard features are used and ``model`` is null.
    """
    folder = DataFolder(spark, data_dir)
    selection = modelling.select_and_explain(folder.base_year(), classifiers=candidates)
    selected_features = selection.useful_features
    dataset = folder.scoring_dataset()
    spec = ScorecardSpec(selected_features) if selected_features else ScorecardSpec()
    model_col = (
        lit(selection.comparison.winner.name if selected_features else None)
        .cast("string")
        .alias("model")
    )
    features_col = lit(",".join(spec.features)).alias("features")
    return (
        fit_scorecard(dataset, spec)
        .score(dataset)
        .select(*REGISTRY_JOIN_KEY, LABEL, "final_score", model_col, features_col)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in a naive Bayes model's training recall when each feature is permuted."""
    train_df, _ = DataFolder(spark, data_dir).train_and_test()

    def compute_importance() -> DataFrame:
        model = MINIMAL_PREPROCESSING.fit(train_df).fit(CLASSIFIERS["naive_bayes"])
        return create_local_df(
            spark,
            importance.permutation_importance(model, train_df),
            importance.IMPORTANCE_SCHEMA,
        )

    return build_or_empty(spark, importance.IMPORTANCE_SCHEMA, compute_importance)


def _run_grid_search(spark: SparkSession, data_dir: str, grid: Grid) -> DataFrame:
    train_df, _ = DataFolder(spark, data_dir).train_and_test()

    def search() -> DataFrame:
        return grid_search(
            Experiment.set_up(train_df, TUNING_PREPARATION, stratified=False), grid
        ).fold_table()

    return build_or_empty(spark, search_schema(), search)


def grid_search_logistic(
    spark: SparkSession, data_dir: str, grid: Grid = LOGISTIC_GRID
) -> DataFrame:
    """Return per-fold recall for the untuned logistic model and each parameter combination in the grid."""
    return _run_grid_search(spark, data_dir, grid)


def grid_search_boosted(
    spark: SparkSession, data_dir: str, grid: Grid = BOOSTED_GRID
) -> DataFrame:
    """Return per-fold recall for the untuned boosted trees and each parameter combination in the grid."""
    return _run_grid_search(spark, data_dir, grid)


def tune_and_finalize(
    spark: SparkSession, data_dir: str, grids: Mapping[str, Grid] = STANDARD_GRIDS
) -> DataFrame:
    """Tune logistic regression and boosted trees, test both, and refit the one with the higher recall."""
    train_df, test_df = DataFolder(spark, data_dir).train_and_test()
    return build_or_empty(
        spark,
        modelling.TUNING_SCHEMA,
        lambda: modelling.tune_and_finalize(train_df, test_df, grids).report(),
    )


def fit_and_save_final_model(folder: DataFolder) -> str | None:
    """Fit and save logistic regression on the whole base year. Return its path, or ``None`` if a class has no rows."""
    preprocessing = replace(MINIMAL_PREPROCESSING, min_class_rows=1)
    try:
        model = modelling.refit_final_model(
            *folder.train_and_test(), CLASSIFIERS["logistic"], preprocessing
        )
    except TooFewRowsError:
        return None
    path = make_scratch_path(folder.spark, "closure_model")
    model.save(folder.spark, path)
    return path


def finalize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the final model, and return its weights."""
    rows = []
    if path := fit_and_save_final_model(DataFolder(spark, data_dir)):
        model = ClosureModel.load(spark, path)
        terms = {**model.scorer.weights, "intercept": model.scorer.intercept}
        rows = [(term, weight, model.n_rows) for term, weight in terms.items()]
    return create_local_df(spark, rows, "term string, weight double, n_rows long")


def predict_later_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the saved final model's predictions for every company-month after the base year."""
    folder = DataFolder(spark, data_dir)
    path = fit_and_save_final_model(folder)
    if path is None:
        return create_local_df(
            spark,
            [],
            "company_id string, ym int, n_filled int, score double, prediction int",
        )
    table = make_scratch_table(spark, "closure_predictions")
    model = ClosureModel.load(spark, path)
    write_table(
        modelling.predict_closures(model, folder.panel(), SCORED_MONTHS.first),
        table,
        "fail",
    )
    return table.read()
