"""Jobs for selecting, tuning, refitting and applying a closure prediction model."""

import logging
import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from panelrisk.functions.missing import fill_missing_category
from panelrisk.ml.classifiers import LIVE_CLASSIFIERS, Classifier
from panelrisk.ml.collinearity import screen_collinear_features
from panelrisk.ml.comparison import Comparison, compare
from panelrisk.ml.folds import FOLDS
from panelrisk.ml.importance import (
    DEFAULT_REPEATS,
    FeatureImportance,
    permutation_importance,
)
from panelrisk.ml.metrics import METRICS, Evaluation, area_under_roc, evaluate
from panelrisk.ml.model import ClosureModel, PreprocessingConfig
from panelrisk.ml.tuning import (
    BASELINE,
    STANDARD_GRIDS,
    TUNING_PREPARATION,
    Grid,
    Search,
    grid_search,
)
from panelrisk.ml.validation import Experiment
from panelrisk.operators.datasets import (
    TrainWindow,
    filter_complete_rows,
    build_model_dataset,
    summarize_splits,
)
from panelrisk.runtime import (
    create_local_df,
    materialize,
    materialize_as_parquet,
    run_concurrently,
)
from panelrisk.schema import COMPANY_MONTH_KEY, LABEL, MODEL_FEATURES

log = logging.getLogger(__name__)

SELECTION_SCHEMA = (
    "feature string, place int, importance_mean double, importance_std double, "
    "model string, test_recall double, train_rows long"
)
TRAINING_LOG_SCHEMA = (
    "model string, run_no int, train_rows long, test_rows long, balanced_rows long, n_features int, "
    "start_second double, end_second double, train_seconds double, auc double, failure string"
)
BACKTEST_SCHEMA = "ym int, n_rows long, n_closed long, mean_risk double, brier double, model_auc double, score_auc double"
TUNING_SCHEMA = (
    "model string, settings_tried int, setting string, baseline_cv_recall double, cv_recall double, "
    "accuracy double, recall double, prec double, f1 double, auc double, "
    "is_winner boolean, test_rows long, refit_rows long"
)


def train_and_test(
    panel: DataFrame,
    window: TrainWindow = TrainWindow(),
    features: Sequence[str] = MODEL_FEATURES,
    target: str = LABEL,
) -> tuple[DataFrame, DataFrame]:
    """Split the panel's complete, labelled rows into train (inside the window) and test (outside it) sets."""
    return window.split(
        filter_complete_rows(build_model_dataset(panel, features, target), features)
    )


class SelectionResult(NamedTuple):
    """A model comparison and the best model's feature importances, which are empty if all candidates failed."""

    comparison: Comparison
    importances: list[FeatureImportance]
    train_rows: int

    def report(self) -> DataFrame:
        """Return one row per feature of the best model, in descending order of importance."""
        winner = self.comparison.winner
        rows = [
            (
                importance.feature,
                importance.place,
                importance.importance_mean,
                importance.importance_std,
            )
            + (winner.name, winner.test.recall, self.train_rows)
            for importance in self.importances
        ]
        return create_local_df(self.comparison.spark, rows, SELECTION_SCHEMA)

    @property
    def useful_features(self) -> tuple[str, ...]:
        """The features whose permutation reduces the best model's recall, in descending order of importance."""
        return tuple(
            importance.feature
            for importance in self.importances
            if importance.importance_mean > 0
        )


def select_and_explain(
    panel: DataFrame,
    window: TrainWindow = TrainWindow(),
    preparation: PreprocessingConfig = PreprocessingConfig(),
    classifiers: Mapping[str, Classifier] = LIVE_CLASSIFIERS,
    repeats: int = DEFAULT_REPEATS,
) -> SelectionResult:
    """Split a panel by time, select the candidate with the best test recall, and rank its features.

    The best model is selected on the test set, so its test metrics are somewhat optimistic.
    """
    train, test = train_and_test(
        panel, window, preparation.features, preparation.target
    )
    # Materialize the training set: the split summary, model comparison and permutation importance all read it.
    train = materialize_as_parquet(train)
    split_sizes = {}
    for row in summarize_splits(
        window.mark(train.unionByName(test)), preparation.target
    ).collect():
        log.info(
            "%s set: %d to %d, %d rows",
            row.split,
            row.first_ym,
            row.last_ym,
            row.n_rows,
        )
        split_sizes[row.split] = row.n_rows
    comparison = compare(train, test, classifiers, preparation)
    importances = []
    if winner := comparison.winner:
        importances = permutation_importance(
            winner.model, train, preparation.target, repeats, preparation.seed
        )
    return SelectionResult(comparison, importances, split_sizes.get("train", 0))


def train_and_save(
    train: DataFrame,
    test: DataFrame,
    path: str,
    classifiers: Mapping[str, Classifier] = LIVE_CLASSIFIERS,
    preparation: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Train candidates sequentially, save each to ``path/<name>``, and return their timings and test ROC AUC."""
    comparison = compare(train, test, classifiers, preparation, save_under=path)
    if prepared := comparison.prepared:
        sizes = (
            prepared.real_rows,
            comparison.test_rows,
            prepared.training.n_rows,
            len(prepared.fill.columns),
        )
    else:
        n_rows = train.count()
        collinearity_threshold = preparation.collinearity or math.inf
        screening = screen_collinear_features(
            train, preparation.features, preparation.target, collinearity_threshold
        )
        sizes = (
            n_rows,
            comparison.test_rows,
            n_rows,
            sum(result.kept for result in screening),
        )
    run_numbers = {name: number for number, name in enumerate(classifiers, start=1)}
    rows = [
        (run.name, run_numbers[run.name], *sizes, *run.span)
        + (
            (None, None, run.failure)
            if run.failure
            else (round(run.train_seconds, 2), run.test.auc, None)
        )
        for run in comparison.candidates
    ]
    return create_local_df(
        train.sparkSession, sorted(rows, key=lambda row: row[1]), TRAINING_LOG_SCHEMA
    )


def refit_final_model(
    train: DataFrame,
    test: DataFrame,
    classifier: Classifier,
    preparation: PreprocessingConfig,
) -> ClosureModel:
    """Refit the selected classifier and its preprocessing on all labelled rows."""
    return preparation.fit(train.unionByName(test)).fit(classifier)


class TunedCandidate(NamedTuple):
    """A grid search result and the test metrics of its best model."""

    search: Search
    test: Evaluation


class TuningResult(NamedTuple):
    """All tuned classifiers, the name of the best one, and its model refitted on all labelled rows."""

    tuned: dict[str, TunedCandidate]
    winner: str
    final_model: ClosureModel

    def report(self) -> DataFrame:
        """Return one row per classifier with its search summary, selected hyperparameters and test metrics."""
        rows = [
            (
                name,
                len(search.results) - 1,
                search.chosen,
                search.mean(BASELINE),
                search.mean(search.chosen),
            )
            + tuple(getattr(test_metrics, metric) for metric in METRICS)
            + (name == self.winner, test_metrics.n_rows, self.final_model.n_rows)
            for name, (search, test_metrics) in self.tuned.items()
        ]
        return create_local_df(
            self.tuned[self.winner].search.spark, rows, TUNING_SCHEMA
        )


def tune_and_finalize(
    train: DataFrame,
    test: DataFrame,
    grids: Mapping[str, Grid] = STANDARD_GRIDS,
    preparation: PreprocessingConfig = TUNING_PREPARATION,
    n_folds: int = FOLDS,
) -> TuningResult:
    """Search each grid by mean cross-validation recall, and refit the candidate with the best test recall.

    All grids share the same unstratified folds. Ties are broken in favour of the first grid listed.
    """
    experiment = Experiment.set_up(train, preparation, n_folds, stratified=False)

    def tune(grid: Grid) -> TunedCandidate:
        search = grid_search(experiment, grid)
        return TunedCandidate(
            search, evaluate(search.model.transform(test), preparation.target)
        )

    tuned = dict(
        zip(
            grids,
            run_concurrently(
                train.sparkSession, [partial(tune, grid) for grid in grids.values()]
            ),
        )
    )
    winner = max(tuned, key=lambda name: tuned[name].test.recall)
    classifier = grids[winner].candidates()[tuned[winner].search.chosen]
    return TuningResult(
        tuned, winner, refit_final_model(train, test, classifier, preparation)
    )


def predict_closures(
    model: ClosureModel, panel: DataFrame, start_month: int
) -> DataFrame:
    """Predict closure risk from ``start_month`` onwards for rows with a company ID. Missing features are imputed."""
    df = panel.filter(f"ym >= {start_month:d} AND company_id IS NOT NULL")
    if "industry" in model.columns:
        df = df.withColumn("industry", fill_missing_category("industry"))
    return model.transform(df).select(
        *COMPANY_MONTH_KEY, "n_filled", "score", "prediction"
    )


def backtest(model: ClosureModel, scores: DataFrame) -> DataFrame:
    """Evaluate model probabilities and scorecard scores against observed closures for each month."""
    predictions = materialize(
        model.transform(scores).selectExpr("ym", LABEL, "score AS risk", "final_score")
    )
    risk_metrics = [
        expr("avg(risk) AS mean_risk"),
        expr(f"avg(pow(risk - {LABEL}, 2)) AS brier"),
    ]
    report = predictions.groupBy("ym").agg(
        count("*").alias("n_rows"), F.sum(LABEL).alias("n_closed"), *risk_metrics
    )
    for name, risk_score in {
        "model_auc": col("risk"),
        "score_auc": -col("final_score"),
    }.items():
        monthly_auc = area_under_roc(
            predictions.withColumn("score", risk_score), ["ym"]
        )
        report = report.join(monthly_auc.selectExpr("ym", f"auc AS {name}"), "ym")
    return report
