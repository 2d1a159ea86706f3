"""Classifiers whose score is a linear function of the unscaled features."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelrisk.functions.sqltext import double, quoted, weighted_sum
from panelrisk.ml.stage import Stage, with_score
from panelrisk.ml.training import TrainingSet


@dataclass(frozen=True)
class LinearScore(Stage):
    """Scores each row by its raw margin, or by the probability of class 1 if ``log_odds`` is set."""

    weights: dict[str, float]
    intercept: float
    log_odds: bool = False

    @classmethod
    def of(
        cls,
        training_set: TrainingSet,
        weights: np.ndarray,
        intercept: float,
        log_odds: bool = False,
    ) -> "LinearScore":
        """Build a scorer with one weight per feature of ``training_set``."""
        return cls(
            dict(zip(training_set.inputs, weights.tolist())), float(intercept), log_odds
        )

    def transform(self, df: DataFrame) -> DataFrame:
        margin = f"{double(self.intercept)} + {weighted_sum(self.weights.values(), map(quoted, self.weights))}"
        if self.log_odds:
            return with_score(df, expr(f"1 / (1 + exp(-({margin})))"), 0.5)
        return with_score(df, expr(margin), 0)


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with an L2 penalty.

    Minimises ``C`` times the summed log loss plus half the squared weight norm. The intercept is not penalised.
    """

    C: float = 1.0
    max_iterations: int = 2000
    tolerance: float = 1e-12

    def fit(self, training_set: TrainingSet) -> LinearScore:
        # MLlib averages the loss, so divide the penalty by the row count.
        model = LogisticRegression(
            regParam=1 / (self.C * training_set.n_rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(training_set.vectors())
        return LinearScore.of(
            training_set, model.coefficients.toArray(), model.intercept, log_odds=True
        )


@dataclass(frozen=True)
class Ridge:
    """Ridge classifier: closed-form least squares on -1/+1 labels with an L2 penalty of ``alpha``."""

    alpha: float = 1.0

    def fit(self, training_set: TrainingSet) -> LinearScore:
        open_stats, closed_stats = training_set.moments()
        _, mean, scatter = open_stats.with_constant(-1).merge(
            closed_stats.with_constant(1)
        )
        regularised_scatter = scatter[:-1, :-1] + self.alpha * np.eye(
            len(training_set.inputs)
        )
        weights = np.linalg.solve(regularised_scatter, scatter[:-1, -1])
        return LinearScore.of(training_set, weights, mean[-1] - weights @ mean[:-1])


@dataclass(frozen=True)
class LinearSvm:
    """Linear SVM. Minimises the mean hinge loss plus ``penalty`` times half the squared weight norm."""

    penalty: float = 1e-4
    max_iterations: int = 100

    def fit(self, training_set: TrainingSet) -> LinearScore:
        estimator = LinearSVC(
            regParam=self.penalty, standardization=False, maxIter=self.max_iterations
        )
        model = estimator.setWeightCol("count").fit(training_set.ordered_vectors())
        return LinearScore.of(
            training_set, model.coefficients.toArray(), model.intercept
        )
