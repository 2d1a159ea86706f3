"""Classifiers that model each class as a Gaussian distribution and score by posterior log-odds."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelrisk.functions.sqltext import double, quoted, weighted_sum
from panelrisk.ml.classifiers.linear import LinearScore
from panelrisk.ml.stage import Stage, with_score
from panelrisk.ml.training import TrainingSet


@dataclass(frozen=True)
class GaussianScore(Stage):
    """Scores each row by comparing its Mahalanobis distances to the means of class 0 and class 1.

    ``whitenings`` holds the inverse Cholesky factor of each class's covariance matrix.
    """

    inputs: list[str]
    means: list[list[float]]
    whitenings: list[list[list[float]]]
    offset: float

    @classmethod
    def of(
        cls, training_set: TrainingSet, covariances: list[np.ndarray]
    ) -> "GaussianScore":
        """Build a scorer from per-class covariance matrices, using class frequencies as priors."""
        open_stats, closed_stats = training_set.moments()
        whitenings = [
            np.tril(np.linalg.inv(np.linalg.cholesky(cov))) for cov in covariances
        ]
        open_log_det, closed_log_det = (
            np.log(whitening.diagonal()).sum() for whitening in whitenings
        )
        return cls(
            training_set.inputs,
            [open_stats.mean.tolist(), closed_stats.mean.tolist()],
            [whitening.tolist() for whitening in whitenings],
            float(
                math.log(closed_stats.count / open_stats.count)
                + closed_log_det
                - open_log_det
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        open_sq_dist, closed_sq_dist = map(
            self._squared_distance, self.means, self.whitenings
        )
        return with_score(
            df,
            expr(
                f"{double(self.offset)} + (({open_sq_dist}) - ({closed_sq_dist})) / 2"
            ),
            0,
        )

    def _squared_distance(self, mean: list[float], whitening: list[list[float]]) -> str:
        centred = [
            f"({quoted(name)} - {double(feature_mean)})"
            for name, feature_mean in zip(self.inputs, mean)
        ]
        return " + ".join(
            f"pow({weighted_sum(weights, centred)}, 2)" for weights in whitening
        )


@dataclass(frozen=True)
class NaiveBayes:
    """Gaussian naive Bayes. Adds ``smoothing`` times the largest overall feature variance to every variance."""

    smoothing: float = 1e-9

    def fit(self, training_set: TrainingSet) -> GaussianScore:
        open_stats, closed_stats = training_set.moments()
        overall_stats = open_stats.merge(closed_stats)
        epsilon = self.smoothing * (
            overall_stats.scatter.diagonal().max() / overall_stats.count or 1.0
        )
        variances = [
            stats.scatter.diagonal() / stats.count + epsilon
            for stats in (open_stats, closed_stats)
        ]
        return GaussianScore.of(
            training_set, [np.diag(variance) for variance in variances]
        )


@dataclass(frozen=True)
class LinearDiscriminant:
    """Linear discriminant analysis (LDA), with ``ridge`` added to the diagonal of the pooled covariance."""

    ridge: float = 1e-6

    def fit(self, training_set: TrainingSet) -> LinearScore:
        open_stats, closed_stats = training_set.moments()
        pooled_cov = (open_stats.scatter + closed_stats.scatter) / (
            open_stats.count + closed_stats.count - 2
        )
        weights = np.linalg.solve(
            pooled_cov + self.ridge * np.eye(len(pooled_cov)),
            closed_stats.mean - open_stats.mean,
        )
        midpoint = (open_stats.mean + closed_stats.mean) / 2
        return LinearScore.of(
            training_set,
            weights,
            math.log(closed_stats.count / open_stats.count) - weights @ midpoint,
        )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Quadratic discriminant analysis (QDA), with ``ridge`` added to the diagonal of each class's sample covariance."""

    ridge: float = 1e-6

    def fit(self, training_set: TrainingSet) -> GaussianScore:
        ridge_term = self.ridge * np.eye(len(training_set.inputs))
        return GaussianScore.of(
            training_set,
            [
                stats.scatter / (stats.count - 1) + ridge_term
                for stats in training_set.moments()
            ],
        )
