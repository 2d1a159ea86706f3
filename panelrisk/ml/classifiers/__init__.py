"""Registry of the thirteen closure risk classifiers.

A classifier is an immutable set of hyperparameters. Fitting it returns a stage that adds a ``score`` column
(higher means greater closure risk) and a 0/1 ``prediction`` column.
"""

from collections.abc import Mapping
from dataclasses import replace
from typing import Protocol

from panelrisk.ml.classifiers.gaussian import (
    LinearDiscriminant,
    NaiveBayes,
    QuadraticDiscriminant,
)
from panelrisk.ml.classifiers.linear import LinearSvm, Logistic, Ridge
from panelrisk.ml.classifiers.trees import BoostedTrees, DecisionTree, Forest
from panelrisk.ml.classifiers.voting import NearestNeighbours
from panelrisk.ml.stage import Stage
from panelrisk.ml.training import TrainingSet


class Classifier(Protocol):
    """A hashable estimator that fits a scoring stage on preprocessed training data."""

    def fit(self, training_set: TrainingSet) -> Stage:
        """Fit on a training set, which must contain both classes."""


CLASSIFIERS: Mapping[str, Classifier] = {
    "logistic": Logistic(),
    "ridge": Ridge(),
    "boosted_trees": BoostedTrees(trees=100, depth=6, rate=0.3),
    "slow_boosting": BoostedTrees(trees=100, depth=6, rate=0.03, row_share=0.8),
    "gradient_boosting": BoostedTrees(trees=100, depth=3, rate=0.1),
    "naive_bayes": NaiveBayes(),
    "linear_discriminant": LinearDiscriminant(),
    "quadratic_discriminant": QuadraticDiscriminant(),
    "unbagged_forest": Forest(bootstrap=False),
    "random_forest": Forest(bootstrap=True),
    "linear_svm": LinearSvm(),
    "decision_tree": DecisionTree(),
    "knn": NearestNeighbours(),
}

# Default candidates compared by the prediction job.
LIVE_CLASSIFIERS: Mapping[str, Classifier] = {
    name: CLASSIFIERS[name] for name in ("logistic", "ridge", "boosted_trees")
}


def with_tree_limits(classifier: Classifier, **limits: int | None) -> Classifier:
    """Return a copy with ``trees``, ``depth`` and ``cut_points`` overridden, skipping None or unsupported limits."""
    overrides = {
        name: value
        for name, value in limits.items()
        if value is not None and hasattr(classifier, name)
    }
    return replace(classifier, **overrides)
