"""Logistic regression for a small number of features, using Newton's method with one Spark aggregation per step."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MAX_ITERATIONS = 60


def fit_logistic(examples: DataFrame, penalties: np.ndarray) -> np.ndarray:
    """Return the weights that minimise the mean logistic loss plus the L2 term ``penalties @ weights**2 / 2``.

    Each example has an ``inputs`` array and a ``target`` probability. With no examples, all weights are 0.
    """
    n_features = len(penalties)
    n_examples = max(examples.count(), 1)
    weights = np.zeros(n_features)
    step = np.zeros(n_features)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights - step
        stats = np.zeros(1 + n_features + n_features**2)
        partial_sums = examples.mapInArrow(
            partial(_compute_loss_and_derivatives, weights=candidate),
            "cell long, value double",
        )
        for index, value in partial_sums.groupBy("cell").sum("value").collect():
            stats[index] = value / n_examples
        loss = stats[0] + penalties @ candidate**2 / 2
        if loss > best_loss:
            step /= 2
            continue
        weights = candidate
        best_loss = loss
        gradient = stats[1 : n_features + 1] + penalties * candidate
        step = np.linalg.solve(
            stats[n_features + 1 :].reshape(n_features, n_features)
            + np.diag(penalties),
            gradient,
        )
        if gradient @ step < 1e-10:
            return weights - step
    return weights


def _compute_loss_and_derivatives(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's summed loss, gradient and Hessian, flattened into one vector in that order."""
    sums = np.zeros(1 + len(weights) + len(weights) ** 2)
    for batch in batches:
        inputs = batch["inputs"].flatten().to_numpy().reshape(-1, len(weights))
        targets = batch["target"].to_numpy()
        margins = inputs @ weights
        probs = (1 + np.tanh(margins / 2)) / 2
        loss = np.logaddexp(0, margins) - targets * margins
        hessian = inputs.T * (probs * (1 - probs)) @ inputs
        sums += np.concatenate(
            [[loss.sum()], inputs.T @ (probs - targets), hessian.ravel()]
        )
    yield pa.record_batch([np.arange(len(sums)), sums], ["cell", "value"])
