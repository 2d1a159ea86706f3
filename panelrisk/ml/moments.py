"""Per-class means and scatter matrices: sufficient statistics for correlations and the closed-form classifiers."""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from panelrisk.functions.sqltext import double, quoted
from panelrisk.runtime import create_local_df


class Moments(NamedTuple):
    """Row count, column means and scatter matrix (summed products of deviations from the means)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        """Return the moments of the two datasets combined."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    def with_constant(self, value: float) -> "Moments":
        """Return the moments with a constant column of ``value`` appended."""
        return Moments(
            self.count, np.append(self.mean, value), np.pad(self.scatter, (0, 1))
        )


def class_moments(
    df: DataFrame, columns: Sequence[str], target: str
) -> tuple[Moments, Moments]:
    """Compute the moments of ``columns`` for class 0 and class 1. All values must be finite.

    Uses two aggregations, one for the means and one for the centred products, to avoid the catastrophic
    cancellation of a one-pass formula. A constant column has a scatter of exactly 0.
    """
    n_cols = len(columns)
    quoted_cols = [quoted(name) for name in columns]
    counts = [0, 0]
    means = np.zeros((2, n_cols))
    scatters = np.zeros((2, n_cols, n_cols))
    avg_sql = ", ".join(
        f"if(min({name}) = max({name}), min({name}), avg({name}))"
        for name in quoted_cols
    )
    label_expr = f"int({quoted(target)})"
    for label, count, mean in (
        df.groupBy(expr(label_expr))
        .agg(F.count("*"), expr(f"array({avg_sql})"))
        .collect()
    ):
        counts[label], means[label] = count, mean

    centres_expr = f"array({', '.join(map(double, means.ravel()))}) AS centres"
    deviation_exprs = [
        f"{name} - centres[label * {n_cols} + {i}] AS d{i}"
        for i, name in enumerate(quoted_cols)
    ]
    row_idx, col_idx = np.triu_indices(n_cols)
    scatter_expr = expr(
        f"array({', '.join(f'sum(d{i} * d{j})' for i, j in zip(row_idx, col_idx))})"
    )
    centred_df = df.selectExpr(
        *quoted_cols, f"{label_expr} AS label", centres_expr
    ).selectExpr("label", *deviation_exprs)
    for label, sums in centred_df.groupBy("label").agg(scatter_expr).collect():
        scatters[label, row_idx, col_idx] = scatters[label, col_idx, row_idx] = sums
    return Moments(counts[0], means[0], scatters[0]), Moments(
        counts[1], means[1], scatters[1]
    )


def correlation_matrix(
    df: DataFrame, features: Sequence[str], target: str
) -> tuple[np.ndarray, int]:
    """Return the Pearson correlation matrix (features, then target; NaN where undefined) and the row count."""
    open_moments, closed_moments = class_moments(df, features, target)
    combined = open_moments.with_constant(0).merge(closed_moments.with_constant(1))
    norms = np.sqrt(combined.scatter.diagonal())
    norms = np.where(norms > 0, norms, np.nan)
    return (combined.scatter / np.outer(norms, norms)).clip(-1, 1), combined.count


def correlations(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Return pairwise correlations of the features and target, one row per pair, with null where undefined."""
    matrix, n_rows = correlation_matrix(df, features, target)
    records = [
        (col_a, col_b, None if np.isnan(matrix[i, j]) else matrix[i, j], n_rows)
        for (i, col_a), (j, col_b) in combinations(enumerate([*features, target]), 2)
    ]
    return create_local_df(
        df.sparkSession,
        records,
        "column_a string, column_b string, correlation double, n_rows long",
    )
