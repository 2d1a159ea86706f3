"""Minimum covariance determinant (MCD) estimates for many groups at once, in pure Spark SQL.

Starting from the medians, concentration steps (Rousseeuw and Van Driessen, 1999) refit each group's mean and
covariance on the rows closest to its previous estimate. Each step is one aggregation by group and narrow distance
bin, so partial aggregation reduces a group of any size to a few dozen rows before the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, least, lit, log1p

from panelrisk.errors import ConfigurationError
from panelrisk.functions.sqltext import double
from panelrisk.operators.joins import Lookup
from panelrisk.operators.positions import cumulative_sum

# Squared distances are grouped into log-scale bins ("rings") with a relative width of about 1 / _RINGS.
_RINGS = 16
# Iteration stops when no log-determinant changes by more than this.
_CONVERGENCE_TOLERANCE = 0.02
# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    powers = (shape + n for n in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def fit_robust_estimates(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    max_steps: int = 8,
) -> Lookup:
    """Fit a centre and covariance per ``group`` on the most concentrated ``support`` fraction of its ``point`` arrays.

    The square of each coordinate's floor is added to its variance, so the covariance stays non-singular even if a
    coordinate is constant in most rows. The result has ``n_rows``, ``centre``, ``log_determinant`` and
    ``factor``, the lower triangle of the covariance's Cholesky factor in row-major order.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0:
        raise ConfigurationError(
            "the support must lie in [0.5, 1), and floors must be positive"
        )
    estimates = Lookup.of(_estimate_from_quartiles(points, floors))
    for _ in range(max_steps):
        estimates = Lookup.of(
            _run_concentration_step(
                with_mahalanobis_distance(points, estimates, len(floors)),
                floors,
                support,
            )
        )
        if estimates.rows.filter(
            F.abs(col("log_determinant") - col("previous")) > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    return estimates


def with_mahalanobis_distance(
    points: DataFrame, estimates: Lookup, n_dims: int
) -> DataFrame:
    """Add each group's estimate and the squared Mahalanobis ``distance`` from it, or nulls if it has no estimate."""
    whitened_exprs = []
    for i in range(n_dims):
        row_offset = i * (i + 1) // 2
        prior_terms = "".join(f" - factor[{row_offset + j}] * z{j}" for j in range(i))
        whitened_exprs.append(
            f"(point[{i}] - centre[{i}]{prior_terms}) / factor[{row_offset + i}] AS z{i}"
        )
    whitened_cols = [f"z{i}" for i in range(n_dims)]
    distance_expr = " + ".join(f"{name} * {name}" for name in whitened_cols)
    joined_df = estimates.attach(points, ["group"], "left")
    return joined_df.selectExpr(
        "*", *whitened_exprs, f"{distance_expr} AS distance"
    ).drop(*whitened_cols)


def _estimate_from_quartiles(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    # Values are rounded to a fraction of their floor, which keeps the exact percentile's state small.
    quartiles = [
        expr(
            f"percentile(rint(point[{i}] / {double(floor / 4)}) * {double(floor / 4)}, array(.25, .5, .75)) AS q{i}"
        )
        for i, floor in enumerate(floors)
    ]
    variances = {
        (i, i): f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)"
        for i in range(len(floors))
    }
    summary = points.groupBy("group").agg(
        count("*").alias("n_rows"), lit(math.inf).alias("previous"), *quartiles
    )
    return _build_estimate(
        summary, [f"q{i}[1]" for i in range(len(floors))], variances, floors
    )


def _run_concentration_step(
    distances_df: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    n_dims = len(floors)
    pairs = [(i, j) for i in range(n_dims) for j in range(i + 1)]
    moments = {f"m{i}": f"point[{i}]" for i in range(n_dims)}
    moments |= {f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    keys = ["group", "n_rows", "previous"]
    # The bin that straddles the support cutoff gets a proportional weight.
    remaining_support = (
        ceil(support * col("n_rows")) - cumulative_sum("n", keys, ["ring"]) + col("n")
    )
    summary = (
        distances_df.withColumns(
            {
                "previous": col("log_determinant"),
                "ring": F.floor(_RINGS * log1p("distance")),
            }
        )
        .groupBy(*keys, "ring")
        .agg(
            count("*").alias("n"),
            *(expr(f"avg({term}) AS {name}") for name, term in moments.items()),
        )
        .withColumn("weight", least("n", remaining_support))
        .filter("weight > 0")
        .groupBy(*keys)
        .agg(
            *(expr(f"sum({name} * weight) / sum(weight) AS {name}") for name in moments)
        )
    )
    # Using only the closest rows underestimates the covariance of a normal distribution by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    covariance = {
        (i, j): f"{double(consistency_factor)} * (m{i}_{j} - m{i} * m{j})"
        for i, j in pairs
    }
    return _build_estimate(
        summary, [f"m{i}" for i in range(n_dims)], covariance, floors
    )


def _build_estimate(
    summary: DataFrame,
    centre: Sequence[str],
    covariance: dict[tuple[int, int], str],
    floors: Sequence[float],
) -> DataFrame:
    """Build the estimate by Cholesky-factorising a covariance given as SQL expressions. Missing entries are 0."""
    entries = []
    for i, floor in enumerate(floors):
        for j in range(i + 1):
            residual = covariance.get((i, j), "0") + "".join(
                f" - l{i}_{k} * l{j}_{k}" for k in range(j)
            )
            entry = (
                f"sqrt({double(floor**2)} + greatest({residual}, 0))"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            entries.append(f"{entry} AS l{i}_{j}")
    factor_cols = [f"l{i}_{j}" for i in range(len(floors)) for j in range(i + 1)]
    return summary.selectExpr("*", *entries).selectExpr(
        "group",
        "n_rows",
        f"array({', '.join(centre)}) AS centre",
        f"array({', '.join(factor_cols)}) AS factor",
        f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in range(len(floors)))}) AS log_determinant",
        "previous",
    )
