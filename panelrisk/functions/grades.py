"""Binning of numeric values into grades and bands. Intervals are right-closed."""

import math
from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from panelrisk.errors import ConfigurationError
from panelrisk.functions.sqltext import double, quoted

# Compare bin edges and values at this many decimal places so floating-point noise cannot change a row's bin.
EDGE_DIGITS = 9

_DECIMAL_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)


def round_half_up(value: float, digits: int = EDGE_DIGITS) -> float:
    """Round the decimal representation of ``value`` with ties away from zero, matching Spark's ``round``."""
    return (
        float(
            _DECIMAL_CONTEXT.quantize(Decimal(repr(value)), Decimal(1).scaleb(-digits))
        )
        + 0.0
    )


def last_value_on_edge(edge: float, digits: int = EDGE_DIGITS) -> float:
    """Return the largest double that does not exceed ``edge`` after rounding.

    Rounding is monotonic, so comparing raw values with this bound gives the same grades as
    rounding them first, and avoids a decimal conversion per value.
    """
    edge = round_half_up(edge, digits)
    bound = float(
        _DECIMAL_CONTEXT.add(Decimal(repr(edge)), Decimal(5).scaleb(-digits - 1))
    )
    while round_half_up(bound, digits) > edge:
        bound = math.nextafter(bound, -math.inf)
    return bound


def grade_by_edges(col_name: str, edges: Sequence[float]) -> Column:
    """Return the grade: 1 plus the number of edges strictly below the rounded value, or null for null and NaN."""
    col_sql = quoted(col_name)
    when_clauses = " ".join(
        f"WHEN {col_sql} <= {double(bound)} THEN {grade}"
        for grade, bound in enumerate(
            [*map(last_value_on_edge, sorted(edges)), math.inf], start=1
        )
    )
    return expr(f"CASE {when_clauses} END")


def raw_grade(col_name: str) -> Column:
    """Use a count directly as its grade, truncated and clamped to fit a 32-bit integer."""
    col_sql = quoted(col_name)
    return expr(
        f"coalesce(try_cast({col_sql} AS int), try_cast(sign({col_sql}) * {2**31 - 1} AS int))"
    )


def assign_band(
    value: Column, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first threshold >= ``value``. Null and unmatched values get the last label."""
    if not labels or len(labels) < len(thresholds):
        raise ConfigurationError("every band threshold needs a label")
    branches = [
        when(value <= threshold, label) for threshold, label in zip(thresholds, labels)
    ]
    return coalesce(*branches, lit(labels[-1]))
