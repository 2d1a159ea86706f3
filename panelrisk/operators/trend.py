"""Compute each company's score trend, its volatility, and a descriptor that combines both."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, when

from panelrisk.functions.grades import assign_band
from panelrisk.operators.joins import Lookup
from panelrisk.operators.ranking import build_rank_table
from panelrisk.runtime import materialize
from panelrisk.schema import COMPANY_MONTH_KEY

TREND_WINDOW_SIZE = 6
TREND_COLUMNS = (
    *COMPANY_MONTH_KEY,
    "final_score",
    "score_delta",
    "rolling_mean",
    "rolling_std",
    "trend",
)


@dataclass(frozen=True)
class DescriptorTexts:
    """The published label for each combination of trend and volatility."""

    up_high: str = "indicative only"
    up_low: str = "stable"
    down_high: str = "special caution"
    down_low: str = "caution"


def compute_score_trend(
    scores: DataFrame,
    extra_aggs: Sequence[Column] = (),
    window_size: int = TREND_WINDOW_SIZE,
) -> DataFrame:
    """Compute the minimum score, its delta and rolling delta statistics per company and month.

    Missing months are skipped, and rolling statistics are null until ``window_size`` deltas exist.
    Duplicates are aggregated first, so the window sees one row per company-month. ``extra_aggs`` are
    additional aggregates at that grain.

    ``spread`` is the variance scaled by a constant. It is an integer, so equal standard deviations tie exactly.
    """
    company_window = Window.partitionBy("company_id").orderBy("ym")
    rolling_window = company_window.rowsBetween(1 - window_size, Window.currentRow)
    score = col("final_score")
    deltas = {
        "score_delta": score - lag(score).over(company_window),
        "net_change": score - lag(score, window_size).over(company_window),
    }
    sum_of_squares = expr("sum(score_delta * score_delta)").over(rolling_window)
    rolling_stats = {
        "rolling_mean": expr(f"net_change / {window_size:d}"),
        "rolling_std": expr(f"sqrt(spread / {window_size * (window_size - 1):d})"),
        "trend": expr(
            "CASE WHEN net_change > 0 THEN 'up' WHEN net_change <= 0 THEN 'down' END"
        ),
    }
    return (
        scores.groupBy(*COMPANY_MONTH_KEY)
        .agg(F.min(score).alias("final_score"), *extra_aggs)
        .withColumns(deltas)
        .withColumn(
            "spread", sum_of_squares * window_size - expr("net_change * net_change")
        )
        .withColumns(rolling_stats)
        .drop("net_change")
    )


def size_band(
    headcount: Column,
    thresholds: Sequence[int] = (9, 49),
    labels: Sequence[str] = ("small", "medium", "large"),
) -> Column:
    """Return the company size band for a headcount, or 'unknown' if it is null."""
    return when(headcount.isNull(), "unknown").otherwise(
        assign_band(headcount, thresholds, labels)
    )


def _with_descriptor(
    trend: DataFrame, is_high_volatility: Column, texts: DescriptorTexts
) -> DataFrame:
    def label_by_volatility(high_label: str, low_label: str) -> Column:
        return when(is_high_volatility, high_label).when(~is_high_volatility, low_label)

    descriptor = when(
        expr("trend = 'up'"), label_by_volatility(texts.up_high, texts.up_low)
    ).when(expr("trend = 'down'"), label_by_volatility(texts.down_high, texts.down_low))
    return trend.withColumns(
        {"volatility": label_by_volatility("high", "low"), "descriptor": descriptor}
    )


def describe_against_peers(
    trend: DataFrame,
    peer_columns: Sequence[str] = (),
    texts: DescriptorTexts = DescriptorTexts(),
) -> DataFrame:
    """Add ``std_fraction``, ``volatility`` and ``descriptor``; null for rows without a standard deviation.

    Volatility is high if the standard deviation ranks in the upper half of rows with the same month and
    ``peer_columns``, which must be non-null. Scores range from 0 to 100, which bounds the cardinality of ``spread``.
    """
    trend = materialize(trend)
    group_by = ["ym", *peer_columns]
    spreads = trend.filter("spread IS NOT NULL").withColumn("n_rows", lit(1))
    ranks = build_rank_table(spreads, group_by, "spread").select(
        *group_by, "spread", expr("fraction AS std_fraction")
    )
    ranked = Lookup.of(ranks).attach(trend, [*group_by, "spread"], "left")
    return _with_descriptor(ranked, expr("std_fraction >= 0.5"), texts)


def describe_against_threshold(
    trend: DataFrame, threshold: float, texts: DescriptorTexts = DescriptorTexts()
) -> DataFrame:
    """Set ``volatility`` and ``descriptor``, treating ``rolling_std >= threshold`` as high volatility."""
    return _with_descriptor(trend, col("rolling_std") >= threshold, texts)
