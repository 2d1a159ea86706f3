"""Ranking within large or skewed groups.

A row-level window would shuffle an entire month or industry to one task. Scores and their spreads have
low cardinality, so the window runs over value counts and the result is joined back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from panelrisk.functions.casts import to_truncated_percent
from panelrisk.operators.joins import Lookup
from panelrisk.operators.positions import cumulative_sum

PEER_GROUP = ("ym", "industry")


def build_rank_table(
    tallies: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Rank the distinct values in each group, weighting each input row by ``n_rows``.

    ``fraction`` is the ascending rank divided by ``group_rows``, using the average rank for ties.
    ``rows_above`` counts the rows with a higher value.
    """
    counts = tallies.groupBy(*group_by, value_column).agg(
        F.sum("n_rows").alias("n_rows")
    )
    totals = {
        "upto": cumulative_sum("n_rows", group_by, [value_column]),
        "group_rows": F.sum("n_rows").over(Window.partitionBy(*group_by)),
    }
    ranks = {
        "fraction": expr("(upto - (n_rows - 1) / 2) / group_rows"),
        "rows_above": expr("group_rows - upto"),
    }
    return counts.withColumns(totals).withColumns(ranks).drop("upto")


def peer_ranks(tallies: DataFrame) -> DataFrame:
    """Compute each score's percentile and descending rank within its month and industry."""
    return (
        build_rank_table(tallies, PEER_GROUP, "final_score")
        .withColumn("peer_percentile", to_truncated_percent(col("fraction")))
        .selectExpr(
            *PEER_GROUP,
            "final_score",
            "n_rows",
            "group_rows AS peer_count",
            "fraction AS peer_fraction",
            "peer_percentile",
            "int(rows_above + 1) AS peer_rank",
        )
    )


def attach_peer_ranks(scores: DataFrame, tallies: DataFrame) -> DataFrame:
    """Join scores to the peer ranks computed from ``tallies``. Unmatched scores are dropped."""
    return Lookup.of(peer_ranks(tallies).drop("n_rows")).attach(
        scores, [*PEER_GROUP, "final_score"]
    )
