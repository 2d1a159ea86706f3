"""Frequency distributions of a column within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from panelrisk.functions.grades import assign_band
from panelrisk.functions.missing import all_present
from panelrisk.schema import LABEL


def compute_distribution(
    df: DataFrame, group_by: Sequence[str], target: str
) -> DataFrame:
    """Compute the count, group total and percentage of each label or grade value within each group.

    Rows with a null group key or target are excluded. The window runs over aggregated counts, not input rows.
    """
    keys = [*group_by, target]
    return (
        df.filter(all_present(keys))
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"))
        .withColumn("group_rows", F.sum("n_rows").over(Window.partitionBy(*group_by)))
        .withColumn("pct", expr("100D * n_rows / group_rows"))
    )


def compute_band_distribution(
    scores: DataFrame,
    thresholds: Sequence[int] = (30, 60),
    labels: Sequence[str] = ("low", "mid", "high"),
) -> DataFrame:
    """Compute the distribution of the closure label by year and score band."""
    banded_df = scores.withColumn(
        "band", assign_band(col("final_score"), thresholds, labels)
    )
    return compute_distribution(banded_df, ["yr", "band"], LABEL)
