"""Stability and performance monitoring for scores and descriptors, and rollups of the mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    median,
    struct,
    try_divide,
    when,
)

from panelrisk.functions.grades import assign_band
from panelrisk.functions.missing import fill_missing_category
from panelrisk.functions.months import month_index
from panelrisk.operators import trend
from panelrisk.operators.registry import aggregate_registry_keys, count_matches
from panelrisk.runtime import materialize
from panelrisk.schema import COMPANY_MONTH_KEY, LABEL, REGISTRY_JOIN_KEY

INDUSTRY_LEVELS = ("section", "division", "group", "class", "subclass")


def compute_band_migration(
    scores: DataFrame,
    thresholds: Sequence[int] = (30, 60),
    labels: Sequence[str] = ("low", "mid", "high"),
) -> DataFrame:
    """Compute twelve-month transitions per month and score band. The end state is a band, closed or unscored.

    Each company-month uses its lowest score. A month is included only if scores exist twelve months later.
    """
    monthly_df = materialize(
        scores.groupBy(*COMPANY_MONTH_KEY).agg(
            F.min("final_score").alias("score"), F.max(LABEL).alias(LABEL)
        )
    )
    cohort_months = [ym - 100 for (ym,) in monthly_df.select("ym").distinct().collect()]
    next_year_score = F.max("score").over(
        Window.partitionBy("company_id").orderBy("ym").rangeBetween(100, 100)
    )
    later, is_open = col("later"), col(LABEL) == 0
    state = (
        when(~is_open, "closed")
        .when(later.isNull(), "unscored")
        .otherwise(assign_band(later, thresholds, labels))
    )
    return (
        monthly_df.withColumn("later", when(is_open, next_year_score))
        .filter(col("ym").isin(cohort_months))
        .groupBy(
            "ym",
            assign_band(col("score"), thresholds, labels).alias("from_band"),
            state.alias("to_state"),
        )
        .agg(count("*").alias("n_companies"), expr("avg(later - score) AS mean_change"))
        .withColumn(
            "pct",
            expr(
                "100D * n_companies / sum(n_companies) OVER (PARTITION BY ym, from_band)"
            ),
        )
        .select("ym", "from_band", "to_state", "n_companies", "pct", "mean_change")
    )


def review_descriptors(
    scores: DataFrame, registry: DataFrame, threshold: float
) -> DataFrame:
    """Compute the closure rate, lift and month-over-month changes for each volatility basis and descriptor."""
    scores = materialize(scores.select(*REGISTRY_JOIN_KEY, LABEL, "final_score"))
    peer_groups = [
        F.min("industry").alias("industry"),
        trend.size_band(F.max("headcount")).alias("size_band"),
    ]
    df = (
        trend.compute_score_trend(
            count_matches(scores, aggregate_registry_keys(registry)), peer_groups
        )
        .filter("spread IS NOT NULL")
        .join(
            scores.groupBy(*COMPANY_MONTH_KEY).agg(F.max(LABEL).alias(LABEL)),
            list(COMPANY_MONTH_KEY),
        )
    )
    peer_keys_by_basis = {"month": [], "industry": ["industry"], "size": ["size_band"]}
    for basis, peer_keys in peer_keys_by_basis.items():
        df = trend.describe_against_peers(df, peer_keys).selectExpr(
            *df.columns, f"descriptor AS by_{basis}"
        )
    df = trend.describe_against_threshold(df, threshold).withColumnRenamed(
        "descriptor", "by_threshold"
    )

    next_month_window = (
        Window.partitionBy("company_id").orderBy("month_no").rangeBetween(1, 1)
    )
    descriptor_structs = [
        struct(
            lit(basis).alias("basis"),
            col(f"by_{basis}").alias("descriptor"),
            F.max(f"by_{basis}").over(next_month_window).alias("next"),
        )
        for basis in [*peer_keys_by_basis, "threshold"]
    ]
    basis_window = Window.partitionBy("basis")
    base_rate = F.sum("n_closed").over(basis_window) / F.sum("n_rows").over(
        basis_window
    )
    return (
        df.withColumn("month_no", month_index())
        .select(LABEL, array(*descriptor_structs).alias("judged"))
        .select(LABEL, inline("judged"))
        .groupBy("basis", "descriptor")
        .agg(
            count("*").alias("n_rows"),
            F.sum(LABEL).alias("n_closed"),
            avg(LABEL).alias("closure_rate"),
            count("next").alias("n_followed"),
            expr("count_if(next != descriptor) AS n_flipped"),
        )
        .withColumn("lift", try_divide("closure_rate", base_rate))
        .select(
            "basis",
            "descriptor",
            "n_rows",
            "n_closed",
            "closure_rate",
            "lift",
            "n_followed",
            "n_flipped",
        )
    )


def roll_up_mart(
    mart: DataFrame, texts: trend.DescriptorTexts = trend.DescriptorTexts()
) -> DataFrame:
    """Aggregate the mart by month at every industry level, both nationwide and per province.

    Scores have about a hundred distinct values, so the exact median needs little state at any group size.
    """

    def explode_levels(dimension: str, levels: Sequence[str]) -> Column:
        codes = {"all": lit("all")} | {
            name: fill_missing_category(f"{name}_code", also_empty=True)
            for name in levels
        }
        pairs = array(
            *(
                struct(lit(name).alias("level"), code.alias("code"))
                for name, code in codes.items()
            )
        )
        return inline(pairs).alias(f"{dimension}_level", f"{dimension}_code")

    is_flagged = col("descriptor") == texts.down_high
    return (
        mart.select("*", explode_levels("industry", INDUSTRY_LEVELS))
        .select("*", explode_levels("area", ["province"]))
        .groupBy("ym", "industry_level", "industry_code", "area_level", "area_code")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("company_id").alias("n_companies"),
            avg("final_score").alias("mean_score"),
            median("final_score").alias("median_score"),
            count_if(is_flagged).alias("n_special_caution"),
            coalesce(F.sum(when(is_flagged, col("headcount"))), lit(0)).alias(
                "staff_special_caution"
            ),
        )
    )
