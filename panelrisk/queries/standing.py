"""Queries that join scores to the registry and compute each company's rank, trend and descriptor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelrisk.operators import registry, trend
from panelrisk.operators.ranking import attach_peer_ranks
from panelrisk.queries.folder import (
    SCORED_MONTHS,
    SCORED_YEARS,
    TARGET_YEAR,
    DataFolder,
)
from panelrisk.runtime import materialize
from panelrisk.schema import COMPANY_MONTH_KEY, MART_MEASURE_FIELDS, REGISTRY_JOIN_KEY

VOLATILITY_THRESHOLD = 6.5
_DESCRIPTION = ("rolling_std", "trend", "volatility", "descriptor")


def _load_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    return registry.count_matches(
        folder.scores(SCORED_YEARS),
        registry.aggregate_registry_keys(folder.recent_registry()),
    )


def canonical_company_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each well-formed registration number to its smallest workplace index."""
    return registry.build_company_index(
        DataFolder(spark, data_dir).master(), SCORED_MONTHS
    )


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two years of registry rows with each company's index and a cleaned industry."""
    folder = DataFolder(spark, data_dir)
    return registry.load_registry(folder.registry(), folder.master(), TARGET_YEAR)


def enrich_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two years of scores to the registry on company, month and industry."""
    folder = DataFolder(spark, data_dir)
    detail_columns = [
        "company_name",
        "status_code",
        *(field.name for field in MART_MEASURE_FIELDS),
    ]
    enriched_df = registry.enrich_with_registry(
        folder.scores(SCORED_YEARS).select(*REGISTRY_JOIN_KEY, "final_score"),
        folder.recent_registry().select(*REGISTRY_JOIN_KEY, *detail_columns),
        registry.build_company_index(folder.master(), SCORED_MONTHS),
    )
    return enriched_df.select(
        *REGISTRY_JOIN_KEY, "final_score", "company_idx", *detail_columns
    )


def peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank and percentile of every matched score within its month and industry."""
    folder = DataFolder(spark, data_dir)
    scores_df = folder.scores(SCORED_YEARS).select(*REGISTRY_JOIN_KEY, "final_score")
    matched_df = materialize(
        registry.enrich_with_registry(
            scores_df, folder.recent_registry().select(*REGISTRY_JOIN_KEY)
        )
    )
    ranked_df = attach_peer_ranks(matched_df, matched_df.withColumn("n_rows", lit(1)))
    return ranked_df.select(
        *REGISTRY_JOIN_KEY,
        "final_score",
        "peer_count",
        "peer_fraction",
        "peer_percentile",
        "peer_rank"
    )


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's score delta and the rolling mean, standard deviation and trend of its last six deltas."""
    return trend.compute_score_trend(_load_match_counts(spark, data_dir)).select(
        *trend.TREND_COLUMNS
    )


def stability_descriptor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each score a stability descriptor, ranking volatility across all companies in the month."""
    descriptors_df = trend.describe_against_peers(
        trend.compute_score_trend(_load_match_counts(spark, data_dir))
    )
    return descriptors_df.select(
        *COMPANY_MONTH_KEY,
        "rolling_std",
        "trend",
        "std_fraction",
        "volatility",
        "descriptor"
    )


def descriptor_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stability descriptors, ranking volatility within each industry."""
    trends_df = trend.compute_score_trend(
        _load_match_counts(spark, data_dir), [F.min("industry").alias("industry")]
    )
    descriptors_df = trend.describe_against_peers(
        trends_df.dropna(subset="spread"), ["industry"]
    )
    return descriptors_df.select(*COMPANY_MONTH_KEY, "industry", *_DESCRIPTION)


def descriptor_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stability descriptors, ranking volatility within each headcount band."""
    size_band_col = trend.size_band(F.max("headcount")).alias("size_band")
    trends_df = trend.compute_score_trend(
        _load_match_counts(spark, data_dir), [size_band_col]
    )
    descriptors_df = trend.describe_against_peers(
        trends_df.dropna(subset="spread"), ["size_band"]
    )
    return descriptors_df.select(*COMPANY_MONTH_KEY, "size_band", *_DESCRIPTION)


def descriptor_fixed_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign descriptors using a fixed volatility threshold and flag those that differ from the published ones."""
    published_df = stability_descriptor(spark, data_dir).dropna(subset="rolling_std")
    descriptors_df = trend.describe_against_threshold(
        published_df.withColumnRenamed("descriptor", "published"), VOLATILITY_THRESHOLD
    )
    return descriptors_df.selectExpr(
        *COMPANY_MONTH_KEY, *_DESCRIPTION, "descriptor != published AS differs"
    )
