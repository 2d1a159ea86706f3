"""Data quality checks for source and rebuilt tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelrisk.operators import mart, quality, versions
from panelrisk.operators.datasets import (
    filter_years,
    filter_scorable_rows,
    union_by_name,
)
from panelrisk.operators.registry import summarize_match_outcomes
from panelrisk.queries.folder import SCORED_YEARS, TARGET_YEAR, DataFolder


def status_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, numeric and unparseable values in each status column of the rebuilt panel."""
    return quality.profile_status_text(
        DataFolder(spark, data_dir).table("feature_panel_rebuilt").read()
    )


def panel_version_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the target year's row and company counts between the original and rebuilt panels."""
    folder = DataFolder(spark, data_dir)
    return versions.panel_changes(
        folder.panel(), folder.panel("feature_panel_rebuilt"), TARGET_YEAR
    )


def master_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that were dropped, added or reindexed in the rebuilt workplace master."""
    folder = DataFolder(spark, data_dir)
    return versions.master_changes(
        folder.master(), folder.master("workplace_master_rebuilt"), folder.panel()
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate company-month keys in the panel or registry, which would fan out mart rows."""
    folder = DataFolder(spark, data_dir)
    return union_by_name(
        quality.find_duplicate_keys(folder.table(name).read()).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("feature_panel", "company_registry")
    )


def narrow_types_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry measures that are null or would overflow the mart's integer columns."""
    return quality.find_invalid_measures(DataFolder(spark, data_dir).registry())


def registry_match_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scorable rows matched or dropped by the registry join, by month and match outcome."""
    folder = DataFolder(spark, data_dir)
    scorable_df = filter_scorable_rows(
        filter_years(folder.scoring_dataset(), SCORED_YEARS)
    )
    return summarize_match_outcomes(scorable_df, folder.recent_registry())


def publication_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scores remaining after the registry join and trend warm-up for each month of the target year."""
    folder = DataFolder(spark, data_dir)
    return filter_years(
        mart.compute_publication_funnel(
            folder.scores(SCORED_YEARS), folder.recent_registry()
        ),
        [TARGET_YEAR],
    )
