"""Table accessors for a data directory, and the year constants used by the predefined queries."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelrisk.errors import TooFewRowsError
from panelrisk.functions.months import Months
from panelrisk.operators.datasets import filter_years, scoring_dataset
from panelrisk.operators.registry import clean_registry
from panelrisk.operators.scorecard import Scorecard, fit_scorecard
from panelrisk.plans.modelling import train_and_test
from panelrisk.plans.publishing import ScoringJob
from panelrisk.runtime import create_local_df, make_scratch_path
from panelrisk.schema import mart_schema
from panelrisk.session import apply_tuning_defaults
from panelrisk.sources.inputs import read_master, read_panel, read_registry
from panelrisk.sources.parquet import ParquetFolder
from panelrisk.sources.versioned import VersionedParquet

log = logging.getLogger(__name__)

BASE_YEAR = 2022
TARGET_YEAR = 2024
SCORED_YEARS = (TARGET_YEAR - 1, TARGET_YEAR)
SCORED_MONTHS = Months.with_history(TARGET_YEAR)


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each input table as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        apply_tuning_defaults(self.spark)

    def table(self, name: str) -> ParquetFolder:
        """Return the raw Parquet table with the given name."""
        return ParquetFolder(self.spark, f"{self.path}/{name}.parquet")

    def panel(self, name: str = "feature_panel") -> DataFrame:
        """Read a feature panel, conformed to its declared schema."""
        return read_panel(self.table(name))

    def registry(self) -> DataFrame:
        """Read the company registry, conformed to its declared schema."""
        return read_registry(self.table("company_registry"))

    def master(self, name: str = "workplace_master") -> DataFrame:
        """Read a workplace master, conformed to its declared schema."""
        return read_master(self.table(name))

    def scoring_dataset(self) -> DataFrame:
        """Return the cleaned and labelled panel."""
        return scoring_dataset(self.panel())

    def recent_registry(self) -> DataFrame:
        """Return the cleaned registry for the target year and the preceding year."""
        return clean_registry(self.registry(), SCORED_MONTHS)

    def scorecard(self) -> Scorecard:
        """Fit the default scorecard for every year in the panel."""
        return fit_scorecard(self.scoring_dataset())

    def scores(self, years: tuple[int, ...] | None = None) -> DataFrame:
        """Score the given years, or all years if omitted, with the default scorecard."""
        dataset = self.scoring_dataset()
        return fit_scorecard(dataset, years=years).score(
            filter_years(dataset, years) if years else dataset
        )

    def base_year(self) -> DataFrame:
        """Return the base year's panel rows, used to train and test closure models."""
        return filter_years(self.panel(), [BASE_YEAR])

    def train_and_test(self) -> tuple[DataFrame, DataFrame]:
        """Split the base year's complete, labelled rows into training (Q1) and test (Q2-Q4) sets."""
        return train_and_test(self.base_year())

    def scoring_job(self) -> ScoringJob:
        """Create a scoring job from this directory's panel, registry and master tables."""
        return ScoringJob(
            *map(self.table, ("feature_panel", "company_registry", "workplace_master"))
        )


def make_scratch_table(
    spark: SparkSession, name: str, partition_by: str = "ym"
) -> VersionedParquet:
    """A table that does not exist yet, in the application's shared folder."""
    return VersionedParquet(spark, make_scratch_path(spark, name), partition_by)


def create_empty_mart(spark: SparkSession) -> VersionedParquet:
    """Create an empty score mart in the application's shared scratch directory."""
    mart = make_scratch_table(spark, "score_mart")
    mart.create(mart_schema())
    return mart


def build_or_empty(
    spark: SparkSession, schema: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Select the ``schema`` columns from ``build()``, or return no rows if a class is too small to fit a model."""
    empty_df = create_local_df(spark, [], schema)
    try:
        return build().select(*empty_df.columns)
    except TooFewRowsError as error:
        log.warning("no model was fitted: %s", error)
        return empty_df
