"""Monitoring reports for scores, descriptors and closure model performance."""

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.months import Months
from panelrisk.ml.model import ClosureModel
from panelrisk.operators import monitoring
from panelrisk.plans.modelling import BACKTEST_SCHEMA, backtest
from panelrisk.queries.folder import (
    SCORED_MONTHS,
    SCORED_YEARS,
    TARGET_YEAR,
    DataFolder,
)
from panelrisk.queries.selection import fit_and_save_final_model
from panelrisk.queries.standing import VOLATILITY_THRESHOLD
from panelrisk.runtime import create_local_df


def score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12-month transitions between score bands, including companies that close or are no longer scored."""
    return monitoring.compute_band_migration(DataFolder(spark, data_dir).scores())


def descriptor_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four volatility classification methods by subsequent closures and descriptor change frequency."""
    folder = DataFolder(spark, data_dir)
    return monitoring.review_descriptors(
        folder.scores(SCORED_YEARS), folder.recent_registry(), VOLATILITY_THRESHOLD
    )


def mart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the target year's mart by month and industry level, nationally and per province."""
    return monitoring.roll_up_mart(
        DataFolder(spark, data_dir).scoring_job().rows(Months.of_year(TARGET_YEAR))
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved final model and the stability score against closures in each month after the base year."""
    folder = DataFolder(spark, data_dir)
    model_path = fit_and_save_final_model(folder)
    if model_path is None:
        return create_local_df(spark, [], BACKTEST_SCHEMA)
    return backtest(
        ClosureModel.load(spark, model_path),
        folder.scores().filter(f"ym >= {SCORED_MONTHS.first}"),
    )
