"""Queries that fit, apply and evaluate the stability scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrisk.ml.metrics import area_under_roc, metrics_by_cutoff
from panelrisk.operators import quantiles, scorecard
from panelrisk.operators.datasets import (
    filter_calibration_rows,
    filter_years,
    scoring_dataset,
)
from panelrisk.operators.distribution import compute_band_distribution
from panelrisk.operators.labels import has_invalid_status
from panelrisk.plans.calibration import calibrate
from panelrisk.queries.folder import TARGET_YEAR, DataFolder
from panelrisk.runtime import create_local_df, make_scratch_path
from panelrisk.schema import (
    COMPANY_MONTH_KEY,
    LABEL,
    REGISTRY_JOIN_KEY,
    MODEL_FEATURES,
    SCORING_FEATURES,
    grade_column,
    points_column,
)
from panelrisk.sources.scorecards import ScorecardStore


def _load_dataset_and_fit_edges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, scorecard.Edges]:
    dataset = DataFolder(spark, data_dir).scoring_dataset()
    return dataset, scorecard.fit_edges(dataset)


def fit_base_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each scoring feature's bin edges on the base year's first quarter, then save and reload them."""
    store = ScorecardStore(spark, make_scratch_path(spark, "scorecard"))
    store.save_edges(
        scorecard.fit_edges(DataFolder(spark, data_dir).scoring_dataset()),
        scorecard.ScorecardSpec(),
    )
    edges = store.edges()
    rows = [
        (feature, edge_no, edge)
        for feature in edges
        for edge_no, edge in enumerate(edges[feature], start=1)
    ]
    return create_local_df(spark, rows, "feature string, edge_no int, edge double")


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact decile edges per feature and year to check for drift from the base-year edges."""
    fitted_edges = quantiles.compute_exact_edges(
        DataFolder(spark, data_dir).panel(), MODEL_FEATURES, 10, ["yr"]
    )
    rows = [
        (*result.group, result.feature, edge_no, edge, result.n_values)
        for result in fitted_edges
        for edge_no, edge in enumerate(result.edges, start=1)
    ]
    return create_local_df(
        spark, rows, "yr int, feature string, edge_no int, edge double, n_values long"
    )


def quantile_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of every feature over the whole panel in a single pass."""
    cuts_df = quantiles.compute_approximate_cuts(
        DataFolder(spark, data_dir).panel(), MODEL_FEATURES, 10
    )
    return cuts_df.withColumnRenamed("cut_no", "decile")


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly grade distribution using the base-year edges."""
    return scorecard.compute_grade_distribution(
        *_load_dataset_and_fit_edges(spark, data_dir)
    )


def calibration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows used to fit each year's points, with their calibration grades."""
    dataset, edges = _load_dataset_and_fit_edges(spark, data_dir)
    graded_df = scorecard.with_grades(
        filter_calibration_rows(dataset), edges, scorecard.ScorecardSpec().raw_graded
    )
    return graded_df.select("yr", *COMPANY_MONTH_KEY, *map(grade_column, edges), LABEL)


def grade_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closure rate of every grade in each year's calibration quarter."""
    return scorecard.compute_event_rates(*_load_dataset_and_fit_edges(spark, data_dir))


def grade_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points per year, feature and grade, then save and reload them."""
    store = ScorecardStore(spark, make_scratch_path(spark, "scorecard"))
    store.save_points(scorecard.assign_points(grade_event_rate(spark, data_dir)))
    return store.points()


def scorecard_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each year for features with no risk direction and for grades unseen during calibration."""
    return scorecard.check_scorecard(*_load_dataset_and_fit_edges(spark, data_dir))


def score_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grades and score of every scorable company-month, using the points for its year."""
    grade_columns = map(grade_column, SCORING_FEATURES)
    scores_df = DataFolder(spark, data_dir).scores()
    return scores_df.select(
        *REGISTRY_JOIN_KEY,
        "credit_grade",
        "credit_class",
        LABEL,
        *grade_columns,
        "final_score"
    )


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that each feature contributes to each score."""
    points_columns = map(points_column, SCORING_FEATURES)
    return (
        DataFolder(spark, data_dir)
        .scores()
        .select(*COMPANY_MONTH_KEY, *points_columns, "final_score")
    )


def score_custom_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply a scorecard over all eleven model features, each calibrated on its binned grade."""
    dataset = DataFolder(spark, data_dir).scoring_dataset()
    spec = scorecard.ScorecardSpec(features=MODEL_FEATURES, raw_graded=())
    return (
        scorecard.fit_scorecard(dataset, spec)
        .score(dataset)
        .select(*COMPANY_MONTH_KEY, "final_score")
    )


def score_with_saved_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid rows of the rebuilt panel with the scorecard saved before the rebuild.

    Comparing the result with the published scores isolates the effect of the new data from recalibration.
    """
    folder = DataFolder(spark, data_dir)
    store = ScorecardStore(spark, make_scratch_path(spark, "scorecard"))
    saved_scorecard = calibrate(folder.table("feature_panel"), store, [TARGET_YEAR])
    rebuilt_df = filter_years(folder.panel("feature_panel_rebuilt"), [TARGET_YEAR])
    return saved_scorecard.score(
        scoring_dataset(rebuilt_df.filter(~has_invalid_status(rebuilt_df)))
    ).select(*REGISTRY_JOIN_KEY, "final_score")


def score_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of closed and open rows in each year's low, mid and high score bands."""
    return compute_band_distribution(DataFolder(spark, data_dir).scores())


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per year and cutoff, predicting closure for scores at or below the cutoff."""
    return metrics_by_cutoff(
        DataFolder(spark, data_dir).scores(), "final_score", ["yr"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per year of the score and each raw feature, with low values predicting closure."""
    predictors = ["final_score", *SCORING_FEATURES]
    unpivoted_df = (
        DataFolder(spark, data_dir)
        .scores()
        .unpivot(["yr", LABEL], predictors, "predictor", "value")
    )
    return area_under_roc(
        unpivoted_df.withColumn("score", -col("value")), ["yr", "predictor"]
    )
