"""Preprocessing steps for the base year's training data, each exposed as a standalone query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelrisk.ml import oversampling
from panelrisk.ml.collinearity import screen_collinear_features
from panelrisk.ml.encoding import fit_encoder
from panelrisk.ml.folds import assign_folds
from panelrisk.ml.imputation import FillMissing
from panelrisk.ml.moments import correlations
from panelrisk.ml.tuning import TUNING_PREPARATION
from panelrisk.operators.datasets import (
    TrainWindow,
    build_model_dataset,
    union_by_name,
    split_by_time,
)
from panelrisk.operators.neighbours import APPROXIMATE_SLACK
from panelrisk.queries.folder import DataFolder
from panelrisk.runtime import create_local_df
from panelrisk.schema import COMPANY_MONTH_KEY, LABEL, MODEL_FEATURES


def _load_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).train_and_test()[0]


def impute_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the base year's missing features with the training mean, and credit class with the training mode."""
    train_window = TrainWindow()
    df = build_model_dataset(DataFolder(spark, data_dir).base_year())
    imputer = FillMissing.fit(
        df.filter(train_window.holds()), MODEL_FEATURES, ["credit_class"]
    )
    imputed_df = imputer.transform(train_window.mark(df)).withColumnRenamed(
        "n_filled", "n_missing"
    )
    return imputed_df.select(
        "split", *COMPANY_MONTH_KEY, "credit_class", *MODEL_FEATURES, "n_missing"
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry and credit class encodings used in tuning for each training and test row."""
    df = split_by_time(build_model_dataset(DataFolder(spark, data_dir).base_year()))
    train_df = df.filter(TrainWindow().holds())

    def encode_column(column: str) -> DataFrame:
        category_cols = lit(column).alias("column_name"), col(column).alias("category")
        encoded_df = fit_encoder(train_df, column, LABEL).explain(df)
        return encoded_df.select(
            "split", *COMPANY_MONTH_KEY, *category_cols, "scheme", "slot", "encoded"
        )

    return union_by_name(map(encode_column, TUNING_PREPARATION.categories))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label on the training set."""
    return correlations(_load_train_rows(spark, data_dir), MODEL_FEATURES, LABEL)


def drop_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features the collinearity filter retains on the training set."""
    results = screen_collinear_features(
        _load_train_rows(spark, data_dir), MODEL_FEATURES, LABEL
    )
    return create_local_df(
        spark,
        results,
        "feature string, target_corr double, group_size int, kept boolean",
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class training row."""
    return oversampling.minority_neighbours(
        _load_train_rows(spark, data_dir), MODEL_FEATURES
    )


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set with SMOTE, interpolating between minority rows and their nearest neighbours."""
    return oversampling.smote(_load_train_rows(spark, data_dir), MODEL_FEATURES)


def smote_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set with SMOTE using approximate neighbour search, which is cheaper on large datasets."""
    return oversampling.smote(
        _load_train_rows(spark, data_dir), MODEL_FEATURES, slack=APPROXIMATE_SLACK
    )


def _assign_train_folds(
    spark: SparkSession, data_dir: str, stratified: bool
) -> DataFrame:
    train_df = _load_train_rows(spark, data_dir).select(
        *COMPANY_MONTH_KEY, LABEL, *MODEL_FEATURES
    )
    return assign_folds(train_df, MODEL_FEATURES, stratified=stratified).select(
        *COMPANY_MONTH_KEY, LABEL, "fold"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of four folds, preserving class proportions."""
    return _assign_train_folds(spark, data_dir, stratified=True)


def plain_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of four contiguous folds, ordered by company."""
    return _assign_train_folds(spark, data_dir, stratified=False)
