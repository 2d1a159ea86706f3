"""Queries that train each classifier on the base year's first quarter and predict the rest of that year.

Each query returns one prediction per test row, or an empty DataFrame if a class has fewer than two training
rows. Tree queries accept keyword overrides in ``limits``: ``depth``, ``cut_points`` and, for ensembles, ``trees``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelrisk.ml.classifiers import CLASSIFIERS, Classifier, NearestNeighbours
from panelrisk.ml.model import MINIMAL_PREPROCESSING, PreprocessingConfig
from panelrisk.operators.neighbours import APPROXIMATE_SLACK
from panelrisk.queries.folder import DataFolder, build_or_empty

_PREDICTIONS = "company_id string, ym int, is_closed int, score double, prediction int"


def _predict_holdout(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier,
    preparation: PreprocessingConfig = MINIMAL_PREPROCESSING,
    schema: str = _PREDICTIONS,
) -> DataFrame:
    train_df, test_df = DataFolder(spark, data_dir).train_and_test()
    return build_or_empty(
        spark,
        schema,
        lambda: preparation.fit(train_df).fit(classifier).transform(test_df),
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict closure probabilities with L2-regularised logistic regression."""
    return _predict_holdout(spark, data_dir, CLASSIFIERS["logistic"])


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a ridge regression trained on labels of -1 and +1."""
    return _predict_holdout(spark, data_dir, CLASSIFIERS["ridge"])


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear SVM margins. Training classes are balanced, as the model would otherwise predict no closures."""
    return _predict_holdout(
        spark,
        data_dir,
        CLASSIFIERS["linear_svm"],
        PreprocessingConfig(collinearity=None),
    )


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the log odds of closure with Gaussian naive Bayes."""
    return _predict_holdout(spark, data_dir, CLASSIFIERS["naive_bayes"])


def fit_linear_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the log odds of closure with linear discriminant analysis (shared covariance)."""
    return _predict_holdout(spark, data_dir, CLASSIFIERS["linear_discriminant"])


def fit_quadratic_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the log odds of closure with quadratic discriminant analysis (per-class covariance)."""
    return _predict_holdout(spark, data_dir, CLASSIFIERS["quadratic_discriminant"])


def fit_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure rate among each test row's five nearest neighbours in the training set."""
    return _predict_holdout(spark, data_dir, CLASSIFIERS["knn"])


def fit_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure rate among five approximate nearest neighbours and the distance to the farthest."""
    classifier = NearestNeighbours(slack=APPROXIMATE_SLACK)
    return _predict_holdout(
        spark, data_dir, classifier, schema=f"{_PREDICTIONS}, radius double"
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str, **limits: int) -> DataFrame:
    """Predict closure probabilities with 100 boosted trees (depth 6, learning rate 0.3)."""
    return _predict_holdout(
        spark, data_dir, replace(CLASSIFIERS["boosted_trees"], **limits)
    )


def fit_slow_boosting(spark: SparkSession, data_dir: str, **limits: int) -> DataFrame:
    """Predict closure probabilities with 100 boosted trees (depth 6, learning rate 0.03, 80% row subsampling)."""
    return _predict_holdout(
        spark, data_dir, replace(CLASSIFIERS["slow_boosting"], **limits)
    )


def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, **limits: int
) -> DataFrame:
    """Predict closure probabilities with 100 boosted trees (depth 3, learning rate 0.1)."""
    return _predict_holdout(
        spark, data_dir, replace(CLASSIFIERS["gradient_boosting"], **limits)
    )


def fit_random_forest(spark: SparkSession, data_dir: str, **limits: int) -> DataFrame:
    """Predict closure probabilities with a random forest of 100 trees trained on bootstrap samples."""
    return _predict_holdout(
        spark, data_dir, replace(CLASSIFIERS["random_forest"], **limits)
    )


def fit_unbagged_forest(spark: SparkSession, data_dir: str, **limits: int) -> DataFrame:
    """Predict closure probabilities with 100 randomised trees, each fitted on the full training set."""
    return _predict_holdout(
        spark, data_dir, replace(CLASSIFIERS["unbagged_forest"], **limits)
    )


def fit_decision_tree(spark: SparkSession, data_dir: str, **limits: int) -> DataFrame:
    """Predict closure probabilities with a single fully grown decision tree."""
    return _predict_holdout(
        spark, data_dir, replace(CLASSIFIERS["decision_tree"], **limits)
    )


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict closure probabilities with logistic regression after collinearity filtering and class balancing."""
    return _predict_holdout(
        spark, data_dir, CLASSIFIERS["logistic"], PreprocessingConfig()
    )
