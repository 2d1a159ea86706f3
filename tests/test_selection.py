"""Tests for model persistence, feature selection and permutation importance on synthetic data."""

from dataclasses import dataclass, replace
from functools import partial

import pytest
from pyspark.sql.functions import expr
from panelrisk.ml.classifiers import (
    BoostedTrees,
    DecisionTree,
    Forest,
    NaiveBayes,
    NearestNeighbours,
    Ridge,
)
from panelrisk.ml.classifiers.linear import LinearScore
from panelrisk.ml.importance import permutation_importance
from panelrisk.ml.imputation import FillMissing
from panelrisk.ml.model import ClosureModel, PreprocessingConfig
from panelrisk.plans.modelling import train_and_save, tune_and_finalize
from panelrisk.queries.selection import score_with_selected_features
from panelrisk.runtime import run_concurrently
from panelrisk.schema import SCORING_FEATURES
from tests.samples import FEATURES, make_labelled_rows
from tests.support import force_multi_partition_shuffles, collect_sorted_rows

UNBALANCED = PreprocessingConfig(FEATURES, collinearity=None, balance=False)
WITH_CATEGORIES = replace(UNBALANCED, categories=("industry", "credit_class"))


@dataclass(frozen=True)
class FailingClassifier:
    def fit(self, training):
        raise RuntimeError("no luck")


@pytest.fixture(scope="module")
def train(spark):
    return make_labelled_rows(spark, 400, seed=1)


@pytest.fixture(scope="module")
def later(spark):
    return make_labelled_rows(spark, 300, seed=2)


def test_reloaded_model_produces_identical_scores(spark, train, later, tmp_path):
    preprocessed = WITH_CATEGORIES.fit(train)
    with_nulls_df = later.withColumn("echo", expr("if(noise > 0, NULL, echo)")).replace(
        "I3", None, "industry"
    )

    def assert_round_trip(classifier):
        model = preprocessed.fit(classifier)
        path = str(tmp_path / type(classifier).__name__)
        model.save(spark, path)
        expected = collect_sorted_rows(model.transform(with_nulls_df).dropna())
        assert (
            len(expected) == 300
            and collect_sorted_rows(
                ClosureModel.load(spark, path).transform(with_nulls_df)
            )
            == expected
        )

    classifiers = [
        Ridge(),
        NaiveBayes(),
        NearestNeighbours(),
        BoostedTrees(2, 2),
        Forest(trees=2),
        DecisionTree(3),
    ]
    run_concurrently(
        spark, [partial(assert_round_trip, classifier) for classifier in classifiers]
    )


@dataclass(frozen=True)
class ConstantClassifier:
    def fit(self, training):
        return LinearScore({}, 1.0)


def test_model_name_is_null_when_scorecard_uses_default_features(spark, small):
    scores_df = score_with_selected_features(
        spark, small.path, {"indifferent": ConstantClassifier()}
    )
    assert collect_sorted_rows(scores_df.select("model", "features").distinct()) == [
        (None, ",".join(SCORING_FEATURES))
    ]


def test_importance_is_zero_for_unused_features_and_independent_of_input_order(
    spark, train
):
    imputer = FillMissing(dict.fromkeys(FEATURES, 0.0), {})
    model = ClosureModel(imputer, (), LinearScore({"signal": 1.0}, -0.5), 400)
    top, *unused = importances = permutation_importance(model, train)
    assert (
        top.feature == "signal" and top.importance_mean > 0.5 and top.importance_std > 0
    )
    assert [importance[:4] for importance in unused] == [
        ("echo", 2, 0, 0),
        ("flat", 3, 0, 0),
        ("noise", 4, 0, 0),
    ]
    with force_multi_partition_shuffles(spark):
        assert permutation_importance(model, train.repartition(5)) == importances
