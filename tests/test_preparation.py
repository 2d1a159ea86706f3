"""Tests for training data imputation, encoding, feature filtering, oversampling and validation."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from panelrisk.errors import ConfigurationError, TooFewRowsError
from panelrisk.ml.collinearity import screen_collinear_features
from panelrisk.ml.encoding import fit_encoder
from panelrisk.ml.imputation import FillMissing
from panelrisk.ml.model import PreprocessingConfig
from panelrisk.ml.moments import class_moments
from panelrisk.ml.oversampling import minority_neighbours, smote
from panelrisk.runtime import create_local_df
from tests.samples import FEATURES, make_labelled_rows
from tests.support import force_multi_partition_shuffles, collect_sorted_rows


@pytest.fixture(scope="module")
def train(spark):
    return make_labelled_rows(spark, 600, seed=1)


@pytest.fixture(scope="module")
def balanced(train):
    return smote(train, FEATURES).collect()


def test_imputes_missing_values_with_finite_mean_and_smallest_mode(spark):
    rows = [(1.0, None, "b"), (3.0, None, "a"), (math.inf, math.nan, None)]
    df = create_local_df(spark, rows, "x double, never double, kind string")
    imputed_df = FillMissing.fit(df, ["x", "never"], ["kind"]).transform(df)
    assert list(map(tuple, imputed_df.collect())) == [
        (1.0, None, "b", 1),
        (3.0, None, "a", 1),
        (2.0, None, "a", 3),
    ]


def test_cardinality_selects_one_hot_or_target_encoding(spark):
    train_df = create_local_df(
        spark, [("b", 1), ("b", 0), ("a", 0), ("a", 0)], "kind string, is_closed int"
    )
    test_df = create_local_df(spark, [("a",), ("b",), ("new",)], "kind string")
    one_hot_encoder, target_encoder = (
        fit_encoder(train_df, "kind", "is_closed", max_levels) for max_levels in (2, 1)
    )
    assert collect_sorted_rows(one_hot_encoder.transform(test_df)) == [
        ("a", 1.0, 0.0),
        ("b", 0.0, 1.0),
        ("new", 0.0, 0.0),
    ]
    assert collect_sorted_rows(target_encoder.transform(test_df)) == [
        ("a", 0.0),
        ("b", 0.5),
        ("new", 0.25),
    ]


def test_moments_are_numerically_stable_with_large_offset(train):
    shifted_df = train.withColumn("signal", col("signal") + 1e8)
    closed_features = np.array(
        train.filter("is_closed = 1").select(*FEATURES).collect()
    )
    count, _, scatter = class_moments(shifted_df, FEATURES, "is_closed")[1]
    assert scatter / (count - 1) == pytest.approx(np.cov(closed_features.T), abs=1e-6)
    assert not scatter[FEATURES.index("flat")].any()


def test_collinearity_screen_keeps_feature_most_correlated_with_label(train):
    results = screen_collinear_features(
        train.withColumn("twin", -3 * col("signal")), [*FEATURES, "twin"], "is_closed"
    )
    assert [result.group_size for result in results] == [3, 3, 1, 1, 3]
    assert [result.feature for result in results if result.kept] == [
        "signal",
        "noise",
        "flat",
    ]


def test_smote_preserves_original_rows_and_balances_classes(train, balanced):
    columns = ["company_id", "ym", "is_closed", *FEATURES]
    original_rows = [
        tuple(row[name] for name in columns) for row in balanced if not row.is_synthetic
    ]
    assert Counter(original_rows) == Counter(
        map(tuple, train.select(*columns).collect())
    )
    assert len(set(Counter(row.is_closed for row in balanced).values())) == 1


def test_smote_interpolates_between_minority_row_and_neighbour(train, balanced):
    minority_rows = sorted(
        train.filter("is_closed = 1").select("company_id", "ym", *FEATURES).collect()
    )
    points = np.array([row[2:] for row in minority_rows])
    neighbour_ranks = {
        (row.row_no, row.neighbour_no): row.place
        for row in minority_neighbours(train, FEATURES).collect()
    }
    synthetic_rows = [row for row in balanced if row.is_synthetic]
    for row in synthetic_rows:
        base = points[row.base_no - 1]
        neighbour = points[row.neighbour_no - 1]
        assert (row.company_id, row.ym, row.is_closed) == (
            None,
            None,
            1,
        ) and 0 <= row.gap < 1
        assert [row[name] for name in FEATURES] == pytest.approx(
            base + row.gap * (neighbour - base), abs=1e-12
        )
    assert {
        neighbour_ranks[row.base_no, row.neighbour_no] for row in synthetic_rows
    } == {1, 2, 3, 4, 5}


def test_smote_depends_on_seed_but_not_input_order(spark, train, balanced):
    with force_multi_partition_shuffles(spark):
        assert Counter(smote(train.repartition(5), FEATURES).collect()) == Counter(
            balanced
        )
    assert Counter(smote(train, FEATURES, seed=26).collect()) != Counter(balanced)


@pytest.mark.parametrize(
    ("labels", "added"),
    [([0, 0, 0, 1], []), ([0, 1, 0, 1], []), ([1, 1, 0, 1, 0, 1], [0, 0])],
)
def test_smote_oversamples_either_class_given_at_least_two_minority_rows(
    spark, labels, added
):
    rows = [("a", 202201, float(i), label) for i, label in enumerate(labels)]
    df = create_local_df(
        spark, rows, "company_id string, ym int, x double, is_closed int"
    )
    assert [
        row.is_closed for row in smote(df, ["x"]).filter("is_synthetic").collect()
    ] == added


@pytest.mark.parametrize(
    "column", ["company_id", "ym", "credit_class", "is_closed", "y_3", "grew"]
)
def test_rejects_identifier_and_target_leakage_features(column):
    with pytest.raises(ConfigurationError, match=column):
        PreprocessingConfig(features=("signal", column), target="grew")


def test_target_must_be_binary_and_contain_both_classes(train):
    with pytest.raises(ConfigurationError, match="other than 0 and 1"):
        PreprocessingConfig(FEATURES).fit(
            train.withColumn("is_closed", col("is_closed") + 1)
        )
    with pytest.raises(TooFewRowsError):
        PreprocessingConfig(FEATURES).fit(train.filter("is_closed = 0"))
