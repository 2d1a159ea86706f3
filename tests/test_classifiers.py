"""Test classifier queries on the sample panel, using exact NumPy references where possible, else held-out metrics."""

from functools import partial

import numpy as np
import pytest

from panelrisk.cli.reports import discover_queries
from panelrisk.schema import MODEL_FEATURES
from tests.support import assert_same_rows, brute_force_auc, started

QUERIES = discover_queries()

# Maximum allowed drop in test AUC relative to the logistic regression baseline.
AUC_MARGINS = {
    "fit_boosted_trees": 0.12,
    "fit_slow_boosting": 0.12,
    "fit_gradient_boosting": 0.12,
    "fit_random_forest": 0.12,
    "fit_unbagged_forest": 0.12,
    "fit_linear_svm": 0.05,
    "predict_holdout": 0.05,
}


def add_intercept_column(x):
    return np.column_stack([x, np.ones(len(x))])


def build_penalty_matrix(x):
    return np.diag([1.0] * x.shape[1] + [0.0])


def fit_logistic_weights(x, y):
    design = add_intercept_column(x)
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (p * (1 - p)) @ design + build_penalty_matrix(x)
        weights -= np.linalg.solve(
            hessian, design.T @ (p - y) + build_penalty_matrix(x) @ weights
        )
    return weights


def logistic(x, y, new):
    return 1 / (1 + np.exp(-add_intercept_column(new) @ fit_logistic_weights(x, y)))


def ridge(x, y, new):
    design = add_intercept_column(x)
    return add_intercept_column(new) @ np.linalg.solve(
        design.T @ design + build_penalty_matrix(x), design.T @ (2 * y - 1)
    )


def log_odds(x, y, new, covariance_fn):
    def log_joint(label):
        covariance = covariance_fn(x[y == label])
        centred = new - x[y == label].mean(axis=0)
        distance = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        return (
            np.log((y == label).mean())
            - (np.linalg.slogdet(covariance)[1] + distance) / 2
        )

    return log_joint(1) - log_joint(0)


def naive_bayes(x, y, new):
    return log_odds(
        x, y, new, lambda rows: np.diag(rows.var(axis=0) + 1e-9 * x.var(axis=0).max())
    )


def linear_discriminant(x, y, new):
    pooled_cov = sum(
        np.cov(x[y == label].T) * ((y == label).sum() - 1) for label in (0, 1)
    ) / (len(x) - 2)
    return log_odds(x, y, new, lambda rows: pooled_cov + 1e-6 * np.eye(x.shape[1]))


def quadratic_discriminant(x, y, new):
    return log_odds(x, y, new, lambda rows: np.cov(rows.T) + 1e-6 * np.eye(x.shape[1]))


def pairwise_distances(x, new):
    return np.array([np.linalg.norm(x - row, axis=1) for row in new])


def knn(x, y, new):
    return y[pairwise_distances(x, new).argsort(axis=1, kind="stable")[:, :5]].mean(
        axis=1
    )


# Query name -> (reference implementation, decision threshold for predicting a closure, tolerance).
EXACT_REFERENCES = {
    "fit_logistic": (logistic, 0.5, 1e-6),
    "fit_ridge": (ridge, 0, 1e-9),
    "fit_naive_bayes": (naive_bayes, 0, 1e-9),
    "fit_linear_discriminant": (linear_discriminant, 0, 1e-9),
    "fit_quadratic_discriminant": (quadratic_discriminant, 0, 1e-9),
    "fit_knn": (knn, 0.5, 1e-12),
}
OTHER_QUERIES = [
    "fit_decision_tree",
    "fit_knn_approx",
    "smote_approx",
    "finalize_model",
    "predict_later_years",
]


@pytest.fixture(scope="module")
def results(sample):
    def run_query(name):
        return QUERIES[name](sample.spark, sample.path).toPandas()

    names = [*AUC_MARGINS, *EXACT_REFERENCES, *OTHER_QUERIES, "permutation_importance"]
    with started({name: partial(run_query, name) for name in names}) as futures:
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def splits(sample):
    sort_columns = ["company_id", "ym", "is_closed", *MODEL_FEATURES]
    return [df.orderBy(*sort_columns).toPandas() for df in sample.train_and_test()]


def inputs(df):
    return df[list(MODEL_FEATURES)].to_numpy()


def auc(predictions):
    return brute_force_auc(predictions.score, predictions.is_closed)


@pytest.mark.parametrize("name", EXACT_REFERENCES)
def test_scores_match_numpy_reference(results, splits, name):
    (train, test), (reference_fn, threshold, tolerance) = splits, EXACT_REFERENCES[name]
    scores = reference_fn(inputs(train), train.is_closed.to_numpy(), inputs(test))
    expected = test[["company_id", "ym", "is_closed"]].assign(
        score=scores, prediction=(scores > threshold) * 1
    )
    assert_same_rows(
        results(name).itertuples(index=False),
        expected.itertuples(index=False),
        tolerance,
    )


def test_approximate_knn_mostly_matches_exact_knn(results, splits):
    train, test = splits
    x, new = inputs(train), inputs(test)
    exact = test.assign(
        radius=np.sort(pairwise_distances(x, new))[:, 4],
        score=knn(x, train.is_closed.to_numpy(), new),
    )
    approx, exact = (
        df.sort_values(["company_id", "ym", "radius"])
        for df in (results("fit_knn_approx"), exact)
    )
    assert (approx.radius.to_numpy() >= exact.radius.to_numpy() - 1e-12).all()
    assert (approx.radius.to_numpy() <= 1.1 * exact.radius.to_numpy()).mean() >= 0.9
    assert np.isclose(approx.score, exact.score).mean() >= 0.8


def test_approximate_smote_mostly_uses_near_neighbours(results, splits):
    df = results("smote_approx")
    minority = inputs(splits[0].query("is_closed == 1"))
    distances = pairwise_distances(minority, minority)
    base_idx, neighbour_idx = (
        df[df.is_synthetic][name].astype(int) - 1
        for name in ("base_no", "neighbour_no")
    )
    assert df.is_closed.mean() == 0.5 and (base_idx != neighbour_idx).all()
    assert (
        distances[base_idx, neighbour_idx] <= 1.1 * np.sort(distances)[base_idx, 5]
    ).mean() >= 0.9


def test_final_model_fits_full_year_and_imputes_missing_features_in_later_years(
    sample, results, splits
):
    x = np.vstack([inputs(df) for df in splits])
    y = np.concatenate([df.is_closed for df in splits])
    expected = zip(
        [*MODEL_FEATURES, "intercept"],
        fit_logistic_weights(x, y).tolist(),
        [len(x)] * 12,
    )
    assert_same_rows(results("finalize_model").itertuples(index=False), expected, 1e-5)

    later_df = (
        sample.panel().where("ym >= 202301 AND company_id IS NOT NULL").toPandas()
    )
    is_finite = np.isfinite(inputs(later_df))
    scores = logistic(x, y, np.where(is_finite, inputs(later_df), x.mean(axis=0)))
    expected = later_df[["company_id", "ym"]].assign(
        n=(~is_finite).sum(axis=1), score=scores, flag=(scores > 0.5) * 1
    )
    assert_same_rows(
        results("predict_later_years").itertuples(index=False),
        expected.itertuples(index=False),
        1e-6,
    )


def test_permutation_importance_is_close_to_expected_value(results, splits):
    x = inputs(splits[0])
    y = splits[0].is_closed.to_numpy()
    actual = results("permutation_importance").set_index("feature")
    recall = (naive_bayes(x, y, x[y == 1]) > 0).mean()
    assert actual.base_recall.tolist() == pytest.approx([recall] * len(MODEL_FEATURES))
    assert actual.sort_values("place").importance_mean.is_monotonic_decreasing
    for i, feature in enumerate(MODEL_FEATURES):
        x_permuted = np.repeat(x[y == 1], len(x), axis=0)
        x_permuted[:, i] = np.tile(x[:, i], y.sum())
        expected = recall - (naive_bayes(x, y, x_permuted) > 0).mean()
        assert actual.importance_mean[feature] == pytest.approx(
            expected, abs=0.5 / np.sqrt(y.sum())
        )


def test_decision_tree_retains_part_of_logistic_auc_gain_over_chance(results):
    assert (
        auc(results("fit_decision_tree")) - 0.5
        >= (auc(results("fit_logistic")) - 0.5) / 5
    )


def test_class_balancing_improves_closure_recall(results):
    baseline, balanced = (
        results(name).query("is_closed == 1")
        for name in ("fit_logistic", "predict_holdout")
    )
    assert balanced.prediction.mean() > baseline.prediction.mean()


@pytest.mark.parametrize("name", AUC_MARGINS)
def test_held_out_auc_is_close_to_logistic_baseline(results, splits, name):
    predictions = results(name)
    assert len(predictions) == len(splits[1])
    assert (
        predictions.prediction
        == (predictions.score > (0 if name == "fit_linear_svm" else 0.5))
    ).all()
    assert auc(predictions) >= auc(results("fit_logistic")) - AUC_MARGINS[name]


@pytest.mark.parametrize(
    "name",
    [
        "fit_knn_approx",
        "finalize_model",
        "predict_later_years",
        "permutation_importance",
    ],
)
def test_panel_without_closures_returns_empty_result(small, tmp_path, results, name):
    panel = small.table("feature_panel").read()
    status_columns = [column for column in panel.columns if column.startswith("y_")]
    panel.drop(*status_columns).selectExpr("*", "0 AS y_1").write.parquet(
        str(tmp_path / "feature_panel.parquet")
    )
    actual_df = QUERIES[name](small.spark, str(tmp_path))
    assert actual_df.columns == list(results(name).columns) and actual_df.isEmpty()
