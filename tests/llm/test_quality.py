"""Test the quality ranker on held-out labels and the quality rules against brute-force and NumPy references."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelrisk.llm import queries
from panelrisk.llm.arrays import Ragged
from panelrisk.llm.quality_features import FEATURES, text_features
from panelrisk.llm.quality_ranking import (
    fit_ranker,
    flag_top_ranked,
    build_preference_pairs,
    rank_by_labels,
)
from panelrisk.llm.quality_rules import apply_quality_rules, compute_text_statistics
from panelrisk.llm.robust import (
    chi_square_quantile,
    fit_robust_estimates,
    with_mahalanobis_distance,
)
from panelrisk.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.samples import (
    corpus,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import (
    assert_same_rows,
    executed_plan,
    force_multi_partition_shuffles,
)


@pytest.fixture(scope="module")
def labels(sample):
    return dict(read_table_rows(sample.path, "labels", ["doc_id", "quality"]))


def test_text_features_are_independent_of_batching():
    texts = pa.array([text for _, text in make_edge_case_rows()])
    batched = text_features(Ragged.from_arrow(texts))
    per_row = np.vstack(
        [
            text_features(Ragged.from_arrow(texts[row : row + 1]))
            for row in range(len(texts))
        ]
    )
    assert np.isfinite(batched).all() and np.array_equal(batched, per_row)


def test_ranker_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, len(FEATURES)))
    weights = np.pad([1.5, -1.0], (0, len(FEATURES) - 2))
    pairs = rng.integers(500, size=(20_000, 2))
    swap_mask = (
        rng.logistic(size=len(pairs))
        > (features[pairs[:, 0]] - features[pairs[:, 1]]) @ weights
    )
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    features_df = create_local_df(
        spark, enumerate(features.tolist()), "doc_id long, features array<double>"
    )
    preferences_df = create_local_df(
        spark, [*pairs.tolist(), (1, 999), (None, 1)], "winner long, loser long"
    )
    assert fit_ranker(features_df, preferences_df).weights == pytest.approx(
        weights, abs=0.1
    )


def test_preference_pair_count_is_linear_in_label_count(spark):
    pairs = build_preference_pairs(
        spark.range(6000).selectExpr("id AS doc_id", "id % 3 > 0 AS good"), partners=2
    ).toPandas()
    assert (
        len(pairs) == 8000
        and (pairs.winner % 3 > 0).all()
        and set(pairs.loser) == set(range(0, 6000, 3))
    )


@pytest.mark.parametrize("share", [0, 0.3, 0.9, 1])
def test_threshold_is_exact_quantile_and_keeps_ties(spark, share):
    values = np.append(np.random.default_rng(0).lognormal(0, 9, 2000), [1.0] * 1000)
    kept_count = (
        flag_top_ranked(create_local_df(spark, zip(values), "strength double"), share)
        .where("kept")
        .count()
    )
    assert kept_count == (values >= np.sort(values)[min(int(share * 3000), 2999)]).sum()


@pytest.mark.parametrize(
    "given",
    [
        [
            (10, 1),
            (16, 1),
            (18, 0),
            (5, 0),
            (13, 1),
            (13, 0),
            (None, 1),
            (12, None),
            (99, 0),
        ],
        [(10, 1)],
        [],
    ],
    ids=["odd", "one class", "none"],
)
def test_scores_every_row_regardless_of_labels(spark, given):
    actual = rank_by_labels(
        corpus(spark, make_edge_case_rows()),
        create_local_df(spark, given, "doc_id long, quality int"),
    ).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert (
        len(actual) == len(make_edge_case_rows())
        and all(0 <= row.score <= 1 for row in actual)
        and scores[5] == scores[6]
    )
    if len(given) > 1:
        assert scores[15] > scores[19]
    else:
        assert len(set(scores.values())) == 1 and all(row.kept for row in actual)


def test_predicts_held_out_labels_without_leakage(spark, sample, labels, tmp_path):
    baseline = queries.quality_scores(spark, sample.path).collect()
    held_out = [row for row in baseline if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.97

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    flipped_df = (
        sample.table("labels")
        .read()
        .withColumn("quality", F.abs(is_held_out.cast("int") - col("quality")))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = sample.table("documents").read().select("doc_id", "text")
    text_only_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)).collect(), baseline)


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(0.975, 1),
        chi_square_quantile(0.999, 6),
    ] == pytest.approx([5.0239, 22.4577], abs=1e-4)


def test_robust_estimates_tolerate_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 2400),
            rng.normal([3, -3], 0.3, (600, 2)),
        ]
    )
    rows = [
        (group, (point + 10 * group).tolist()) for group in (0, 1) for point in points
    ]
    df = create_local_df(spark, rows, "group int, point array<double>")
    with force_multi_partition_shuffles(spark):
        actual = with_mahalanobis_distance(
            df, fit_robust_estimates(df, floors=[0.01, 0.01]), 2
        ).toPandas()
    for group, group_df in actual.groupby("group"):
        factor = np.insert(group_df.factor.iloc[0], 1, 0).reshape(2, 2)
        fitted_cov = factor @ factor.T
        offsets = np.stack(group_df.point) - group_df.centre.iloc[0]
        assert group_df.centre.iloc[0] == pytest.approx([10 * group] * 2, abs=0.1)
        assert fitted_cov / fitted_cov[0, 0] == pytest.approx(covariance, abs=0.05)
        assert group_df.distance.to_numpy() == pytest.approx(
            (offsets @ np.linalg.inv(fitted_cov) * offsets).sum(axis=1)
        )
        assert (group_df.distance > chi_square_quantile(1 - 1e-5, 2)).sum() == 600


def test_text_statistics_handle_edge_cases_without_python_udfs_or_shuffle(spark):
    rows = [
        *make_edge_case_rows(),
        (40, "a|b\n\n \n a|b\na|b\n \na|b\r\n<#>"),
        (41, "a " * 8),
        (42, "a " * 9),
    ]
    stats_df = compute_text_statistics(corpus(spark, rows))
    expected = [(doc_id, *brute_force.text_statistics(text)) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, *row[3:8]) for row in stats_df.collect()], expected)
    assert not re.search("Python|Arrow|Exchange", executed_plan(stats_df))


def test_text_statistics_do_not_truncate_long_documents(spark):
    text = " ".join(map(str, [*range(500_000), *range(100)]))
    assert compute_text_statistics(corpus(spark, [(1, text)])).select(
        "n_words", "n_repeat_words"
    ).first() == (500_100, 200)


def test_detects_outliers_per_language_and_source(spark):
    def make_table_text(seed):
        return generate_prose(seed, 150).replace(" ", " | ")

    rows = [(seed, generate_prose(seed, 150), "en", None) for seed in range(200)]
    rows += [(seed, make_table_text(seed), "en", "tables") for seed in range(200, 240)]
    rows += [
        (-1, make_table_text(1), "en", None),
        (-2, make_table_text(2), "en", "tiny"),
    ]
    rows += [(-3, None, "en", None), (None, make_table_text(3), None, None)]
    docs_df = create_local_df(
        spark, rows + rows[:1], "doc_id long, text string, lang string, source string"
    )
    verdicts_df = apply_quality_rules(docs_df)
    actual = verdicts_df.collect()
    assert len(actual) == len(rows) + 1 and not re.search(
        "Python|Arrow", executed_plan(verdicts_df)
    )
    assert {row.doc_id: row.base_failed for row in actual if not row.kept} == {
        -1: False,
        -2: False,
        -3: True,
    }


def test_empty_tables_give_empty_results(spark):
    assert apply_quality_rules(corpus(spark, [])).isEmpty()
    assert rank_by_labels(
        corpus(spark, []),
        create_local_df(spark, [(1, 0), (2, 1)], "doc_id long, quality int"),
    ).isEmpty()


def test_quality_verdicts_match_sample_labels(spark, sample, labels):
    actual = queries.quality_verdicts(spark, sample.path).collect()
    texts = dict(read_table_rows(sample.path))
    assert len(actual) == len(texts) and all(
        row[1:6] == brute_force.text_statistics(texts[row.doc_id]) for row in actual
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in actual
    )
    base_passed = [row for row in actual if not row.base_failed]
    assert not any(row.kept for row in actual if row.base_failed)
    bad_keep_rate, good_keep_rate = (
        np.mean([row.kept for row in base_passed if labels.get(row.doc_id) == label])
        for label in (0, 1)
    )
    assert bad_keep_rate <= 0.05 and good_keep_rate >= 0.99
