"""Tests for scorecard point assignment, scoring and persistence."""

import pytest
from pyspark.errors import SparkRuntimeException

from panelrisk.errors import ConfigurationError, ScorecardError, WriteRejectedError
from panelrisk.operators.scorecard import (
    Scorecard,
    ScorecardSpec,
    assign_points,
    fit_scorecard,
)
from panelrisk.plans.calibration import calibrate
from panelrisk.runtime import create_local_df
from panelrisk.sources.scorecards import ScorecardStore
from tests.support import collect_sorted_rows


def make_closure_rates(spark, rates):
    rows = [(2022, "x", grade, rate) for grade, rate in rates.items()]
    return create_local_df(
        spark, rows, "yr int, feature string, grade int, closure_rate double"
    )


def make_dataset(spark, rows):
    df = create_local_df(spark, rows, "ym int, x double, is_closed int")
    return df.selectExpr("*", "'company' AS company_id", "'A' AS credit_grade")


@pytest.mark.parametrize(
    ("rates", "points"),
    [
        ({1: 0.5, 2: 0.9, 3: 0.1}, [3, 6, 9]),
        ({1: 0.1, 2: 0.0, 3: 0.5}, [9, 6, 3]),
        ({1: 0.4, 4: 0.3, 7: 0.2, 9: 0.1}, [2, 4, 6, 8]),
        ({1: 0.2, 2: 0.2}, [5, 10]),
        ({grade: grade / 20 for grade in range(1, 12)}, [0] * 11),
    ],
)
def test_points_increase_towards_lower_risk_endpoint(spark, rates, points):
    assert [
        row.points
        for row in sorted(assign_points(make_closure_rates(spark, rates)).collect())
    ] == points


@pytest.mark.parametrize("rates", [{1: 0.2, 2: 0.9, 3: 0.2}, {1: 0.3}])
def test_strict_calibration_rejects_equal_endpoint_rates(spark, rates):
    with pytest.raises(ScorecardError, match="x in 2022"):
        assign_points(make_closure_rates(spark, rates), ScorecardSpec(strict=True))


def test_unseen_grade_or_year_scores_zero_unless_strict(spark):
    scorecard = Scorecard({"x": (1.0,)}, {(2022, "x", 1): 7, (2024, "x", 1): 4})
    df = make_dataset(
        spark, [(202205, 0.0, 0), (202206, 2.0, 0), (202305, 0.0, 0), (202405, 0.0, 0)]
    )
    assert [row.final_score for row in sorted(scorecard.score(df).collect())] == [
        7,
        0,
        0,
        4,
    ]
    with pytest.raises(
        SparkRuntimeException, match="grade 2 of x has no points in 2022"
    ):
        scorecard.score(df.filter("ym < 202301"), strict=True).collect()


def test_raw_counts_are_calibrated_by_value_but_looked_up_by_grade(spark):
    df = make_dataset(spark, [(202201, 1.0, 1), (202202, 2.0, 0), (202203, 3.0, 0)])
    spec = ScorecardSpec(features=("x",), raw_graded=("x",))
    scores_df = fit_scorecard(df, spec, saved=Scorecard({"x": (2.0,)}, {})).score(df)
    assert collect_sorted_rows(scores_df.select("ym", "x_grade", "final_score")) == [
        (202201, 1, 33),
        (202202, 1, 33),
        (202203, 2, 66),
    ]


def test_bin_count_is_rounded_half_to_even():
    assert [
        ScorecardSpec(features=tuple("abcdefghijk"[:n_features])).bins
        for n_features in (8, 10, 11)
    ] == [12, 10, 9]


@pytest.mark.parametrize("features", [(), ("x", "x")])
def test_spec_rejects_empty_or_duplicate_features(features):
    with pytest.raises(ConfigurationError):
        ScorecardSpec(features=features)


def test_incremental_calibration_adds_years_with_fixed_bin_edges(small, tmp_path):
    store = ScorecardStore(small.spark, str(tmp_path))
    panel = small.table("feature_panel")
    assert calibrate(panel, store, [2022, 2023]).years == [2022, 2023]
    assert calibrate(panel, store, [2023, 2024]) == small.scorecard()
    with pytest.raises(WriteRejectedError):
        store.save_edges({"x": ()}, ScorecardSpec(("x",)))
    with pytest.raises(ConfigurationError, match="other features"):
        calibrate(panel, store, [2024], ScorecardSpec(features=("flux_net",)))


def test_fit_preserves_saved_points_and_fits_only_missing_years(spark):
    df = make_dataset(spark, [(202201, 1.0, 0), (202301, 1.0, 0)])
    scorecard = fit_scorecard(
        df,
        ScorecardSpec(features=("x",)),
        saved=Scorecard({"x": ()}, {(2022, "x", 1): 5}),
    )
    assert scorecard.points == {(2022, "x", 1): 5, (2023, "x", 1): 100}
