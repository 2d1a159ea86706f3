"""Tests for registry joins, peer ranks, trends and descriptors against hand-computed results."""

from panelrisk.functions.months import Months
from panelrisk.operators import registry, trend
from panelrisk.operators.distribution import compute_distribution
from panelrisk.operators.ranking import peer_ranks
from panelrisk.runtime import create_local_df
from panelrisk.schema import MASTER_SCHEMA
from tests.support import assert_same_rows, collect_sorted_rows

SCORES_SCHEMA = "company_id string, ym int, industry string, final_score int"
MONTHS = [202307, 202309, 202310, 202311, 202312, 202401, 202402]
SCORE_SERIES = {
    "steady": [50, 51, 52, 53, 54, 55, 56],
    "sliding": [50, 49, 49, 48, 48, 47, 47],
    "swinging": [50, 52, 50, 52, 50, 52, 50],
    "jumpy": [50, 55, 51, 56, 52, 57, 53],
    "wild": [50, 40, 48, 38, 46, 36, 44],
    "young": [None, 50, 51, 52, 53, 54, 55],
}


def last_month_trend(spark):
    rows = [
        (name, ym, "-", score)
        for name, scores in SCORE_SERIES.items()
        for ym, score in zip(MONTHS, scores)
        if score
    ]
    higher_score_duplicate = ("steady", 202311, "other", 99)
    return trend.compute_score_trend(
        create_local_df(spark, [*rows, higher_score_duplicate], SCORES_SCHEMA)
    ).filter("ym = 202402")


def test_descriptors_combine_trend_and_relative_volatility(spark):
    descriptors_df = trend.describe_against_peers(last_month_trend(spark))
    expected = [
        ("steady", 1.0, 0.0, 0.2, "stable"),
        ("sliding", -0.5, 0.5477, 0.4, "caution"),
        ("swinging", 0.0, 2.1909, 0.6, "special caution"),
        ("jumpy", 0.5, 4.9295, 0.8, "indicative only"),
        ("wild", -1.0, 9.8590, 1.0, "special caution"),
        ("young", None, None, None, None),
    ]
    actual_df = descriptors_df.select(
        "company_id", "rolling_mean", "rolling_std", "std_fraction", "descriptor"
    )
    assert_same_rows(actual_df.collect(), expected, 1e-4)


def test_descriptor_labels_and_absolute_threshold_are_configurable(spark):
    descriptors_df = trend.describe_against_threshold(
        last_month_trend(spark), 3, trend.DescriptorTexts(*"ABCD")
    )
    expected = {
        "jumpy": "A",
        "steady": "B",
        "wild": "C",
        "sliding": "D",
        "swinging": "D",
        "young": None,
    }
    assert dict(descriptors_df.select("company_id", "descriptor").collect()) == expected


def test_tied_scores_share_average_percentile_and_minimum_rank(spark):
    rows = [(1, "a", 10, 1), (1, "a", 20, 2), (1, "a", 30, 1), (1, "b", 5, 1)]
    ranks_df = peer_ranks(
        create_local_df(
            spark, rows, "ym int, industry string, final_score int, n_rows long"
        )
    )
    expected = [(10, 25, 4), (20, 62, 2), (30, 100, 1), (5, 100, 1)]
    assert_same_rows(
        ranks_df.select("final_score", "peer_percentile", "peer_rank").collect(),
        expected,
    )


def test_count_matches_avoids_join_explosion(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "'a' AS company_id", "202401 AS ym", "'-' AS industry"
    )
    keys_df = registry.aggregate_registry_keys(
        duplicates_df.selectExpr("*", "1L AS headcount")
    )
    [result] = registry.count_matches(
        duplicates_df.selectExpr("*", "50 AS final_score"), keys_df
    ).collect()
    assert result.n_rows == 200_000**2


def test_registry_join_requires_exact_industry_match(spark):
    scores_df = create_local_df(
        spark,
        [("a", 202401, industry, 1) for industry in ("-", "", "c1", "C2")],
        SCORES_SCHEMA,
    )
    registry_df = create_local_df(
        spark,
        [("a", 202401, industry, 1) for industry in (None, "", "C1")],
        SCORES_SCHEMA,
    )
    cleaned_df = registry.clean_registry(
        registry_df.drop("final_score"), Months.of_year(2024)
    )
    assert (
        collect_sorted_rows(registry.enrich_with_registry(scores_df, cleaned_df))
        == [("a", 202401, "-", 1)] * 2
    )


def test_company_index_keeps_only_ten_byte_ids_in_month_range(spark):
    rows = [
        ("0123456789", 202301, 9),
        ("0123456789", 202412, 7),
        ("0123456789", 202212, 1),
        ("가나다0", 202301, 2),
    ]
    rows += [
        ("０１２３４５６７８９", 202301, 3),
        ("012345678", 202301, 4),
        (None, 202301, 5),
    ]
    index_df = registry.build_company_index(
        create_local_df(spark, rows, MASTER_SCHEMA), Months.with_history(2024)
    )
    assert dict(index_df.collect()) == {"0123456789": 7, "가나다0": 2}


def test_distribution_excludes_null_groups(spark):
    df = create_local_df(
        spark,
        [("g", 0), ("g", 0), ("g", 0), ("g", 1), (None, 1)],
        "class string, target int",
    )
    assert collect_sorted_rows(compute_distribution(df, ["class"], "target")) == [
        ("g", 0, 3, 4, 75.0),
        ("g", 1, 1, 4, 25.0),
    ]
