"""Transformations that build the score mart."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from panelrisk.functions.casts import safe_downcast, is_out_of_range
from panelrisk.functions.months import Months
from panelrisk.operators.joins import find_hot_keys, salted_join
from panelrisk.operators.ranking import attach_peer_ranks
from panelrisk.operators.registry import (
    clean_registry,
    build_company_index,
    aggregate_registry_keys,
    count_matches,
)
from panelrisk.operators.trend import (
    DescriptorTexts,
    describe_against_peers,
    compute_score_trend,
)
from panelrisk.runtime import materialize, run_concurrently
from panelrisk.schema import (
    COMPANY_MONTH_KEY,
    MART_MEASURE_FIELDS,
    REGISTRY_JOIN_KEY,
    conform_to_schema,
    grade_column,
    mart_schema,
)

log = logging.getLogger(__name__)


def materialize_scores(scores: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Select and materialize the score columns that the mart needs."""
    return materialize(
        scores.select(*REGISTRY_JOIN_KEY, *map(grade_column, features), "final_score")
    )


def materialize_registry_keys(registry: DataFrame, period: Months) -> DataFrame:
    """Materialize the registry join keys through the end of ``period``, logging out-of-range measures in the same pass."""
    overflow_counts = [
        count_if(is_out_of_range(field) & period.holds()).alias(f"large_{field.name}")
        for field in MART_MEASURE_FIELDS
    ]
    keys = materialize(
        aggregate_registry_keys(
            clean_registry(registry, _extend_with_history(period)), *overflow_counts
        ).drop("headcount")
    )
    for field, count in zip(
        MART_MEASURE_FIELDS,
        keys.agg(
            *(F.sum(f"large_{field.name}") for field in MART_MEASURE_FIELDS)
        ).first(),
    ):
        if count:
            log.warning(
                "%d registry values of %s do not fit the mart and become null",
                count,
                field.name,
            )
    return keys.select(*REGISTRY_JOIN_KEY, "registry_rows")


def build_mart_rows(
    scores: DataFrame,
    registry_keys: DataFrame,
    registry: DataFrame,
    master: DataFrame,
    features: tuple[str, ...],
    period: Months,
    texts: DescriptorTexts = DescriptorTexts(),
) -> DataFrame:
    """Enrich scores with rank, descriptor and registry details for a publication ``period`` within one year.

    ``scores`` and ``registry_keys`` come from :func:`materialize_scores` and :func:`materialize_registry_keys`.
    Ranks are computed over all matched rows before those without a descriptor are dropped, so they can have
    gaps. Ranks, trends and hot keys are computed from narrow aggregates; the wide registry rows are read only
    for ``period`` and shuffled once, in the final join.
    """
    two_years = Months.with_history(period.last // 100)
    match_counts = materialize(
        count_matches(
            scores.filter(_extend_with_history(period).holds()), registry_keys
        )
    )

    period_scores = scores.filter(period.holds())
    registry_details = clean_registry(registry, period)
    ranked_df, descriptors, hot_score_keys, hot_registry_keys = run_concurrently(
        scores.sparkSession,
        [
            lambda: attach_peer_ranks(
                period_scores, match_counts.filter(period.holds())
            ),
            lambda: _compute_descriptors(
                match_counts, build_company_index(master, two_years), period, texts
            ),
            lambda: find_hot_keys(period_scores, COMPANY_MONTH_KEY),
            lambda: find_hot_keys(
                registry_keys.filter(period.holds()), COMPANY_MONTH_KEY, "registry_rows"
            ),
        ],
    )
    enriched_df = salted_join(
        ranked_df, descriptors, COMPANY_MONTH_KEY, "inner", hot_score_keys
    )
    mart_df = salted_join(
        enriched_df,
        registry_details,
        REGISTRY_JOIN_KEY,
        "inner",
        hot_score_keys,
        hot_registry_keys,
    )
    downcast_df = mart_df.withColumns(
        {field.name: safe_downcast(field) for field in MART_MEASURE_FIELDS}
    )
    return conform_to_schema(downcast_df, mart_schema(features), "the score mart")


def _extend_with_history(period: Months) -> Months:
    return Months(Months.with_history(period.last // 100).first, period.last)


def _compute_descriptors(
    match_counts: DataFrame, index: DataFrame, period: Months, texts: DescriptorTexts
) -> DataFrame:
    """Return the descriptor and company index for each company-month in ``period`` that has enough history."""
    trend = (
        compute_score_trend(match_counts)
        .filter(period.holds())
        .filter("spread IS NOT NULL")
    )
    # Join the index here, where the data has one row per company-month and is already partitioned by company.
    indexed_df = trend.join(index, "company_id", "left").select(
        *COMPANY_MONTH_KEY, "company_idx", "spread", "trend"
    )
    return describe_against_peers(indexed_df, texts=texts).select(
        *COMPANY_MONTH_KEY, "company_idx", "descriptor"
    )


def compute_publication_funnel(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the rows and companies per month that are scored, match the cleaned registry, and have a descriptor."""
    scores = materialize(scores.select(*REGISTRY_JOIN_KEY, "final_score"))
    scored_counts = (
        scores.groupBy(*COMPANY_MONTH_KEY)
        .count()
        .groupBy("ym")
        .agg(expr("sum(count) AS scored_rows"), expr("count(*) AS scored_companies"))
    )
    matched_counts = (
        compute_score_trend(
            count_matches(scores, aggregate_registry_keys(registry)),
            [expr("sum(n_rows) AS n_rows")],
        )
        .groupBy("ym")
        .agg(
            expr("sum(n_rows) AS matched_rows"),
            expr("count(*) AS matched_companies"),
            expr("sum(n_rows) FILTER (WHERE spread IS NOT NULL) AS publishable_rows"),
            expr("count(spread) AS publishable_companies"),
        )
    )
    return scored_counts.join(matched_counts, "ym", "left").fillna(0)
