"""Tests for publishing to the mart: appends, backfills, incremental monthly loads and merges."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit

from panelrisk.errors import MissingInputError, ScorecardError, WriteRejectedError
from panelrisk.functions.months import Months
from panelrisk.operators.scorecard import ScorecardSpec
from panelrisk.plans import publishing
from panelrisk.queries.folder import create_empty_mart, make_scratch_table
from panelrisk.queries.mart_sql import SCORE_MART, build_mart_sql
from panelrisk.runtime import materialize
from panelrisk.sources.table import write_table
from tests.support import (
    assert_matches_sql,
    event_log,
    collect_sorted_rows,
    scanned_locations,
)


@pytest.fixture(scope="module")
def published(small):
    return materialize(small.scoring_job().rows(Months.of_year(2024)))


def make_stored_table(df):
    table = make_scratch_table(df.sparkSession, "rows")
    write_table(df, table, "fail")
    return table


def test_publish_year_rejects_missing_mart_or_year(spark, small):
    with pytest.raises(WriteRejectedError, match="does not exist"):
        publishing.publish_year(
            small.scoring_job(), make_scratch_table(spark, "missing"), 2024
        )
    with pytest.raises(MissingInputError, match="no rows for 2025"):
        publishing.publish_year(small.scoring_job(), create_empty_mart(spark), 2025)


def test_strict_mode_fails_before_writing_to_mart(spark, small, caplog):
    job = publishing.ScoringJob(
        make_stored_table(small.panel().withColumn("flux_net", lit(0.0))),
        make_stored_table(small.registry().withColumn("hires", lit(40_000))),
        small.table("workplace_master"),
        ScorecardSpec(strict=True),
    )
    mart = create_empty_mart(spark)
    with pytest.raises(ScorecardError, match="flux_net in 2024"):
        publishing.publish_year(job, mart, 2024)
    assert mart.count() == 0
    assert "values of hires do not fit the mart" in caplog.text


def test_backfill_resumes_without_missing_or_duplicate_rows(spark, small, published):
    job = small.scoring_job()
    mart = create_empty_mart(spark)
    receipts = make_scratch_table(spark, "receipts", "yr")
    assert list(publishing.backfill(job, mart, receipts, [2023])) == [2023]
    mart.append(published.filter("ym <= 202405"))
    assert list(publishing.backfill(job, mart, receipts, [2023, 2024])) == [2024]
    assert publishing.backfill(job, mart, receipts, [2023, 2024]) == {}
    assert receipts.count() == 2
    assert_matches_sql(
        mart.read(), f"({build_mart_sql(2023)}) UNION ALL ({SCORE_MART})", small.path
    )


def test_publish_month_is_idempotent_and_preserves_existing_files(small, published):
    mart = make_stored_table(published.filter("ym < 202412"))
    existing_files = set(mart.read().inputFiles())
    receipts = [
        publishing.publish_month(small.scoring_job(), mart, 202412) for _ in range(2)
    ]
    assert receipts[0] == receipts[1]
    assert existing_files < set(mart.read().inputFiles())
    assert collect_sorted_rows(mart.read()) == collect_sorted_rows(published)


def test_merge_rewrites_only_changed_month_partitions(small, published):
    previous_year_df = published.withColumn("ym", col("ym") - 100)
    stale_df = published.filter("ym != 202401").withColumn(
        "descriptor", expr("if(ym = 202402, NULL, descriptor)")
    )
    to_delete_df = published.filter("ym = 202403").withColumn("company_id", lit("gone"))
    mart = make_stored_table(previous_year_df.union(stale_df).union(to_delete_df))
    job = replace(small.scoring_job(), saved=small.scorecard())

    changes_df = publishing.republish(job, mart, 2024).filter("outcome != 'unchanged'")
    assert dict(changes_df.select("ym", "outcome").collect()) == {
        202401: "inserted",
        202402: "updated",
        202403: "deleted",
    }
    assert collect_sorted_rows(
        publishing.republish(job, mart, 2024).select("outcome").distinct()
    ) == [("unchanged",)]
    assert len(mart.unused_folders()) == 2
    assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
        previous_year_df.union(published)
    )


def test_second_mart_reuses_scores_without_rescanning_inputs(
    spark, small, published, tmp_path
):
    job = small.scoring_job().for_several_marts()
    first_mart = create_empty_mart(spark)
    second_mart = create_empty_mart(spark)
    publishing.replace_with_year(job, first_mart, 2024)
    with event_log(spark, tmp_path) as events:
        publishing.republish(job, second_mart, 2024)
    assert not [
        location for location in scanned_locations(events) if small.path in location
    ]
    assert (
        collect_sorted_rows(first_mart.read())
        == collect_sorted_rows(second_mart.read())
        == collect_sorted_rows(published)
    )
