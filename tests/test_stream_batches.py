"""Tests for input validation, reads and writes in streaming micro-batches. All test data is synthetic."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelrisk.errors import ConfigurationError
from panelrisk.functions.months import Months
from panelrisk.ml.classifiers.linear import LinearScore
from panelrisk.ml.imputation import FillMissing
from panelrisk.ml.model import ClosureModel
from panelrisk.operators.scorecard import Scorecard
from panelrisk.runtime import create_local_df
from panelrisk.schema import MASTER_SCHEMA
from panelrisk.sources.versioned import VersionedParquet
from panelrisk.streaming import scoring, standing
from panelrisk.streaming.feeds import Feed, StreamRun
from panelrisk.streaming.upserts import BatchedTable, filter_by_keys
from tests.support import executed_plan, collect_sorted_rows

SCORECARD = Scorecard({"x": (0.0,)}, {(2024, "x", 1): 10, (2024, "x", 2): 20})
MODEL = ClosureModel(FillMissing({"x": 0.1}, {}), (), LinearScore({"x": 1.0}, 0.0), 1)
PANEL_SCHEMA = "company_id string, ym int, industry string, credit_grade string, credit_class string, y_1 string, x double"
SCORES_SCHEMA = "company_id string, ym int, industry string, final_score int"
YEAR = Months.of_year(2024)


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "arrivals").mkdir()
    return Feed(spark, str(tmp_path / "arrivals"), statuses="y_1 string")


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def table(spark, tmp_path):
    return VersionedParquet(spark, str(tmp_path / "output"), "batch_no")


@pytest.fixture
def deliver(feed):
    file_ids = count()
    return lambda df: pq.write_table(
        df.toArrow(), f"{feed.path}/{next(file_ids)}.parquet"
    )


@pytest.mark.parametrize("job", ["scores", "predictions"])
def test_stream_fails_on_missing_column_and_recovers_after_file_is_fixed(
    spark, feed, run, deliver, tmp_path, job
):
    panel_df = create_local_df(
        spark, [("a", 202401, "i", "g", "c", " 0", 1.0)], PANEL_SCHEMA
    )
    output_path = str(tmp_path / "output")
    start_query = {
        "scores": lambda: scoring.append_scores(
            feed.panel(["x"]), SCORECARD, output_path, run
        ),
        "predictions": lambda: scoring.append_predictions(
            feed.panel(["x"]), MODEL, 202401, output_path, run
        ),
    }[job]
    deliver(panel_df)
    deliver(panel_df.drop("x"))
    with pytest.raises(StreamingQueryException, match="1.parquet lacks the column x"):
        start_query().awaitTermination()
    pq.write_table(
        panel_df.select(*reversed(panel_df.columns)).toArrow(), f"{feed.path}/1.parquet"
    )
    start_query().awaitTermination()
    assert spark.read.parquet(output_path).count() == 2


def test_company_index_upserts_only_changed_companies(spark, feed, run, table, deliver):
    def ingest_and_count_stored_rows(rows):
        deliver(create_local_df(spark, rows, MASTER_SCHEMA))
        standing.maintain_company_index(
            feed.master(), YEAR, table, run
        ).awaitTermination()
        return table.count()

    assert (
        ingest_and_count_stored_rows(
            [(f"{company:010d}", 202401, 50) for company in range(100)]
        )
        == 100
    )
    assert ingest_and_count_stored_rows([("0000000007", 202402, 60)]) == 100
    assert ingest_and_count_stored_rows([("0000000007", 202403, 40)]) == 101
    assert collect_sorted_rows(
        standing.open_index_table(table).read().groupBy("company_idx").count()
    ) == [(40, 1), (50, 99)]
    assert not table.unused_folders()


def test_late_arriving_score_upserts_only_affected_rows(
    spark, feed, run, table, deliver
):
    scores_df = create_local_df(
        spark,
        [(f"c{company}", ym, "i", 50) for company in range(20) for ym in YEAR.each()],
        SCORES_SCHEMA,
    )
    registry_df = scores_df.selectExpr(
        "company_id", "ym", "industry", "1L AS headcount"
    )

    def ingest_and_count_stored_rows(batch_df):
        deliver(batch_df)
        standing.maintain_score_trend(
            feed.read(scores_df.schema), registry_df, table, run
        ).awaitTermination()
        return table.count()

    assert ingest_and_count_stored_rows(scores_df) == 240
    assert (
        ingest_and_count_stored_rows(
            create_local_df(spark, [("c3", 202402, "i", 50)], SCORES_SCHEMA)
        )
        == 240
    )
    assert (
        ingest_and_count_stored_rows(
            create_local_df(spark, [("c3", 202410, "i", 45)], SCORES_SCHEMA)
        )
        == 243
    )
    assert not table.unused_folders()

    keys_df = VersionedParquet(spark, f"{run.checkpoint}/registry_keys").read()
    plan = executed_plan(
        filter_by_keys(
            keys_df,
            create_local_df(spark, [("c3", 202410)], "company_id string, ym int"),
        )
    )
    assert (
        "= 202410)" in plan.split("PartitionFilters")[1].split("]")[0]
        and "EqualTo(company_id,c3)" in plan
    )


def test_batches_are_compacted_periodically_and_replay_is_idempotent(spark, table):
    batched_table = BatchedTable(table, order=("key",), key=("key",), fan_in=2)
    for batch_no in (0, 1, 2, 3, 4, 4):
        batched_table.write(
            create_local_df(spark, [(batch_no % 3, batch_no)], "key int, value int"),
            batch_no,
        )
    assert collect_sorted_rows(batched_table.read()) == [(0, 3), (1, 4), (2, 2)]
    assert collect_sorted_rows(table.read().groupBy("batch_no").count()) == [
        (3, 3),
        (4, 1),
    ]
    with pytest.raises(ConfigurationError, match="another checkpoint"):
        batched_table.write(batched_table.read(), 0)
