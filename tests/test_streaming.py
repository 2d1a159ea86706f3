"""Streaming results match batch results regardless of arrival order and after crash recovery."""

from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelrisk.ml.classifiers.linear import LinearScore
from panelrisk.ml.imputation import FillMissing
from panelrisk.ml.model import ClosureModel
from panelrisk.operators.labels import has_invalid_status
from panelrisk.operators.registry import build_company_index
from panelrisk.plans.modelling import predict_closures
from panelrisk.queries import panel_sql, scorecard_sql, standing_sql
from panelrisk.queries.folder import SCORED_MONTHS
from panelrisk.sources.versioned import VersionedParquet
from panelrisk.streaming import scoring, standing
from panelrisk.streaming.feeds import Feed, StreamRun
from panelrisk.streaming.upserts import LAST_BATCH_COLUMN
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    started,
)


class CrashOnceWriter(VersionedParquet):
    """Fails after committing its second write, forcing Spark to replay the same micro-batch."""

    writes = 0

    def replace_partitions(self, df, partition_values):
        result = super().replace_partitions(df, partition_values)
        self.writes += 1
        if self.writes == 2:
            raise OSError("power cut")
        return result


class StreamReplay:
    """Replays shuffled tables as three files each: one before the initial run and two before a restart."""

    def __init__(self, folder, scorecard, path):
        self.folder = folder
        self.scorecard = scorecard
        self.path = path
        self.output = str(path / "output")

    def feed(self, table_name):
        return Feed(self.folder.spark, str(self.path / table_name), files_per_batch=1)

    def scores(self):
        return scoring.score_panel(self.feed("feature_panel").panel(), self.scorecard)

    def table(self, partition_by):
        return CrashOnceWriter(self.folder.spark, self.output, partition_by)

    def run(self, start_query, table_names=("feature_panel",), crashes=True):
        run = StreamRun(str(self.path / "checkpoint"))
        self._deliver(table_names, [0])
        start_query(run).awaitTermination()
        self._deliver(table_names, [1, 2])
        if crashes:
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_query(run).awaitTermination()
        run_with_checkpoint_uri = StreamRun(f"file:{run.checkpoint}/")
        start_query(run_with_checkpoint_uri).awaitTermination()

    def _deliver(self, table_names, chunk_ids):
        for name in table_names:
            table = pq.read_table(f"{self.folder.path}/{name}.parquet")
            chunks = np.array_split(np.arange(len(table)), 3)
            (self.path / name).mkdir(exist_ok=True)
            for chunk_id in chunk_ids:
                pq.write_table(
                    table.take(chunks[chunk_id]),
                    self.path / name / f"{chunk_id}.parquet",
                )


def scores(replay):
    feed = replay.feed("feature_panel")
    replay.run(
        lambda run: scoring.append_scores(
            feed.panel(), replay.scorecard, replay.output, run
        ),
        crashes=False,
    )
    expected_sql = f"SELECT * EXCLUDE (credit_grade, credit_class, is_closed) FROM ({scorecard_sql.SCORE_YEAR})"
    assert_matches_sql(
        replay.folder.spark.read.parquet(replay.output),
        expected_sql,
        replay.folder.path,
    )


def predictions(replay):
    model = ClosureModel(
        FillMissing({"flux_net": 0.1}, {}),
        (),
        LinearScore({"flux_net": -2.0}, 0.0, True),
        1,
    )
    feed = replay.feed("feature_panel")
    replay.run(
        lambda run: scoring.append_predictions(
            feed.panel(), model, 202301, replay.output, run
        ),
        crashes=False,
    )
    expected_df = predict_closures(model, replay.folder.panel(), 202301)
    assert collect_sorted_rows(
        replay.folder.spark.read.parquet(replay.output)
    ) == collect_sorted_rows(expected_df)


def event_rates(replay):
    feed = replay.feed("feature_panel")
    table = replay.table("yr")
    replay.run(
        lambda run: scoring.maintain_event_rates(
            feed.panel(), replay.scorecard.edges, table, run
        )
    )
    assert_matches_sql(
        table.read().drop(LAST_BATCH_COLUMN),
        scorecard_sql.GRADE_EVENT_RATE,
        replay.folder.path,
    )


def index(replay):
    feed = replay.feed("workplace_master")
    table = replay.table("batch_no")
    replay.run(
        lambda run: standing.maintain_company_index(
            feed.master(), SCORED_MONTHS, table, run
        ),
        ["workplace_master"],
    )
    assert_matches_sql(
        standing.open_index_table(table).read(),
        standing_sql.CANONICAL_COMPANY_INDEX,
        replay.folder.path,
    )


def matches(replay):
    state_table = VersionedParquet(
        replay.folder.spark, str(replay.path / "seen"), "batch_no"
    )
    table = replay.table("batch_no")
    company_index_df = build_company_index(replay.folder.master(), SCORED_MONTHS)

    def start_query(run):
        registry_df = replay.feed("company_registry").registry()
        return standing.append_matches(
            replay.scores(),
            registry_df,
            company_index_df,
            SCORED_MONTHS,
            state_table,
            table,
            run,
        )

    replay.run(start_query, ["feature_panel", "company_registry"])
    columns = [
        "company_id",
        "ym",
        "industry",
        "final_score",
        "company_idx",
        "company_name",
        "headcount",
    ]
    expected_sql = f"SELECT {', '.join(columns)} FROM ({standing_sql.ENRICH_SCORES})"
    assert_matches_sql(table.read().select(*columns), expected_sql, replay.folder.path)


def ranks(replay):
    registry_df = replay.folder.recent_registry()
    table = replay.table("ym")
    replay.run(
        lambda run: standing.maintain_peer_ranks(
            replay.scores(), registry_df, table, run
        )
    )
    expected_sql = f"""
        SELECT ym, industry, final_score, count(*) AS n_rows, peer_count, peer_fraction, peer_percentile, peer_rank
        FROM ({standing_sql.PEER_RANK}) GROUP BY ALL
    """
    assert_matches_sql(
        table.read().drop(LAST_BATCH_COLUMN), expected_sql, replay.folder.path
    )


def trend(replay):
    registry_df = replay.folder.recent_registry()
    table = replay.table("batch_no")
    replay.run(
        lambda run: standing.maintain_score_trend(
            replay.scores(), registry_df, table, run
        )
    )
    assert_matches_sql(
        standing.open_trend_table(table).read(),
        standing_sql.SCORE_TREND,
        replay.folder.path,
    )


def intake(replay):
    folder = replay.folder
    ledger = replay.table("batch_no")
    scored, quarantine = (
        VersionedParquet(folder.spark, str(replay.path / name), "batch_no")
        for name in "ab"
    )

    def start_query(run):
        panel_df = replay.feed("feature_panel_rebuilt").panel(
            replay.scorecard.features, whole_rows=True
        )
        return scoring.ingest_panel(
            panel_df, replay.scorecard, scored, quarantine, ledger, run
        )

    replay.run(start_query, ["feature_panel_rebuilt"])
    source_df = folder.table("feature_panel_rebuilt").read()
    invalid_df = source_df.filter(has_invalid_status(source_df))
    assert_same_rows(
        quarantine.read().select(*source_df.columns).collect(), invalid_df.collect()
    )
    scores_2024_df = (
        scored.read()
        .filter("ym DIV 100 = 2024")
        .select("company_id", "ym", "industry", "final_score")
    )
    assert_matches_sql(
        scores_2024_df, scorecard_sql.SCORE_WITH_SAVED_SCORECARD, folder.path
    )
    expected_labels_sql = f"SELECT company_id, ym, is_closed FROM ({panel_sql.INGEST_REBUILT_PANEL}) WHERE origin = 'rebuilt'"
    accepted_df = (
        ledger.read()
        .filter("outcome != 'quarantined'")
        .select("company_id", "ym", "is_closed")
    )
    assert_matches_sql(accepted_df, expected_labels_sql, folder.path)
    assert (
        ledger.count() == source_df.count()
        and ledger.read().filter("final_score >= 0").count() == scored.count()
    )


STREAM_CHECKS = {
    check.__name__: check
    for check in (
        matches,
        ranks,
        trend,
        intake,
        event_rates,
        index,
        scores,
        predictions,
    )
}


@pytest.fixture(scope="module")
def replays(awkward, tmp_path_factory):
    scorecard = awkward.scorecard()
    checks = {
        name: partial(
            check, StreamReplay(awkward, scorecard, tmp_path_factory.mktemp(name))
        )
        for name, check in STREAM_CHECKS.items()
    }
    with started(checks) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAM_CHECKS)
def test_streaming_output_matches_batch_result(replays, name):
    replays[name].result()
