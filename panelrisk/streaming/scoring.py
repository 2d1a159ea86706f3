"""Scores, calibration counts and closure predictions for streaming panel data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from panelrisk.ml.model import ClosureModel
from panelrisk.operators.datasets import (
    filter_calibration_rows,
    is_scorable,
    scoring_dataset,
    union_by_name,
)
from panelrisk.operators.labels import has_invalid_status, label_closures
from panelrisk.operators.scorecard import (
    Edges,
    Scorecard,
    ScorecardSpec,
    compute_event_rates,
    with_closure_rate,
)
from panelrisk.plans.modelling import predict_closures
from panelrisk.runtime import materialize
from panelrisk.schema import COMPANY_MONTH_KEY, LABEL, REGISTRY_JOIN_KEY, grade_column
from panelrisk.sources.table import Table
from panelrisk.streaming.feeds import StreamRun
from panelrisk.streaming.upserts import BatchedTable, merge_counts


def score_panel(
    panel: DataFrame, scorecard: Scorecard, strict: bool = False
) -> DataFrame:
    """Return the join key, grades and final score for each scorable panel row."""
    grade_columns = map(grade_column, scorecard.features)
    return scorecard.score(scoring_dataset(panel), strict).select(
        *REGISTRY_JOIN_KEY, *grade_columns, "final_score"
    )


def append_scores(
    panel: DataFrame,
    scorecard: Scorecard,
    path: str,
    run: StreamRun,
    strict: bool = False,
) -> StreamingQuery:
    """Score incoming rows with a fixed scorecard and append the results to a Parquet folder."""
    return run.append_to(score_panel(panel, scorecard, strict), path)


def ingest_panel(
    panel: DataFrame,
    scorecard: Scorecard,
    scores: Table,
    quarantine: Table,
    audit_log: Table,
    run: StreamRun,
    strict: bool = False,
) -> StreamingQuery:
    """Quarantine incoming rows with invalid status strings unchanged, and label and score the rest.

    ``audit_log`` gets one row per input row, with an ``outcome`` of quarantined, scored or skipped. All
    three tables are partitioned by ``batch_no``.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        batch = materialize(batch)
        invalid_df = batch.filter(has_invalid_status(batch))
        valid_df = batch.filter(~has_invalid_status(batch))
        scored_df = materialize(scorecard.score(scoring_dataset(valid_df), strict))
        skipped_df = label_closures(valid_df).filter(~is_scorable(scorecard.features))
        outcomes = [
            scored_df.select(
                *COMPANY_MONTH_KEY, lit("scored").alias("outcome"), LABEL, "final_score"
            ),
            skipped_df.select(
                *COMPANY_MONTH_KEY, lit("skipped").alias("outcome"), LABEL
            ),
            invalid_df.select(*COMPANY_MONTH_KEY, lit("quarantined").alias("outcome")),
        ]
        scored_df = scored_df.select(
            *REGISTRY_JOIN_KEY,
            *map(grade_column, scorecard.features),
            LABEL,
            "final_score"
        )
        for table, df in (
            (quarantine, invalid_df),
            (scores, scored_df),
            (audit_log, union_by_name(outcomes)),
        ):
            BatchedTable(table, ("ym", "company_id")).write(df, batch_no)

    return run.for_each_batch(panel, process_batch)


def append_predictions(
    panel: DataFrame, model: ClosureModel, first_month: int, path: str, run: StreamRun
) -> StreamingQuery:
    """Predict closures for incoming rows from ``first_month`` onward and append the results to a Parquet folder."""
    return run.append_to(predict_closures(model, panel, first_month), path)


def maintain_event_rates(
    panel: DataFrame,
    edges: Edges,
    table: Table,
    run: StreamRun,
    spec: ScorecardSpec = ScorecardSpec(),
) -> StreamingQuery:
    """Incrementally update yearly calibration counts and closure rates in a table partitioned by ``yr``."""

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        counts = compute_event_rates(batch, edges, spec).drop("closure_rate")
        merge_counts(
            table,
            counts,
            ["yr", "feature", "grade"],
            with_closure_rate,
            run.mark(table.spark, batch_no),
        )

    return run.for_each_batch(
        filter_calibration_rows(scoring_dataset(panel), edges).select(
            "ym", *edges, LABEL
        ),
        process_batch,
    )
