"""Incremental maintenance of the company index, registry matches, peer ranks and score trends.

Each micro-batch reads only the stored rows for its own keys or months, and writes only what it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from panelrisk.functions.months import Months
from panelrisk.operators.joins import find_hot_keys, salted_join
from panelrisk.operators.ranking import PEER_GROUP, peer_ranks
from panelrisk.operators.registry import (
    attach_company_index,
    clean_registry,
    build_company_index,
    aggregate_registry_keys,
    count_matches,
)
from panelrisk.operators.trend import TREND_COLUMNS, compute_score_trend
from panelrisk.runtime import materialize
from panelrisk.schema import COMPANY_MONTH_KEY, REGISTRY_JOIN_KEY
from panelrisk.sources.table import Table
from panelrisk.sources.versioned import VersionedParquet
from panelrisk.streaming.feeds import StreamRun
from panelrisk.streaming.upserts import BatchedTable, merge_counts, filter_by_keys

_MONTH_COMPANY_ORDER = ("ym", "company_id")


def open_index_table(table: Table) -> BatchedTable:
    """Open the company index that :func:`maintain_company_index` writes to a table partitioned by ``batch_no``."""
    return BatchedTable(table, order=("company_id",), key=("company_id",))


def open_trend_table(table: Table) -> BatchedTable:
    """Open the score trends that :func:`maintain_score_trend` writes to a table partitioned by ``batch_no``."""
    return BatchedTable(table, order=COMPANY_MONTH_KEY, key=COMPANY_MONTH_KEY)


def maintain_company_index(
    master: DataFrame, months: Months, table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert each company's minimum workplace index into ``table``. Read it with :func:`open_index_table`."""
    index_table = open_index_table(table)
    index_table.ensure(build_company_index(master, months))

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        new_df = materialize(build_company_index(batch, months))
        existing_df = index_table.before(batch_no, new_df.select("company_id")).toDF(
            "company_id", "stored_idx"
        )
        updates = new_df.join(existing_df, "company_id", "left").filter(
            "stored_idx IS NULL OR company_idx < stored_idx"
        )
        index_table.write(updates.drop("stored_idx"), batch_no)

    return run.for_each_batch(master.filter(months.holds()), process_batch)


def append_matches(
    scores: DataFrame,
    registry: DataFrame,
    index: DataFrame,
    months: Months,
    state: Table,
    matches: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Join the score and registry streams, allowing either side to arrive arbitrarily late.

    Every row is retained in ``state`` because a matching row may arrive at any time. A joined row is written to
    ``matches`` in the batch where the later of its two sides arrives. Both tables are partitioned by ``batch_no``.
    Pass only the registry columns you need. The company ``index`` is static.
    """
    scores, registry = scores.filter(months.holds()), clean_registry(registry, months)
    combined_df = scores.withColumn("is_score", lit(True)).unionByName(
        registry.filter("company_id IS NOT NULL").withColumn("is_score", lit(False)),
        allowMissingColumns=True,
    )
    state_table = BatchedTable(state, _MONTH_COMPANY_ORDER)
    matches_table = BatchedTable(matches, _MONTH_COMPANY_ORDER)
    state_table.ensure(combined_df)
    index = _snapshot_lookup(
        index.withColumn("part", lit(0)), ("part", "company_id"), run, "company_index"
    ).drop("part")

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        new_df = materialize(batch)
        existing_df = state_table.before(batch_no, new_df.select(*COMPANY_MONTH_KEY))
        df = materialize(
            new_df.selectExpr("*", "true AS is_new").union(
                existing_df.selectExpr("*", "false")
            )
        )
        # Join new scores to both new and existing registry rows, but existing scores only to new ones.
        is_new_key = expr(
            "explode(if(is_new, array(true, false), array(true))) AS is_new"
        )
        left = df.filter("is_score").select(*scores.columns, is_new_key)
        right = df.filter("NOT is_score")
        right = right.select(*registry.columns, "is_new")
        hot_keys = find_hot_keys(left, COMPANY_MONTH_KEY), find_hot_keys(
            right, COMPANY_MONTH_KEY
        )
        joined_df = materialize(
            salted_join(
                left, right, [*REGISTRY_JOIN_KEY, "is_new"], "inner", *hot_keys
            ).drop("is_new")
        )
        state_table.write(new_df, batch_no)
        matches_table.write(
            attach_company_index(
                joined_df, filter_by_keys(index, joined_df.select("company_id"))
            ),
            batch_no,
        )

    return run.for_each_batch(combined_df, process_batch)


def maintain_peer_ranks(
    scores: DataFrame, registry: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Incrementally update the rank lookup, keyed by month, industry and score, in a table partitioned by ``ym``.

    ``registry`` must be cleaned and static. A late row updates all ranks for its month and industry. Each month
    has at most one row per industry and score, regardless of the number of companies.
    """
    registry_keys = _snapshot_registry_keys(registry, run)
    lookup_key = [*PEER_GROUP, "final_score"]

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        counts = (
            _count_batch_matches(batch, registry_keys)
            .groupBy(*lookup_key)
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        merge_counts(
            table, counts, lookup_key, peer_ranks, run.mark(table.spark, batch_no)
        )

    return run.for_each_batch(
        scores.select(*REGISTRY_JOIN_KEY, "final_score"), process_batch
    )


def maintain_score_trend(
    scores: DataFrame, registry: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert each company's score trend into ``table``. Read it with :func:`open_trend_table`.

    The table also serves as the score history. ``registry`` must be cleaned and static. A late or lower score
    updates the company's subsequent rows.
    """
    registry_keys = _snapshot_registry_keys(registry, run)
    trend_table = open_trend_table(table)
    score_columns = [*COMPANY_MONTH_KEY, "final_score"]

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        new_df = materialize(
            _count_batch_matches(batch, registry_keys).select(*score_columns)
        )
        trend_table.ensure(compute_score_trend(new_df).select(*TREND_COLUMNS))
        history_df = materialize(
            trend_table.before(batch_no, new_df.select("company_id"))
        )
        updated_df = compute_score_trend(
            history_df.select(*score_columns).unionByName(new_df)
        ).select(*TREND_COLUMNS)
        trend_table.write(updated_df.subtract(history_df), batch_no)

    return run.for_each_batch(
        scores.select(*REGISTRY_JOIN_KEY, "final_score"), process_batch
    )


def _count_batch_matches(batch: DataFrame, registry_keys: DataFrame) -> DataFrame:
    batch = materialize(batch)
    return count_matches(
        batch, filter_by_keys(registry_keys, batch.select(*COMPANY_MONTH_KEY))
    )


def _snapshot_registry_keys(registry: DataFrame, run: StreamRun) -> DataFrame:
    return _snapshot_lookup(
        aggregate_registry_keys(registry).drop("headcount"),
        _MONTH_COMPANY_ORDER,
        run,
        "registry_keys",
    )


def _snapshot_lookup(
    df: DataFrame, sort_columns: tuple[str, ...], run: StreamRun, name: str
) -> DataFrame:
    """Return a lookup snapshot, saved under the checkpoint on first start and partitioned by ``sort_columns[0]``."""
    table = VersionedParquet(
        df.sparkSession, f"{run.checkpoint}/{name}", sort_columns[0]
    )
    if not table.exists():
        table.create_from(
            df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
        )
    return table.read()
