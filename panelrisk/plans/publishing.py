"""The scoring job and the four strategies for publishing its output to the score mart."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame

from panelrisk.functions.months import Months
from panelrisk.operators.datasets import filter_years, scoring_dataset
from panelrisk.operators.mart import (
    build_mart_rows,
    materialize_registry_keys,
    materialize_scores,
)
from panelrisk.operators.scorecard import Scorecard, ScorecardSpec, fit_scorecard
from panelrisk.operators.trend import DescriptorTexts
from panelrisk.operators.versions import mart_changes
from panelrisk.runtime import create_local_df, materialize, run_concurrently
from panelrisk.schema import conform_to_schema
from panelrisk.sources.inputs import (
    read_master,
    read_panel,
    read_registry,
    require_years,
    get_distinct_years,
)
from panelrisk.sources.table import (
    RECEIPT_SCHEMA,
    WriteReceipt,
    Table,
    validate_write_mode,
    write_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringJob:
    """Input tables and configuration used to compute mart rows.

    Attributes:
        saved: A scorecard from a previous run. Its bin edges are reused instead of being fitted on the
            base year, and points are fitted only for the years it does not cover.
    """

    panel: Table
    registry: Table
    master: Table
    spec: ScorecardSpec = ScorecardSpec()
    texts: DescriptorTexts = DescriptorTexts()
    saved: Scorecard | None = None

    def scores(self, target_years: Iterable[int]) -> DataFrame:
        """Materialize scores for each target year and its preceding year. Raise if a year is missing."""
        years = {year - offset for year in target_years for offset in (0, 1)}
        panel = read_panel(self.panel, features=self.spec.features)
        dataset = scoring_dataset(panel)
        scorecard = fit_scorecard(dataset, self.spec, years, self.saved)
        # Years just used to fit bin edges or points are known to have rows, so skip their existence check.
        unverified_years = years - (
            set(scorecard.years) - set(self.saved.years if self.saved else ())
        )
        if not self.saved and not any(scorecard.edges.values()):
            unverified_years.add(self.spec.base_year)
        require_years(panel, unverified_years, str(self.panel))
        return materialize_scores(
            scorecard.score(filter_years(dataset, years), self.spec.strict),
            self.spec.features,
        )

    def rows(self, months: Months, scores: DataFrame | None = None) -> DataFrame:
        """Build mart rows for months within a single year, reporting values that overflow the mart's types."""
        year = months.last // 100
        input_months = Months.with_history(year)
        registry = read_registry(self.registry, input_months)
        master = read_master(self.master, input_months)
        scored_df, registry_keys = run_concurrently(
            self.panel.spark,
            [
                lambda: self.scores([year]) if scores is None else scores,
                lambda: materialize_registry_keys(registry, months),
            ],
        )
        return build_mart_rows(
            scored_df,
            registry_keys,
            registry,
            master,
            self.spec.features,
            months,
            self.texts,
        )

    def rows_by_month(
        self, months: Months, scores: DataFrame | None = None
    ) -> DataFrame:
        """Return the mart rows rebalanced by month to avoid writing small files."""
        return self.rows(months, scores).hint("rebalance", "ym")

    def stored_rows(self, months: Months) -> DataFrame:
        """Materialize :meth:`rows_by_month` for reuse across multiple actions."""
        return materialize(self.rows_by_month(months))

    def for_several_marts(self) -> "ScoringJob":
        """Return a copy of this job that caches its output for reuse across marts. Its inputs must not change."""
        return _CachingJob(
            self.panel, self.registry, self.master, self.spec, self.texts, self.saved
        )


@dataclass(frozen=True)
class _CachingJob(ScoringJob):
    _stored: dict[Months, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def rows_by_month(
        self, months: Months, scores: DataFrame | None = None
    ) -> DataFrame:
        return (
            self.stored_rows(months)
            if scores is None
            else super().rows_by_month(months, scores)
        )

    def stored_rows(self, months: Months) -> DataFrame:
        with self._lock:
            if months not in self._stored:
                self._stored[months] = materialize(super().rows_by_month(months))
            return self._stored[months]


def publish_year(job: ScoringJob, mart: Table, year: int) -> WriteReceipt:
    """Score a year and append it to the existing mart. Not idempotent: a rerun appends duplicate rows."""
    validate_write_mode(mart, "append")
    return write_table(job.rows_by_month(Months.of_year(year)), mart, "append")


def publish_month(job: ScoringJob, mart: Table, month: int) -> WriteReceipt:
    """Idempotently write one month's partition to the existing mart, leaving other months unchanged."""
    validate_write_mode(mart, "append")
    month_df = job.rows_by_month(Months.single(month))
    return mart.receipt(
        mart.replace_partitions(month_df, [month]), len(month_df.columns)
    )


def backfill(
    job: ScoringJob, mart: Table, receipts: Table, years: Iterable[int]
) -> dict[int, WriteReceipt]:
    """Publish multiple years with a single scorecard and return this run's write receipts, keyed by year.

    A year is complete once its receipt is recorded in ``receipts``. A restart skips completed years and
    overwrites any existing mart partitions for the remaining years.
    """
    validate_write_mode(mart, "append")
    schema = f"yr int, {RECEIPT_SCHEMA}"
    receipts.ensure(create_local_df(mart.spark, [], schema).schema)
    pending_years = sorted(set(years) - get_distinct_years(receipts.read()))
    if not pending_years:
        return {}
    scores = job.scores(pending_years)
    receipts_by_year = {}
    for year in pending_years:
        months = Months.of_year(year)
        year_df = job.rows_by_month(months, scores)
        receipts_by_year[year] = mart.receipt(
            mart.replace_partitions(year_df, months.each()), len(year_df.columns)
        )
        receipts.append(
            create_local_df(mart.spark, [(year, *receipts_by_year[year])], schema)
        )
        log.info("published %d: %s", year, receipts_by_year[year])
    return receipts_by_year


def republish(job: ScoringJob, mart: Table, year: int) -> DataFrame:
    """Merge a rescored year into the mart and return the merge outcome for each company-month.

    Only partitions with inserts, updates or deletes are rewritten. An interrupted merge is safe to retry.
    """
    validate_write_mode(mart, "append")
    months = Months.of_year(year)
    new_df = job.stored_rows(months)
    existing_df = conform_to_schema(mart.read_months(months), new_df.schema, str(mart))
    changes_df = materialize(mart_changes(existing_df, new_df))
    changed_months = [
        ym
        for (ym,) in changes_df.filter("outcome != 'unchanged'")
        .select("ym")
        .distinct()
        .collect()
    ]
    if changed_months:
        mart.replace_partitions(
            new_df.filter(new_df["ym"].isin(changed_months)), changed_months
        )
    return changes_df


def replace_with_year(job: ScoringJob, mart: Table, year: int) -> WriteReceipt:
    """Overwrite the entire mart with one scored year, creating the table if it does not exist."""
    return write_table(job.rows_by_month(Months.of_year(year)), mart, "replace")
