"""Fit and save a scorecard for later scoring runs."""

from collections.abc import Iterable

from panelrisk.errors import ConfigurationError
from panelrisk.operators.datasets import scoring_dataset
from panelrisk.operators.scorecard import (
    Scorecard,
    ScorecardSpec,
    assign_points,
    compute_event_rates,
    fit_edges,
)
from panelrisk.sources.inputs import read_panel
from panelrisk.sources.scorecards import ScorecardStore
from panelrisk.sources.table import Table


def calibrate(
    panel: Table,
    store: ScorecardStore,
    years: Iterable[int],
    spec: ScorecardSpec = ScorecardSpec(),
) -> Scorecard:
    """Fit and save base-year bin edges if none are stored, then fit and save points for the given years."""
    years = set(years)
    if not store.has_edges():
        store.save_edges(
            fit_edges(
                scoring_dataset(read_panel(panel, [spec.base_year], spec.features)),
                spec,
            ),
            spec,
        )
    edges = store.edges()
    spec.check_suits(edges)
    if set(spec.raw_graded) != set(store.spec().raw_graded):
        raise ConfigurationError(
            f"the saved scorecard takes {list(store.spec().raw_graded)} as raw counts"
        )
    dataset = scoring_dataset(read_panel(panel, years, spec.features))
    store.save_points(
        assign_points(compute_event_rates(dataset, edges, spec, years), spec)
    )
    return store.scorecard()
