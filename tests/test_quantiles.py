"""Tests for exact and approximate quantile bin edges against a NumPy reference."""

import math

import numpy as np
import pytest

from panelrisk.operators.quantiles import compute_approximate_cuts, compute_exact_edges
from panelrisk.runtime import create_local_df
from tests.support import force_multi_partition_shuffles

N_ROWS = 12_001


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(3)
    normal_values = rng.normal(size=N_ROWS)
    return {
        "smooth": normal_values,
        "tied": np.where(rng.random(N_ROWS) < 0.34, 0.0, rng.standard_cauchy(N_ROWS)),
        "steps": rng.integers(0, 4, N_ROWS).astype(float),
        "gappy": np.where(
            normal_values > 0.5,
            rng.choice([math.nan, math.inf, -math.inf], N_ROWS),
            normal_values,
        ),
        "ascending": np.arange(N_ROWS) * 1e6,
    }


@pytest.fixture(scope="module")
def rows(spark, columns):
    schema = ", ".join(["side long", *(f"{name} double" for name in columns)])
    return create_local_df(spark, zip(np.arange(N_ROWS) % 2, *columns.values()), schema)


@pytest.mark.parametrize(
    "limits",
    [{}, {"accuracy": 300}, {"accuracy": 300, "values_per_task": 10}, {"accuracy": 10}],
    ids=["no brackets", "brackets", "brackets over many tasks", "overlapping brackets"],
)
def test_edges_are_exact_regardless_of_sketch_accuracy(spark, rows, columns, limits):
    with force_multi_partition_shuffles(spark):
        results = compute_exact_edges(rows, list(columns), 9, ["side"], **limits)
    assert len(results) == 2 * len(columns)
    for (side,), feature, n_values, edges in results:
        values = columns[feature][side::2]
        values = values[np.isfinite(values)]
        assert n_values == len(values)
        assert edges == pytest.approx(
            np.unique(np.quantile(values, np.arange(10) / 9))[1:-1], rel=1e-12, abs=1e-9
        )


def test_edges_are_exact_when_quantiles_fall_outside_brackets(
    rows, columns, monkeypatch
):
    monkeypatch.setattr("panelrisk.operators.quantiles._MARGIN", 0)
    [result] = compute_exact_edges(rows, ["smooth"], 7, accuracy=20)
    assert result.edges == pytest.approx(
        np.quantile(columns["smooth"], np.arange(1, 7) / 7), abs=1e-9
    )


@pytest.mark.parametrize(
    ("values", "bins", "edges"),
    [
        ([1, 1, 1, 1, 1, 1, 2, 3, 4], 4, (2.0,)),
        ([0] * 8 + [1] * 3, 10, ()),
        ([5, 5], 10, ()),
        ([5], 10, ()),
    ],
)
def test_edges_are_deduplicated_before_dropping_endpoints(spark, values, bins, edges):
    [result] = compute_exact_edges(
        create_local_df(spark, zip(values), "x double"), ["x"], bins
    )
    assert result.edges == edges


def test_feature_with_only_missing_values_has_no_edges(spark):
    assert (
        compute_exact_edges(
            create_local_df(spark, [(None,), (math.nan,)], "x double"), ["x"]
        )
        == []
    )


def test_edges_are_exact_with_two_level_sketch_merge(rows, columns, monkeypatch):
    expected = compute_exact_edges(rows, list(columns), 9, ["side"], accuracy=300)
    monkeypatch.setattr("panelrisk.operators.quantiles._SKETCHES_PER_MERGE", 2)
    assert sorted(
        compute_exact_edges(
            rows.repartition(5), list(columns), 9, ["side"], accuracy=300
        )
    ) == sorted(expected)


@pytest.mark.parametrize("per_merge", [512, 2], ids=["one level", "two levels"])
def test_approximate_cuts_are_within_rank_error_bound(
    rows, columns, monkeypatch, per_merge
):
    monkeypatch.setattr("panelrisk.operators.quantiles._SKETCHES_PER_MERGE", per_merge)
    cuts = compute_approximate_cuts(
        rows.repartitionByRange(5, "ascending"), list(columns), accuracy=1000
    ).collect()
    assert len(cuts) == 9 * len(columns)
    for feature, cut_no, edge, n_values in cuts:
        values = columns[feature][np.isfinite(columns[feature])]
        target_rank = len(values) * cut_no / 10
        tolerance = len(values) / 1000 + 1
        assert n_values == len(values) and edge in values
        assert (values < edge).sum() <= target_rank + tolerance and (
            values <= edge
        ).sum() >= target_rank - tolerance
