"""Test the CLI end to end, from input files to published output."""

import json

import pytest

from panelrisk.cli import main
from panelrisk.operators.datasets import scoring_dataset
from panelrisk.operators.scorecard import ScorecardSpec, compute_event_rates
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0, **options):
        flags = [
            part
            for name, value in options.items()
            for part in (f"--{name.replace('_', '-')}", value)
        ]
        assert main(list(map(str, [*args, *flags]))) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_selected_model_is_saved_and_used_for_prediction(run, small, tmp_path):
    panel_path = f"{small.path}/feature_panel.parquet"
    model_path = tmp_path / "model"
    feature_args = ["--features", "flux_net", "rel_size"]
    stdout = run(
        "select",
        *feature_args,
        candidates="ridge",
        panel=panel_path,
        train_end="2022-07-01",
        save=model_path,
    )
    assert "|ridge|" in stdout and "|rel_size|" in stdout
    summary = json.loads(
        run(
            "predict",
            202412,
            panel=panel_path,
            model=model_path,
            output=tmp_path / "predictions",
        )
    )
    assert (
        summary["total_rows"]
        == small.panel().filter("ym = 202412 AND company_id IS NOT NULL").count()
    )


def test_rejects_invalid_month_argument(capsys):
    with pytest.raises(SystemExit):
        main(["append-month", "202413"])
    assert "invalid month value" in capsys.readouterr().err
