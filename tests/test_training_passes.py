"""Tests for materialization and source scan counts in multi-pass training, using synthetic data."""

import math
import re

from panelrisk.ml.classifiers import Ridge
from panelrisk.ml.model import PreprocessingConfig
from panelrisk.plans.modelling import select_and_explain
from panelrisk.runtime import create_local_df, materialize_as_parquet
from tests.samples import FEATURES, make_labelled_rows
from tests.support import event_log, scanned_locations, settings

UNTRUNCATED_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "5000"}


def round_trip_parquet(df, directory):
    df.write.parquet(path := str(directory / "source.parquet"))
    return df.sparkSession.read.parquet(path)


def count_source_scans(events):
    return sum("source.parquet" in location for location in scanned_locations(events))


def test_materialize_as_parquet_preserves_special_names_values_and_duplicates(spark):
    values = [
        ("", -0.0, 1),
        (None, math.nan, None),
        ("é ", math.inf, 2),
        ("a", 0.0, 3),
        ("a", 0.0, 3),
    ]
    df = create_local_df(spark, values, "a string, b double, c int").toDF(
        "class_a", "class_A", "x.y `z`"
    )
    materialized_df = materialize_as_parquet(df)
    assert materialized_df.dtypes == df.dtypes
    assert sorted(repr(tuple(row)) for row in materialized_df.collect()) == sorted(
        map(repr, values)
    )
    assert materialize_as_parquet(df.limit(0)).isEmpty()


def test_model_selection_scans_panel_once_for_train_and_twice_for_test(spark, tmp_path):
    df = make_labelled_rows(spark, 200, seed=1)
    status_exprs = [f"is_closed AS y_{horizon}" for horizon in range(1, 13)]
    panel_df = df.union(df.withColumn("ym", df.ym + 3)).selectExpr(
        "* EXCEPT (is_closed)", *status_exprs
    )
    panel_df = round_trip_parquet(panel_df, tmp_path)
    config = PreprocessingConfig(FEATURES, collinearity=None, balance=False)
    with settings(spark, UNTRUNCATED_PATHS_CONF), event_log(spark, tmp_path) as events:
        selection = select_and_explain(
            panel_df, preparation=config, classifiers={"ridge": Ridge()}, repeats=2
        )
    assert count_source_scans(events) == 3
    assert selection.train_rows == 200 and selection.useful_features[0] == "signal"
