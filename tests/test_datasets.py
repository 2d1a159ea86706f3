"""Test labelling, eligibility filtering and the time-based train/test split."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from panelrisk.errors import MissingInputError
from panelrisk.operators import datasets
from panelrisk.operators.labels import label_closures
from panelrisk.runtime import create_local_df
from tests.support import collect_sorted_rows

# y_1, y_2, y_x, the expected label, and whether the row is traced (eligible for scoring).
STATUS_CASES = [
    ("0", "0", "0", 0, True),
    ("7", " 8.0", "0", 0, True),
    ("0", "01", "0", 1, True),
    ("9", "0", "0", 1, False),
    ("0", "9", "0", 1, True),
    (None, " ", "0", 0, True),
    ("0", "0", "5", 0, True),
]


@pytest.fixture
def statuses(spark):
    df = create_local_df(
        spark,
        STATUS_CASES,
        "y_1 string, y_2 string, y_x string, expected int, traced boolean",
    )
    return df.selectExpr("*", "string(NULL) AS industry", "'' AS credit_class")


def test_any_monthly_closure_status_sets_label(statuses):
    assert all(
        row.is_closed == row.expected for row in label_closures(statuses).collect()
    )


def test_labelling_is_idempotent(statuses):
    assert collect_sorted_rows(
        label_closures(label_closures(statuses))
    ) == collect_sorted_rows(label_closures(statuses))


def test_scoring_dataset_drops_only_rows_with_untraced_first_status(statuses):
    assert (
        collect_sorted_rows(
            datasets.scoring_dataset(statuses).select("traced", "industry")
        )
        == [(True, "-")] * 6
    )


def test_status_prefix_and_non_closure_codes_are_configurable(spark):
    df = create_local_df(spark, [(3, 0, 1), (0, 7, 0)], "s1 int, s24 int, y_1 int")
    assert collect_sorted_rows(label_closures(df, "s", [3])) == [
        (0, 0, 1, 0),
        (0, 7, 0, 1),
    ]


def test_non_numeric_status_raises(spark):
    with pytest.raises(
        SparkRuntimeException, match="y_1 holds text that is not a number: n/a"
    ):
        label_closures(create_local_df(spark, [("n/a",)], "y_1 string")).collect()


def test_labelling_requires_status_columns(spark):
    with pytest.raises(MissingInputError):
        label_closures(spark.range(1))


def test_months_before_train_start_are_in_test_split(spark):
    df = create_local_df(spark, zip([202112, 202201, 202203, 202204]), "ym int")
    train, test = datasets.TrainWindow(date(2022, 1, 1), date(2022, 4, 1)).split(df)
    assert (collect_sorted_rows(train), collect_sorted_rows(test)) == (
        [(202201,), (202203,)],
        [(202112,), (202204,)],
    )


def test_model_dataset_excludes_status_columns_and_other_labels(small):
    panel = small.panel().selectExpr("*", "int(flux_net > 0) AS grew")
    dataset = datasets.build_model_dataset(panel, ["amt_rate"], "grew")
    assert dataset.columns == [*datasets.PASSTHROUGH_COLUMNS, "amt_rate", "grew"]


def test_periods_are_unioned_by_column_name(spark):
    dfs = [
        create_local_df(spark, [(1, "a")], "ym int, name string"),
        create_local_df(spark, [(0.5, 2)], "x double, ym int"),
    ]
    assert collect_sorted_rows(datasets.union_by_name(dfs)) == [
        (1, "a", None),
        (2, None, 0.5),
    ]
