"""Test the year-partitioned panel store and re-ingestion."""

import pytest
from pyspark.sql.functions import expr
from panelrisk.runtime import create_local_df
from panelrisk.sources.inputs import conform_panel
from panelrisk.sources.versioned import VersionedParquet
from tests.support import collect_sorted_rows


def make_panel(spark, rows, status_ddl):
    passthrough_exprs = [
        f"'a' AS {name}"
        for name in ("company_id", "industry", "credit_grade", "credit_class")
    ]
    return create_local_df(spark, rows, f"ym int, {status_ddl}").selectExpr(
        "*", *passthrough_exprs, "double('nan') AS x"
    )


@pytest.fixture
def quarantine(spark, tmp_path):
    return VersionedParquet(spark, str(tmp_path / "quarantine"), "yr")


@pytest.fixture
def delivery(spark):
    # The malformed statuses are synthetic test data.
    return make_panel(
        spark,
        [(202402, " 8.0", ""), (202403, "0", "n/a"), (202205, "1,0", "0")],
        "y_1 string, y_x string",
    )


@pytest.mark.parametrize("month", ["'202402'", "202402L", "DATE '2024-02-01'"])
def test_conform_panel_accepts_string_numeric_and_date_months(spark, month):
    df = make_panel(spark, [(0, 0)], "y_1 int").withColumn("ym", expr(month))
    assert collect_sorted_rows(conform_panel(df, ["x"]).select("yr", "ym")) == [
        (2024, 202402)
    ]
