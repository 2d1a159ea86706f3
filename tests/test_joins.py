"""Tests for salted joins on DataFrames with column types that Spark cannot hash."""

import pytest

from panelrisk.operators.joins import salted_join
from panelrisk.runtime import create_local_df


@pytest.mark.parametrize(
    "extra", ["map('n', id)", "array(struct(map('n', id)))", "parse_json(string(id))"]
)
def test_salted_join_supports_unhashable_columns(spark, extra):
    skewed_df = spark.range(40).selectExpr(
        "id", "least(id, 1) AS key", f"{extra} AS `an.extra`"
    )
    lookup_df = create_local_df(
        spark, [(0, "rare"), (1, "hot")], "key long, name string"
    )
    joined_df = salted_join(
        skewed_df,
        lookup_df,
        ["key"],
        hot_left=create_local_df(spark, [(1, 4)], "key long, pieces int"),
    )
    assert joined_df.columns == ["key", "id", "an.extra", "name"]
    assert sorted(joined_df.select("id", "name").collect()) == [
        (0, "rare"),
        *((n, "hot") for n in range(1, 40)),
    ]
