"""Test column expressions against hand-computed values."""

import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col
from pyspark.sql.types import ShortType, StructField

from panelrisk.errors import ConfigurationError
from panelrisk.functions import casts, draws, grades, missing, months, status
from panelrisk.functions.sqltext import double, quoted
from panelrisk.runtime import create_local_df


@pytest.fixture
def apply(spark):
    def evaluate(column, values, dtype="double"):
        return [
            row[0]
            for row in create_local_df(spark, zip(values), f"x {dtype}")
            .select(column)
            .collect()
        ]

    return evaluate


def test_value_on_bin_edge_gets_lower_grade(apply):
    values = [
        0.5,
        1.0,
        1.0000000004,
        1.0000000005,
        2.0,
        3.0,
        -math.inf,
        math.inf,
        None,
        math.nan,
    ]
    assert apply(grades.grade_by_edges("x", [1.0, 2.0]), values) == [
        1,
        1,
        1,
        2,
        2,
        3,
        1,
        3,
        None,
        None,
    ]


def test_no_edges_give_one_grade(apply):
    assert apply(grades.grade_by_edges("x", []), [-5.0, 5.0]) == [1, 1]


@given(st.floats(-1e300, 1e300) | st.floats(-10, 10))
def test_bound_is_largest_double_that_rounds_to_edge(value):
    edge = grades.round_half_up(value)
    bound = grades.last_value_on_edge(edge)
    assert (
        grades.round_half_up(bound)
        <= edge
        < grades.round_half_up(math.nextafter(bound, math.inf))
    )


def test_rounding_matches_spark(apply):
    values = [0.1234567895, -0.1234567895, 27.000000000000004, 2.5e-9, -5e-10, 1e22]
    assert apply(F.round("x", 9), values) == [
        grades.round_half_up(value) for value in values
    ]


def test_raw_grade_truncates_to_int(apply):
    assert apply(grades.raw_grade("x"), [2.9, -1.5, 1e12, None]) == [
        2,
        -1,
        2**31 - 1,
        None,
    ]


def test_bands_are_right_inclusive_and_default_to_last_label(apply):
    band = grades.assign_band(col("x"), [30, 60], ["low", "mid", "high"])
    assert apply(band, [30.0, 31.0, 61.0, math.nan, None]) == [
        "low",
        "mid",
        "high",
        "high",
        "high",
    ]
    with pytest.raises(ConfigurationError):
        grades.assign_band(col("x"), [30, 60], ["low"])


def test_percentages_are_truncated_in_double_arithmetic(apply):
    assert apply(
        casts.to_truncated_percent(col("x")), [29 / 100, 57 / 100, 0.625, 1.0]
    ) == [28, 56, 62, 100]


def test_safe_downcast_returns_null_on_overflow(apply):
    field = StructField("x", ShortType())
    values = [32767, -32768, 40000, -32769, None]
    assert apply(casts.safe_downcast(field), values, "long") == [
        32767,
        -32768,
        None,
        None,
        None,
    ]
    assert apply(casts.is_out_of_range(field), values, "long") == [
        False,
        False,
        True,
        True,
        None,
    ]


def test_status_text_parses_to_plain_number_or_null(apply):
    # The malformed strings are synthetic test data.
    numbers = [" 7 ", "07", "+7.0"]
    blanks = [None, "", "  "]
    malformed = ["1,0", "n/a", "７", "7.", ".5", "7\n", "\t7", "1e3"]
    texts = numbers + blanks + malformed
    assert apply(status.parse_number_or_null("x"), texts, "string") == [
        7.0 if text in numbers else None for text in texts
    ]
    assert apply(status.is_missing_text("x"), texts, "string") == [
        text in blanks for text in texts
    ]
    assert apply(status.is_malformed_number("x"), texts, "string") == [
        text in malformed for text in texts
    ]


def test_null_nan_and_infinity_are_not_finite(apply):
    values = [1.0, None, math.nan, math.inf, -math.inf]
    assert apply(missing.count_not_finite(["x"]), values) == [0, 1, 1, 1, 1]
    assert apply(missing.finite_or_null("x"), values) == [1.0, None, None, None, None]
    assert apply(missing.nan_to_null("x"), values) == [
        1.0,
        None,
        None,
        math.inf,
        -math.inf,
    ]


def test_empty_category_is_filled_only_when_enabled(apply):
    assert apply(missing.fill_missing_category("x"), [None, "", " "], "string") == [
        "-",
        "",
        " ",
    ]
    assert apply(
        missing.fill_missing_category("x", also_empty=True), [None, "", " "], "string"
    ) == ["-", "-", " "]


def test_months_convert_to_dates_and_back(apply):
    assert apply(months.month_start("x"), [202402], "int") == [date(2024, 2, 1)]
    assert apply(
        months.month_of(add_months(months.month_start("x"), 1)), [202312], "int"
    ) == [202401]
    assert apply(months.year_of("x"), [202312], "int") == [2023]


def test_month_ranges_cross_year_boundary():
    assert months.Months(202311, 202402).each() == [202311, 202312, 202401, 202402]
    assert months.Months.with_history(2024) == (202301, 202412)
    days = [date(2022, 1, 1), date(2022, 12, 1), date(2022, 12, 2)]
    assert [months.first_month_on_or_after(day) for day in days] == [
        202201,
        202212,
        202301,
    ]
    with pytest.raises(ConfigurationError):
        months.Months.single(202413)


def test_seeded_random_values_are_uniform_and_independent(apply):
    random_ints = np.array(
        apply(draws.seeded_randint(25, "one", "x", 5), range(5000), "long")
    )
    random_floats = np.array(
        apply(draws.seeded_uniform(25, "other", "x"), range(5000), "long")
    )
    assert np.bincount(random_ints) == pytest.approx(
        [0, 1000, 1000, 1000, 1000, 1000], rel=0.1
    )
    assert np.histogram(random_floats, 5, (0, 1))[0] == pytest.approx(1000, rel=0.1)
    assert abs(np.corrcoef(random_ints, random_floats)[0, 1]) < 0.05


def test_identifiers_and_doubles_round_trip_through_sql(spark):
    name, value = "odd `name`. 이름", -1 / 3e7
    df = spark.range(1).toDF(name)
    assert df.selectExpr(f"{quoted(name)} - {double(value)}").first()[0] == -value
