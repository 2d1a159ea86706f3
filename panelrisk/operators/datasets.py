"""Eligibility filters and train/test splits that build each job's dataset from the panel."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from panelrisk.functions.missing import (
    all_finite,
    all_present,
    count_not_finite,
    fill_missing_category,
    nan_to_null,
)
from panelrisk.functions.months import first_month_on_or_after, in_years, month_start
from panelrisk.functions.status import UNTRACED_CODE
from panelrisk.operators.labels import coerce_statuses, label_closures
from panelrisk.schema import LABEL, MODEL_FEATURES, SCORING_FEATURES, STATUS_COLUMNS

# Scorecards are calibrated on data from January through this month.
LAST_CALIBRATION_MONTH = 3
PASSTHROUGH_COLUMNS = ("company_id", "ym", "industry", "credit_class")


def _is_untraced() -> Column:
    return col(STATUS_COLUMNS[0]).eqNullSafe(UNTRACED_CODE)


def _in_calibration_months() -> Column:
    return expr(f"ym % 100 <= {LAST_CALIBRATION_MONTH}")


def _label_traced_rows(panel: DataFrame) -> DataFrame:
    return (
        label_closures(panel)
        .filter(~_is_untraced())
        .withColumn("industry", fill_missing_category("industry"))
    )


def filter_years(
    df: DataFrame, years: Iterable[int], last_month: int = 12
) -> DataFrame:
    """Filter to the given years, with partition pruning if the panel is partitioned by year."""
    years = sorted(set(years))
    partitioned_by_year = "yr" in df.columns
    df = df.filter(in_years(years, last_month))
    return df.filter(col("yr").isin(years)) if partitioned_by_year else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that stored tables and reports represent missing values consistently."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def scoring_dataset(panel: DataFrame) -> DataFrame:
    """Return the labelled rows of traced companies that have a credit class."""
    return _label_traced_rows(panel).filter("credit_class IS NOT NULL")


def filter_eligible_rows(
    dataset: DataFrame, features: Iterable[str] = SCORING_FEATURES
) -> DataFrame:
    """Return the rows of the scoring dataset in which every feature is finite and can be graded."""
    return dataset.filter(all_finite(features))


def filter_calibration_rows(
    dataset: DataFrame,
    features: Iterable[str] = SCORING_FEATURES,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Return eligible rows from the first quarter of the given years (all years by default)."""
    if years is None:
        return filter_eligible_rows(dataset.filter(_in_calibration_months()), features)
    return filter_eligible_rows(
        filter_years(dataset, years, LAST_CALIBRATION_MONTH), features
    )


def filter_scorable_rows(
    dataset: DataFrame, features: Iterable[str] = SCORING_FEATURES
) -> DataFrame:
    """Return eligible rows with a non-null company ID and credit grade."""
    return filter_eligible_rows(dataset, features).filter(
        "company_id IS NOT NULL AND credit_grade IS NOT NULL"
    )


def is_scorable(features: Iterable[str] = SCORING_FEATURES) -> Column:
    """True for panel rows that :func:`filter_scorable_rows` would keep. Requires numeric statuses; never null."""
    is_complete = all_present(["company_id", "credit_grade", "credit_class"]) & (
        count_not_finite(features) == 0
    )
    return is_complete & ~_is_untraced()


def compute_eligibility_funnel(
    panel: DataFrame, features: Iterable[str] = SCORING_FEATURES
) -> DataFrame:
    """Count each month's rows by the first eligibility rule they fail, along with the rows that pass."""
    rules = {
        "n_untraced": _is_untraced(),
        "n_no_class": isnull("credit_class"),
        "n_incomplete": count_not_finite(features) > 0,
        "n_no_id": isnull("company_id"),
        "n_no_grade": isnull("credit_grade"),
        "n_scorable": lit(True),
    }
    first_rule = coalesce(
        *[when(condition, step) for step, condition in enumerate(rules.values())]
    )
    step_counts = [
        count_if(col("step") == step).alias(name) for step, name in enumerate(rules)
    ]
    n_eligible = expr("n_no_id + n_no_grade + n_scorable")
    return (
        coerce_statuses(panel)
        .select("ym", first_rule.alias("step"))
        .groupBy("ym")
        .agg(count("*").alias("n_rows"), *step_counts)
        .withColumn(
            "n_calibration", when(_in_calibration_months(), n_eligible).otherwise(0)
        )
    )


def build_model_dataset(
    panel: DataFrame, features: Sequence[str] = MODEL_FEATURES, target: str = LABEL
) -> DataFrame:
    """Select passthrough columns, features and target for traced companies. Omit statuses to avoid label leakage."""
    return _label_traced_rows(panel).select(*PASSTHROUGH_COLUMNS, *features, target)


@dataclass(frozen=True)
class TrainWindow:
    """The training period: months that begin on or after ``start`` and before ``end``."""

    start: date = date(2022, 1, 1)
    end: date = date(2022, 4, 1)

    def holds(self) -> Column:
        """True for rows in the training window."""
        return expr(
            f"ym >= {first_month_on_or_after(self.start)} AND ym < {first_month_on_or_after(self.end)}"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into train and test sets. All rows outside the window are test rows, including earlier ones."""
        return df.filter(self.holds()), df.filter(~self.holds())

    def mark(self, df: DataFrame) -> DataFrame:
        """Prepend a ``split`` column with the value 'train' or 'test'."""
        return df.select(
            when(self.holds(), "train").otherwise("test").alias("split"), "*"
        )


def filter_complete_rows(
    dataset: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the rows of the model dataset with finite features and no nulls in any other column."""
    non_feature_columns = [name for name in dataset.columns if name not in features]
    return dataset.filter(all_present(non_feature_columns)).filter(all_finite(features))


def split_by_time(
    dataset: DataFrame,
    window: TrainWindow = TrainWindow(),
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Return the complete rows of the model dataset with ``split`` and ``month_start`` columns added."""
    return window.mark(filter_complete_rows(dataset, features)).withColumn(
        "month_start", month_start()
    )


def summarize_splits(split_df: DataFrame, target: str = LABEL) -> DataFrame:
    """Return the first month, last month, row count and closure count of each split."""
    return split_df.groupBy("split").agg(
        F.min("ym").alias("first_ym"),
        F.max("ym").alias("last_ym"),
        count("*").alias("n_rows"),
        count_if(col(target) == 1).alias("n_closed"),
    )
