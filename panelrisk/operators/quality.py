"""Data quality checks to run on source tables before any transformation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when
from pyspark.sql.types import StructField

from panelrisk.errors import MissingInputError
from panelrisk.functions import status
from panelrisk.functions.casts import is_out_of_range
from panelrisk.functions.missing import all_present
from panelrisk.operators.datasets import replace_nan_with_null
from panelrisk.operators.joins import Lookup
from panelrisk.operators.labels import get_status_columns
from panelrisk.runtime import create_local_df
from panelrisk.schema import COMPANY_MONTH_KEY, MART_MEASURE_FIELDS, STATUS_PREFIX


def profile_status_text(panel: DataFrame, prefix: str = STATUS_PREFIX) -> DataFrame:
    """Count the missing, numeric, benign and malformed values in each status column."""
    status_columns = get_status_columns(panel.columns, prefix)
    if not status_columns:
        raise MissingInputError(f"the panel has no column that starts with {prefix}")
    status_code = status.parse_number_or_null("text")
    is_malformed = status.is_malformed_number("text")
    conditions = {
        "n_missing": status.is_missing_text("text"),
        "n_numeric": status_code.isNotNull(),
        "n_bad": is_malformed,
        "n_recoded": status_code.isin(*status.BENIGN_STATUS_CODES),
    }
    # Status columns have low cardinality, so aggregate first and parse each distinct value once.
    value_counts = (
        panel.withColumns({name: col(name).cast("string") for name in status_columns})
        .unpivot([], status_columns, "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    zero_counts = create_local_df(
        panel.sparkSession,
        [(name, None, 0) for name in status_columns],
        value_counts.schema,
    )
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            *[
                F.sum(when(cond, col("count")).otherwise(0)).alias(metric)
                for metric, cond in conditions.items()
            ],
            F.min(when(is_malformed, col("text"))).alias("first_bad"),
        )
    )


def find_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str] = COMPANY_MONTH_KEY
) -> DataFrame:
    """Return duplicate non-null keys with their total and distinct row counts.

    Keys are counted first, so full rows are compared only for duplicate keys. NaN is treated as null.
    """
    key_columns = list(key_columns)
    duplicates = (
        df.filter(all_present(key_columns))
        .groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .select(*key_columns)
    )
    return (
        Lookup.of(duplicates)
        .attach(replace_nan_with_null(df), key_columns, "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(F.sum("copies").alias("n_rows"), count("*").alias("n_versions"))
    )


def find_invalid_measures(
    registry: DataFrame, fields: Sequence[StructField] = MART_MEASURE_FIELDS
) -> DataFrame:
    """Return one row for each registry measure that is null or overflows its mart column type."""
    checks = [
        struct(
            lit(field.name).alias("column_name"),
            when(isnull(field.name), "missing")
            .when(is_out_of_range(field), "overflow")
            .alias("problem"),
            col(field.name).cast("long").alias("raw_value"),
        )
        for field in fields
    ]
    # Repeat the checks as a row filter so predicate pushdown can skip row groups with only valid values.
    any_invalid = lit(False)
    for field in fields:
        any_invalid |= isnull(field.name) | is_out_of_range(field)
    return (
        registry.filter(any_invalid)
        .select(*COMPANY_MONTH_KEY, inline(array(*checks)))
        .filter("problem IS NOT NULL")
    )
