"""Column expressions for handling missing values: null, NaN, infinities and blank categories."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nullif

from panelrisk.functions.sqltext import quoted

UNKNOWN_CATEGORY = "-"


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"abs({quoted(name)}) < double('inf')"


def all_finite(col_names: Iterable[str]) -> Column:
    """Return true if none of the columns is null, NaN or infinite; otherwise false or null."""
    return expr(" AND ".join(map(_is_finite_sql, col_names)) or "true")


def all_present(col_names: Iterable[str]) -> Column:
    """Return true if all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in col_names) or "true"
    )


def count_not_finite(col_names: Iterable[str]) -> Column:
    """Count the columns that are null, NaN or infinite in each row."""
    return expr(
        " + ".join(f"if({_is_finite_sql(name)}, 0, 1)" for name in col_names) or "0"
    )


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if({_is_finite_sql(name)}, {quoted(name)}, NULL)")


def nan_to_null(name: str) -> Column:
    """Replace NaN with null."""
    return expr(f"nanvl({quoted(name)}, NULL)")


def fill_missing_category(name: str, *, also_empty: bool = False) -> Column:
    """Replace null categories with ``-``. If ``also_empty`` is set, replace empty strings too."""
    value = nullif(name, lit("")) if also_empty else name
    return coalesce(value, lit(UNKNOWN_CATEGORY))
