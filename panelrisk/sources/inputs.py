"""Read the panel, registry and workplace master, conformed to their declared schemas."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from panelrisk.errors import MissingInputError
from panelrisk.functions.months import Months, month_of, year_of
from panelrisk.operators.datasets import filter_years
from panelrisk.operators.labels import get_status_columns
from panelrisk.schema import (
    MASTER_SCHEMA,
    MODEL_FEATURES,
    REGISTRY_SCHEMA,
    STATUS_COLUMNS,
    conform_to_schema,
    panel_schema,
    require_columns,
)
from panelrisk.sources.table import Table


def conform_panel(
    df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    extra_columns: Sequence[str] = (),
    source: str = "the panel",
) -> DataFrame:
    """Conform panel rows to the declared schema, with the year ``yr`` as the first column.

    Months may be numbers, strings or dates. Status columns keep their source type, numeric or string.
    ``extra_columns`` lists additional columns to keep.
    """
    require_columns(
        df,
        [*panel_schema(features, []).names, STATUS_COLUMNS[0], *extra_columns],
        source,
    )
    schema = panel_schema(
        features, [df.schema[name] for name in get_status_columns(df.columns)]
    )
    extra_fields = [
        df.schema[name] for name in extra_columns if name not in schema.names
    ]
    if isinstance(
        df.schema["ym"].dataType, DateType | TimestampType | TimestampNTZType
    ):
        df = df.withColumn("ym", month_of(df["ym"]))
    if "yr" in df.columns:
        return conform_to_schema(
            df,
            StructType([StructField("yr", IntegerType()), *schema, *extra_fields]),
            source,
        )
    return conform_to_schema(df, StructType([*schema, *extra_fields]), source).select(
        year_of().alias("yr"), "*"
    )


def get_distinct_years(panel: DataFrame) -> set[int]:
    """Return the years that have at least one row."""
    return {year for (year,) in panel.select("yr").distinct().collect()}


def require_years(panel: DataFrame, years: Iterable[int], source: str) -> None:
    """Raise if any of the years has no rows. Each check short-circuits on the first matching row."""
    if missing := [
        year for year in sorted(set(years)) if filter_years(panel, [year]).isEmpty()
    ]:
        raise MissingInputError(
            f"{source} has no rows for {', '.join(map(str, missing))}"
        )


def read_panel(
    table: Table,
    years: Iterable[int] | None = None,
    features: Sequence[str] = MODEL_FEATURES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the panel, optionally filtered to ``years``. Raise if a year or a required column is missing."""
    panel = conform_panel(table.read(), features, extra_columns, str(table))
    if years is None:
        return panel
    years = set(years)
    require_years(panel, years, str(table))
    return filter_years(panel, years)


def read_registry(table: Table, months: Months | None = None) -> DataFrame:
    """Read the company registry, optionally filtered to ``months``."""
    return conform_to_schema(
        table.read_months(months) if months else table.read(),
        REGISTRY_SCHEMA,
        str(table),
    )


def read_master(table: Table, months: Months | None = None) -> DataFrame:
    """Read the workplace master, optionally filtered to ``months``."""
    return conform_to_schema(
        table.read_months(months) if months else table.read(), MASTER_SCHEMA, str(table)
    )
