"""Column names and types of the tables that the jobs read and publish."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from panelrisk.errors import MissingInputError
from panelrisk.functions.sqltext import quoted

COMPANY_MONTH_KEY = ("company_id", "ym")
REGISTRY_JOIN_KEY = ("company_id", "ym", "industry")
LABEL = "is_closed"
STATUS_PREFIX = "y_"
STATUS_COLUMNS = tuple(
    f"{STATUS_PREFIX}{months_ahead}" for months_ahead in range(1, 13)
)

MODEL_FEATURES = (
    "exits_yoy",
    "site_count",
    "site_count_yoy",
    "hires_yoy",
    "flux_net",
    "flux_vol",
    "headcount_mom",
    "amt_rate",
    "rel_size",
    "amt_mom",
    "flux_net_mom",
)
SCORING_FEATURES = tuple(name for name in MODEL_FEATURES if name != "amt_mom")

AREA_COLUMNS = (
    "province_code",
    "district_code",
    "town_code",
    "legal_area_code",
    "admin_area_code",
    "postal_code",
    "lot_address",
    "road_address",
)
INDUSTRY_LEVEL_COLUMNS = tuple(
    f"{level}_{suffix}"
    for level in ("section", "division", "group", "class", "subclass")
    for suffix in ("code", "name")
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def grade_column(feature: str) -> str:
    """Return the name of a feature's grade column."""
    return f"{feature}_grade"


def points_column(feature: str) -> str:
    """Return the name of the column holding the points a feature contributes to the score."""
    return f"{feature}_points"


def panel_schema(
    features: Sequence[str] = MODEL_FEATURES,
    status_fields: Sequence[StructField] | None = None,
) -> StructType:
    """Return the feature panel schema. ``status_fields`` defaults to twelve integer columns."""
    return StructType(
        [
            *_fields(StringType(), "company_id"),
            *_fields(IntegerType(), "ym"),
            *_fields(StringType(), "industry", "credit_grade", "credit_class"),
            *(
                _fields(IntegerType(), *STATUS_COLUMNS)
                if status_fields is None
                else status_fields
            ),
            *_fields(DoubleType(), *features),
        ]
    )


REGISTRY_SCHEMA = StructType(
    [
        *_fields(StringType(), "company_id"),
        *_fields(IntegerType(), "ym"),
        *_fields(StringType(), "industry", "company_name", "status_code"),
        *_fields(DateType(), "enrolled_on", "reenrolled_on", "withdrawn_on"),
        *_fields(LongType(), "headcount", "hires", "exits", "amount"),
        *_fields(DoubleType(), "staff_flux_vol", "staff_flux_net", "amount_per_head"),
        *_fields(
            StringType(), *AREA_COLUMNS, "industry_edition", *INDUSTRY_LEVEL_COLUMNS
        ),
    ]
)

MASTER_SCHEMA = StructType(
    [
        *_fields(StringType(), "company_id"),
        *_fields(IntegerType(), "ym"),
        *_fields(LongType(), "workplace_idx"),
    ]
)

# The registry's 64-bit measures, with the integer types used in the mart.
MART_MEASURE_FIELDS = (
    *_fields(IntegerType(), "headcount"),
    *_fields(ShortType(), "hires", "exits"),
    *_fields(LongType(), "amount"),
)


def mart_schema(features: Sequence[str] = SCORING_FEATURES) -> StructType:
    """Return the score mart schema, which has 46 columns with the standard ten features."""
    return StructType(
        [
            *_fields(LongType(), "company_idx"),
            *_fields(IntegerType(), "ym"),
            *_fields(StringType(), "company_id", "company_name"),
            *_fields(DateType(), "enrolled_on"),
            *MART_MEASURE_FIELDS,
            *_fields(IntegerType(), *map(grade_column, features)),
            *_fields(IntegerType(), "final_score", "peer_percentile", "peer_rank"),
            *_fields(StringType(), *AREA_COLUMNS, "industry_edition", "industry"),
            *_fields(StringType(), *INDUSTRY_LEVEL_COLUMNS, "status_code"),
            *_fields(DateType(), "reenrolled_on", "withdrawn_on"),
            *_fields(StringType(), "descriptor"),
        ]
    )


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise :class:`MissingInputError` listing any required columns that are missing from ``df``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingInputError(f"{source} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema``, resolving columns by name."""
    require_columns(df, schema.names, source)
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field in schema
        if actual_types.get(field.name) != field.dataType
    }
    return df.withColumns(casts).selectExpr(*map(quoted, schema.names))
