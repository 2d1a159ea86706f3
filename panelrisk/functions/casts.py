"""Casts to the mart's integer types."""

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType, ShortType, StructField

_BIT_WIDTHS = {ShortType(): 16, IntegerType(): 32, LongType(): 64}


def safe_downcast(field: StructField) -> Column:
    """Cast the column to the field's type, returning null on overflow instead of wrapping around."""
    return col(field.name).try_cast(field.dataType)


def is_out_of_range(field: StructField) -> Column:
    """Return true for values outside the range of the field's type. Supports predicate pushdown."""
    limit = 2 ** (_BIT_WIDTHS[field.dataType] - 1)
    return ~col(field.name).between(-limit, limit - 1)


def to_truncated_percent(fraction: Column) -> Column:
    """Multiply a fraction by 100 and truncate to an integer. Uses double arithmetic, so 29/100 gives 28."""
    return (fraction * 100).cast("int")
