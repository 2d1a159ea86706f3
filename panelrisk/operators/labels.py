"""The closure label, derived from a panel's status columns."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit

from panelrisk.errors import MissingInputError
from panelrisk.functions import status
from panelrisk.functions.missing import nan_to_null
from panelrisk.schema import LABEL, STATUS_PREFIX


def get_status_columns(
    columns: Iterable[str], prefix: str = STATUS_PREFIX
) -> list[str]:
    """Return all status columns, including non-monthly flags."""
    return [name for name in columns if name.startswith(prefix)]


def get_monthly_status_columns(
    columns: Iterable[str], prefix: str = STATUS_PREFIX
) -> list[str]:
    """Return the status columns named with the prefix followed by a month offset."""
    return [
        name for name in columns if re.fullmatch(f"{re.escape(prefix)}[0-9]+", name)
    ]


def _get_status_columns_by_type(
    panel: DataFrame, prefix: str, *dtypes: str
) -> list[str]:
    return get_status_columns(
        (name for name, dtype in panel.dtypes if dtype in dtypes), prefix
    )


def has_invalid_status(panel: DataFrame, prefix: str = STATUS_PREFIX) -> Column:
    """True for rows of ``panel`` in which any status string is a malformed number."""
    flags = [
        status.is_malformed_number(name)
        for name in _get_status_columns_by_type(panel, prefix, "string")
    ]
    return greatest(lit(False), *flags) if flags else lit(False)


def coerce_statuses(panel: DataFrame, prefix: str = STATUS_PREFIX) -> DataFrame:
    """Convert every status column to numeric, with null for missing values. Malformed strings fail the job."""
    parsed = {
        name: status.parse_number_or_raise(name)
        for name in _get_status_columns_by_type(panel, prefix, "string")
    }
    floats = {
        name: nan_to_null(name)
        for name in _get_status_columns_by_type(panel, prefix, "float", "double")
    }
    return panel.withColumns(parsed | floats)


def label_closures(
    panel: DataFrame,
    prefix: str = STATUS_PREFIX,
    benign_codes: Sequence[int] = status.BENIGN_STATUS_CODES,
) -> DataFrame:
    """Recode benign statuses to 0 and add ``is_closed``, which flags a closure in any later month."""
    monthly_columns = get_monthly_status_columns(panel.columns, prefix)
    if not monthly_columns:
        raise MissingInputError(
            f"the panel has no status columns {prefix}1, {prefix}2, ..."
        )
    recoded = {
        name: status.recode_status(name, benign_codes)
        for name in get_status_columns(panel.columns, prefix)
    }
    return (
        coerce_statuses(panel, prefix)
        .withColumns(recoded)
        .withColumn(LABEL, status.closure_flag(monthly_columns))
    )
