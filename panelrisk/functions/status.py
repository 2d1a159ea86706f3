"""Parsing and recoding of status codes, which record a company's outcome some months later."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, raise_error, when

from panelrisk.functions.sqltext import quoted

# Benign codes are notices after which a company keeps trading; the untraced code means it could not be located.
BENIGN_STATUS_CODES = (7, 8)
UNTRACED_CODE = 9

# Anchor with \z because $ would also accept a trailing newline.
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _is_number_sql(col_name: str) -> str:
    # Fast path: about 90% of statuses are exactly '0' and can skip the regex.
    return f"({quoted(col_name)} = '0' OR trim({quoted(col_name)}) RLIKE r'{_NUMBER_PATTERN}')"


def is_missing_text(col_name: str) -> Column:
    """Return true if the string is null, empty or contains only ASCII spaces."""
    return expr(f"coalesce(trim({quoted(col_name)}), '') = ''")


def is_malformed_number(col_name: str) -> Column:
    """Return true if the string is neither missing nor a plain decimal number. Never returns null."""
    return expr(
        f"coalesce(trim({quoted(col_name)}) != '' AND NOT {_is_number_sql(col_name)}, false)"
    )


def parse_number_or_null(col_name: str) -> Column:
    """Parse a status string as a double, returning null if it is missing or malformed."""
    return expr(
        f"if({_is_number_sql(col_name)}, try_cast({quoted(col_name)} AS double), NULL)"
    )


def parse_number_or_raise(col_name: str) -> Column:
    """Parse a status string as a double, returning null if it is missing. Malformed values fail the job."""
    error_message = concat(
        lit(f"status column {col_name} holds text that is not a number: "), col_name
    )
    return when(is_malformed_number(col_name), raise_error(error_message)).otherwise(
        parse_number_or_null(col_name)
    )


def recode_status(
    col_name: str, benign_codes: Iterable[int] = BENIGN_STATUS_CODES
) -> Column:
    """Map benign codes in a numeric status column to 0, preserving nulls."""
    codes_sql = ", ".join(f"{code:d}" for code in benign_codes) or "NULL"
    return expr(f"if({quoted(col_name)} IN ({codes_sql}), 0, {quoted(col_name)})")


def closure_flag(col_names: Iterable[str]) -> Column:
    """Return 1 if the sum of the recoded statuses is positive, ignoring nulls; otherwise 0."""
    sum_sql = " + ".join(
        f"coalesce(double({quoted(col_name)}), 0)" for col_name in col_names
    )
    return expr(f"int({sum_sql} > 0)")
