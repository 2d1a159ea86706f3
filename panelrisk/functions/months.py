"""Helpers for months encoded as ``YYYYMM`` integers.

Filters are simple range predicates on the column, so they can be pushed down to Parquet and databases.
"""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from panelrisk.errors import ConfigurationError
from panelrisk.functions.sqltext import quoted


class Months(NamedTuple):
    """An inclusive range of months."""

    first: int
    last: int

    @classmethod
    def single(cls, month: int) -> "Months":
        """Validate ``month`` and return a range containing only that month."""
        if not 1 <= month % 100 <= 12 or not 100_000 <= month <= 999_999:
            raise ConfigurationError(f"{month} is not a month written as YYYYMM")
        return cls(month, month)

    @classmethod
    def of_year(cls, year: int) -> "Months":
        """Return the range from January through December of ``year``."""
        return cls(year * 100 + 1, year * 100 + 12)

    @classmethod
    def with_history(cls, year: int) -> "Months":
        """Return the range covering ``year`` and the previous year, which is the lookback period for trends."""
        return cls((year - 1) * 100 + 1, year * 100 + 12)

    def each(self) -> list[int]:
        """List every calendar month in the range."""
        return [ym for ym in range(self.first, self.last + 1) if 1 <= ym % 100 <= 12]

    def holds(self, col_name: str = "ym") -> Column:
        """Return true for rows whose month is within the range."""
        return expr(
            f"{quoted(col_name)} >= {self.first:d} AND {quoted(col_name)} <= {self.last:d}"
        )


def in_years(years: Iterable[int], last_month: int = 12) -> Column:
    """Return true for January through ``last_month`` of any of the given years."""
    predicates = [
        f"(ym >= {year * 100 + 1:d} AND ym <= {year * 100 + last_month:d})"
        for year in years
    ]
    return expr(" OR ".join(predicates) or "false")


def year_of(col_name: str = "ym") -> Column:
    """Extract the calendar year from a ``YYYYMM`` column."""
    return expr(f"int({quoted(col_name)} div 100)")


def month_start(col_name: str = "ym") -> Column:
    """Return the first day of the month as a date."""
    return expr(f"make_date({quoted(col_name)} div 100, {quoted(col_name)} % 100, 1)")


def month_of(date_col: Column) -> Column:
    """Convert a date column to a ``YYYYMM`` integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def first_month_on_or_after(day: date) -> int:
    """Return the first month that starts on or after ``day``."""
    year, month = divmod(day.year * 12 + day.month - (day.day == 1), 12)
    return year * 100 + month + 1


def month_index(col_name: str = "ym") -> Column:
    """Return a sequential index in which consecutive calendar months differ by one."""
    return expr(f"int({quoted(col_name)} div 100) * 12 + {quoted(col_name)} % 100")
