"""Date expressions.

Dates arrive as text, padded or not. Null and the empty string are missing,
and text that is not a valid date is missing as well (``try_to_date``), so a
stray value never aborts a monthly job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stand-in end date for an open-ended membership.
OPEN_END = dt.date(2099, 1, 1)


def _parse(c: Column, pattern: str, shape: str) -> Column:
    text = F.nullif(c, F.lit(""))
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def parse_iso_date(c: Column) -> Column:
    """Parse ``yyyy-M-d`` text (one or two digit month and day)."""
    return _parse(c, "yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$")


def parse_dotted_date(c: Column) -> Column:
    """Parse ``d.M.yyyy`` text (one or two digit day and month)."""
    return _parse(c, "d.M.yyyy", r"^\d{1,2}\.\d{1,2}\.\d{4}$")


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date or timestamp (session time zone)."""
    return F.trunc(F.to_date(c), "month")


def year_of(c: Column) -> Column:
    """Calendar year of a date."""
    return F.year(c)


def quarter_year(quarter: Column) -> Column:
    """Year of a quarter code such as ``2024K1`` (its first four characters), as a long."""
    return F.substring(quarter, 1, 4).cast("long")
