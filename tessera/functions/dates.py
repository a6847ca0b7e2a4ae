"""Date expressions for job parameters and feed fields.

Dates are ``YYYY-MM-DD`` text, trimmed before parsing; text that is not a real calendar date is
null rather than an error. "Today" is always passed in, so that a rerun of a job computes the
same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column) -> Column:
    """A trimmed ``YYYY-MM-DD`` text as a date; null when it is not a calendar date."""
    return F.try_to_date(F.trim(_col(c)), DAY_FORMAT)


def day_literal(text: str | None, today: dt.date | None = None) -> Column:
    """A parameter date: the given ``YYYY-MM-DD`` text, or ``today`` when the text is blank."""
    if text is None or not text.strip():
        if today is None:
            raise ValueError("a blank date needs the value of today")
        return F.lit(today.isoformat()).cast("date")
    return parse_day(F.lit(text))


def shift_days(c: str | Column, days: int) -> Column:
    """The date ``days`` whole days later (earlier when negative)."""
    return F.date_add(_col(c), days)


def days_after(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (timestamps are taken at their date)."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))
