"""Helpers for calendar month labels, month indices and month-end dates."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, trunc


def month_label(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(trunc(day, "month").cast("string"), "-", 2)


def month_index(day: Column | str) -> Column:
    """Return a sequential month index. Subtracting two indices gives the number of calendar months between them."""
    return F.year(day) * 12 + F.month(day)


def month_ends(start: date, end: date) -> list[date]:
    """Return the month-end dates from the month of ``start`` to the month of ``end``, inclusive."""
    months = (
        divmod(n, 12)
        for n in range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    )
    return [
        date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in months
    ]
