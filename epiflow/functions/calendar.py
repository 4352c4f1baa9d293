"""Calendar helpers for day-grain reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(d: dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def week_start(c: Column | str) -> Column:
    """Monday of the date's ISO week."""
    return F.trunc(_col(c), "week")


def weeks_back(c: Column | str, as_of: dt.date | str | Column) -> Column:
    """Whole weeks before ``as_of``: the day before is 0, eight days before is 1, ``as_of`` itself -1."""
    days = F.datediff(_date_lit(as_of), _col(c))
    return F.floor((days - 1) / 7).cast("int")


def day_timestamp(c: Column | str) -> Column:
    """A DATE as the TIMESTAMP of its midnight, for event-time windows and watermarks."""
    return F.to_timestamp(_col(c))


def days_between(start: dt.date | str, end: dt.date | str) -> Column:
    """Array of every day from ``start`` to ``end`` inclusive."""
    return F.sequence(_date_lit(start), _date_lit(end), F.expr("interval 1 day"))
