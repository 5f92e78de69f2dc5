"""Clock and calendar parts of wall-clock timestamps.

Inputs are ``timestamp_ntz``: the functions below never convert time zones, so
the session time zone of the reader cannot change an hour or a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def minute_of_hour(ts: str | Column) -> Column:
    return F.minute(_col(ts))


def calendar_day(ts: str | Column) -> Column:
    """The calendar date of a timestamp; the key for counting active days."""
    return F.to_date(_col(ts))


def month_day_label(ts: str | Column) -> Column:
    """The date as ``MM-dd`` text, a label only (it carries no year)."""
    return F.date_format(_col(ts), "MM-dd")


def day_of_month(ts: str | Column) -> Column:
    return F.dayofmonth(_col(ts))


def recency_days(ts: str | Column, last_seen: str | Column) -> Column:
    """Whole calendar days from ``last_seen`` to ``ts``; negative when later."""
    return F.datediff(F.to_date(_col(ts)), F.to_date(_col(last_seen)))
