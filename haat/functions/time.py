"""Date and time expressions.  All days are UTC calendar days.

Range filters compare the stored timestamp with literal bounds (``ts >= day_start`` and
``ts < next_day_start``) instead of wrapping the column in ``to_date``; the bounds form is
what the Parquet reader can push down as row-group statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_instant(value) -> dt.datetime:
    """A naive UTC datetime from a string, date or datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).replace("Z", "").replace("T", " "))


def ts_literal(value) -> Column:
    return F.lit(to_instant(value).isoformat(sep=" ")).cast("timestamp")


def day_literal(value) -> Column:
    return F.lit(to_day(value).isoformat()).cast("date")


def on_days(col: str | Column, start, end) -> Column:
    """``col`` (a timestamp) falls on a UTC day from ``start`` to ``end``, both inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    lo = ts_literal(to_day(start))
    hi = ts_literal(to_day(end) + dt.timedelta(days=1))
    return (c >= lo) & (c < hi)


def on_day(col: str | Column, day) -> Column:
    return on_days(col, day, day)


def dates_between(col: str | Column, start, end) -> Column:
    """A date column between two days, both inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(day_literal(start), day_literal(end))


def since(col: str | Column, as_of, days: float = 0, hours: float = 0) -> Column:
    """``col >= as_of - interval``: rolling windows with no upper bound."""
    c = F.col(col) if isinstance(col, str) else col
    return c >= ts_literal(to_instant(as_of) - dt.timedelta(days=days, hours=hours))


def period_filter(col: str, period: str | None, as_of) -> Column:
    """A named reporting period ending now: ``today`` is the UTC date of ``as_of``;
    ``week`` and ``month`` are rolling 7 and 30 days back from ``as_of`` with no upper
    bound; any other name keeps every row."""
    if period == "today":
        return on_day(col, to_instant(as_of))
    if period == "week":
        return since(col, as_of, days=7)
    if period == "month":
        return since(col, as_of, days=30)
    return F.lit(True)


def utc_day(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def day_key(col: str | Column) -> Column:
    """``YYYYMMDD`` of the UTC day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyyMMdd")
