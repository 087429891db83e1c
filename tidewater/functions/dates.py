"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(date: str | Column) -> Column:
    """The Monday on or before ``date``."""
    return F.date_trunc("week", _col(date)).cast("date")


def utc_hour(ts: str | Column) -> Column:
    """An instant truncated to its UTC hour, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def weekday_sunday_first(ts: str | Column) -> Column:
    """Day of the week, Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(ts))


def yyyymm(date_text: str | Column) -> Column:
    """The month part of a ``yyyyMMdd`` text date."""
    return F.substring(_col(date_text), 1, 6)
