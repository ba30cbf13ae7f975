"""Calendar arithmetic on date columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(d: dt.date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d)


def age_days(as_of: dt.date | Column, date_col: str | Column = "txn_date") -> Column:
    """Days from ``date_col`` to ``as_of``; negative for later dates."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.datediff(_as_col(as_of), c)


def month_diff(start: str | Column, end: dt.date | Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``, ignoring the
    day of month: 2026-03-31 to 2026-09-30 is 6, 2026-04-01 to 2026-09-30 is 5."""
    s = F.col(start) if isinstance(start, str) else start
    e = _as_col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight_micros(day: dt.date) -> int:
    """Microseconds since the epoch of 00:00 UTC on ``day``."""
    return (day - dt.date(1970, 1, 1)).days * 86_400_000_000
