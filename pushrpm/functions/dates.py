"""Date windows relative to the report day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(as_of) -> _dt.date:
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def days_before(as_of, n: int) -> _dt.date:
    """The day ``n`` days before ``as_of``."""
    return _as_date(as_of) - _dt.timedelta(days=n)


def window_bounds(as_of, days: int) -> tuple[_dt.date, _dt.date]:
    """First and last day of the ``days`` days before ``as_of`` (as_of excluded)."""
    return days_before(as_of, days), days_before(as_of, 1)


def in_window(c, lo, hi) -> Column:
    """``lo <= c <= hi`` on a date column; literal bounds reach the Parquet scan."""
    col = F.col(c) if isinstance(c, str) else c
    return col.between(F.lit(_as_date(lo)), F.lit(_as_date(hi)))


def trailing_days(c, as_of, days: int) -> Column:
    """Predicate for the ``days`` days before ``as_of``."""
    lo, hi = window_bounds(as_of, days)
    return in_window(c, lo, hi)


as_date = _as_date
