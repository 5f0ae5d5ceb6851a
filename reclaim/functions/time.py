"""Instants and effective-date predicates.

Three interval conventions are used by the review jobs and kept apart here:
``active_at`` is half-open (begin <= t < end), ``covers`` is closed at both ends,
and status tests look at the end only.  A null bound makes every predicate null,
so a filter drops the row and an anti-join keeps it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of an open effective-dated row.
OPEN_END = _dt.datetime(9999, 12, 31, tzinfo=_dt.timezone.utc)

_SECONDS_PER_DAY = 86400


def _to_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc)
    text = str(value).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return _dt.datetime.strptime(text, fmt).replace(tzinfo=_dt.timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"not an instant: {value!r}")


def to_utc_datetime(value) -> _dt.datetime:
    """An aware UTC datetime from a string, date or datetime (naive means UTC)."""
    return _to_datetime(value).astimezone(_dt.timezone.utc)


def instant(value) -> Column:
    """A timestamp literal for an instant given as text, date or datetime; naive means UTC."""
    return F.lit(to_utc_datetime(value))


def active_at(begin: Column, end: Column, at: Column) -> Column:
    """Half-open activity: begin <= at < end."""
    return (begin <= at) & (at < end)


def covers(begin: Column, end: Column, point: Column) -> Column:
    """Closed interval: begin <= point <= end."""
    return (begin <= point) & (point <= end)


def day_start_minus(ts: Column, days: int) -> Column:
    """Midnight UTC of (the UTC date of ``ts`` minus ``days``), independent of the session zone."""
    seconds = F.unix_seconds(ts)
    day = F.floor(seconds / F.lit(_SECONDS_PER_DAY))
    return F.timestamp_seconds((day - F.lit(days)) * F.lit(_SECONDS_PER_DAY))
