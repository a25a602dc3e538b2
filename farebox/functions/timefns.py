"""Time predicates, buckets and durations."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_literal(value) -> Column:
    """A timestamp literal from text, a date or a datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp")


def in_window(col: Column | str, start, end=None) -> Column:
    """Half-open range ``start <= col < end``; ``end=None`` keeps only the lower bound.

    Comparing the stored column with literals keeps the predicate pushable to
    the Parquet scan.
    """
    c = _c(col).cast("timestamp")
    pred = c >= ts_literal(start)
    if end is not None:
        pred = pred & (c < ts_literal(end))
    return pred


def between_closed(col: Column | str, lo, hi) -> Column:
    """Closed range; date literals mean midnight starting that day."""
    c = _c(col).cast("timestamp")
    return (c >= ts_literal(lo)) & (c <= ts_literal(hi))


def epoch_seconds(col: Column | str) -> Column:
    """Whole epoch seconds of a timestamp (fractions dropped)."""
    return F.unix_timestamp(_c(col).cast("timestamp"))


def duration(start: Column | str, end: Column | str, unit: str = "seconds") -> Column:
    """Difference of whole epoch seconds, in seconds, minutes or hours (double)."""
    secs = (epoch_seconds(end) - epoch_seconds(start)).cast("double")
    divisor = {"seconds": 1.0, "minutes": 60.0, "hours": 3600.0}[unit]
    return secs / F.lit(divisor)


def month_start_date(col: Column | str) -> Column:
    """First day of the month as a DATE."""
    return F.trunc(_c(col).cast("timestamp"), "month")


def month_start_ts(col: Column | str) -> Column:
    """First instant of the month as a TIMESTAMP."""
    return F.date_trunc("month", _c(col).cast("timestamp"))


def hour_bucket(col: Column | str) -> Column:
    return F.date_trunc("hour", _c(col).cast("timestamp"))


def month_starts(start, end) -> list[_dt.date]:
    """First days of every month overlapping ``[start, end)``; empty when end <= start."""
    s = _as_datetime(start)
    e = _as_datetime(end)
    if e <= s:
        return []
    out = []
    cur = _dt.date(s.year, s.month, 1)
    while _dt.datetime(cur.year, cur.month, 1) < e:
        out.append(cur)
        cur = _dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def _as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value)
    if len(text) == 7:
        text += "-01"
    return _dt.datetime.fromisoformat(text)


def next_month(d: _dt.date) -> _dt.date:
    return _dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def as_datetime(value) -> _dt.datetime:
    return _as_datetime(value)


def valid_trip(pickup: Column | str, dropoff: Column | str) -> Column:
    """Both times present and drop-off strictly after pickup."""
    p, d = _c(pickup), _c(dropoff)
    return p.isNotNull() & d.isNotNull() & (d > p)


def in_period(col: Column | str, year: int, month: int | None = None) -> Column:
    """Pickup in a calendar year or month, as a half-open range (pushable to the scan)."""
    if month is None:
        return in_window(col, f"{year}-01-01", f"{year + 1}-01-01")
    nm = next_month(_dt.date(year, month, 1))
    return in_window(col, f"{year}-{month:02d}-01", nm.isoformat())


def on_day(col: Column | str, day) -> Column:
    """Pickup on one calendar day, as a half-open range."""
    d = as_datetime(day)
    return in_window(col, d, d + _dt.timedelta(days=1))


def not_in(col: Column | str, values: list) -> Column:
    """Outside a literal set; a NULL value does not match (SQL three-valued logic)."""
    return ~_c(col).isin(*values)
