"""Calendar and interval expressions over zone-less (``timestamp_ntz``) times.

Everything here is computed from the stored wall-clock value without any session
zone: truncation builds a new ``timestamp_ntz`` from the parts instead of going
through ``date_trunc``, which would return a zoned timestamp.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_start(ts: str | Column) -> Column:
    """Start of the half-open hour holding ``ts``."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def calendar_date(ts: str | Column) -> Column:
    """Calendar date of a zone-less time: 23:59:59.999999 and the next midnight differ."""
    return F.to_date(_c(ts))


def ntz(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no zone is applied."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def add_hours(ts: str | Column, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), _c(ts))


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end``, computed on microseconds."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def interval_labels(ts: str | Column) -> list[Column]:
    """``ds`` (yyyy-MM-dd), ``run_key`` (yyyyMMdd + unpadded hour) and a 14-digit stamp, as stored, in any session zone."""
    t = _c(ts)
    text = t.cast("string")
    ds, stamp = F.substring(text, 1, 10), F.translate(F.substring(text, 1, 19), "- :", "")
    return [
        ds.alias("ds"),
        F.concat(F.translate(ds, "-", ""), F.hour(t).cast("string")).alias("run_key"),
        stamp.alias("stamp"),
    ]


def calendar_columns(ts: str | Column) -> list[Column]:
    """Year, month, day, hour, the run date and the dates after and before it."""
    t = _c(ts)
    d = F.to_date(t)
    return [
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day_of_month"),
        F.hour(t).alias("hour"),
        d.alias("run_date"),
        F.date_add(d, 1).alias("next_date"),
        F.date_sub(d, 1).alias("prev_date"),
    ]


def interval_start(ts: str | Column, every: timedelta, offset: timedelta = timedelta(0)) -> Column:
    """Start of the half-open interval of length ``every`` (phase ``offset``) holding ``ts``.

    Uses a tumbling ``window``, which keeps ``timestamp_ntz`` and is zone-free.
    """
    seconds = int(every.total_seconds())
    start = int(offset.total_seconds()) % seconds
    return F.window(_c(ts), f"{seconds} seconds", startTime=f"{start} seconds").start


def day_bounds(days: list[date]) -> list[tuple[datetime, datetime]]:
    """Half-open [00:00, next 00:00) ranges covering ``days``, merged when adjacent."""
    out: list[tuple[datetime, datetime]] = []
    for d in sorted(set(days)):
        lo = datetime(d.year, d.month, d.day)
        hi = lo + timedelta(days=1)
        if out and out[-1][1] == lo:
            out[-1] = (out[-1][0], hi)
        else:
            out.append((lo, hi))
    return out


def on_days(ts: str | Column, days: list[date]) -> Column:
    """``ts`` falls on one of ``days``, as range predicates Parquet can skip row groups with."""
    t = _c(ts)
    cond = None
    for lo, hi in day_bounds(days):
        part = (t >= ntz(lo)) & (t < ntz(hi))
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def date_range(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]
