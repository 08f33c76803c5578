"""Zoneless time arithmetic and the dose-time reader.

All event times are local clock times stored as ``timestamp_ntz``.  Nothing
here depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosewatch.functions.text import col
from dosewatch.rules import MONTH_ABBREVIATIONS

TimeLike = str | _dt.datetime | _dt.date | None


def time_text(value: TimeLike) -> str | None:
    """Normalise a period bound to ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text.

    A bare date means midnight at its start, so an end given as a date
    excludes the rest of that day.
    """
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, _dt.date):
        return value.isoformat() + " 00:00:00"
    text = str(value).strip()
    return _dt.datetime.fromisoformat(text).isoformat(sep=" ")


def ntz_literal(value: TimeLike) -> Column:
    """A zoneless timestamp literal."""
    return F.lit(time_text(value)).cast("timestamp_ntz")


def within(c: str | Column, start: TimeLike, end: TimeLike) -> Column:
    """``start <= c <= end``; a missing bound is open.  NULL never qualifies."""
    c = col(c)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= ntz_literal(start))
    if end is not None:
        cond = cond & (c <= ntz_literal(end))
    return cond


def clock_hours(start: str | Column, end: str | Column) -> Column:
    """Clock-hour boundaries crossed from ``start`` to ``end``, negative backwards.

    08:59 to 23:00 crosses 15 boundaries although under 15 hours elapse.
    Built from the calendar date and the hour of day, so it is exact for
    zoneless times.
    """
    start, end = col(start), col(end)
    return (F.datediff(end, start) * 24 + F.hour(end) - F.hour(start)).cast("int")


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Hours that pass from ``start`` to ``end``, with fractions."""

    def seconds(c: str | Column) -> Column:
        c = col(c)
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c).cast("double")

    return F.datediff(col(end), col(start)) * 24 + (seconds(end) - seconds(start)) / 3600


def month_start(c: str | Column) -> Column:
    """Midnight on the first day of the month of ``c``, as ``timestamp_ntz``."""
    return F.trunc(col(c), "month").cast("timestamp_ntz")


def month_end(month: str | Column) -> Column:
    """The last second of the month starting at ``month``."""
    return F.add_months(col(month), 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")


def hour_start(c: str | Column) -> Column:
    """The start of the clock hour of ``c``."""
    c = col(c)
    return F.to_date(c).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(c))


def month_bounds(month: TimeLike) -> tuple[str, str]:
    """First instant and last second of the calendar month holding ``month``."""
    start = _dt.datetime.fromisoformat(time_text(month)).replace(
        day=1, hour=0, minute=0, second=0, microsecond=0
    )
    nxt = start.replace(year=start.year + 1, month=1) if start.month == 12 else start.replace(month=start.month + 1)
    return time_text(start), time_text(nxt - _dt.timedelta(seconds=1))


def previous_month_bounds(as_of: TimeLike) -> tuple[str, str]:
    """The calendar month before ``as_of``'s month: first instant to last second."""
    this_month = _dt.datetime.fromisoformat(time_text(as_of)).replace(
        day=1, hour=0, minute=0, second=0, microsecond=0
    )
    return month_bounds(this_month - _dt.timedelta(days=1))


# A dose time as order display lines embed it, followed by up to two
# characters of whatever comes next; the first match in a line is the only
# one tried.
DOSE_TIME_PATTERN = r"(?s)\d\d/[A-Za-z]{3}/\d\d \d\d:\d\d:\d\d.{0,2}"


def dose_time(line: str | Column, strict_tail: bool = True) -> Column:
    """Read the first ``dd/Mon/yy HH:mm:ss`` time out of a display line.

    Months are English abbreviations in any case; years 00-49 are 20yy and
    50-99 are 19yy.  The result is NULL when there is no match, when the first
    match is not a real time (unknown month, 31 February, hour 24, minute or
    second 60), or, with ``strict_tail``, when either of the two characters
    after it is present and not a space.  A later time in the same line never
    replaces an unreadable first one, and a trailing zone word is not applied.
    """
    found = F.regexp_extract(col(line), DOSE_TIME_PATTERN, 0)

    def part(pos: int, length: int) -> Column:
        return F.substring(found, pos, length)

    day = part(1, 2).cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(part(4, 3))).cast("int")
    yy = part(8, 2).cast("int")
    year = F.when(yy < 50, yy + 2000).otherwise(yy + 1900)
    hour = part(11, 2).cast("int")
    minute = part(14, 2).cast("int")
    second = part(17, 2).cast("int")
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    ok = (F.length(found) >= 18) & (month > 0) & (hour < 24) & (minute < 60) & (second < 60)
    if strict_tail:
        ok = ok & (F.trim(part(19, 2)) == "")
    return F.when(ok, stamp)
