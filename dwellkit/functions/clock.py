"""Zone-less wall-clock column expressions.

Observation times are local wall-clock times with no zone.  Everything here
works on ``TimestampNTZType`` by field extraction and NTZ differences, so no
result depends on the session time zone (``date_trunc``, ``date_format`` and
``unix_timestamp`` are avoided on purpose).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted observation text once trimmed: yyyy-MM-dd HH:mm:ss, then an optional
# fraction of a second that is dropped.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
# White space trimmed from both ends of the text.
WHITE_SPACE = " \t\n\r\f\u000b"


def parse_wall_clock(text: Column) -> Column:
    """Parse observation text to ``timestamp_ntz``.

    Any text that does not have the accepted layout, or that names no real
    wall-clock time (2023-11-31, 25:61, month 00, ...), gives NULL instead of
    an error, also under ANSI mode.  One anchored pattern test checks the
    layout; ``try_cast`` of the first 19 characters checks the calendar.
    """
    trimmed = F.trim(text.cast("string"), F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(WALL_CLOCK_PATTERN),
                  F.substring(trimmed, 1, 19).try_cast("timestamp_ntz"))


def floor_to_slot(ts: Column, slot_minutes: int = 10) -> Column:
    """Start of the ``slot_minutes`` slot holding ``ts``: 08:19:59 -> 08:10:00."""
    minute = F.minute(ts)
    return F.make_timestamp_ntz(
        years=F.year(ts),
        months=F.month(ts),
        days=F.dayofmonth(ts),
        hours=F.hour(ts),
        mins=minute - minute % F.lit(slot_minutes),
        secs=F.lit(0),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` on the wall clock (NULL if either is)."""
    return F.timestamp_diff("SECOND", start, end)


def seconds_of_day(ts: Column) -> Column:
    """Seconds after midnight of the timestamp's own date."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long")


def hour_text(ts: Column) -> Column:
    """Two-character zero-padded hour, '00' to '23'."""
    return F.lpad(F.hour(ts).cast("string"), 2, "0")


def daytime_seconds(
    start: Column,
    duration: Column,
    day_start: int,
    day_end: int,
    windows: int,
) -> Column:
    """Seconds of an interval that fall in daytime.

    Daytime is ``[day_start, day_end)`` seconds after midnight on the start
    date and on the ``windows - 1`` dates after it; daytime on any later date
    is not counted.  ``start`` is a timestamp and ``duration`` seconds.
    """
    s = seconds_of_day(start)
    e = s + duration
    total = None
    for k in range(windows):
        lo = F.lit(day_start + 86400 * k)
        hi = F.lit(day_end + 86400 * k)
        part = F.greatest(F.lit(0).cast("long"), F.least(e, hi) - F.greatest(s, lo))
        total = part if total is None else total + part
    return total.cast("long")
