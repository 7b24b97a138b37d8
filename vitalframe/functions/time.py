"""Times are Unix milliseconds stored as longs; days are UTC calendar days.

Day arithmetic is done on the millisecond value itself, so results never
depend on ``spark.sql.session.timeZone`` and filters on the raw column stay
pushable to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_timestamp(ms) -> Column:
    """Unix milliseconds to a timestamp."""
    return F.timestamp_millis(_col(ms))


def event_day(ms) -> Column:
    """UTC calendar day of a millisecond time; NULL stays NULL.

    A record belongs wholly to the day it starts, even when it spans midnight.
    """
    days = F.floor(_col(ms) / F.lit(MS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def duration_hours(start, end) -> Column:
    """``(end - start) / 3,600,000`` as a double; negative values pass through."""
    return (_col(end) - _col(start)).cast("double") / F.lit(float(MS_PER_HOUR))


def day_start_ms(day: str | _dt.date) -> int:
    """Millisecond time of 00:00 UTC on ``day`` (``YYYY-MM-DD`` or a date)."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return (day - _dt.date(1970, 1, 1)).days * MS_PER_DAY


def unix_ms(ts) -> Column:
    """Timestamp to Unix milliseconds (truncating microseconds)."""
    return F.unix_millis(_col(ts).cast("timestamp"))


def record_age_hours(age_ms) -> Column:
    """Age in hours rounded to one decimal, halves rounded up."""
    return F.floor((_col(age_ms) + F.lit(180_000)) / F.lit(360_000)).cast("double") / F.lit(10.0)


def iso_time(ms) -> Column:
    """Unix milliseconds as an ISO-8601 UTC string, e.g. ``2026-03-31T23:00:00.000Z``."""
    days = F.floor(_col(ms) / F.lit(MS_PER_DAY))
    millis_of_day = _col(ms) - days * F.lit(MS_PER_DAY)
    clock = F.format_string("%02d:%02d:%02d.%03d",
                            F.floor(millis_of_day / 3_600_000), F.floor(millis_of_day / 60_000) % 60,
                            F.floor(millis_of_day / 1000) % 60, millis_of_day % 1000)
    return F.concat(F.date_format(F.date_from_unix_date(days.try_cast("int")), "yyyy-MM-dd"),
                    F.lit("T"), clock, F.lit("Z"))
