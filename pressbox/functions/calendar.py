"""Calendar fields of epoch-second instants, computed in UTC.

Everything is integer arithmetic on the epoch seconds, so results do not
depend on the session time zone or the JVM locale.  A time of 0 marks a
missing instant in the tracker export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# English weekday names starting from Thursday, the weekday of 1970-01-01.
WEEKDAYS_FROM_EPOCH = ["Thursday", "Friday", "Saturday", "Sunday", "Monday", "Tuesday", "Wednesday"]


def epoch_seconds(day: str | dt.date) -> int:
    """Epoch seconds of midnight UTC starting ``day`` (a date or yyyy-MM-dd text)."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def day_number(time: Column) -> Column:
    """Days since 1970-01-01 of an epoch-second column (floor division)."""
    return F.floor(time / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(time: Column) -> Column:
    return F.date_from_unix_date(day_number(time))


def utc_hour(time: Column) -> Column:
    return F.floor(F.pmod(time, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_slot(time: Column) -> Column:
    """Two-minute slot of the day, 0 to 719: (hour * 60 + minute) div 2."""
    return F.floor(F.pmod(time, F.lit(SECONDS_PER_DAY)) / 120).cast("int")


def weekday_name(time: Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAYS_FROM_EPOCH])
    return F.element_at(names, F.pmod(day_number(time), F.lit(7)) + 1)


def age_days(time: Column, as_of: int) -> Column:
    """Whole days elapsed from ``time`` to ``as_of``, never negative."""
    return F.greatest(F.floor((F.lit(as_of) - time) / SECONDS_PER_DAY), F.lit(0)).cast("bigint")


def present(time: Column) -> Column:
    """True when the instant is known (not null and not the 0 placeholder)."""
    return time.isNotNull() & (time != 0)
