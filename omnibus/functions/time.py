"""Envelope times, Madrid dates and formatted keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from omnibus.functions.ids import strip

LOCAL_TZ = "Europe/Madrid"

_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def envelope_time(raw: Column, local_tz: str = LOCAL_TZ) -> Column:
    """UTC instant of an ISO ``yyyy-MM-ddTHH:mm:ss[.f][Z|+HH:MM]`` text, cut to seconds.

    Text without an offset is wall-clock time in ``local_tz``.  Any other form is NULL.
    """
    def read(s: Column) -> Column:
        def part(start: int, length: int = 2) -> Column:
            return F.substring(s, start, length).cast("int")        # every part but the offset has a fixed place

        zone = (F.when(s.endswith("Z"), F.lit("UTC")).when(F.substring(s, -6, 1).isin("+", "-"), F.substring(s, -6, 6))
                 .otherwise(F.lit(local_tz)))
        ts = F.try_make_timestamp(part(1, 4), part(6), part(9), part(12), part(15), part(18), zone)
        return F.when(s.rlike(_ISO), ts)

    # Bound to a lambda, ``raw`` is worked out once; it may be a lookup in a long JSON text.
    return F.transform(F.array(strip(raw)), read)[0]


def key_time(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC, the time format inside row keys."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def local_date(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Calendar date of an instant in ``tz`` (the session zone is UTC)."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def local_midnight(day: Column, tz: str = LOCAL_TZ) -> Column:
    """The instant at which a calendar date begins in ``tz``."""
    return F.to_utc_timestamp(day.cast("timestamp"), tz)


def local_minutes(day: Column, tz: str = LOCAL_TZ) -> Column:
    """How many minutes the clock passes on a date: 1,440 but for the two clock changes."""
    seconds = F.unix_seconds(local_midnight(F.date_add(day, 1), tz)) - F.unix_seconds(local_midnight(day, tz))
    return (seconds / 60).cast("bigint")
