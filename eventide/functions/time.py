"""Time expressions that do not depend on the session time zone.

Buckets are computed from epoch microseconds with exact integer arithmetic, so
hours and days are UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_time(is_start: str | Column = "is_start", start: str | Column = "start_time",
               end: str | Column = "end_time") -> Column:
    """Start time for START events, end time for END events."""
    return F.when(_c(is_start), _c(start)).otherwise(_c(end))


def floor_micros(ts: str | Column, unit_micros: int) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of ``unit_micros``."""
    m = F.unix_micros(_c(ts))
    return m - F.pmod(m, F.lit(unit_micros))


def floor_time(ts: str | Column, unit_micros: int) -> Column:
    """``ts`` rounded down to an epoch-aligned multiple of the unit, as a timestamp."""
    return F.timestamp_micros(floor_micros(ts, unit_micros))


def epoch_millis(ts: str | Column) -> Column:
    """Epoch milliseconds, rounded down."""
    return F.floor(floor_micros(ts, 1000) / F.lit(1000)).cast("long")


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_time(ts, MICROS_PER_HOUR)


def hour_end_ms(ts: str | Column) -> Column:
    """End of the UTC hour ``[h, h+1h)`` holding ``ts``, in epoch milliseconds."""
    return ((floor_micros(ts, MICROS_PER_HOUR) + F.lit(MICROS_PER_HOUR)) / F.lit(1000)).cast("long")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date((floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: str | Column) -> Column:
    """UTC hour of the day (0-23)."""
    return (F.pmod(F.unix_micros(_c(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double (fractions kept)."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return ((F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(MICROS_PER_SECOND)).cast("long")


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (59 s gives 0)."""
    return ((F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(MICROS_PER_MINUTE)).cast("long")


def iso_instant(ts: str | Column) -> Column:
    """ISO-8601 UTC text such as ``2026-03-01T12:00:00Z``.

    Seconds are always shown; a fraction only when non-zero, with 3 digits
    when it is whole milliseconds and 6 otherwise. Null stays null.
    """
    m = F.unix_micros(_c(ts))
    day_us = F.pmod(m, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((m - day_us) / F.lit(MICROS_PER_DAY)).cast("int")).cast("string")
    secs = (day_us / F.lit(MICROS_PER_SECOND)).cast("long")
    frac = F.pmod(m, F.lit(MICROS_PER_SECOND))
    hh = F.lpad((secs / 3600).cast("long").cast("string"), 2, "0")
    mm = F.lpad((F.pmod(secs, F.lit(3600)) / 60).cast("long").cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    fraction = (F.when(frac == 0, F.lit(""))
                .when(F.pmod(frac, F.lit(1000)) == 0,
                      F.concat(F.lit("."), F.lpad((frac / 1000).cast("long").cast("string"), 3, "0")))
                .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))))
    return F.when(m.isNotNull(), F.concat(day, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss,
                                          fraction, F.lit("Z")))
