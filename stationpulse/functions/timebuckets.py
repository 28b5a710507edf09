"""Event-time buckets, independent of the session time zone.

Hours and days are cut on the UTC epoch grid with integer arithmetic on
microseconds, so results do not move with ``spark.sql.session.timeZone`` and
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def micros(duration: timedelta) -> int:
    """A duration in whole microseconds."""
    return (duration.days * 86_400 + duration.seconds) * 1_000_000 + duration.microseconds


def bucket_start(ts: Column, width_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_us`` microseconds holding ts."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to its UTC hour: the start of its [h, h + 1 h) window."""
    return bucket_start(ts, MICROS_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a BIGINT by a positive constant (also for
    negative values), without a detour through floating point."""
    exact = value - F.pmod(value, F.lit(divisor))
    return (exact / F.lit(divisor)).cast("long")


def bucket_index(ts: Column, width_us: int, shift_us: int = 0) -> Column:
    """Index of the epoch-aligned bucket of ``width_us`` microseconds holding
    ``ts + shift_us``."""
    return floor_div(F.unix_micros(ts) + F.lit(shift_us), width_us)
