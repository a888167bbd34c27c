"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def interval_micros(width: str) -> int:
    """Microseconds in a width such as '10 seconds', '1 minute' or '3 days'."""
    amount, unit = width.strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    factor = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND,
        "hour": 3600 * MICROS_PER_SECOND,
        "day": 86400 * MICROS_PER_SECOND,
    }[unit]
    return int(float(amount) * factor)


def floor_time(ts: Column, width: str) -> Column:
    """Start of the epoch-aligned bucket of ``width`` holding timestamp ``ts``."""
    step = interval_micros(width)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def add_micros(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def offset_seconds(utc_offset: str) -> int:
    """Seconds east of UTC for a fixed offset such as '+03:00'."""
    sign = -1 if utc_offset.startswith("-") else 1
    hours, minutes = utc_offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60)


def local_micros(local_ts: Column) -> Column:
    """Microseconds of a wall-clock (timestamp_ntz) value counted as if it were UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), local_ts)


def local_to_epoch_ms(local_ts: Column, utc_offset: str) -> Column:
    """Epoch milliseconds of a wall-clock time read at a fixed UTC offset.

    Sub-millisecond parts are dropped (floor).
    """
    micros = local_micros(local_ts) - F.lit(offset_seconds(utc_offset) * MICROS_PER_SECOND)
    return F.floor(micros / 1000).cast("long")


def local_to_instant(local_ts: Column, utc_offset: str) -> Column:
    """The instant (timestamp) of a wall-clock time read at a fixed UTC offset."""
    micros = local_micros(local_ts) - F.lit(offset_seconds(utc_offset) * MICROS_PER_SECOND)
    return F.timestamp_micros(micros)
