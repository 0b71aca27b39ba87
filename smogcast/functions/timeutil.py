"""Time arithmetic on instants that never consults the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts) -> Column:
    """Start of the UTC hour holding ``ts`` (instant arithmetic, zone-free)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def add_hours(ts, hours) -> Column:
    """``ts`` plus a whole number of hours."""
    h = _col(hours) if not isinstance(hours, int) else F.lit(hours)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + h.cast("long") * F.lit(HOUR_MICROS))


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(HOUR_MICROS))


def whole_hours_between(later, earlier) -> Column:
    """Whole hours from ``earlier`` to ``later`` (both on hour boundaries)."""
    return F.floor((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(HOUR_MICROS)).cast("long")


def utc_hour_label(ts) -> Column:
    """'HH:00' of the UTC hour of ``ts``."""
    hour_of_day = F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(HOUR_MICROS)), F.lit(24))
    return F.concat(F.lpad(hour_of_day.cast("string"), 2, "0"), F.lit(":00"))


def local_micros(ts, zone: str) -> Column:
    """Wall-clock time in ``zone`` of an instant, by the zone's rule at that instant, in microseconds since 1970-01-01 00:00 there."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), zone))


def local_date(micros: Column) -> Column:
    """Calendar date of a local time in microseconds."""
    return F.date_from_unix_date(F.floor(micros / F.lit(24 * HOUR_MICROS)).cast("int"))


def local_clock(micros: Column) -> Column:
    """'HH:mm' of a local time in microseconds."""
    minute = F.pmod(F.floor(micros / F.lit(HOUR_MICROS // 60)), F.lit(1440))
    return F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)
