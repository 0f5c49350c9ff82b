"""Schedule and clock arithmetic.

GTFS service times are text such as ``25:10:00``: hours may pass 24 on
trips that run after midnight, so they are never read as times of day.
Every function here works on epoch seconds and explicit zone offsets and
does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from headway.functions.text import signed_long

# Strict clock text: two-digit hour 00-23, minutes and seconds 00-59.
STRICT_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# Service time with a one- or two-digit hour of any value.
SERVICE_TIME_SHORT = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$"
# Service time with one or more hour digits.
SERVICE_TIME_ANY = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hms(c: Column, pattern: str) -> Column:
    h = F.regexp_extract(c, pattern, 1).try_cast("int").cast("long")
    m = F.regexp_extract(c, pattern, 2).cast("long")
    s = F.regexp_extract(c, pattern, 3).cast("long")
    return F.when(c.rlike(pattern), h * 3600 + m * 60 + s)


def strict_day_seconds(c) -> Column:
    """Seconds of day for strict ``HH:MM:SS`` (hour 00-23); ``24:00:00``
    alone reads as 0; everything else is null."""
    c = _col(c)
    return (F.when(c == "24:00:00", F.lit(0).cast("long"))
             .when(c.rlike(STRICT_CLOCK),
                   F.substring(c, 1, 2).cast("long") * 3600
                   + F.substring(c, 4, 2).cast("long") * 60
                   + F.substring(c, 7, 2).cast("long")))


def service_seconds(c, any_hour_digits: bool = False) -> Column:
    """Seconds since the service-day origin for ``H:MM:SS`` or ``HH:MM:SS``
    with any hour value (or any number of hour digits when asked)."""
    return _hms(_col(c), SERVICE_TIME_ANY if any_hour_digits else SERVICE_TIME_SHORT)


def clock_seconds(epoch_text) -> Column:
    """UTC seconds of day of an epoch given as text; the remainder keeps the
    dividend's sign, so instants before 1970 give negative values."""
    return signed_long(epoch_text) % F.lit(86400)


def instant(epoch_seconds) -> Column:
    """The epoch as a timestamp; null outside the years 1 to 9999, where an
    epoch in another unit (such as microseconds) ends up."""
    e = _col(epoch_seconds)
    return F.when(e.between(-62135596800, 253402300799), F.timestamp_seconds(e))


def local_offset_seconds(epoch_seconds, zone: str) -> Column:
    """Offset of ``zone`` from UTC, in seconds, at the given instant."""
    ts = instant(epoch_seconds)
    return F.unix_seconds(F.from_utc_timestamp(ts, zone)) - F.unix_seconds(ts)


def local_hour(epoch_seconds, zone: str) -> Column:
    """Local hour of day (0-23) of an epoch instant in ``zone``."""
    e = _col(epoch_seconds)
    local = e + local_offset_seconds(e, zone)
    return F.floor(F.pmod(local, F.lit(86400)) / 3600).cast("int")


def service_day_origin(start_date, zone: str) -> Column:
    """Epoch seconds of local noon minus twelve hours on a ``YYYYMMDD`` date:
    the GTFS service-day origin, which is correct across clock changes.
    Null when the text is not a real date."""
    d = _col(start_date)
    day = F.when(d.rlike(r"^[0-9]{8}$"), F.try_to_date(d, "yyyyMMdd"))
    noon_wall = F.unix_date(day).cast("long") * 86400 + 43200
    noon_instant = F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(noon_wall), zone))
    return noon_instant - 43200


def epoch_hour(ts) -> Column:
    """A timestamp truncated to its UTC hour, independent of the session zone."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)
