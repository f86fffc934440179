"""Calendar days and hours of event times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant.

    Computed from the epoch microseconds, so the result does not depend on
    ``spark.sql.session.timeZone``: 23:59:59.999999Z stays on its day and midnight opens
    the next one.
    """
    micros, day = F.unix_micros(ts), F.lit(MICROS_PER_DAY)
    # The difference is a whole number of days, so the division is exact in every year.
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def day_in_zone(ts: Column, zone: str) -> Column:
    """The calendar day of an instant as seen in an IANA time zone such as 'Asia/Kolkata'."""
    if zone.upper() in ("UTC", "Z", "ETC/UTC"):
        return utc_day(ts)
    return utc_day(F.from_utc_timestamp(ts, zone))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_text(ts: Column) -> Column:
    """An instant as UTC text with six fraction digits, such as 2024-05-01T09:30:00.000000Z."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    part = lambda unit, size, width: F.lpad((F.floor(micros / F.lit(unit)) % size).cast("string"), width, "0")
    clock = F.concat_ws(":", part(MICROS_PER_HOUR, 24, 2), part(60_000_000, 60, 2), part(1_000_000, 60, 2))
    return F.concat(utc_day(ts).cast("string"), F.lit("T"), clock, F.lit("."), part(1, 1_000_000, 6), F.lit("Z"))
