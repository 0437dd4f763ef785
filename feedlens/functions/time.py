"""Timestamp parsing and formatting with one strict ISO-8601 grammar."""

from pyspark.sql import Column, functions as F

# YYYY-MM-DD, 'T' or one blank, hh:mm:ss, optional fraction of 1 to 6 digits.
ISO_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?)\z"


def parse_iso_timestamp(c: Column, zone: str = "UTC") -> Column:
    """Parse ISO text as a timestamp in ``zone``; anything else gives NULL, never an error.

    The date must exist (``2021-02-30`` is NULL) and the clock must be a real
    time of day (hours 0-23, minutes and seconds 0-59). The zone is explicit, so
    the result does not depend on the session time zone.
    """
    part = [F.regexp_extract(c, ISO_TIMESTAMP, i) for i in range(1, 7)]
    clock_ok = (part[3].try_cast("int") < 24) & (part[4].try_cast("int") < 60) & (F.substring(part[5], 1, 2).try_cast("int") < 60)
    ts = F.try_make_timestamp(
        part[0].try_cast("int"), part[1].try_cast("int"), part[2].try_cast("int"),
        part[3].try_cast("int"), part[4].try_cast("int"), part[5].try_cast("decimal(16,6)"), F.lit(zone))
    return F.when(c.rlike(ISO_TIMESTAMP) & clock_ok, ts)


def is_unreadable_timestamp(c: Column) -> Column:
    """True for non-NULL text that :func:`parse_iso_timestamp` cannot read."""
    return c.isNotNull() & parse_iso_timestamp(c).isNull()


def format_iso_timestamp(c: Column) -> Column:
    """ISO text ``YYYY-MM-DDThh:mm:ss``, with ``.ffffff`` only when microseconds are not zero.

    Works on TIMESTAMP_NTZ values and on TIMESTAMP values in the session zone.
    """
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))
