"""Time rules: parsing the feeds' hour columns and flooring to the hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_wall_clock(c: Column) -> Column:
    """Text to a wall clock; any offset in the text is ignored. Strict: bad text fails."""
    return c.cast("timestamp_ntz")


def try_parse_wall_clock(c: Column) -> Column:
    """Like :func:`parse_wall_clock`, with NULL for unreadable text."""
    return c.try_cast("timestamp_ntz")


def parse_instant(c: Column) -> Column:
    """Text to a UTC wall clock: an offset or Z in the text is applied, none means UTC.

    Relies on the UTC session time zone set by :func:`adlake.configure_session`.
    """
    return c.cast("timestamp").cast("timestamp_ntz")


def date_plus_hour(date_text: Column, hours: Column) -> Column:
    """A date at midnight plus an hour count; 24 or more roll into later days."""
    return F.timestamp_add("HOUR", hours.cast("int"), date_text.cast("date").cast("timestamp_ntz"))


def try_date_plus_hour(date_text: Column, hours: Column) -> Column:
    """Like :func:`date_plus_hour`, with NULL for unreadable parts."""
    return F.timestamp_add(
        "HOUR", hours.try_cast("int"), date_text.try_cast("date").cast("timestamp_ntz")
    )


def hour_floor(ts: Column) -> Column:
    """Truncate a wall clock to the hour, keeping the no-zone type."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def iso_text(ts: Column) -> Column:
    """ISO 8601 text, with a microsecond fraction only when it is non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(fraction == F.lit("000000"), whole).otherwise(F.concat(whole, F.lit("."), fraction))
