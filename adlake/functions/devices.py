"""Device rules: the canonical five, the basic per-platform maps and the pass-through."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.functions.text import lookup, strip_all

ALLOWED_DEVICES = ("mobile", "desktop", "tablet", "tv", "unknown")
UNKNOWN = "unknown"

# Raw spellings (after trim and lower case) and the canonical device they mean.
DEVICE_SPELLINGS = {
    "mobile": "mobile",
    "moblie": "mobile",
    "phone": "mobile",
    "ph0ne": "mobile",
    "mobil": "mobile",
    "desktop": "desktop",
    "deskotp": "desktop",
    "tablet": "tablet",
    "tv": "tv",
}


def canonical_device(c: Column) -> Column:
    """Trim, lower-case and map to one of the five devices; anything else is unknown."""
    return lookup(F.lower(strip_all(c)), DEVICE_SPELLINGS, F.lit(UNKNOWN))


def basic_device(c: Column, codes: dict[str, str]) -> Column:
    """Lower-case without trimming and map with the platform's list; else unknown."""
    return lookup(F.lower(c), codes, F.lit(UNKNOWN))


def passthrough_device(c: Column) -> Column:
    """Keep an existing device_type column, lower-cased, with NULL as unknown."""
    return F.lower(F.coalesce(c, F.lit(UNKNOWN)))


def is_allowed_device(c: Column) -> Column:
    return c.isin(*ALLOWED_DEVICES)
