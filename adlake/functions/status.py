"""Pipeline status rules: normalization and the quarantine test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.functions.text import lookup, strip_all

# Short processing codes and the full status names they stand for.
STATUS_CODES = {
    "VAL": "VALIDATED",
    "VALID": "VALIDATED",
    "PUB": "PUBLISHED",
    "RCV": "RECEIVED",
    "RECV": "RECEIVED",
    "ENR": "ENRICHED",
    "QRN": "QUARANTINED",
    "QUAR": "QUARANTINED",
}

# Normalized statuses that send a row to quarantine.
QUARANTINED_STATUSES = ("QUARANTINED", "ERROR")

# Raw codes a quarantine check or the monitor treats as quarantined.
QUARANTINE_CODES = ("QUARANTINED", "QUAR", "QRN", "ERROR")

MISSING_TEXT = "NONE"


def normalize_status(c: Column) -> Column:
    """Upper-case, trim any white space, expand short codes; a missing status reads NONE."""
    s = F.coalesce(strip_all(F.upper(c)), F.lit(MISSING_TEXT))
    return lookup(s, STATUS_CODES)


def normalize_status_basic(c: Column, codes: dict[str, str]) -> Column:
    """Upper-case without trimming and expand the platform's own codes."""
    return lookup(F.upper(c), codes)


def is_quarantined(normalized: Column) -> Column:
    """Null-safe test on a normalized status (normalized statuses are never NULL)."""
    return F.coalesce(normalized.isin(*QUARANTINED_STATUSES), F.lit(False))


def normalize_currency(c: Column) -> Column:
    """Trim and upper-case a currency code; a missing code reads NONE."""
    return F.coalesce(strip_all(F.upper(c)), F.lit(MISSING_TEXT))
