"""Text clean-up shared by the status, currency and device rules."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes, taken from Python's own definition,
# so that trimming here matches the exports' original Python tooling.
PY_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def strip_all(c: Column) -> Column:
    """Trim any Unicode white space from both ends (Spark's trim only removes spaces)."""
    return F.btrim(c, F.lit(PY_WHITESPACE))


def lookup(c: Column, mapping: dict[str, str], default: Column | None = None) -> Column:
    """Map exact values through a small literal table; unmatched values give ``default``.

    A CASE chain keeps the lookup inside generated code; ``default`` of None keeps the value.
    """
    out = None
    for key, value in mapping.items():
        out = (F.when(c == F.lit(key), F.lit(value)) if out is None else out.when(c == F.lit(key), F.lit(value)))
    fallback = c if default is None else default
    return fallback if out is None else out.otherwise(fallback)
