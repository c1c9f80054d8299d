"""Money rules: exact decimals, micros and half-up conversion at a rate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"
RATE = "decimal(18,8)"
TOTAL_MONEY = "decimal(38,6)"


def to_money(c: Column) -> Column:
    """A spend amount in units as decimal(18,6), rounded half up."""
    return c.cast(MONEY)


def micros_to_money(c: Column) -> Column:
    """Millionths to units, exactly."""
    return (c.cast("decimal(20,0)") / F.lit(1_000_000)).cast(MONEY)


def _exact_quotient(a: Column, b: Column) -> Column:
    """Integer quotient of two non-negative integral decimals, without rounding."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def divide_half_up(spend: Column, rate: Column) -> Column:
    """spend / rate rounded half up (away from zero) to 6 decimals, computed exactly.

    Both sides are scaled to integers (micros and 1e-8 units); the rounded
    quotient is floor((2 * |m| * 1e8 + |q|) / (2 * |q|)), signed afterwards.
    """
    m = (spend.cast(MONEY) * F.lit(1_000_000)).cast("decimal(38,0)")
    q = (rate.cast(RATE) * F.lit(100_000_000)).cast("decimal(38,0)")
    numerator = F.abs(m) * F.lit(200_000_000) + F.abs(q)
    quotient = _exact_quotient(numerator, F.abs(q) * F.lit(2))
    signed = F.when((m < 0) != (q < 0), -quotient).otherwise(quotient)
    return (signed / F.lit(1_000_000)).cast(MONEY)
