"""Exact half-up conversion matches Python's decimal arithmetic on random amounts."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlake.functions.money import divide_half_up

amounts = st.decimals(min_value=Decimal("-999999.999999"), max_value=Decimal("999999.999999"), places=6)
rates = st.decimals(min_value=Decimal("0.00000001"), max_value=Decimal("9999.99999999"), places=8)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(amounts, rates), min_size=200, max_size=200))
def test_divide_half_up_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "s decimal(18,6), r decimal(18,8)")
    got = [row[0] for row in df.select(divide_half_up(F.col("s"), F.col("r"))).collect()]
    want = []
    for s, r in pairs:
        q = (abs(s) / r).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        want.append(q if s >= 0 else -q)
    assert got == want
