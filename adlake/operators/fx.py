"""Hourly exchange rates: preparing the rate side and converting spend to USD.

The rate series is bounded by hours times currencies, not by ad rows. Spark decides
from its size statistics whether to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.money import RATE, divide_half_up
from adlake.functions.text import strip_all
from adlake.functions.times import hour_floor, parse_instant
from adlake.schemas import UNIFIED_COLUMNS

USD = "USD"
# Conversion outcomes recorded in fx_status.
FX_USD, FX_CONVERTED, FX_ZERO_RATE, FX_NO_RATE, FX_NULL_RATE = (
    "usd",
    "converted",
    "zero_rate",
    "no_rate",
    "null_rate",
)


def quote_hour(fx: DataFrame) -> DataFrame:
    """The quote time as a UTC wall clock, whatever type the export stored it in."""
    kind = dict(fx.dtypes)["fx_hour_utc"]
    c = F.col("fx_hour_utc")
    if kind == "timestamp_ntz":
        return fx
    if kind == "timestamp":
        return fx.withColumn("fx_hour_utc", c.cast("timestamp_ntz"))
    return fx.withColumn("fx_hour_utc", parse_instant(c.cast("string")))


def prepare_rates(fx: DataFrame) -> DataFrame:
    """One rate per (quote time, normalized currency): the largest non-NULL rate.

    The time is kept as quoted (a :15 quote is its own key). ``quotes`` counts
    the raw rows behind each key.
    """
    return (
        quote_hour(fx)
        .select(
            "fx_hour_utc",
            F.upper(strip_all(F.col("quote_currency"))).alias("quote_currency"),
            F.col("rate").cast(RATE).alias("rate"),
        )
        .groupBy("fx_hour_utc", "quote_currency")
        .agg(F.max("rate").alias("rate"), F.count(F.lit(1)).alias("quotes"))
    )


def convert_full(valid: DataFrame, rates: DataFrame, keep_source: bool = False, held: Column | None = None) -> DataFrame:
    """Convert to USD at the same-hour rate; every row is labelled USD.

    A USD row keeps its spend; a non-zero rate divides it (half up, 6 places);
    a zero or missing rate leaves it. ``rate`` and ``fx_status`` record the
    outcome, and ``source_currency`` the code before relabelling when asked.
    Rows that ``held`` marks keep their spend and currency.
    """
    converts = F.lit(True) if held is None else ~held
    side = rates.select(F.col("fx_hour_utc").alias("_fx_hour"), F.col("quote_currency").alias("_fx_currency"), "rate")
    joined = valid.join(
        side,
        (hour_floor(F.col("timestamp_utc")) == F.col("_fx_hour"))
        & (F.col("currency") == F.col("_fx_currency"))
        & converts,
        "left",
    )
    status = (
        F.when(F.col("currency") == F.lit(USD), F.lit(FX_USD))
        .when(F.col("rate").isNotNull() & (F.col("rate") != 0), F.lit(FX_CONVERTED))
        .when(F.col("rate") == 0, F.lit(FX_ZERO_RATE))
        .otherwise(F.lit(FX_NO_RATE))
    )
    out = joined.withColumn("fx_status", status)
    spend = F.when(
        F.col("fx_status") == F.lit(FX_CONVERTED), divide_half_up(F.col("spend"), F.col("rate"))
    ).otherwise(F.col("spend"))
    extra = [F.col("currency").alias("source_currency")] if keep_source else []
    currency = F.when(converts, F.lit(USD)).otherwise(F.col("currency"))
    cols = [
        spend.alias("spend") if c == "spend" else currency.alias("currency") if c == "currency" else F.col(c)
        for c in UNIFIED_COLUMNS
    ]
    return out.select(*cols, F.col("rate"), F.col("fx_status"), *extra)


def changed_rates(before: DataFrame, after: DataFrame) -> DataFrame:
    """The prepared rates that differ: ``rate_before`` and ``rate``, NULL where there is none."""
    key = ["fx_hour_utc", "quote_currency"]
    both = before.select(*key, F.col("rate").alias("rate_before")).join(after.select(*key, "rate"), key, "full")
    return both.filter(~F.col("rate_before").eqNullSafe(F.col("rate")))


def spend_changes(valid: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows whose spend in USD differs under ``changed`` rates, as they are stored: with their spend
    at the earlier rate. ``source_currency``, ``rate`` and ``spend_after`` say what applies now."""
    joined = valid.filter(F.col("currency") != F.lit(USD)).join(
        changed, (hour_floor(F.col("timestamp_utc")) == F.col("fx_hour_utc")) & (F.col("currency") == F.col("quote_currency"))
    )
    in_usd = lambda rate: F.when(F.coalesce(F.col(rate), F.lit(0)) != 0, divide_half_up(F.col("spend"), F.col(rate))).otherwise(F.col("spend"))
    stored = {"spend": in_usd("rate_before"), "currency": F.lit(USD)}
    out = joined.select(*[stored.get(c, F.col(c)).alias(c) for c in UNIFIED_COLUMNS], F.col("currency").alias("source_currency"), "rate", in_usd("rate").alias("spend_after"))
    return out.filter(~F.col("spend").eqNullSafe(F.col("spend_after")))


def prepare_rates_basic(fx: DataFrame) -> DataFrame:
    """The basic profile's rate side: per (hour, exact quote code), the latest quote,
    then the highest rate (NULL lowest)."""
    best = F.max(F.struct(F.col("fx_hour_utc"), F.col("rate").cast(RATE).alias("rate")))
    return (
        quote_hour(fx)
        .select(hour_floor(F.col("fx_hour_utc")).alias("_fx_hour"), "quote_currency", "fx_hour_utc", "rate")
        .groupBy("_fx_hour", "quote_currency")
        .agg(best.alias("_best"))
        .select(
            "_fx_hour",
            F.col("quote_currency").alias("_fx_currency"),
            F.col("_best.rate").alias("rate"),
            F.lit(True).alias("_matched"),
        )
    )


def convert_basic(unified: DataFrame, rates_basic: DataFrame) -> DataFrame:
    """The basic profile's update-by-join: exact currency match at the same hour.

    A matched non-zero rate converts and relabels USD; a matched NULL rate gives
    NULL spend labelled USD; anything else keeps spend and currency. Columns that unified
    rows don't have are kept as they are.
    """
    joined = unified.join(
        rates_basic,
        (hour_floor(F.col("timestamp_utc")) == F.col("_fx_hour"))
        & (F.col("currency") == F.col("_fx_currency"))
        & (F.col("currency") != F.lit(USD)),
        "left",
    )
    matched = F.col("_matched").isNotNull()
    status = (
        F.when(F.col("currency") == F.lit(USD), F.lit(FX_USD))
        .when(~matched, F.lit(FX_NO_RATE))
        .when(F.col("rate").isNull(), F.lit(FX_NULL_RATE))
        .when(F.col("rate") == 0, F.lit(FX_NO_RATE))
        .otherwise(F.lit(FX_CONVERTED))
    )
    out = joined.withColumn("fx_status", status)
    relabel = F.col("fx_status").isin(FX_CONVERTED, FX_NULL_RATE)
    spend = (
        F.when(F.col("fx_status") == F.lit(FX_CONVERTED), divide_half_up(F.col("spend"), F.col("rate")))
        .when(F.col("fx_status") == F.lit(FX_NULL_RATE), F.lit(None).cast("decimal(18,6)"))
        .otherwise(F.col("spend"))
    )
    currency = F.when(relabel, F.lit(USD)).otherwise(F.col("currency"))
    cols = [
        spend.alias("spend") if c == "spend" else currency.alias("currency") if c == "currency" else F.col(c)
        for c in unified.columns
    ]
    return out.select(*cols, F.col("rate"), F.col("fx_status"))


def quote_quality(fx: DataFrame) -> DataFrame:
    """Per normalized currency and month of the quote time: quotes, hours quoted,
    quotes off the hour, hours quoted more than once at different rates, zero and
    NULL rates, and hours of the series' span without any quote."""
    quotes = quote_hour(fx).select(
        "fx_hour_utc",
        hour_floor(F.col("fx_hour_utc")).alias("_hour"),
        F.upper(strip_all(F.col("quote_currency"))).alias("currency"),
        F.col("rate").cast(RATE).alias("rate"),
    )
    span = quotes.agg(F.min("_hour").alias("_first"), F.max("_hour").alias("_last"))
    per_hour = quotes.groupBy("currency", "_hour").agg(
        F.count(F.lit(1)).alias("_quotes"),
        F.count_distinct("rate").alias("_rates"),
        F.count_if(F.minute("fx_hour_utc") != 0).alias("_off_hour"),
        F.count_if(F.col("rate") == 0).alias("_zero"),
        F.count_if(F.col("rate").isNull()).alias("_null"),
    )
    month_start = F.date_trunc("month", F.col("_hour")).cast("timestamp_ntz")
    monthly = per_hour.groupBy("currency", month_start.alias("_month")).agg(
        F.sum("_quotes").cast("bigint").alias("quotes"),
        F.count(F.lit(1)).alias("quoted_hours"),
        F.sum("_off_hour").cast("bigint").alias("off_hour_quotes"),
        F.count_if(F.col("_rates") > 1).alias("conflicting_hours"),
        F.sum("_zero").cast("bigint").alias("zero_rates"),
        F.sum("_null").cast("bigint").alias("null_rates"),
    )
    # Every month of the span for every currency, quoted or not.
    to_month = lambda c: F.date_trunc("month", F.col(c)).cast("timestamp_ntz")
    one_row = F.broadcast(span.withColumn("_k", F.lit(1)))
    months = (
        monthly.select("currency", F.lit(1).alias("_k"))
        .distinct()
        .join(one_row, "_k")
        .withColumn("_month", F.explode(F.sequence(to_month("_first"), to_month("_last"), F.expr("INTERVAL 1 MONTH"))))
    )
    counts = [c for c in monthly.columns if c not in ("currency", "_month")]
    start = F.greatest(F.col("_month"), F.col("_first"))
    end = F.least(F.timestamp_add("MONTH", F.lit(1), F.col("_month")), F.timestamp_add("HOUR", F.lit(1), F.col("_last")))
    hours = F.timestamp_diff("HOUR", start, end)
    return months.join(monthly, ["currency", "_month"], "left").fillna(0, counts).select(
        "currency",
        F.date_format("_month", "yyyy-MM").alias("month"),
        "quotes",
        "quoted_hours",
        "off_hour_quotes",
        "conflicting_hours",
        "zero_rates",
        "null_rates",
        (hours - F.col("quoted_hours")).cast("bigint").alias("missing_hours"),
    )

