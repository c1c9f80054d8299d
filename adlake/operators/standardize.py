"""Conform each platform's export to the unified row, in the full and basic profiles.

One standardizer serves every platform: the differences are the columns and rules
named in :mod:`adlake.specs`. Everything is a projection of the feed, so a
platform's rows stay in their scan partitions and no shuffle is added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.devices import UNKNOWN, basic_device, canonical_device, passthrough_device
from adlake.functions.money import micros_to_money, to_money
from adlake.functions.status import (
    is_quarantined,
    normalize_currency,
    normalize_status,
    normalize_status_basic,
)
from adlake.functions.times import (
    date_plus_hour,
    parse_instant,
    parse_wall_clock,
    try_date_plus_hour,
    try_parse_wall_clock,
)
from adlake.functions.zones import localize, zone_request
from adlake.schemas import UNIFIED_SCHEMA
from adlake.specs import DATE_HOUR, INSTANT, FeedSpec

INTEGRAL_TYPES = ("bigint", "int", "smallint", "tinyint")
MISSING_ID = "None"


def _is_integral(df: DataFrame, name: str) -> bool:
    return dict(df.dtypes).get(name) in INTEGRAL_TYPES


def count_truncated(df: DataFrame, name: str) -> Column:
    """A count column as bigint; fractional text truncates toward zero."""
    c = F.col(name)
    return c.cast("bigint") if _is_integral(df, name) else c.cast("double").cast("bigint")


def count_rounded(df: DataFrame, name: str) -> Column:
    """A count column as bigint; fractional text rounds half to even."""
    c = F.col(name)
    return c.cast("bigint") if _is_integral(df, name) else F.bround(c.cast("double")).cast("bigint")


def spend_amount(df: DataFrame, spec: FeedSpec) -> Column:
    c = F.col(spec.spend)
    if spec.spend_in_micros:
        return micros_to_money(c if _is_integral(df, spec.spend) else c.cast("decimal(20,0)"))
    return to_money(c)


def _wall_clock(df: DataFrame, spec: FeedSpec, strict: bool = True) -> Column:
    if spec.time_kind == DATE_HOUR:
        build = date_plus_hour if strict else try_date_plus_hour
        return build(F.col(spec.time), F.col(spec.hour))
    parse = parse_wall_clock if strict else try_parse_wall_clock
    return parse(F.col(spec.time).cast("string"))


def with_utc_time(df: DataFrame, spec: FeedSpec, zones: DataFrame) -> DataFrame:
    """Add ``_utc``: the row's hour as a UTC wall clock, by the feed's time rule.

    Zoned feeds also get ``_tz_outcome`` (see :mod:`adlake.functions.zones`).
    """
    if spec.time_kind == INSTANT:
        return df.withColumn("_utc", parse_instant(F.col(spec.time).cast("string")))
    means_utc, zone_text = zone_request(spec, F.col(spec.zone))
    return localize(df, _wall_clock(df, spec), means_utc, zone_text, zones, spec.zone_policy)


def stated_near(df: DataFrame, spec: FeedSpec, first: Column, last: Column) -> DataFrame:
    """The feed rows that may fall between two UTC times.

    A time zone moves an hour by less than a day, so the time as stated decides, and no other row
    needs its zone worked out.
    """
    stated = parse_instant(F.col(spec.time).cast("string")) if spec.time_kind == INSTANT else _wall_clock(df, spec)
    return df.filter(stated.between(F.timestamp_add("DAY", F.lit(-1), first), F.timestamp_add("DAY", F.lit(1), last)))


def full_device(df: DataFrame, spec: FeedSpec, clean_devices: bool) -> Column:
    """The full profile's device: cleaned from the raw column, else an existing
    ``device_type`` column passed through, else unknown."""
    if clean_devices and spec.device and spec.device in df.columns:
        return canonical_device(F.col(spec.device))
    if "device_type" in df.columns:
        return passthrough_device(F.col("device_type"))
    return F.lit(UNKNOWN)


def standardize_full(
    df: DataFrame, spec: FeedSpec, zones: DataFrame, clean_devices: bool = True
) -> DataFrame:
    """One unified row per feed row, repeats kept: the full profile's rules."""
    timed = with_utc_time(df, spec, zones)
    views = (
        F.coalesce(count_truncated(df, spec.video_views), F.lit(0))
        if spec.video_views and spec.video_views in df.columns
        else F.lit(0).cast("bigint")
    )
    return timed.select(
        F.coalesce(F.col(spec.ad_id).cast("string"), F.lit(MISSING_ID)).alias("ad_id"),
        F.lit(spec.platform).alias("platform"),
        F.col("_utc").alias("timestamp_utc"),
        F.coalesce(count_truncated(df, spec.impressions), F.lit(0)).alias("impressions"),
        F.coalesce(count_truncated(df, spec.clicks), F.lit(0)).alias("clicks"),
        F.coalesce(spend_amount(df, spec), F.lit(0).cast("decimal(18,6)")).alias("spend"),
        normalize_currency(F.col(spec.currency)).alias("currency"),
        normalize_status(F.col(spec.pipeline_status)).alias("pipeline_status"),
        F.col(spec.lifecycle).cast("string").alias("ad_lifecycle_status"),
        views.cast("bigint").alias("video_views"),
        full_device(df, spec, clean_devices).alias("device_type"),
    )


# Why the basic profile rejects a row, checked in this order.
MISSING_AD_ID, MISSING_STATUS, QUARANTINE_STATUS = "missing_ad_id", "missing_status", "quarantine_status"
REJECT_COLUMNS = ["ad_id", "platform", "timestamp_utc", "pipeline_status", "raw_record", "reason"]


def _reject_reason(spec: FeedSpec) -> Column:
    """Why a row is rejected; NULL for the rows that the basic profile keeps."""
    status = F.upper(F.col(spec.pipeline_status))
    return (
        F.when(F.col(spec.ad_id).isNull(), F.lit(MISSING_AD_ID))
        .when(status.isNull(), F.lit(MISSING_STATUS))
        .when(status.isin(*spec.basic.rejected_statuses), F.lit(QUARANTINE_STATUS))
    )


def _kept_columns(df: DataFrame, spec: FeedSpec) -> dict[str, Column]:
    if not spec.device or spec.device not in df.columns:
        raise ValueError(f"{spec.table} lacks its device column {spec.device}")
    return {
        "ad_id": F.col(spec.ad_id).cast("string"),
        "platform": F.lit(spec.platform),
        "timestamp_utc": _wall_clock(df, spec),
        "impressions": count_rounded(df, spec.impressions),
        "clicks": count_rounded(df, spec.clicks),
        "spend": spend_amount(df, spec),
        "currency": F.col(spec.currency).cast("string"),
        "pipeline_status": normalize_status_basic(F.col(spec.pipeline_status), spec.basic.status_codes),
        "ad_lifecycle_status": F.col(spec.lifecycle).cast("string"),
        "video_views": count_rounded(df, spec.video_views) if spec.video_views else F.lit(None).cast("bigint"),
        "device_type": basic_device(F.col(spec.device), spec.basic.device_codes),
    }


def _rejected_columns(df: DataFrame, spec: FeedSpec) -> dict[str, Column]:
    """A rejected row is never cast strictly: its time is NULL if it can't be read."""
    return {
        "ad_id": F.col(spec.ad_id).cast("string"),
        "platform": F.lit(spec.platform),
        "timestamp_utc": _wall_clock(df, spec, strict=False),
        "pipeline_status": F.col(spec.pipeline_status).cast("string"),
        "raw_record": F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}),
    }


def basic_outcomes(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every feed row once, by the basic profile: a unified row, or a rejected one with its ``reason``.

    Rejected rows have their raw record as JSON and no metrics; kept rows have no reason.
    """
    if spec.basic is None:
        raise ValueError(f"the basic profile does not load {spec.platform}")
    kept, rejected = _kept_columns(df, spec), _rejected_columns(df, spec)
    columns = [F.when(F.col("_reason").isNull(), c).otherwise(rejected.get(name, F.lit(None))).alias(name) for name, c in kept.items()]
    raw = F.when(F.col("_reason").isNotNull(), rejected["raw_record"]).alias("raw_record")
    return df.withColumn("_reason", _reject_reason(spec)).select(*columns, raw, F.col("_reason").alias("reason"))


def standardize_basic(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """The basic profile: keep rows with an id and an accepted status; no zone shift."""
    if spec.basic is None:
        raise ValueError(f"the basic profile does not load {spec.platform}")
    # Stated on the feed's own columns, so that it reaches the scan.
    kept = F.col(spec.ad_id).isNotNull() & F.col(spec.pipeline_status).isNotNull() & ~F.upper(F.col(spec.pipeline_status)).isin(*spec.basic.rejected_statuses)
    return df.filter(kept).select(*[c.alias(name) for name, c in _kept_columns(df, spec).items()])


def basic_rejects(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """The rows :func:`standardize_basic` drops, with the raw row as JSON and a reason."""
    return basic_outcomes(df, spec).filter("reason is not null").select(*REJECT_COLUMNS)


def union_feeds(frames: list[DataFrame]) -> DataFrame | None:
    """Stack standardized feeds, keeping repeats; None when there are none."""
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b), frames)


def split_quarantine(unified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): complementary filters on the normalized status."""
    flag = is_quarantined(F.col("pipeline_status"))
    return unified.filter(~flag), unified.filter(flag)


def conform(df: DataFrame, *more: str) -> DataFrame:
    """Select the unified columns in their declared order and types, and ``more`` columns as they are."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in UNIFIED_SCHEMA.fields], *more)

