"""Audits of the code maps: what each raw status, device and zone turns into.

Each audit counts rows per distinct raw value first, then applies the rules to
the distinct values only, so the rules run on a handful of rows per platform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.devices import basic_device, canonical_device, passthrough_device, UNKNOWN
from adlake.functions.status import is_quarantined, normalize_status, normalize_status_basic
from adlake.functions.zones import resolve, zone_request
from adlake.operators.standardize import _wall_clock, union_feeds
from adlake.specs import DEVICE_PLATFORMS, FEEDS, FALLBACK


def status_code_mapping(feeds: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for p, df in feeds.items():
        spec = FEEDS[p]
        counted = df.groupBy(F.col(spec.pipeline_status).cast("string").alias("raw_status")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        full = normalize_status(F.col("raw_status"))
        if spec.basic:
            upper = F.upper(F.col("raw_status"))
            kept = upper.isNotNull() & ~upper.isin(*spec.basic.rejected_statuses)
            kept = F.coalesce(kept, F.lit(False))
            basic_status = F.when(kept, normalize_status_basic(F.col("raw_status"), spec.basic.status_codes))
        else:
            kept = F.lit(None).cast("boolean")
            basic_status = F.lit(None).cast("string")
        parts.append(
            counted.select(
                F.lit(p).alias("platform"),
                "raw_status",
                "rows",
                full.alias("full_status"),
                is_quarantined(full).alias("full_quarantined"),
                basic_status.alias("basic_status"),
                kept.alias("basic_kept"),
            )
        )
    return union_feeds(parts)


def device_code_mapping(feeds: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for p, df in feeds.items():
        if p not in DEVICE_PLATFORMS:
            continue
        spec = FEEDS[p]
        counted = df.groupBy(F.col(spec.device).cast("string").alias("raw_device")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        raw = F.col("raw_device")
        uncleaned = passthrough_device(raw) if spec.device == "device_type" else F.lit(UNKNOWN)
        parts.append(
            counted.select(
                F.lit(p).alias("platform"),
                "raw_device",
                "rows",
                canonical_device(raw).alias("cleaned"),
                basic_device(raw, spec.basic.device_codes).alias("basic"),
                uncleaned.alias("uncleaned"),
            )
        )
    return union_feeds(parts)


ZONED_PLATFORMS = ("meta", "pinterest", "youtube")


def zone_resolution_audit(feeds: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Per (platform, raw zone, outcome): rows. Rows are counted per (zone, wall
    clock) first; each distinct pair is resolved once and weighted by its count."""
    parts = []
    for p in ZONED_PLATFORMS:
        if p not in feeds:
            continue
        spec = FEEDS[p]
        df = feeds[p]
        counted = df.groupBy(
            F.col(spec.zone).cast("string").alias("raw_zone"), _wall_clock(df, spec).alias("_wall")
        ).agg(F.count(F.lit(1)).alias("_n"))
        means_utc, zone_text = zone_request(spec, F.col("raw_zone"))
        keyed = counted.withColumn("_means_utc", means_utc).withColumn("_zone_text", F.when(~means_utc, zone_text))
        parts.append(
            resolve(keyed, zones, FALLBACK)
            .groupBy("raw_zone", F.col("_tz_outcome").alias("outcome"))
            .agg(F.sum("_n").cast("bigint").alias("rows"))
            .select(F.lit(p).alias("platform"), "raw_zone", "outcome", "rows")
        )
    return union_feeds(parts)
