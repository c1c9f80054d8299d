"""Later deliveries of the exports: what they change, and merging them into a warehouse.

A delivered row restates its ad-hour: the combination of platform, ad id and UTC time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.money import TOTAL_MONEY
from adlake.operators import fx as fxops
from adlake.operators.standardize import split_quarantine
from adlake.schemas import FX_TABLE, UNIFIED_COLUMNS
from adlake.specs import FEEDS

AD_HOUR = ["platform", "ad_id", "timestamp_utc"]


def split_delivery(delivery: DataFrame) -> dict[str, DataFrame]:
    """The export tables of a delivery that holds each export as a struct column."""
    tables = {"fx": FX_TABLE, **{p: spec.table for p, spec in FEEDS.items()}}
    return {table: delivery.filter(F.col(c).isNotNull()).select(f"{c}.*") for c, table in tables.items()}


def timed_feeds(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The feeds among delivered tables, by platform, without rows that lack a date, hour or time."""
    return {p: tables[spec.table].dropna(subset=[c for c in (spec.time, spec.hour) if c]) for p, spec in FEEDS.items() if spec.table in tables}


def _spend_by_hour(rows: DataFrame, rates: DataFrame, name: str) -> DataFrame:
    valid, _ = split_quarantine(rows)
    return fxops.convert_full(valid, rates).groupBy(*AD_HOUR).agg(F.sum("spend").alias(name))


def delivery_changes(earlier: DataFrame, delivered: DataFrame, rates_before: DataFrame, rates_after: DataFrame) -> DataFrame:
    """Per platform and UTC day of delivered rows: new, restated and unchanged ad-hours,
    and their spend in USD before and after, without quarantined rows.

    Both sides are standardized rows. An ad-hour is unchanged if both have the same rows
    of it, each equally often.
    """
    both = earlier.withColumn("_change", F.lit(-1)).unionByName(delivered.withColumn("_change", F.lit(1)))
    distinct = both.groupBy(*earlier.columns).agg(
        F.sum("_change").alias("_change"), F.max(F.col("_change") < 0).alias("_old"), F.max(F.col("_change") > 0).alias("_new")
    )
    hours = (
        distinct.groupBy(*AD_HOUR)
        .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"), F.min(F.col("_change") == 0).alias("_same"))
        .filter("_new")
        .join(_spend_by_hour(earlier, rates_before, "_before"), AD_HOUR, "left")
        .join(_spend_by_hour(delivered, rates_after, "_after"), AD_HOUR, "left")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_MONEY)
    return hours.groupBy("platform", F.to_date("timestamp_utc").alias("day")).agg(
        F.count_if(~F.col("_old")).alias("new_ad_hours"),
        F.count_if(F.col("_old") & ~F.col("_same")).alias("restated_ad_hours"),
        F.count_if(F.col("_same")).alias("unchanged_ad_hours"),
        total("_before").alias("spend_before_usd"),
        total("_after").alias("spend_after_usd"),
    )


def restate(stored: DataFrame, delivered: DataFrame, replacement: DataFrame) -> DataFrame:
    """``stored`` without the ad-hours that ``delivered`` has, and with the rows of ``replacement``."""
    hours = delivered.select(*AD_HOUR).distinct()
    return stored.join(hours, AD_HOUR, "left_anti").select(*stored.columns).unionByName(replacement.select(*stored.columns))


def changed_hours(before: DataFrame, after: DataFrame) -> DataFrame:
    """The ad-hours whose unified rows differ; equal rows have to occur equally often."""
    both = before.select(*UNIFIED_COLUMNS, F.lit(-1).alias("_change")).unionByName(after.select(*UNIFIED_COLUMNS, F.lit(1).alias("_change")))
    return both.groupBy(*UNIFIED_COLUMNS).agg(F.sum("_change").alias("_change")).filter("_change <> 0").select(*AD_HOUR).distinct()


def replaced_rows(stored: dict[str, DataFrame], hours: DataFrame) -> DataFrame:
    """What has to be kept so that new rows of ``hours`` can be withdrawn.

    These are the stored rows of these ad-hours, with the table that they are ``held_in``,
    and one row without a table for each ad-hour, since it may have had no rows before.
    """
    kept = hours.withColumn("held_in", F.lit(None).cast("string"))
    for table, rows in stored.items():
        earlier = rows.join(hours, AD_HOUR, "left_semi").withColumn("held_in", F.lit(table))
        kept = earlier.select(*UNIFIED_COLUMNS, "held_in").unionByName(kept, allowMissingColumns=True)
    return kept


def rows_to_send(hours: DataFrame, unified: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The unified rows of ``hours``; for an ad-hour that has none left, its quarantined rows."""
    current = unified.join(hours, AD_HOUR, "left_semi").select(*UNIFIED_COLUMNS)
    emptied = hours.join(unified.select(*AD_HOUR), AD_HOUR, "left_anti")
    return current.unionByName(quarantined.join(emptied, AD_HOUR, "left_semi").select(*UNIFIED_COLUMNS))
