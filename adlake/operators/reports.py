"""Reports over the star and the unified rows.

Every report aggregates first (two-phase, map-side combine) and joins the small
dimension tables afterwards, so skewed platforms or ads never meet in one task.
NULL ordering follows the warehouse's SQL convention: NULL sorts as the largest
value (last ascending, first descending).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions.money import TOTAL_MONEY

from adlake.operators.ids import number_in_order
from adlake.operators.fx import FX_CONVERTED, FX_NO_RATE, FX_NULL_RATE, FX_ZERO_RATE
from adlake.functions.status import is_quarantined
from adlake.sources.warehouse import Warehouse


def views_by_platform_device(wh: Warehouse) -> DataFrame:
    """Total video views per (platform, device), by platform then views descending."""
    per_id = wh.read("fact_ad_performance").groupBy("platform_id", "device_id").agg(F.sum("video_views").alias("total_views"))
    return (
        per_id.join(wh.read("dim_platform"), "platform_id")
        .join(wh.read("dim_device"), "device_id", "left")
        .select(F.col("platform_name").alias("platform"), "device_type", "total_views")
        .orderBy(F.col("platform").asc_nulls_last(), F.col("total_views").desc_nulls_first())
    )


def _fact_by_platform(wh: Warehouse, *aggs) -> DataFrame:
    per_id = wh.read("fact_ad_performance").groupBy("platform_id").agg(*aggs)
    platform = wh.read("dim_platform").select("platform_id", "platform_name")
    return per_id.join(platform, "platform_id", "inner")


def platform_spend_summary(wh: Warehouse) -> DataFrame:
    """Per platform: fact rows, impressions, views and spend rounded to cents, by spend."""
    out = _fact_by_platform(
        wh,
        F.count(F.lit(1)).alias("total_ads"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("video_views").alias("total_video_views"),
        F.sum("spend").alias("_spend"),
    )
    return out.select(
        "platform_name",
        "total_ads",
        "total_impressions",
        "total_video_views",
        F.round(F.col("_spend"), 2).cast("decimal(38,2)").alias("total_spend_usd"),
    ).orderBy(F.col("total_spend_usd").desc_nulls_first())


def platform_totals(wh: Warehouse) -> DataFrame:
    """Per platform: fact rows, exact spend and video views; unordered."""
    out = _fact_by_platform(
        wh,
        F.count(F.lit(1)).alias("ads"),
        F.sum("spend").alias("_spend"),
        F.sum("video_views").alias("video_views"),
    )
    return out.select("platform_name", "ads", F.col("_spend").cast(TOTAL_MONEY).alias("spend"), "video_views")


def clicks_by_month(wh: Warehouse) -> DataFrame:
    """Clicks per calendar year and month of the fact's time member, in time order."""
    per_time = wh.read("fact_ad_performance").groupBy("time_id").agg(F.sum("clicks").alias("_clicks"))
    time = wh.read("dim_time").select("time_id", "year", "month")
    return (
        per_time.join(time, "time_id", "inner")
        .groupBy("year", "month")
        .agg(F.sum("_clicks").alias("total_clicks"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


def table_preview(view: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` view rows of six columns, sorted by all six, NULLs first."""
    cols = ["ad_id", "platform", "timestamp_utc", "spend", "device_type", "pipeline_status"]
    return view.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def star_join_sample(wh: Warehouse, n: int = 5) -> DataFrame:
    """Fact rows that have platform, time and device members, first ``n`` in a fixed order."""
    fact = wh.read("fact_ad_performance")
    platform = wh.read("dim_platform").select("platform_id", "platform_name")
    time = wh.read("dim_time").select("time_id", "timestamp_utc")
    device = wh.read("dim_device").select("device_id", "device_type")
    cols = ["ad_id", "platform_name", "timestamp_utc", "spend", "device_type"]
    return (
        fact.join(platform, "platform_id")
        .join(time, "time_id")
        .join(device, "device_id")
        .select(*cols)
        .orderBy(*[F.col(c).asc_nulls_first() for c in cols])
        .limit(n)
    )


def unified_totals(converted: DataFrame, rate_statuses: tuple[str, ...]) -> DataFrame:
    """Per platform: rows, metric sums, exact spend, and rows whose fx_status is listed."""
    return converted.groupBy("platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("video_views").alias("video_views"),
        F.sum("spend").cast(TOTAL_MONEY).alias("spend"),
        F.count_if(F.col("fx_status").isin(*rate_statuses)).alias("rows_with_rate"),
    )


def unified_totals_full(converted: DataFrame) -> DataFrame:
    return unified_totals(converted, (FX_CONVERTED,))


def unified_totals_basic(converted: DataFrame) -> DataFrame:
    return unified_totals(converted, (FX_CONVERTED, FX_NULL_RATE))


def fx_coverage(converted_with_source: DataFrame) -> DataFrame:
    """Per (platform, source currency, month): rows, converted rows, spend left
    in source units, and spend after conversion."""
    unconverted = F.col("fx_status").isin(FX_NO_RATE, FX_ZERO_RATE)
    return converted_with_source.groupBy(
        "platform",
        F.col("source_currency").alias("currency"),
        F.date_format("timestamp_utc", "yyyy-MM").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fx_status") == F.lit(FX_CONVERTED)).alias("converted_rows"),
        F.coalesce(F.sum(F.when(unconverted, F.col("spend"))), F.lit(0)).cast(TOTAL_MONEY).alias("unconverted_spend"),
        F.sum("spend").cast(TOTAL_MONEY).alias("usd_spend"),
    )


def daily_spend_by_platform(unified: DataFrame) -> DataFrame:
    """Per platform and UTC day: rows, metric sums and exact USD spend."""
    return unified.groupBy("platform", F.to_date("timestamp_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("video_views").alias("video_views"),
        F.sum("spend").cast(TOTAL_MONEY).alias("spend_usd"),
    )


def quarantine_rate_by_platform_day(standardized: DataFrame) -> DataFrame:
    """Per platform and UTC day: rows, quarantined rows and their share in percent."""
    per_day = standardized.groupBy("platform", F.to_date("timestamp_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_quarantined(F.col("pipeline_status"))).alias("quarantined_rows"),
    )
    return per_day.withColumn(
        "quarantined_pct", F.col("quarantined_rows").cast("double") * 100.0 / F.col("rows").cast("double")
    )


def approx_distinct_ads(unified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per platform: an estimate of distinct ad ids (HyperLogLog++) and the exact row count."""
    return unified.groupBy("platform").agg(
        F.approx_count_distinct("ad_id", rsd).cast("double").alias("approx_ads"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def ad_performance(wh: Warehouse, view: DataFrame) -> DataFrame:
    """Per platform and ad: delivery, spend, ratios of the totals (NULL when the divisor
    is 0) and the ad's rank by spend, equal spend giving equal rank.

    Ads are ranked by numbering them in order of spend, so that a platform with most of
    the ads is spread over many tasks; the numbered ads stay in the warehouse.
    """
    per_hour = view.groupBy("platform", "ad_id", "timestamp_utc").agg(*[F.sum(c).alias(c) for c in ("impressions", "clicks", "video_views", "spend")])
    ads = per_hour.groupBy("platform", "ad_id").agg(
        F.count("timestamp_utc").alias("active_hours"),
        F.min("timestamp_utc").alias("first_hour"),
        F.max("timestamp_utc").alias("last_hour"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks", "video_views")],
        F.sum("spend").cast(TOTAL_MONEY).alias("spend_usd"),
    )
    numbered = number_in_order(wh, ads, "platform", [F.col("spend_usd").desc(), F.col("ad_id").asc()], "ad_ranks")
    ranks = numbered.groupBy("platform", "spend_usd").agg(F.min("n").cast("bigint").alias("spend_rank"))
    spend = F.col("spend_usd").cast("double")
    per = lambda amount, count: F.when(F.col(count) != 0, amount / F.col(count))
    return numbered.join(ranks, ["platform", "spend_usd"]).select(
        *ads.columns,
        per(100.0 * F.col("clicks"), "impressions").alias("ctr_pct"),
        per(spend, "clicks").alias("cpc_usd"),
        per(1000.0 * spend, "impressions").alias("cpm_usd"),
        "spend_rank",
    )


def distinct_values(unified: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Distinct pipeline statuses and devices per table, NULL as its own value."""
    parts = []
    for table, df in (("unified_ads", unified), ("ads_quarantine", quarantine)):
        for column in ("pipeline_status", "device_type"):
            parts.append(
                df.select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col(column).alias("value"),
                ).distinct()
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out




METRICS = ["impressions", "clicks", "spend", "video_views"]


def restated_ad_hours(standardized: DataFrame) -> DataFrame:
    """Per platform and UTC day: rows, ad-hours, rows that exactly repeat another row,
    and ad-hours stated more than once with different metrics.

    Grouping by ad *and* hour keeps even a very busy ad spread over many small
    groups; each level is a partial-then-final aggregation. Rows without an ad id
    share one id.
    """
    copies = standardized.groupBy(*standardized.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_hour = copies.groupBy("platform", "ad_id", "timestamp_utc").agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
        F.count_distinct(F.struct(*METRICS)).alias("_versions"),
    )
    return per_hour.groupBy("platform", F.to_date("timestamp_utc").alias("day")).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("ad_hours"),
        F.sum("_repeats").cast("bigint").alias("exact_repeat_rows"),
        F.count_if(F.col("_versions") > 1).alias("restated_ad_hours"),
    )


def spend_alerts(view: DataFrame, factor: int = 5, before_days: int = 28, least_days: int = 7) -> DataFrame:
    """Ads and days on which the ad spent more than ``factor`` times its usual daily spend.

    Usual is the mean over the days with rows among the ``before_days`` calendar days
    before, which must be ``least_days`` or more. Rows are summed up by ad and day first,
    so that an ad's window holds one row a day, however many rows the ad has.
    """
    daily = view.groupBy("platform", "ad_id", F.to_date("timestamp_utc").alias("day")).agg(F.sum("spend").cast(TOTAL_MONEY).alias("spend_usd"))
    before = Window.partitionBy("platform", "ad_id").orderBy(F.unix_date("day")).rangeBetween(-before_days, -1)
    usual = daily.select("*", F.count(F.lit(1)).over(before).alias("baseline_days"), F.sum("spend_usd").over(before).cast(TOTAL_MONEY).alias("baseline_spend_usd"))
    # Multiplied out, so that no quotient is rounded.
    return usual.filter((F.col("baseline_days") >= least_days) & (F.col("spend_usd") * F.col("baseline_days") > F.col("baseline_spend_usd") * factor))


def spend_by_status_in_force(view: DataFrame, history: DataFrame, hours: DataFrame) -> DataFrame:
    """Delivery and spend by the lifecycle status that the ad's ``history`` gives for the hour itself.

    ``history`` holds the periods of each ad, which don't overlap, and ``hours`` the times
    that rows of the view may have (``timestamp_utc``). Periods are laid out by week and
    joined by ad and week: a row meets only the periods of its own week, and a very busy ad
    is spread over as many keys as it has weeks. Laid out, the periods are far more than
    their estimated size says, so they are always merged and never broadcast.
    """
    first, last = hours.agg(F.min("timestamp_utc"), F.max("timestamp_utc")).first()
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (first, last))
    until = F.coalesce(F.col("valid_to"), last)
    week = lambda time: F.floor(F.unix_date(F.to_date(time)) / 7)
    weeks = F.sequence(week(F.greatest("valid_from", first)), week(F.least(until, last)))
    periods = history.filter((F.col("valid_from") <= last) & (until >= first)).select(
        F.col("ad_id").alias("_ad"), F.explode(weeks).alias("_week"), "valid_from", "valid_to", F.col("lifecycle_status").alias("_status")
    )
    at = F.col("timestamp_utc")
    in_force = (F.col("ad_id") == F.col("_ad")) & (week(at) == F.col("_week")) & (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    keys = ["platform", "known", "lifecycle_status"]
    per_ad = (
        view.join(periods.hint("merge"), in_force, "left")
        .groupBy("platform", F.col("_ad").isNotNull().alias("known"), F.col("_status").alias("lifecycle_status"), "ad_id")
        .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in ("impressions", "clicks", "spend")])
    )
    return per_ad.groupBy(*keys).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("ad_id").alias("ads"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks")],
        F.sum("spend").cast(TOTAL_MONEY).alias("spend_usd"),
    )
