"""Named queries over a folder of exports (``<folder>/<table>.parquet``).

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries over the
loaded warehouse share one load per session and folder: the full profile is
loaded by :func:`adlake.plans.pipelines.run_etl_full`, the basic one by
:func:`adlake.plans.pipelines.run_elt_basic`. Queries that change a star load
one of their own.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.zones import zone_table
from adlake.operators import audits, deliveries, quality, reports, star
from adlake.operators import fx as fxops
from adlake.operators.standardize import (
    QUARANTINE_STATUS,
    split_quarantine,
    standardize_basic,
    standardize_full,
)
from adlake.plans import jobs, pipelines
from adlake.schemas import FX_TABLE, UNIFIED_SCHEMA
from adlake.session import configure_session, new_run_folder
from adlake.sources.csv_files import read_typed_csv
from adlake.sources.feeds import fx_rates, parquet_table, raw_feeds
from adlake.sources.warehouse import Warehouse
from adlake.specs import BASIC_PLATFORMS, DEVICE_PLATFORMS, FEEDS, FULL_PLATFORMS
from adlake.streaming import balance, landing, lifecycle, monitor, relay
from adlake.streaming import decode
from adlake.streaming.messages import encode_messages, publish, read_published

RECORDS, DELIVERY = "topic_records", "next_exports"
_LOADED: dict[tuple, Warehouse] = {}


def _key(spark: SparkSession, folder: str, profile: str) -> tuple:
    """Names a load by its session, folder and profile, and by what files the folder holds now."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return (spark.sparkContext.applicationId, folder, profile, *state)


def full_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The full-profile warehouse loaded from ``folder`` (loaded again when its files change)."""
    configure_session(spark)
    key = _key(spark, folder, star.FULL)
    wh = _LOADED.get(key)
    if wh is None or not wh.exists(star.VIEW):
        wh = Warehouse.create(spark, "adlake_full")
        pipelines.run_etl_full(wh, folder)
        _LOADED[key] = wh
    return wh


def basic_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The basic-profile warehouse loaded from ``folder`` (loaded again when its files change)."""
    configure_session(spark)
    key = _key(spark, folder, star.BASIC)
    wh = _LOADED.get(key)
    if wh is None or not wh.exists(star.VIEW):
        wh = Warehouse.create(spark, "adlake_basic")
        pipelines.run_elt_basic(wh, folder)
        _LOADED[key] = wh
    return wh


# --- standardization, one feed at a time (lazy; nothing is written) ---------------


def _standardize(spark: SparkSession, folder: str, platform: str) -> DataFrame:
    configure_session(spark)
    feed = parquet_table(spark, folder, FEEDS[platform].table)
    return standardize_full(feed, FEEDS[platform], zone_table(spark))


def standardize_meta(spark, folder):
    return _standardize(spark, folder, "meta")


def standardize_tiktok(spark, folder):
    return _standardize(spark, folder, "tiktok")


def standardize_x(spark, folder):
    return _standardize(spark, folder, "x")


def standardize_linkedin(spark, folder):
    return _standardize(spark, folder, "linkedin")


def standardize_snapchat(spark, folder):
    return _standardize(spark, folder, "snapchat")


def standardize_pinterest(spark, folder):
    return _standardize(spark, folder, "pinterest")


def standardize_youtube(spark, folder):
    return _standardize(spark, folder, "youtube")


def _standardize_basic(spark: SparkSession, folder: str, platform: str) -> DataFrame:
    configure_session(spark)
    return standardize_basic(parquet_table(spark, folder, FEEDS[platform].table), FEEDS[platform])


def standardize_meta_basic(spark, folder):
    return _standardize_basic(spark, folder, "meta")


def standardize_tiktok_basic(spark, folder):
    return _standardize_basic(spark, folder, "tiktok")


def standardize_youtube_basic(spark, folder):
    return _standardize_basic(spark, folder, "youtube")


def _full_rows(spark: SparkSession, folder: str, clean_devices: bool = True) -> DataFrame:
    configure_session(spark)
    feeds = raw_feeds(spark, folder, FULL_PLATFORMS)
    rows = jobs.full_rows(feeds, zone_table(spark), clean_devices)
    return rows if rows is not None else spark.createDataFrame([], UNIFIED_SCHEMA)


def _basic_rows(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    rows = jobs.basic_rows(raw_feeds(spark, folder, BASIC_PLATFORMS))
    return rows if rows is not None else spark.createDataFrame([], UNIFIED_SCHEMA)


# --- exchange rates ------------------------------------------------------------------


def fx_rates_prepare(spark, folder):
    configure_session(spark)
    return fxops.prepare_rates(fx_rates(spark, folder))


def _converted_full(spark, folder, keep_source=False):
    valid, _ = split_quarantine(_full_rows(spark, folder))
    return fxops.convert_full(valid, fxops.prepare_rates(fx_rates(spark, folder)), keep_source)


def fx_convert_full(spark, folder):
    return _converted_full(spark, folder)


def fx_convert_basic(spark, folder):
    rows = _basic_rows(spark, folder)
    return fxops.convert_basic(rows, fxops.prepare_rates_basic(fx_rates(spark, folder)))


def fx_coverage_report(spark, folder):
    return reports.fx_coverage(_converted_full(spark, folder, keep_source=True))


def unified_totals_full(spark, folder):
    return reports.unified_totals_full(_converted_full(spark, folder))


def unified_totals_basic(spark, folder):
    return reports.unified_totals_basic(fx_convert_basic(spark, folder))


# --- stored tables of the two profiles ---------------------------------------------


def standardize_feeds_full(spark, folder):
    return full_warehouse(spark, folder).read(jobs.UNIFIED)


def quarantine_feeds_full(spark, folder):
    return full_warehouse(spark, folder).read(jobs.QUARANTINE)


def transform_feeds_basic(spark, folder):
    return basic_warehouse(spark, folder).read(jobs.UNIFIED)


def quarantine_feeds_basic(spark, folder):
    return basic_warehouse(spark, folder).read(jobs.QUARANTINE)


def model_star_full(spark, folder):
    return star.fact_denorm(full_warehouse(spark, folder))


def model_star_basic(spark, folder):
    return star.fact_denorm(basic_warehouse(spark, folder))


def run_etl_full(spark, folder):
    """A complete fresh full-profile run; returns its view."""
    configure_session(spark)
    wh = Warehouse.create(spark, "adlake_etl")
    pipelines.run_etl_full(wh, folder)
    _LOADED[_key(spark, folder, star.FULL)] = wh
    return star.fact_denorm(wh)


def run_elt_basic(spark, folder):
    """A complete fresh basic-profile run; returns its view."""
    configure_session(spark)
    wh = Warehouse.create(spark, "adlake_elt")
    pipelines.run_elt_basic(wh, folder)
    _LOADED[_key(spark, folder, star.BASIC)] = wh
    return star.fact_denorm(wh)


def dim_platform(spark, folder):
    return full_warehouse(spark, folder).read("dim_platform")


def dim_device(spark, folder):
    return full_warehouse(spark, folder).read("dim_device")


def dim_ad_status(spark, folder):
    return full_warehouse(spark, folder).read("dim_ad_status")


def dim_account(spark, folder):
    return full_warehouse(spark, folder).read("dim_account")


def dim_time_full(spark, folder):
    return full_warehouse(spark, folder).read("dim_time")


def dim_time_basic(spark, folder):
    return basic_warehouse(spark, folder).read("dim_time")


def fact_reload(spark, folder):
    return full_warehouse(spark, folder).read(star.FACT)


def export_unified_csv(spark, folder):
    """The unified rows read back from the CSV export written by the full load."""
    wh = full_warehouse(spark, folder)
    return read_typed_csv(spark, wh.location_of(jobs.UNIFIED_CSV), UNIFIED_SCHEMA)


def clean_device_feeds(spark, folder):
    """Cleaned device feeds written into a fresh warehouse; returns the device map counts."""
    configure_session(spark)
    wh = Warehouse.create(spark, "adlake_clean")
    feeds = raw_feeds(spark, folder, DEVICE_PLATFORMS)
    return jobs.clean_device_feeds(wh, feeds)


def verify_cleaned_feeds(spark, folder):
    return quality.verify_cleaned_feeds(full_warehouse(spark, folder))


# --- reports ---------------------------------------------------------------------------


def views_by_platform_device(spark, folder):
    return reports.views_by_platform_device(full_warehouse(spark, folder))


def dashboard_views_basic(spark, folder):
    return reports.views_by_platform_device(basic_warehouse(spark, folder))


def platform_spend_summary(spark, folder):
    return reports.platform_spend_summary(full_warehouse(spark, folder))


def platform_totals(spark, folder):
    return reports.platform_totals(full_warehouse(spark, folder))


def clicks_by_month(spark, folder):
    return reports.clicks_by_month(full_warehouse(spark, folder))


def distinct_values(spark, folder):
    wh = full_warehouse(spark, folder)
    return reports.distinct_values(wh.read(jobs.UNIFIED), wh.read(jobs.QUARANTINE))


def table_preview(spark, folder):
    return reports.table_preview(model_star_full(spark, folder))


def star_join_sample(spark, folder):
    return reports.star_join_sample(full_warehouse(spark, folder))


def daily_spend_by_platform(spark, folder):
    return reports.daily_spend_by_platform(standardize_feeds_full(spark, folder))


def quarantine_rate_by_platform_day(spark, folder):
    return reports.quarantine_rate_by_platform_day(_full_rows(spark, folder))


def approx_distinct_ads_by_platform(spark, folder):
    return reports.approx_distinct_ads(standardize_feeds_full(spark, folder))


def ad_performance_report(spark, folder):
    wh = full_warehouse(spark, folder)
    return reports.ad_performance(wh, star.fact_denorm(wh))


def ad_spend_alerts(spark, folder):
    return reports.spend_alerts(model_star_full(spark, folder))


def spend_by_status_in_force(spark, folder):
    wh = full_warehouse(spark, folder)
    return reports.spend_by_status_in_force(star.fact_denorm(wh), ad_lifecycle_history(spark, folder), wh.read("dim_time"))


def delivery_change_report(spark, folder):
    """What the delivery in ``next_exports`` changes against the folder's exports."""
    tables = deliveries.split_delivery(parquet_table(spark, folder, DELIVERY))
    delivered = jobs.full_rows(deliveries.timed_feeds(tables), zone_table(spark))
    quotes = fx_rates(spark, folder)
    rates = [fxops.prepare_rates(fx) for fx in (quotes, quotes.unionByName(tables[FX_TABLE]))]
    return deliveries.delivery_changes(_full_rows(spark, folder), delivered, *rates)


def restated_ad_hours(spark, folder):
    return reports.restated_ad_hours(_full_rows(spark, folder))


def fx_quote_quality(spark, folder):
    configure_session(spark)
    return fxops.quote_quality(fx_rates(spark, folder))


def status_code_mapping(spark, folder):
    configure_session(spark)
    return audits.status_code_mapping(raw_feeds(spark, folder, FULL_PLATFORMS))


def device_code_mapping(spark, folder):
    configure_session(spark)
    return audits.device_code_mapping(raw_feeds(spark, folder, DEVICE_PLATFORMS))


def zone_resolution_audit(spark, folder):
    configure_session(spark)
    return audits.zone_resolution_audit(raw_feeds(spark, folder, audits.ZONED_PLATFORMS), zone_table(spark))


# --- checks ----------------------------------------------------------------------------


def check_row_counts(spark, folder):
    wh = full_warehouse(spark, folder)
    return quality.check_row_counts(wh.read(jobs.UNIFIED), wh.read(star.FACT), wh.read(jobs.QUARANTINE))


def check_quarantine_separation(spark, folder):
    wh = basic_warehouse(spark, folder)
    quarantined = wh.read(jobs.QUARANTINE).filter(F.col("reason") == F.lit(QUARANTINE_STATUS))
    return quality.check_quarantine_separation(wh.read(jobs.UNIFIED), quarantined)


def check_device_domain(spark, folder):
    valid, _ = split_quarantine(_full_rows(spark, folder, clean_devices=False))
    return quality.devices_outside_domain(valid)


def check_referential_integrity(spark, folder):
    return quality.check_referential_integrity(full_warehouse(spark, folder))


def check_constraints(spark, folder):
    wh = full_warehouse(spark, folder)
    tables = {t: wh.read(t) for t in ("dim_platform", "dim_time", "dim_account", "dim_ad_status", "dim_device", star.FACT)}
    return quality.check_constraints(tables)


def verify_warehouse(spark, folder):
    wh = full_warehouse(spark, folder)
    return quality.verify_warehouse(wh.read(jobs.UNIFIED), wh)


# --- star maintenance --------------------------------------------------------------


def _fresh_star(spark, folder, label):
    unified = full_warehouse(spark, folder).read(jobs.UNIFIED)
    wh = Warehouse.create(spark, label)
    star.model_star(wh, unified, star.FULL, gathered=True)
    return wh, unified


def reset_star_schema(spark, folder):
    """Load a star of its own, reset it, and report which objects remain."""
    wh, _ = _fresh_star(spark, folder, "adlake_reset")
    star.reset_star(wh)
    star.reset_star(wh)
    rows = [(name, wh.exists(name)) for name in star.RESET_DROPS + star.RESET_KEEPS]
    return spark.createDataFrame(rows, "object_name string, present boolean")


def release_quarantined_rows(spark, folder):
    """A full load of its own, whose rows with status QUARANTINED are then released; returns its view."""
    configure_session(spark)
    wh = Warehouse.create(spark, "adlake_release")
    pipelines.run_etl_full(wh, folder)
    return jobs.release_quarantined(wh, wh.read(FX_TABLE))


def rerun_star_load(spark, folder):
    """Load the same unified rows twice into a star of its own; returns its members."""
    wh, unified = _fresh_star(spark, folder, "adlake_rerun")
    star.model_star(wh, unified, star.FULL, gathered=True)
    return star.dimension_members(wh)


# --- messages and streams ------------------------------------------------------------


def publish_status_events(spark, folder):
    wh = full_warehouse(spark, folder)
    bus = new_run_folder(spark, "bus")
    publish(encode_messages(star.fact_denorm(wh)), path=bus)
    return read_published(spark, bus)


def refresh_and_publish(spark, folder):
    configure_session(spark)
    wh = Warehouse.create(spark, "adlake_publish")
    bus = new_run_folder(spark, "bus")
    pipelines.refresh_and_publish(wh, folder, bus)
    return read_published(spark, bus)


def _records(spark, folder) -> DataFrame:
    return parquet_table(spark, folder, RECORDS)


def _record_source(folder: str) -> str:
    """A file-stream source path for the exported records file."""
    return f"{folder.rstrip('/')}/{{{RECORDS}.parquet}}"


def decode_status_events(spark, folder):
    configure_session(spark)
    return decode.decode_status_events(_records(spark, folder)).select(*decode.EVENT_COLUMNS)


def monitor_status_totals(spark, folder):
    configure_session(spark)
    wh = Warehouse.create(spark, "adlake_monitor")
    stream = monitor.record_stream(spark, _record_source(folder))
    query = monitor.start_status_totals(stream, wh, "status_totals", f"{wh.location}/_checkpoints/totals")
    query.awaitTermination()
    return monitor.read_status_totals(wh, "status_totals")


def monitor_lifecycle_totals(spark, folder):
    configure_session(spark)
    wh = Warehouse.create(spark, "adlake_lifecycle")
    stream = monitor.record_stream(spark, _record_source(folder))
    lifecycle.start_lifecycle_totals(stream, wh, "lifecycle_totals", f"{wh.location}/_checkpoints/lifecycle").awaitTermination()
    return lifecycle.read_lifecycle_totals(wh, "lifecycle_totals")


def monitor_lost_messages(spark, folder):
    """Ads and times of which the two topics have different numbers of messages."""
    configure_session(spark)
    wh = Warehouse.create(spark, "adlake_balance")
    balance.start_message_counts(monitor.record_stream(spark, _record_source(folder)), wh, "message_counts", f"{wh.location}/_checkpoints/balance").awaitTermination()
    return balance.lost_messages(wh, "message_counts")


def land_status_topic(spark, folder):
    """The current state of every ad and hour after all status messages have arrived."""
    configure_session(spark)
    wh = Warehouse.create(spark, "adlake_landing")
    for query in landing.start_landing(monitor.record_stream(spark, _record_source(folder)), wh, "ad_hours", f"{wh.location}/_checkpoints"):
        query.awaitTermination()
    return landing.read_landed(wh, "ad_hours")


def ad_lifecycle_history(spark, folder):
    configure_session(spark)
    return lifecycle.lifecycle_history(_records(spark, folder))


def _latest(spark, folder) -> DataFrame:
    configure_session(spark)
    wh = Warehouse.create(spark, "adlake_latest")
    stream = monitor.record_stream(spark, _record_source(folder))
    query = monitor.start_latest_events(stream, wh, "latest_events", f"{wh.location}/_checkpoints/latest")
    query.awaitTermination()
    return monitor.read_latest_events(wh, "latest_events")


def monitor_latest_events(spark, folder):
    return _latest(spark, folder)


def monitor_recent_device_counts(spark, folder):
    return monitor.recent_device_counts(_latest(spark, folder))


def monitor_recent_views_by_platform(spark, folder):
    return monitor.recent_views_by_platform(_latest(spark, folder))


def accept(channel: str, event: str, payload: str) -> None:
    """A sender that takes every message and forwards none."""


def relay_status_events(spark, folder, sender=accept):
    """Relay the status topic to ``sender``."""
    configure_session(spark)
    wh = Warehouse.create(spark, "adlake_relay")
    stream = monitor.record_stream(spark, _record_source(folder))
    query = relay.start_relay(stream, sender, wh, "relayed_events", f"{wh.location}/_checkpoints/relay")
    query.awaitTermination()
    return relay.read_relayed(wh, "relayed_events")


def relay_event_severity(spark, folder):
    return relay.event_severity(relay_status_events(spark, folder))

