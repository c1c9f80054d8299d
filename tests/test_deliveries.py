"""Later deliveries: what they change, and merging them."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adlake.operators import deliveries, star
from adlake.plans import jobs, pipelines
from adlake.schemas import UNIFIED_SCHEMA
from adlake.session import new_run_folder
from adlake.sources.warehouse import Warehouse
from adlake.streaming.messages import read_published

RATES = "fx_hour_utc timestamp_ntz, quote_currency string, rate decimal(18,8), quotes bigint"


def rows(spark, *data):
    """Standardized rows from (ad, hour, clicks, spend, pipeline status)."""
    full = [(a, "meta", dt.datetime(2024, 1, 7, h), 1, c, Decimal(s), "USD", p, "ACTIVE", 0, "tv") for a, h, c, s, p in data]
    return spark.createDataFrame(full, UNIFIED_SCHEMA)


def test_changes_count_new_restated_and_unchanged_hours(spark):
    same, copies = ("a", 1, 1, "1", "VALIDATED"), ("b", 1, 1, "2", "VALIDATED")
    earlier = rows(spark, same, copies, copies, ("c", 1, 1, "4", "VALIDATED"), ("gone", 1, 1, "8", "VALIDATED"))
    delivered = rows(spark, same, copies, ("c", 1, 1, "4", "QUARANTINED"), ("d", 2, 1, "16", "VALIDATED"), ("d", 2, 1, "16", "VALIDATED"))
    rates = spark.createDataFrame([], RATES)
    (got,) = deliveries.delivery_changes(earlier, delivered, rates, rates).collect()
    assert (got.new_ad_hours, got.restated_ad_hours, got.unchanged_ad_hours) == (1, 2, 1)
    assert (got.spend_before_usd, got.spend_after_usd) == (Decimal(9), Decimal(35))


def test_restating_twice_changes_nothing(spark):
    earlier = rows(spark, ("a", 1, 1, "1", "VALIDATED"), ("a", 1, 2, "1", "VALIDATED"), ("a", 2, 3, "1", "VALIDATED"))
    delivered = rows(spark, ("a", 1, 9, "1", "VALIDATED"), ("a", 1, 9, "1", "VALIDATED"), ("b", 1, 7, "1", "QUARANTINED"))
    valid = delivered.filter(F.col("pipeline_status") == "VALIDATED")
    once = deliveries.restate(earlier, delivered, valid)
    assert sorted(r.clicks for r in once.collect()) == [3, 9, 9]
    assert sorted(deliveries.restate(once, delivered, valid).collect()) == sorted(once.collect())


FEED = "meta_ad_id string, account_timezone string, hour_start_local string, impressions bigint, clicks_all bigint, spend double, currency string, delivery_status string, pipeline_status string, video_view_2s bigint, device_platform string"
QUOTES = "fx_hour_utc timestamp_ntz, quote_currency string, rate decimal(18,8)"


def meta_feed(spark, *data):
    """Exported rows from (ad, local time, clicks, pipeline status)."""
    return spark.createDataFrame([(a, "UTC", t, 1, c, 1.0, "USD", "ACTIVE", p, 0, "tv") for a, t, c, p in data], FEED)


def files_by_day(wh, table):
    days = wh.spark.table(wh.name(table)).select("stored_day", F.input_file_name().alias("file")).distinct().collect()
    return {day: {r.file for r in days if r.stored_day == day} for day in {r.stored_day for r in days}}


def test_a_delivery_rewrites_its_days_only(spark):
    wh, rates = Warehouse.create(spark, "test_days"), spark.createDataFrame([], QUOTES)
    first = meta_feed(
        spark, ("a", "2024-01-01 05:00:00", 1, "VAL"), ("a", "2024-01-02 05:00:00", 2, "VAL"), ("b", "2024-01-02 06:00:00", 3, "VAL"), ("c", "2024-01-03 05:00:00", 4, "QRN")
    )
    jobs.standardize_feeds_full(wh, {"meta": first}, rates, export_csv=False)
    jobs.model_star(wh, "full")
    tables = (jobs.UNIFIED, star.FACT, jobs.QUARANTINE)
    before, members = {t: files_by_day(wh, t) for t in tables}, sorted(star.dimension_members(wh).collect())
    delivery = {
        "raw_meta_ads_hourly": meta_feed(spark, ("a", "2024-01-02 05:00:00", 20, "VAL"), ("c", "2024-01-03 05:00:00", 40, "VAL"), ("d", "2024-01-04 05:00:00", 5, "VAL"))
    }
    for _ in range(2):  # loading it again changes nothing
        view = jobs.load_delivery(wh, delivery, rates)
        assert sorted((r.ad_id, r.clicks) for r in view.collect()) == [("a", 1), ("a", 20), ("b", 3), ("c", 40), ("d", 5)]
        assert wh.read(jobs.QUARANTINE).count() == 0
        facts = wh.read(star.FACT)
        assert facts.count() == facts.select("fact_id").distinct().count() == 5
    after = {t: files_by_day(wh, t) for t in tables}
    for table in (jobs.UNIFIED, star.FACT):
        assert after[table]["2024-01-01"] == before[table]["2024-01-01"]
        assert after[table]["2024-01-02"].isdisjoint(before[table]["2024-01-02"])
        assert set(after[table]) == {"2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"}
    assert set(members) <= set(star.dimension_members(wh).collect())


def test_a_delivery_that_fails_leaves_all_days(spark):
    wh, rates = Warehouse.create(spark, "test_days_fail"), spark.createDataFrame([], QUOTES)
    jobs.standardize_feeds_full(wh, {"meta": meta_feed(spark, ("a", "2024-01-01 05:00:00", 1, "VAL"))}, rates, export_csv=False)
    jobs.model_star(wh, "full")
    bad = meta_feed(spark, ("a", "2024-01-01 05:00:00", 9, "VAL")).withColumn("account_timezone", F.lit("Nowhere/City"))
    with pytest.raises(Exception, match="cannot convert"):
        jobs.load_delivery(wh, {"raw_meta_ads_hourly": bad}, rates)
    assert [r.clicks for r in star.fact_denorm(wh).collect()] == [r.clicks for r in wh.read(jobs.UNIFIED).collect()] == [1]


DAY1, DAY2, DAY3 = (f"2024-01-0{d} 05:00:00" for d in (1, 2, 3))


def loaded(spark, label, *first):
    """A warehouse with one meta feed, and a function that loads later meta exports into it."""
    wh, rates = Warehouse.create(spark, label), spark.createDataFrame([], QUOTES)
    jobs.standardize_feeds_full(wh, {"meta": meta_feed(spark, *first)}, rates, export_csv=False)
    jobs.model_star(wh, "full")
    return wh, lambda name, *rows: jobs.load_delivery(wh, {"raw_meta_ads_hourly": meta_feed(spark, *rows)}, rates, name)


def stored(wh):
    """Ads and clicks in the view and in quarantine."""
    return tuple(sorted((r.ad_id, r.clicks) for r in t.collect()) for t in (star.fact_denorm(wh), wh.read(jobs.QUARANTINE)))


def test_a_withdrawn_export_gives_back_what_it_replaced(spark):
    first = [("a", DAY1, 1, "VAL"), ("a", DAY1, 1, "VAL"), ("b", DAY2, 2, "QRN"), ("c", DAY2, 3, "VAL"), (None, DAY2, 4, "VAL")]
    wh, load = loaded(spark, "test_withdraw", *first)
    before, members = stored(wh), set(star.dimension_members(wh).collect())
    faulty = [("a", DAY1, 10, "QRN"), ("b", DAY2, 20, "VAL"), (None, DAY2, 40, "VAL"), ("new", DAY3, 50, "VAL")]
    for _ in range(2):  # loaded twice, it still gives back the first rows
        load("faulty", *faulty)
    assert stored(wh) == ([("None", 40), ("b", 20), ("c", 3), ("new", 50)], [("a", 10)])
    assert members < set(star.dimension_members(wh).collect())
    for _ in range(2):  # withdrawing again changes nothing
        jobs.withdraw_export(wh, "meta", "faulty")
        assert stored(wh) == before
    load("faulty", ("a", DAY1, 7, "VAL"))
    assert stored(wh) == ([("None", 4), ("a", 7), ("c", 3)], [("b", 2)])
    jobs.withdraw_export(wh, "meta", "faulty")
    assert stored(wh) == before


def test_an_export_is_not_withdrawn_under_a_later_one_or_without_its_replaced_rows(spark):
    wh, load = loaded(spark, "test_refuse", ("a", DAY1, 1, "VAL"), ("b", DAY2, 2, "VAL"))
    load("one", ("a", DAY1, 10, "VAL"), ("b", DAY2, 20, "VAL"))
    load("two", ("b", DAY2, 200, "VAL"))
    with pytest.raises(ValueError, match="later delivery"):
        jobs.withdraw_export(wh, "meta", "one")
    assert stored(wh)[0] == [("a", 10), ("b", 200)]
    jobs.withdraw_export(wh, "meta", "two")
    assert stored(wh)[0] == [("a", 10), ("b", 20)]
    wh.sql(f"ALTER TABLE {wh.name(jobs.REPLACED)} DROP PARTITION (stored_day = '2024-01-01')")
    with pytest.raises(LookupError, match="gone"):
        jobs.withdraw_export(wh, "meta", "one")
    assert stored(wh)[0] == [("a", 10), ("b", 20)]


def test_only_changed_ad_hours_are_published(spark):
    first = [("same", DAY1, 1, "VAL"), ("fewer", DAY1, 2, "VAL"), ("fewer", DAY1, 2, "VAL"), ("held", DAY2, 3, "VAL"), ("other", DAY2, 4, "VAL"), ("bad", DAY2, 5, "QRN")]
    wh, load = loaded(spark, "test_changes", *first)
    delivery = [("same", DAY1, 1, "VAL"), ("fewer", DAY1, 2, "VAL"), ("held", DAY2, 3, "QRN"), ("new", DAY3, 6, "VAL"), ("new", DAY3, 6, "VAL"), ("bad", DAY2, 7, "QRN")]
    load("next", *delivery)
    with pytest.raises(ValueError, match="needs a path"):
        pipelines.publish_changes(wh)  # fails to send, so the next call does
    bus = new_run_folder(spark, "bus")
    sent = pipelines.publish_changes(wh, bus)
    assert sorted((r.ad_id, r.clicks) for r in sent.collect()) == [("fewer", 2), ("held", 3), ("new", 6), ("new", 6)]
    assert sorted((r.topic, bytes(r.key).decode()) for r in read_published(spark, bus).collect()) == [
        (topic, ad) for topic in ("ad_lifecycle_events", "ad_pipeline_status") for ad in ("fewer", "held", "new", "new")
    ]
    load("next", *delivery)
    assert pipelines.publish_changes(wh, bus).isEmpty()
    jobs.withdraw_export(wh, "meta", "next")
    assert sorted((r.ad_id, r.clicks) for r in pipelines.publish_changes(wh, bus).collect()) == [("fewer", 2), ("fewer", 2), ("held", 3)]
