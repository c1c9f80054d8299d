"""Changing a loaded warehouse: releasing quarantined rows and backfilling exchange rates."""

import datetime as dt
from decimal import Decimal

import pytest

from adlake.operators import reports, star
from adlake.plans import jobs
from adlake.schemas import FX_TABLE
from adlake.sources import warehouse
from adlake.sources.warehouse import Warehouse

FEED = "meta_ad_id string, account_timezone string, hour_start_local string, impressions bigint, clicks_all bigint, spend double, currency string, delivery_status string, pipeline_status string, video_view_2s bigint, device_platform string"
QUOTES = "fx_hour_utc timestamp_ntz, quote_currency string, rate decimal(18,8)"


def meta_feed(spark, *data):
    """Exported rows from (ad, local time, spend, currency, pipeline status)."""
    return spark.createDataFrame([(a, "UTC", t, 1, 1, s, c, "ACTIVE", p, 0, "tv") for a, t, s, c, p in data], FEED)


def quotes(spark, *data):
    return spark.createDataFrame([(dt.datetime(2024, 1, d, 5), c, Decimal(r)) for d, c, r in data], QUOTES)


def loaded(spark, name, feed, rates):
    wh = Warehouse.create(spark, name)
    wh.replace(FX_TABLE, rates)
    jobs.standardize_feeds_full(wh, {"meta": feed}, rates, export_csv=False)
    jobs.model_star(wh, "full")
    return wh


def spends(rows):
    return sorted((r.ad_id, r.timestamp_utc.day, float(r.spend), r.currency, r.pipeline_status) for r in rows.collect())


@pytest.mark.parametrize("interrupted", [False, True])
def test_released_rows_move_once(spark, monkeypatch, interrupted):
    rates = quotes(spark, (1, "EUR", "0.5"))
    held, error = ("b", "2024-01-01 05:00:00", 3.0, "EUR", "QRN"), ("c", "2024-01-02 05:00:00", 1.0, "USD", "ERROR")
    wh = loaded(spark, "test_release", meta_feed(spark, ("a", "2024-01-01 05:00:00", 1.0, "USD", "VAL"), held, held, error), rates)
    if interrupted:  # after the unified rows have changed, before the quarantined ones have
        point = Warehouse._point_days
        order = []

        def fail_second(self, table, *args):
            order.append(table)
            if len(order) == 2:
                raise RuntimeError("lost the catalog")
            point(self, table, *args)

        monkeypatch.setattr(Warehouse, "_point_days", fail_second)
        with pytest.raises(RuntimeError, match="lost the catalog"):
            jobs.release_quarantined(wh, rates)
        monkeypatch.setattr(Warehouse, "_point_days", point)
    for _ in range(2):  # releasing again changes nothing
        view = jobs.release_quarantined(wh, rates)
        assert spends(view) == spends(wh.read(jobs.UNIFIED)) == [("a", 1, 1.0, "USD", "VALIDATED"), *[("b", 1, 6.0, "USD", "VALIDATED")] * 2]
        assert [r.ad_id for r in wh.read(jobs.QUARANTINE).collect()] == ["c"]


def test_late_rates_correct_stored_spend_once(spark):
    early = quotes(spark, (1, "EUR", "0.5"), (2, "EUR", "0.5"))
    feed = meta_feed(
        spark,
        ("a", "2024-01-01 05:00:00", 1.0, "EUR", "VAL"),
        ("a", "2024-01-02 05:00:00", 1.0, "EUR", "VAL"),
        ("b", "2024-01-03 05:00:00", 8.0, "GBP", "VAL"),
        ("b", "2024-01-03 05:00:00", 8.0, "GBP", "VAL"),
        ("b", "2024-01-03 05:00:00", 8.0, "USD", "VAL"),
        ("c", "2024-01-03 05:00:00", 8.0, "GBP", "ERROR"),
    )
    wh = loaded(spark, "test_backfill", feed, early)
    everything = quotes(spark, (1, "EUR", "0.5"), (2, "EUR", "0.25"), (3, "GBP", "2"))
    members = sorted(star.dimension_members(wh).collect())
    got = sorted((r.ad_id, r.source_currency, float(r.rate), float(r.spend_before), float(r.spend_after)) for r in jobs.backfill_rates(wh, {"meta": feed}, everything).collect())
    assert got == [("a", "EUR", 0.25, 2.0, 4.0), ("b", "GBP", 2.0, 8.0, 4.0), ("b", "GBP", 2.0, 8.0, 4.0)]
    fresh = loaded(spark, "test_backfill_fresh", feed, everything)
    assert jobs.backfill_rates(wh, {"meta": feed}, everything).count() == 0
    assert spends(star.fact_denorm(wh)) == spends(wh.read(jobs.UNIFIED)) == spends(star.fact_denorm(fresh))
    assert sorted(star.dimension_members(wh).collect()) == members


def test_spend_goes_to_the_status_of_its_own_hour(spark):
    hour = lambda d, h=0: dt.datetime(2024, 1, d, h)
    view = spark.createDataFrame(
        [("meta", ad, at, 1, 2, Decimal(spend)) for ad, at, spend in [("a", hour(1), 1), ("a", hour(2), 2), ("a", hour(2, 5), 4), ("a", hour(9), 8), ("a", hour(9), 8), ("b", hour(2), 16)]],
        "platform string, ad_id string, timestamp_utc timestamp_ntz, impressions bigint, clicks bigint, spend decimal(18,6)",
    )
    history = spark.createDataFrame(
        [("a", "ACTIVE", hour(1, 1), hour(2, 5)), ("a", None, hour(2, 5), hour(3)), ("a", "ENDED", hour(3), None), ("c", "ACTIVE", dt.datetime(1, 1, 1), None)],
        "ad_id string, lifecycle_status string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    got = {tuple(r)[1:5] + (int(r.spend_usd),) for r in reports.spend_by_status_in_force(view, history, view).collect()}
    assert got == {(False, None, 2, 2, 17), (True, "ACTIVE", 1, 1, 2), (True, None, 1, 1, 4), (True, "ENDED", 2, 1, 16)}


def test_long_periods_are_not_broadcast(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    view = spark.createDataFrame([("meta", "a", at, 1, 2, Decimal(1))], "platform string, ad_id string, timestamp_utc timestamp_ntz, impressions bigint, clicks bigint, spend decimal(18,6)")
    history = [("a", "ACTIVE", at, None)]
    spark.createDataFrame(history, "ad_id string, lifecycle_status string, valid_from timestamp_ntz, valid_to timestamp_ntz").write.parquet(f"{tmp_path}/history")
    history = spark.read.parquet(f"{tmp_path}/history")
    joined = reports.spend_by_status_in_force(view, history, view)
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_a_release_writes_rows_as_they_are_read(spark, monkeypatch):
    rates = quotes(spark, (1, "EUR", "0.5"))
    feed = meta_feed(spark, ("a", "2024-01-01 05:00:00", 1.0, "USD", "VAL"), ("b", "2024-01-01 05:00:00", 3.0, "EUR", "QRN"))
    wh = loaded(spark, "test_release_as_read", feed, rates)
    monkeypatch.setattr(warehouse, "dealt_by_day", None)  # no rows are dealt anew
    view = jobs.release_quarantined(wh, rates)
    assert spends(view) == [("a", 1, 1.0, "USD", "VALIDATED"), ("b", 1, 6.0, "USD", "VALIDATED")]


def test_a_backfill_standardizes_only_rows_near_the_changed_quotes(spark, monkeypatch):
    early = quotes(spark, (1, "EUR", "0.5"))
    far = [(f"far{d}", f"2024-01-{d:02} 05:00:00", 1.0, "EUR", "VAL") for d in (1, 20, 28)]
    # 2024-01-10 05:00 in UTC, from both ends of the range of time zones
    zoned = [("east", "Pacific/Kiritimati", "2024-01-10 19:00:00"), ("west", "Pacific/Pago_Pago", "2024-01-09 18:59:59")]
    feed = meta_feed(spark, *far).union(spark.createDataFrame([(a, z, t, 1, 1, 1.0, "EUR", "ACTIVE", "VAL", 0, "tv") for a, z, t in zoned], FEED))
    wh = loaded(spark, "test_backfill_near", feed, early)
    standardized, full_rows = [], jobs.full_rows
    monkeypatch.setattr(jobs, "full_rows", lambda feeds, *args: standardized.extend(feeds.values()) or full_rows(feeds, *args))
    changed = jobs.backfill_rates(wh, {"meta": feed}, quotes(spark, (1, "EUR", "0.5"), (10, "EUR", "0.25")))
    assert sorted((r.ad_id, float(r.spend_after)) for r in changed.collect()) == [("east", 4.0), ("west", 4.0)]
    assert sorted(r.meta_ad_id for r in standardized[0].collect()) == ["east", "west"]
