"""Hand-written edge cases for the column rules and the two standardizers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adlake.functions.devices import canonical_device
from adlake.functions.money import divide_half_up, micros_to_money
from adlake.functions.status import normalize_currency, normalize_status
from adlake.functions.times import date_plus_hour, iso_text, parse_instant
from adlake.functions.zones import zone_table
from adlake.operators import fx as fxops
from adlake.operators.standardize import basic_rejects, standardize_basic, standardize_full
from adlake.specs import FEEDS


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, want",
    [
        (" val ", "VALIDATED"),
        ("\tVAL", "VALIDATED"),
        ("VALIDATED ", "VALIDATED"),
        ("valid", "VALIDATED"),
        ("pub", "PUBLISHED"),
        ("recv", "RECEIVED"),
        ("ENR", "ENRICHED"),
        ("Qrn", "QUARANTINED"),
        ("QUAR", "QUARANTINED"),
        ("error", "ERROR"),
        ("NEW", "NEW"),
        (None, "NONE"),
    ],
)
def test_status_normalization(spark, raw, want):
    assert one(spark, normalize_status(F.col("v")), raw) == want


@pytest.mark.parametrize(
    "raw, want",
    [
        ("Moblie", "mobile"),
        (" mobile ", "mobile"),
        (" desktop", "desktop"),
        ("ph0ne", "mobile"),
        ("PHONE", "mobile"),
        ("mobil", "mobile"),
        ("DESKOTP", "desktop"),
        ("TV", "tv"),
        ("CONNECTED_TV", "unknown"),
        ("mobile_app", "unknown"),
        ("PC", "unknown"),
        ("Móvil", "unknown"),
        (None, "unknown"),
    ],
)
def test_canonical_device(spark, raw, want):
    assert one(spark, canonical_device(F.col("v")), raw) == want


def test_currency_normalization(spark):
    assert one(spark, normalize_currency(F.col("v")), " eur") == "EUR"
    assert one(spark, normalize_currency(F.col("v")), None) == "NONE"


def test_micros_and_half_up_division(spark):
    assert one(spark, micros_to_money(F.col("v")), 1234567, "v bigint") == Decimal("1.234567")
    df = spark.createDataFrame(
        [(Decimal("112"), Decimal("56")), (Decimal("1"), Decimal("3")), (Decimal("0.000005"), Decimal("2"))],
        "s decimal(18,6), r decimal(18,8)",
    )
    got = [r[0] for r in df.select(divide_half_up(F.col("s"), F.col("r"))).collect()]
    assert got == [Decimal("2.000000"), Decimal("0.333333"), Decimal("0.000003")]


def test_time_parsing(spark):
    assert one(spark, parse_instant(F.col("v")), "2024-01-01T08:00:00+08:00") == dt.datetime(2024, 1, 1, 0, 0)
    assert one(spark, parse_instant(F.col("v")), "2024-03-11T16:00:00.000-08:00") == dt.datetime(2024, 3, 12, 0, 0)
    df = spark.createDataFrame([("2024-01-01", 25)], "d string, h bigint")
    assert df.select(date_plus_hour(F.col("d"), F.col("h"))).first()[0] == dt.datetime(2024, 1, 2, 1, 0)


def test_iso_text_fraction_only_when_non_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 8, 0),), (dt.datetime(2024, 1, 1, 8, 0, 0, 500),)], "t timestamp_ntz"
    )
    assert [r[0] for r in df.select(iso_text(F.col("t"))).collect()] == [
        "2024-01-01T08:00:00",
        "2024-01-01T08:00:00.000500",
    ]


YOUTUBE_DDL = (
    "ad_id string, segments_date string, segments_hour bigint, account_tz string, impressions bigint, "
    "clicks bigint, cost_micros bigint, currency_code string, primary_status string, pipeline_status string, "
    "views bigint, device_category string"
)


def youtube_row(date, hour, tz, **kw):
    base = dict(
        ad_id="a1", segments_date=date, segments_hour=hour, account_tz=tz, impressions=1, clicks=1,
        cost_micros=1234567, currency_code="USD", primary_status="ELIGIBLE", pipeline_status="VAL",
        views=1, device_category="mobile",
    )
    base.update(kw)
    return tuple(base[c.split()[0]] for c in YOUTUBE_DDL.split(", "))


def test_youtube_zone_rules(spark):
    rows = [
        youtube_row("2024-01-01", 9, " Asia/Tokyo "),
        youtube_row("2024-01-01", 8, "Asia/Kolkata"),
        youtube_row("2024-03-10", 2, "America/New_York"),  # DST gap: wall clock kept
        youtube_row("2024-11-03", 1, "America/New_York"),  # DST overlap: wall clock kept
        youtube_row("2024-01-01", 25, "UTC"),
        youtube_row("2024-01-01", 5, "Mars/Olympus"),
        youtube_row("2024-01-01", 5, "nan"),
        youtube_row("2024-01-01", 5, None),
    ]
    df = spark.createDataFrame(rows, YOUTUBE_DDL)
    out = standardize_full(df, FEEDS["youtube"], zone_table(spark)).collect()
    assert [r.timestamp_utc for r in out] == [
        dt.datetime(2024, 1, 1, 0, 0),
        dt.datetime(2024, 1, 1, 2, 30),
        dt.datetime(2024, 3, 10, 2, 0),
        dt.datetime(2024, 11, 3, 1, 0),
        dt.datetime(2024, 1, 2, 1, 0),
        dt.datetime(2024, 1, 1, 5, 0),
        dt.datetime(2024, 1, 1, 5, 0),
        dt.datetime(2024, 1, 1, 5, 0),
    ]
    assert out[0].spend == Decimal("1.234567")
    assert out[0].pipeline_status == "VALIDATED"


def test_pinterest_does_not_trim_its_zone(spark):
    ddl = (
        "pin_id string, date string, hour bigint, timezone string, impressions bigint, clicks bigint, "
        "spend double, currency_code string, ad_state string, pipeline_status string"
    )
    rows = [
        ("p", "2024-01-01", 9, " Asia/Tokyo ", None, 2, 1.5, "usd", "ACTIVE", None),
        ("p", "2024-01-01", 9, "Asia/Tokyo", 3, None, None, None, "ACTIVE", "qrn"),
        ("p", "2024-01-01", 9, "PST", 3, 1, 1.0, "USD", "ACTIVE", "VAL"),
    ]
    out = standardize_full(spark.createDataFrame(rows, ddl), FEEDS["pinterest"], zone_table(spark)).collect()
    assert [r.timestamp_utc.hour for r in out] == [9, 0, 9]
    assert (out[0].impressions, out[0].currency, out[0].pipeline_status) == (0, "USD", "NONE")
    assert (out[1].clicks, out[1].spend, out[1].currency, out[1].pipeline_status) == (0, Decimal("0E-6"), "NONE", "QUARANTINED")
    assert out[0].video_views == 0 and out[0].device_type == "unknown"


META_DDL = (
    "meta_ad_id string, ad_name string, account_timezone string, hour_start_local string, impressions bigint, "
    "clicks_all bigint, spend double, currency string, delivery_status string, pipeline_status string, "
    "video_view_2s bigint, device_platform string"
)


def test_meta_full_and_basic(spark):
    rows = [
        ("m1", "n", "Asai/Manila", "2024-01-01 08:00:00", 10, None, 1.25, "PHP", "ACTIVE", " val ", 3, "phone"),
        (None, "n", None, "2024-01-01 08:00:00", 10, 2, 1.25, "USD", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, META_DDL)
    full = standardize_full(df, FEEDS["meta"], zone_table(spark)).collect()
    assert full[0].timestamp_utc == dt.datetime(2024, 1, 1, 0, 0)
    assert (full[0].clicks, full[0].device_type, full[0].pipeline_status) == (0, "mobile", "VALIDATED")
    assert (full[1].ad_id, full[1].pipeline_status, full[1].video_views) == ("None", "NONE", 0)
    basic = standardize_basic(df, FEEDS["meta"]).collect()
    assert len(basic) == 1
    assert (basic[0].timestamp_utc, basic[0].clicks, basic[0].pipeline_status, basic[0].device_type) == (
        dt.datetime(2024, 1, 1, 8, 0), None, " VAL ", "unknown"
    )
    rejected = basic_rejects(df, FEEDS["meta"]).collect()
    assert [r.reason for r in rejected] == ["missing_ad_id"]


def test_meta_unknown_zone_fails(spark):
    rows = [("m1", "n", "Nowhere/City", "2024-01-01 08:00:00", 1, 1, 1.0, "USD", "A", "VAL", 1, "mobile")]
    df = spark.createDataFrame(rows, META_DDL)
    with pytest.raises(Exception, match="cannot convert"):
        standardize_full(df, FEEDS["meta"], zone_table(spark)).collect()


def test_tiktok_basic_keeps_quarantined_and_pub(spark):
    ddl = (
        "ad_id string, stat_time_hour string, timezone_offset string, impressions bigint, clicks bigint, "
        "cost double, currency_code string, ad_status string, pipe_state string, views_2s bigint, device_type string"
    )
    rows = [
        ("t", "2024-01-01T08:00:00+08:00", "+08:00", 1, 1, 1.0, "USD", "OK", "QUARANTINED", 1, "tv"),
        ("t", "2024-01-01 08:00:00", None, 1, 1, 1.0, "USD", "OK", "PUB", 1, "phone"),
        ("t", "2024-01-01 08:00:00", None, 1, 1, 1.0, "USD", "OK", "qrn", 1, "phone"),
    ]
    df = spark.createDataFrame(rows, ddl)
    basic = standardize_basic(df, FEEDS["tiktok"]).collect()
    assert [(r.pipeline_status, r.device_type, r.timestamp_utc.hour) for r in basic] == [
        ("QUARANTINED", "unknown", 8),
        ("PUB", "mobile", 8),
    ]
    full = standardize_full(df, FEEDS["tiktok"], zone_table(spark)).collect()
    assert [(r.pipeline_status, r.device_type, r.timestamp_utc.hour) for r in full] == [
        ("QUARANTINED", "tv", 0),
        ("PUBLISHED", "mobile", 8),
        ("QUARANTINED", "mobile", 8),
    ]


def fx_table(spark, rows):
    return spark.createDataFrame(rows, "fx_hour_utc timestamp_ntz, quote_currency string, rate decimal(18,8)")


def unified(spark, rows):
    from adlake.schemas import UNIFIED_SCHEMA

    return spark.createDataFrame(rows, UNIFIED_SCHEMA)


def urow(ts, spend, currency):
    return ("a", "meta", ts, 1, 1, Decimal(spend), currency, "VALIDATED", "ACTIVE", 1, "mobile")


def test_fx_full_rules(spark):
    h8 = dt.datetime(2024, 1, 1, 8)
    fx = fx_table(
        spark,
        [
            (h8, "PHP", Decimal(56)),
            (h8, " php", Decimal(50)),  # a second quote for the same key: the larger wins
            (dt.datetime(2024, 1, 1, 8, 15), "EUR", Decimal("0.5")),  # :15 quotes never match
            (h8, "JPY", Decimal(0)),
            (h8, "GBP", None),
        ],
    )
    rows = unified(
        spark,
        [
            urow(dt.datetime(2024, 1, 1, 8, 30), "112", "PHP"),
            urow(h8, "112", "EUR"),
            urow(h8, "112", "JPY"),
            urow(h8, "112", "GBP"),
            urow(h8, "112", "USD"),
        ],
    )
    out = fxops.convert_full(rows, fxops.prepare_rates(fx)).collect()
    assert [(r.spend, r.currency, r.fx_status) for r in out] == [
        (Decimal("2.000000"), "USD", "converted"),
        (Decimal("112.000000"), "USD", "no_rate"),
        (Decimal("112.000000"), "USD", "zero_rate"),
        (Decimal("112.000000"), "USD", "no_rate"),
        (Decimal("112.000000"), "USD", "usd"),
    ]


def test_fx_basic_rules(spark):
    h8 = dt.datetime(2024, 1, 1, 8)
    fx = fx_table(
        spark,
        [
            (h8, "PHP", Decimal(50)),
            (dt.datetime(2024, 1, 1, 8, 15), "PHP", Decimal(56)),  # latest quote in the hour wins
            (h8, "GBP", None),
            (h8, "JPY", Decimal(0)),
        ],
    )
    rows = unified(
        spark,
        [urow(h8, "112", "PHP"), urow(h8, "112", " php"), urow(h8, "112", "GBP"), urow(h8, "112", "JPY")],
    )
    out = fxops.convert_basic(rows, fxops.prepare_rates_basic(fx)).collect()
    assert [(r.spend, r.currency, r.fx_status) for r in out] == [
        (Decimal("2.000000"), "USD", "converted"),
        (Decimal("112.000000"), " php", "no_rate"),
        (None, "USD", "null_rate"),
        (Decimal("112.000000"), "JPY", "no_rate"),
    ]
