"""Platform feeds as data: one spec per export, read by a single standardizer."""

from __future__ import annotations

from dataclasses import dataclass, field

# How a feed states its hour:
#   local      wall clock in the row's zone column
#   instant    text with an offset or Z; no offset means UTC
#   date_hour  a date plus an hour count, as a wall clock in the row's zone column
LOCAL, INSTANT, DATE_HOUR = "local", "instant", "date_hour"

# What to do when a wall clock cannot be converted in its zone.
STRICT, FALLBACK = "error", "wall_clock"


@dataclass(frozen=True)
class BasicRules:
    """The basic profile's per-platform status filter and code maps."""

    rejected_statuses: tuple[str, ...]
    status_codes: dict[str, str]
    device_codes: dict[str, str]


@dataclass(frozen=True)
class FeedSpec:
    platform: str
    ad_id: str
    time: str
    time_kind: str
    impressions: str
    clicks: str
    spend: str
    currency: str
    lifecycle: str
    pipeline_status: str
    hour: str | None = None
    zone: str | None = None
    zone_policy: str | None = None
    spend_in_micros: bool = False
    video_views: str | None = None
    device: str | None = None
    basic: BasicRules | None = field(default=None, compare=False)

    @property
    def table(self) -> str:
        return f"raw_{self.platform}_ads_hourly"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.platform}_ads_hourly"


# Status codes and device spellings the basic profile maps, per platform.
META_BASIC = BasicRules(
    rejected_statuses=("QRN", "QUAR", "ERROR", "QUARANTINED"),
    status_codes={
        "VAL": "VALIDATED",
        "VALID": "VALIDATED",
        "PUB": "PUBLISHED",
        "QRN": "QUARANTINED",
        "QUAR": "QUARANTINED",
    },
    device_codes={"mobile": "mobile", "moblie": "mobile", "desktop": "desktop", "deskotp": "desktop"},
)
TIKTOK_BASIC = BasicRules(
    rejected_statuses=("QRN", "QUAR", "ERROR"),
    status_codes={"VAL": "VALIDATED", "VALID": "VALIDATED"},
    device_codes={
        "phone": "mobile",
        "ph0ne": "mobile",
        "mobile": "mobile",
        "tablet": "tablet",
        "desktop": "desktop",
    },
)
YOUTUBE_BASIC = BasicRules(
    rejected_statuses=("QRN", "QUAR", "ERROR"),
    status_codes={"VAL": "VALIDATED", "VALID": "VALIDATED"},
    device_codes={
        "mobile": "mobile",
        "mobil": "mobile",
        "desktop": "desktop",
        "tablet": "tablet",
        "tv": "tv",
    },
)

FEEDS: dict[str, FeedSpec] = {
    "meta": FeedSpec(
        platform="meta",
        ad_id="meta_ad_id",
        time="hour_start_local",
        time_kind=LOCAL,
        zone="account_timezone",
        zone_policy=STRICT,
        impressions="impressions",
        clicks="clicks_all",
        spend="spend",
        currency="currency",
        lifecycle="delivery_status",
        pipeline_status="pipeline_status",
        video_views="video_view_2s",
        device="device_platform",
        basic=META_BASIC,
    ),
    "tiktok": FeedSpec(
        platform="tiktok",
        ad_id="ad_id",
        time="stat_time_hour",
        time_kind=INSTANT,
        impressions="impressions",
        clicks="clicks",
        spend="cost",
        currency="currency_code",
        lifecycle="ad_status",
        pipeline_status="pipe_state",
        video_views="views_2s",
        device="device_type",
        basic=TIKTOK_BASIC,
    ),
    "x": FeedSpec(
        platform="x",
        ad_id="promoted_tweet_id",
        time="hourly_timestamp_utc",
        time_kind=INSTANT,
        impressions="impressions",
        clicks="clicks",
        spend="billed_charge_local_micro",
        spend_in_micros=True,
        currency="currency_code",
        lifecycle="entity_status",
        pipeline_status="pipe_status",
    ),
    "linkedin": FeedSpec(
        platform="linkedin",
        ad_id="creative",
        time="timeRange_start_utc",
        time_kind=INSTANT,
        impressions="impressions",
        clicks="clicks",
        spend="spend_local",
        currency="currency_code",
        lifecycle="lifecycle_status",
        pipeline_status="pipeline_status",
        video_views="video_views",
    ),
    "snapchat": FeedSpec(
        platform="snapchat",
        ad_id="ad_id",
        time="start_time_utc",
        time_kind=INSTANT,
        impressions="impressions",
        clicks="swipes",
        spend="spend",
        currency="currency_code",
        lifecycle="delivery_status",
        pipeline_status="pipeline_status",
        video_views="video_views",
    ),
    "pinterest": FeedSpec(
        platform="pinterest",
        ad_id="pin_id",
        time="date",
        hour="hour",
        time_kind=DATE_HOUR,
        zone="timezone",
        zone_policy=FALLBACK,
        impressions="impressions",
        clicks="clicks",
        spend="spend",
        currency="currency_code",
        lifecycle="ad_state",
        pipeline_status="pipeline_status",
    ),
    "youtube": FeedSpec(
        platform="youtube",
        ad_id="ad_id",
        time="segments_date",
        hour="segments_hour",
        time_kind=DATE_HOUR,
        zone="account_tz",
        zone_policy=FALLBACK,
        impressions="impressions",
        clicks="clicks",
        spend="cost_micros",
        spend_in_micros=True,
        currency="currency_code",
        lifecycle="primary_status",
        pipeline_status="pipeline_status",
        video_views="views",
        device="device_category",
        basic=YOUTUBE_BASIC,
    ),
}

FULL_PLATFORMS = ("meta", "tiktok", "x", "linkedin", "snapchat", "pinterest", "youtube")
BASIC_PLATFORMS = ("meta", "tiktok", "youtube")
DEVICE_PLATFORMS = ("meta", "tiktok", "youtube")
