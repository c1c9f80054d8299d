"""Reference SQL (DuckDB dialect) stating what each query returns, over tables
registered under their export names. Tests compare the Spark queries with it.

Shared rules are SQL fragments below, so every statement spells a rule the same
way. Money conversion uses integer micros, since DuckDB divides decimals in
floating point.
"""

from __future__ import annotations

from adlake.functions.text import PY_WHITESPACE

WS = "(" + "||".join(f"chr({ord(c)})" for c in PY_WHITESPACE) + ")"


def _trim(x: str) -> str:
    return f"trim({x}, {WS})"


def _status_full(x: str) -> str:
    s = f"coalesce({_trim(f'upper({x})')}, 'NONE')"
    return (
        f"CASE {s} WHEN 'VAL' THEN 'VALIDATED' WHEN 'VALID' THEN 'VALIDATED' "
        f"WHEN 'PUB' THEN 'PUBLISHED' WHEN 'RCV' THEN 'RECEIVED' WHEN 'RECV' THEN 'RECEIVED' "
        f"WHEN 'ENR' THEN 'ENRICHED' WHEN 'QRN' THEN 'QUARANTINED' WHEN 'QUAR' THEN 'QUARANTINED' "
        f"ELSE {s} END"
    )


def _currency_full(x: str) -> str:
    return f"coalesce({_trim(f'upper({x})')}, 'NONE')"


def _device_clean(x: str) -> str:
    d = f"lower({_trim(x)})"
    return (
        f"CASE {d} WHEN 'mobile' THEN 'mobile' WHEN 'moblie' THEN 'mobile' WHEN 'phone' THEN 'mobile' "
        f"WHEN 'ph0ne' THEN 'mobile' WHEN 'mobil' THEN 'mobile' WHEN 'desktop' THEN 'desktop' "
        f"WHEN 'deskotp' THEN 'desktop' WHEN 'tablet' THEN 'tablet' WHEN 'tv' THEN 'tv' ELSE 'unknown' END"
    )


def _money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,6))"


def _micros(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(18,6))"


def _instant(x: str) -> str:
    """Text with Z or an offset as that instant, text without one as UTC, whatever
    the session's zone."""
    explicit = f"CASE WHEN regexp_matches({x}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') THEN {x} ELSE {x} || '+00:00' END"
    return f"timezone('UTC', CAST({explicit} AS TIMESTAMPTZ))"


def _date_hour(d: str, h: str) -> str:
    return f"(CAST({d} AS DATE) + to_hours(CAST({h} AS BIGINT)))"


def _half_up(spend: str, rate: str) -> str:
    m = f"CAST(CAST({spend} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    q = f"CAST(CAST({rate} AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"
    two, scale = "CAST(2 AS HUGEINT)", "CAST(100000000 AS HUGEINT)"
    quotient = f"({two} * {m} * {scale} + {q}) // ({two} * {q})"
    return f"CAST(CAST({quotient} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6))"


# IANA names as the exports' Python tooling accepts them: ICU's list without the
# legacy three-letter aliases, except those that are real tz database names.
ZONES = (
    "zones AS (SELECT lower(name) AS zone_key, min(name) AS zone_name FROM pg_timezone_names() "
    "WHERE NOT (regexp_full_match(name, '[A-Z]{3}') "
    "AND name NOT IN ('EST','MST','HST','UTC','UCT','GMT','CET','EET','MET','WET','PRC','ROK')) "
    "AND name <> 'ROC' GROUP BY 1)"
)


def _local(zone: str, t: str) -> str:
    return f"timezone({zone}, ({t}) AT TIME ZONE 'UTC')"


def _localized(src: str, wall: str, utc_rule: str, zone_text: str, alias: str) -> str:
    """A CTE adding _wall, _outcome and _utc to ``src`` (the candidate-instant rule)."""
    z = "z.zone_name"
    c1 = f"(_wall - ({_local(z, '_wall - INTERVAL 1 DAY')} - (_wall - INTERVAL 1 DAY)))"
    c2 = f"(_wall - ({_local(z, '_wall + INTERVAL 1 DAY')} - (_wall + INTERVAL 1 DAY)))"
    return f"""{alias}_in AS (
  SELECT *, {wall} AS _wall, ({utc_rule}) AS _means_utc, {zone_text} AS _zone_text FROM {src}
), {alias}_c AS (
  SELECT i.*, {z} AS _zone, {c1} AS _c1, {c2} AS _c2
  FROM {alias}_in i LEFT JOIN zones z ON NOT i._means_utc AND lower(i._zone_text) = z.zone_key
), {alias}_v AS (
  SELECT *, coalesce({_local('_zone', '_c1')} = _wall, false) AS _v1,
            coalesce({_local('_zone', '_c2')} = _wall, false) AS _v2 FROM {alias}_c
), {alias} AS (
  SELECT *,
    CASE WHEN _means_utc THEN 'utc' WHEN _zone IS NULL THEN 'bad_zone'
         WHEN _v1::INT + _v2::INT - (_v1 AND _v2 AND _c1 = _c2)::INT = 1 THEN 'converted'
         WHEN _v1::INT + _v2::INT = 0 THEN 'dst_gap' ELSE 'dst_overlap' END AS _outcome,
    CASE WHEN NOT _means_utc AND _zone IS NOT NULL
              AND _v1::INT + _v2::INT - (_v1 AND _v2 AND _c1 = _c2)::INT = 1
         THEN CASE WHEN _v1 THEN _c1 ELSE _c2 END ELSE _wall END AS _utc
  FROM {alias}_v
)"""


META_ZONE_RULE = ("account_timezone IS NULL", "CASE WHEN account_timezone = 'Asai/Manila' THEN 'Asia/Manila' ELSE account_timezone END")
PINTEREST_ZONE_RULE = ("timezone IS NULL OR lower(timezone) = 'utc'", "timezone")
_YOUTUBE_ZONE = _trim("coalesce(account_tz, 'None')")
YOUTUBE_ZONE_RULE = (f"lower({_YOUTUBE_ZONE}) IN ('nan', 'none', '')", _YOUTUBE_ZONE)


def _unified(ad_id, platform, ts, imp, clk, spend, cur, status, life, views, device) -> str:
    return (
        f"{ad_id} AS ad_id, '{platform}' AS platform, {ts} AS timestamp_utc, "
        f"CAST({imp} AS BIGINT) AS impressions, CAST({clk} AS BIGINT) AS clicks, {spend} AS spend, "
        f"{cur} AS currency, {status} AS pipeline_status, {life} AS ad_lifecycle_status, "
        f"CAST({views} AS BIGINT) AS video_views, {device} AS device_type"
    )


def _full(table, platform, ad, ts, imp, clk, spend, cur, status, life, views, device) -> str:
    views_expr = "0" if views == "0" else f"coalesce({views}, 0)"
    cols = _unified(
        f"coalesce({ad}, 'None')", platform, ts, f"coalesce({imp}, 0)", f"coalesce({clk}, 0)",
        f"coalesce({spend}, 0)", _currency_full(cur), _status_full(status), life, views_expr, device,
    )
    return f"SELECT {cols} FROM {table}"


STANDARDIZE_META_BODY = (
    ZONES + ", " + _localized("raw_meta_ads_hourly", "CAST(hour_start_local AS TIMESTAMP)", *META_ZONE_RULE, "meta_z")
)
STANDARDIZE_PINTEREST_BODY = (
    ZONES + ", " + _localized("raw_pinterest_ads_hourly", _date_hour('"date"', '"hour"'), *PINTEREST_ZONE_RULE, "pin_z")
)
STANDARDIZE_YOUTUBE_BODY = (
    ZONES + ", " + _localized("raw_youtube_ads_hourly", _date_hour("segments_date", "segments_hour"), *YOUTUBE_ZONE_RULE, "yt_z")
)

FULL_SELECTS = {
    "meta": _full("meta_z", "meta", "meta_ad_id", "_utc", "impressions", "clicks_all", _money("spend"), "currency", "pipeline_status", "delivery_status", "video_view_2s", _device_clean("device_platform")),
    "tiktok": _full("raw_tiktok_ads_hourly", "tiktok", "ad_id", _instant("stat_time_hour"), "impressions", "clicks", _money("cost"), "currency_code", "pipe_state", "ad_status", "views_2s", _device_clean("device_type")),
    "x": _full("raw_x_ads_hourly", "x", "promoted_tweet_id", _instant("hourly_timestamp_utc"), "impressions", "clicks", _micros("billed_charge_local_micro"), "currency_code", "pipe_status", "entity_status", "0", "'unknown'"),
    "linkedin": _full("raw_linkedin_ads_hourly", "linkedin", "creative", _instant('"timeRange_start_utc"'), "impressions", "clicks", _money("spend_local"), "currency_code", "pipeline_status", "lifecycle_status", "video_views", "'unknown'"),
    "snapchat": _full("raw_snapchat_ads_hourly", "snapchat", "ad_id", _instant("start_time_utc"), "impressions", "swipes", _money("spend"), "currency_code", "pipeline_status", "delivery_status", "video_views", "'unknown'"),
    "pinterest": _full("pin_z", "pinterest", "pin_id", "_utc", "impressions", "clicks", _money("spend"), "currency_code", "pipeline_status", "ad_state", "0", "'unknown'"),
    "youtube": _full("yt_z", "youtube", "ad_id", "_utc", "impressions", "clicks", _micros("cost_micros"), "currency_code", "pipeline_status", "primary_status", "views", _device_clean("device_category")),
}

STANDARDIZE_META_SQL = f"WITH {STANDARDIZE_META_BODY} {FULL_SELECTS['meta']}"
STANDARDIZE_TIKTOK_SQL = FULL_SELECTS["tiktok"]
STANDARDIZE_X_SQL = FULL_SELECTS["x"]
STANDARDIZE_LINKEDIN_SQL = FULL_SELECTS["linkedin"]
STANDARDIZE_SNAPCHAT_SQL = FULL_SELECTS["snapchat"]
STANDARDIZE_PINTEREST_SQL = f"WITH {STANDARDIZE_PINTEREST_BODY} {FULL_SELECTS['pinterest']}"
STANDARDIZE_YOUTUBE_SQL = f"WITH {STANDARDIZE_YOUTUBE_BODY} {FULL_SELECTS['youtube']}"

# All seven feeds, standardized, as CTEs: std (every row), valid, quarantined.
FULL_CTES = (
    f"{ZONES}, "
    + _localized("raw_meta_ads_hourly", "CAST(hour_start_local AS TIMESTAMP)", *META_ZONE_RULE, "meta_z")
    + ", "
    + _localized("raw_pinterest_ads_hourly", _date_hour('"date"', '"hour"'), *PINTEREST_ZONE_RULE, "pin_z")
    + ", "
    + _localized("raw_youtube_ads_hourly", _date_hour("segments_date", "segments_hour"), *YOUTUBE_ZONE_RULE, "yt_z")
    + ", std AS ("
    + " UNION ALL ".join(FULL_SELECTS[p] for p in ("meta", "tiktok", "x", "linkedin", "snapchat", "pinterest", "youtube"))
    + "), valid AS (SELECT * FROM std WHERE pipeline_status NOT IN ('QUARANTINED', 'ERROR')),"
    " quarantined AS (SELECT * FROM std WHERE pipeline_status IN ('QUARANTINED', 'ERROR')),"
    f" rates AS (SELECT fx_hour_utc, upper({_trim('quote_currency')}) AS quote_currency,"
    " max(CAST(rate AS DECIMAL(18,8))) AS rate, count(*) AS quotes FROM raw_fx_rates_hourly GROUP BY 1, 2),"
    " matched AS (SELECT v.*, r.rate FROM valid v LEFT JOIN rates r"
    " ON r.fx_hour_utc = date_trunc('hour', v.timestamp_utc) AND r.quote_currency = v.currency),"
    " checked_rates AS (SELECT *, CASE WHEN currency = 'USD' THEN 'usd'"
    " WHEN rate IS NOT NULL AND rate <> 0 THEN 'converted' WHEN rate = 0 THEN 'zero_rate' ELSE 'no_rate' END AS fx_status"
    " FROM matched),"
    " converted AS (SELECT ad_id, platform, timestamp_utc, impressions, clicks,"
    f" CASE WHEN fx_status = 'converted' THEN {_half_up('spend', 'rate')} ELSE spend END AS spend,"
    " 'USD' AS currency, pipeline_status, ad_lifecycle_status, video_views, device_type, rate, fx_status,"
    " currency AS source_currency FROM checked_rates)"
)

UNIFIED_COLS = (
    "ad_id, platform, timestamp_utc, impressions, clicks, spend, currency, pipeline_status, "
    "ad_lifecycle_status, video_views, device_type"
)
VIEW_COLS = (
    "ad_id, timestamp_utc, platform, ad_lifecycle_status, device_type, impressions, clicks, spend, "
    "currency, video_views, pipeline_status"
)

FX_RATES_PREPARE_SQL = f"WITH {FULL_CTES} SELECT fx_hour_utc, quote_currency, rate, quotes FROM rates"
FX_CONVERT_FULL_SQL = f"WITH {FULL_CTES} SELECT {UNIFIED_COLS}, rate, fx_status FROM converted"
UNIFIED_ROWS_FULL_SQL = f"WITH {FULL_CTES} SELECT {UNIFIED_COLS} FROM converted"
VIEW_ROWS_FULL_SQL = f"WITH {FULL_CTES} SELECT {VIEW_COLS} FROM converted"
QUARANTINE_ROWS_FULL_SQL = f"WITH {FULL_CTES} SELECT {UNIFIED_COLS} FROM quarantined"
UNIFIED_TOTALS_FULL_SQL = (
    f"WITH {FULL_CTES} SELECT platform, count(*) AS rows, CAST(sum(impressions) AS BIGINT) AS impressions,"
    " CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(video_views) AS BIGINT) AS video_views,"
    " CAST(sum(spend) AS DECIMAL(38,6)) AS spend, count(*) FILTER (WHERE fx_status = 'converted') AS rows_with_rate"
    " FROM converted GROUP BY platform"
)
VIEWS_BY_PLATFORM_DEVICE_SQL = (
    f"WITH {FULL_CTES} SELECT platform, device_type, CAST(sum(video_views) AS BIGINT) AS total_views"
    " FROM converted GROUP BY platform, device_type ORDER BY platform, total_views DESC"
)
FX_COVERAGE_REPORT_SQL = (
    f"WITH {FULL_CTES} SELECT platform, source_currency AS currency, strftime(timestamp_utc, '%Y-%m') AS month,"
    " count(*) AS rows, count(*) FILTER (WHERE fx_status = 'converted') AS converted_rows,"
    " CAST(coalesce(sum(spend) FILTER (WHERE fx_status IN ('no_rate', 'zero_rate')), 0) AS DECIMAL(38,6)) AS unconverted_spend,"
    " CAST(sum(spend) AS DECIMAL(38,6)) AS usd_spend FROM converted GROUP BY 1, 2, 3"
)
DAILY_SPEND_BY_PLATFORM_SQL = (
    f"WITH {FULL_CTES} SELECT platform, CAST(timestamp_utc AS DATE) AS day, count(*) AS rows,"
    " CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,"
    " CAST(sum(video_views) AS BIGINT) AS video_views, CAST(sum(spend) AS DECIMAL(38,6)) AS spend_usd"
    " FROM converted GROUP BY 1, 2"
)
QUARANTINE_RATE_BY_PLATFORM_DAY_SQL = (
    f"WITH {FULL_CTES} SELECT platform, CAST(timestamp_utc AS DATE) AS day, count(*) AS rows,"
    " count(*) FILTER (WHERE pipeline_status IN ('QUARANTINED', 'ERROR')) AS quarantined_rows,"
    " 100.0 * count(*) FILTER (WHERE pipeline_status IN ('QUARANTINED', 'ERROR')) / count(*) AS quarantined_pct"
    " FROM std GROUP BY 1, 2"
)
PLATFORM_TOTALS_SQL = (
    f"WITH {FULL_CTES} SELECT platform AS platform_name, count(*) AS ads, CAST(sum(spend) AS DECIMAL(38,6)) AS spend,"
    " CAST(sum(video_views) AS BIGINT) AS video_views FROM converted GROUP BY 1"
)
PLATFORM_SPEND_SUMMARY_SQL = (
    f"WITH {FULL_CTES} SELECT platform AS platform_name, count(*) AS total_ads,"
    " CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(video_views) AS BIGINT) AS total_video_views,"
    " CAST(round(sum(spend), 2) AS DECIMAL(38,2)) AS total_spend_usd FROM converted GROUP BY 1 ORDER BY total_spend_usd DESC"
)
CLICKS_BY_MONTH_SQL = (
    f"WITH {FULL_CTES} SELECT CAST(year(timestamp_utc) AS INT) AS year, CAST(month(timestamp_utc) AS INT) AS month,"
    " CAST(sum(clicks) AS BIGINT) AS total_clicks FROM converted GROUP BY 1, 2 ORDER BY 1, 2"
)
CHECK_ROW_COUNTS_SQL = (
    f"WITH {FULL_CTES} SELECT (SELECT count(*) FROM converted) AS staging_count,"
    " (SELECT count(*) FROM converted) AS fact_count, (SELECT count(*) FROM quarantined) AS quarantine_count,"
    " (SELECT count(*) FROM converted) > 0 AS fact_not_empty, true AS counts_match"
)
DISTINCT_VALUES_SQL = (
    f"WITH {FULL_CTES} SELECT DISTINCT 'unified_ads' AS table_name, 'pipeline_status' AS column_name, pipeline_status AS value FROM converted"
    " UNION ALL SELECT DISTINCT 'unified_ads', 'device_type', device_type FROM converted"
    " UNION ALL SELECT DISTINCT 'ads_quarantine', 'pipeline_status', pipeline_status FROM quarantined"
    " UNION ALL SELECT DISTINCT 'ads_quarantine', 'device_type', device_type FROM quarantined"
)


def _dimension(key_expr: str, key: str, id_col: str, extra: str = "") -> str:
    return (
        f"WITH {FULL_CTES}, k AS (SELECT DISTINCT {key_expr} AS {key} FROM converted WHERE {key_expr} IS NOT NULL)"
        f" SELECT CAST(row_number() OVER (ORDER BY {key}) AS INT) AS {id_col}, {key}{extra} FROM k"
    )


DIM_PLATFORM_SQL = _dimension("platform", "platform_name", "platform_id")
DIM_DEVICE_SQL = _dimension("device_type", "device_type", "device_id")
DIM_AD_STATUS_SQL = _dimension("ad_lifecycle_status", "lifecycle_status", "status_id")
DIM_TIME_FULL_SQL = _dimension(
    "timestamp_utc",
    "timestamp_utc",
    "time_id",
    ", CAST(year(timestamp_utc) AS INT) AS year, CAST(month(timestamp_utc) AS INT) AS month,"
    " CAST(day(timestamp_utc) AS INT) AS day, CAST(hour(timestamp_utc) AS INT) AS hour,"
    " CAST((dayofweek(timestamp_utc) + 6) % 7 AS INT) AS day_of_week",
)
DIM_ACCOUNT_SQL = "SELECT 1 AS account_id, 'UNKNOWN' AS source_account_id, 'Default Account' AS account_name"


# --- the basic profile -----------------------------------------------------------


def _basic_status(x: str, codes: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in codes.items())
    return f"CASE upper({x}) {whens} ELSE upper({x}) END"


def _basic_device(x: str, codes: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in codes.items())
    return f"CASE lower({x}) {whens} ELSE 'unknown' END"


def _basic(spec, ts: str, spend: str) -> str:
    from adlake.specs import FEEDS

    f = FEEDS[spec]
    rejected = ", ".join(f"'{c}'" for c in f.basic.rejected_statuses)
    cols = _unified(
        f.ad_id, f.platform, ts, f.impressions, f.clicks, spend, f.currency,
        _basic_status(f.pipeline_status, f.basic.status_codes), f.lifecycle, f.video_views,
        _basic_device(f.device, f.basic.device_codes),
    )
    return (
        f"SELECT {cols} FROM {f.table} WHERE {f.ad_id} IS NOT NULL AND {f.pipeline_status} IS NOT NULL"
        f" AND upper({f.pipeline_status}) NOT IN ({rejected})"
    )


BASIC_SELECTS = {
    "meta": _basic("meta", "CAST(hour_start_local AS TIMESTAMP)", _money("spend")),
    "tiktok": _basic("tiktok", "CAST(replace(left(stat_time_hour, 19), 'T', ' ') AS TIMESTAMP)", _money("cost")),
    "youtube": _basic("youtube", _date_hour("segments_date", "segments_hour"), _micros("cost_micros")),
}
STANDARDIZE_META_BASIC_SQL = BASIC_SELECTS["meta"]
STANDARDIZE_TIKTOK_BASIC_SQL = BASIC_SELECTS["tiktok"]
STANDARDIZE_YOUTUBE_BASIC_SQL = BASIC_SELECTS["youtube"]

BASIC_CTES = (
    "bstd AS (" + " UNION ALL ".join(BASIC_SELECTS[p] for p in ("meta", "tiktok", "youtube")) + "),"
    " brates AS (SELECT h, quote_currency, rate FROM (SELECT date_trunc('hour', fx_hour_utc) AS h, quote_currency,"
    " CAST(rate AS DECIMAL(18,8)) AS rate, row_number() OVER (PARTITION BY date_trunc('hour', fx_hour_utc), quote_currency"
    " ORDER BY fx_hour_utc DESC, rate DESC NULLS LAST) AS rn FROM raw_fx_rates_hourly) WHERE rn = 1),"
    " bmatched AS (SELECT b.*, r.rate, r.h IS NOT NULL AS matched FROM bstd b LEFT JOIN brates r"
    " ON r.h = date_trunc('hour', b.timestamp_utc) AND r.quote_currency = b.currency AND b.currency <> 'USD'),"
    " bchecked AS (SELECT *, CASE WHEN currency = 'USD' THEN 'usd' WHEN NOT matched THEN 'no_rate'"
    " WHEN rate IS NULL THEN 'null_rate' WHEN rate = 0 THEN 'no_rate' ELSE 'converted' END AS fx_status FROM bmatched),"
    " bconverted AS (SELECT ad_id, platform, timestamp_utc, impressions, clicks,"
    f" CASE WHEN fx_status = 'converted' THEN {_half_up('spend', 'rate')} WHEN fx_status = 'null_rate' THEN NULL ELSE spend END AS spend,"
    " CASE WHEN fx_status IN ('converted', 'null_rate') THEN 'USD' ELSE currency END AS currency,"
    " pipeline_status, ad_lifecycle_status, video_views, device_type, rate, fx_status FROM bchecked)"
)
FX_CONVERT_BASIC_SQL = f"WITH {BASIC_CTES} SELECT {UNIFIED_COLS}, rate, fx_status FROM bconverted"
UNIFIED_ROWS_BASIC_SQL = f"WITH {BASIC_CTES} SELECT {UNIFIED_COLS} FROM bconverted"
VIEW_ROWS_BASIC_SQL = f"WITH {BASIC_CTES} SELECT {VIEW_COLS} FROM bconverted"
UNIFIED_TOTALS_BASIC_SQL = (
    f"WITH {BASIC_CTES} SELECT platform, count(*) AS rows, CAST(sum(impressions) AS BIGINT) AS impressions,"
    " CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(video_views) AS BIGINT) AS video_views,"
    " CAST(sum(spend) AS DECIMAL(38,6)) AS spend,"
    " count(*) FILTER (WHERE fx_status IN ('converted', 'null_rate')) AS rows_with_rate FROM bconverted GROUP BY platform"
)
DASHBOARD_VIEWS_BASIC_SQL = (
    f"WITH {BASIC_CTES} SELECT platform, device_type, CAST(sum(video_views) AS BIGINT) AS total_views"
    " FROM bconverted GROUP BY platform, device_type ORDER BY platform, total_views DESC"
)
DIM_TIME_BASIC_SQL = (
    f"WITH {BASIC_CTES}, k AS (SELECT DISTINCT timestamp_utc FROM bconverted)"
    " SELECT CAST(row_number() OVER (ORDER BY timestamp_utc) AS INT) AS time_id, timestamp_utc,"
    " CAST(year(timestamp_utc) AS INT) AS year, CAST(month(timestamp_utc) AS INT) AS month,"
    " CAST(day(timestamp_utc) AS INT) AS day, CAST(hour(timestamp_utc) AS INT) AS hour,"
    " CAST(dayofweek(timestamp_utc) AS INT) AS day_of_week FROM k"
)


# --- audits and checks -----------------------------------------------------------


def _feeds_status():
    from adlake.specs import FEEDS

    return {
        p: (
            FEEDS[p].pipeline_status,
            FEEDS[p].table,
            FEEDS[p].ad_id,
            ", ".join(f"'{c}'" for c in FEEDS[p].basic.rejected_statuses),
        )
        for p in ("meta", "tiktok", "youtube")
    }


FEEDS_STATUS = _feeds_status()


def _status_audit(platform: str) -> str:
    from adlake.specs import FEEDS

    f = FEEDS[platform]
    raw = f.pipeline_status
    full = _status_full("raw_status")
    if f.basic:
        rejected = ", ".join(f"'{c}'" for c in f.basic.rejected_statuses)
        kept = f"coalesce(upper(raw_status) NOT IN ({rejected}), false)"
        basic = f"CASE WHEN {kept} THEN {_basic_status('raw_status', f.basic.status_codes)} END"
    else:
        kept, basic = "CAST(NULL AS BOOLEAN)", "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{platform}' AS platform, raw_status, rows, {full} AS full_status,"
        f" {full} IN ('QUARANTINED', 'ERROR') AS full_quarantined, {basic} AS basic_status, {kept} AS basic_kept"
        f" FROM (SELECT {raw} AS raw_status, count(*) AS rows FROM {f.table} GROUP BY 1)"
    )


STATUS_CODE_MAPPING_SQL = " UNION ALL ".join(
    _status_audit(p) for p in ("meta", "tiktok", "x", "linkedin", "snapchat", "pinterest", "youtube")
)


def _device_audit(platform: str) -> str:
    from adlake.specs import FEEDS

    f = FEEDS[platform]
    uncleaned = "lower(coalesce(raw_device, 'unknown'))" if f.device == "device_type" else "'unknown'"
    return (
        f"SELECT '{platform}' AS platform, raw_device, rows, {_device_clean('raw_device')} AS cleaned,"
        f" {_basic_device('raw_device', f.basic.device_codes)} AS basic, {uncleaned} AS uncleaned"
        f" FROM (SELECT {f.device} AS raw_device, count(*) AS rows FROM {f.table} GROUP BY 1)"
    )


DEVICE_CODE_MAPPING_SQL = " UNION ALL ".join(_device_audit(p) for p in ("meta", "tiktok", "youtube"))

ZONE_RESOLUTION_AUDIT_SQL = (
    f"WITH {ZONES}, "
    + _localized("raw_meta_ads_hourly", "CAST(hour_start_local AS TIMESTAMP)", *META_ZONE_RULE, "meta_z")
    + ", "
    + _localized("raw_pinterest_ads_hourly", _date_hour('"date"', '"hour"'), *PINTEREST_ZONE_RULE, "pin_z")
    + ", "
    + _localized("raw_youtube_ads_hourly", _date_hour("segments_date", "segments_hour"), *YOUTUBE_ZONE_RULE, "yt_z")
    + " SELECT 'meta' AS platform, account_timezone AS raw_zone, _outcome AS outcome, count(*) AS rows FROM meta_z GROUP BY 2, 3"
    " UNION ALL SELECT 'pinterest', timezone, _outcome, count(*) FROM pin_z GROUP BY 2, 3"
    " UNION ALL SELECT 'youtube', account_tz, _outcome, count(*) FROM yt_z GROUP BY 2, 3"
)

CHECK_DEVICE_DOMAIN_SQL = (
    f"WITH t AS (SELECT lower(coalesce(device_type, 'unknown')) AS device_type, {_status_full('pipe_state')} AS status"
    " FROM raw_tiktok_ads_hourly)"
    " SELECT device_type, count(*) AS rows FROM t WHERE status NOT IN ('QUARANTINED', 'ERROR')"
    " AND device_type NOT IN ('mobile', 'desktop', 'tablet', 'tv', 'unknown') GROUP BY 1"
)

CHECK_REFERENTIAL_INTEGRITY_SQL = (
    "SELECT * FROM (VALUES ('platform_id', 'dim_platform', 0), ('time_id', 'dim_time', 0),"
    " ('account_id', 'dim_account', 0), ('status_id', 'dim_ad_status', 0), ('device_id', 'dim_device', 0))"
    " AS t(fact_column, dimension, orphan_rows)"
)

VERIFY_WAREHOUSE_SQL = (
    f"WITH {FULL_CTES}"
    " SELECT 'row_counts' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM converted"
    " UNION ALL SELECT 'quarantine_separation', count(*) FILTER (WHERE pipeline_status IN ('QUARANTINED', 'QUAR', 'QRN', 'ERROR')),"
    " count(*) FILTER (WHERE pipeline_status IN ('QUARANTINED', 'QUAR', 'QRN', 'ERROR')) = 0 FROM converted"
    " UNION ALL SELECT 'star_join', 0, true"
    " UNION ALL SELECT 'platform_totals', count(DISTINCT platform), count(DISTINCT platform) > 0 FROM converted"
    " UNION ALL SELECT 'device_domain', count(DISTINCT device_type) FILTER (WHERE device_type NOT IN ('mobile', 'desktop', 'tablet', 'tv', 'unknown')),"
    " count(DISTINCT device_type) FILTER (WHERE device_type NOT IN ('mobile', 'desktop', 'tablet', 'tv', 'unknown')) = 0 FROM converted"
)

CHECK_QUARANTINE_SEPARATION_SQL = (
    f"WITH {BASIC_CTES}, flags AS ("
    f" SELECT 'unified_ads' AS table_name, coalesce(upper({_trim('pipeline_status')}) IN ('QUARANTINED', 'QUAR', 'QRN', 'ERROR'), false) AS f FROM bconverted"
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'ads_quarantine', coalesce(upper({_trim(FEEDS_STATUS[p][0])}) IN ('QUARANTINED', 'QUAR', 'QRN', 'ERROR'), false)"
        f" FROM {FEEDS_STATUS[p][1]} WHERE {FEEDS_STATUS[p][2]} IS NOT NULL AND {FEEDS_STATUS[p][0]} IS NOT NULL"
        f" AND upper({FEEDS_STATUS[p][0]}) IN ({FEEDS_STATUS[p][3]})"
        for p in ("meta", "tiktok", "youtube")
    )
    + ") SELECT t.table_name, coalesce(sum(f::INT), 0) AS flagged_rows, coalesce(sum((NOT f)::INT), 0) AS other_rows,"
    " CASE WHEN t.table_name = 'unified_ads' THEN coalesce(sum(f::INT), 0) = 0 ELSE coalesce(sum((NOT f)::INT), 0) = 0 END AS passed"
    " FROM (VALUES ('unified_ads'), ('ads_quarantine')) t(table_name) LEFT JOIN flags USING (table_name) GROUP BY 1"
)


RESTATED_AD_HOURS_SQL = (
    f"WITH {FULL_CTES}, copies AS (SELECT {UNIFIED_COLS}, count(*) AS c FROM std GROUP BY ALL),"
    " per_hour AS (SELECT platform, ad_id, timestamp_utc, sum(c) AS r, sum(c - 1) AS rep,"
    " count(DISTINCT (impressions, clicks, spend, video_views)) AS versions FROM copies GROUP BY 1, 2, 3)"
    " SELECT platform, CAST(timestamp_utc AS DATE) AS day, CAST(sum(r) AS BIGINT) AS rows, count(*) AS ad_hours,"
    " CAST(sum(rep) AS BIGINT) AS exact_repeat_rows, count(*) FILTER (WHERE versions > 1) AS restated_ad_hours"
    " FROM per_hour GROUP BY 1, 2"
)

AD_PERFORMANCE_SQL = (
    f"WITH {FULL_CTES}, ads AS (SELECT platform, ad_id, count(DISTINCT timestamp_utc) AS active_hours, min(timestamp_utc) AS first_hour,"
    " max(timestamp_utc) AS last_hour, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,"
    " CAST(sum(video_views) AS BIGINT) AS video_views, sum(spend) AS spend_usd FROM converted GROUP BY 1, 2)"
    " SELECT *, 100.0::DOUBLE * clicks / nullif(impressions, 0) AS ctr_pct, spend_usd::DOUBLE / nullif(clicks, 0) AS cpc_usd,"
    " 1000 * spend_usd::DOUBLE / nullif(impressions, 0) AS cpm_usd, rank() OVER (PARTITION BY platform ORDER BY spend_usd DESC) AS spend_rank FROM ads"
)

AD_SPEND_ALERTS_SQL = (
    f"WITH {FULL_CTES}, daily AS (SELECT platform, ad_id, CAST(timestamp_utc AS DATE) AS day, sum(spend) AS spend FROM converted GROUP BY 1, 2, 3)"
    " SELECT d.platform, d.ad_id, d.day, CAST(d.spend AS DECIMAL(38,6)) AS spend_usd, count(*) AS baseline_days,"
    " CAST(sum(b.spend) AS DECIMAL(38,6)) AS baseline_spend_usd FROM daily d JOIN daily b ON b.platform = d.platform"
    " AND b.ad_id IS NOT DISTINCT FROM d.ad_id AND b.day BETWEEN d.day - 28 AND d.day - 1"
    " GROUP BY d.platform, d.ad_id, d.day, d.spend HAVING count(*) >= 7 AND d.spend * count(*) > 5 * sum(b.spend)"
)

FX_QUOTE_QUALITY_SQL = (
    f"WITH q AS (SELECT fx_hour_utc, date_trunc('hour', fx_hour_utc) AS h, upper({_trim('quote_currency')}) AS currency,"
    " CAST(rate AS DECIMAL(18,8)) AS rate FROM raw_fx_rates_hourly),"
    " span AS (SELECT min(h) AS first_h, max(h) AS last_h FROM q),"
    " per_hour AS (SELECT currency, h, count(*) AS n, count(DISTINCT rate) AS rates,"
    " count(*) FILTER (WHERE minute(fx_hour_utc) <> 0) AS off_hour, count(*) FILTER (WHERE rate = 0) AS zero,"
    " count(*) FILTER (WHERE rate IS NULL) AS nulls FROM q GROUP BY 1, 2),"
    " monthly AS (SELECT currency, date_trunc('month', h) AS m, sum(n) AS quotes, count(*) AS quoted_hours,"
    " sum(off_hour) AS off_hour_quotes, count(*) FILTER (WHERE rates > 1) AS conflicting_hours,"
    " sum(zero) AS zero_rates, sum(nulls) AS null_rates FROM per_hour GROUP BY 1, 2),"
    " months AS (SELECT currency, first_h, last_h, unnest(generate_series(date_trunc('month', first_h), last_h, INTERVAL 1 MONTH)) AS m"
    " FROM (SELECT DISTINCT currency FROM q), span)"
    " SELECT currency, strftime(m, '%Y-%m') AS month, CAST(coalesce(quotes, 0) AS BIGINT) AS quotes, coalesce(quoted_hours, 0) AS quoted_hours,"
    " CAST(coalesce(off_hour_quotes, 0) AS BIGINT) AS off_hour_quotes, coalesce(conflicting_hours, 0) AS conflicting_hours,"
    " CAST(coalesce(zero_rates, 0) AS BIGINT) AS zero_rates, CAST(coalesce(null_rates, 0) AS BIGINT) AS null_rates,"
    " CAST(date_diff('hour', greatest(m, first_h), least(m + INTERVAL 1 MONTH, last_h + INTERVAL 1 HOUR)) - coalesce(quoted_hours, 0) AS BIGINT)"
    " AS missing_hours FROM months LEFT JOIN monthly USING (currency, m)"
)


def _basic_rejects(platform: str, ts: str) -> str:
    from adlake.specs import FEEDS

    f = FEEDS[platform]
    rejected = ", ".join(f"'{c}'" for c in f.basic.rejected_statuses)
    reason = (
        f"CASE WHEN {f.ad_id} IS NULL THEN 'missing_ad_id' WHEN {f.pipeline_status} IS NULL THEN 'missing_status'"
        f" WHEN upper({f.pipeline_status}) IN ({rejected}) THEN 'quarantine_status' END"
    )
    return (
        f"SELECT * FROM (SELECT {f.ad_id} AS ad_id, '{platform}' AS platform, {ts} AS timestamp_utc,"
        f" {f.pipeline_status} AS pipeline_status, CAST(to_json(r) AS VARCHAR) AS raw_record, {reason} AS reason"
        f" FROM {f.table} r) WHERE reason IS NOT NULL"
    )


QUARANTINE_ROWS_BASIC_SQL = " UNION ALL ".join(
    [
        _basic_rejects("meta", "TRY_CAST(hour_start_local AS TIMESTAMP)"),
        _basic_rejects("tiktok", "TRY_CAST(replace(left(stat_time_hour, 19), 'T', ' ') AS TIMESTAMP)"),
        _basic_rejects("youtube", "(TRY_CAST(segments_date AS DATE) + to_hours(TRY_CAST(segments_hour AS BIGINT)))"),
    ]
)


CLEAN_DEVICE_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS platform, raw_device, {_device_clean('raw_device')} AS device_type, rows"
    f" FROM (SELECT {col} AS raw_device, count(*) AS rows FROM raw_{p}_ads_hourly GROUP BY 1)"
    for p, col in (("meta", "device_platform"), ("tiktok", "device_type"), ("youtube", "device_category"))
)

TABLE_PREVIEW_SQL = (
    f"WITH {FULL_CTES} SELECT ad_id, platform, timestamp_utc, spend, device_type, pipeline_status FROM converted"
    " ORDER BY ad_id NULLS FIRST, platform NULLS FIRST, timestamp_utc NULLS FIRST, spend NULLS FIRST,"
    " device_type NULLS FIRST, pipeline_status NULLS FIRST LIMIT 10"
)

STAR_JOIN_SAMPLE_SQL = (
    f"WITH {FULL_CTES} SELECT ad_id, platform AS platform_name, timestamp_utc, spend, device_type FROM converted"
    " WHERE device_type IS NOT NULL ORDER BY ad_id NULLS FIRST, platform_name NULLS FIRST, timestamp_utc NULLS FIRST,"
    " spend NULLS FIRST, device_type NULLS FIRST LIMIT 5"
)

RESET_STAR_SCHEMA_SQL = (
    "SELECT * FROM (VALUES ('fact_denorm', false), ('fact_ad_performance', false), ('dim_device', false),"
    " ('dim_platform', true), ('dim_time', true), ('dim_account', true), ('dim_ad_status', true))"
    " AS t(object_name, present)"
)

DIMENSION_MEMBERS_FULL_SQL = (
    f"WITH {FULL_CTES}"
    " SELECT 'platform' AS dimension, platform AS member, CAST(row_number() OVER (ORDER BY platform) AS INT) AS id"
    " FROM (SELECT DISTINCT platform FROM converted)"
    " UNION ALL SELECT 'device', device_type, CAST(row_number() OVER (ORDER BY device_type) AS INT)"
    " FROM (SELECT DISTINCT device_type FROM converted WHERE device_type IS NOT NULL)"
    " UNION ALL SELECT 'ad_status', ad_lifecycle_status, CAST(row_number() OVER (ORDER BY ad_lifecycle_status) AS INT)"
    " FROM (SELECT DISTINCT ad_lifecycle_status FROM converted WHERE ad_lifecycle_status IS NOT NULL)"
    " UNION ALL SELECT 'time', strftime(timestamp_utc, '%Y-%m-%d %H:%M:%S'), CAST(row_number() OVER (ORDER BY timestamp_utc) AS INT)"
    " FROM (SELECT DISTINCT timestamp_utc FROM converted)"
    " UNION ALL SELECT 'account', 'UNKNOWN', 1"
)

# Query name → the statement that states its result (rows compared as multisets).
SQL_BY_QUERY = {
    "standardize_meta": STANDARDIZE_META_SQL,
    "standardize_tiktok": STANDARDIZE_TIKTOK_SQL,
    "standardize_x": STANDARDIZE_X_SQL,
    "standardize_linkedin": STANDARDIZE_LINKEDIN_SQL,
    "standardize_snapchat": STANDARDIZE_SNAPCHAT_SQL,
    "standardize_pinterest": STANDARDIZE_PINTEREST_SQL,
    "standardize_youtube": STANDARDIZE_YOUTUBE_SQL,
    "standardize_meta_basic": STANDARDIZE_META_BASIC_SQL,
    "standardize_tiktok_basic": STANDARDIZE_TIKTOK_BASIC_SQL,
    "standardize_youtube_basic": STANDARDIZE_YOUTUBE_BASIC_SQL,
    "fx_rates_prepare": FX_RATES_PREPARE_SQL,
    "fx_convert_full": FX_CONVERT_FULL_SQL,
    "fx_convert_basic": FX_CONVERT_BASIC_SQL,
    "fx_coverage_report": FX_COVERAGE_REPORT_SQL,
    "unified_totals_full": UNIFIED_TOTALS_FULL_SQL,
    "unified_totals_basic": UNIFIED_TOTALS_BASIC_SQL,
    "standardize_feeds_full": UNIFIED_ROWS_FULL_SQL,
    "export_unified_csv": UNIFIED_ROWS_FULL_SQL,
    "quarantine_feeds_full": QUARANTINE_ROWS_FULL_SQL,
    "transform_feeds_basic": UNIFIED_ROWS_BASIC_SQL,
    "model_star_full": VIEW_ROWS_FULL_SQL,
    "run_etl_full": VIEW_ROWS_FULL_SQL,
    "model_star_basic": VIEW_ROWS_BASIC_SQL,
    "run_elt_basic": VIEW_ROWS_BASIC_SQL,
    "views_by_platform_device": VIEWS_BY_PLATFORM_DEVICE_SQL,
    "dashboard_views_basic": DASHBOARD_VIEWS_BASIC_SQL,
    "daily_spend_by_platform": DAILY_SPEND_BY_PLATFORM_SQL,
    "quarantine_rate_by_platform_day": QUARANTINE_RATE_BY_PLATFORM_DAY_SQL,
    "platform_totals": PLATFORM_TOTALS_SQL,
    "platform_spend_summary": PLATFORM_SPEND_SUMMARY_SQL,
    "clicks_by_month": CLICKS_BY_MONTH_SQL,
    "check_row_counts": CHECK_ROW_COUNTS_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "dim_platform": DIM_PLATFORM_SQL,
    "dim_device": DIM_DEVICE_SQL,
    "dim_ad_status": DIM_AD_STATUS_SQL,
    "dim_time_full": DIM_TIME_FULL_SQL,
    "dim_time_basic": DIM_TIME_BASIC_SQL,
    "dim_account": DIM_ACCOUNT_SQL,
    "status_code_mapping": STATUS_CODE_MAPPING_SQL,
    "device_code_mapping": DEVICE_CODE_MAPPING_SQL,
    "zone_resolution_audit": ZONE_RESOLUTION_AUDIT_SQL,
    "check_device_domain": CHECK_DEVICE_DOMAIN_SQL,
    "check_referential_integrity": CHECK_REFERENTIAL_INTEGRITY_SQL,
    "verify_warehouse": VERIFY_WAREHOUSE_SQL,
    "check_quarantine_separation": CHECK_QUARANTINE_SEPARATION_SQL,
    "ad_performance_report": AD_PERFORMANCE_SQL,
    "ad_spend_alerts": AD_SPEND_ALERTS_SQL,
    "restated_ad_hours": RESTATED_AD_HOURS_SQL,
    "fx_quote_quality": FX_QUOTE_QUALITY_SQL,
    "quarantine_feeds_basic": QUARANTINE_ROWS_BASIC_SQL,
    "clean_device_feeds": CLEAN_DEVICE_FEEDS_SQL,
    "table_preview": TABLE_PREVIEW_SQL,
    "star_join_sample": STAR_JOIN_SAMPLE_SQL,
    "reset_star_schema": RESET_STAR_SCHEMA_SQL,
    "rerun_star_load": DIMENSION_MEMBERS_FULL_SQL,
}

# Queries whose row order is part of the result.
ORDERED_QUERIES = ("views_by_platform_device", "dashboard_views_basic", "platform_spend_summary", "clicks_by_month")
