"""Column layouts of the unified row, the star schema and the message records."""

from __future__ import annotations

from pyspark.sql import types as T

UNIFIED_SCHEMA = T.StructType(
    [
        T.StructField("ad_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("timestamp_utc", T.TimestampNTZType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("spend", T.DecimalType(18, 6)),
        T.StructField("currency", T.StringType()),
        T.StructField("pipeline_status", T.StringType()),
        T.StructField("ad_lifecycle_status", T.StringType()),
        T.StructField("video_views", T.LongType()),
        T.StructField("device_type", T.StringType()),
    ]
)
UNIFIED_COLUMNS = [f.name for f in UNIFIED_SCHEMA.fields]

# The denormalized view orders its columns differently from the unified row.
VIEW_COLUMNS = [
    "ad_id",
    "timestamp_utc",
    "platform",
    "ad_lifecycle_status",
    "device_type",
    "impressions",
    "clicks",
    "spend",
    "currency",
    "video_views",
    "pipeline_status",
]

FACT_COLUMNS = [
    "fact_id",
    "ad_id",
    "platform_id",
    "time_id",
    "account_id",
    "status_id",
    "device_id",
    "impressions",
    "clicks",
    "spend",
    "currency_code",
    "video_views",
    "pipeline_status",
    "ingested_at",
]

# Star tables as declared: surrogate key first, then the natural key and attributes.
STAR_DDL = {
    "dim_platform": "platform_id INT, platform_name STRING",
    "dim_time": (
        "time_id INT, timestamp_utc TIMESTAMP_NTZ, year INT, month INT, day INT, "
        "hour INT, day_of_week INT"
    ),
    "dim_account": "account_id INT, source_account_id STRING, account_name STRING",
    "dim_ad_status": "status_id INT, lifecycle_status STRING",
    "dim_device": "device_id INT, device_type STRING",
    "fact_ad_performance": (
        "fact_id BIGINT, ad_id STRING, platform_id INT, time_id INT, account_id INT, "
        "status_id INT, device_id INT, impressions BIGINT DEFAULT 0, clicks BIGINT DEFAULT 0, "
        "spend DECIMAL(18,6) DEFAULT 0, currency_code STRING DEFAULT 'USD', "
        "video_views BIGINT DEFAULT 0, pipeline_status STRING, ingested_at TIMESTAMP_NTZ"
    ),
}

# A message-bus record, as the Kafka source and sink lay it out.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

FX_TABLE = "raw_fx_rates_hourly"
