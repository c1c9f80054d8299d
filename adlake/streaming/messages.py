"""Encoding view rows as status and lifecycle messages, and publishing them.

Each view row becomes two (topic, key, value) records in one projection (an
inline of a two-element array), so the view is scanned once and stays
partitioned as it was read; the bus partitions by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.times import iso_text
from adlake.schemas import VIEW_COLUMNS

STATUS_TOPIC = "ad_pipeline_status"
LIFECYCLE_TOPIC = "ad_lifecycle_events"
JSON_OPTIONS = {"ignoreNullFields": "false"}


def _key(view: DataFrame):
    return F.encode(F.coalesce(F.col("ad_id"), F.lit("None")), "UTF-8")


def status_value(view: DataFrame):
    """{ad_id, timestamp, status, source_platform, full_record{all view columns}}."""
    ts = iso_text(F.col("timestamp_utc"))
    record = F.struct(
        *[ts.alias(c) if c == "timestamp_utc" else F.col(c) for c in VIEW_COLUMNS]
    )
    body = F.struct(
        F.col("ad_id"),
        ts.alias("timestamp"),
        F.col("pipeline_status").alias("status"),
        F.col("platform").alias("source_platform"),
        record.alias("full_record"),
    )
    return F.encode(F.to_json(body, JSON_OPTIONS), "UTF-8")


def lifecycle_value(view: DataFrame):
    """{ad_id, timestamp, lifecycle_status, device_type, metrics{...}}."""
    body = F.struct(
        F.col("ad_id"),
        iso_text(F.col("timestamp_utc")).alias("timestamp"),
        F.col("ad_lifecycle_status").alias("lifecycle_status"),
        F.col("device_type"),
        F.struct("impressions", "clicks", "spend", "video_views").alias("metrics"),
    )
    return F.encode(F.to_json(body, JSON_OPTIONS), "UTF-8")


def encode_messages(view: DataFrame) -> DataFrame:
    """Two records per view row, repeats kept: (topic, key, value)."""
    key = _key(view)
    both = F.array(
        F.struct(F.lit(STATUS_TOPIC).alias("topic"), key.alias("key"), status_value(view).alias("value")),
        F.struct(F.lit(LIFECYCLE_TOPIC).alias("topic"), key.alias("key"), lifecycle_value(view).alias("value")),
    )
    return view.select(F.inline(both))


def publish(messages: DataFrame, fmt: str = "parquet", path: str | None = None, options: dict | None = None) -> None:
    """Send every message: to Kafka with ``fmt='kafka'`` and broker options, or to
    a folder of files laid out by topic (for buses reached through storage). Messages
    repeat much text, so Parquet files are written with zstd unless ``options`` say otherwise."""
    if fmt == "kafka":
        messages.write.format("kafka").options(**(options or {})).save()
        return
    if path is None:
        raise ValueError("a file bus needs a path")
    compression = {"compression": "zstd"} if fmt == "parquet" else {}
    messages.write.mode("append").format(fmt).options(**{**compression, **(options or {})}).partitionBy("topic").save(path)


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path).select("topic", "key", "value")
