"""Decoding status-topic messages into monitor events, and testing JSON validity.

Tolerant by design: a value that is not a UTF-8 JSON object is skipped, and
device and views fall back to defaults when the nested record lacks them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.streaming.messages import STATUS_TOPIC

AS_MAP = "map<string,string>"
# What follows the text in a list; it only survives as the second item if the text is one JSON value.
# It is a new one in every process, so that no message can hold it.
END = uuid.uuid4().hex
STRICT_JSON = {"allowSingleQuotes": "false"}


def value_text(value: Column) -> Column:
    """The message value as text, NULL unless it is valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def json_object(text: Column) -> Column:
    """The text parsed as a JSON object into a map of field texts; NULL otherwise.

    Non-numeric numbers (NaN) are accepted; nested values keep their JSON text.
    """
    return F.when(parses_as_json(text), F.from_json(text, AS_MAP, STRICT_JSON))


def parses_as_json(text: Column) -> Column:
    """True when the text is any JSON value: object, array, scalar or null."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(items) == 2) & (F.element_at(items, -1) == END), F.lit(False))


def whole_number(text: Column) -> Column:
    """A JSON number or numeric string truncated toward zero; anything else is 0."""
    return F.coalesce(text.try_cast("decimal(38,18)").try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_status_messages(records: DataFrame) -> DataFrame:
    """``partition``, ``offset``, ``arrival``, ``value`` and, of each status message, ``message`` and
    ``record``: its fields and those of its nested record as text, NULL where it is no object."""
    text = value_text(F.col("value"))
    return records.filter(F.col("topic") == F.lit(STATUS_TOPIC)).select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("arrival"),
        "value",
        json_object(text).alias("message"),
        # A record that is text, even text holding JSON, is no object and reads as NULL.
        F.from_json(text, f"full_record {AS_MAP}", STRICT_JSON)["full_record"].alias("record"),
    )


def decode_status_events(records: DataFrame) -> DataFrame:
    """One event per status message whose value is a JSON object (copies kept)."""
    return events_of(parse_status_messages(records))


def events_of(parsed: DataFrame, *more: Column) -> DataFrame:
    """The events of parsed messages that are objects, with further columns of theirs."""
    m, r = F.col("message"), F.col("record")
    device = F.when(r.isNull(), F.lit("unknown")).when(F.map_contains_key(r, "device_type"), r["device_type"]).otherwise(F.lit("unknown"))
    views = F.when(r.isNull(), F.lit(0).cast("bigint")).otherwise(whole_number(r["video_views"]))
    return parsed.filter(m.isNotNull()).select(
        "partition",
        "offset",
        "arrival",
        m["ad_id"].alias("ad_id"),
        m["timestamp"].alias("timestamp"),
        m["status"].alias("status"),
        m["source_platform"].alias("source_platform"),
        device.alias("device_type"),
        views.alias("video_views"),
        *more,
    )


# Types of the columns of stored events and relayed messages that aren't text.
COLUMN_TYPES = {"partition": "int", "offset": "bigint", "arrival": "timestamp", "video_views": "bigint"}


def no_rows(spark: SparkSession, columns: list[str]) -> DataFrame:
    """What a stream's output table holds before its first message."""
    return spark.createDataFrame([], ", ".join(f"`{c}` {COLUMN_TYPES.get(c, 'string')}" for c in columns))


EVENT_COLUMNS = ["partition", "offset", "ad_id", "timestamp", "status", "source_platform", "device_type", "video_views"]
