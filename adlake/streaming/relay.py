"""The relay: forward each parseable status message to a push channel.

The sender is supplied by the caller and runs on the executors, partition by
partition; a failed send skips that message. Forwarded rows are also recorded
per micro-batch as a table partition (rewritten on replay), so delivery is at
least once while the record of what was relayed holds each message once.

A relay that starts for the first time on a topic with history should forward new
messages only. The end of the topic is recorded before the first batch, and every batch,
also after a restart, leaves out what lies before it.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.sources.warehouse import Warehouse
from adlake.streaming.decode import json_object, no_rows, parses_as_json, value_text
from adlake.streaming.messages import STATUS_TOPIC

CHANNEL, EVENT = "pipeline-updates", "new-status"
RELAY_COLUMNS = ["partition", "offset", "channel", "event", "payload"]
Sender = Callable[[str, str, str], None]


def relay_rows(records: DataFrame) -> DataFrame:
    """Status messages whose value is UTF-8 JSON, as (partition, offset, channel, event, payload)."""
    text = value_text(F.col("value"))
    return (
        records.filter(F.col("topic") == F.lit(STATUS_TOPIC))
        .select("partition", "offset", text.alias("payload"))
        .filter(F.col("payload").isNotNull() & parses_as_json(F.col("payload")))
        .select(
            F.col("partition").cast("int"),
            F.col("offset").cast("bigint"),
            F.lit(CHANNEL).alias("channel"),
            F.lit(EVENT).alias("event"),
            "payload",
        )
    )


def _send_partition(sender: Sender):
    def send(rows) -> None:
        for row in rows:
            try:
                sender(row.channel, row.event, row.payload)
            except Exception:
                continue

    return send


def first_start(wh: Warehouse, table: str, topic: DataFrame) -> DataFrame:
    """Where the relay that keeps ``table`` begins: (partition, first_offset).

    ``topic`` holds the topic's records as a batch. On the first start its end is recorded;
    later starts, also one after a failure, return what was recorded. A partition without
    records by then begins with its first one.
    """
    name = f"{table}_start"
    if not wh.exists(name):
        ends = topic.filter(F.col("topic") == F.lit(STATUS_TOPIC)).groupBy("partition").agg((F.max("offset") + 1).alias("first_offset"))
        wh.replace_together({name: ends})
    return wh.read(name)


def since(records: DataFrame, start: DataFrame) -> DataFrame:
    """The records from ``start`` (partition, first_offset) on."""
    begin = F.broadcast(start.select(F.col("partition").alias("_p"), "first_offset"))  # a row per partition of the topic
    later = F.col("first_offset").isNull() | (F.col("offset") >= F.col("first_offset"))
    return records.join(begin, F.col("partition") == F.col("_p"), "left").filter(later).select(*records.columns)


def start_relay(
    records: DataFrame, sender: Sender, wh: Warehouse, table: str, checkpoint: str, available_now: bool = True, start: DataFrame | None = None
) -> StreamingQuery:
    """Relay a record stream; each micro-batch's forwarded rows form partition ``v``.

    ``start`` leaves out earlier records (see :func:`first_start`). A Kafka stream can begin
    at the end of the topic by itself: ``record_stream(..., from_end=True)``.
    """

    def forward(batch: DataFrame, batch_id: int) -> None:
        wh.write_partition(table, relay_rows(batch if start is None else since(batch, start)), "v", batch_id)
        sent = wh.read(table).filter(F.col("v") == batch_id)
        sent.foreachPartition(_send_partition(sender))

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(forward)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_relayed(wh: Warehouse, table: str) -> DataFrame:
    return wh.read(table).select(*RELAY_COLUMNS) if wh.exists(table) else no_rows(wh.spark, RELAY_COLUMNS)


def event_severity(relayed: DataFrame) -> DataFrame:
    """For relayed JSON objects: status, its severity (ok, error or NULL), and the
    event time (the payload's timestamp, else the processing time)."""
    m = json_object(F.col("payload"))
    status = F.col("_m")["status"]
    severity = (
        F.when(status == F.lit("PROCESSED"), F.lit("ok"))
        .when(status.isin("ERROR", "QUARANTINED"), F.lit("error"))
    )
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss")
    return (
        relayed.withColumn("_m", m)
        .filter(F.col("_m").isNotNull())
        .select(
            "partition",
            "offset",
            status.alias("status"),
            severity.alias("severity"),
            F.coalesce(F.col("_m")["timestamp"], now).alias("event_time"),
        )
    )
