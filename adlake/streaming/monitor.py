"""The live monitor as Structured Streaming queries over the status topic.

Totals are one streaming aggregate whose state lives in the query's checkpoint,
so a restart resumes the counts and the view sum together. The latest-20 table
is kept as two small snapshots: each batch combines its own events with the newest
snapshot of an earlier batch and replaces the older one, so the table never grows and
a replayed batch gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.schemas import RECORD_SCHEMA
from adlake.sources.warehouse import Warehouse
from adlake.functions.status import QUARANTINE_CODES
from adlake.streaming.decode import decode_status_events, no_rows
from adlake.streaming.messages import STATUS_TOPIC

LATEST_COUNT = 20
TOTALS_COLUMNS = [
    "total_events",
    "valid_events",
    "quarantined_events",
    "valid_pct",
    "quarantined_pct",
    "total_video_views",
]
ARRIVAL_ORDER = ["arrival", "partition", "offset"]


def record_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
    from_end: bool = False,
) -> DataFrame:
    """Message records as a stream: from Kafka (``fmt='kafka'``, subscribe options),
    or from files shaped like Kafka records arriving in ``source``.

    A Kafka stream without a checkpoint begins with the earliest message, or ``from_end``
    with those that arrive from now on."""
    if fmt == "kafka":
        opts = {"subscribe": STATUS_TOPIC, "startingOffsets": "latest" if from_end else "earliest", **(options or {})}
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.options(**(options or {})).load(source)


def status_counts(events: DataFrame) -> DataFrame:
    """The running counts as one aggregate row (works on a batch or a stream)."""
    quarantined = F.col("status").isin(*QUARANTINE_CODES)
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.coalesce(quarantined, F.lit(False))).alias("quarantined_events"),
        F.coalesce(F.sum("video_views"), F.lit(0)).cast("bigint").alias("total_video_views"),
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Add valid counts and both percentages (0 when there are no events)."""
    total = F.col("total_events")
    valid = total - F.col("quarantined_events")
    def pct(c):
        return F.when(total > 0, c.cast("double") * 100.0 / total.cast("double")).otherwise(F.lit(0.0))

    return counts.select(
        total.alias("total_events"),
        valid.alias("valid_events"),
        F.col("quarantined_events"),
        pct(valid).alias("valid_pct"),
        pct(F.col("quarantined_events")).alias("quarantined_pct"),
        F.col("total_video_views"),
    )


def status_totals(events: DataFrame) -> DataFrame:
    """The monitor's totals over a batch of events."""
    return with_shares(status_counts(events))


def start_status_totals(
    records: DataFrame, wh: Warehouse, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run the totals over a record stream; each batch replaces the one-row table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        wh.replace(table, with_shares(batch))

    counts = status_counts(decode_status_events(records))
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_status_totals(wh: Warehouse, table: str) -> DataFrame:
    if wh.exists(table):
        return wh.read(table).select(*TOTALS_COLUMNS)
    empty = wh.spark.createDataFrame([(0, 0, 0)], "total_events long, quarantined_events long, total_video_views long")
    return with_shares(empty)


def latest_events(events: DataFrame, n: int = LATEST_COUNT) -> DataFrame:
    """The last ``n`` events in arrival order (record time, partition, offset)."""
    newest_first = [F.col(c).desc_nulls_last() for c in ARRIVAL_ORDER]
    return events.orderBy(*newest_first).limit(n)


LATEST_COLUMNS = [
    "arrival",
    "partition",
    "offset",
    "timestamp",
    "source_platform",
    "device_type",
    "video_views",
    "status",
    "ad_id",
]


def _previous_snapshot(wh: Warehouse, table: str, batch_id: int) -> DataFrame | None:
    if not wh.exists(table):
        return None
    versions = wh.read(table)
    last = versions.filter(F.col("v") < batch_id).agg(F.max("v")).first()[0]
    if last is None:
        return None
    return versions.filter(F.col("v") == last)


def start_latest_events(
    records: DataFrame, wh: Warehouse, table: str, checkpoint: str, n: int = LATEST_COUNT, available_now: bool = True
) -> StreamingQuery:
    """Keep the latest ``n`` events, as snapshots of the last two micro-batches ``v``."""

    def update(batch: DataFrame, batch_id: int) -> None:
        current = batch.select(*LATEST_COLUMNS)
        previous = _previous_snapshot(wh, table, batch_id)
        if previous is not None:
            current = current.unionByName(previous.select(*LATEST_COLUMNS))
        newest = latest_events(current, n).withColumn("v", F.lit(batch_id).cast("bigint"))
        # At most n rows; the table can't be read while one of its partitions is replaced.
        snapshot = batch.sparkSession.createDataFrame(newest.collect(), newest.schema)
        wh.write_partition(table, snapshot, "slot", batch_id % 2)

    events = decode_status_events(records)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_latest_events(wh: Warehouse, table: str) -> DataFrame:
    """The newest snapshot, oldest event first; no rows before the first message."""
    if not wh.exists(table):
        return no_rows(wh.spark, LATEST_COLUMNS)
    versions = wh.read(table)
    last = versions.agg(F.max("v")).first()[0]
    snap = versions.filter(F.col("v") == last).select(*LATEST_COLUMNS)
    return snap.orderBy(*[F.col(c).asc() for c in ARRIVAL_ORDER])


def recent_device_counts(latest: DataFrame) -> DataFrame:
    """Events per non-NULL device among the latest events, most frequent first."""
    return (
        latest.filter(F.col("device_type").isNotNull())
        .groupBy(F.col("device_type").alias("Device"))
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.col("Count").desc(), F.col("Device").asc())
    )


def recent_views_by_platform(latest: DataFrame) -> DataFrame:
    """Video views per non-NULL platform among the latest events."""
    return (
        latest.filter(F.col("source_platform").isNotNull())
        .groupBy(F.col("source_platform").alias("Platform"))
        .agg(F.sum("video_views").cast("bigint").alias("Views"))
    )
