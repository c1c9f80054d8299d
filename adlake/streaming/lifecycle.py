"""The lifecycle topic: running totals per delivery state, and the history of every ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.functions.money import TOTAL_MONEY
from adlake.sources.warehouse import Warehouse
from adlake.streaming.decode import AS_MAP, STRICT_JSON, json_object, value_text, whole_number
from adlake.streaming.messages import LIFECYCLE_TOPIC

COUNTS = ("impressions", "clicks", "video_views")
TOTALS = "lifecycle_status string, events bigint, events_pct double, total_impressions bigint, total_clicks bigint, total_spend decimal(38,6), total_video_views bigint"
TIME_FORM = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def decode_lifecycle_events(records: DataFrame) -> DataFrame:
    """One event per lifecycle message whose value is a JSON object; metrics that are
    missing or no numbers are 0."""
    text = value_text(F.col("value"))
    parsed = records.filter(F.col("topic") == F.lit(LIFECYCLE_TOPIC)).select(
        "timestamp", "partition", "offset", json_object(text).alias("_m"), F.from_json(text, f"metrics {AS_MAP}", STRICT_JSON)["metrics"].alias("_n")
    )
    m, metrics = F.col("_m"), F.col("_n")
    return parsed.filter(m.isNotNull()).select(
        F.struct("timestamp", "partition", "offset").alias("arrival"),
        m["ad_id"].alias("ad_id"),
        m["timestamp"].alias("timestamp"),
        m["lifecycle_status"].alias("lifecycle_status"),
        *[whole_number(metrics[c]).alias(c) for c in COUNTS],
        F.coalesce(metrics["spend"].try_cast(TOTAL_MONEY), F.lit(0).cast(TOTAL_MONEY)).alias("spend"),
    )


def start_lifecycle_totals(records: DataFrame, wh: Warehouse, table: str, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` at the counts and sums per lifecycle status of all messages up to now."""

    def write(batch: DataFrame, batch_id: int) -> None:
        wh.replace(table, batch)

    counts = decode_lifecycle_events(records).groupBy("lifecycle_status").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.sum(c).alias(f"total_{c}") for c in COUNTS],
        F.sum("spend").cast(TOTAL_MONEY).alias("total_spend"),
    )
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(availableNow=True).start()


def read_lifecycle_totals(wh: Warehouse, table: str) -> DataFrame:
    """The totals with each status's share of all events; no rows before the first message."""
    if not wh.exists(table):
        return wh.spark.createDataFrame([], TOTALS)
    totals = wh.read(table)
    everything = totals.agg(F.sum("events")).first()[0]
    share = F.col("events").cast("double") * 100 / F.lit(everything)
    return totals.withColumn("events_pct", share).select(*[c.split()[0] for c in TOTALS.split(", ")])


def lifecycle_history(records: DataFrame) -> DataFrame:
    """The periods in which every ad had each lifecycle status.

    Of messages for the same ad and time, the last to arrive counts. Messages without an
    ad id or a valid time are left out.
    """
    events = decode_lifecycle_events(records).withColumn("at", F.when(F.col("timestamp").rlike(TIME_FORM), F.col("timestamp").try_cast("timestamp_ntz")))
    states = (
        events.filter(F.col("ad_id").isNotNull() & F.col("at").isNotNull())
        .groupBy("ad_id", "at")
        .agg(F.max_by(F.struct("lifecycle_status"), "arrival").alias("state"))
        .select("ad_id", "at", "state.lifecycle_status")
    )
    by_time = Window.partitionBy("ad_id").orderBy("at")
    before = F.lag(F.struct("lifecycle_status")).over(by_time)
    changes = states.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(F.struct("lifecycle_status")))
    until = F.lead("at").over(by_time)
    return changes.select("ad_id", "lifecycle_status", F.col("at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))
