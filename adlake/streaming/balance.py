"""Comparing both topics: published rows whose message is missing or damaged in one of them.

Every published row sends one message to each topic, so both must have equally many usable
messages of every ad and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.sources.warehouse import Warehouse
from adlake.streaming.decode import json_object, value_text
from adlake.streaming.messages import LIFECYCLE_TOPIC, STATUS_TOPIC

KEY = ["ad_id", "timestamp"]
COUNTS = {"status_messages": STATUS_TOPIC, "lifecycle_messages": LIFECYCLE_TOPIC}


def message_counts(records: DataFrame) -> DataFrame:
    """Per ad and time, as the messages state them: the messages of each topic whose value is a JSON object."""
    messages = records.filter(F.col("topic").isin(*COUNTS.values())).select("topic", json_object(value_text(F.col("value"))).alias("m")).filter("m is not null")
    return messages.groupBy(*[F.col("m")[c].alias(c) for c in KEY]).agg(*[F.count_if(F.col("topic") == t).alias(c) for c, t in COUNTS.items()])


def start_message_counts(records: DataFrame, wh: Warehouse, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep in ``table`` how many messages of each ad and time every batch brought.

    No state is kept between batches, and a batch that is repeated after a failure replaces
    its own counts, so neither the order of messages nor a restart changes the sums.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        wh.write_partition(table, message_counts(batch), "batch", batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    return records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count).trigger(**trigger).start()


def lost_messages(wh: Warehouse, table: str) -> DataFrame:
    """The ads and times of which the topics have different numbers of messages up to now."""
    if not wh.exists(table):
        return wh.spark.createDataFrame([], "ad_id string, timestamp string, status_messages bigint, lifecycle_messages bigint")
    return wh.read(table).groupBy(*KEY).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS]).filter("status_messages <> lifecycle_messages")
