"""The current state of every ad and hour, kept from the status topic.

The topic republishes whole views, so counting its messages counts rows again. Here each ad
and hour has one row with what its last message said and how many there were. The
streaming state holds that for every ad and hour, so each micro-batch emits the complete
new rows of those it changed, and writing them twice after a failure does no harm. The
table is stored by day of the hour; a batch rewrites the days that it changed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.functions.money import MONEY
from adlake.sources.warehouse import DAY, NO_DAY, Warehouse
from adlake.streaming.decode import events_of, parse_status_messages, parses_as_json, value_text, whole_number

AD_HOUR = ["source_platform", "ad_id", "timestamp"]
STATE = ["status", "device_type", "impressions", "clicks", "spend", "video_views"]
COLUMNS = [*AD_HOUR, *STATE, "messages"]
_TYPES = {"impressions": "bigint", "clicks": "bigint", "spend": MONEY, "video_views": "bigint", "messages": "bigint"}

# Why a message says nothing about an ad and hour.
NO_VALUE, NO_TEXT, NO_JSON, NO_OBJECT, NO_RECORD = "no_value", "invalid_utf8", "invalid_json", "not_an_object", "no_full_record"
REJECTS = {"partition": "int", "offset": "bigint", "arrival": "timestamp", "value": "binary", "reason": "string"}


def amount(text: Column) -> Column:
    """A JSON number or numeric string as money, rounded half up; anything else is 0."""
    return F.coalesce(text.try_cast(MONEY), F.lit(0).cast(MONEY))


def current_ad_hours(records: DataFrame) -> DataFrame:
    """One row per platform, ad and time of the usable messages: the last to arrive, and their number.

    Works on a batch and on a stream. A message is usable if it is an object that holds a record.
    """
    parsed = parse_status_messages(records).filter(F.col("record").isNotNull())
    r = F.col("record")
    events = events_of(parsed, whole_number(r["impressions"]).alias("impressions"), whole_number(r["clicks"]).alias("clicks"), amount(r["spend"]).alias("spend"))
    last = F.max_by(F.struct(*STATE), F.struct("arrival", "partition", "offset"))
    return events.groupBy(*AD_HOUR).agg(last.alias("last"), F.count(F.lit(1)).alias("messages")).select(*AD_HOUR, "last.*", "messages")


def rejected_messages(records: DataFrame) -> DataFrame:
    """The status messages that aren't usable, with the reason."""
    text = value_text(F.col("value"))
    reason = (
        F.when(F.col("value").isNull(), NO_VALUE)
        .when(text.isNull(), NO_TEXT)
        .when(~parses_as_json(text), NO_JSON)
        .when(F.col("message").isNull(), NO_OBJECT)
        .when(F.col("record").isNull(), NO_RECORD)
    )
    return parse_status_messages(records).withColumn("reason", reason).filter("reason is not null").select(*REJECTS)


def _merge(wh: Warehouse, table: str, changed: DataFrame) -> None:
    """Put the rows of ``changed`` in the place of those with the same platform, ad and time."""
    changed = changed.withColumn(DAY, _day())
    days = sorted(r[0] for r in changed.select(DAY).distinct().collect())
    rows = changed
    if wh.exists(table):
        new = changed.select(*[F.col(c).alias(f"_{c}") for c in AD_HOUR])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in AD_HOUR])
        stored = wh.read_days(table, days).withColumn(DAY, _day())
        rows = stored.join(new, same, "left_anti").unionByName(changed)
    if days:
        wh.replace_together({table: rows}, days)


def _day() -> Column:
    """The day in a message's time, whose text may be anything."""
    return F.when(F.col("timestamp").rlike(r"^\d{4}-\d\d-\d\dT"), F.left("timestamp", F.lit(10))).otherwise(NO_DAY)


def start_landing(records: DataFrame, wh: Warehouse, table: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keep ``table`` at the current state of every ad and hour, and ``<table>_rejected`` at the unusable messages.

    Both queries resume from their checkpoints. The state grows with the number of ads and
    hours; for more than executors can hold in memory, let the session keep it in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``).
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        # Stored first, since the streaming state must not be evaluated more than once.
        wh.replace(f"{table}_changes", batch)
        _merge(wh, table, wh.read(f"{table}_changes"))

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        wh.write_partition(f"{table}_rejected", rejected_messages(batch), "v", batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    landing = current_ad_hours(records).writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/landing").foreachBatch(land)
    rejects = records.writeStream.option("checkpointLocation", f"{checkpoint}/rejects").foreachBatch(set_aside)
    return [writer.trigger(**trigger).start() for writer in (landing, rejects)]


def read_landed(wh: Warehouse, table: str) -> DataFrame:
    """The current state; no rows before the first usable message."""
    if wh.exists(table):
        return wh.read(table).select(*COLUMNS)
    return wh.spark.createDataFrame([], ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in COLUMNS))


def read_rejected(wh: Warehouse, table: str) -> DataFrame:
    """The messages set aside, with their reasons."""
    if wh.exists(f"{table}_rejected"):
        return wh.read(f"{table}_rejected").select(*REJECTS)
    return wh.spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in REJECTS.items()))
