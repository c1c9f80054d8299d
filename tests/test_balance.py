"""Comparing both topics, over messages made up for the test."""

import datetime as dt
import json

from adlake.schemas import RECORD_SCHEMA
from adlake.session import new_run_folder
from adlake.sources.warehouse import Warehouse
from adlake.streaming import balance, monitor
from adlake.streaming.messages import LIFECYCLE_TOPIC, STATUS_TOPIC


def test_late_messages_restore_the_balance_across_restarts(spark):
    run, wh = new_run_folder(spark, "test-balance"), Warehouse.create(spark, "test_balance")
    offsets = iter(range(100))
    assert balance.lost_messages(wh, "counts").count() == 0

    def arrive(*messages):
        records = []
        for topic, value in messages:
            offset = next(offsets)
            text = value if isinstance(value, str) else json.dumps(value)
            records.append((b"k", text.encode(), topic, 0, offset, dt.datetime(2024, 1, 1, 0, offset)))
        spark.createDataFrame(records, RECORD_SCHEMA).write.mode("append").parquet(f"{run}/in")
        balance.start_message_counts(monitor.record_stream(spark, f"{run}/in"), wh, "counts", f"{run}/checkpoint").awaitTermination()
        return {tuple(r) for r in balance.lost_messages(wh, "counts").collect()}

    a, b, none = {"ad_id": "a", "timestamp": "1"}, {"ad_id": "b", "timestamp": "1"}, {"timestamp": None}
    got = arrive((STATUS_TOPIC, a), (STATUS_TOPIC, b), (LIFECYCLE_TOPIC, b), (STATUS_TOPIC, b), (LIFECYCLE_TOPIC, '{"ad_id": "a", "times'), ("other", a))
    assert got == {("a", "1", 1, 0), ("b", "1", 2, 1)}
    assert arrive((LIFECYCLE_TOPIC, a), (LIFECYCLE_TOPIC, none), (STATUS_TOPIC, "[1]")) == {("b", "1", 2, 1), (None, None, 0, 1)}
    assert arrive((LIFECYCLE_TOPIC, b), (STATUS_TOPIC, {"ad_id": None})) == set()
