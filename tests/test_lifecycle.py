"""The lifecycle topic's history and totals, over messages made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from adlake.schemas import RECORD_SCHEMA
from adlake.session import new_run_folder
from adlake.sources.warehouse import Warehouse
from adlake.streaming import lifecycle, monitor


def record(offset, value):
    text = value if isinstance(value, str) else json.dumps(value)
    return (b"k", text.encode(), "ad_lifecycle_events", 0, offset, dt.datetime(2024, 2, 1, 0, offset))


def state(ad, hour, status):
    return {"ad_id": ad, "timestamp": f"2024-01-01T{hour:02}:00:00", "lifecycle_status": status}


def test_history_joins_equal_neighbours_and_takes_the_last_arrival(spark):
    messages = [state("a", 3, "PAUSED"), state("a", 1, "ACTIVE"), state("a", 2, "ENDED"), state("a", 2, "ACTIVE"), state("a", 4, None), {"ad_id": "a", "timestamp": "2024-01-01T05:00:00"}]
    messages += [state(None, 1, "ACTIVE"), {**state("a", 6, "ACTIVE"), "timestamp": "2024-13-01T00:00:00"}, "[1]", "{"]
    records = spark.createDataFrame([record(k, m) for k, m in enumerate(messages)], RECORD_SCHEMA)
    hour = lambda h: dt.datetime(2024, 1, 1, h)
    got = [tuple(r)[1:] for r in lifecycle.lifecycle_history(records).orderBy("valid_from").collect()]
    assert got == [("ACTIVE", hour(1), hour(3), False), ("PAUSED", hour(3), hour(4), False), (None, hour(4), None, True)]


def test_totals_do_not_depend_on_batches(spark):
    run = new_run_folder(spark, "test-lifecycle")
    metrics = [{"impressions": "12", "clicks": 2.9, "spend": "0.0000005", "video_views": None}, {"impressions": 1, "spend": "none"}, 5, None]
    wh = Warehouse.create(spark, "test_lifecycle")
    assert lifecycle.read_lifecycle_totals(wh, "totals").count() == 0
    for k, m in enumerate(metrics):
        message = {"lifecycle_status": "ACTIVE" if k else None, "metrics": m}
        spark.createDataFrame([record(k, message)], RECORD_SCHEMA).write.mode("append").parquet(f"{run}/in")
        if k in (1, 3):
            lifecycle.start_lifecycle_totals(monitor.record_stream(spark, f"{run}/in"), wh, "totals", f"{run}/checkpoint").awaitTermination()
    got = {r.lifecycle_status: tuple(r)[1:] for r in lifecycle.read_lifecycle_totals(wh, "totals").collect()}
    assert got == {None: (1, 25.0, 12, 2, Decimal("0.000001"), 0), "ACTIVE": (3, 75.0, 1, 0, Decimal(0), 0)}
