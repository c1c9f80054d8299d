"""The status topic as a table of current states, over batches and restarts."""

import datetime as dt
import json
import random

from adlake.schemas import RECORD_SCHEMA
from adlake.session import new_run_folder
from adlake.sources.warehouse import Warehouse
from adlake.streaming import landing, monitor, relay
from adlake.streaming.messages import STATUS_TOPIC

START = dt.datetime(2024, 1, 1)


def record(offset, value, partition=0, minute=None):
    return (b"k", value, STATUS_TOPIC, partition, offset, START + dt.timedelta(minutes=offset if minute is None else minute))


def message(ad, hour, status, **fields):
    body = {"ad_id": ad, "timestamp": hour, "status": status, "source_platform": "meta", "full_record": fields}
    return json.dumps(body).encode()


def made_up_messages(count=60, seed=1):
    """Messages invented for the test: few ads and hours, many repeats, in a random order of arrival."""
    draw = random.Random(seed)
    hours = ["2024-01-01T05:00:00", "2024-01-02T05:00:00", "no time", None]
    minutes = draw.sample(range(1000), count)
    return [
        record(k, message(draw.choice(["a", "b", None]), draw.choice(hours), f"S{k}", clicks=k, spend=f"{k}.0000005", device_type="tv"), k % 3, minutes[k]) for k in range(count)
    ]


def last_to_arrive(records):
    """The expected table, record by record."""
    state = {}
    for _, value, _, partition, offset, arrival in records:
        m = json.loads(value)
        key = (m["source_platform"], m["ad_id"], m["timestamp"])
        count, best, _ = state.get(key, (0, (dt.datetime.min, 0, 0), None))
        here = (arrival, partition, offset)
        state[key] = (count + 1, max(best, here), m if here > best else state[key][2])
    return {key: (m["status"], m["full_record"]["clicks"], f"{m['full_record']['clicks']}.000001", count) for key, (count, _, m) in state.items()}


def test_last_message_wins_across_batches_and_a_restart(spark):
    records = made_up_messages()
    run, wh = new_run_folder(spark, "test-landing"), Warehouse.create(spark, "test_landing")
    for part in (records[:25], records[25:40], records[40:]):
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/source")
        stream = monitor.record_stream(spark, f"{run}/source", max_files_per_trigger=1)
        for query in landing.start_landing(stream, wh, "ad_hours", f"{run}/checkpoint"):
            query.awaitTermination()
    rows = landing.read_landed(wh, "ad_hours").collect()
    assert {(r.source_platform, r.ad_id, r.timestamp): (r.status, r.clicks, str(r.spend), r.messages) for r in rows} == last_to_arrive(records)
    assert len(rows) == 12 and landing.read_rejected(wh, "ad_hours").count() == 0


def test_unusable_messages_are_set_aside_with_a_reason(spark):
    values = [None, b"\xff", b"{", b'{"status":"X"},"end"] x', b"[1]", b"null", b'{"full_record": 5}', b"{}", message("a", "t", "S"), message("a", "t", "S", spend=float("nan"), clicks="x")]
    records = spark.createDataFrame([record(k, v) for k, v in enumerate(values)], RECORD_SCHEMA)
    reasons = [r.reason for r in landing.rejected_messages(records).orderBy("offset").collect()]
    assert reasons == ["no_value", "invalid_utf8", "invalid_json", "invalid_json", "not_an_object", "not_an_object", "no_full_record", "no_full_record"]
    (row,) = landing.current_ad_hours(records).collect()
    assert (row.messages, row.clicks, row.spend, row.device_type) == (2, 0, 0, "unknown")


def test_relay_forwards_nothing_from_before_its_first_start(spark):
    run, wh = new_run_folder(spark, "test-first-start"), Warehouse.create(spark, "test_first_start")

    def arrive(offsets, partition=0):
        spark.createDataFrame([record(k, b"{}", partition) for k in offsets], RECORD_SCHEMA).write.mode("append").parquet(f"{run}/source")

    def relayed():
        start = relay.first_start(wh, "relayed", spark.read.parquet(f"{run}/source"))
        stream = monitor.record_stream(spark, f"{run}/source")
        relay.start_relay(stream, lambda *message: None, wh, "relayed", f"{run}/checkpoint", start=start).awaitTermination()
        return sorted((r.partition, r.offset) for r in relay.read_relayed(wh, "relayed").collect())

    arrive(range(5))
    assert relayed() == []
    arrive([5, 6])
    arrive([0], partition=1)  # a partition that is new
    assert relayed() == [(0, 5), (0, 6), (1, 0)]
    assert relayed() == [(0, 5), (0, 6), (1, 0)]
