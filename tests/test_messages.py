"""Message encoding, tolerant decoding, the relay's JSON test and the monitor streams."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from adlake.schemas import RECORD_SCHEMA, VIEW_COLUMNS
from adlake.session import new_run_folder
from adlake.sources.warehouse import Warehouse
from adlake.streaming import monitor, relay
from adlake.streaming.decode import decode_status_events
from adlake.streaming.messages import LIFECYCLE_TOPIC, STATUS_TOPIC, encode_messages, publish, read_published

VIEW_DDL = (
    "ad_id string, timestamp_utc timestamp_ntz, platform string, ad_lifecycle_status string, device_type string, "
    "impressions bigint, clicks bigint, spend decimal(18,6), currency string, video_views bigint, pipeline_status string"
)


def test_encode_then_decode_recovers_the_fields(spark):
    rows = [
        ("a1", dt.datetime(2024, 1, 1, 12), "meta", "ACTIVE", "mobile", 10, 2, Decimal("1.5"), "USD", 7, "VALIDATED"),
        ("a2", dt.datetime(2024, 1, 1, 13), "tiktok", None, None, None, None, None, "PHP", None, "QUARANTINED"),
    ]
    view = spark.createDataFrame(rows, VIEW_DDL)
    messages = encode_messages(view).collect()
    assert [m.topic for m in messages] == [STATUS_TOPIC, LIFECYCLE_TOPIC] * 2
    status = json.loads(bytes(messages[0].value))
    assert status["timestamp"] == "2024-01-01T12:00:00" and status["source_platform"] == "meta"
    assert set(status["full_record"]) == set(VIEW_COLUMNS)
    assert status["full_record"]["spend"] == 1.5 and status["full_record"]["video_views"] == 7
    life = json.loads(bytes(messages[3].value))
    assert life["metrics"] == {"impressions": None, "clicks": None, "spend": None, "video_views": None}
    assert life["device_type"] is None and bytes(messages[3].key) == b"a2"

    records = spark.createDataFrame(
        [(bytes(m.key), bytes(m.value), m.topic, 0, i, dt.datetime(2024, 1, 2)) for i, m in enumerate(messages)],
        RECORD_SCHEMA,
    )
    events = decode_status_events(records).orderBy("offset").collect()
    assert [(e.ad_id, e.status, e.device_type, e.video_views) for e in events] == [
        ("a1", "VALIDATED", "mobile", 7),
        ("a2", "QUARANTINED", None, 0),
    ]


# Dirty status messages, made up for the test.
DIRTY = [
    b"{bad",
    b"[1]",
    b"null",
    None,
    b"{}",
    b'{"full_record": 5}',
    b'{"full_record": null}',
    b'{"status": "X", "full_record": {"device_type": null, "video_views": 12.0}}',
    b'{"status": "QRN", "full_record": {"video_views": "12"}}',
    b'{"status": "qrn", "full_record": {"video_views": NaN, "device_type": "tv"}}',
    b'{"status": " QUAR", "full_record": {"video_views": "12.7"}}',
    b'{"status": "ERROR", "full_record": {"video_views": null}}',
]


def dirty_records(spark, copies=1):
    rows = []
    offset = 0
    for _ in range(copies):
        for value in DIRTY:
            rows.append((b"k", value, STATUS_TOPIC, offset % 3, offset, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=offset)))
            offset += 1
    rows.append((b"k", b"{}", LIFECYCLE_TOPIC, 0, offset, dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_decode_skips_and_defaults(spark):
    events = decode_status_events(dirty_records(spark)).orderBy("offset").collect()
    got = [(e.status, e.device_type, e.video_views) for e in events]
    assert got == [
        (None, "unknown", 0),
        (None, "unknown", 0),
        (None, "unknown", 0),
        ("X", None, 12),
        ("QRN", "unknown", 12),
        ("qrn", "tv", 0),
        (" QUAR", "unknown", 12),
        ("ERROR", "unknown", 0),
    ]


def test_totals_count_exact_codes(spark):
    totals = monitor.status_totals(decode_status_events(dirty_records(spark))).first()
    assert (totals.total_events, totals.quarantined_events, totals.valid_events) == (8, 2, 6)
    assert totals.total_video_views == 36
    assert abs(totals.quarantined_pct - 25.0) < 1e-9


def test_relay_forwards_any_json(spark):
    rows = relay.relay_rows(dirty_records(spark)).orderBy("offset").collect()
    assert [r.offset for r in rows] == [1, 2, 4, 5, 6, 7, 8, 9, 10, 11]
    assert rows[0].payload == "[1]" and rows[0].channel == "pipeline-updates" and rows[0].event == "new-status"
    severity = relay.event_severity(spark.createDataFrame(rows)).orderBy("offset").collect()
    assert [(s.status, s.severity) for s in severity] == [
        (None, None),
        (None, None),
        (None, None),
        ("X", None),
        ("QRN", None),
        ("qrn", None),
        (" QUAR", None),
        ("ERROR", "error"),
    ]


def _write_batches(spark, records, folder, batches):
    ids = records.select("offset").orderBy("offset").collect()
    cut = [ids[i * len(ids) // batches].offset for i in range(batches)] + [ids[-1].offset + 1]
    for lo, hi in zip(cut, cut[1:]):
        records.filter((F.col("offset") >= lo) & (F.col("offset") < hi)).write.mode("append").parquet(folder)


def test_stream_equals_batch_across_a_restart(spark):
    records = dirty_records(spark, copies=3)  # 36 status messages, 24 counted events
    run = new_run_folder(spark, "test-monitor")
    wh = Warehouse.create(spark, "test_monitor")
    source, totals, checkpoint = f"{run}/source", "status_totals", f"{run}/checkpoint"
    ordered = records.orderBy("offset").collect()
    head = spark.createDataFrame(ordered[:10], RECORD_SCHEMA)
    tail = spark.createDataFrame(ordered[10:], RECORD_SCHEMA)
    head.write.parquet(source)
    monitor.start_status_totals(monitor.record_stream(spark, source, max_files_per_trigger=1), wh, totals, checkpoint).awaitTermination()
    _write_batches(spark, tail, source, 3)
    monitor.start_status_totals(monitor.record_stream(spark, source, max_files_per_trigger=1), wh, totals, checkpoint).awaitTermination()
    streamed = monitor.read_status_totals(wh, totals).first()
    batch = monitor.status_totals(decode_status_events(records)).first()
    assert streamed == batch and streamed.total_events == 24


def test_latest_twenty_over_several_batches(spark):
    records = dirty_records(spark, copies=3)
    run = new_run_folder(spark, "test-latest")
    _write_batches(spark, records, f"{run}/source", 3)
    stream = monitor.record_stream(spark, f"{run}/source", max_files_per_trigger=1)
    wh = Warehouse.create(spark, "test_latest")
    monitor.start_latest_events(stream, wh, "latest_events", f"{run}/checkpoint").awaitTermination()
    latest = monitor.read_latest_events(wh, "latest_events")
    expected = monitor.latest_events(decode_status_events(records).select(*monitor.LATEST_COLUMNS))
    assert sorted(r.offset for r in latest.collect()) == sorted(r.offset for r in expected.collect())
    assert latest.count() == 20
    counts = monitor.recent_device_counts(latest).collect()
    assert sum(c.Count for c in counts) <= 20


def test_relay_survives_a_failing_sender(spark):
    records = dirty_records(spark, copies=2)
    run = new_run_folder(spark, "test-relay")
    _write_batches(spark, records, f"{run}/source", 2)

    def sender(channel, event, payload):
        if "QRN" in payload:
            raise ConnectionError("push service refused the message")  # made up for the test

    wh = Warehouse.create(spark, "test_relay")
    stream = monitor.record_stream(spark, f"{run}/source", max_files_per_trigger=1)
    relay.start_relay(stream, sender, wh, "relayed", f"{run}/checkpoint").awaitTermination()
    relayed = relay.read_relayed(wh, "relayed")
    expected = relay.relay_rows(records)
    assert relayed.count() == expected.count() == 20
    assert relayed.select("partition", "offset").distinct().count() == 20


def test_published_files_are_compressed_well(spark, tmp_path):
    messages = spark.createDataFrame([("t", b"k", b"v")], "topic string, key binary, value binary")
    publish(messages, path=f"{tmp_path}/bus")
    assert all(".zstd." in f for f in spark.read.parquet(f"{tmp_path}/bus").inputFiles())
    publish(messages, path=f"{tmp_path}/plain", options={"compression": "none"})
    assert [tuple(r) for r in read_published(spark, f"{tmp_path}/plain").collect()] == [("t", b"k", b"v")]
