"""Messages and exports that only look well-formed; all of them are made up for the tests."""

import json

from pyspark.sql import functions as F

from adlake.sources.csv_files import ingest_csv_folder, read_typed_csv
from adlake.sources.warehouse import Warehouse
from adlake.streaming.decode import decode_status_events, no_rows, parses_as_json
from adlake.streaming.messages import STATUS_TOPIC
from adlake.streaming.monitor import LATEST_COLUMNS, read_latest_events
from adlake.streaming.relay import read_relayed


def test_json_validity(spark):
    valid = ['{"status": "X"}', "[1]", "null", "12.0", '"text"', " true ", "NaN", '{"a": {"b": [1, 2]}}', "[]", '["end"]']
    invalid = ["{'status': 'X'}", '{"status": "X"} trailing', "[1] junk", "1 2", '{"status": ', "", "1, 2", "]["]
    rows = spark.createDataFrame([(t,) for t in valid + invalid], "t string").select("t", parses_as_json(F.col("t")).alias("ok")).collect()
    assert {r.t for r in rows if r.ok} == set(valid)


def test_records_that_are_not_objects(spark):
    messages = [
        {"full_record": {"device_type": "tv", "video_views": 11.9999999}},
        {"full_record": json.dumps({"device_type": "tv", "video_views": 5})},
        {"full_record": {"device_type": "tv", "video_views": "-3.7"}},
        {"full_record": 5},
    ]
    rows = [(0, i, json.dumps(m).encode(), STATUS_TOPIC) for i, m in enumerate(messages)]
    records = spark.createDataFrame(rows, "partition int, offset long, value binary, topic string").withColumn("timestamp", F.current_timestamp())
    events = decode_status_events(records).orderBy("offset").collect()
    assert [(e.device_type, e.video_views) for e in events] == [("tv", 11), ("unknown", 0), ("tv", -3), ("unknown", 0)]


def test_line_breaks_quotes_and_commas_survive_csv(spark, tmp_path):
    texts = ["line\nbreak", 'say "hi", x', "a,b", "", None, "plain"]
    wh = Warehouse.create(spark, "reading")
    wh.replace_csv("export", spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string").coalesce(1))
    schema = wh.read("export").schema
    back = read_typed_csv(spark, wh.location_of("export"), schema).orderBy("id").collect()
    assert [r.t for r in back] == texts
    (tmp_path / "ads.csv").write_text('id,t\n1,"two\nlines"\n2,"a ""quoted"", word"\n')
    report = ingest_csv_folder(spark, str(tmp_path), wh).collect()
    assert [(r.rows, r.loaded) for r in report] == [(2, True)]
    assert {r.t for r in wh.read("ads").collect()} == {"two\nlines", 'a "quoted", word'}


def test_csv_exports_are_compressed(spark):
    wh = Warehouse.create(spark, "compressed")
    wh.replace_csv("export", spark.range(9))
    files = spark.read.table(wh.name("export")).inputFiles()
    assert files and all(f.endswith(".csv.gz") for f in files)
    assert sorted(r.id for r in wh.read("export").collect()) == list(range(9))


def test_outputs_before_the_first_message(spark):
    wh = Warehouse.create(spark, "silent")
    assert read_latest_events(wh, "latest").collect() == [] == read_relayed(wh, "relayed").collect()
    assert no_rows(spark, LATEST_COLUMNS).columns == LATEST_COLUMNS
