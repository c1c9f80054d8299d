"""End-to-end jobs: a failing conversion writes nothing; laws between the outputs."""

import os

import pytest
from pyspark.sql import functions as F

from adlake.functions.zones import zone_table
from adlake.operators import fx as fxops
from adlake.operators.standardize import conform, split_quarantine
from adlake.plans import jobs
from adlake.sources.feeds import fx_rates, raw_feeds
from adlake.sources.warehouse import Warehouse
from adlake.specs import FULL_PLATFORMS


def test_bad_meta_zone_replaces_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    wh = Warehouse.create(spark, "test_fail")
    feeds = raw_feeds(spark, folder, FULL_PLATFORMS)
    assert jobs.standardize_feeds_full(wh, feeds, fx_rates(spark, folder))
    before = (wh.read(jobs.UNIFIED).count(), wh.read(jobs.QUARANTINE).count())
    broken = dict(feeds)
    broken["meta"] = feeds["meta"].withColumn("account_timezone", F.lit("Nowhere/City"))
    with pytest.raises(Exception, match="cannot convert"):
        jobs.standardize_feeds_full(wh, broken, fx_rates(spark, folder))
    assert (wh.read(jobs.UNIFIED).count(), wh.read(jobs.QUARANTINE).count()) == before
    total = sum(df.count() for df in feeds.values())
    assert before[0] + before[1] == total


def test_no_feeds_means_no_output(spark, data_dir):
    wh = Warehouse.create(spark, "test_nofeeds")
    assert jobs.standardize_feeds_full(wh, {}, fx_rates(spark, os.path.join(data_dir, "sf0.001"))) is False
    assert not wh.exists(jobs.UNIFIED)


def test_both_tables_come_from_one_compressed_write(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    wh, feeds = Warehouse.create(spark, "test_once"), raw_feeds(spark, folder, FULL_PLATFORMS)
    jobs.standardize_feeds_full(wh, feeds, fx_rates(spark, folder), export_csv=False)
    valid, held = split_quarantine(jobs.full_rows(feeds, zone_table(spark)))
    expected = {jobs.UNIFIED: fxops.convert_full(valid, fxops.prepare_rates(fx_rates(spark, folder))), jobs.QUARANTINE: held}
    written = set()
    for table, rows in expected.items():
        rows, stored = conform(rows), wh.read(table)
        assert rows.exceptAll(stored).isEmpty() and stored.exceptAll(rows).isEmpty()
        files = [r[0] for r in stored.select(F.input_file_name()).distinct().collect()]
        assert all(".zstd." in f for f in files)
        written |= {f.partition("/outcome=")[0] for f in files}
    assert len(written) == 1
