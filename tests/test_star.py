"""Star loading: stable ids across loads, reruns, reset, migration and planted faults."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adlake.operators import quality, star
from adlake.plans import jobs
from adlake.schemas import UNIFIED_SCHEMA
from adlake.sources import warehouse
from adlake.sources.warehouse import Warehouse


def rows(spark, data):
    return spark.createDataFrame(data, UNIFIED_SCHEMA)


def u(ad, platform, hour, device, status="ACTIVE", views=1):
    return (ad, platform, dt.datetime(2024, 1, 7, hour), 1, 2, Decimal("1.5"), "USD", "VALIDATED", status, views, device)


def members(wh):
    return {(r.dimension, r.member): r.id for r in star.dimension_members(wh).collect()}


def test_incremental_loads_keep_ids(spark):
    wh = Warehouse.create(spark, "test_star")
    first = rows(spark, [u("a", "meta", 1, "mobile"), u("b", "tiktok", 2, "tv", None)])
    star.model_star(wh, first, star.FULL)
    before = members(wh)
    assert before[("device", "mobile")] == 1 and before[("device", "tv")] == 2
    second = rows(spark, [u("a", "meta", 1, "mobile"), u("c", "linkedin", 3, "desktop", "PAUSED"), u("d", "meta", 1, None)])
    view = star.model_star(wh, second, star.FULL)
    after = members(wh)
    assert all(after[k] == v for k, v in before.items())
    assert after[("device", "desktop")] == 3 and after[("platform", "linkedin")] == 3
    assert view.count() == 3
    assert sorted(view.select("device_type").collect(), key=str) == sorted(
        [("mobile",), ("desktop",), (None,)], key=str
    )
    assert wh.read(star.FACT).count() == 3


def test_rerun_changes_nothing_and_keeps_one_fact_copy(spark):
    wh = Warehouse.create(spark, "test_rerun")
    data = rows(spark, [u("a", "meta", 1, "mobile"), u("a", "meta", 1, "mobile")])
    star.model_star(wh, data, star.FULL)
    once = members(wh)
    star.model_star(wh, data, star.FULL)
    assert members(wh) == once and wh.read(star.FACT).count() == 2


def test_day_of_week_follows_the_profile(spark):
    sunday = rows(spark, [u("a", "meta", 1, "mobile")])
    full, basic = Warehouse.create(spark, "test_dow_f"), Warehouse.create(spark, "test_dow_b")
    star.model_star(full, sunday, star.FULL)
    star.model_star(basic, sunday, star.BASIC)
    assert full.read("dim_time").first().day_of_week == 6
    assert basic.read("dim_time").first().day_of_week == 0


def test_empty_input_keeps_full_fact_but_empties_basic(spark):
    data = rows(spark, [u("a", "meta", 1, "mobile")])
    empty = rows(spark, [])
    full, basic = Warehouse.create(spark, "test_empty_f"), Warehouse.create(spark, "test_empty_b")
    star.model_star(full, data, star.FULL)
    star.model_star(basic, data, star.BASIC)
    star.model_star(full, empty, star.FULL)
    star.model_star(basic, empty, star.BASIC)
    assert full.read(star.FACT).count() == 1 and basic.read(star.FACT).count() == 0


def test_reset_and_migration(spark):
    wh = Warehouse.create(spark, "test_reset")
    star.model_star(wh, rows(spark, [u("a", "meta", 1, "mobile")]), star.FULL)
    star.reset_star(wh)
    star.reset_star(wh)
    assert [wh.exists(t) for t in star.RESET_DROPS] == [False, False, False]
    assert all(wh.exists(t) for t in star.RESET_KEEPS)
    old = Warehouse.create(spark, "test_migrate")
    old.replace(star.FACT, spark.createDataFrame([(1, "a"), (2, "b")], "fact_id bigint, ad_id string"))
    assert star.add_video_views_column(old) is True
    assert star.add_video_views_column(old) is False
    assert [r.video_views for r in old.read(star.FACT).orderBy("fact_id").collect()] == [0, 0]


def test_checks_find_planted_faults(spark):
    wh = Warehouse.create(spark, "test_faults")
    star.model_star(wh, rows(spark, [u("a", "meta", 1, "mobile"), u("b", "x", 2, "tv")]), star.FULL)
    clean = {r.fact_column: r.orphan_rows for r in quality.check_referential_integrity(wh).collect()}
    assert set(clean.values()) == {0}
    fact = wh.read(star.FACT)
    orphan = fact.limit(1).withColumn("device_id", F.lit(99)).withColumn("fact_id", F.lit(99).cast("bigint"))
    wh.append(star.FACT, orphan.select(*fact.columns))
    found = {r.fact_column: r.orphan_rows for r in quality.check_referential_integrity(wh).collect()}
    assert found["device_id"] == 1 and found["platform_id"] == 0
    tables = {t: wh.read(t) for t in ("dim_platform", "dim_time", "dim_account", "dim_ad_status", "dim_device", star.FACT)}
    tables["dim_device"] = tables["dim_device"].unionByName(
        spark.createDataFrame([(1, "x" * 60)], "device_id int, device_type string")
    )
    report = {r.constraint_name: r.violations for r in quality.check_constraints(tables).collect()}
    assert report["unique:dim_device.device_id"] == 1
    assert report["max_length:dim_device.device_type"] == 1
    assert report["unique:fact_ad_performance.fact_id"] == 0
    assert report["not_null:fact_ad_performance.ad_id"] == 0


def test_quarantine_separation_flags_leaks(spark):
    unified = rows(spark, [u("a", "meta", 1, "mobile")]).withColumn("pipeline_status", F.lit("QUARANTINED"))
    quarantine = unified.withColumn("pipeline_status", F.lit("VALIDATED"))
    got = {r.table_name: (r.flagged_rows, r.other_rows, r.passed) for r in quality.check_quarantine_separation(unified, quarantine).collect()}
    assert got == {"unified_ads": (1, 0, False), "ads_quarantine": (0, 1, False)}


def test_enforced_constraints_refuse_the_load(spark):
    import pytest

    wh = Warehouse.create(spark, "test_enforce")
    long_status = rows(spark, [u("a", "meta", 1, "mobile")]).withColumn("pipeline_status", F.lit("V" * 60))
    with pytest.raises(star.ConstraintViolation, match="max_length:fact_ad_performance.pipeline_status=1"):
        star.model_star(wh, long_status, star.FULL, enforce_constraints=True)
    assert not wh.exists(star.FACT)
    star.model_star(wh, long_status, star.FULL)
    assert wh.read(star.FACT).count() == 1


def test_pending_violations_are_those_of_the_loaded_star(spark):
    wh = Warehouse.create(spark, "test_pending")
    long = "L" * 60
    data = rows(spark, [u("a" * 300, "meta", 1, long), u("b", "meta", 1, long, long), u(None, "meta", 2, None, "S" * 51), u("c", "meta", 2, "tv", None)])
    pending = {r.constraint_name: r.violations for r in quality.pending_violations(data).collect() if r.violations}
    star.model_star(wh, data, star.FULL)
    tables = {t: wh.read(t) for t in ("dim_platform", "dim_time", "dim_account", "dim_ad_status", "dim_device", star.FACT)}
    report = quality.check_constraints(tables).collect()
    assert len(report) == 24 and pending == {r.constraint_name: r.violations for r in report if r.violations}
    assert pending["max_length:dim_device.device_type"] == 1 and pending["max_length:dim_ad_status.lifecycle_status"] == 2


def test_numbering_is_dense_and_ordered_within_each_group(spark):
    from adlake.operators.ids import number_in_order

    wh = Warehouse.create(spark, "test_ids")
    keys = spark.range(5000).select((F.col("id") % 10 == 0).alias("g"), F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    numbered = number_in_order(wh, keys.repartition(7), "g", [F.col("k").desc()], "numbered")
    for group, size in ((True, 500), (False, 4500)):
        got = [(r.n, r.k) for r in numbered.filter(F.col("g") == group).orderBy("n").collect()]
        assert [n for n, _ in got] == list(range(1, size + 1))
        assert [k for _, k in got] == sorted((k for _, k in got), reverse=True)


def test_fact_is_written_as_its_rows_are_read(spark, monkeypatch):
    wh = Warehouse.create(spark, "test_gathered")
    wh.replace_together({jobs.UNIFIED: jobs.by_day(rows(spark, [u("a", "meta", 1, "tv"), u("a", "meta", 1, "tv"), u("b", "x", 2, None)]))})
    monkeypatch.setattr(warehouse, "dealt_by_day", None)  # no rows are dealt anew
    view = jobs.model_star(wh, star.FULL)
    assert sorted((r.ad_id, r.platform) for r in view.collect()) == [("a", "meta"), ("a", "meta"), ("b", "x")]
