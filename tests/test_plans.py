"""Physical plans: no Python in the hot path, lookups broadcast, scans pruned."""

import contextlib
import io
import os

from adlake.plans import queries


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_standardize_has_no_python_and_broadcasts_zones(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("standardize_meta", "standardize_youtube", "standardize_tiktok"):
        plan = plan_text(getattr(queries, name)(spark, folder))
        assert not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "PythonRDD"))
    assert "BroadcastHashJoin" in plan_text(queries.standardize_youtube(spark, folder))


def test_fx_join_is_broadcast(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = plan_text(queries.fx_convert_full(spark, folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_report_scan_reads_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    df = queries.platform_totals(spark, folder)
    df.collect()
    plan = plan_text(df)
    assert "ReadSchema: struct<platform_id:int,spend:decimal(18,6),video_views:bigint>" in plan


def test_basic_filter_reaches_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = plan_text(queries.standardize_meta_basic(spark, folder))
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "IsNotNull(meta_ad_id)" in pushed and "IsNotNull(pipeline_status)" in pushed
    schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "ad_name" not in schema and "account_timezone" not in schema
