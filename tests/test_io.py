"""CSV ingest (with a bad file), export round trip, upload preview."""

import os

from adlake.schemas import UNIFIED_SCHEMA
from adlake.session import new_run_folder
from adlake.sources.csv_files import (
    ingest_csv_folder,
    preview_upload,
    read_typed_csv,
    stage_upload,
    write_csv,
)
from adlake.sources.warehouse import Warehouse


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_ingest_reports_each_file_and_skips_bad_ones(spark):
    folder = local(new_run_folder(spark, "test-ingest"))
    os.makedirs(folder)
    with open(f"{folder}/raw_demo_feed.csv", "w") as f:
        f.write("id,zone,clicks\n1, Asia/Tokyo ,3\n2,NA,\n2,NA,\n")
    with open(f"{folder}/Other_Feed.csv", "w") as f:
        f.write("a,a\n1,2\n")  # a repeated column name cannot be loaded
    with open(f"{folder}/notes.CSV", "w") as f:
        f.write("x\n1\n")
    wh = Warehouse.create(spark, "test_ingest")
    report = {r.table_name: (r.rows, r.loaded) for r in ingest_csv_folder(spark, folder, wh).collect()}
    assert report["raw_demo_feed"] == (3, True)
    assert "notes" not in report
    loaded = wh.read("raw_demo_feed").orderBy("id").collect()
    assert loaded[0].zone == " Asia/Tokyo " and loaded[1].zone is None and loaded[1].clicks is None


def test_csv_export_round_trip(spark, data_dir):
    import datetime as dt
    from decimal import Decimal

    data = spark.createDataFrame(
        [
            ("a", "meta", dt.datetime(2024, 1, 1, 8), 1, 2, Decimal("1.250000"), "USD", " VAL ", None, 3, "mobile"),
            ("b", "x", dt.datetime(2024, 1, 1, 9), 0, 0, Decimal("0"), "USD", "", "ACTIVE", 0, "unknown"),
        ],
        UNIFIED_SCHEMA,
    )
    path = new_run_folder(spark, "test-export")
    write_csv(data, path)
    back = read_typed_csv(spark, path, UNIFIED_SCHEMA)
    assert sorted(back.collect()) == sorted(data.collect())


def test_upload_preview_keeps_file_order(spark):
    folder = local(new_run_folder(spark, "test-upload"))
    os.makedirs(folder)
    lines = ["id,name"] + [f"{i},n{i}" for i in range(9, 0, -1)]
    with open(f"{folder}/export.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    staged = stage_upload(spark, f"{folder}/export.csv", f"{folder}/staging")
    assert staged.endswith("staging/export.csv")
    assert [r.id for r in preview_upload(spark, staged).collect()] == ["9", "8", "7", "6", "5"]
