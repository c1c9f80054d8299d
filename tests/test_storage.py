"""How tables stored by day are written: tasks of bounded size, and no sort that could spill."""

from pyspark.sql import functions as F

from adlake.sources.warehouse import DAY, Warehouse


def files_by_day(wh, table):
    files = wh.spark.table(wh.name(table)).select(DAY, F.input_file_name().alias("file")).distinct()
    return {r[DAY]: r["count"] for r in files.groupBy(DAY).count().collect()}


def test_a_day_with_many_rows_is_written_by_several_tasks(spark):
    wh, size = Warehouse.create(spark, "test_split_day"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 40000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    before = spark.conf.get(size)
    spark.conf.set(size, "500k")
    try:
        wh.replace_together({"days": rows.withColumn(DAY, F.when(F.col("id") < 3, "2024-01-01").otherwise("2024-01-02"))})
    finally:
        spark.conf.set(size, before)
    files = files_by_day(wh, "days")
    assert files["2024-01-01"] == 1 and files["2024-01-02"] > 1
    assert wh.read("days").exceptAll(rows).isEmpty() and wh.read("days").count() == 40000


def test_rows_are_not_sorted_to_be_written_by_day(spark):
    wh = Warehouse.create(spark, "test_no_sort")
    wh.create_by_day("days", "id bigint")
    plan = spark.sql(f"EXPLAIN INSERT INTO {wh.name('days')} SELECT id, CAST(id % 3 AS STRING) FROM range(9)").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan


def test_one_task_can_write_more_days_than_it_keeps_open(spark):
    wh = Warehouse.create(spark, "test_many_days")
    rows = spark.range(0, 900, 1, 1).select("id", F.format_string("day-%03d", F.col("id") % 300).alias(DAY))
    wh.replace_together({"days": rows}, gathered=True)
    assert sorted(r.id for r in wh.read("days").collect()) == list(range(900))
    assert set(files_by_day(wh, "days").values()) == {1}
