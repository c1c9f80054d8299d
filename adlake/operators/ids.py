"""Dense numbers in key order, for any number of keys and without a global sort task.

Keys are range-partitioned and sorted; each takes its position inside its partition,
and row counts per partition give the offsets. The partitioned keys are written once,
so both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.sources.warehouse import Warehouse


def number_in_order(wh: Warehouse, rows: DataFrame, group: str, order: list[Column], stage: str) -> DataFrame:
    """``rows`` with ``n``: 1, 2, ... in the given order within each (non-NULL) ``group``.

    The rows are kept in the table ``stage``, which the result reads.
    """
    ranged = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    wh.replace(stage, ranged.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()))
    stored = wh.read(stage)
    sizes = stored.groupBy(F.col(group).alias("_g"), F.col("_part").alias("_p")).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_g", "_p", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return stored.join(offsets, (F.col(group) == F.col("_g")) & (F.col("_part") == F.col("_p"))).select(
        *rows.columns, (F.col("_pos") + F.col("_offset")).alias("n")
    )
