"""Reading the platform exports and the rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.schemas import FX_TABLE
from adlake.sources.warehouse import Warehouse
from adlake.specs import DEVICE_PLATFORMS, FEEDS


def parquet_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table exported as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def raw_feeds(spark: SparkSession, folder: str, platforms) -> dict[str, DataFrame]:
    return {p: parquet_table(spark, folder, FEEDS[p].table) for p in platforms}


def fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return parquet_table(spark, folder, FX_TABLE)


def register_exports(wh: Warehouse, folder: str, tables) -> None:
    """Make Parquet exports available as warehouse tables (no copy)."""
    for table in tables:
        wh.register_parquet(table, f"{folder.rstrip('/')}/{table}.parquet")


def feeds_with_fallback(wh: Warehouse, platforms, prefer_clean: bool = True) -> dict[str, DataFrame]:
    """Per platform, the cleaned feed if the warehouse has one, else the raw feed;
    a platform with neither is skipped."""
    chosen: dict[str, DataFrame] = {}
    for p in platforms:
        spec = FEEDS[p]
        names = ([spec.clean_table] if prefer_clean and p in DEVICE_PLATFORMS else []) + [spec.table]
        for name in names:
            if wh.exists(name):
                chosen[p] = wh.read(name)
                break
    return chosen
