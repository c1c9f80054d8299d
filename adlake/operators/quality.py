"""Data-quality checks; each returns its findings as a DataFrame instead of raising."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlake.functions.devices import ALLOWED_DEVICES
from adlake.functions.status import QUARANTINE_CODES
from adlake.functions.text import strip_all
from adlake.operators.star import DIMENSIONS, FACT, RENAMED_IN_VIEW, REQUIRED_IN_VIEW, dimension_candidates
from adlake.sources.warehouse import Warehouse


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Place single-row aggregates next to each other (an equi-join on a constant key)."""
    out = None
    for df in one_row_frames:
        keyed = df.withColumn("_k", F.lit(1))
        out = keyed if out is None else out.join(keyed, "_k")
    return out.drop("_k")


def check_row_counts(unified: DataFrame, fact: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Stage counts in one row, with the fact checked against staging."""
    counts = side_by_side(
        unified.agg(F.count(F.lit(1)).alias("staging_count")),
        fact.agg(F.count(F.lit(1)).alias("fact_count")),
        quarantine.agg(F.count(F.lit(1)).alias("quarantine_count")),
    )
    return counts.select(
        "staging_count",
        "fact_count",
        "quarantine_count",
        (F.col("fact_count") > 0).alias("fact_not_empty"),
        (F.col("fact_count") == F.col("staging_count")).alias("counts_match"),
    )


def _flagged(status_col: str = "pipeline_status"):
    return F.coalesce(F.upper(strip_all(F.col(status_col))).isin(*QUARANTINE_CODES), F.lit(False))


def check_quarantine_separation(unified: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Quarantine codes among unified rows, and other rows among the quarantine table."""
    tagged = unified.select(F.lit("unified_ads").alias("table_name"), _flagged().alias("_flag")).unionByName(
        quarantine.select(F.lit("ads_quarantine").alias("table_name"), _flagged().alias("_flag"))
    )
    counts = tagged.groupBy("table_name").agg(
        F.count_if(F.col("_flag")).alias("flagged_rows"),
        F.count_if(~F.col("_flag")).alias("other_rows"),
    )
    names = unified.sparkSession.createDataFrame([("unified_ads",), ("ads_quarantine",)], "table_name string")
    full = names.join(counts, "table_name", "left").fillna(0, ["flagged_rows", "other_rows"])
    passed = F.when(F.col("table_name") == "unified_ads", F.col("flagged_rows") == 0).otherwise(
        F.col("other_rows") == 0
    )
    return full.select("table_name", "flagged_rows", "other_rows", passed.alias("passed"))


def devices_outside_domain(unified: DataFrame) -> DataFrame:
    """Distinct non-NULL devices that are not one of the allowed five, with row counts."""
    return (
        unified.filter(F.col("device_type").isNotNull() & ~F.col("device_type").isin(*ALLOWED_DEVICES))
        .groupBy("device_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


FACT_KEYS = (
    ("platform_id", "dim_platform"),
    ("time_id", "dim_time"),
    ("account_id", "dim_account"),
    ("status_id", "dim_ad_status"),
    ("device_id", "dim_device"),
)


def check_referential_integrity(wh: Warehouse) -> DataFrame:
    """Per foreign key: fact rows whose non-NULL key matches no dimension member."""
    fact = wh.read("fact_ad_performance")
    parts = []
    for column, dimension in FACT_KEYS:
        ids = wh.read(dimension).select(F.col(column).alias("_id")).distinct()
        orphans = fact.select(column).filter(F.col(column).isNotNull()).join(
            ids, F.col(column) == F.col("_id"), "left_anti"
        )
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
                F.lit(column).alias("fact_column"), F.lit(dimension).alias("dimension"), "orphan_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared keys, required columns and text limits of the star tables.
UNIQUE_COLUMNS = (
    ("dim_platform", "platform_id"),
    ("dim_time", "time_id"),
    ("dim_account", "account_id"),
    ("dim_ad_status", "status_id"),
    ("dim_device", "device_id"),
    ("fact_ad_performance", "fact_id"),
    ("dim_platform", "platform_name"),
    ("dim_device", "device_type"),
    ("dim_ad_status", "lifecycle_status"),
    ("dim_time", "timestamp_utc"),
    ("dim_account", "source_account_id"),
)
NOT_NULL_COLUMNS = (
    ("dim_platform", "platform_name"),
    ("dim_device", "device_type"),
    ("dim_time", "timestamp_utc"),
    ("dim_account", "source_account_id"),
    ("fact_ad_performance", "ad_id"),
)
MAX_LENGTHS = (
    ("fact_ad_performance", "ad_id", 255),
    ("dim_platform", "platform_name", 50),
    ("dim_ad_status", "lifecycle_status", 50),
    ("dim_device", "device_type", 50),
    ("fact_ad_performance", "currency_code", 10),
    ("fact_ad_performance", "pipeline_status", 50),
    ("dim_account", "source_account_id", 255),
    ("dim_account", "account_name", 255),
)

FINDING_SCHEMA = T.StructType(
    [T.StructField("constraint_name", T.StringType()), T.StructField("violations", T.LongType())]
)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per constraint, ``kind:table.column``, with the offending row count.

    ``tables`` maps star table names to DataFrames, so the check can run on rows
    about to be written as well as on stored tables. Each table is read once for its
    required columns and text lengths, and once for its keys.
    """
    findings = []
    for table, rows in tables.items():
        named = {}
        for name, column in NOT_NULL_COLUMNS:
            if name == table:
                named[f"not_null:{table}.{column}"] = F.count_if(F.col(column).isNull())
        for name, column, limit in MAX_LENGTHS:
            if name == table:
                named[f"max_length:{table}.{column}"] = F.count_if(F.char_length(F.col(column)) > limit)
        unique = {f"unique:{table}.{column}": F.count(column) - F.count_distinct(column) for name, column in UNIQUE_COLUMNS if name == table}
        # Counted apart, so that looking for repeats shuffles the keys alone.
        findings += [_in_rows(rows.agg(*[c.alias(n) for n, c in rules.items()])) for rules in (named, unique) if rules]
    return reduce(DataFrame.unionByName, findings)


def _in_rows(counts: DataFrame) -> DataFrame:
    """One row of counts as (constraint_name, violations) per column."""
    pairs = [F.struct(F.lit(c).alias("constraint_name"), F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias("violations")) for c in counts.columns]
    return counts.select(F.inline(F.array(*pairs)))


def _finding(name: str, observed, passed):
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.cast("bigint").alias("observed"),
        passed.alias("passed"),
    )


def verify_warehouse(unified: DataFrame, wh: Warehouse) -> DataFrame:
    """Five post-load checks as (check_name, observed, passed)."""
    fact = wh.read("fact_ad_performance")
    platform_ids = wh.read("dim_platform").select(F.col("platform_id").alias("_p"))
    time_ids = wh.read("dim_time").select(F.col("time_id").alias("_t"))
    star_misses = (
        fact.select("platform_id", "time_id")
        .join(platform_ids, F.col("platform_id") == F.col("_p"), "left")
        .join(time_ids, F.col("time_id") == F.col("_t"), "left")
        .filter(F.col("_p").isNull() | F.col("_t").isNull())
    )
    fact_counts = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("platform_id").alias("platforms"),
    )
    unified_counts = unified.agg(
        F.count(F.lit(1)).alias("unified_rows"),
        F.count_if(
            F.coalesce(F.col("pipeline_status").isin(*QUARANTINE_CODES), F.lit(False))
        ).alias("leaked"),
        F.count_distinct(
            F.when(
                F.col("device_type").isNotNull() & ~F.col("device_type").isin(*ALLOWED_DEVICES),
                F.col("device_type"),
            )
        ).alias("bad_devices"),
    )
    misses = star_misses.agg(F.count(F.lit(1)).alias("star_misses"))
    one = side_by_side(fact_counts, unified_counts, misses)
    checks = F.array(
        _finding(
            "row_counts",
            F.col("fact_rows"),
            (F.col("fact_rows") > 0) & (F.col("fact_rows") == F.col("unified_rows")),
        ),
        _finding("quarantine_separation", F.col("leaked"), F.col("leaked") == 0),
        _finding("star_join", F.col("star_misses"), F.col("star_misses") == 0),
        _finding("platform_totals", F.col("platforms"), F.col("platforms") > 0),
        _finding("device_domain", F.col("bad_devices"), F.col("bad_devices") == 0),
    )
    return one.select(F.inline(checks)).select(
        "check_name", F.col("observed").cast("bigint"), "passed"
    )


CLEAN_FEEDS = ("clean_meta_ads_hourly", "clean_tiktok_ads_hourly", "clean_youtube_ads_hourly")


def verify_cleaned_feeds(wh: Warehouse) -> DataFrame:
    """Per expected cleaned feed: found, has device_type, rows outside the five, passed."""
    spark = wh.spark
    parts = []
    for feed in CLEAN_FEEDS:
        found = wh.exists(feed)
        has_col = found and "device_type" in wh.read(feed).columns
        if has_col:
            bad = wh.read(feed).agg(
                F.count_if(
                    F.col("device_type").isNull() | ~F.col("device_type").isin(*ALLOWED_DEVICES)
                ).alias("bad_rows")
            )
            part = bad.select(
                F.lit(feed).alias("feed"),
                F.lit(True).alias("found"),
                F.lit(True).alias("has_device_type"),
                F.col("bad_rows").cast("bigint"),
            )
        else:
            part = spark.createDataFrame(
                [(feed, found, False, None)],
                "feed string, found boolean, has_device_type boolean, bad_rows bigint",
            )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    passed = F.col("found") & F.col("has_device_type") & F.coalesce(F.col("bad_rows") == 0, F.lit(False))
    return out.withColumn("passed", passed)


def all_passed(findings: DataFrame) -> bool:
    """True when every row of a pass/fail report passed."""
    return findings.filter(~F.col("passed")).isEmpty()


def pending_violations(unified: DataFrame) -> DataFrame:
    """The violations that the star would get from loading ``unified``, named as in :func:`check_constraints`.

    For a dimension, members are counted and not the rows that have them. Keys can't be
    broken by a load: it numbers the members itself.
    """
    in_fact = {RENAMED_IN_VIEW[c]: c for c in RENAMED_IN_VIEW}
    required = {(d.table, d.key): d.source for d in DIMENSIONS if d.source in REQUIRED_IN_VIEW}
    counts = {}
    for table, column in NOT_NULL_COLUMNS:
        if table == FACT:
            counts[f"not_null:{table}.{column}"] = F.count_if(F.col(in_fact.get(column, column)).isNull())
        elif (table, column) in required:
            counts[f"not_null:{table}.{column}"] = F.max(F.col(required[table, column]).isNull()).cast("int")
    for table, column, limit in MAX_LENGTHS:
        if table == FACT:
            counts[f"max_length:{table}.{column}"] = F.count_if(F.char_length(F.col(in_fact.get(column, column))) > limit)
    limits = {table: (column, limit) for table, column, limit in MAX_LENGTHS}
    named = F.create_map(*[F.lit(x) for d in DIMENSIONS if d.table in limits for x in (d.name, f"max_length:{d.table}.{d.key}")])
    longest = F.create_map(*[F.lit(x) for d in DIMENSIONS if d.table in limits for x in (d.name, limits[d.table][1])])
    members = dimension_candidates(unified).filter(F.char_length("text_key") > longest[F.col("dimension")])
    too_long = members.groupBy(named[F.col("dimension")].alias("constraint_name")).agg(F.count(F.lit(1)).alias("violations"))
    return _in_rows(unified.agg(*[c.alias(n) for n, c in counts.items()])).unionByName(too_long)
