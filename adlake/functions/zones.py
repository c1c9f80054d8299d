"""Time-zone rules: which zone a row names, and converting its wall clock to UTC.

Zone names are looked up in a broadcast table of IANA names (case-insensitive, as
the exports' Python tooling accepts them), limited to names the JVM knows. A wall
clock that falls in a DST gap or overlap is detected by forming the instants that
the offsets a day before and a day after would give, and counting how many of
them convert back to the same wall clock: none is a gap, two is an overlap.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.text import strip_all
from adlake.specs import STRICT, FeedSpec

UTC = "UTC"
# Zone outcomes, as the zone audit reports them.
OUTCOME_UTC, CONVERTED, BAD_ZONE, DST_GAP, DST_OVERLAP = (
    "utc",
    "converted",
    "bad_zone",
    "dst_gap",
    "dst_overlap",
)
# meta's one known zone typo and its repair.
META_ZONE_REPAIRS = {"Asai/Manila": "Asia/Manila"}
# youtube zone texts that mean "no zone given" (compared in lower case, after trimming).
YOUTUBE_UTC_TEXTS = ("nan", "none", "")
# A zone name that Java reads as nothing, and the zone it links to.
LINKED_ZONES = {"ROC": "Asia/Taipei"}


def zone_table(spark: SparkSession) -> DataFrame:
    """(zone_key, zone_name): IANA names keyed in lower case, only those Spark accepts.

    The table is bounded by the size of the time-zone database (about 600 rows).
    """
    values = ", ".join(f"('{name.lower()}', '{name}')" for name in sorted(zoneinfo.available_timezones()) if "'" not in name and name not in LINKED_ZONES)
    names = spark.sql(f"SELECT * FROM VALUES {values} AS zones(zone_key, zone_name)")
    accepted = names.filter(F.expr("try_make_timestamp(2024, 1, 1, 0, 0, 0, zone_name) IS NOT NULL"))
    linked = ", ".join(f"('{name.lower()}', '{zone}')" for name, zone in LINKED_ZONES.items())
    accepted = accepted.union(spark.sql(f"SELECT * FROM VALUES {linked} AS zones(zone_key, zone_name)"))
    return accepted.groupBy("zone_key").agg(F.min("zone_name").alias("zone_name"))


def zone_request(spec: FeedSpec, zone: Column) -> tuple[Column, Column]:
    """(means_utc, name_to_look_up) for a feed's zone column, by the feed's own rules."""
    if spec.platform == "meta":
        repaired = zone
        for typo, name in META_ZONE_REPAIRS.items():
            repaired = F.when(zone == F.lit(typo), F.lit(name)).otherwise(repaired)
        return zone.isNull(), repaired
    if spec.platform == "pinterest":
        return zone.isNull() | (F.lower(zone) == F.lit("utc")), zone
    if spec.platform == "youtube":
        trimmed = strip_all(F.coalesce(zone, F.lit("None")))
        return F.lower(trimmed).isin(*YOUTUBE_UTC_TEXTS), trimmed
    raise ValueError(f"{spec.platform} has no zone column")


def _offset_seconds(zone: Column, at: Column) -> Column:
    return F.timestamp_diff("SECOND", at, F.convert_timezone(F.lit(UTC), zone, at))


def resolve(rows: DataFrame, zones: DataFrame, policy: str) -> DataFrame:
    """Add ``_tz_outcome`` and ``_utc`` to rows with ``_wall``, ``_means_utc`` and ``_zone_text``.

    Where the offsets a day before and a day after agree, they hold for the wall clock
    too. STRICT fails on a wall clock that cannot be converted; otherwise it is taken
    as UTC.
    """
    named = rows.join(
        F.broadcast(zones.withColumnRenamed("zone_name", "_z")), F.lower(F.col("_zone_text")) == F.col("zone_key"), "left"
    ).drop("zone_key")
    z, w = F.col("_z"), F.col("_wall")
    # The offsets are columns of their own, so each is worked out once per row.
    offsets = named.withColumn("_before", _offset_seconds(z, F.timestamp_add("DAY", F.lit(-1), w))).withColumn(
        "_after", _offset_seconds(z, F.timestamp_add("DAY", F.lit(1), w))
    )
    first, second = (F.timestamp_add("SECOND", -F.col(c), w) for c in ("_before", "_after"))
    first_fits, second_fits = (F.convert_timezone(F.lit(UTC), z, c) == w for c in (first, second))
    outcome = (
        F.when(F.col("_means_utc"), F.lit(OUTCOME_UTC))
        .when(z.isNull(), F.lit(BAD_ZONE))
        .when(F.col("_before") == F.col("_after"), F.lit(CONVERTED))
        .when(first_fits & second_fits, F.lit(DST_OVERLAP))
        .when(first_fits | second_fits, F.lit(CONVERTED))
        .otherwise(F.lit(DST_GAP))
    )
    judged = offsets.withColumn("_tz_outcome", outcome)
    kept = w
    if policy == STRICT:
        problem = F.concat(F.lit("cannot convert wall clock "), w.cast("string"), F.lit(" in zone "), F.col("_zone_text"), F.lit(": "), F.col("_tz_outcome"))
        kept = F.raise_error(problem)
    utc = (
        F.when(F.col("_tz_outcome") == F.lit(OUTCOME_UTC), w)
        .when(F.col("_tz_outcome") != F.lit(CONVERTED), kept)
        .when((F.col("_before") == F.col("_after")) | first_fits, first)
        .otherwise(second)
    )
    return judged.withColumn("_utc", utc).drop("_z", "_before", "_after")


def localize(df: DataFrame, wall: Column, means_utc: Column, zone_text: Column, zones: DataFrame, policy: str) -> DataFrame:
    """Add ``_tz_outcome`` and ``_utc`` (the UTC wall clock) to each row, without a shuffle."""
    staged = df.withColumn("_wall", wall).withColumn("_means_utc", means_utc).withColumn("_zone_text", F.when(~means_utc, zone_text))
    return resolve(staged, zones, policy).drop("_wall", "_means_utc", "_zone_text")
