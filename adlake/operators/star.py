"""Loading the star schema: five dimensions, the hourly fact and the denormalized view.

Dimensions are insert-only: a load adds the natural keys a dimension lacks and
numbers them after its largest id, in natural-key order, so ids never change
across loads. The fact is stored by day; a load replaces all of it, or only the days that
a later delivery touches. Dimension lookups are joins on
stored tables, so Spark's size statistics decide whether they are broadcast
(adaptive execution re-checks at run time), and a dimension too large to
broadcast is shuffle-joined instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.operators.ids import number_in_order
from adlake.schemas import STAR_DDL, VIEW_COLUMNS
from adlake.sources.warehouse import Warehouse, stored_day

FULL, BASIC = "full", "basic"
UNKNOWN_ACCOUNT = ("UNKNOWN", "Default Account")
FACT, VIEW = "fact_ad_performance", "fact_denorm"
REQUIRED_IN_VIEW = ("platform", "timestamp_utc")
RENAMED_IN_VIEW = {"currency": "currency_code"}


def day_of_week(ts: Column, profile: str) -> Column:
    """Monday = 0 in the full profile, Sunday = 0 in the basic one."""
    if profile == FULL:
        return F.weekday(ts)
    return F.dayofweek(ts) - 1


@dataclass(frozen=True)
class Dimension:
    name: str
    table: str
    id_col: str
    key: str
    source: str

    @property
    def source_col(self):
        return F.col(self.source)

    def attributes(self, keys: DataFrame, profile: str) -> DataFrame:
        return keys


class TimeDimension(Dimension):
    def attributes(self, keys: DataFrame, profile: str) -> DataFrame:
        ts = F.col("timestamp_utc")
        return keys.select(
            "time_id",
            "timestamp_utc",
            F.year(ts).alias("year"),
            F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"),
            F.hour(ts).alias("hour"),
            day_of_week(ts, profile).alias("day_of_week"),
        )


DIMENSIONS = [
    Dimension(
        "platform",
        "dim_platform",
        "platform_id",
        "platform_name",
        "platform",
    ),
    TimeDimension(
        "time",
        "dim_time",
        "time_id",
        "timestamp_utc",
        "timestamp_utc",
    ),
    Dimension(
        "ad_status",
        "dim_ad_status",
        "status_id",
        "lifecycle_status",
        "ad_lifecycle_status",
    ),
    Dimension(
        "device",
        "dim_device",
        "device_id",
        "device_type",
        "device_type",
    ),
]


def ensure_star(wh: Warehouse) -> None:
    """Create the six star tables if absent, with their column defaults."""
    for table, ddl in STAR_DDL.items():
        if table != FACT:
            wh.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(table)} ({ddl}) USING parquet")
    if not wh.exists(FACT):
        wh.create_by_day(FACT, STAR_DDL[FACT])


NEW_MEMBERS = "_new_members"


def _key_column(dim: Dimension) -> str:
    return "time_key" if dim.key == "timestamp_utc" else "text_key"


def dimension_candidates(unified: DataFrame) -> DataFrame:
    """Distinct non-NULL natural keys of the four dimensions, in one pass.

    Each unified row yields one (dimension, key) pair per dimension; partial
    aggregation collapses them before the shuffle, so the pass costs one scan.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(dim.name).alias("dimension"),
                (F.lit(None).cast("string") if dim.key == "timestamp_utc" else dim.source_col).alias("text_key"),
                (dim.source_col if dim.key == "timestamp_utc" else F.lit(None).cast("timestamp_ntz")).alias("time_key"),
            )
            for dim in DIMENSIONS
        ]
    )
    exploded = unified.select(F.inline(pairs))
    present = F.col("text_key").isNotNull() | F.col("time_key").isNotNull()
    return exploded.filter(present).distinct()


def _largest_ids(wh: Warehouse) -> dict[str, int]:
    """The largest id of every dimension, and how many default accounts exist, in one query."""
    parts = [
        wh.read(dim.table).agg(F.max(dim.id_col).cast("long").alias("n")).select(F.lit(dim.name).alias("d"), "n")
        for dim in DIMENSIONS
    ]
    accounts = wh.read("dim_account")
    parts.append(accounts.agg(F.max("account_id").cast("long").alias("n")).select(F.lit("account").alias("d"), "n"))
    parts.append(
        accounts.filter(F.col("source_account_id") == F.lit(UNKNOWN_ACCOUNT[0]))
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .select(F.lit("default_accounts").alias("d"), "n")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r.d: r.n or 0 for r in out.collect()}


def load_account(wh: Warehouse, largest: dict[str, int] | None = None) -> None:
    """The single default account every fact row points to; inserted only if absent."""
    source_id, name = UNKNOWN_ACCOUNT
    largest = largest or _largest_ids(wh)
    if not largest["default_accounts"]:
        next_id = largest["account"] + 1
        row = wh.spark.createDataFrame(
            [(next_id, source_id, name)], "account_id int, source_account_id string, account_name string"
        )
        wh.append("dim_account", row)


def load_dimensions(wh: Warehouse, unified: DataFrame, profile: str) -> None:
    """Insert the members that the dimensions lack, numbered after their largest ids.

    The new keys of all dimensions are found and numbered together.
    """
    largest = _largest_ids(wh)
    candidates = dimension_candidates(unified)
    for dim in DIMENSIONS:
        kind = _key_column(dim)
        known = wh.read(dim.table).select(F.lit(dim.name).alias("_d"), F.col(dim.key).alias("_known"))
        candidates = candidates.join(known, (F.col("dimension") == F.col("_d")) & (F.col(kind) == F.col("_known")), "left_anti")
    order = [F.col("text_key").asc(), F.col("time_key").asc()]
    numbered = number_in_order(wh, candidates, "dimension", order, NEW_MEMBERS)
    for dim in DIMENSIONS:
        new_id = (F.lit(largest[dim.name]) + F.col("n")).cast("int")
        members = numbered.filter(F.col("dimension") == F.lit(dim.name)).select(new_id.alias(dim.id_col), F.col(_key_column(dim)).alias(dim.key))
        wh.append(dim.table, dim.attributes(members, profile))
    wh.drop(NEW_MEMBERS)
    load_account(wh, largest)


def build_fact(wh: Warehouse, unified: DataFrame, last_id: int = -1) -> DataFrame:
    """One fact row per unified row with surrogate keys after ``last_id``, a load stamp and its day.

    Platform and time are inner lookups, status and device left lookups (NULL
    stays NULL), and every row takes the default account.
    """
    platform = wh.read("dim_platform").select("platform_id", "platform_name")
    time = wh.read("dim_time").select("time_id", F.col("timestamp_utc").alias("_ts"))
    status = wh.read("dim_ad_status").select("status_id", "lifecycle_status")
    device = wh.read("dim_device").select("device_id", F.col("device_type").alias("_dev"))
    account = F.broadcast(
        wh.read("dim_account")
        .filter(F.col("source_account_id") == F.lit(UNKNOWN_ACCOUNT[0]))
        .select("account_id", "source_account_id")
    )
    joined = (
        unified.join(platform, unified["platform"] == platform["platform_name"], "inner")
        .join(time, F.col("timestamp_utc") == F.col("_ts"), "inner")
        .join(status, F.col("ad_lifecycle_status") == F.col("lifecycle_status"), "left")
        .join(device, F.col("device_type") == F.col("_dev"), "left")
        .withColumn("_account_key", F.lit(UNKNOWN_ACCOUNT[0]))
        .join(account, F.col("_account_key") == F.col("source_account_id"), "inner")
    )
    return joined.select(
        (F.monotonically_increasing_id() + F.lit(last_id + 1)).alias("fact_id"),
        "ad_id",
        "platform_id",
        "time_id",
        "account_id",
        "status_id",
        "device_id",
        "impressions",
        "clicks",
        "spend",
        F.col("currency").alias("currency_code"),
        "video_views",
        "pipeline_status",
        F.current_timestamp().cast("timestamp_ntz").alias("ingested_at"),
        stored_day(F.col("timestamp_utc")),
    )


LAST_ID = "adlake.last_fact_id"


def last_fact_id(wh: Warehouse) -> int:
    """The largest id in the fact. Deliveries keep it with the table, so only the first one after a full load has to look for it."""
    row = wh.sql(f"SHOW TBLPROPERTIES {wh.name(FACT)}").filter(F.col("key") == LAST_ID).first()
    return int(row.value) if row else wh.read(FACT).agg(F.coalesce(F.max("fact_id"), F.lit(-1))).first()[0]


def reload_fact(wh: Warehouse, unified: DataFrame, days: list[str] | None = None, gathered: bool = False) -> None:
    """Replace the fact rows of ``days``, or all of them, with the rows built from ``unified``."""
    if days is None:
        wh.replace_together({FACT: build_fact(wh, unified)}, columns={FACT: STAR_DDL[FACT]}, gathered=gathered)
        return
    last_id = last_fact_id(wh)
    wh.replace_together({FACT: build_fact(wh, unified, last_id)}, days, gathered=gathered)
    newest = wh.read_days(FACT, days).agg(F.max("fact_id")).first()[0]
    wh.sql(f"ALTER TABLE {wh.name(FACT)} SET TBLPROPERTIES ('{LAST_ID}' = '{max(last_id, newest or 0)}')")


def replace_view(wh: Warehouse) -> None:
    """Create or replace the denormalized view: the fact with the members its ids stand for.

    Every fact row has a platform and a time; the other dimensions may lack a member.
    """
    shown = {d.source: d for d in DIMENSIONS if d.source in VIEW_COLUMNS}
    columns = [f"{shown[c].table}.{shown[c].key} AS {c}" if c in shown else f"{FACT}.{RENAMED_IN_VIEW.get(c, c)} AS {c}" for c in VIEW_COLUMNS]
    joins = [
        f"{'INNER' if d.source in REQUIRED_IN_VIEW else 'LEFT'} JOIN {wh.name(d.table)} AS {d.table} ON {d.table}.{d.id_col} = {FACT}.{d.id_col}" for d in shown.values()
    ]
    wh.sql(f"CREATE OR REPLACE VIEW {wh.name(VIEW)} AS SELECT {', '.join(columns)} FROM {wh.name(FACT)} AS {FACT} {' '.join(joins)}")


def fact_denorm(wh: Warehouse) -> DataFrame:
    return wh.read(VIEW).select(*VIEW_COLUMNS)


class ConstraintViolation(ValueError):
    """Rows about to be loaded break the star's declared limits."""


def model_star(wh: Warehouse, unified: DataFrame, profile: str, enforce_constraints: bool = False, days: list[str] | None = None, gathered: bool = False) -> DataFrame:
    """Load dimensions, reload the fact and replace the view; returns the view.

    With ``days``, ``unified`` holds the rows of these days, and the fact keeps all others.
    ``gathered`` says that ``unified`` is read from a table stored by day: the fact is then
    written as its rows are read, without a shuffle.

    With no unified rows the full profile keeps the earlier fact and view, while
    the basic profile empties the fact. With ``enforce_constraints`` the rows are
    checked against the star's required columns and text lengths first, and
    nothing is written when any is broken.
    """
    if enforce_constraints:
        from adlake.operators.quality import pending_violations

        broken = [r for r in pending_violations(unified).collect() if r.violations]
        if broken:
            raise ConstraintViolation(", ".join(f"{r.constraint_name}={r.violations}" for r in broken))
    ensure_star(wh)
    if days is None and unified.isEmpty():
        if profile == BASIC:
            reload_fact(wh, unified)
            replace_view(wh)
        return fact_denorm(wh) if wh.exists(VIEW) else None
    load_dimensions(wh, unified, profile)
    reload_fact(wh, unified, days, gathered)
    replace_view(wh)
    return fact_denorm(wh)


# Objects a reset removes, and those it keeps.
RESET_DROPS = (VIEW, FACT, "dim_device")
RESET_KEEPS = ("dim_platform", "dim_time", "dim_account", "dim_ad_status")


def reset_star(wh: Warehouse) -> None:
    """Drop the view, the fact and the device dimension; absent objects are fine."""
    wh.drop_view(VIEW)
    wh.drop(FACT)
    wh.drop("dim_device")


def add_video_views_column(wh: Warehouse, table: str = FACT) -> bool:
    """Add ``video_views`` (0 for existing rows) if the table lacks it; True if added."""
    if "video_views" in wh.read(table).columns:
        return False
    wh.sql(f"ALTER TABLE {wh.name(table)} ADD COLUMNS (video_views BIGINT DEFAULT 0)")
    return True


def dimension_members(wh: Warehouse) -> DataFrame:
    """Every member of the five dimensions as (dimension, member text, id)."""
    parts = [
        wh.read("dim_platform").select(F.lit("platform").alias("dimension"), F.col("platform_name").alias("member"), F.col("platform_id").alias("id")),
        wh.read("dim_device").select(F.lit("device").alias("dimension"), F.col("device_type").alias("member"), F.col("device_id").alias("id")),
        wh.read("dim_ad_status").select(F.lit("ad_status").alias("dimension"), F.col("lifecycle_status").alias("member"), F.col("status_id").alias("id")),
        wh.read("dim_time").select(F.lit("time").alias("dimension"), F.date_format("timestamp_utc", "yyyy-MM-dd HH:mm:ss").alias("member"), F.col("time_id").alias("id")),
        wh.read("dim_account").select(F.lit("account").alias("dimension"), F.col("source_account_id").alias("member"), F.col("account_id").alias("id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", "member", F.col("id").cast("int"))
