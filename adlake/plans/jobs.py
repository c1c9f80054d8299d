"""End-to-end jobs: standardize, convert, quarantine, load the star, publish.

Each job reads its inputs as DataFrames, writes its tables once, and hands the
written tables to the next step, so a later step never re-runs an earlier plan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions.devices import canonical_device
from adlake.functions.status import is_quarantined
from adlake.functions.zones import zone_table
from adlake.operators import fx as fxops
from adlake.operators import deliveries, star
from adlake.operators.standardize import (
    REJECT_COLUMNS,
    basic_outcomes,
    conform,
    split_quarantine,
    standardize_basic,
    standardize_full,
    stated_near,
    union_feeds,
)
from adlake.schemas import FX_TABLE, UNIFIED_COLUMNS, UNIFIED_SCHEMA, VIEW_COLUMNS
from adlake.sources.warehouse import DAY, Warehouse, stored_day
from adlake.specs import BASIC_PLATFORMS, DEVICE_PLATFORMS, FEEDS, FULL_PLATFORMS

UNIFIED, QUARANTINE = "unified_ads", "ads_quarantine"
UNIFIED_CSV = "unified_ads_csv"
STANDARDIZED = "_standardized_rows"
HELD_STATUS, VALID_STATUS = "QUARANTINED", "VALIDATED"
CORRECTIONS, BACKFILLED = "_spend_corrections", "backfilled_spend"
# What deliveries replaced, the deliveries that can be withdrawn, and the ad-hours whose changes were not published yet.
REPLACED, LOADS, UNPUBLISHED = "replaced_rows", "delivery_loads", "unpublished_ad_hours"
NEWLY_REPLACED = "_newly_replaced_rows"


def csv_export_name(table: str) -> str:
    return f"{table}_csv"


def by_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn(DAY, stored_day(F.col("timestamp_utc")))


def full_rows(feeds: dict[str, DataFrame], zones: DataFrame, clean_devices: bool = True) -> DataFrame | None:
    """The union of the seven standardized feeds (before quarantine and FX)."""
    frames = [
        standardize_full(feeds[p], FEEDS[p], zones, clean_devices)
        for p in FULL_PLATFORMS
        if p in feeds
    ]
    return union_feeds(frames)


def standardize_feeds_full(
    wh: Warehouse,
    feeds: dict[str, DataFrame],
    fx: DataFrame,
    export_csv: bool = True,
    clean_devices: bool = True,
) -> bool:
    """Write ``unified_ads`` (valid rows in USD) and ``ads_quarantine`` (quarantined
    rows, before FX), and export the unified rows as the CSV table ``unified_ads_csv``.
    False when no feed exists."""
    zones = zone_table(wh.spark)
    rows = full_rows(feeds, zones, clean_devices)
    if rows is None:
        return False
    # Standardized and written once for both tables. A meta wall clock that cannot be converted
    # fails here, so neither table is replaced.
    held = is_quarantined(F.col("pipeline_status"))
    converted = fxops.convert_full(rows, fxops.prepare_rates(fx), held=held)
    written = wh.write_outcomes(by_day(conform(converted)), F.when(held, QUARANTINE).otherwise(UNIFIED))
    wh.forget_staged()  # what an interrupted change of the earlier rows left
    for table in (REPLACED, LOADS, UNPUBLISHED):
        wh.drop(table)  # they belong to the earlier rows too
    wh.replace_by_outcome(written, {UNIFIED: UNIFIED_COLUMNS, QUARANTINE: UNIFIED_COLUMNS})
    if export_csv:
        wh.replace_csv(UNIFIED_CSV, wh.read(UNIFIED))
    return True


def basic_rows(feeds: dict[str, DataFrame]) -> DataFrame | None:
    frames = [standardize_basic(feeds[p], FEEDS[p]) for p in BASIC_PLATFORMS if p in feeds]
    return union_feeds(frames)


def transform_feeds_basic(wh: Warehouse, feeds: dict[str, DataFrame], fx: DataFrame) -> None:
    """Write ``unified_ads`` (three feeds, converted by same-hour rates) and
    ``ads_quarantine`` (every rejected row with its raw record and reason).

    Each feed is read once: its rows are written with their outcome, and each table reads
    those of its own. Without feeds, both tables are empty."""
    rows = union_feeds([basic_outcomes(feeds[p], FEEDS[p]) for p in BASIC_PLATFORMS if p in feeds])
    if rows is None:
        rows = wh.spark.createDataFrame([], UNIFIED_SCHEMA).select("*", *[F.lit(None).cast("string").alias(c) for c in ("raw_record", "reason")])
    converted = fxops.convert_basic(rows, fxops.prepare_rates_basic(fx))
    kept = F.col("reason").isNull()
    # Rejected rows are few and never replaced by day, so they need no files of their own for each.
    stored = conform(converted, "raw_record", "reason").withColumn(DAY, stored_day(F.when(kept, F.col("timestamp_utc"))))
    wh.replace_by_outcome(wh.write_outcomes(stored, F.when(kept, UNIFIED).otherwise(QUARANTINE)), {UNIFIED: UNIFIED_COLUMNS, QUARANTINE: REJECT_COLUMNS})


def _days(rows: DataFrame) -> list[str]:
    return sorted(r[0] for r in rows.select(stored_day(F.col("timestamp_utc"))).distinct().collect())


def _loads(wh: Warehouse) -> dict[tuple[int, str, str], int]:
    """How many rows were kept for each load, delivery name and platform: a handful of entries per delivery."""
    return {(r.load, r.delivery, r.platform): r.kept_rows for r in wh.read(LOADS).collect()} if wh.exists(LOADS) else {}


def _loads_table(wh: Warehouse, loads: dict[tuple[int, str, str], int]) -> DataFrame:
    return wh.spark.createDataFrame([(*key, n) for key, n in loads.items()], "load int, delivery string, platform string, kept_rows bigint").coalesce(1)


def _unpublished(wh: Warehouse, changed: DataFrame) -> DataFrame:
    """All ad-hours to publish, once those in ``changed`` have changed too."""
    changed = changed.select(*deliveries.AD_HOUR)
    return (wh.read(UNPUBLISHED).unionByName(changed) if wh.exists(UNPUBLISHED) else changed).distinct()


def load_delivery(wh: Warehouse, tables: dict[str, DataFrame], fx: DataFrame, delivery: str = "latest") -> DataFrame:
    """Merge a later delivery of exports into a full-profile warehouse; returns the view.

    ``tables`` are the delivered exports by table name and ``fx`` all quotes, old and new.
    Delivered rows replace every stored row of their ad-hours, so loading a delivery
    again changes nothing. Only the days that it has rows of are read and written anew.
    If it can't be standardized, all tables stay as they were. If it is interrupted later,
    the next change of the warehouse completes it.

    Replaced rows are kept, so that :func:`withdraw_export` can bring them back by the name
    of the ``delivery``. Loading the same delivery twice in a row keeps what the first load replaced.
    """
    finish_staged(wh)
    wh.replace(STANDARDIZED, full_rows(deliveries.timed_feeds(tables), zone_table(wh.spark)))
    delivered = wh.read(STANDARDIZED)
    days = _days(delivered)
    if days:
        valid, quarantined = split_quarantine(delivered)
        converted = conform(fxops.convert_full(valid, fxops.prepare_rates(fx)))
        stored = {table: wh.read_days(table, days) for table in (UNIFIED, QUARANTINE)}
        hours = delivered.select(*deliveries.AD_HOUR).distinct()

        loads = _loads(wh)
        last = max((load for load, *_ in loads), default=0)
        load = last if any((n, name) == (last, delivery) for n, name, _ in loads) else last + 1
        if not wh.exists(REPLACED):
            wh.create_by_day(REPLACED, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in UNIFIED_SCHEMA) + ", held_in string, load int")
        kept = wh.read_days(REPLACED, days)
        known = kept.filter((F.col("load") == load) & F.col("held_in").isNull())
        new = deliveries.replaced_rows(stored, hours.join(known, deliveries.AD_HOUR, "left_anti"))
        wh.replace(NEWLY_REPLACED, new.withColumn("load", F.lit(load)))
        for r in wh.read(NEWLY_REPLACED).groupBy("platform").agg(F.count("*").alias("n")).collect():
            loads[load, delivery, r.platform] = loads.get((load, delivery, r.platform), 0) + r.n

        before = stored[UNIFIED].join(hours, deliveries.AD_HOUR, "left_semi")
        wh.stage(
            {
                UNIFIED: by_day(deliveries.restate(stored[UNIFIED], delivered, converted)),
                QUARANTINE: by_day(deliveries.restate(stored[QUARANTINE], delivered, conform(quarantined))),
                REPLACED: by_day(kept.unionByName(wh.read(NEWLY_REPLACED))),
                LOADS: _loads_table(wh, loads),
                UNPUBLISHED: _unpublished(wh, deliveries.changed_hours(before, converted)),
            },
            days,
        )
        finish_staged(wh)
        wh.drop(NEWLY_REPLACED)
    wh.drop(STANDARDIZED)
    return star.fact_denorm(wh)


def withdraw_export(wh: Warehouse, platform: str, delivery: str = "latest") -> DataFrame:
    """Take one platform's export of a loaded delivery back out of the warehouse; returns the view.

    All rows of the ad-hours that it delivered leave, and the rows that it had replaced come
    back as they were then. Other exports of the delivery and all dimension members stay. An export
    that was withdrawn before, or never loaded, changes nothing. If the replaced rows are not all there any more
    (``LookupError``), or a later delivery has restated one of the ad-hours and has to be
    withdrawn first (``ValueError``), the warehouse stays as it is.
    """
    finish_staged(wh)
    loads = _loads(wh)
    key = max((k for k in loads if k[1:] == (delivery, platform)), default=None)
    if key is None:
        return star.fact_denorm(wh)
    if not wh.exists(REPLACED):
        raise LookupError(f"the rows that the {platform} export of delivery {delivery} replaced are gone")
    own = (F.col("load") == key[0]) & (F.col("platform") == platform)
    kept = wh.read(REPLACED).filter(own)
    if kept.count() != loads.pop(key):
        raise LookupError(f"the rows that the {platform} export of delivery {delivery} replaced are gone")
    hours = kept.filter("held_in is null").select(*deliveries.AD_HOUR)
    if not wh.read(REPLACED).filter(F.col("load") > key[0]).join(hours, deliveries.AD_HOUR, "left_semi").isEmpty():
        raise ValueError(f"a later delivery restates ad-hours of the {platform} export of delivery {delivery}: withdraw that one first")
    days = _days(hours)
    earlier = {table: kept.filter(F.col("held_in") == table) for table in (UNIFIED, QUARANTINE)}
    withdrawn = wh.read_days(UNIFIED, days).join(hours, deliveries.AD_HOUR, "left_semi")
    wh.stage(
        {
            **{table: by_day(deliveries.restate(wh.read_days(table, days), hours, rows)) for table, rows in earlier.items()},
            REPLACED: by_day(wh.read_days(REPLACED, days).filter(~own)),
            LOADS: _loads_table(wh, loads),
            UNPUBLISHED: _unpublished(wh, deliveries.changed_hours(withdrawn, earlier[UNIFIED])),
        },
        days,
    )
    finish_staged(wh)
    return star.fact_denorm(wh)


def unpublished_rows(wh: Warehouse) -> DataFrame:
    """The rows to send for all ad-hours that changed since the last publication."""
    finish_staged(wh)
    hours = wh.read(UNPUBLISHED) if wh.exists(UNPUBLISHED) else wh.read(UNIFIED).select(*deliveries.AD_HOUR).limit(0)
    days = _days(hours)
    return deliveries.rows_to_send(hours, wh.read_days(UNIFIED, days), wh.read_days(QUARANTINE, days)).select(*VIEW_COLUMNS)


def finish_staged(wh: Warehouse) -> None:
    """Complete a staged change of unified rows, also one that was interrupted: the tables, then the star."""
    days = wh.apply_staged()
    if days:
        star.model_star(wh, wh.read_days(UNIFIED, days), star.FULL, days=days, gathered=True)
    wh.forget_staged()


def release_quarantined(wh: Warehouse, fx: DataFrame, status: str = HELD_STATUS) -> DataFrame:
    """Move the quarantined rows with ``status`` to the unified rows and the star; returns the view.

    They become valid and their spend is converted by ``fx``. Only their days are written
    anew. If this is interrupted, the next call completes it, so that no row is lost or
    doubled; without any row to release it changes nothing.
    """
    finish_staged(wh)
    passed = F.col("pipeline_status").eqNullSafe(F.lit(status))
    days = _days(wh.read(QUARANTINE).filter(passed))
    if days:
        held = wh.read_days(QUARANTINE, days)
        released = fxops.convert_full(held.filter(passed).withColumn("pipeline_status", F.lit(VALID_STATUS)), fxops.prepare_rates(fx))
        unified = by_day(wh.read_days(UNIFIED, days).unionByName(conform(released)))
        # Both tables are stored by day, so their rows are written as they are read.
        wh.stage({UNIFIED: unified, QUARANTINE: by_day(held.filter(~passed)), UNPUBLISHED: _unpublished(wh, held.filter(passed))}, days, gathered=True)
        finish_staged(wh)
    return star.fact_denorm(wh)


def backfill_rates(wh: Warehouse, feeds: dict[str, DataFrame], fx: DataFrame) -> DataFrame:
    """Give stored spend the rates of ``fx``, which replaces the warehouse's quotes; returns the changed rows.

    ``feeds`` are the exports behind the stored rows: these hold USD only, so the stated
    spend and currency are taken from there. Stored rows that ``feeds`` lacks, such as those
    of a later delivery, keep their spend unless its exports are given too. Rows that are
    equal in all columns are matched one to one, so none is added or lost. Only days with a
    changed row are written anew. An interrupted call is completed by the next one.
    """
    finish_staged(wh)
    changed = fxops.changed_rates(fxops.prepare_rates(wh.read(FX_TABLE)), fxops.prepare_rates(fx))
    # Only rows near the changed quotes can change, so the others are not standardized again.
    span = changed.agg(*[f("fx_hour_utc").cast("string") for f in (F.min, F.max)]).first()
    first, last = (F.lit(hour).cast("timestamp_ntz") for hour in span)
    near = {p: stated_near(feed, FEEDS[p], first, F.timestamp_add("HOUR", F.lit(1), last)) for p, feed in feeds.items()}
    valid, _ = split_quarantine(full_rows(near, zone_table(wh.spark)))
    copy = F.row_number().over(Window.partitionBy(*UNIFIED_COLUMNS).orderBy(F.lit(1))).alias("_copy")
    wh.replace(CORRECTIONS, fxops.spend_changes(valid, changed).select("*", copy))
    days = _days(wh.read(CORRECTIONS))
    stored = wh.read_days(UNIFIED, days).select("*", copy)
    new = wh.read(CORRECTIONS).select(*[F.col(c).alias(f"_new_{c}") for c in (*UNIFIED_COLUMNS, "_copy")], "source_currency", "rate", "spend_after")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in (*UNIFIED_COLUMNS, "_copy")])
    matched = stored.join(new, same, "left")
    found = F.col("_new__copy").isNotNull()
    wh.replace(
        BACKFILLED, matched.filter(found).select("platform", "ad_id", "timestamp_utc", "source_currency", "rate", F.col("spend").alias("spend_before"), "spend_after")
    )
    spend = F.when(found, F.col("spend_after")).otherwise(F.col("spend"))
    corrected = matched.select(*[spend.alias(c) if c == "spend" else F.col(c) for c in UNIFIED_COLUMNS])
    wh.stage({**({UNIFIED: by_day(corrected), UNPUBLISHED: _unpublished(wh, wh.read(BACKFILLED))} if days else {}), FX_TABLE: fx}, days)
    finish_staged(wh)
    wh.drop(CORRECTIONS)
    return wh.read(BACKFILLED)


def model_star(wh: Warehouse, profile: str, enforce_constraints: bool = False) -> DataFrame | None:
    """Load the star from the warehouse's ``unified_ads``; returns the view."""
    return star.model_star(wh, wh.read(UNIFIED), profile, enforce_constraints, gathered=True)


def clean_device_feeds(wh: Warehouse, feeds: dict[str, DataFrame], export_csv: bool = True) -> DataFrame:
    """Write ``clean_<platform>_ads_hourly`` for meta, tiktok and youtube, with the raw
    device column replaced in place by a canonical ``device_type``; export each as a
    CSV table ``clean_<platform>_ads_hourly_csv``.

    Returns one row per platform and raw device value with the cleaned value and
    its row count (counted on the distinct values, then mapped).
    """
    counts = []
    for p, df in feeds.items():
        if p not in DEVICE_PLATFORMS:
            raise ValueError(f"device cleaning covers meta, tiktok and youtube, not {p}")
        spec = FEEDS[p]
        if spec.device in df.columns:
            cols = [
                canonical_device(F.col(c)).alias("device_type") if c == spec.device else F.col(c)
                for c in df.columns
                if not (c == "device_type" and c != spec.device)
            ]
            raw = F.col(spec.device)
        else:
            cols = [F.col(c) for c in df.columns if c != "device_type"] + [F.lit("unknown").alias("device_type")]
            raw = F.lit(None).cast("string")
        wh.replace(spec.clean_table, df.select(*cols))
        if export_csv:
            wh.replace_csv(csv_export_name(spec.clean_table), wh.read(spec.clean_table))
        counts.append(
            df.groupBy(raw.alias("raw_device"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(p).alias("platform"),
                "raw_device",
                canonical_device(F.col("raw_device")).alias("device_type"),
                "rows",
            )
        )
    return union_feeds(counts)
