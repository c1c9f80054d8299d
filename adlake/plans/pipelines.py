"""The three end-to-end runs: full ETL, basic ELT, and load-then-publish."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlake.plans import jobs
from adlake.operators.star import BASIC, FULL
from adlake.schemas import FX_TABLE
from adlake.sources.csv_files import ingest_csv_folder
from adlake.sources.feeds import feeds_with_fallback, register_exports
from adlake.sources.warehouse import Warehouse
from adlake.specs import BASIC_PLATFORMS, DEVICE_PLATFORMS, FEEDS, FULL_PLATFORMS
from adlake.streaming.messages import encode_messages, publish

FULL_TABLES = [FEEDS[p].table for p in FULL_PLATFORMS] + [FX_TABLE]
BASIC_TABLES = [FEEDS[p].table for p in BASIC_PLATFORMS] + [FX_TABLE]


def load_exports(wh: Warehouse, folder: str, tables: list[str], fmt: str = "parquet") -> None:
    """Make the exports tables of the warehouse: Parquet files in place, CSV files by ingesting them."""
    if fmt == "parquet":
        register_exports(wh, folder, tables)
        return
    loaded = {r.table_name for r in ingest_csv_folder(wh.spark, folder, wh).collect() if r.loaded}
    if missing := sorted(set(tables) - loaded):
        raise ValueError(f"no readable export in {folder} for {', '.join(missing)}")


def run_etl_full(wh: Warehouse, exports_folder: str, fmt: str = "parquet", enforce_constraints: bool = False) -> DataFrame | None:
    """Raw exports → cleaned device feeds → unified rows, quarantine and USD spend
    → star schema. Returns the denormalized view. A failing step stops the run;
    tables written by earlier steps stay written. ``fmt`` is that of the exports, parquet
    or csv; with ``enforce_constraints`` rows over the star's limits stop the star load."""
    load_exports(wh, exports_folder, FULL_TABLES, fmt)
    raw_device_feeds = {p: wh.read(FEEDS[p].table) for p in DEVICE_PLATFORMS}
    jobs.clean_device_feeds(wh, raw_device_feeds)
    feeds = feeds_with_fallback(wh, FULL_PLATFORMS)
    jobs.standardize_feeds_full(wh, feeds, wh.read(FX_TABLE))
    return jobs.model_star(wh, FULL, enforce_constraints)


def run_elt_basic(wh: Warehouse, exports_folder: str, fmt: str = "parquet", enforce_constraints: bool = False) -> DataFrame | None:
    """Raw exports → three basic feeds with rejects set aside → same-hour FX →
    star schema. Returns the denormalized view. Options as in :func:`run_etl_full`."""
    load_exports(wh, exports_folder, BASIC_TABLES, fmt)
    feeds = {p: wh.read(FEEDS[p].table) for p in BASIC_PLATFORMS}
    jobs.transform_feeds_basic(wh, feeds, wh.read(FX_TABLE))
    return jobs.model_star(wh, BASIC, enforce_constraints)


def refresh_and_publish(wh: Warehouse, exports_folder: str, bus: str, fmt: str = "parquet", options=None, exports_fmt: str = "parquet") -> DataFrame:
    """Run the basic load, then publish its view to both topics. Nothing is sent if
    the load fails. Returns the messages sent."""
    view = run_elt_basic(wh, exports_folder, exports_fmt)
    messages = encode_messages(view)
    publish(messages, fmt=fmt, path=bus, options=options)
    return messages


SENT = "sent_changes"


def publish_changes(wh: Warehouse, bus: str | None = None, fmt: str = "parquet", options=None) -> DataFrame:
    """Publish to both topics only what changed since the last call, given that the first full load was published.

    Deliveries, withdrawn exports, released rows and late exchange rates note the ad-hours
    that they change. All current rows of these are sent; an ad-hour whose rows are all
    quarantined by now is sent as it is in quarantine. Returns the rows sent. The notes go only when
    all was sent, so what a failed call was to send goes out with the next one.
    """
    wh.replace(SENT, jobs.unpublished_rows(wh))
    publish(encode_messages(wh.read(SENT)), fmt=fmt, path=bus, options=options)
    wh.drop(jobs.UNPUBLISHED)
    return wh.read(SENT)
