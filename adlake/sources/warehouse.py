"""A warehouse is one Spark catalog database; its tables are managed by Spark.

Creating, replacing and dropping tables goes through the catalog, so the storage
location (the cluster's shared folder) is Spark's concern, not the jobs'.

Large tables are stored by day: a frame with the column ``stored_day`` gets a partition for
each of its days, and single days can be replaced without touching the files of others.
The column is a matter of storage, so reading a table leaves it out.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlake.session import configure_session, new_run_folder

DAY, NO_DAY = "stored_day", "none"
DAY_GROUPS = 200  # few days in each, and no more than Spark shuffles without a sort
STAGED = "_staged_changes"


def stored_day(time: Column) -> Column:
    """The partition of a row by its time: ``yyyy-MM-dd``, or ``none`` without a time."""
    return F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit(NO_DAY)).alias(DAY)


def dealt_by_day(df: DataFrame) -> DataFrame:
    """``df`` with the rows of a day in few tasks, so that few files are written for it.

    Tasks get about equally much: days with few rows share one, and a day with many is
    split. So more rows make more tasks, not larger ones that run out of memory.
    """
    return df.hint("rebalance", DAY_GROUPS, F.col(DAY))


def stored(df: DataFrame) -> DataFrameWriter:
    """A writer for the warehouse's Parquet files: its rows repeat much, so zstd makes them clearly smaller."""
    return df.write.option("compression", "zstd")


class Outcomes(NamedTuple):
    """Rows written for several tables, which don't hold them yet."""

    folder: str
    schema: StructType


class Warehouse:
    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = configure_session(spark)
        self.database = database
        clause = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{clause}")
        self.location = location or spark.sql(f"DESCRIBE DATABASE `{database}`").filter(
            "info_name = 'Location'"
        ).first()["info_value"]

    @classmethod
    def create(cls, spark: SparkSession, label: str = "adlake") -> "Warehouse":
        """A new, empty warehouse in a fresh folder under the shared root."""
        folder = new_run_folder(spark, label)
        return cls(spark, f"{label}_{uuid.uuid4().hex[:12]}", folder)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table)).drop(DAY)

    def read_days(self, table: str, days: list[str]) -> DataFrame:
        """The rows of some days of a table stored by day; other days are not read."""
        return self.spark.table(self.name(table)).filter(F.col(DAY).isin(days)).drop(DAY)

    def by_day(self, table: str) -> bool:
        return DAY in self.spark.table(self.name(table)).columns

    def _written(self, table: str) -> None:
        # A write may come from another session (a streaming batch runs in a clone),
        # so drop this session's cached file listing of the table.
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a table's schema and rows."""
        stored(df).mode("overwrite").format("parquet").saveAsTable(self.name(table))
        self._written(table)

    def replace_together(self, frames: dict[str, DataFrame], days: list[str] | None = None, columns: dict[str, str] | None = None, gathered: bool = False) -> None:
        """Replace several tables, or some ``days`` of them, only if every frame could be written.

        Each frame is written to a new folder of the warehouse, and the tables are
        pointed at their folders once all writes have succeeded. No file is moved, and
        a frame may read the table that it replaces. Earlier folders are left to the
        owner of the storage, since other readers may still use them.

        With ``days``, the frames hold these days only, and the other days of their tables
        keep their files. ``columns`` may declare a table's columns where the frame's own
        names and types don't say it all. ``gathered`` says that the rows of a day are in few
        tasks already, as when they are read from a table stored by day, so none is shuffled.
        """
        folders = {table: f"{self.location}/{table}-{uuid.uuid4().hex[:12]}" for table in frames}
        for table, df in frames.items():
            if DAY in df.columns:
                stored(df if gathered else dealt_by_day(df)).partitionBy(DAY).parquet(folders[table])
            else:
                stored(df).parquet(folders[table])
        for table, df in frames.items():
            if DAY in df.columns and days is not None and self.exists(table):
                self._point_days(table, df, folders[table], days)
            elif DAY in df.columns:
                declared = (columns or {}).get(table) or ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != DAY)
                self.register_days(table, declared, folders[table])
            elif self.exists(table) and self.read(table).dtypes == df.dtypes:
                self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folders[table]}'")
                self._written(table)
            else:
                self.register_parquet(table, folders[table])

    def write_outcomes(self, rows: DataFrame, outcome: Column) -> Outcomes:
        """Write rows by day for several tables at once: ``outcome`` names the table of each. Returns what was written.

        No table changes before :meth:`replace_by_outcome` is given the result.
        """
        folder = f"{self.location}/outcomes-{uuid.uuid4().hex[:12]}"
        sorted_out = rows.withColumn("outcome", outcome)
        stored(dealt_by_day(sorted_out)).partitionBy("outcome", DAY).parquet(folder)
        return Outcomes(folder, sorted_out.schema)

    def replace_by_outcome(self, written: Outcomes, tables: dict[str, list[str]]) -> None:
        """Replace several tables stored by day by the rows that were written for them.

        ``tables`` maps their names to their columns among those of the written rows.
        """
        filled = {r[0] for r in self.spark.read.schema(written.schema).parquet(written.folder).select("outcome").distinct().collect()}
        for table, columns in tables.items():
            declared = ", ".join(f"`{c}` {written.schema[c].dataType.simpleString()}" for c in columns)
            if table in filled:
                self.register_days(table, declared, f"{written.folder}/outcome={table}")
            else:
                self.drop(table)
                self.create_by_day(table, declared)

    def create_by_day(self, table: str, columns: str, folder: str | None = None) -> None:
        """Create an external table stored by day, without any day yet."""
        folder = folder or f"{self.location}/{table}-{uuid.uuid4().hex[:12]}"
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}, {DAY} STRING) USING parquet PARTITIONED BY ({DAY}) LOCATION '{folder}'")

    def register_days(self, table: str, columns: str, folder: str) -> None:
        """Make ``table`` the one whose days are the partitions in ``folder``, in place of an earlier one."""
        incoming = f"{table}_{uuid.uuid4().hex[:12]}"
        self.create_by_day(incoming, columns, folder)
        self.spark.sql(f"ALTER TABLE {self.name(incoming)} RECOVER PARTITIONS")
        self.drop(table)
        self.spark.sql(f"ALTER TABLE {self.name(incoming)} RENAME TO {self.name(table)}")

    def _point_days(self, table: str, df: DataFrame, folder: str, days: list[str]) -> None:
        """Point each of ``days`` at its new files; a day without any is left out of the table.

        A day changes as a whole. If this is interrupted, doing it again completes it.
        """
        filled = {r[0] for r in self.spark.read.schema(df.schema).parquet(folder).select(DAY).distinct().collect()}
        known = {r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}
        for day in days:
            partition = f"PARTITION ({DAY} = '{day}')"
            if day in filled and day in known:
                self.spark.sql(f"ALTER TABLE {self.name(table)} {partition} SET LOCATION '{folder}/{DAY}={day}'")
            elif day in filled:
                self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {partition} LOCATION '{folder}/{DAY}={day}'")
            elif day in known:
                self.spark.sql(f"ALTER TABLE {self.name(table)} DROP {partition}")
        self._written(table)

    def stage(self, frames: dict[str, DataFrame], days: list[str], gathered: bool = False) -> None:
        """Write new contents of several tables without changing any of them yet.

        Frames by day hold ``days`` only; others hold a whole table. What was written is noted
        in the warehouse, so that a change that is interrupted can be completed later.
        ``gathered`` is that of :meth:`replace_together`.
        """
        notes = []
        for table, df in frames.items():
            folder = f"{self.location}/{table}-{uuid.uuid4().hex[:12]}"
            if DAY in df.columns:
                stored(df if gathered else dealt_by_day(df)).partitionBy(DAY).parquet(folder)
                notes += [(table, folder, day) for day in days]
            else:
                stored(df).parquet(folder)
                notes.append((table, folder, None))
        self.replace(STAGED, self.spark.createDataFrame(notes, "name string, folder string, day string").coalesce(1))

    def apply_staged(self) -> list[str]:
        """Put staged contents in place and return their days; doing it again changes nothing.

        The note stays until ``forget_staged``, when all that depends on the tables is done.
        """
        if not self.exists(STAGED):
            return []
        notes = self.read(STAGED).collect()
        for table, folder in sorted({(r.name, r.folder) for r in notes}):
            days = sorted(r.day for r in notes if r.name == table and r.day is not None)
            if days:
                self._point_days(table, self.spark.table(self.name(table)), folder, days)
            else:
                self.register_parquet(table, folder)
        return sorted({r.day for r in notes if r.day is not None})

    def forget_staged(self) -> None:
        self.drop(STAGED)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        writer = stored(df)
        if self.exists(table) and self.by_day(table):
            writer = stored(df if DAY in df.columns else df.withColumn(DAY, F.lit(NO_DAY))).partitionBy(DAY)
        writer.mode("append").format("parquet").saveAsTable(self.name(table))
        self._written(table)

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def drop_view(self, view: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name(view)}")

    def register_parquet(self, table: str, path: str) -> None:
        """Expose Parquet files as an external table without copying them."""
        self.drop(table)
        self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{path}'")

    def sql(self, text: str) -> DataFrame:
        return self.spark.sql(text)

    def replace_csv(self, table: str, df: DataFrame) -> None:
        """Replace a table stored as gzipped CSV files with a header (an export others can read).

        Text is kept verbatim, timestamps are written as ``yyyy-MM-dd HH:mm:ss``,
        NULL is an empty field and an empty string a quoted empty field. Files are compressed
        at the fastest level: they get a quarter larger, and are written in two thirds of the time.
        """
        (
            df.write.mode("overwrite")
            .format("csv")
            .option("header", True)
            .option("compression", "gzip")
            .option("zlib.compress.level", "BEST_SPEED")
            .option("escape", '"')
            .option("multiLine", True)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .saveAsTable(self.name(table))
        )

    def location_of(self, table: str) -> str:
        """The folder holding a table's files."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def write_partition(self, table: str, df: DataFrame, column: str, value: int) -> None:
        """Write ``df`` as partition ``column = value`` of ``table``, replacing only that
        partition, so writing the same partition again is idempotent."""
        session = df.sparkSession
        if not self.exists(table):
            df.withColumn(column, F.lit(value)).write.format("parquet").partitionBy(column).saveAsTable(self.name(table))
        else:
            cols = [c for c in self.read(table).columns if c != column]
            view = f"_incoming_{uuid.uuid4().hex[:12]}"
            df.select(*cols).createOrReplaceTempView(view)
            session.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({column} = {int(value)}) "
                f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}"
            )
            session.catalog.dropTempView(view)
        self._written(table)
