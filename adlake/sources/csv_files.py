"""CSV exports: loading a folder of files, writing exports, staging an upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlake.sources.warehouse import Warehouse

# Field texts read as missing values, the defaults of the exports' Python CSV reader.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Every field as text, exactly as in the file; empty fields are NULL."""
    return spark.read.csv(
        path,
        header=True,
        inferSchema=False,
        escape='"',
        multiLine=multiline,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def null_tokens_to_null(df: DataFrame) -> DataFrame:
    """Read the usual missing-value tokens as NULL in every text column."""
    return df.select(
        *[F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)).alias(c) for c in df.columns]
    )


def list_csv_exports(spark: SparkSession, folder: str) -> list[str]:
    """Entries directly in ``folder`` whose names end in lower-case ``.csv``.

    An export is either one CSV file or a folder of CSV part files (as Spark's
    writer leaves it) named ``<table>.csv``.
    """
    root = folder.rstrip("/")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    base = listing.select(F.regexp_replace("path", r"^file:", "").alias("path")).collect()
    prefix = root[len("file:"):] if root.startswith("file:") else root
    entries = set()
    for row in base:
        path = row.path
        rest = path[len(prefix):].lstrip("/") if path.startswith(prefix) else path.rsplit("/", 1)[-1]
        top = rest.split("/", 1)[0]
        if top.endswith(".csv") and not top.startswith((".", "_")):
            entries.add(f"{prefix}/{top}")
    return sorted(entries)


def table_name_for(path: str) -> str:
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return base[: -len(".csv")].lower()


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("loaded", T.BooleanType()),
    ]
)


def ingest_csv_folder(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Load each CSV export of ``folder`` into a table named after it, replacing it.

    One report row per file: rows loaded, or loaded false when the file cannot
    be read; a bad file does not stop the others. Columns load as text; the
    standardizers cast them by name.
    """
    paths = list_csv_exports(spark, folder)
    report = []
    for path in paths:
        table = table_name_for(path)
        try:
            df = null_tokens_to_null(read_csv_text(spark, path))
            wh.replace(table, df)
            report.append((table, wh.read(table).count(), True))
        except Exception:
            report.append((table, None, False))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def write_csv(df: DataFrame, path: str) -> None:
    """A new folder of CSV parts with a header; text kept verbatim. The folder must
    not exist yet (warehouse exports go through :meth:`Warehouse.replace_csv`)."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )


# Stands in for a quoted empty field while reading, so it is not taken for NULL.
EMPTY_MARK = "\u0000"


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with the column types of ``schema``.

    Unquoted empty fields are NULL and quoted empty fields are empty text, as written.
    """
    text = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=True,
        emptyValue=EMPTY_MARK,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return text.select(*cols)


def first_rows_in_file_order(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of a file scan, in file order."""
    position = [F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.col("_pos")]
    return (
        df.select("*", F.monotonically_increasing_id().alias("_pos"), "_metadata")
        .orderBy(*position)
        .limit(n)
        .drop("_pos", "_metadata")
    )


def stage_upload(spark: SparkSession, source_path: str, staging_folder: str) -> str:
    """Copy an uploaded file into the staging folder under its own name.

    The copy streams storage to storage through Hadoop's file system, so the
    bytes never pass through Python.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source_path)
    dst_dir = jvm.org.apache.hadoop.fs.Path(staging_folder)
    dst = jvm.org.apache.hadoop.fs.Path(dst_dir, src.getName())
    src_fs = src.getFileSystem(conf)
    dst_fs = dst.getFileSystem(conf)
    dst_fs.mkdirs(dst_dir)
    jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, src, dst_fs, dst, False, True, conf)
    return dst.toString()


def preview_upload(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` data rows of a staged CSV, fields as text, empty as NULL."""
    return first_rows_in_file_order(read_csv_text(spark, path), n)
